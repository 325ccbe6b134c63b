"""Skew-aware joins that salt hot keys to keep partitions balanced."""

import re
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.settings import ROWS_PER_JOIN_KEY
from clickloom.storage.scratch import cached

# Caps the broadcast list of hot keys. Any key past the cap has under 1/10,000 of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000
MAX_SALT_BUCKETS = 20_000

_SAMPLED_ROWS_PER_BUCKET = 100
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    keys_from: DataFrame | None = None,
    max_rows: int | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per ``key``; ``how`` is inner, left, left_semi or left_anti.

    A small ``lookup_df`` is broadcast. Otherwise the hot keys in ``df`` are salted. Detecting them takes an extra scan
    of the key column, which can use ``keys_from``, a cheaper table with the same hot keys. The scan is skipped if
    ``max_rows``, an upper bound on the row count, rules out hot keys, or if ``counts`` gives the row count per key.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"a {how} join would repeat the values of hot keys")
    if fits_broadcast(lookup_df):
        return df.join(lookup_df, key, how)
    if counts is None:
        hot_keys = HotKeys.find(df if keys_from is None else keys_from, key, max_rows)
    else:
        hot_keys = HotKeys.from_counts(counts, key)
    return hot_keys.join(hot_keys.salt(df), lookup_df, how).drop("_piece")


def fits_broadcast(df: DataFrame) -> bool:
    """Tell whether the table's size is within ``spark.sql.autoBroadcastJoinThreshold``, so that Spark broadcasts it."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is its total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def row_salt(df: DataFrame, n_buckets: Column) -> Column:
    """Assign each row a salt in ``[0, n_buckets)``.

    The row hash is offset by the input partition id, so duplicate rows are spread too. The salt does not depend on row
    order, so a task retried after executor loss assigns every row to the same bucket as before.
    """
    hashable_columns = [
        name for name, dtype in df.dtypes if not re.search(r"\bmap<|\bvariant\b", dtype)
    ]
    return F.pmod(
        F.hash(*hashable_columns).cast("bigint") + F.spark_partition_id(), n_buckets
    ).cast("int")


@dataclass(frozen=True)
class HotKeys:
    """The join key values that are too frequent for one task, with each one's salt bucket count in ``pieces``.

    The hot key list affects only partitioning, never the join result.
    """

    key: str
    pieces: DataFrame | None = None

    @classmethod
    def find(cls, df: DataFrame, key: str, max_rows: int | None = None) -> "HotKeys":
        """Detect hot keys by sampling. Skip the scan if ``max_rows``, a bound on the row count, rules them out."""
        spark = df.sparkSession
        rows_per_bucket = ROWS_PER_JOIN_KEY.of(spark)
        if max_rows is not None and max_rows <= rows_per_bucket:
            return cls(key)
        fraction = min(1.0, _SAMPLED_ROWS_PER_BUCKET / rows_per_bucket)
        sampled = df.select(key).sample(fraction=fraction, seed=0)
        return cls.from_counts(sampled.groupBy(key).agg(F.count("*") / fraction), key)

    @classmethod
    def from_counts(cls, counts: DataFrame, key: str) -> "HotKeys":
        """Select hot keys from a two-column DataFrame of ``key`` values and their row counts."""
        spark = counts.sparkSession
        n_buckets = F.least(
            F.ceil(F.col("_rows") / ROWS_PER_JOIN_KEY.of(spark)),
            F.lit(MAX_SALT_BUCKETS),
        ).cast("int")
        buckets = counts.toDF(key, "_rows").select(key, n_buckets.alias("_pieces"))
        # Collect the list once so that both sides of the join see the same hot keys.
        hot_keys = (
            buckets.filter(F.col("_pieces") > 1)
            .orderBy(F.desc("_pieces"), key)
            .limit(MAX_HOT_KEYS)
            .toArrow()
        )
        return cls(
            key,
            F.broadcast(spark.createDataFrame(hot_keys)) if hot_keys.num_rows else None,
        )

    @property
    def join_columns(self) -> list[str]:
        """The join key, plus the salt column if there are hot keys."""
        return [self.key] if self.pieces is None else [self.key, "_piece"]

    def salt(self, df: DataFrame) -> DataFrame:
        """Assign each row of a hot key to one of that key's salt buckets."""
        if self.pieces is None:
            return df
        return (
            self._with_pieces(df)
            .withColumn("_piece", row_salt(df, F.col("_pieces")))
            .drop("_pieces")
        )

    def join(
        self, salted_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``salted_df`` to ``lookup_df``, replicating each hot key's lookup row across its salt buckets."""
        if self.pieces is not None:
            all_salts = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
            lookup_df = (
                self._with_pieces(lookup_df)
                .withColumn("_piece", all_salts)
                .drop("_pieces")
            )
        return salted_df.join(lookup_df, self.join_columns, how)

    def pinned(self, salted_df: DataFrame) -> AbstractContextManager[DataFrame]:
        """Cache salted rows partitioned and sorted for :meth:`join`, so repeated joins shuffle only the lookup side."""
        return cached(
            salted_df.repartition(*self.join_columns).sortWithinPartitions(
                *self.join_columns
            )
        )

    def _with_pieces(self, df: DataFrame) -> DataFrame:
        buckets = self.pieces.withColumnRenamed(self.key, "_hot")
        joined = df.join(
            buckets, F.col(self.key).eqNullSafe(F.col("_hot")), "left"
        ).drop("_hot")
        return joined.withColumn("_pieces", F.coalesce("_pieces", F.lit(1)))
