"""Top-k selection and consecutive row numbering, without moving a whole table or group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.operators.skew import lookup_join
from clickloom.storage.scratch import materialize

Order = Sequence[Column | str]

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_MASK = 2**33 - 1


def top_k(df: DataFrame, measure: str, tiebreaker: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by descending ``measure``, then ``tiebreaker``, with a zero-based ``position``."""
    sort_struct = F.struct(
        (-F.col(measure)).alias("rank"),
        F.col(tiebreaker),
        F.struct(*df.columns).alias("row"),
    )
    top = (
        df.orderBy(F.desc(measure), tiebreaker)
        .limit(k)
        .agg(F.sort_array(F.collect_list(sort_struct)).alias("best"))
    )
    return top.select(F.posexplode("best.row").alias("position", "row")).select(
        "position", "row.*"
    )


def top_k_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a zero-based ``position``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default), Spark applies the limit in
    every task before the shuffle, so a skewed group shuffles only ``k`` rows per task.
    """
    ranked = df.withColumn(
        "position",
        F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by)),
    )
    return ranked.filter(F.col("position") <= k).withColumn(
        "position", F.col("position") - 1
    )


def number_rows(df: DataFrame, order_by: Order) -> DataFrame:
    """Add ``position``, a zero-based global row number in the given sort order."""
    return number_sorted(df.orderBy(*order_by))


def number_sorted(sorted_df: DataFrame) -> DataFrame:
    """Add ``position``, a zero-based global row number, to an already sorted DataFrame.

    The range partitions are materialized to fix their boundaries. Each partition is then offset by the row count of the
    preceding partitions, so only one count per partition is collected to the driver.
    """
    local_index = F.monotonically_increasing_id().bitwiseAND(_ROW_MASK)
    indexed = materialize(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), "position": local_index}
        )
    )
    sizes = dict(indexed.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=0,
    )
    offset = F.get(F.lit(list(offsets)), F.col("_range"))
    return indexed.withColumn("position", F.col("position") + offset).drop("_range")


def number_rows_per_group(df: DataFrame, group_key: str, order_by: Order) -> DataFrame:
    """Add ``position``, a zero-based row number within each non-null ``group_key``. A group may span partitions."""
    numbered = number_rows(df, [group_key, *order_by])
    group_offsets = materialize(
        numbered.groupBy(group_key).agg(F.min("position").alias("_first"))
    )
    position = (F.col("position") - F.col("_first")).alias("position")
    return lookup_join(numbered, group_offsets, group_key).select(*df.columns, position)
