"""Join and row replication helpers that avoid task skew and unnecessary shuffles of document text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.skew import lookup_join
from clickloom.settings import ConfigLimit
from clickloom.storage.scratch import Snapshot

# Maximum number of fixed-width values (rows times columns) to broadcast in order to avoid shuffling document text.
BROADCAST_VALUES = ConfigLimit("spark.clickloom.llm.broadcastValues", 4_000_000)

# Copies of a row are generated in chunks of this size, and the chunks are distributed across tasks.
COPIES_PER_RUN = ConfigLimit("spark.clickloom.llm.copiesPerRun", 32)


def broadcast_if_small(snapshot: Snapshot) -> DataFrame:
    """Return the rows of a fixed-width snapshot, with a broadcast hint if it is within the broadcast limit."""
    return F.broadcast(snapshot.rows) if _is_broadcastable(snapshot) else snapshot.rows


def join_snapshot(
    df: DataFrame, snapshot: Snapshot, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join to a fixed-width snapshot, using a broadcast join if it is small and salting hot keys otherwise."""
    return (
        df.join(F.broadcast(snapshot.rows), join_key, how)
        if _is_broadcastable(snapshot)
        else lookup_join(df, snapshot.rows, join_key, how)
    )


def replicate(df: DataFrame, max_copies: float, *key_cols: str) -> DataFrame:
    """Replicate each row ``n_copies`` times, adding a zero-based ``copy`` index.

    ``max_copies`` is an estimate of the largest ``n_copies``. It only determines whether the work is first distributed
    across tasks, by hash partitioning on ``key_cols`` and the chunk offset.
    """
    chunk_size = COPIES_PER_RUN.of(df.sparkSession)
    n_copies = F.col("n_copies").cast("bigint")
    df = df.filter(n_copies > 0)
    if max_copies <= chunk_size:
        return df.withColumn("copy", F.explode(F.sequence(F.lit(0), n_copies - 1)))
    chunks = df.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), n_copies - 1, F.lit(chunk_size)))
    )
    repartitioned = chunks.repartition(shuffle_partitions(df), *key_cols, "copy")
    return repartitioned.withColumn(
        "copy",
        F.explode(
            F.sequence("copy", F.least(F.col("copy") + chunk_size, n_copies) - 1)
        ),
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _is_broadcastable(snapshot: Snapshot) -> bool:
    return snapshot.count * len(snapshot.rows.columns) <= BROADCAST_VALUES.of(
        snapshot.rows.sparkSession
    )
