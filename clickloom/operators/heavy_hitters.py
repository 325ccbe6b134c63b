"""Single-pass detection of weighted heavy hitters, without shuffling the long tail."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.kernels import frequent_item_summary
from clickloom.storage.scratch import Snapshot


def heavy_hitters(
    df: DataFrame, item_column: str, weight_column: str, share: float, error: float
) -> DataFrame:
    """Return ``item``, estimated ``weight`` and exact ``total`` for all items with at least ``share`` of the total.

    Items must be non-null strings and weights positive integers. Weights are never overestimated and are underestimated
    by at most ``error * total``, so no item below ``share - error`` is reported.
    """
    if not 0 < error < share:
        raise ValueError("error must lie between 0 and share")
    n_counters = ceil(1 / error)
    pairs = df.select(
        F.col(item_column).alias("item"),
        F.col(weight_column).cast("bigint").alias("weight"),
    )
    sketches = pairs.mapInArrow(
        lambda batches: frequent_item_summary(batches, n_counters),
        "item STRING, weight BIGINT",
    )
    merged = Snapshot(
        sketches.groupBy("item").agg(F.sum("weight").alias("weight")),
        total=F.max(F.when(F.col("item").isNull(), F.col("weight"))),
    )
    total = merged.measures["total"] or 0
    frequent_items = merged.rows.filter(
        F.col("item").isNotNull() & (F.col("weight") >= (share - error) * total)
    )
    return frequent_items.withColumn("total", F.lit(total).cast("bigint"))
