"""Pairwise item co-occurrence counts across baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.skew import lookup_join
from clickloom.storage.scratch import Snapshot, materialize

# Baskets are split into chunks of this size, so one row explodes into at most ITEMS_PER_RUN ** 2 pairs.
ITEMS_PER_RUN = 32


def cooccurrences(baskets: DataFrame, items_col: str) -> DataFrame:
    """Count the baskets containing each pair of distinct items. Each row holds one basket in the array ``items_col``.

    Returns ``a`` and ``b`` (``a`` < ``b``), the pair count ``n_both``, and per-item basket counts ``n_a`` and ``n_b``.
    Identical baskets are exploded only once, and the pairs of a very large basket are distributed across tasks.
    """
    item_sets = baskets.select(F.sort_array(F.array_distinct(items_col)).alias("items"))
    distinct = materialize(item_sets.groupBy("items").agg(F.count("*").alias("n")))
    item_counts = materialize(
        distinct.select(F.explode("items").alias("item"), "n")
        .groupBy("item")
        .agg(F.sum("n"))
    )

    is_small = F.size("items") <= ITEMS_PER_RUN
    small_tiles = distinct.filter(is_small).select(
        F.col("items").alias("left"), F.col("items").alias("right"), "n"
    )
    tiles = small_tiles.unionByName(_build_tiles(distinct.filter(~is_small)))
    pairs = tiles.select(F.explode("left").alias("a"), "right", "n").select(
        "a", F.explode("right").alias("b"), "n"
    )
    counts = Snapshot(
        pairs.filter(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.sum("n").alias("n_both"))
    )

    result = counts.rows
    for key in ("a", "b"):
        result = lookup_join(
            result,
            item_counts.toDF(key, f"n_{key}"),
            key,
            keys_from=counts.rows,
            max_rows=counts.count,
        )
    return result.select("a", "b", "n_both", "n_a", "n_b")


def _build_tiles(baskets: DataFrame) -> DataFrame:
    """Pair each chunk of a sorted basket with itself and every later chunk, repartitioning after each explode."""
    size = F.size("items")
    chunk_starts = F.explode(F.sequence(F.lit(1), size, F.lit(ITEMS_PER_RUN))).alias(
        "start"
    )
    suffixes = baskets.select("items", "n", chunk_starts).select(
        F.slice("items", "start", size).alias("items"), "n"
    )
    chunks = suffixes.repartition("items").select("items", "n", chunk_starts)
    left = F.slice("items", 1, ITEMS_PER_RUN)
    right = F.slice("items", "start", ITEMS_PER_RUN)
    return chunks.select(left.alias("left"), right.alias("right"), "n").repartition(
        "left", "right"
    )
