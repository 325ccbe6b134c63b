"""Exact set-similarity search across components, using prefix filtering (Xiao et al., WWW 2008).

With each set's shingles sorted by ascending frequency, the overlap of two sets is bounded by the length of their
suffixes from the first shared shingle. A document with enough unique content therefore generates no candidates, however
many others share a passage with it. Pairs within a component are skipped, so large duplicate clusters stay linear too.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm.rows import join_snapshot
from clickloom.operators.skew import HotKeys
from clickloom.storage.scratch import Snapshot

# Tolerance on the bounds, so floating-point rounding never prunes a pair that is exactly at the threshold.
_EPSILON = 1e-6


def cross_component_candidates(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Return distinct candidate pairs (``src`` < ``dst``) that include every similar pair from different components.

    ``shingle_sets`` must have the columns ``id``, ``shingles`` and ``component``.
    """
    tokens = shingle_sets.select(
        "id",
        "component",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles = Snapshot(
        tokens.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    frequency_window = Window.partitionBy("id").orderBy(F.desc("count"), "shingle")
    ranked = join_snapshot(tokens, shared_shingles, "shingle").withColumn(
        "left", F.row_number().over(frequency_window)
    )
    postings = Snapshot(
        ranked.filter(F.col("left") + _EPSILON >= threshold * F.col("size")).drop(
            "count"
        )
    )
    shared_shingles.discard()

    # Every cross-component pair has a member outside the component with the most postings for that shingle.
    component_stats = postings.rows.groupBy("shingle", "component").agg(
        F.count("*").alias("count"), F.min("size").alias("size")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.max_by("component", "count").alias("largest"),
        F.min("size").alias("smallest"),
        F.count("*").alias("parties"),
    )
    cross_postings = join_snapshot(
        postings.rows,
        Snapshot(shingle_stats.filter(F.col("parties") > 1).drop("parties")),
        "shingle",
    )
    can_reach_threshold = _may_match(
        F.col("left"), F.col("size") + F.col("smallest"), threshold
    )
    probe_postings = cross_postings.filter(
        (F.col("component") != F.col("largest")) & can_reach_threshold
    )
    probes = Snapshot(
        probe_postings.select(
            "shingle", F.struct("id", "component", "size", "left").alias("seeker")
        )
    )

    hot_keys = HotKeys.find(
        postings.rows, "shingle", postings.count if probes.count else 0
    )
    joined = hot_keys.join(
        hot_keys.salt(postings.rows),
        probes.rows if probes.count else probes.rows.limit(0),
    )
    max_overlap = F.least("left", "seeker.left")
    total_size = F.col("size") + F.col("seeker.size")
    id_cols = ("id", "seeker.id")
    candidates = joined.filter(
        (F.col("component") != F.col("seeker.component"))
        & _may_match(max_overlap, total_size, threshold)
    )
    return candidates.select(
        F.least(*id_cols).alias("src"), F.greatest(*id_cols).alias("dst")
    ).distinct()


def _may_match(max_overlap: Column, total_size: Column, threshold: float) -> Column:
    return max_overlap + _EPSILON >= threshold * (total_size - max_overlap)
