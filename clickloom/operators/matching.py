"""Exact top-k maximum inner product search between two tables of ``id`` and ``factors``.

If the targets fit in one block, they are broadcast and the queries are never shuffled. Otherwise only a few of the
highest-norm targets are broadcast, since they tend to score highest, and the rest are clustered by direction into
cones. Each query searches its nearest cone first, then probes only the cones that could contain a better match.
See Ram and Gray, "Maximum inner-product search using cone trees", KDD 2012.
"""

import logging
from math import ceil, sqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.vectors import l2_normalize, length
from clickloom.operators.kernels import find_candidate_cones, top_k_dot_products
from clickloom.operators.ranking import top_k_per_group
from clickloom.operators.skew import lookup_join
from clickloom.settings import VECTORS_PER_BLOCK
from clickloom.storage.scratch import Snapshot, materialize

MAX_CONES = 8_192

# The cone count is this multiple of the square root of the target count. Narrower cones prune more targets, but every
# probe adds a row to the shuffle.
_CONE_DENSITY = 4

# Number of highest-norm targets to broadcast, as a fraction of the block size.
_HIGH_NORM_FRACTION = 1 / 64

log = logging.getLogger(__name__)

_MATCH_SCHEMA = "id BIGINT, position INT, match_id BIGINT, score DOUBLE"
_MATCH_FIELDS = pa.schema(
    {
        "id": pa.int64(),
        "position": pa.int32(),
        "match_id": pa.int64(),
        "score": pa.float64(),
    }
)


def best_matches(
    queries: DataFrame, targets: DataFrame, k: int, excluded: DataFrame | None = None
) -> DataFrame:
    """Return ``id``, ``position``, ``match_id`` and ``score`` for each query's ``k`` highest-scoring targets.

    ``position`` is zero-based and ties are broken by ascending ``match_id``. ``excluded`` lists pairs of ``id`` and
    ``match_id`` that must not be matched; a query may have any number of exclusions.
    """
    n_targets = targets.count()
    block_size = VECTORS_PER_BLOCK.of(targets.sparkSession)
    if n_targets <= block_size:
        return _match_block(queries, targets, k, excluded)

    def merge_top_k(*matches: DataFrame) -> DataFrame:
        return top_k_per_group(
            DataFrame.unionByName(*matches), ["id"], [F.desc("score"), "match_id"], k
        )

    queries = queries.select("id", F.col("factors").cast("array<double>"))
    n_high_norm = ceil(_HIGH_NORM_FRACTION * block_size)
    high_norm_targets = materialize(
        targets.orderBy(length(F.col("factors")).desc(), "id").limit(n_high_norm)
    )
    n_cones = min(MAX_CONES, block_size, ceil(_CONE_DENSITY * sqrt(n_targets)))
    members, cones = _group_into_cones(
        targets.join(high_norm_targets, "id", "left_anti"), n_cones
    )
    nearest_cones = _match_block(queries, cones.withColumnRenamed("cone", "id"), 1)
    initial_probes = Snapshot(
        queries.join(nearest_cones.select("id", F.col("match_id").alias("cone")), "id")
    )
    cone_matches = _match_cones(initial_probes.rows, members, cones, k, excluded)
    initial_matches = materialize(
        merge_top_k(_match_block(queries, high_norm_targets, k, excluded), cone_matches)
    )
    probes = _plan_probes(initial_probes.rows, initial_matches, cones, k)
    if log.isEnabledFor(logging.INFO):
        probed_cones = (
            probes.select("cone")
            .union(initial_probes.rows.select("cone"))
            .join(F.broadcast(cones), "cone")
        )
        n_scored = (
            probed_cones.agg(F.sum("size")).first()[0] or 0
        ) + initial_probes.count * n_high_norm
        log.info("scoring %d of %d pairs", n_scored, initial_probes.count * n_targets)
    return merge_top_k(
        initial_matches, _match_cones(probes, members, cones, k, excluded)
    )


def _match_block(
    queries: DataFrame, block: DataFrame, k: int, excluded: DataFrame | None = None
) -> DataFrame:
    """Broadcast ``block`` and score all queries against it. The caller must limit it to ``VECTORS_PER_BLOCK`` rows."""
    queries = queries.select("id", "factors")
    if excluded is not None:
        exclusions = excluded.join(
            F.broadcast(block.select(F.col("id").alias("match_id"))),
            "match_id",
            "left_semi",
        )
        queries = queries.join(
            exclusions.groupBy("id").agg(F.collect_set("match_id").alias("excluded")),
            "id",
            "left",
        )
    block_bc = queries.sparkSession.sparkContext.broadcast(
        block.select("id", "factors").toArrow()
    )
    return queries.mapInArrow(
        lambda batches: top_k_dot_products(batches, block_bc.value, k), _MATCH_SCHEMA
    )


def _match_cones(
    probes: DataFrame,
    members: DataFrame,
    cones: DataFrame,
    k: int,
    excluded: DataFrame | None,
) -> DataFrame:
    """Score the queries probing each cone against that cone's members.

    A skewed cone is split into a grid of tiles, each with about one block of queries and one block of members.
    """
    block_size = VECTORS_PER_BLOCK.of(probes.sparkSession)
    grid = F.broadcast(
        probes.groupBy("cone")
        .agg(F.ceil(F.count("*") / block_size).alias("rows"))
        .join(
            cones.select("cone", F.ceil(F.col("size") / block_size).alias("columns")),
            "cone",
        )
    )
    probes = _replicate_to_tiles(probes.join(grid, "cone"), own="row", every="column")
    members = members.join(grid, "cone")
    if excluded is not None:
        target_buckets = members.select(
            F.col("id").alias("match_id"), "cone", _hash_bucket("column")
        )
        grouped = lookup_join(excluded, target_buckets, "match_id").groupBy(
            "id", "cone", "column"
        )
        probes = probes.join(
            grouped.agg(F.collect_set("match_id").alias("excluded")),
            ["id", "cone", "column"],
            "left",
        )

    def score_tile(tile_queries: pa.Table, tile_targets: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            top_k_dot_products(tile_queries.to_batches(), tile_targets, k),
            _MATCH_FIELDS,
        )

    keys = ("cone", "row", "column")
    tiles = probes.groupBy(*keys).cogroup(
        _replicate_to_tiles(members, own="column", every="row").groupBy(*keys)
    )
    return tiles.applyInArrow(score_tile, _MATCH_SCHEMA)


def _group_into_cones(targets: DataFrame, n_cones: int) -> tuple[DataFrame, DataFrame]:
    """Assign each target to the nearest of ``n_cones`` axes. Return the members and a summary of each cone."""
    directions = targets.select("id", l2_normalize(F.col("factors")).alias("factors"))
    axes = materialize(directions.orderBy(F.xxhash64("id")).limit(n_cones))
    assignments = _match_block(directions, axes, 1).select(
        "id", F.col("match_id").alias("cone"), "score"
    )
    members = materialize(targets.select("id", "factors").join(assignments, "id"))
    cone_stats = members.groupBy("cone").agg(
        F.count("*").alias("size"),
        F.min("score").alias("least_cosine"),
        F.max(length(F.col("factors"))).alias("longest"),
    )
    return members.drop("score"), materialize(
        cone_stats.join(axes.withColumnRenamed("id", "cone"), "cone")
    )


def _plan_probes(
    queries: DataFrame, initial_matches: DataFrame, cones: DataFrame, k: int
) -> DataFrame:
    """Pair each query with the cones, other than its own ``cone``, that could equal or exceed its ``k``-th score."""
    kth_scores = initial_matches.filter(F.col("position") == k - 1).select(
        "id", "score"
    )
    min_score = F.coalesce("score", F.lit(float("-inf"))).alias("floor")
    cones_bc = queries.sparkSession.sparkContext.broadcast(cones.toArrow())
    bounded = queries.join(kth_scores, "id", "left").select(
        "id", "factors", min_score, F.col("cone").alias("home")
    )
    schema = "id BIGINT, factors ARRAY<DOUBLE>, floor DOUBLE, home BIGINT, cones ARRAY<BIGINT>"
    candidates = materialize(
        bounded.mapInArrow(
            lambda batches: find_candidate_cones(batches, cones_bc.value), schema
        )
    )
    return candidates.select(
        "id",
        "factors",
        "floor",
        F.explode(F.array_remove("cones", F.col("home"))).alias("cone"),
    )


def _hash_bucket(dimension: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(f"{dimension}s")).alias(dimension)


def _replicate_to_tiles(vectors: DataFrame, own: str, every: str) -> DataFrame:
    """Hash-partition vectors along the ``own`` dimension of their cone's grid and replicate them along ``every``."""
    replica_index = F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.col(f"{every}s") - 1)
    ).alias(every)
    return vectors.select("*", _hash_bucket(own), replica_index).drop("rows", "columns")
