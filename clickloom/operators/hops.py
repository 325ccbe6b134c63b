"""Shortest path lengths from every vertex to a single target.

A breadth-first search (BFS) runs backwards from the target, and each level stores only new or improved distances. If the
frontier is still non-empty after many levels, path doubling adds shortcut edges, subject to a row budget, so that long
paths take a logarithmic number of iterations. Every shortcut represents a real walk and the original edges stay in use,
so the distances are exact either way.
"""

import itertools
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.graph import Graph
from clickloom.operators.skew import HotKeys, fits_broadcast, lookup_join
from clickloom.sources.tables import read_parquet_paths
from clickloom.storage.scratch import Snapshot, materialize

# Minimum BFS levels to run before adding shortcuts. Building them costs at least this many levels, and one per doubling.
PLAIN_BFS_LEVELS = 16

# Row budget for one doubling: an allowance per remaining edge, with a lower bound on the total.
_ROW_BUDGET_PER_STEP = 16
_MIN_ROW_BUDGET = 1_000_000


def hops_to(graph: Graph, target: int | str) -> DataFrame:
    """Return the vertices with ``hops``, the shortest directed path length to ``target``, or null if unreachable."""
    non_loops = graph.edges.filter(F.col("src") != F.col("dst"))
    edges = Snapshot(
        non_loops.select("src", "dst").distinct().withColumn("length", F.lit(1))
    )
    levels = [
        Snapshot(
            graph.vertices.filter(F.col("id") == target).select(
                "id", F.lit(0).alias("hops")
            )
        )
    ]
    _expand_frontier(
        levels, edges, range(max(PLAIN_BFS_LEVELS, edges.count.bit_length()))
    )
    if levels[-1].count:
        # BFS distances are final, so only the outgoing edges of unvisited vertices still matter.
        visited = _read_levels(levels).select(F.col("id").alias("src"))
        remaining_edges = Snapshot(
            lookup_join(edges.rows, visited, "src", "left_anti", max_rows=edges.count)
        )
        _expand_frontier(levels, _with_shortcuts(remaining_edges), itertools.count())
    edges.discard()
    return graph.join_vertices(
        _read_levels(levels).groupBy("id").agg(F.min("hops").alias("hops"))
    ).vertices


def _read_levels(levels: list[Snapshot]) -> DataFrame:
    first_level = levels[0].rows
    return read_parquet_paths(
        first_level.sparkSession, first_level.schema, [level.folder for level in levels]
    )


def _expand_frontier(
    levels: list[Snapshot], edges: Snapshot, iterations: Iterable[int]
) -> None:
    """Expand the frontier by one edge per iteration, appending the new or improved distances to ``levels``."""
    hot_keys = HotKeys.find(edges.rows, "dst", edges.count)
    with hot_keys.pinned(hot_keys.salt(edges.rows)) as pinned_edges:
        for _ in itertools.takewhile(lambda _: levels[-1].count, iterations):
            walks = hot_keys.join(
                pinned_edges, levels[-1].rows.withColumnRenamed("id", "dst")
            )
            candidates = walks.groupBy(F.col("src").alias("id")).agg(
                F.min(F.col("hops") + F.col("length")).alias("hops")
            )
            visited = _read_levels(levels)
            if not fits_broadcast(visited):
                # Once materialized, a small candidate set can be broadcast to filter visited vertices without a shuffle.
                candidates = materialize(candidates)
                visited = visited.join(candidates, "id", "left_semi")
            not_improved = [
                F.col("id") == F.col("known_id"),
                F.col("hops") >= F.col("known_hops"),
            ]
            levels.append(
                Snapshot(
                    candidates.join(
                        visited.toDF("known_id", "known_hops"),
                        not_improved,
                        "left_anti",
                    )
                )
            )


def _with_shortcuts(edges: Snapshot) -> Snapshot:
    """Add shortcut edges for walks of length 2, 4, 8, ..., up to the longest path that the edges could form."""
    row_budget = max(_ROW_BUDGET_PER_STEP * edges.count, _MIN_ROW_BUDGET)
    all_edges = edges.rows
    walks = _prune_walks(edges, row_budget)
    for _ in range(edges.count.bit_length() - 1):
        if not walks.count:
            break
        adjacency = walks.rows.groupBy(F.col("src").alias("dst")).agg(
            F.collect_list("dst").alias("ends")
        )
        doubled = lookup_join(
            walks.rows, adjacency, "dst", max_rows=walks.count
        ).select(
            "src", F.explode("ends").alias("dst"), (2 * F.col("length")).alias("length")
        )
        walks = _prune_walks(
            Snapshot(doubled.filter(F.col("src") != F.col("dst")).distinct()),
            row_budget,
        )
        all_edges = all_edges.unionByName(walks.rows)
    return Snapshot(
        all_edges.groupBy("src", "dst").agg(F.min("length").alias("length"))
    )


def _prune_walks(walks: Snapshot, row_budget: int) -> Snapshot:
    """Drop the walks of high-fanout sources so that the self-join produces at most ``row_budget`` rows."""
    max_fanout = row_budget // max(walks.count, 1)
    if max_fanout >= walks.count:
        return walks
    low_fanout_sources = (
        walks.rows.groupBy("src")
        .count()
        .filter(F.col("count") <= max_fanout)
        .select("src")
    )
    return Snapshot(
        lookup_join(
            walks.rows, low_fanout_sources, "src", "left_semi", max_rows=walks.count
        )
    )
