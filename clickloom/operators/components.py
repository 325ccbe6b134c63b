"""Connected components by randomised contraction.

In each iteration every vertex points to the nearby vertex with the lowest hash and merges into the vertex reached by
following those pointers. Each iteration removes a constant fraction of the vertices regardless of graph topology, so
the iteration count is logarithmic even on long chains and the input keeps shrinking. See Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020.

"Nearby" means a vertex's neighbours plus any vertex connected to it within one batch of edges. Resolving each batch
before the shuffle is analogous to a partial aggregation.
"""

from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.errors import NotConvergedError
from clickloom.operators.graph import ENDPOINT_COLUMNS, Graph, undirected
from clickloom.operators.kernels import local_leaders
from clickloom.operators.skew import lookup_join
from clickloom.settings import LINKS_PER_TASK
from clickloom.storage.scratch import Snapshot, materialize

# Random hashes keep pointer chains short: nearly all resolve within this many additional jumps.
_POINTER_JUMPS = 2


def connected_components(graph: Graph, max_iterations: int = 100) -> DataFrame:
    """Return ``id``, ``component`` (the smallest id in its weakly connected component) and ``component_size``.

    Raises :class:`NotConvergedError` if the labels do not converge within ``max_iterations``.
    """
    return name_components(
        graph.vertices, find_leaders(graph.edges, max_iterations).rows
    )


def name_components(vertices: DataFrame, leaders: DataFrame) -> DataFrame:
    """Label vertices with a component id and size, grouping by ``leader``. A vertex with no leader is a singleton."""
    joined = vertices.select("id").join(leaders, "id", "left")
    labels = Snapshot(joined.withColumn("leader", F.coalesce("leader", "id")))
    components = labels.rows.groupBy("leader").agg(
        F.min("id").alias("component"), F.count("*").alias("component_size")
    )
    return lookup_join(
        labels.rows, materialize(components), "leader", max_rows=labels.count
    ).drop("leader")


def find_leaders(edges: DataFrame, max_iterations: int = 100) -> Snapshot:
    """Map every ``id`` that has a neighbour to a ``leader``, an arbitrary representative of its component."""
    edges_per_task = LINKS_PER_TASK.of(edges.sparkSession)
    active_edges = Snapshot(undirected(edges))
    leader_maps: list[Snapshot] = []
    while active_edges.count > edges_per_task:
        if len(leader_maps) == max_iterations:
            raise NotConvergedError(
                f"{active_edges.count} links are left after {max_iterations} contractions"
            )
        leader_maps.append(
            _choose_leaders(
                _local_leader_candidates(
                    active_edges, edges_per_task, seed=len(leader_maps)
                )
            )
        )
        previous_edges = active_edges
        active_edges = Snapshot(_contract_edges(active_edges, leader_maps[-1].rows))
        previous_edges.discard()

    # The remaining edges fit in one batch, so its leader candidates are final.
    roots = _local_leader_candidates(
        active_edges, edges_per_task, seed=len(leader_maps)
    ).drop("hash")
    for leader_map in reversed(leader_maps):
        roots = _resolve_leaders(leader_map.rows, roots, leader_map.count)
    leaders = Snapshot(roots)
    for snapshot in (active_edges, *leader_maps):
        snapshot.discard()
    return leaders


def _local_leader_candidates(edges: Snapshot, batch_size: int, seed: int) -> DataFrame:
    hashed = edges.rows.withColumns(
        {
            f"{column}_hash": F.xxhash64(F.lit(seed), column)
            for column in ENDPOINT_COLUMNS
        }
    )
    id_type = hashed.schema["src"].dataType.simpleString()
    batched = hashed.coalesce(max(ceil(edges.count / batch_size), 1))
    return batched.mapInArrow(
        partial(local_leaders, size=batch_size),
        f"id {id_type}, leader {id_type}, hash BIGINT",
    )


def _choose_leaders(candidates: DataFrame) -> Snapshot:
    pointers = Snapshot(
        candidates.groupBy("id").agg(F.min_by("leader", "hash").alias("leader"))
    )
    leaders = pointers.rows
    for _ in range(_POINTER_JUMPS):
        leaders = _resolve_leaders(leaders, pointers.rows, pointers.count)
    snapshot = Snapshot(leaders)
    pointers.discard()
    return snapshot


def _resolve_leaders(
    leaders: DataFrame, next_leaders: DataFrame, max_rows: int
) -> DataFrame:
    """Replace each leader with its own leader from ``next_leaders``, if it has one."""
    lookup = next_leaders.select(
        F.col("id").alias("leader"), F.col("leader").alias("next")
    )
    joined = lookup_join(leaders, lookup, "leader", "left", max_rows=max_rows)
    return joined.select("id", F.coalesce("next", "leader").alias("leader"))


def _contract_edges(edges: Snapshot, leaders: DataFrame) -> DataFrame:
    contracted = edges.rows
    for endpoint in ENDPOINT_COLUMNS:
        lookup = leaders.withColumnRenamed("id", endpoint)
        joined = lookup_join(
            contracted,
            lookup,
            endpoint,
            "left",
            keys_from=edges.rows,
            max_rows=edges.count,
        )
        contracted = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return undirected(contracted)
