"""Strongly connected components by forward and backward colouring (Orzan, 2004).

Each vertex gets two colours: the lowest-hashed vertex that reaches it (``behind``) and the lowest-hashed vertex that it
reaches (``ahead``). If they match, that colour identifies its component. All members of a component have the same pair
of colours, so edges between different pairs are dropped and the remaining graph is recoloured.

A vertex changes colour many times before converging, which is costly in the giant component that most real graphs have.
The first pass therefore runs a BFS from a single high-degree pivot, traversing each edge once in each direction. See
Slota, Rajamanickam and Madduri, "BFS and coloring-based parallel algorithms for strongly connected components", 2014.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.concurrency import map_concurrently
from clickloom.operators.components import name_components
from clickloom.operators.graph import ENDPOINT_COLUMNS, Graph
from clickloom.operators.hops import hops_to
from clickloom.operators.skew import HotKeys, lookup_join
from clickloom.storage.scratch import Snapshot, materialize


def strong_components(graph: Graph) -> DataFrame:
    """Return ``id``, ``component`` (the smallest id in its strongly connected component) and ``component_size``."""
    edges = Snapshot(
        graph.edges.filter(F.col("src") != F.col("dst"))
        .select(*ENDPOINT_COLUMNS)
        .distinct()
    )
    assignments = graph.vertices.select("id", F.col("id").alias("leader")).limit(0)
    seeds = count()
    while edges.count:
        seed = next(seeds)
        colours = _colour(edges, seed) if seed else _colour_from_hub(edges.rows)
        is_resolved = F.coalesce(
            F.col("colours.ahead") == F.col("colours.behind"), F.lit(False)
        )
        assignments = assignments.union(
            colours.filter(is_resolved).select("id", "colours.ahead")
        )
        triplets = Graph(colours.filter(~is_resolved), edges.rows).triplets(["colours"])
        same_colour_edges = triplets.filter(
            F.col("src_colours") == F.col("dst_colours")
        )
        previous = edges
        edges = Snapshot(same_colour_edges.select(*ENDPOINT_COLUMNS))
        previous.discard()
    return name_components(graph.vertices, assignments)


def condensation(graph: Graph) -> Graph:
    """Merge the vertices that have the same ``component`` into one vertex with that ``id``."""
    endpoints = (
        F.coalesce(f"{endpoint}_component", endpoint).alias(endpoint)
        for endpoint in ENDPOINT_COLUMNS
    )
    edges = (
        graph.triplets(["component"])
        .select(*endpoints)
        .filter(F.col("src") != F.col("dst"))
    )
    return Graph(
        graph.vertices.select(F.col("component").alias("id")).distinct(),
        materialize(edges.distinct()),
    )


def reachability(graph: Graph, vertex: int | str) -> DataFrame:
    """Return each ``id`` with the flags ``leads_in`` (reaches ``vertex``) and ``leads_out`` (reachable from it)."""
    ids = graph.vertices.select("id")
    graphs = (
        Graph(ids, graph.edges.select(*columns).toDF(*ENDPOINT_COLUMNS))
        for columns in (ENDPOINT_COLUMNS, ENDPOINT_COLUMNS[::-1])
    )
    hops_in, hops_out = map_concurrently(
        ids.sparkSession, lambda digraph: hops_to(digraph, vertex), graphs
    )
    reached = F.col("hops").isNotNull()
    return hops_in.select("id", reached.alias("leads_in")).join(
        hops_out.select("id", reached.alias("leads_out")), "id"
    )


def _colour_from_hub(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``colours`` for every endpoint. Each colour is the pivot's id, or null if there is no path."""
    endpoints = edges.select(
        F.posexplode(F.array(*ENDPOINT_COLUMNS)).alias("incoming", "id")
    )
    in_degree = F.sum("incoming").cast("double")
    vertices = Snapshot(
        endpoints.groupBy("id").agg(
            (in_degree * (F.count("*") - in_degree)).alias("paths")
        )
    )
    pivot = vertices.rows.orderBy(F.desc("paths"), "id").first().id
    colour = F.lit(pivot).cast(vertices.rows.schema["id"].dataType)
    ancestor, descendant = (
        F.when(F.col(direction), colour) for direction in ("leads_out", "leads_in")
    )
    colour_pair = F.struct(ancestor.alias("behind"), descendant.alias("ahead")).alias(
        "colours"
    )
    colours = materialize(
        reachability(Graph(vertices.rows, edges), pivot).select("id", colour_pair)
    )
    vertices.discard()
    return colours


def _colour(edges: Snapshot, seed: int) -> DataFrame:
    """Propagate colours until convergence and return ``id`` and ``colours`` for every endpoint.

    Both directions run as one graph with two copies of each vertex. Changed colours propagate along the edges. Pointer
    jumping also passes a vertex's colour directly to all vertices labelled with it, so long paths take few iterations.
    """

    def orient_edges(forward: bool, *endpoints: str) -> DataFrame:
        nodes = (
            F.struct(F.col(endpoint).alias("id"), F.lit(forward).alias("forward"))
            for endpoint in endpoints
        )
        return edges.rows.select(*nodes).toDF("origin", "node")

    arcs = orient_edges(True, "src", "dst").union(orient_edges(False, "dst", "src"))
    min_colour = F.min_by(
        "offer", F.struct(F.xxhash64(F.lit(seed), "offer.id"), "offer.id")
    )
    nodes = arcs.select(F.explode(F.array("origin", "node")).alias("node"))
    initial_messages = arcs.select("node", F.col("origin").alias("offer")).union(
        nodes.select("node", "node")
    )
    initial_colours = initial_messages.groupBy("node").agg(
        min_colour.alias("colour"), F.lit(True).alias("changed")
    )
    colours = Snapshot(initial_colours, changed=F.count("*"))
    hot_keys = HotKeys.find(arcs, "origin", 2 * edges.count)
    with hot_keys.pinned(hot_keys.salt(arcs)) as cached_arcs:
        while colours.measures["changed"]:
            current = colours.rows.select("node", "colour")
            frontier = colours.rows.filter("changed").select("node", "colour")
            edge_messages = hot_keys.join(
                cached_arcs, frontier.toDF("origin", "offer")
            ).select("node", "offer")
            jump_messages = lookup_join(
                current,
                current.toDF("colour", "offer"),
                "colour",
                max_rows=colours.count,
            )
            messages = jump_messages.unionByName(
                edge_messages, allowMissingColumns=True
            ).groupBy("node")
            updated = messages.agg(
                min_colour.alias("colour"),
                (min_colour != F.max("colour")).alias("changed"),
            )
            previous, colours = colours, Snapshot(
                updated, changed=F.count_if("changed")
            )
            previous.discard()
    ancestor, descendant = (
        F.max(F.when(F.col("node.forward") == forward, F.col("colour.id")))
        for forward in (True, False)
    )
    colour_pair = F.struct(ancestor.alias("behind"), descendant.alias("ahead")).alias(
        "colours"
    )
    return materialize(
        colours.rows.groupBy(F.col("node.id").alias("id")).agg(colour_pair)
    )
