"""Exact triangle counts (Suri and Vassilvitskii, "Counting triangles and the curse of the last reducer", WWW 2011).

Each edge is oriented from its lower-degree endpoint to its higher-degree one. With m edges, this bounds out-degree at
sqrt(2m), even for hubs. Each triangle is then found once, by intersecting two of these short adjacency lists.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.columns import once
from clickloom.operators.graph import Graph, undirected
from clickloom.operators.skew import lookup_join
from clickloom.storage.scratch import materialize


def triangle_counts(graph: Graph) -> DataFrame:
    """Return ``id``, ``n_neighbours``, ``n_triangles`` and ``clustering``, ignoring direction and duplicate edges.

    ``clustering`` is the local clustering coefficient, or null for a vertex with fewer than two neighbours.
    """
    edges = materialize(undirected(graph.edges))
    degrees = Graph(graph.vertices.select("id"), edges).with_degrees().vertices
    vertices = materialize(
        degrees.withColumn("n_neighbours", F.col("in_deg") + F.col("out_deg"))
    )
    src_is_lower = F.col("src_n_neighbours") <= F.col("dst_n_neighbours")
    lower, higher = (
        F.when(src_is_lower, F.col(a)).otherwise(F.col(b))
        for a, b in [("src", "dst"), ("dst", "src")]
    )
    triplets = Graph(vertices, edges).triplets(["n_neighbours"])
    adjacency = materialize(
        triplets.groupBy(lower.alias("src")).agg(F.collect_list(higher).alias("above"))
    )

    pairs = lookup_join(
        adjacency.withColumn("dst", F.explode("above")),
        adjacency.toDF("dst", "further"),
        "dst",
    )
    common_neighbours = pairs.select(
        "src", "dst", once(F.array_intersect("above", "further")).alias("thirds")
    )
    members = common_neighbours.filter(F.size("thirds") > 0).select(
        F.size("thirds").alias("n"),
        F.posexplode(F.concat(F.array("src", "dst"), "thirds")).alias("place", "id"),
    )
    counts = members.groupBy("id").agg(
        F.sum(F.when(F.col("place") < 2, F.col("n")).otherwise(1)).alias("n_triangles")
    )
    degree = F.col("n_neighbours")
    clustering = F.try_divide("n_triangles", degree * (degree - 1.0) / 2).alias(
        "clustering"
    )
    totals = Graph(vertices, edges).join_vertices(counts, {"n_triangles": 0}).vertices
    return totals.select("id", degree, "n_triangles", clustering)
