"""Neighbourhood size estimation that propagates HyperLogLog sketches along edges instead of enumerating two-hop paths.

See Boldi, Rosa and Vigna, "HyperANF", WWW 2011.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.sketches import distinct_sketch
from clickloom.operators.skew import lookup_join
from clickloom.storage.scratch import Snapshot


def two_hop_audience(edges: DataFrame, precision: int = 11) -> DataFrame:
    """Return the follower count and estimated audience size of each ``id`` with an edge from another vertex.

    ``n_followers`` is exact. ``approx_audience`` covers the vertex itself, its followers and their followers.
    """
    non_loops = edges.filter(F.col("src") != F.col("dst"))
    # Add a self-loop to every followed vertex, so that "within two hops" becomes "in exactly two hops".
    one_hop = Snapshot(
        non_loops.select(
            F.explode(F.array("src", "dst")).alias("src"), "dst"
        ).distinct()
    )
    sketches = (
        one_hop.rows.groupBy("dst")
        .agg(distinct_sketch(F.col("src"), precision))
        .toDF("src", "circle")
    )
    neighbor_sketches = lookup_join(
        one_hop.rows, sketches, "src", "left", max_rows=one_hop.count
    )
    return neighbor_sketches.groupBy(F.col("dst").alias("id")).agg(
        (F.count("*") - 1).alias("n_followers"),
        F.hll_sketch_estimate(F.hll_union_agg("circle")).alias("approx_audience"),
    )
