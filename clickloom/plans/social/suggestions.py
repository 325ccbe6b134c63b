"""Follow suggestions based on two-hop paths (followees of followees)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.graph import ENDPOINT_COLUMNS, Graph
from clickloom.operators.ranking import number_rows_per_group, top_k_per_group
from clickloom.operators.skew import lookup_join
from clickloom.storage.scratch import materialize

# Adjacency lists are joined in chunks of this size to reduce skew by spreading long lists across tasks.
_CHUNK_SIZE = 1024

_PAIR_COLUMNS = ["id", "suggested_id"]


def follow_suggestions(graph: Graph, k: int = 10) -> DataFrame:
    """Return the top ``k`` candidates per ``id``, ranked by how many of its followees follow them (``n_via``).

    Both ids must be known vertices. Existing followees are excluded, and ties are broken by smallest candidate id.
    """
    people = materialize(graph.vertices.select("id", "name"))
    follows = materialize(
        graph.edges.filter(F.col("src") != F.col("dst"))
        .select(*ENDPOINT_COLUMNS)
        .distinct()
    )
    candidates = people.toDF("suggested_id", "suggested_name")
    second_hops = lookup_join(
        follows.toDF("via", "suggested_id"),
        candidates.select("suggested_id"),
        "suggested_id",
        "left_semi",
    )
    followees = lookup_join(
        follows.toDF("id", "via"), people.select("id"), "id", "left_semi"
    )
    path_counts = _count_two_hop_paths(
        followees,
        materialize(number_rows_per_group(second_hops, "via", ["suggested_id"])),
        k,
    )
    eligible_pairs = path_counts.filter(F.col("id") != F.col("suggested_id")).join(
        follows.toDF(*_PAIR_COLUMNS), _PAIR_COLUMNS, "left_anti"
    )
    top_pairs = materialize(
        top_k_per_group(eligible_pairs, ["id"], [F.desc("n_via"), "suggested_id"], k)
    )
    return lookup_join(top_pairs, candidates, "suggested_id").select(
        "id", "position", "suggested_id", "suggested_name", "n_via"
    )


def _count_two_hop_paths(
    followees: DataFrame, adjacency: DataFrame, k: int
) -> DataFrame:
    """Return the exact two-hop path count, ``n_via``, for every pair that could rank in an id's top ``k``.

    The longest adjacency list among an id's followees is probed with a join instead of fully expanded. Candidates found
    only there tie at one path, so expanding a prefix is enough. This limits fan-out from high-degree followees.
    """
    list_lengths = materialize(
        adjacency.groupBy("via").agg(F.count("*").alias("length"))
    )
    first_hops = materialize(
        lookup_join(followees, list_lengths, "via", "left").fillna(0, "length")
    )
    agg_exprs = F.max(F.struct("length", "via")).alias("longest"), F.count("*").alias(
        "n_followed"
    )
    longest_lists = materialize(first_hops.groupBy("id").agg(*agg_exprs))
    chunk_key = F.struct(
        "via", F.floor(F.col("position") / _CHUNK_SIZE).alias("number")
    ).alias("run")
    chunks = materialize(
        adjacency.groupBy(chunk_key).agg(
            F.sort_array(F.collect_list("suggested_id")).alias("members")
        )
    )

    other_hops = lookup_join(first_hops, longest_lists, "id").filter(
        F.col("via") != F.col("longest.via")
    )
    partial_counts = (
        _expand_adjacency_lists(other_hops, chunks)
        .groupBy(*_PAIR_COLUMNS, "longest.via")
        .count()
    )
    n_via = F.col("count") + F.col("position").isNotNull().cast("int")
    total_counts = partial_counts.join(
        adjacency, ["via", "suggested_id"], "left"
    ).select(*_PAIR_COLUMNS, n_via.alias("n_via"))
    prefix_cols = {
        "via": F.col("longest.via"),
        "length": F.least("longest.length", F.col("n_followed") + k + 1),
    }
    prefix_pairs = _expand_adjacency_lists(
        longest_lists.withColumns(prefix_cols), chunks
    ).select(*_PAIR_COLUMNS, F.lit(1))
    return (
        total_counts.union(prefix_pairs)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.max("n_via").alias("n_via"))
    )


def _expand_adjacency_lists(first_hops: DataFrame, chunks: DataFrame) -> DataFrame:
    """Pair each ``id`` with the first ``length`` entries in the adjacency list of ``via``."""
    chunk_indices = F.explode(
        F.sequence(F.lit(0), F.floor((F.col("length") - 1) / _CHUNK_SIZE))
    )
    chunked_hops = first_hops.filter(F.col("length") > 0).withColumn(
        "number", chunk_indices
    )
    slice_length = (
        F.least(F.col("length") - F.col("number") * _CHUNK_SIZE, F.lit(_CHUNK_SIZE))
        .cast("int")
        .alias("wanted")
    )
    joined = lookup_join(
        chunked_hops.select(
            "id", "longest", F.struct("via", "number").alias("run"), slice_length
        ),
        chunks,
        "run",
    )
    return joined.select(
        "id",
        "longest",
        F.explode(F.slice("members", 1, F.col("wanted"))).alias("suggested_id"),
    )
