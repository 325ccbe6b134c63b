"""Degree, follower and community metrics for the social graph of people and likes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.operators.components import connected_components
from clickloom.operators.graph import Graph
from clickloom.operators.hops import hops_to
from clickloom.storage.scratch import materialize

# Exclusive lower bounds on edge weight for likes and strong likes.
LIKE_THRESHOLD = 0
STRONG_LIKE_THRESHOLD = 5

# Lower age bound: inclusive for the older subgraph, exclusive for the age report.
OLDER_AGE_THRESHOLD = 30


def social_graph(people: DataFrame, likes: DataFrame) -> Graph:
    """Build a graph with one edge per like. Deduplicate ``people`` by id, assuming duplicate rows are identical."""
    return Graph(people.dropDuplicates(["id"]), likes)


def older_subgraph(graph: Graph, min_age: int = OLDER_AGE_THRESHOLD) -> Graph:
    """Return the subgraph induced by people aged ``min_age`` or older."""
    return graph.subgraph(F.col("age") >= min_age)


def get_like_triplets(graph: Graph) -> DataFrame:
    """Return positive-weight edges with the name and age of both endpoints and a ``strong`` flag."""
    return filter_positive_likes(graph.triplets(["name", "age"]))


def filter_positive_likes(triplets: DataFrame) -> DataFrame:
    """Return the same result as :func:`get_like_triplets` for edges already joined with names and ages."""
    positive_likes = triplets.filter(F.col("weight") > LIKE_THRESHOLD)
    is_strong = _is_strong_like().alias("strong")
    return positive_likes.select(
        "src", "src_name", "src_age", "dst", "dst_name", "dst_age", "weight", is_strong
    )


def with_degree_balance(graph: Graph) -> Graph:
    """Add vertex degrees and a ``balanced`` flag that is true when in-degree equals out-degree."""
    return graph.with_degrees().map_vertices(
        {"balanced": F.col("in_deg") == F.col("out_deg")}
    )


def compute_follower_stats(graph: Graph) -> DataFrame:
    """Aggregate follower statistics for each ``id`` with incoming edges, counting a follower once per edge.

    ``oldest`` is a struct of the oldest follower's ``id``, ``name`` and ``age``, with ties broken by smallest id. It is
    null if no follower has a known age.
    """
    return graph.aggregate_neighbors(["name", "age"], *_follower_agg_exprs())


def find_oldest_followers(graph: Graph) -> DataFrame:
    """Return each person's oldest follower, with null follower columns if there is none."""
    people = (
        graph.with_all_ends()
        .join_vertices(compute_follower_stats(graph).select("id", "oldest"))
        .vertices
    )
    follower_cols = (
        F.col("oldest")[field].alias(f"follower_{field}")
        for field in ("id", "name", "age")
    )
    return people.select("id", "name", *follower_cols)


def build_person_profiles(people: DataFrame, triplets: DataFrame) -> DataFrame:
    """Add follower statistics and the older-subgraph ``component``. ``triplets`` must include names and ages."""
    both_older = (F.col("src_age") >= OLDER_AGE_THRESHOLD) & (
        F.col("dst_age") >= OLDER_AGE_THRESHOLD
    )
    components = connected_components(
        Graph(
            people.filter(F.col("age") >= OLDER_AGE_THRESHOLD),
            triplets.filter(both_older),
        )
    )
    follower_stats = triplets.groupBy(F.col("dst").alias("id")).agg(
        *_follower_agg_exprs()
    )
    summary = follower_stats.select(
        "id", "oldest", F.col("mean_age").alias("mean_follower_age")
    )
    return (
        Graph(people, triplets)
        .join_vertices(summary)
        .join_vertices(components.select("id", "component"))
        .vertices
    )


def find_mutual_likes(likes: DataFrame) -> DataFrame:
    """Find pairs with a positive like in both directions, grouping by the unordered pair to avoid a self-join."""
    src, dst = F.col("src"), F.col("dst")
    is_a_to_b = src < dst
    positive_likes = likes.filter((F.col("weight") > LIKE_THRESHOLD) & (src != dst))
    pairs = positive_likes.groupBy(
        F.least(src, dst).alias("id_a"), F.greatest(src, dst).alias("id_b")
    ).agg(
        F.count_if(is_a_to_b).alias("n_ab"),
        F.count_if(~is_a_to_b).alias("n_ba"),
        (
            F.bool_or(is_a_to_b & _is_strong_like())
            & F.bool_or(~is_a_to_b & _is_strong_like())
        ).alias("both_strong"),
    )
    return pairs.filter((F.col("n_ab") > 0) & (F.col("n_ba") > 0))


def summarize_strong_communities(graph: Graph) -> DataFrame:
    """Return the vertex count, edge count and mean age of each connected component of the strong-like subgraph."""
    strong_graph = graph.filter_edges(_is_strong_like()).with_degrees()
    members = materialize(
        strong_graph.vertices.filter(F.col("in_deg") + F.col("out_deg") > 0).select(
            "id", "age", "out_deg"
        )
    )
    component_members = members.join(
        connected_components(Graph(members, strong_graph.edges)), "id"
    )
    return component_members.groupBy("component").agg(
        F.count("*").alias("n_people"),
        F.sum("out_deg").alias("n_edges"),
        F.avg("age").alias("mean_age"),
    )


def count_hops_to_most_liked(graph: Graph) -> DataFrame:
    """Return each person's hop count to ``hub_id``, the vertex with the highest in-degree (smallest id on ties)."""
    people = materialize(graph.with_degrees().vertices.select("id", "in_deg"))
    hub = people.orderBy(F.desc("in_deg"), "id").first()
    hub_id = hub.id if hub else None
    distances = hops_to(Graph(people, graph.edges), hub_id)
    return distances.select("id", F.lit(hub_id).cast("bigint").alias("hub_id"), "hops")


def _follower_agg_exprs() -> list[Column]:
    age = F.col("src_age")
    negated_age = (-age.cast("bigint")).alias("youth")
    follower = F.struct(
        negated_age,
        F.col("src").alias("id"),
        F.col("src_name").alias("name"),
        age.alias("age"),
    )
    return [
        F.count("*").alias("n_edges"),
        F.count(age).alias("n_aged"),
        F.min(age).alias("min_age"),
        F.max(age).alias("max_age"),
        F.avg(age).alias("mean_age"),
        F.min(F.when(age.isNotNull(), follower)).dropFields("youth").alias("oldest"),
    ]


def _is_strong_like() -> Column:
    return F.col("weight") > STRONG_LIKE_THRESHOLD
