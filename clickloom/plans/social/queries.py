"""Social graph queries over the ``people`` and ``likes`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators.components import connected_components
from clickloom.operators.graph import Graph
from clickloom.operators.neighborhoods import two_hop_audience
from clickloom.operators.pagerank import pagerank
from clickloom.operators.triangles import triangle_counts
from clickloom.plans.social import jobs, network, reports, suggestions
from clickloom.sources.tables import read_table
from clickloom.storage.outputs import write_table
from clickloom.storage.scratch import materialize, resolve_output_path


def social_graph_report_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each person's degrees, follower statistics and connected component among people aged 30 or older.

    A single run produces the DataFrame for downstream jobs and writes human-readable text reports.
    """
    return jobs.report_social_graph(
        *_read_tables(spark, data_dir),
        resolve_output_path(spark, output, "social-report")
    ).rows


def build_social_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and save the social graph, and return its vertices.

    Ids that appear only in ``likes`` are added as vertices with ``known`` set to false to avoid dangling edges.
    """
    return (
        _build_graph(spark, data_dir)
        .with_all_ends()
        .save(resolve_output_path(spark, output, "social-graph"))
        .vertices
    )


def like_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likes with the name and age of both endpoints.

    The edges are denormalised so they can be read without further joins. Only positive-weight likes are included.
    """
    return network.get_like_triplets(_build_graph(spark, data_dir))


def person_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's in-degree (likes received) and out-degree (likes given).

    The ``balanced`` flag is true when the two are equal.
    """
    people = network.with_degree_balance(_build_graph(spark, data_dir)).vertices
    return people.select("id", "name", "in_deg", "out_deg", "balanced")


def social_report_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the age, popularity and degree balance reports as text, and return their lines.

    Provides a human-readable alternative to the tabular output.
    """
    lines = reports.render_degree_reports(
        materialize(network.with_degree_balance(_build_graph(spark, data_dir)).vertices)
    )
    reports.write_reports(
        lines, resolve_output_path(spark, output, "social-report-lines")
    )
    return lines


def oldest_follower_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's oldest follower, if any.

    People with no follower of known age are retained, so downstream joins do not drop them.
    """
    return network.find_oldest_followers(_build_graph(spark, data_dir))


def follower_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return follower age statistics for each person with at least one follower.

    Describes the age profile of each person's audience.
    """
    return network.compute_follower_stats(_build_graph(spark, data_dir)).drop("oldest")


def older_subgraph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the subgraph induced by people aged 30 or older, and return its edges.

    The saved subgraph can be loaded and analysed like any other graph.
    """
    return (
        network.older_subgraph(_build_graph(spark, data_dir))
        .save(resolve_output_path(spark, output, "older-subgraph"))
        .edges
    )


def mutual_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of people who like each other.

    Reciprocal likes are the best proxy for friendship in this dataset.
    """
    return network.find_mutual_likes(read_table(spark, data_dir, "likes"))


def social_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's connected component and its size.

    Separates the giant component from smaller components and isolated vertices.
    """
    return connected_components(_build_graph(spark, data_dir).with_all_ends())


def strong_like_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the connected components formed by strong likes.

    Low-weight edges connect almost every vertex, so excluding them reveals tightly connected communities.
    """
    return network.summarize_strong_communities(_build_graph(spark, data_dir))


def social_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's PageRank after five iterations.

    Measures influence: an edge contributes more when its source has a high rank and a low out-degree.
    """
    return pagerank(_build_graph(spark, data_dir).with_all_ends()).select(
        "id", "name", "pagerank"
    )


def follower_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest-path hop count from each person to the most liked person.

    Shows how many hops a message from the hub needs to reach each person, and who is unreachable.
    """
    return network.count_hops_to_most_liked(_build_graph(spark, data_dir))


def approx_two_hop_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact follower count and estimated two-hop audience size for each person with followers.

    Estimates, to within a few percent, the reach of a message that every follower reshares.
    """
    return two_hop_audience(read_table(spark, data_dir, "likes"))


def social_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's neighbour count, triangle count and local clustering coefficient.

    Distinguishes tightly connected groups from audiences whose members are not connected to each other.
    """
    return triangle_counts(_build_graph(spark, data_dir).with_all_ends())


def follow_suggestions_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a table of each person's top ten follow suggestions, drawn from followees of followees.

    Suggestions are precomputed so that serving them only requires a lookup.
    """
    suggestions_df = suggestions.follow_suggestions(_build_graph(spark, data_dir))
    return write_table(
        suggestions_df, resolve_output_path(spark, output, "follow-suggestions")
    )


def _read_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "people"), read_table(spark, data_dir, "likes")


def _build_graph(spark: SparkSession, data_dir: str) -> Graph:
    return network.social_graph(*_read_tables(spark, data_dir))
