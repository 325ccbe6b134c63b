"""End-to-end job that generates all social graph text reports from people and likes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.graph import Graph
from clickloom.plans.social import network, reports
from clickloom.storage.folders import create_run_folder
from clickloom.storage.outputs import JobResult, write_table
from clickloom.storage.scratch import materialize


def report_social_graph(people: DataFrame, likes: DataFrame, output: str) -> JobResult:
    """Write the ``profiles`` table (one row per person) and the seven text ``reports``.

    ``people`` is scanned once and ``likes`` twice: to compute degrees, and to join people to both ends of each edge.
    """
    vertices = materialize(
        network.with_degree_balance(network.social_graph(people, likes)).vertices
    )
    triplets = materialize(Graph(vertices, likes).triplets(["name", "age"]))
    folder = create_run_folder(people.sparkSession, output)
    profiles = write_table(
        network.build_person_profiles(vertices, triplets), f"{folder}/profiles"
    )
    lines = reports.render_profile_reports(profiles).unionByName(
        reports.render_like_report(network.filter_positive_likes(triplets))
    )
    reports.write_reports(lines, f"{folder}/reports")
    oldest_follower_id = F.col("oldest.id").alias("oldest_follower_id")
    columns = (
        "id",
        "name",
        "age",
        "in_deg",
        "out_deg",
        "balanced",
        oldest_follower_id,
        "mean_follower_age",
        "component",
    )
    return JobResult(folder, profiles.select(*columns))
