"""Batch jobs that aggregate raw page-view logs and write page totals as text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.errors import BadLineError
from clickloom.operators.ranking import number_sorted
from clickloom.plans.traffic.totals import total_views
from clickloom.plans.traffic.validation import line_validation_error
from clickloom.sources.log_table import register_log_table, run_script
from clickloom.sources.pagecounts import ENGLISH, parse_pagecounts
from clickloom.sources.text_files import TextFiles, file_name
from clickloom.storage.folders import create_run_folder, read_text, write_text
from clickloom.storage.outputs import JobResult, write_lines
from clickloom.storage.scratch import Snapshot, cached

# Format strings for the text outputs: page name, then views.
TOTALS_LINE_FORMAT = "(%s,%s)"
RANKING_LINE_FORMAT = "[%s,%s]"

LOG_TABLE = "page_view_log"
DDL_FILE = "table.sql"

RANKING_SQL = """
    SELECT page_name, sum(page_views) AS views
    FROM IDENTIFIER(:table)
    WHERE project_code = :project
    GROUP BY page_name
    ORDER BY views DESC, page_name
"""

HOURLY_TRAFFIC_SQL = """
    SELECT dt, project_code, count(*) AS n_lines, sum(page_views) AS views, sum(bytes) AS total_bytes,
           max(page_views) AS max_views
    FROM IDENTIFIER(:table)
    GROUP BY dt, project_code
"""


def sum_page_views(
    logs: TextFiles, output: str, project: str = ENGLISH, strict: bool = False
) -> JobResult:
    """Write a project's views per page as text to ``totals``, and invalid lines as Parquet to ``quarantine``.

    If ``strict`` is true, any invalid line raises :class:`BadLineError` and no output is written.
    """
    parsed = parse_pagecounts(logs.lines()).filter(
        F.col("short") | (F.col("project_code") == project)
    )
    is_invalid = F.col("problem").isNotNull()
    # Give each invalid line a unique grouping key so that a single scan produces both outputs.
    quarantine_keys = (
        F.when(is_invalid, F.col(name)).alias(name) for name in ("path", "row", "line")
    )
    grouped = parsed.withColumn("problem", line_validation_error(project)).groupBy(
        "page_name", "problem", *quarantine_keys
    )
    snapshot = Snapshot(grouped.agg(total_views()), n_bad=F.count("problem"))
    invalid_lines = snapshot.rows.filter(is_invalid).select(
        file_name(), "line", "problem"
    )
    if strict and snapshot.measures["n_bad"]:
        example = invalid_lines.first()
        raise BadLineError(
            f"{snapshot.measures['n_bad']} bad lines, such as {example.line!r} in {example.file_name}"
        )

    run_dir = create_run_folder(logs.spark, output)
    invalid_lines.write.parquet(f"{run_dir}/quarantine")
    totals = snapshot.rows.filter(~is_invalid).select("page_name", "views")
    write_lines(
        totals,
        f"{run_dir}/totals",
        TOTALS_LINE_FORMAT,
        F.coalesce("page_name", F.lit("")),
        "views",
    )
    return JobResult(run_dir, totals)


def rank_pages_by_sql(
    logs: TextFiles, output: str, project: str = ENGLISH, table_name: str = LOG_TABLE
) -> JobResult:
    """Register the logs as ``table_name`` and write a project's pages as text to ``ranking``, by descending views.

    The table stays registered for later queries, and its DDL is saved to ``table.sql`` for use in other sessions.
    Malformed lines do not fail the job: unparseable counts become null.
    """
    ddl = register_log_table(logs, table_name)
    with cached(
        logs.spark.sql(RANKING_SQL, {"table": table_name, "project": project})
    ) as sorted_totals:
        ranking = number_sorted(sorted_totals).select("position", "page_name", "views")
        run_dir = create_run_folder(logs.spark, output)
        write_lines(
            sorted_totals,
            f"{run_dir}/ranking",
            RANKING_LINE_FORMAT,
            "page_name",
            "views",
        )
    write_text(logs.spark, f"{run_dir}/{DDL_FILE}", ddl)
    return JobResult(run_dir, ranking)


def aggregate_hourly_traffic(
    spark: SparkSession, ddl_dir: str, table_name: str = LOG_TABLE
) -> DataFrame:
    """Register ``table_name`` from the DDL saved in ``ddl_dir`` and aggregate its rows by hour and project."""
    run_script(spark, read_text(spark, f"{ddl_dir}/{DDL_FILE}"))
    return spark.sql(HOURLY_TRAFFIC_SQL, {"table": table_name})
