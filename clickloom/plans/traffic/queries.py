"""Page-view queries over the ``pagecounts`` and ``pagecount_lines`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.plans.traffic import estimates, incremental, jobs, totals, validation
from clickloom.sources.log_table import register_log_table, drop_log_table
from clickloom.sources.tables import read_table
from clickloom.sources.text_files import TextFiles, restore_files
from clickloom.storage.folders import write_text
from clickloom.storage.outputs import write_table
from clickloom.storage.scratch import resolve_output_path
from clickloom.streaming.replay import Replay


def page_view_totals_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return total views per English page from the raw log files, and write them as text.

    Runs directly on the raw input. Lines without a valid count go to a quarantine table, so a malformed line does not
    fail the run.
    """
    logs = restore_files(read_table(spark, data_dir, "pagecount_lines"))
    return jobs.sum_page_views(
        logs, resolve_output_path(spark, output, "page-view-totals")
    ).rows


def ranked_pages_sql_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank English pages by views using an external table over the raw log files, and write the ranking as text.

    Lets analysts query the logs by table name without loading them first. Pages with no parseable count rank last, with
    null views.
    """
    logs = restore_files(read_table(spark, data_dir, "pagecount_lines"))
    return jobs.rank_pages_by_sql(
        logs, resolve_output_path(spark, output, "ranked-pages")
    ).rows


def saved_log_table_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate traffic by hour and project after recreating the log table from saved DDL in a new session.

    The table definition persists without a metastore, and the recreated table includes newly arrived files.
    """
    replay = Replay.of_files(read_table(spark, data_dir, "pagecount_lines"))
    output_dir = resolve_output_path(spark, output, "log-table")
    table_name = "saved_page_view_log"
    batches = replay.deliveries()
    next(batches, None)
    ddl = register_log_table(TextFiles(spark, replay.inbox, lf_only=True), table_name)
    write_text(spark, f"{output_dir}/{jobs.DDL_FILE}", ddl)
    drop_log_table(spark, table_name)
    list(batches)
    report = jobs.aggregate_hourly_traffic(spark.newSession(), output_dir, table_name)
    report.write.parquet(f"{output_dir}/hourly")
    return spark.read.schema(report.schema).parquet(f"{output_dir}/hourly")


def stored_page_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all English pages in ``pagecounts`` by total views.

    Every page gets a position, including low-traffic pages.
    """
    return totals.rank_pages(
        totals.sum_views_by_page(read_table(spark, data_dir, "pagecounts"))
    )


def read_pagecounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse each raw log line into a typed row and write the result as a table.

    No rows are dropped, so downstream jobs can decide how to handle those where ``complete`` is false.
    """
    parsed = validation.parse_typed_lines(
        read_table(spark, data_dir, "pagecount_lines")
    )
    return write_table(parsed, resolve_output_path(spark, output, "typed-pagecounts"))


def pagecount_strict_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which raw log files would fail strict validation, and the first invalid line in each.

    Run this before a strict load to find all invalid files at once instead of one failure at a time.
    """
    return validation.summarize_validation_errors(
        read_table(spark, data_dir, "pagecount_lines")
    )


def page_totals_incremental_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the raw log files into the stored daily English page totals and return the updated table.

    Only affected rows are rewritten. Late-arriving lines count towards their event date, and duplicate files are
    skipped.
    """
    table = incremental.open_daily_totals_table(
        spark, resolve_output_path(spark, output, "daily-page-totals")
    )
    table.upsert(
        totals.sum_views_by_day_and_page(read_table(spark, data_dir, "pagecounts"))
    )
    incremental.merge_log_files(table, read_table(spark, data_dir, "pagecount_lines"))
    return table.read()


def streaming_page_view_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the raw log files as a stream and return the stored English page totals.

    Updates the totals without reprocessing old logs. The job stops between batches and resumes from its checkpoint.
    """
    replay = Replay.of_files(
        read_table(spark, data_dir, "pagecount_lines"), min_deliveries=3
    )
    job = incremental.running_totals_job(
        replay.stream, resolve_output_path(spark, output, "running-page-totals")
    )
    replay.feed(job)
    return job.table.read()


def views_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total English page views per day.

    The day is extracted from the log timestamp without validation, so malformed timestamps appear as separate days
    instead of being dropped.
    """
    return totals.views_per_day(read_table(spark, data_dir, "pagecounts"))


def views_per_project_page(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate row counts, views and bytes by project and page, and write the result partitioned by project.

    A single pass covers all projects, and consumers can then read only the partition they need.
    """
    page_totals = totals.aggregate_by_project_and_page(
        read_table(spark, data_dir, "pagecounts")
    )
    return totals.write_project_totals(
        page_totals, resolve_output_path(spark, output, "project-totals")
    )


def project_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's row count, page count, views and share of total traffic.

    Project codes are not normalised, so misspelt and null codes show up as separate rows.
    """
    return totals.summarize_projects(read_table(spark, data_dir, "pagecounts"))


def top_pages_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed pages per project and day.

    Provides a daily popularity ranking for each site.
    """
    return totals.get_top_pages_per_day(read_table(spark, data_dir, "pagecounts"))


def rising_pages_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten English pages with the largest day-over-day increase in views.

    Identifies trending pages that consistently popular pages would outrank on total views.
    """
    return totals.get_rising_pages_per_day(read_table(spark, data_dir, "pagecounts"))


def approx_distinct_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each project's distinct page count, per day and overall.

    Estimates are accurate to about 1% and avoid shuffling page names.
    """
    return estimates.estimate_distinct_pages(read_table(spark, data_dir, "pagecounts"))


def approx_heavy_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find English pages with at least 0.1% of the project's views.

    Identifies pages worth caching without aggregating the long tail. Undercounts by at most 0.025% of total views.
    """
    return estimates.find_heavy_hitter_pages(read_table(spark, data_dir, "pagecounts"))


def approx_page_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of views per page for each project.

    Percentiles describe a typical page better than the mean, which is skewed by a few high-traffic pages.
    """
    return estimates.estimate_page_view_quantiles(
        read_table(spark, data_dir, "pagecounts")
    )
