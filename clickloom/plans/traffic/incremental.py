"""Incremental updates to stored page-view totals as new log files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.skew import lookup_join
from clickloom.plans.traffic.totals import (
    filter_by_project,
    total_views,
    sum_views_by_day_and_page,
)
from clickloom.sources.pagecounts import ENGLISH, parse_pagecounts
from clickloom.storage.keyed_table import KeyedTable
from clickloom.storage.scratch import Snapshot, materialize
from clickloom.streaming.job import UpsertJob

_LEDGER = "merged_files"
_LEDGER_SCHEMA = "file_name STRING, checksum BIGINT"

# Maximum number of distinct days to push down as a filter on the stored table. Batches with more use a full scan.
_MAX_PUSHDOWN_DAYS = 1_000


def open_daily_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of view totals keyed by day and page."""
    return KeyedTable(
        spark, path, "day STRING, page_name STRING, views BIGINT", ["day", "page_name"]
    )


def merge_log_files(
    table: KeyedTable, lines: DataFrame, project: str = ENGLISH
) -> None:
    """Merge log lines (``file_name``, ``line_no``, ``line``) into the daily totals by event date.

    The merge is idempotent: each file's name and content checksum are committed together with the totals, and files
    already recorded are skipped. The checksum distinguishes files that reuse a name such as ``part-00000``.
    """
    merged_files = table.extra(_LEDGER, _LEDGER_SCHEMA)
    file_checksums = lines.groupBy("file_name").agg(
        F.bit_xor(F.xxhash64("line_no", "line")).alias("checksum")
    )
    new_files = Snapshot(
        file_checksums.join(merged_files, merged_files.columns, "left_anti")
    )
    if not new_files.count:
        return
    new_lines = lookup_join(
        lines, new_files.rows.select("file_name"), "file_name", "left_semi"
    )
    batch_totals = materialize(
        sum_views_by_day_and_page(parse_pagecounts(new_lines), project)
    )

    stored_totals = table.read().withColumnRenamed("views", "stored_views")
    days = [
        row.day
        for row in batch_totals.select("day").distinct().take(_MAX_PUSHDOWN_DAYS + 1)
    ]
    if len(days) <= _MAX_PUSHDOWN_DAYS:
        stored_totals = stored_totals.filter(F.col("day").isin(days))
    views = (F.col("views") + F.coalesce("stored_views", F.lit(0))).alias("views")
    updates = batch_totals.join(stored_totals, ["day", "page_name"], "left").select(
        "day", "page_name", views
    )
    table.upsert(updates, extras={_LEDGER: merged_files.unionByName(new_files.rows)})


def running_totals_job(
    lines: DataFrame, output_dir: str, project: str = ENGLISH
) -> UpsertJob:
    """Build a job that upserts cumulative views per page from a stream of log lines."""
    valid_rows = filter_by_project(parse_pagecounts(lines), project).dropna(
        subset=["page_name", "page_views"]
    )
    totals = valid_rows.groupBy("page_name").agg(
        total_views(), F.count("*").alias("n_lines")
    )
    return UpsertJob.of(totals, ["page_name"], output_dir)
