"""Streaming hashtag jobs. Every occurrence is counted, including repeats within a message and redeliveries.

Rows may arrive out of order; ``disorder`` is the watermark delay. A window closes once the watermark reaches its end,
and late rows are then applied as corrections. A longer delay means more state and fewer corrections.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.messages import is_hashtag, tokens
from clickloom.functions.sketches import distinct_sketch
from clickloom.functions.text import lower_case
from clickloom.functions.times import add_seconds
from clickloom.storage.keyed_table import KeyedTable
from clickloom.storage.outputs import write_once
from clickloom.streaming.job import Sink, StreamJob, UpsertJob
from clickloom.streaming.windows import (
    SlidingWindow,
    WindowAggregate,
    WindowCountJob,
    WindowJob,
)

# Trends use a two-minute window that slides every 30 seconds.
TREND_WINDOW = SlidingWindow(length=120, slide=30)

NO_WATERMARK_DELAY = "0 seconds"

# A sender's timestamp is trusted if it is within this many seconds of the arrival time.
MAX_CLOCK_SKEW_SECONDS = 300

_REACH_PRECISION = 14


def explode_hashtags(statuses: DataFrame, *columns: str) -> DataFrame:
    """Return a row with ``columns`` and ``tag`` for every hashtag occurrence in a table or stream."""
    return statuses.select(
        *columns, F.explode(tokens(F.col("text"))).alias("tag")
    ).filter(is_hashtag(F.col("tag")))


def open_windows_table(
    spark: SparkSession, path: str, value_schema: str = "tag STRING, n BIGINT"
) -> KeyedTable:
    """Open a table keyed by ``window_start``, where upserting a window replaces all of its existing rows."""
    return KeyedTable(
        spark,
        path,
        f"window_start TIMESTAMP, window_end TIMESTAMP, {value_schema}",
        ["window_start"],
    )


def build_arrival_windows_job(
    statuses: DataFrame,
    folder: str,
    sinks: Sequence[Sink] = (),
    window: SlidingWindow = TREND_WINDOW,
    disorder: str = NO_WATERMARK_DELAY,
) -> WindowCountJob:
    """Build a job that counts tags in sliding windows over ``received_at``."""
    aggregate = WindowAggregate.counting("received_at", window, "tag")
    return WindowCountJob.of(
        statuses,
        _make_hashtag_transform("received_at"),
        aggregate,
        disorder,
        folder,
        sinks,
    )


def build_event_time_windows_job(
    statuses: DataFrame,
    folder: str,
    sinks: Sequence[Sink] = (),
    window: SlidingWindow = TREND_WINDOW,
    tolerance: int = MAX_CLOCK_SKEW_SECONDS,
) -> WindowCountJob:
    """Build a job that counts tags in sliding windows over ``created_at``.

    Rows outside the clock skew tolerance are dropped before watermarking, so one bad timestamp cannot close windows
    early. Valid rows can be out of order by up to twice the tolerance, so that is used as the watermark delay.
    """
    valid_statuses = statuses.filter(_is_within_clock_tolerance(tolerance))
    aggregate = WindowAggregate.counting("created_at", window, "tag")
    return WindowCountJob.of(
        valid_statuses,
        _make_hashtag_transform("created_at"),
        aggregate,
        f"{2 * tolerance} seconds",
        folder,
        sinks,
    )


def build_clock_skew_quarantine_job(
    statuses: DataFrame,
    folder: str,
    checkpoint: str,
    tolerance: int = MAX_CLOCK_SKEW_SECONDS,
) -> StreamJob:
    """Build a job that writes rows dropped by :func:`build_event_time_windows_job` to ``folder``, a table per batch."""
    invalid_statuses = statuses.filter(~_is_within_clock_tolerance(tolerance))
    return StreamJob(
        invalid_statuses,
        "append",
        [lambda batch, label: write_once(batch, folder, label)],
        checkpoint,
    )


def build_running_totals_job(statuses: DataFrame, folder: str) -> UpsertJob:
    """Build a job that upserts each tag's running count and its first and last arrival times."""
    grouped_by_tag = explode_hashtags(statuses, "received_at").groupBy("tag")
    totals = grouped_by_tag.agg(
        F.count("*").alias("n"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
    return UpsertJob.of(totals, ["tag"], folder)


def growth_job(
    statuses: DataFrame,
    folder: str,
    window: SlidingWindow = TREND_WINDOW,
    disorder: str = NO_WATERMARK_DELAY,
) -> WindowJob:
    """Build a job that counts each tag in the current (``n``) and preceding (``previous_n``) window.

    Aggregating both as halves of one double-length window avoids a stream-stream self-join.
    """
    in_current_window = F.col("received_at") >= add_seconds(
        F.col("window.start"), window.length
    )
    count_exprs = {
        "n": F.count_if(in_current_window),
        "previous_n": F.count_if(~in_current_window),
    }
    growth = WindowAggregate(
        "received_at",
        SlidingWindow(2 * window.length, window.slide),
        ["tag"],
        count_exprs,
    )
    return WindowJob.of(
        statuses, _make_hashtag_transform("received_at"), growth, disorder, folder
    )


def surges(
    growth: DataFrame,
    factor: int = 3,
    min_uses: int = 5,
    window: SlidingWindow = TREND_WINDOW,
) -> DataFrame:
    """Filter :func:`growth_job` output to counts of at least ``min_uses`` that grew at least ``factor`` times."""
    surging_tags = growth.filter(
        (F.col("n") >= min_uses) & (F.col("n") >= factor * F.col("previous_n"))
    )
    return surging_tags.withColumn(
        "window_start", add_seconds(F.col("window_start"), window.length)
    )


def reach_job(
    statuses: DataFrame,
    folder: str,
    window: SlidingWindow = TREND_WINDOW,
    disorder: str = NO_WATERMARK_DELAY,
) -> WindowJob:
    """Build a job that stores each window's exact tag occurrence count and HLL sketches of ``tags`` and ``authors``."""
    source_columns = {"tags": "tag", "authors": "author_id"}
    sketches = {
        name: distinct_sketch(F.col(column), _REACH_PRECISION)
        for name, column in source_columns.items()
    }
    merge_exprs = {name: F.hll_union_agg(name) for name in sketches}
    reach = WindowAggregate(
        "received_at", window, [], {"n_uses": F.count("*"), **sketches}, merge_exprs
    )
    return WindowJob.of(
        statuses,
        _make_hashtag_transform("received_at", "author_id"),
        reach,
        disorder,
        folder,
    )


def reach_estimates(reach: DataFrame) -> DataFrame:
    """Replace the sketches in :func:`reach_job` output with the estimates ``approx_tags`` and ``approx_authors``."""
    sketch_columns = ("tags", "authors")
    return reach.withColumns(
        {f"approx_{name}": F.hll_sketch_estimate(name) for name in sketch_columns}
    ).drop(*sketch_columns)


def build_page_mentions_job(
    statuses: DataFrame, pages: DataFrame, folder: str
) -> UpsertJob:
    """Build a job that upserts mention counts per page, matching lowercased tags without the ``#`` to ``page_key``.

    Tags are aggregated before the join, so even a hot key contributes only one row.
    """
    join_key = F.substr(lower_case(F.col("tag")), F.lit(2)).alias("page_key")
    grouped_by_page = explode_hashtags(statuses, "received_at").groupBy(join_key)
    mentions = grouped_by_page.agg(
        F.count("*").alias("n_mentions"), F.max("received_at").alias("last_seen")
    )

    def join_pages(updates: DataFrame) -> DataFrame:
        return updates.join(pages, "page_key").select(
            "page_key", "title", "n_mentions", "last_seen"
        )

    return UpsertJob.of(mentions, ["page_key"], folder, finish=join_pages)


def _make_hashtag_transform(*columns: str) -> Callable[[DataFrame], DataFrame]:
    return lambda statuses: explode_hashtags(statuses, *columns)


def _is_within_clock_tolerance(tolerance: int) -> Column:
    received_at = F.col("received_at")
    in_range = F.col("created_at").between(
        add_seconds(received_at, -tolerance), add_seconds(received_at, tolerance)
    )
    return F.coalesce(in_range, F.lit(False))
