"""Restarts, replays, late rows and the outputs of the streaming jobs. All messages are made up for the tests."""

import json
import os
import queue
import time
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clickloom import settings
from clickloom.plans.hashtags import archive, trends
from clickloom.plans.hashtags.jobs import Trending, live_trending
from clickloom.plans.hashtags.queries import live_feed_trending_job
from clickloom.plans.hashtags.restatement import restate_windows
from clickloom.plans.hashtags.slides import Slide, TopTagsSink
from clickloom.plans.hashtags.sql import RUNNING_TAG_TOTALS
from clickloom.plans.traffic.incremental import running_totals_job
from clickloom.sources.statuses import (
    read_message_stream,
    read_status_stream,
    with_heartbeat,
)
from clickloom.sources.text_files import TextFiles
from clickloom.streaming.windows import SlidingWindow, is_correction, count_by_window
from tests.support import (
    make_arrow_table,
    assert_same_table,
    make_timestamp,
    fail,
    read_file_contents,
    make_dataframe,
    run_sql,
    session_options,
    text_lines,
    collect_sorted_rows,
    write_files,
)


def status(
    status_id: int, received: float, text: str, created: float | None = None
) -> tuple:
    return (
        status_id,
        make_timestamp(received),
        make_timestamp(received if created is None else created),
        1,
        text,
    )


STATUSES_BEFORE_STOP = [
    status(1, 0, "#a #a #b"),
    status(2, 29, "#A x#no  #"),
    status(3, 30, "#a #b,"),
]
STATUSES_AFTER_STOP = [status(4, 30, "#b,"), status(5, 120, "#b")]


class StatusFileSource:
    """A streaming source backed by a folder of Parquet status files."""

    def __init__(self, spark, folder: Path):
        folder.mkdir()
        self._folder = folder
        self.stream = read_status_stream(spark, str(folder))

    def deliver(self, rows: list[tuple]) -> None:
        pq.write_table(
            make_arrow_table("statuses", rows),
            self._folder / f"{len(list(self._folder.iterdir()))}.parquet",
        )


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_options(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def inbox(spark, tmp_path) -> StatusFileSource:
    return StatusFileSource(spark, tmp_path / "inbox")


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "output"


def compute_batch_counts(spark, rows: list[tuple]):
    hashtags_df = trends.explode_hashtags(
        make_dataframe(spark, "statuses", rows), "received_at"
    )
    return count_by_window(hashtags_df, "received_at", "tag", trends.TREND_WINDOW)


def test_window_state_survives_restart_and_each_slide_is_published_once(
    spark, inbox, output
):
    slides = []
    for batch in (STATUSES_BEFORE_STOP, STATUSES_AFTER_STOP):
        inbox.deliver(batch)
        trending = Trending(inbox.stream, str(output), slides.append)
        trending.job.catch_up()
    trending.job.flush()

    assert_same_table(
        trending.table.read(),
        compute_batch_counts(spark, STATUSES_BEFORE_STOP + STATUSES_AFTER_STOP),
    )
    assert [slide.window_end for slide in slides] == [
        make_timestamp(end) for end in range(30, 241, 30)
    ]
    assert [slide.final for slide in slides] == [True] * 4 + [False] * 4
    assert slides[3] == Slide(
        make_timestamp(120),
        [(3, "#a"), (2, "#b,"), (1, "#"), (1, "#A"), (1, "#b")],
        True,
    )
    assert (
        len(list(output.glob("slides/*")))
        == len(list(output.glob("open_slides/*/*")))
        == 4
    )
    lines = text_lines(output / "slides/window_end=20240101T000200Z")
    assert lines == ["(3,#a)", "(2,#b,)", "(1,#)", "(1,#A)", "(1,#b)"]

    files_before = [
        read_file_contents(output / name)
        for name in ("windows", "slides", "open_slides")
    ]
    restarted_job = Trending(inbox.stream, str(output)).job
    restarted_job.catch_up()
    restarted_job.flush()
    assert [
        read_file_contents(output / name)
        for name in ("windows", "slides", "open_slides")
    ] == files_before


def test_top_tags_are_complete_when_fetched_in_chunks(spark, monkeypatch):
    counts_df = compute_batch_counts(spark, STATUSES_BEFORE_STOP)
    unchunked_slides = []
    chunked_slides = []
    TopTagsSink(unchunked_slides.append)(counts_df, "batch-0")
    monkeypatch.setattr("clickloom.plans.hashtags.slides._ROWS_PER_FETCH", 7)
    TopTagsSink(chunked_slides.append)(counts_df, "batch-0")
    assert len(unchunked_slides) == 5 and chunked_slides == unchunked_slides


def test_flushed_windows_are_corrected_when_input_resumes(spark, inbox, output):
    trending = Trending(inbox.stream, str(output))
    for batch in (STATUSES_BEFORE_STOP, STATUSES_AFTER_STOP):
        inbox.deliver(batch)
        trending.job.catch_up()
        trending.job.flush()
    assert_same_table(
        trending.table.read(),
        compute_batch_counts(spark, STATUSES_BEFORE_STOP + STATUSES_AFTER_STOP),
    )
    assert "(2,#b,)" in text_lines(output / "slides/window_end=20240101T000100Z")


def test_batch_replay_is_idempotent_after_post_write_failure(spark, inbox, output):
    inbox.deliver(STATUSES_BEFORE_STOP + STATUSES_AFTER_STOP)
    with pytest.raises(StreamingQueryException):
        Trending(inbox.stream, str(output), on_slide=fail).job.catch_up()
    published_files = read_file_contents(output / "slides")
    trending = Trending(inbox.stream, str(output))
    trending.job.catch_up()
    trending.job.flush()
    assert published_files and read_file_contents(output / "slides") == published_files
    assert_same_table(
        trending.table.read(),
        compute_batch_counts(spark, STATUSES_BEFORE_STOP + STATUSES_AFTER_STOP),
    )


def test_out_of_order_rows_are_counted_and_trigger_corrections_only_beyond_watermark_delay(
    spark, inbox, output
):
    batches, labels = [
        [status(1, 1000, "#a")],
        [status(2, 800, "#a")],
        [status(3, 750, "#a")],
    ], []
    sinks = [lambda _, label: labels.append(label)]
    job = trends.build_arrival_windows_job(
        inbox.stream, str(output), sinks, disorder="200 seconds"
    )
    for batch_count, batch in enumerate(batches, 1):
        assert not any(map(is_correction, labels))
        inbox.deliver(batch)
        job.catch_up()
        job.flush()
        assert_same_table(
            job.table.read(),
            compute_batch_counts(spark, sum(batches[:batch_count], [])),
        )
    assert any(map(is_correction, labels))


def test_reversed_input_matches_batch_counts_and_slides_when_correction_is_replayed(
    spark, inbox, output
):
    batches = [[status(6, 10**8, "#a")], STATUSES_AFTER_STOP, STATUSES_BEFORE_STOP]
    trending = Trending(inbox.stream, str(output))
    for batch in batches:
        inbox.deliver(batch)
        if batch is STATUSES_BEFORE_STOP:
            with pytest.raises(StreamingQueryException):
                Trending(inbox.stream, str(output), on_slide=fail).job.catch_up()
        trending.job.catch_up()
    trending.job.flush()
    assert_same_table(
        trending.table.read(), compute_batch_counts(spark, sum(batches, []))
    )
    slide_partition = "window_end=20240101T000200Z"
    assert text_lines(output / "slides" / slide_partition) == [
        "(3,#a)",
        "(2,#b,)",
        "(1,#)",
        "(1,#A)",
        "(1,#b)",
    ]
    assert list(map(text_lines, output.glob(f"superseded/*/{slide_partition}"))) == [
        ["(1,#b,)"]
    ]
    assert spark.read.format("statestore").load(trending.job.checkpoint).count() == 4


def test_out_of_order_backlog_is_processed_in_bounded_micro_batches(
    spark, inbox, tmp_path, output
):
    rows = [status(1, 1000, "#a"), status(2, 950, "#a"), status(3, 940, "#a #b")]
    for row in rows:
        inbox.deliver([row])
    with session_options(spark, {settings.BYTES_PER_BATCH.option: 1}):
        job = trends.build_arrival_windows_job(
            read_status_stream(spark, str(tmp_path / "inbox")), str(output)
        )
    job.catch_up()
    job.flush()
    assert len(list(output.glob("checkpoint/sources/0/[0-9]*"))) == len(rows)
    assert_same_table(job.table.read(), compute_batch_counts(spark, rows))


@pytest.mark.parametrize(
    ("build", "report", "values"),
    [
        (trends.growth_job, trends.surges, ("#a", 5, 0)),
        (trends.reach_job, trends.reach_estimates, (6, 2, 1)),
    ],
)
def test_late_rows_are_merged_into_surge_counts_and_sketches(
    inbox, output, build, report, values
):
    job = build(inbox.stream, str(output))
    for batch in (
        [status(1, 0, "#a #a #a"), status(2, 1000, "#b")],
        [status(3, 1, "#a #a #b")],
    ):
        inbox.deliver(batch)
        job.catch_up()
    assert [
        row[2:]
        for row in collect_sorted_rows(report(job.table.read()))
        if row[0] <= make_timestamp(0)
    ] == [values] * 4


def test_files_a_month_older_than_latest_file_are_processed(
    spark, inbox, tmp_path, output
):
    log_stream = TextFiles(spark, write_files(tmp_path / "logs", {})).stream()
    jobs = [
        running_totals_job(log_stream, f"{output}/pages"),
        trends.build_running_totals_job(inbox.stream, f"{output}/tags"),
    ]
    for i, mtime in enumerate([time.time(), time.time() - 31 * 86_400]):
        write_files(tmp_path / "logs", {f"{i}.log": ["x en A 1 0"]})
        inbox.deliver([status(i, 0, "#a")])
        for path in tmp_path.glob(f"*/{i}.*"):
            os.utime(path, (mtime, mtime))
        for job in jobs:
            job.catch_up()
    assert [job.table.read().first()[1] for job in jobs] == [2, 2]


def test_event_time_windows_are_emitted_once_and_clock_skewed_rows_are_quarantined(
    spark, inbox, output
):
    emitted_rows = []
    windows_job = trends.build_event_time_windows_job(
        inbox.stream,
        str(output / "counting"),
        [lambda batch_df, _: emitted_rows.extend(collect_sorted_rows(batch_df))],
    )
    quarantine_job = trends.build_clock_skew_quarantine_job(
        inbox.stream, str(output / "untimely"), str(output / "aside")
    )
    undated_row = (9, make_timestamp(1000), None, 1, "#undated")
    invalid_rows = [
        status(7, 1000, "#future", created=9000),
        status(8, 1000, "#stale", created=699),
        undated_row,
        undated_row,
    ]
    for batch in (
        [status(1, 1000, "#ahead", created=1300), *invalid_rows[:3]],
        [
            status(2, 1000, "#behind", created=700),
            undated_row,
            status(3, 1500, "no tags"),
        ],
    ):
        inbox.deliver(batch)
        windows_job.catch_up()
        quarantine_job.catch_up()
    assert [(row[1], row[2]) for row in emitted_rows] == [
        (make_timestamp(end), "#behind") for end in (720, 750, 780, 810)
    ]
    state_df = spark.read.format("statestore").load(windows_job.checkpoint)
    assert collect_sorted_rows(state_df.select("key.tag").distinct()) == [("#ahead",)]
    assert (
        collect_sorted_rows(spark.read.parquet(f"{output}/untimely/*")) == invalid_rows
    )


@pytest.mark.parametrize(
    ("build", "report"),
    [(trends.growth_job, trends.surges), (trends.reach_job, trends.reach_estimates)],
)
def test_expired_windows_are_evicted_from_state_but_retained_in_table(
    spark, inbox, output, build, report
):
    inbox.deliver([status(1, 0, "#a " * 5), status(2, 1000, "#a " * 5)])
    job = build(inbox.stream, str(output))
    job.catch_up()
    state_df = spark.read.format("statestore").load(job.checkpoint)
    assert collect_sorted_rows(state_df.select(F.min("key.window.end"))) == [
        (make_timestamp(1020),)
    ]
    assert report(job.table.read()).count() == 8


def test_mentions_are_counted_before_their_page_exists(spark, inbox, output):
    for i, pages in enumerate([[], [("sink", "Sink")]]):
        inbox.deliver([status(i, i, "#SINK #other")])
        pages_df = spark.createDataFrame(pages, "page_key STRING, title STRING")
        job = trends.build_page_mentions_job(inbox.stream, pages_df, str(output))
        job.catch_up()
    assert collect_sorted_rows(job.table.read()) == [
        ("sink", "Sink", 2, make_timestamp(1))
    ]


def test_archive_deduplicates_statuses_across_batch_replay_and_late_redelivery(
    spark, inbox, output
):
    job = archive.archive_job(
        inbox.stream, str(output / "table"), str(output / "checkpoint")
    )
    inbox.deliver([status(1, -1, "second"), status(1, -2, "first")])
    with pytest.raises(StreamingQueryException):
        replace(job, sinks=[*job.sinks, fail]).catch_up()
    job.catch_up()
    inbox.deliver([status(1, 10**7, "third"), status(2, 10**7, "first")])
    job.catch_up()
    archived_df = archive.read_archive(spark, str(output / "table"))
    assert collect_sorted_rows(archived_df.select("status_id", "text")) == [
        (1, "first"),
        (2, "first"),
    ]
    partitions = sorted(path.name for path in output.glob("table/received_day=*"))
    assert partitions == ["received_day=2023-12-31", "received_day=2024-04-25"]


def test_archive_deduplication_reads_only_matching_id_range_partitions(
    spark, inbox, output
):
    job = archive.archive_job(
        inbox.stream, str(output / "table"), str(output / "checkpoint")
    )
    inbox.deliver([status(1, 0, "old"), status(5 << 20, 0, "between")])
    job.catch_up()
    # Corrupt these files so that any attempt to read them fails.
    for part_file in [
        *output.glob("table/_ids/id_range=5/*.parquet"),
        *output.glob("table/received_day=*/*.parquet"),
    ]:
        part_file.write_text("not parquet")
    inbox.deliver([status(1, 86_400, "again"), status(9 << 20, 86_400, "new")])
    job.catch_up()
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/table/received_day=2024-01-02").select("text")
    ) == [("new",)]


def test_indexed_but_unwritten_status_is_archived_on_replay(spark, inbox, output):
    job = archive.archive_job(
        inbox.stream, str(output / "table"), str(output / "checkpoint")
    )
    inbox.deliver([status(1, 0, "first")])
    index_df = spark.createDataFrame(
        [(1, make_timestamp(0))], "status_id BIGINT, indexed_at TIMESTAMP"
    )
    index_df.write.parquet(f"{output}/table/_ids/id_range=0")
    job.catch_up()
    assert collect_sorted_rows(
        archive.read_archive(spark, str(output / "table")).select("text")
    ) == [("first",)]


def test_backfill_deletes_windows_that_become_empty(spark, output):
    table = trends.open_windows_table(
        spark, str(output), "tag STRING, n BIGINT, position BIGINT"
    )
    redelivery = status(1, 700, "#added", created=600)
    archive.backfill_windows(make_dataframe(spark, "statuses", [redelivery]), table)
    assert table.read().count() == 4
    archive.backfill_windows(
        make_dataframe(spark, "statuses", [status(1, 0, "no tags"), redelivery]), table
    )
    assert table.read().count() == 0


def test_backfill_overwrites_only_affected_windows(spark, output):
    table = trends.open_windows_table(
        spark, str(output), "tag STRING, n BIGINT, position BIGINT"
    )
    archive.backfill_windows(
        make_dataframe(
            spark, "statuses", [status(1, 0, "#wrong"), status(2, 600, "#kept")]
        ),
        table,
    )
    backfill_df = make_dataframe(
        spark,
        "statuses",
        [status(3, 9000, "#b #a #b", created=0), status(3, 9001, "#again", created=0)],
    )
    for _ in range(2):
        archive.backfill_windows(backfill_df, table)
        window_counts = collect_sorted_rows(
            table.read().groupBy("tag", "n", "position").count()
        )
        assert window_counts == [("#a", 1, 1, 4), ("#b", 2, 0, 4), ("#kept", 1, 0, 4)]


def test_restatement_corrects_counts_and_slides_and_is_idempotent(spark, inbox, output):
    rows = [status(1, 0, "#a #a #b"), status(2, 600, "#b #b", created=0)]
    inbox.deliver(rows)
    trending = Trending(inbox.stream, str(output), ascending=True)
    trending.job.catch_up()
    trending.job.flush(final=True)
    restate_windows(
        make_dataframe(spark, "statuses", rows), trending.table, trending.slides
    )
    corrections = collect_sorted_rows(
        spark.read.parquet(f"{output}/corrections/*/rows")
    )
    assert [row[2:] for row in corrections] == [("#b", "update", 1, 3, 0)] * 4 + [
        ("#b", "delete", 2, 0, 0)
    ] * 4
    assert_same_table(
        trending.table.read(),
        compute_batch_counts(spark, [status(1, 0, "#a #a #b #b #b")]),
    )
    assert list(map(text_lines, output.glob("slides/*"))) == [["(2,#a)", "(3,#b)"]] * 4
    files_before = read_file_contents(output)
    assert (
        restate_windows(
            make_dataframe(spark, "statuses", rows), trending.table, trending.slides
        ).count()
        == 0
    )
    assert read_file_contents(output) == files_before


def test_running_page_totals_count_each_new_file_exactly_once(spark, tmp_path):
    for i, expected in enumerate(
        [[("A", 2, 1), ("B0", 1, 1)], [("A", 4, 2), ("B0", 1, 1), ("B1", 1, 1)]]
    ):
        log_dir = write_files(
            tmp_path / "logs", {f"hour-{i}": ["x en A 2 0", f"x en B{i} 1 0"]}
        )
        job = running_totals_job(
            TextFiles(spark, log_dir).stream(), str(tmp_path / "totals")
        )
        job.catch_up()
        job.catch_up()
        assert collect_sorted_rows(job.table.read()) == expected


def test_heartbeat_closes_windows_when_live_feed_is_idle(spark, tmp_path, output):
    feed_dir = write_files(
        tmp_path / "feed", {"messages": [json.dumps({"text": "#a #b #a"})]}
    )
    slides = queue.Queue()
    feed_stream = with_heartbeat(read_message_stream(spark, "json", feed_dir, {}))
    query = live_trending(
        feed_stream, str(output), slides.put, SlidingWindow(2, 1)
    ).job.start()
    try:
        first_slide = slides.get(timeout=120)
        second_slide = slides.get(timeout=120)
        assert query.isActive
    finally:
        query.stop()
    assert first_slide.tags == second_slide.tags == [(2, "#a"), (1, "#b")]
    assert (
        first_slide.final
        and (second_slide.window_end - first_slide.window_end).total_seconds() == 1
    )


def test_live_job_counts_each_tag_in_four_windows(spark, data_dir):
    counts_df = live_feed_trending_job(spark, data_dir).groupBy("tag").agg(F.sum("n"))
    assert collect_sorted_rows(counts_df) == [
        (tag, 4 * n)
        for tag, n, *_ in collect_sorted_rows(run_sql(RUNNING_TAG_TOTALS, data_dir))
    ]


def test_window_duration_must_be_multiple_of_slide_duration():
    with pytest.raises(ValueError):
        SlidingWindow(100, 30)
