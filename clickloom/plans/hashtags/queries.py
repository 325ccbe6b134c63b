"""Hashtag queries over a data folder's ``statuses`` table. Streaming queries replay it in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.plans.hashtags import archive, trends
from clickloom.plans.hashtags.jobs import Trending, live_trending
from clickloom.plans.hashtags.restatement import restate_windows
from clickloom.plans.hashtags.slides import TOP_TAG_SCHEMA, TopTagsSink
from clickloom.plans.links.pages import extract_pages
from clickloom.sources.articles import parse_articles
from clickloom.sources.tables import read_table
from clickloom.storage.scratch import materialize, resolve_output_path
from clickloom.streaming.replay import Replay


def trending_hashtags_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count tags in two-minute windows that slide every 30 seconds, and write a text folder per slide.

    Shows which topics are trending at any moment. Each slide's ten most frequent tags are logged when it completes.
    """
    replay = _build_status_replay(spark, data_dir)
    trending = Trending(replay.stream, resolve_output_path(spark, output, "trending"))
    replay.feed(trending.job)
    trending.job.flush()
    return trending.table.read()


def trending_hashtags_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the stored window counts of a stream that is stopped with windows open and resumed from its checkpoint.

    The counts match those of an uninterrupted run, so the job can be stopped for a deployment at any time.
    """
    replay = _build_status_replay(spark, data_dir)
    job = trends.build_arrival_windows_job(
        replay.stream, resolve_output_path(spark, output, "restarted-windows")
    )
    replay.feed(job)
    job.flush()
    return job.table.read()


def live_feed_trending_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count tags in processing-time windows, stopping the streaming query once it has consumed every message.

    Suits feeds without reliable timestamps. The windows depend on when the job runs; each tag's total does not.
    """
    replay = _build_status_replay(spark, data_dir)
    trending = live_trending(
        replay.stream, resolve_output_path(spark, output, "live-trending")
    )
    query = trending.job.start()
    try:
        for _ in replay.deliveries():
            query.processAllAvailable()
    finally:
        query.stop()
    trending.job.flush()
    return trending.table.read()


def hashtag_top_ten(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the ten most frequent tags of every slide.

    Each list is passed to a callback when its slide completes, which provides a hook for dashboards.
    """
    return _rank_ten_tags(spark, data_dir, output, ascending=False)


def hashtag_rarest_ten(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the ten least frequent tags of every slide.

    Useful for finding misspellings and spam tags in the long tail.
    """
    return _rank_ten_tags(spark, data_dir, output, ascending=True)


def hashtag_event_time_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count tags in event-time windows, quarantining messages with unreliable timestamps.

    Assigns late messages to the correct window, and prevents one skewed clock from advancing the watermark too far.
    """
    replay = _build_status_replay(spark, data_dir)
    folder = resolve_output_path(spark, output, "event-time-windows")
    windows_job = trends.build_event_time_windows_job(replay.stream, folder)
    quarantine_job = trends.build_clock_skew_quarantine_job(
        replay.stream, f"{folder}/untimely", f"{folder}/untimely-checkpoint"
    )
    replay.feed(windows_job, quarantine_job)
    windows_job.flush()
    return windows_job.table.read()


def hashtag_running_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return every tag's all-time count and its first-seen and last-seen times.

    Distinguishes new tags from recurring ones. Tags never expire.
    """
    replay = _build_status_replay(spark, data_dir, min_deliveries=3)
    job = trends.build_running_totals_job(
        replay.stream, resolve_output_path(spark, output, "tag-totals")
    )
    replay.feed(job)
    return job.table.read()


def hashtag_surges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the tags used at least five times in a window, and three times as often as in the previous two minutes.

    Detects sudden spikes without alerting on consistently popular tags.
    """
    replay = _build_status_replay(spark, data_dir)
    job = trends.growth_job(
        replay.stream, resolve_output_path(spark, output, "tag-growth")
    )
    replay.feed(job)
    return trends.surges(job.table.read())


def approx_window_tag_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each window's tag occurrence count, with approximate distinct counts of tags and their authors.

    Many occurrences from few authors indicate spam rather than a trend.
    """
    replay = _build_status_replay(spark, data_dir)
    job = trends.reach_job(
        replay.stream, resolve_output_path(spark, output, "tag-reach")
    )
    replay.feed(job)
    return trends.reach_estimates(job.table.read())


def hashtag_page_mentions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each encyclopedia page's hashtag mention count and latest mention time.

    Links topics in the feed to their articles. Tag matching is case-insensitive here.
    """
    replay = _build_status_replay(spark, data_dir)
    pages = materialize(
        extract_pages(parse_articles(read_table(spark, data_dir, "article_lines")))
    )
    job = trends.build_page_mentions_job(
        replay.stream, pages, resolve_output_path(spark, output, "page-mentions")
    )
    replay.feed(job)
    return job.table.read()


def status_stream_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the status stream and return the deduplicated table.

    Feeds can redeliver messages. Keeping only the first delivery gives batch jobs a table that needs no deduplication.
    """
    replay = _build_status_replay(spark, data_dir, min_deliveries=3)
    folder = resolve_output_path(spark, output, "status-archive")
    replay.feed(
        archive.archive_job(replay.stream, f"{folder}/table", f"{folder}/checkpoint")
    )
    return archive.read_archive(spark, f"{folder}/table")


def status_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every token's occurrences and the statuses that contain it.

    Gives the feed's vocabulary. Far more occurrences than statuses indicate that a token is being repeated.
    """
    return archive.token_counts(read_table(spark, data_dir, "statuses"))


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each pair of tags co-occurs in a message.

    Finds related topics. Each row includes both tags' individual counts, for computing lift or overlap.
    """
    return archive.tag_pairs(read_table(spark, data_dir, "statuses"))


def hashtag_window_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill and return the stored windows from the archive, including late messages and excluding duplicates.

    The stream favours low latency; this batch job corrects its windows afterwards and ranks all their tags.
    """
    folder = resolve_output_path(spark, output, "backfill")
    table = trends.open_windows_table(
        spark, folder, "tag STRING, n BIGINT, position BIGINT"
    )
    archive.backfill_windows(read_table(spark, data_dir, "statuses"), table)
    return table.read()


def hashtag_restatement_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restate the stream's slides, which list the rarest tags first, by event time and return the corrections.

    Downstream consumers can apply these changes incrementally instead of reloading all the slides.
    """
    replay = _build_status_replay(spark, data_dir)
    trending = Trending(
        replay.stream, resolve_output_path(spark, output, "restatement"), ascending=True
    )
    replay.feed(trending.job)
    trending.job.flush(final=True)
    return restate_windows(
        read_table(spark, data_dir, "statuses"), trending.table, trending.slides
    )


def _build_status_replay(
    spark: SparkSession, data_dir: str, min_deliveries: int = 2
) -> Replay:
    return Replay.of_statuses(read_table(spark, data_dir, "statuses"), min_deliveries)


def _rank_ten_tags(
    spark: SparkSession, data_dir: str, output: str | None, ascending: bool
) -> DataFrame:
    replay = _build_status_replay(spark, data_dir)
    folder = resolve_output_path(spark, output, "top-tags")
    table = trends.open_windows_table(spark, f"{folder}/lists", TOP_TAG_SCHEMA)
    job = trends.build_arrival_windows_job(
        replay.stream, folder, [TopTagsSink(ascending=ascending, table=table)]
    )
    replay.feed(job)
    job.flush()
    return table.read()
