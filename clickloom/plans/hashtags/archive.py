"""Streaming ingestion into the message archive, and batch analyses over it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.messages import hashtags, is_hashtag, tokens
from clickloom.functions.times import utc_date
from clickloom.operators.cooccurrence import cooccurrences
from clickloom.operators.ranking import number_rows_per_group
from clickloom.operators.skew import HotKeys
from clickloom.plans.hashtags.trends import TREND_WINDOW
from clickloom.sources.tables import SCHEMAS, read_parquet_paths
from clickloom.storage import folders
from clickloom.storage.keyed_table import KeyedTable
from clickloom.storage.scratch import Snapshot, materialize
from clickloom.streaming.job import StreamJob
from clickloom.streaming.windows import SlidingWindow, window_bounds, count_by_window

# The archive's id index maps each range of 2 ** 20 consecutive ids to one of _INDEX_FOLDERS partitions.
_RANGE_BITS = 20
_INDEX_FOLDERS = 1024
_INDEX_SCHEMA = "status_id BIGINT, indexed_at TIMESTAMP"


def deduplicate_statuses(statuses: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ``status_id``, keeping ``columns`` from the record with the earliest ``received_at``."""
    earliest = F.min_by(F.struct(*columns), "received_at").alias("earliest")
    return statuses.groupBy("status_id").agg(earliest).select("status_id", "earliest.*")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by :func:`archive_job`. It is empty before the first batch."""
    paths = [path] if folders.exists(spark, path) else []
    return read_parquet_paths(spark, f"{SCHEMAS['statuses']}, received_day DATE", paths)


def archive_job(statuses: DataFrame, path: str, checkpoint: str) -> StreamJob:
    """Build a streaming job that appends each status's first delivery to a table partitioned by ``received_day``.

    Duplicates can arrive arbitrarily late, so ids are checked against an index in the table's folder instead of
    streaming state that could never be evicted. Each batch reads only the index partitions for its own id ranges.
    """
    return StreamJob(
        statuses,
        "append",
        [lambda batch, _: _append_new_statuses(batch, path)],
        checkpoint,
    )


def token_counts(statuses: DataFrame) -> DataFrame:
    """Count every non-empty token's occurrences and the distinct statuses that contain it.

    Texts are shuffled by id before tokenizing, which moves far less data than a row per token and status. A first pass
    detects hot ids with too many tokens for one task, and those are shuffled by id and token instead.
    """
    token = F.col("token")
    regular_texts, hot_texts = _split_off_hot_ids(
        statuses.select("status_id", "text").filter(F.col("text").isNotNull())
    )
    hot_counts = (
        _explode_tokens(hot_texts)
        .groupBy("status_id", token)
        .agg(F.count("*").alias("n"))
    )
    partial_counts = (
        _partial_token_counts(regular_texts).unionByName(hot_counts).filter(token != "")
    )
    counts = partial_counts.groupBy(token).agg(
        F.sum("n").alias("n"), F.count("status_id").alias("n_statuses")
    )
    return counts.select(token, is_hashtag(token).alias("is_tag"), "n", "n_statuses")


def tag_pairs(statuses: DataFrame) -> DataFrame:
    """Count the deduplicated statuses that contain each pair of tags, and those that contain each tag of the pair."""
    tagged = statuses.withColumn("tags", hashtags(F.col("text")))
    return cooccurrences(
        deduplicate_statuses(tagged, "tags"), "tags"
    ).withColumnsRenamed({"a": "tag_a", "b": "tag_b"})


def backfill_windows(
    statuses: DataFrame, table: KeyedTable, window: SlidingWindow = TREND_WINDOW
) -> None:
    """Recompute the ``created_at`` windows that ``statuses`` fall in, and upsert them into ``table``.

    Unlike the stream, this deduplicates statuses and includes all late data. Every tag gets a ``position`` in its
    window. Windows left without tags are deleted, and stored windows not covered by ``statuses`` are unchanged.
    """
    ranked = number_rows_per_group(
        recount_windows(statuses, window), "window_start", [F.desc("n"), "tag"]
    )
    slides = statuses.select(
        F.window("created_at", f"{window.slide} seconds")["start"].alias("slide")
    ).distinct()
    table.upsert(
        ranked, deleted=slides.select(window.over("slide")).select(*window_bounds())
    )


def recount_windows(
    statuses: DataFrame, window: SlidingWindow = TREND_WINDOW
) -> DataFrame:
    """Count tags per ``created_at`` window, using only the first delivery of each status."""
    tagged = deduplicate_statuses(
        statuses.withColumn("tags", hashtags(F.col("text"))), "created_at", "tags"
    )
    return count_by_window(
        tagged.select("created_at", F.explode("tags").alias("tag")),
        "created_at",
        "tag",
        window,
    )


def _explode_tokens(texts: DataFrame) -> DataFrame:
    return texts.select("status_id", F.explode(tokens(F.col("text"))).alias("token"))


def _split_off_hot_ids(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows of regular ids and those of hot ids, which have very many tokens. The hot id list is capped."""
    hot_ids = HotKeys.find(_explode_tokens(texts), "status_id").pieces
    if hot_ids is None:
        return texts, texts.limit(0)
    join_condition = texts["status_id"].eqNullSafe(hot_ids["status_id"])
    return texts.join(hot_ids, join_condition, "left_anti"), texts.join(
        hot_ids, join_condition, "left_semi"
    )


def _partial_token_counts(texts: DataFrame) -> DataFrame:
    """For each status, emit a row per token occurrence (``n`` = 1, null id) and per distinct token (``n`` = 0, id)."""
    tokenized = texts.groupBy("status_id").agg(
        tokens(F.concat_ws(" ", F.collect_list("text"))).alias("tokens")
    )
    all_then_distinct = F.posexplode(
        F.concat("tokens", F.array_distinct("tokens"))
    ).alias("position", "token")
    exploded = tokenized.withColumn("n_uses", F.size("tokens")).select(
        "status_id", "n_uses", all_then_distinct
    )
    is_occurrence = F.col("position") < F.col("n_uses")
    return exploded.select(
        F.when(~is_occurrence, F.col("status_id")).alias("status_id"),
        "token",
        is_occurrence.cast("int").alias("n"),
    )


def _append_new_statuses(batch: DataFrame, path: str) -> None:
    """Add a batch's new statuses to the id index, then append them to the archive.

    The job can fail between the two writes. To keep retries idempotent, a record already indexed with the same arrival
    time is checked against its ``received_day`` partition of the archive, and appended only if it is missing.
    """
    spark = batch.sparkSession
    index_paths = (
        f"{path}/_ids/id_range={row.id_range}"
        for row in batch.select(_id_range_partition()).distinct().collect()
    )
    index = read_parquet_paths(
        spark,
        _INDEX_SCHEMA,
        [folder for folder in index_paths if folders.exists(spark, folder)],
    )
    incoming = deduplicate_statuses(
        batch, "received_at", "created_at", "author_id", "text"
    ).join(index, "status_id", "left")
    is_new = F.col("indexed_at").isNull()
    day = utc_date(F.col("received_at"))
    candidates = Snapshot(
        incoming.filter(
            is_new | (F.col("indexed_at") == F.col("received_at"))
        ).withColumn("received_day", day),
        first_day=F.min(F.when(~is_new, F.col("received_day"))).cast("string"),
        last_day=F.max(F.when(~is_new, F.col("received_day"))).cast("string"),
    )
    index_entries = candidates.rows.filter(is_new).select(
        "status_id", F.col("received_at").alias("indexed_at"), _id_range_partition()
    )
    index_entries.hint("rebalance", "id_range").write.mode("append").partitionBy(
        "id_range"
    ).parquet(f"{path}/_ids")

    to_append = candidates.rows.drop("indexed_at")
    days = (candidates.measures["first_day"], candidates.measures["last_day"])
    if all(days):
        archived = read_archive(spark, path).filter(
            F.col("received_day").between(*days)
        )
        retried_ids = materialize(candidates.rows.filter(~is_new).select("status_id"))
        to_append = to_append.join(
            archived.join(retried_ids, "status_id", "left_semi"),
            "status_id",
            "left_anti",
        )
    to_append.write.mode("append").partitionBy("received_day").parquet(path)
    candidates.discard()


def _id_range_partition() -> Column:
    return F.pmod(F.shiftright("status_id", _RANGE_BITS), F.lit(_INDEX_FOLDERS)).alias(
        "id_range"
    )
