"""Sinks for windowed hashtag counts: a directory of text files and a top-k list for each slide."""

import logging
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clickloom.concurrency import map_concurrently
from clickloom.functions.times import utc_stamp
from clickloom.operators.ranking import top_k_per_group
from clickloom.storage import folders
from clickloom.storage.keyed_table import KeyedTable
from clickloom.storage.scratch import cached
from clickloom.streaming.windows import is_correction, is_provisional

# Text output format: (count,tag).
COUNT_LINE_FORMAT = "(%s,%s)"

TOP_TAG_SCHEMA = "position INT, tag STRING, n BIGINT"

_ROWS_PER_FETCH = 100_000
_PARALLEL_MOVES = 16

log = logging.getLogger(__name__)


class Slide(NamedTuple):
    """The top ``(n, tag)`` pairs of one window. ``final`` is false if the input ended before the window closed."""

    window_end: datetime
    tags: list[tuple[int, str]]
    final: bool


def log_slide(slide: Slide) -> None:
    """Log the top tags of a slide."""
    log.info(
        "top tags until %s: %s",
        slide.window_end,
        " ".join(COUNT_LINE_FORMAT % entry for entry in slide.tags),
    )


@dataclass(frozen=True)
class SlideFileWriter:
    """Writes each window as text to ``slides/window_end=<UTC time>``, sorted by count (descending by default).

    Each partition is published atomically, so consumers can read it immediately. A correction replaces the partition
    and archives the previous version under ``superseded/<label>``. Windows flushed while still open have provisional
    counts and are written to ``open_slides/<label>``.
    """

    folder: str
    ascending: bool = False

    @property
    def order(self) -> list[Column]:
        """The sort order of the lines within a slide."""
        return _tag_order(self.ascending)

    def __call__(self, counts: DataFrame, label: str) -> None:
        spark = counts.sparkSession
        target_dir = (
            f"{self.folder}/open_slides/{label}"
            if is_provisional(label)
            else f"{self.folder}/slides"
        )
        formatted_counts = counts.withColumn(
            "window_end", utc_stamp(F.col("window_end"))
        )
        sorted_counts = formatted_counts.orderBy("window_end", *self.order)
        lines = sorted_counts.select(
            "window_end", F.format_string(COUNT_LINE_FORMAT, "n", "tag")
        )

        def publish_slide(slide: str) -> None:
            if is_correction(label):
                self.withdraw(spark, [slide], label)
            # Keep batch replays idempotent by skipping slides that an earlier attempt published.
            if not folders.exists(spark, f"{target_dir}/{slide}"):
                folders.move(
                    spark, f"{staging_dir}/slides/{slide}", f"{target_dir}/{slide}"
                )

        with folders.staging_folder(spark, target_dir) as staging_dir:
            lines.write.partitionBy("window_end").text(f"{staging_dir}/slides")
            map_concurrently(
                spark,
                publish_slide,
                folders.children(spark, f"{staging_dir}/slides"),
                _PARALLEL_MOVES,
            )

    def withdraw(self, spark: SparkSession, slides: Iterable[str], label: str) -> None:
        """Archive the named slide directories under ``superseded/<label>``, at most once per label."""
        for slide in slides:
            published_dir = f"{self.folder}/slides/{slide}"
            archive_dir = f"{self.folder}/superseded/{label}"
            if folders.exists(spark, published_dir) and not folders.exists(
                spark, f"{archive_dir}/{slide}"
            ):
                folders.move(
                    spark,
                    published_dir,
                    f"{folders.create(spark, archive_dir)}/{slide}",
                )


@dataclass(frozen=True)
class TopTagsSink:
    """Passes each window's top ``k`` tags to ``on_slide`` in time order, and upserts them into ``table`` if given.

    Tags are ranked by count, descending unless ``ascending`` is set, with ties broken by ascending tag. ``on_slide``
    is called again when late data corrects a slide, and may also be called again after a failure.
    """

    on_slide: Callable[[Slide], None] = log_slide
    k: int = 10
    ascending: bool = False
    table: KeyedTable | None = None

    def __call__(self, counts: DataFrame, label: str) -> None:
        with cached(
            top_k_per_group(counts, ["window_end"], _tag_order(self.ascending), self.k)
        ) as top_tags:
            if self.table is not None:
                self.table.upsert(top_tags, label)
            for window_end, tags in _group_tags_by_slide(top_tags):
                self.on_slide(Slide(window_end, tags, final=not is_provisional(label)))


def _tag_order(ascending: bool) -> list[Column]:
    return [F.asc("n") if ascending else F.desc("n"), F.asc("tag")]


def _group_tags_by_slide(
    top_tags: DataFrame,
) -> Iterator[tuple[datetime, list[tuple[int, str]]]]:
    for window_end, rows in groupby(_iter_rows_by_time(top_tags), lambda row: row.end):
        yield datetime.fromtimestamp(window_end, UTC), [
            (row.n, row.tag) for row in rows
        ]


def _iter_rows_by_time(top_tags: DataFrame) -> Iterator[Row]:
    """Yield the top-k rows in time order, using keyset pagination to bound each fetch and avoid a shuffle."""
    entries = remaining = top_tags.select(
        F.unix_seconds("window_end").alias("end"), "position", "n", "tag"
    )
    while True:
        yield from (
            fetched_rows := remaining.orderBy("end", "position").take(_ROWS_PER_FETCH)
        )
        if len(fetched_rows) < _ROWS_PER_FETCH:
            return
        remaining = entries.filter(
            F.array("end", "position") > F.lit(list(fetched_rows[-1][:2]))
        )
