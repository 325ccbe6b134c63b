"""Replays a stored table as a stream by moving batches of files (deliveries) into a watched directory one at a time."""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.concurrency import map_concurrently
from clickloom.settings import ROWS_PER_DELIVERY
from clickloom.sources.statuses import read_status_stream
from clickloom.sources.text_files import TextFiles
from clickloom.storage import folders
from clickloom.storage.scratch import create_temp_folder
from clickloom.streaming.job import StreamJob

_QUANTILE_ERROR = 0.0001


@dataclass(frozen=True)
class Replay:
    """Moves deliveries staged in ``pending`` into ``inbox``, the source directory of ``stream``."""

    spark: SparkSession
    pending: str
    inbox: str
    stream: DataFrame

    @classmethod
    def of_statuses(cls, statuses_df: DataFrame, min_deliveries: int = 2) -> "Replay":
        """Replay statuses in ``received_at`` order, in deliveries of roughly equal size."""
        spark = statuses_df.sparkSession
        pending_dir, inbox_dir = _create_replay_folders(spark)
        n_buckets = _delivery_count(statuses_df, min_deliveries)
        arrivals_df = statuses_df.withColumn(
            "arrival", F.col("received_at").cast("double")
        )
        splits = arrivals_df.approxQuantile(
            "arrival", [i / n_buckets for i in range(n_buckets)], _QUANTILE_ERROR
        )
        bucketizer = Bucketizer(
            splits=[-inf, *sorted(set(splits) or {0.0}), inf],
            inputCol="arrival",
            outputCol="delivery",
        )
        bucketed_df = bucketizer.transform(arrivals_df).select(
            *statuses_df.columns, F.col("delivery").cast("int")
        )
        bucketed_df.write.partitionBy("delivery").parquet(pending_dir)
        return cls(spark, pending_dir, inbox_dir, read_status_stream(spark, inbox_dir))

    @classmethod
    def of_files(cls, lines_df: DataFrame, min_deliveries: int = 2) -> "Replay":
        """Replay a table of ``file_name``, ``line_no`` and ``line`` as text files, batched by file name hash."""
        spark = lines_df.sparkSession
        pending_dir, inbox_dir = _create_replay_folders(spark)
        delivery = F.pmod(
            F.xxhash64("file_name"), F.lit(_delivery_count(lines_df, min_deliveries))
        ).alias("delivery")
        lines_df.select(delivery, "file_name", "line").write.partitionBy(
            "delivery", "file_name"
        ).text(pending_dir)
        return cls(
            spark,
            pending_dir,
            inbox_dir,
            TextFiles(spark, inbox_dir, lf_only=True).stream(),
        )

    def deliveries(self) -> Iterator[str]:
        """Move pending deliveries to the inbox in order, yielding after each. A single rename makes each one atomic."""
        for name in sorted(
            folders.children(self.spark, self.pending),
            key=lambda name: int(name.partition("=")[2]),
        ):
            folders.move(self.spark, f"{self.pending}/{name}", f"{self.inbox}/{name}")
            yield name

    def feed(self, *jobs: StreamJob) -> None:
        """Run the jobs over the whole table. They stop after each delivery and resume from their checkpoints."""
        for _ in self.deliveries():
            map_concurrently(self.spark, StreamJob.catch_up, jobs)


def _create_replay_folders(spark: SparkSession) -> tuple[str, str]:
    base_dir = create_temp_folder(spark, "replay")
    return f"{base_dir}/pending", folders.create(spark, f"{base_dir}/inbox")


def _delivery_count(df: DataFrame, min_deliveries: int) -> int:
    return max(min_deliveries, ceil(df.count() / ROWS_PER_DELIVERY.of(df.sparkSession)))
