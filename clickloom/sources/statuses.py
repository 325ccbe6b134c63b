"""Streaming sources for status messages."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.sources.tables import SCHEMAS, build_stream_reader

_RECORD_FILE_FORMATS = ("parquet", "orc", "json")


def read_status_stream(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream status files from ``folder`` recursively, using the schema of the ``statuses`` table."""
    reader = build_stream_reader(spark, {"recursiveFileLookup": "true"})
    return reader.format(file_format).schema(SCHEMAS["statuses"]).load(folder)


def read_message_stream(
    spark: SparkSession,
    source_format: str,
    path: str | None,
    options: Mapping[str, str],
) -> DataFrame:
    """Read any streaming source as a stream with a single ``text`` column.

    Structured file formats use their ``text`` field. Other sources, such as ``text`` and ``kafka``, use ``value``.
    """
    reader = build_stream_reader(spark, options).format(source_format)
    if source_format in _RECORD_FILE_FORMATS:
        reader = reader.schema("text STRING")
    stream = reader.load(path)
    return stream.select(
        F.col("text" if "text" in stream.columns else "value")
        .cast("string")
        .alias("text")
    )


def with_arrival_time(stream: DataFrame) -> DataFrame:
    """Set ``received_at`` to the micro-batch processing time, so that no message is treated as late data."""
    return stream.withColumn("received_at", F.current_timestamp())


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Add a heartbeat row with null text every second, so that windows keep closing while the source is idle."""
    heartbeats = (
        stream.sparkSession.readStream.format("rate").option("numPartitions", 1).load()
    )
    return stream.select("text").unionByName(
        heartbeats.select(F.lit(None).cast("string").alias("text"))
    )
