"""Schemas and readers for the source tables, each stored as ``<name>.parquet`` (file or folder) in one data folder."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from clickloom.settings import BYTES_PER_BATCH

LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"

SCHEMAS = {
    "pagecounts": "dt STRING, project_code STRING, page_name STRING, page_views BIGINT, bytes BIGINT",
    "pagecount_lines": LINES_SCHEMA,
    "statuses": "status_id BIGINT, received_at TIMESTAMP, created_at TIMESTAMP, author_id BIGINT, text STRING",
    "ratings": "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT",
    "rating_lines": LINES_SCHEMA,
    "movies": "item_id BIGINT, title STRING, genres STRING",
    "movie_lines": "line_no BIGINT, line STRING",
    "personal_ratings": "item_id BIGINT, rating DOUBLE",
    "people": "id BIGINT, name STRING, age INT",
    "likes": "src BIGINT, dst BIGINT, weight INT",
    "article_lines": LINES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in :data:`SCHEMAS` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_parquet_paths(
    spark: SparkSession, schema: StructType | str, paths: Sequence[str]
) -> DataFrame:
    """Read Parquet paths into one DataFrame. Return an empty DataFrame if ``paths`` is empty."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else spark.createDataFrame([], schema).limit(0)
    )


def build_stream_reader(
    spark: SparkSession, options: Mapping[str, str]
) -> DataStreamReader:
    """Build a stream reader that limits micro-batch size and, unlike Spark's default, does not skip old files."""
    has_file_limit = any(name.lower() == "maxfilespertrigger" for name in options)
    limit_options = (
        {} if has_file_limit else {"maxBytesPerTrigger": BYTES_PER_BATCH.of(spark)}
    )
    return spark.readStream.options(maxFileAge="36500d", **limit_options).options(
        **options
    )
