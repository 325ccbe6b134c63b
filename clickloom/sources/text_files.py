"""Readers for raw text files.

A source file is either a plain file or, when it is too large for one writer, a partition folder ``file_name=<name>``
whose part files contain its lines in file name order. Both layouts are read the same way.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.sources.tables import build_stream_reader
from clickloom.storage import folders
from clickloom.storage.scratch import materialize, create_temp_folder

_FILE_NAME_PARTITION_PATTERN = r"/file_name=([^/]+)/[^/]+\z"

# Placeholder that Spark writes for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Setting both the split size and the file open cost to 1 TiB gives exactly one task per file.
_ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": 2**40,
    "spark.sql.files.openCostInBytes": 2**40,
}


@dataclass(frozen=True)
class TextFiles:
    """A UTF-8 text source at a file, folder or glob path on any file system that Spark can access.

    Lines end at LF, CR or CRLF; with ``lf_only``, CR is treated as data. A path that matches nothing raises an error
    unless ``optional`` is set.
    """

    spark: SparkSession
    path: str
    lf_only: bool = False
    optional: bool = False

    @property
    def options(self) -> dict[str, str]:
        """Reader options for file discovery and line splitting."""
        return {"recursiveFileLookup": "true"} | (
            {"lineSep": "\n"} if self.lf_only else {}
        )

    def matching(self, glob: str, optional: bool = True) -> "TextFiles":
        """Filter a folder to the files whose name matches ``glob``. Other files are never opened."""
        return replace(
            self, path=f"{self.path}/{{{glob},file_name={glob}}}", optional=optional
        )

    def lines(self) -> DataFrame:
        """Return each ``line`` with ``path``, ``block`` and ``row``, which form the sort key for file order."""
        skip_read = self.optional and not folders.glob_exists(self.spark, self.path)
        raw_df = self.spark.read.options(**self.options).text(
            [] if skip_read else self.path
        )
        return raw_df.select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
            F.col("value").alias("line"),
        )

    def numbered_lines(self) -> DataFrame:
        """Return ``file_name``, ``line_no`` (1-based) and ``line``, scanning the files only once."""
        return number_lines(materialize(self.lines()))

    def heads(self, n_lines: int) -> DataFrame:
        """Return the first ``n_lines`` rows of :meth:`lines` for each path. Each task stops reading at the limit."""
        session = self.spark.newSession()
        for option, value in _ONE_TASK_PER_FILE.items():
            session.conf.set(option, value)
        session.conf.unset("spark.sql.files.maxPartitionNum")
        return _limit_per_partition(
            self.spark, replace(self, spark=session).lines(), n_lines
        )

    def stream(self) -> DataFrame:
        """Return ``path`` and ``line`` as a stream that processes each new file once."""
        raw_df = build_stream_reader(self.spark, self.options).text(self.path)
        return raw_df.select(
            F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")
        )


def number_lines(lines: DataFrame) -> DataFrame:
    """Replace ``path``, ``block`` and ``row`` with ``file_name`` and a 1-based ``line_no``. Requires unfiltered lines.

    The input must be materialized, because a second scan could split the files into different blocks. Line numbers are
    derived from cumulative per-block offsets, which avoids shuffling a whole file into one partition.
    """
    block_stats = lines.groupBy("path", "block").agg(
        F.count("*").alias("n_lines"), F.min("row").alias("first_row")
    )
    window = (
        Window.partitionBy("file_name")
        .orderBy("path", "block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = (
        F.coalesce(F.sum("n_lines").over(window), F.lit(0)) + 1 - F.col("first_row")
    )
    block_offsets = materialize(
        block_stats.select("*", file_name()).withColumn("shift", offset)
    )
    line_no = (F.col("row") + F.col("shift")).alias("line_no")
    data_columns = lines.drop("path", "block", "row").columns
    return lines.join(block_offsets, ["path", "block"]).select(
        "file_name", line_no, *data_columns
    )


def file_name() -> Column:
    """Derive the source ``file_name`` from the ``path`` of a plain file or part file. Best applied after aggregating."""
    # Partition folder names are escaped twice: as a partition value, and again as part of a URI.
    partition = _unescape(
        _unescape(F.regexp_extract("path", _FILE_NAME_PARTITION_PATTERN, 1))
    )
    basename = _unescape(F.substring_index("path", "/", -1))
    return (
        F.when(partition == "", basename)
        .when(partition == _HIVE_DEFAULT_PARTITION, "")
        .otherwise(partition)
        .alias("file_name")
    )


def restore_files(lines: DataFrame, keep_order: bool = False) -> TextFiles:
    """Reconstruct text files in a temporary folder from a DataFrame of ``file_name``, ``line_no`` and ``line``.

    Large files are written in parallel as part files. ``keep_order`` preserves line order at the cost of a shuffle.
    """
    spark = lines.sparkSession
    path = f"{create_temp_folder(spark, 'restored')}/files"
    output_df = lines.orderBy("file_name", "line_no") if keep_order else lines
    output_df.select("file_name", "line").write.partitionBy("file_name").text(path)
    return TextFiles(spark, path, lf_only=True)


def _limit_per_partition(spark: SparkSession, df: DataFrame, n_rows: int) -> DataFrame:
    """Keep the first ``n_rows`` of each partition using the ``LocalLimit`` plan node, which has no public API."""
    local_limit = df.limit(n_rows)._jdf.queryExecution().analyzed().child()
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_class.ofRows(spark._jsparkSession, local_limit), spark)


def _unescape(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
