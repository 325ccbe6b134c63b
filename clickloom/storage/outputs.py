"""Writers for job outputs. None of them overwrites existing data."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.storage import folders


class JobResult(NamedTuple):
    """A job's output folder and main result DataFrame."""

    folder: str
    rows: DataFrame


def write_lines(
    df: DataFrame, path: str, template: str, *columns: Column | str
) -> None:
    """Write one unescaped line per row using a printf-style template. Null values are written as ``null``.

    Sort order is preserved when the part files are read in file name order.
    """
    df.select(F.format_string(template, *columns)).write.text(path)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and read it back, so that downstream actions do not recompute ``df``."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_once(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as the Parquet table ``name`` in ``folder`` unless it already exists, and return the stored table.

    The write is atomic, so a step that is retried after a failure never sees partial output.
    """
    spark, path = df.sparkSession, f"{folder}/{name}"
    if not folders.exists(spark, path):
        with folders.staging_folder(spark, folder) as staging:
            df.write.parquet(f"{staging}/{name}")
            folders.move(spark, f"{staging}/{name}", path)
    return spark.read.schema(df.schema).parquet(path)
