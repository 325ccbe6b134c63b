"""Page-view logs: ``dt project_code page_name page_views bytes``, delimited by single spaces and never quoted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.text import (
    field,
    has_second_field,
    parse_integer,
    split_fields,
)

SEPARATOR = " "
COLUMNS = ("dt", "project_code", "page_name", "page_views", "bytes")
ENGLISH = "en"


def parse_pagecounts(lines: DataFrame) -> DataFrame:
    """Add the five typed log columns parsed from ``line``, and a ``short`` flag for lines with fewer than two fields.

    Missing and empty fields are null, as are numbers that are not 64-bit integers. Extra fields are ignored.
    """
    line, fields = F.col("line"), F.col("_fields")
    return lines.withColumn(
        "_fields", split_fields(line, SEPARATOR, len(COLUMNS))
    ).select(
        *lines.columns,
        field(fields, 0).alias("dt"),
        field(fields, 1).alias("project_code"),
        field(fields, 2).alias("page_name"),
        parse_integer(field(fields, 3)).alias("page_views"),
        parse_integer(field(fields, 4)).alias("bytes"),
        (~has_second_field(line, fields, SEPARATOR)).alias("short"),
    )
