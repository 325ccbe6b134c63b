"""Detect malformed lines in raw page-view logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.columns import all_not_null
from clickloom.sources.pagecounts import COLUMNS, ENGLISH, parse_pagecounts

SHORT_LINE = "short"
BAD_VIEWS = "bad_views"


def line_validation_error(project: str = ENGLISH) -> Column:
    """Return the error code for a parsed line that would fail a strict load of ``project``, or null otherwise.

    ``short`` means fewer than two fields. ``bad_views`` means the line belongs to the project and has null views.
    """
    is_missing_views = (F.col("project_code") == project) & F.col("page_views").isNull()
    return F.when(F.col("short"), SHORT_LINE).when(is_missing_views, BAD_VIEWS)


def parse_typed_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with five typed columns and a ``complete`` flag that is true if none of them is null."""
    return (
        parse_pagecounts(lines)
        .withColumn("complete", all_not_null(*COLUMNS))
        .drop("line", "short")
    )


def summarize_validation_errors(lines: DataFrame, project: str = ENGLISH) -> DataFrame:
    """Report each file's error counts, first invalid line number and whether a strict load would accept it."""
    error = F.col("problem")
    by_file = (
        parse_pagecounts(lines)
        .withColumn("problem", line_validation_error(project))
        .groupBy("file_name")
    )
    return by_file.agg(
        F.count("*").alias("n_lines"),
        F.count_if(error == SHORT_LINE).alias("n_short"),
        F.count_if(error == BAD_VIEWS).alias("n_bad_views"),
        F.min(F.when(error.isNotNull(), F.col("line_no"))).alias("first_bad_line_no"),
        (F.count(error) == 0).alias("accepted"),
    )
