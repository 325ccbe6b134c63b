"""Exact aggregates and rankings over typed page-view rows. Duplicate rows and negative views are always included."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.functions.columns import once
from clickloom.functions.times import log_day, parse_compact_date
from clickloom.operators.ranking import number_rows, top_k_per_group
from clickloom.sources.pagecounts import ENGLISH
from clickloom.storage.outputs import write_table
from clickloom.storage.scratch import Snapshot

PROJECT_TOTALS_SCHEMA = (
    "project_code STRING, page_name STRING, n_rows BIGINT, views BIGINT, bytes BIGINT"
)


def filter_by_project(pagecounts: DataFrame, project: str = ENGLISH) -> DataFrame:
    """Filter rows to one project. The code must match exactly, so ``en`` excludes ``EN`` and ``en.b``."""
    return pagecounts.filter(F.col("project_code") == project)


def total_views() -> Column:
    """Sum ``page_views`` as ``views``. The result is null if all values are null."""
    return F.sum("page_views").alias("views")


def day_column() -> Column:
    """Extract the ``day`` string from ``dt`` without validating it as a date."""
    return log_day(F.col("dt")).alias("day")


def sum_views_by_page(pagecounts: DataFrame, project: str = ENGLISH) -> DataFrame:
    """Sum one project's views by ``page_name``, including the null group."""
    return (
        filter_by_project(pagecounts, project).groupBy("page_name").agg(total_views())
    )


def rank_pages(totals: DataFrame) -> DataFrame:
    """Assign each page a 0-based position, ordered by views descending (nulls last), then name (nulls first)."""
    return number_rows(totals, [F.desc("views"), "page_name"]).select(
        "position", "page_name", "views"
    )


def views_per_day(pagecounts: DataFrame, project: str = ENGLISH) -> DataFrame:
    """Sum one project's views by ``day``, including the null group."""
    return (
        filter_by_project(pagecounts, project).groupBy(day_column()).agg(total_views())
    )


def sum_views_by_day_and_page(
    pagecounts: DataFrame, project: str = ENGLISH
) -> DataFrame:
    """Sum one project's views by ``day`` and ``page_name``, dropping rows with a null timestamp, name or view count."""
    valid_df = filter_by_project(pagecounts, project).dropna(
        subset=["dt", "page_name", "page_views"]
    )
    return valid_df.groupBy(day_column(), "page_name").agg(total_views())


def aggregate_by_project_and_page(pagecounts: DataFrame) -> DataFrame:
    """Aggregate row count, views and bytes by project and page, dropping rows where either key is null."""
    grouped = pagecounts.dropna(subset=["project_code", "page_name"]).groupBy(
        "project_code", "page_name"
    )
    return grouped.agg(
        F.count("*").alias("n_rows"), total_views(), F.sum("bytes").alias("bytes")
    )


def write_project_totals(totals: DataFrame, path: str) -> DataFrame:
    """Write the output of :func:`aggregate_by_project_and_page` partitioned by project, and return the written rows."""
    output_df = totals.withColumn("project", _project_partition(F.col("project_code")))
    return write_table(output_df, path, ["project"]).drop("project")


def read_project_totals(spark: SparkSession, path: str, project: str) -> DataFrame:
    """Read one project's totals using partition pruning."""
    totals = spark.read.schema(f"{PROJECT_TOTALS_SCHEMA}, project STRING").parquet(path)
    return filter_by_project(
        totals.filter(F.col("project") == _project_partition(F.lit(project))), project
    ).drop("project")


def summarize_projects(pagecounts: DataFrame) -> DataFrame:
    """Compute each project's row count, distinct page count, views, mean views per row and share of all views."""
    project_stats = pagecounts.groupBy("project_code").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("page_name").alias("n_pages"),
        total_views(),
        F.try_divide(F.sum("page_views"), F.count("page_views")).alias("mean_views"),
    )
    snapshot = Snapshot(project_stats, all_views=F.sum("views"))
    return snapshot.rows.withColumn(
        "view_share", F.try_divide("views", F.lit(snapshot.measures["all_views"] or 0))
    )


def get_top_pages_per_day(pagecounts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` pages by views for each project and day. Ties are broken by page name, ascending."""
    valid_df = pagecounts.dropna(
        subset=["dt", "project_code", "page_name", "page_views"]
    )
    daily_views = valid_df.groupBy("project_code", day_column(), "page_name").agg(
        total_views()
    )
    top_pages = top_k_per_group(
        daily_views, ["project_code", "day"], [F.desc("views"), "page_name"], k
    )
    return top_pages.select("project_code", "day", "position", "page_name", "views")


def get_rising_pages_per_day(
    pagecounts: DataFrame, project: str = ENGLISH, k: int = 10
) -> DataFrame:
    """Return the top ``k`` pages by day-over-day increase in views for each valid calendar date."""
    day = F.col("day")
    daily_views = sum_views_by_day_and_page(pagecounts, project).withColumn(
        "day", once(parse_compact_date(day))
    )
    window = Window.partitionBy("page_name").orderBy(day)
    previous_views = F.when(
        F.datediff(day, F.lag(day).over(window)) == 1, F.lag("views").over(window)
    ).otherwise(0)
    lagged_df = daily_views.filter(day.isNotNull()).withColumn(
        "previous_views", previous_views
    )
    gains = lagged_df.withColumn(
        "gain", F.col("views") - F.col("previous_views")
    ).filter(F.col("gain") > 0)
    top_pages = top_k_per_group(gains, ["day"], [F.desc("gain"), "page_name"], k)
    return top_pages.select(
        "day", "position", "page_name", "views", "previous_views", "gain"
    )


def _project_partition(project_code: Column) -> Column:
    """Map a project code to its partition value. Malformed logs can contain any text, so unsafe codes use ``other``."""
    return F.when(
        project_code.rlike(r"\A[A-Za-z0-9._-]{1,32}\z"), project_code
    ).otherwise("other")
