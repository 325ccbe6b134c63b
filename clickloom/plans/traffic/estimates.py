"""Approximate page-view metrics using sketches whose size does not grow with page cardinality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.sketches import distinct_sketch
from clickloom.operators.heavy_hitters import heavy_hitters
from clickloom.plans.traffic.totals import day_column, filter_by_project, total_views
from clickloom.sources.pagecounts import ENGLISH

# The rank error of an approximate quantile is at most the page count divided by this value.
_QUANTILE_ACCURACY = 10_000


def estimate_distinct_pages(pagecounts: DataFrame) -> DataFrame:
    """Estimate each project's distinct page count per day, and overall by merging the daily HyperLogLog sketches."""
    valid_rows = pagecounts.dropna(subset=["dt", "project_code", "page_name"])
    daily_sketches = valid_rows.groupBy("project_code", day_column()).agg(
        distinct_sketch(F.col("page_name"), 14).alias("pages")
    )
    grouped = daily_sketches.groupingSets(
        [["project_code", "day"], ["project_code"]], "project_code", "day"
    )
    estimates = grouped.agg(
        F.hll_sketch_estimate(F.hll_union_agg("pages")).alias("approx_pages")
    )
    period = F.when(F.col("day").isNull(), "all").otherwise("day").alias("period")
    return estimates.select("project_code", period, "day", "approx_pages")


def find_heavy_hitter_pages(
    pagecounts: DataFrame,
    project: str = ENGLISH,
    min_share: float = 0.001,
    max_error: float = 0.00025,
) -> DataFrame:
    """Find pages with at least ``min_share`` of a project's positive views, to within ``max_error`` of the total."""
    valid_rows = filter_by_project(pagecounts, project).filter(
        F.col("page_name").isNotNull() & (F.col("page_views") > 0)
    )
    heavy_hitter_pages = heavy_hitters(
        valid_rows, "page_name", "page_views", min_share, max_error
    )
    return heavy_hitter_pages.toDF("page_name", "approx_views", "total_views")


def estimate_page_view_quantiles(
    pagecounts: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the total views per page, for each project."""
    valid_rows = pagecounts.dropna(subset=["project_code", "page_name", "page_views"])
    totals = valid_rows.groupBy("project_code", "page_name").agg(total_views())
    quantiles = F.percentile_approx(
        "views", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    project_stats = totals.groupBy("project_code").agg(
        F.count("*").alias("n_pages"), quantiles.alias("quantiles")
    )
    exploded_quantiles = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    ).alias("pct", "approx_views")
    return project_stats.select("*", exploded_quantiles).select(
        "project_code", "pct", "n_pages", "approx_views"
    )
