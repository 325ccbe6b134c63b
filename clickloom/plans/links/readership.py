"""Join encyclopedia pages with the page view logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.columns import once
from clickloom.functions.titles import requested_page_key
from clickloom.plans.traffic.totals import sum_views_by_page


def sum_views_by_page_key(pagecounts: DataFrame) -> DataFrame:
    """Sum English page views by ``page_key``, with the minimum ``page_name`` and the number of spelling variants.

    Views are pre-aggregated by page name, so each distinct name is normalized only once.
    """
    views_by_name = sum_views_by_page(
        pagecounts.dropna(subset=["page_name", "page_views"])
    )
    keyed_views = views_by_name.withColumn(
        "page_key", once(requested_page_key(F.col("page_name")))
    )
    return (
        keyed_views.filter(F.col("page_key") != "")
        .groupBy("page_key")
        .agg(
            F.min("page_name").alias("page_name"),
            F.count("*").alias("n_spellings"),
            F.sum("views").alias("views"),
        )
    )


def with_views(pages: DataFrame, pagecounts: DataFrame) -> DataFrame:
    """Add the English ``views`` for each ``page_key``, defaulting to 0."""
    return pages.join(
        sum_views_by_page_key(pagecounts).select("page_key", "views"),
        "page_key",
        "left",
    ).fillna({"views": 0})


def find_views_without_article(pages: DataFrame, pagecounts: DataFrame) -> DataFrame:
    """Return view totals for the requested page keys that have no match in ``pages``."""
    return sum_views_by_page_key(pagecounts).join(pages, "page_key", "left_anti")
