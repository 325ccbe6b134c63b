"""Parse encyclopedia dumps: one article per line, with tab-separated title, body and optional extra fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.text import has_second_field, split_fields, trim_padding

SEPARATOR = "\t"

# A page is treated as a redirect if its body contains this marker anywhere (case-sensitive).
REDIRECT_MARKER = "REDIRECT"


def classify_dump_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with trimmed ``title`` and ``body`` columns and a ``status``.

    The status is the first match among ``no_body``, ``redirect``, ``no_title`` and ``article``.
    """
    title = trim_padding(F.col("title"))
    body = F.col("body")
    status = (
        F.when(body.isNull(), "no_body")
        .when(body.contains(REDIRECT_MARKER), "redirect")
        .when(title == "", "no_title")
        .otherwise("article")
    )
    return _split_title_and_body(lines).withColumns(
        {"title": title, "body": trim_padding(body), "status": status}
    )


def parse_articles(lines: DataFrame) -> DataFrame:
    """Parse lines into trimmed ``title`` and ``body`` (either may be empty), dropping redirects and null bodies."""
    articles = _split_title_and_body(lines).filter(
        ~F.col("body").contains(REDIRECT_MARKER)
    )
    return articles.withColumns(
        {name: trim_padding(F.col(name)) for name in ("title", "body")}
    )


def _split_title_and_body(lines: DataFrame) -> DataFrame:
    line, fields = F.col("line"), F.col("_fields")
    body = F.when(has_second_field(line, fields, SEPARATOR), F.get(fields, 1))
    split_df = lines.withColumn("_fields", split_fields(line, SEPARATOR, 2))
    return split_df.withColumns({"title": F.get(fields, 0), "body": body}).drop(
        "line", "_fields"
    )
