"""Text reports for the social graph. Each render function returns the columns ``report``, ``id`` and ``line``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.plans.social.network import OLDER_AGE_THRESHOLD

# Format strings for report lines.
AGE_LINE_FORMAT = "%s is %s years old"
LIKE_LINE_FORMAT = "%s likes %s"
STRONG_LIKE_LINE_FORMAT = "%s likes %s !"
LIKED_LINE_FORMAT = "User %s is called %s and is liked by %s people"
BALANCED_LINE_FORMAT = (
    "User %s, %s, likes and is liked by the same amount of people (%s)"
)
OLDEST_FOLLOWER_LINE_FORMAT = "%s is the oldest follower of %s (%s)"
NO_FOLLOWERS_LINE_FORMAT = "%s doesn't have followers"
FOLLOWER_AGE_LINE_FORMAT = "%s's followers' average age is %s"
COMPONENT_LINE_FORMAT = "%s is in component %s"


def render_degree_reports(people: DataFrame) -> DataFrame:
    """Render the ``age``, ``liked`` and ``balanced`` reports from people with degree columns."""
    return _render(people, **_degree_line_exprs())


def render_profile_reports(profiles: DataFrame) -> DataFrame:
    """Render the degree reports plus ``oldest_follower``, ``follower_age`` and ``component`` from full profiles."""
    oldest_follower_line = F.format_string(
        OLDEST_FOLLOWER_LINE_FORMAT, "oldest.name", "name", "oldest.age"
    )
    mean_age = F.coalesce(F.col("mean_follower_age").cast("string"), F.lit("unknown"))
    no_followers_line = F.when(
        F.col("in_deg") == 0, F.format_string(NO_FOLLOWERS_LINE_FORMAT, "name")
    )
    return _render(
        profiles,
        **_degree_line_exprs(),
        oldest_follower=F.when(F.col("oldest").isNotNull(), oldest_follower_line),
        follower_age=no_followers_line.otherwise(
            F.format_string(FOLLOWER_AGE_LINE_FORMAT, "name", mean_age)
        ),
        component=F.when(
            F.col("component").isNotNull(),
            F.format_string(COMPONENT_LINE_FORMAT, "name", "component"),
        ),
    )


def render_like_report(triplets: DataFrame) -> DataFrame:
    """Render the ``likes`` report, using the source vertex as ``id``."""
    strong_like_line = F.when(
        F.col("strong"),
        F.format_string(STRONG_LIKE_LINE_FORMAT, "src_name", "dst_name"),
    )
    line = strong_like_line.otherwise(
        F.format_string(LIKE_LINE_FORMAT, "src_name", "dst_name")
    )
    return _render(triplets.withColumnRenamed("src", "id"), likes=line)


def write_reports(lines: DataFrame, path: str) -> None:
    """Write report lines as text files partitioned by report (``report=<name>``)."""
    lines.select("report", "line").write.partitionBy("report").text(path)


def _degree_line_exprs() -> dict[str, Column]:
    return {
        "age": F.when(
            F.col("age") > OLDER_AGE_THRESHOLD,
            F.format_string(AGE_LINE_FORMAT, "name", "age"),
        ),
        "liked": F.format_string(LIKED_LINE_FORMAT, "id", "name", "in_deg"),
        "balanced": F.when(
            F.col("balanced"),
            F.format_string(BALANCED_LINE_FORMAT, "id", "name", "in_deg"),
        ),
    }


def _render(rows: DataFrame, **line_exprs: Column) -> DataFrame:
    """Render all reports in one pass, unpivoting to one row per report line and dropping null lines."""
    wide_df = rows.select(
        "id", *(expr.alias(report) for report, expr in line_exprs.items())
    )
    return (
        wide_df.unpivot("id", list(line_exprs), "report", "line")
        .dropna(subset="line")
        .select("report", "id", "line")
    )
