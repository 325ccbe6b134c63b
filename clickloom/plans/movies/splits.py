"""Rating validity checks and train/test/validation splitting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.columns import all_not_null
from clickloom.sources.ratings import RATING_COLUMNS

TRAIN = "train"
TEST = "test"
VALIDATION = "validation"

# User id assigned to a new user's personal ratings.
NEW_USER_ID = 0


def is_valid_rating() -> Column:
    """Check that no rating column is null and that the rating is finite. Its range is not checked."""
    return all_not_null(*RATING_COLUMNS) & (F.abs("rating") < float("inf"))


def split_bucket() -> Column:
    """Return the split bucket, ``ts % 10``, which keeps the sign of ``ts``."""
    return (F.col("ts") % 10).cast("int")


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Filter to valid ratings and add their ``split_name``. Duplicates are preserved.

    Buckets below 6 are for training, 6 and 7 for testing, and 8 and 9 for validation.
    """
    split = (
        F.when(split_bucket() < 6, TRAIN)
        .when(split_bucket() < 8, TEST)
        .otherwise(VALIDATION)
    )
    return ratings.filter(is_valid_rating()).select(
        split.alias("split_name"), *RATING_COLUMNS
    )


def filter_by_split(ratings: DataFrame, *split_names: str) -> DataFrame:
    """Filter validated ratings to the given splits."""
    return ratings.filter(F.col("split_name").isin(*split_names))


def summarize_splits(ratings: DataFrame) -> DataFrame:
    """Return summary statistics for all three splits of the validated ratings, including empty splits."""
    all_splits = ratings.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit([TRAIN, TEST, VALIDATION]))
    )
    split_stats = ratings.groupBy("split_name").agg(*rating_agg_exprs())
    return (
        all_splits.toDF("split_name")
        .join(split_stats, "split_name", "left")
        .fillna(0, ["n_ratings", "n_users", "n_items"])
    )


def rating_agg_exprs() -> list[Column]:
    """Return aggregate expressions for the rating count, exact distinct user and item counts, and mean rating."""
    return [
        F.count("rating").alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        F.avg("rating").alias("mean_rating"),
    ]


def append_answers_to_training(
    ratings: DataFrame,
    personal_ratings: DataFrame,
    user_id: int = NEW_USER_ID,
    rating_range: tuple[float, float] = (1, 5),
) -> DataFrame:
    """Append a user's ratings (``item_id``, ``rating``) to the training split, tagging each row with its ``origin``.

    Personal ratings outside ``rating_range`` are dropped, by default including 0 ("not seen"). Duplicates are preserved.
    """
    training = filter_by_split(ratings, TRAIN).select(
        "user_id", "item_id", "rating", F.lit("stored").alias("origin")
    )
    new_user_ratings = personal_ratings.filter(
        F.col("rating").between(*rating_range)
    ).select(
        F.lit(user_id).cast("bigint").alias("user_id"),
        "item_id",
        "rating",
        F.lit("personal").alias("origin"),
    )
    return training.unionByName(new_user_ratings)
