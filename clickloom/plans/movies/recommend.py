"""Recommendations from a factor model. Scores are unclipped dot products, with ties broken by ascending item id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.vectors import l2_normalize
from clickloom.operators.factors import FactorModel
from clickloom.operators.matching import best_matches
from clickloom.operators.skew import lookup_join
from clickloom.storage.scratch import materialize

# Default number of recommendations per user.
NUM_RECOMMENDATIONS = 50

# Minimum held-out rating for a movie to count as liked by the user.
LIKED_RATING_THRESHOLD = 4


def recommend_top_items(
    model: FactorModel,
    user_vectors: DataFrame,
    k: int = NUM_RECOMMENDATIONS,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Return ``user_id``, ``position``, ``item_id`` and ``score`` for the top ``k`` items per user vector.

    The (``user_id``, ``item_id``) pairs in ``seen`` are excluded.
    """
    excluded_pairs = (
        None
        if seen is None
        else seen.select("user_id", "item_id").dropna().toDF("id", "match_id")
    )
    return best_matches(user_vectors, model.vectors("item"), k, excluded_pairs).toDF(
        "user_id", "position", "item_id", "score"
    )


def fold_in_new_users(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Fold in the users in ``ratings`` who are not in the model. Return ``id``, ``n_ratings`` used and ``factors``."""
    ratings = materialize(ratings.select("user_id", "item_id", "rating"))
    known_users = model.vectors("user").select(F.col("id").alias("user_id"))
    return model.fold_in(
        materialize(lookup_join(ratings, known_users, "user_id", "left_anti"))
    )


def find_similar_items(model: FactorModel, k: int = 10) -> DataFrame:
    """Return each item's ``k`` nearest neighbors by cosine similarity (0 for a zero vector), excluding itself."""
    normalized_vectors = model.vectors("item").withColumn(
        "factors", l2_normalize(F.col("factors"))
    )
    self_pairs = normalized_vectors.select("id", F.col("id").alias("match_id"))
    return best_matches(normalized_vectors, normalized_vectors, k, self_pairs).toDF(
        "item_id", "position", "similar_item_id", "similarity"
    )


def get_liked_items(model: FactorModel, held_out: DataFrame) -> DataFrame:
    """Return distinct held-out (``user_id``, ``item_id``) pairs that meet the liked threshold, for items in the model."""
    liked_items = held_out.filter(F.col("rating") >= LIKED_RATING_THRESHOLD).select(
        "user_id", "item_id"
    )
    return lookup_join(
        liked_items,
        model.vectors("item").select(F.col("id").alias("item_id")),
        "item_id",
        "left_semi",
    ).distinct()


def compute_hit_rates(recommendations: DataFrame, liked_items: DataFrame) -> DataFrame:
    """Compute the relevant item count, hit count and recall for each user with recommendations and a liked item."""
    joined = liked_items.join(recommendations, ["user_id", "item_id"], "left")
    counts = joined.groupBy("user_id").agg(
        F.count("*").alias("n_relevant"), F.count("position").alias("n_hits")
    )
    eligible_user_counts = counts.join(
        recommendations.filter(F.col("position") == 0), "user_id", "left_semi"
    )
    return eligible_user_counts.withColumn(
        "recall", F.col("n_hits") / F.col("n_relevant")
    )
