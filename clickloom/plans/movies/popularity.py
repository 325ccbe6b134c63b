"""Rating aggregates and top-k rankings. Ratings must already be validated, except for :func:`profile_ratings`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.sketches import distinct_sketch
from clickloom.operators.ranking import top_k
from clickloom.operators.sampling import bernoulli_sample_positions
from clickloom.operators.skew import fits_broadcast, lookup_join
from clickloom.plans.movies.splits import is_valid_rating, rating_agg_exprs
from clickloom.sources.ratings import RATING_COLUMNS
from clickloom.storage.scratch import materialize

# Default number of movies in a top-k ranking.
NUM_TOP_MOVIES = 50


def with_titles(
    df: DataFrame, movies: DataFrame, max_rows: int | None = None
) -> DataFrame:
    """Add a ``title`` column after ``item_id``. The title is null for items missing from ``movies``."""
    titles = movies.select("item_id", "title")
    if max_rows is None and not fits_broadcast(titles):
        # Materialize the input so that hot key detection does not compute it a second time.
        df = materialize(df)
    joined = lookup_join(df, titles, "item_id", "left", max_rows=max_rows)
    title_index = df.columns.index("item_id") + 1
    return joined.select(*df.columns[:title_index], "title", *df.columns[title_index:])


def profile_ratings(ratings: DataFrame) -> DataFrame:
    """Return one row of summary statistics for ``ratings``, counting invalid rows as ``n_skipped``."""
    masked = ratings.select(
        *(F.when(is_valid_rating(), F.col(name)).alias(name) for name in RATING_COLUMNS)
    )
    profile = masked.agg(
        *rating_agg_exprs(), F.count_if(F.col("rating").isNull()).alias("n_skipped")
    )
    return profile.select("n_ratings", "n_skipped", "n_users", "n_items", "mean_rating")


def aggregate_ratings_by_movie(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the rating count and mean rating for each movie in either ``movies`` or ``ratings``."""
    catalogue = movies.select("item_id", "title", F.lit(True).alias("in_catalogue"))
    rating_stats = ratings.groupBy("item_id").agg(
        F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )
    return catalogue.join(rating_stats, "item_id", "full").fillna(
        {"in_catalogue": False, "n_ratings": 0}
    )


def estimate_raters_per_movie(ratings: DataFrame, precision: int = 12) -> DataFrame:
    """Return the exact rating count and approximate distinct user count for each rated movie."""
    approx_users = F.hll_sketch_estimate(distinct_sketch(F.col("user_id"), precision))
    return ratings.groupBy("item_id").agg(
        F.count("*").alias("n_ratings"), approx_users.alias("approx_users")
    )


def get_most_rated_movies(
    ratings: DataFrame, movies: DataFrame, k: int = NUM_TOP_MOVIES
) -> DataFrame:
    """Return the top ``k`` movies by rating count."""
    counts = ratings.groupBy("item_id").agg(F.count("*").alias("n_ratings"))
    return with_titles(top_k(counts, "n_ratings", "item_id", k), movies, max_rows=k)


def get_top_movies_by_rating_sum(
    ratings: DataFrame, movies: DataFrame, k: int = NUM_TOP_MOVIES
) -> DataFrame:
    """Return the top ``k`` movies by sum of ratings."""
    sums = ratings.groupBy("item_id").agg(F.sum("rating").alias("rating_sum"))
    return with_titles(top_k(sums, "rating_sum", "item_id", k), movies, max_rows=k)


def sample_rating_candidates(
    ratings: DataFrame,
    movies: DataFrame,
    k: int = NUM_TOP_MOVIES,
    fraction: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Return a deterministic sample of the ``k`` most rated movies for a new user to rate."""
    return get_most_rated_movies(ratings, movies, k).filter(
        F.col("position").isin(bernoulli_sample_positions(k, fraction, seed))
    )


def recommend_popular_unseen(
    ratings: DataFrame,
    movies: DataFrame,
    n_candidates: int = NUM_TOP_MOVIES,
    k: int = 10,
) -> DataFrame:
    """Recommend to each user the top ``k`` movies they have not rated, out of the ``n_candidates`` most rated.

    Ratings are aggregated into one set of rated candidates per user, so only the returned rows are ever generated.
    """
    top_movies = F.broadcast(
        materialize(
            get_most_rated_movies(ratings, movies, n_candidates).withColumnRenamed(
                "position", "place"
            )
        )
    )
    ratings_with_rank = ratings.join(
        top_movies.select("item_id", "place"), "item_id", "left"
    )
    seen_by_user = ratings_with_rank.groupBy("user_id").agg(
        F.collect_set("place").alias("seen")
    )
    unseen_ranks = F.slice(
        F.sort_array(
            F.array_except(F.sequence(F.lit(0), F.lit(n_candidates - 1)), "seen")
        ),
        1,
        k,
    )
    recommendations = seen_by_user.select(
        "user_id", F.posexplode(unseen_ranks).alias("position", "place")
    ).join(top_movies, "place")
    return recommendations.select(
        "user_id", "position", "item_id", "title", "n_ratings"
    )
