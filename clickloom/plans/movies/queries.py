"""Queries over the ``ratings``, ``movies``, raw line and ``personal_ratings`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.factors import FactorModel, ALSTrainer
from clickloom.plans.movies import (
    evaluation,
    jobs,
    latest,
    monitoring,
    popularity,
    recommend,
    refresh,
    splits,
)
from clickloom.plans.movies.splits import TEST, TRAIN, VALIDATION, filter_by_split
from clickloom.sources.ratings import get_latest_titles, parse_movies, parse_ratings
from clickloom.sources.tables import read_table
from clickloom.sources.text_files import restore_files
from clickloom.storage.outputs import write_table
from clickloom.storage.scratch import materialize, resolve_output_path
from clickloom.streaming.replay import Replay


def movie_recommender_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend 50 movies to the new user, using the best of eight models trained on the raw rating files.

    Runs the end-to-end pipeline from raw files and a few personal ratings to personalized recommendations. Each row
    includes the best model's hyperparameters and test RMSE.
    """
    rating_files = restore_files(
        read_table(spark, data_dir, "rating_lines"), keep_order=True
    )
    movie_lines = read_table(spark, data_dir, "movie_lines").withColumn(
        "file_name", F.lit("movies.dat")
    )
    movie_file = restore_files(movie_lines, keep_order=True)
    personal_ratings = read_table(spark, data_dir, "personal_ratings")
    folder = resolve_output_path(spark, output, "recommender")
    return jobs.recommend_for_new_user(
        rating_files, movie_file, personal_ratings, folder
    ).rows


def read_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw rating lines into typed rows and quarantine invalid lines.

    Every line is returned or quarantined with its file name and line number, so errors can be reported upstream.
    """
    parsed = parse_ratings(read_table(spark, data_dir, "rating_lines"))
    ratings = parsed.quarantine(resolve_output_path(spark, output, "rating-quarantine"))
    return ratings.withColumn("split_bucket", splits.split_bucket())


def read_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the raw movie catalogue into one title per id and quarantine invalid lines.

    A duplicate id is treated as a title update, so its last line is kept.
    """
    parsed = parse_movies(read_table(spark, data_dir, "movie_lines"))
    return get_latest_titles(
        parsed.quarantine(resolve_output_path(spark, output, "movie-quarantine"))
    )


def ratings_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the raw rating files into the latest ratings table and return its contents.

    Users can re-rate movies. The latest rating per user and movie is kept, even if an older one arrives late.
    """
    folder = resolve_output_path(spark, output, "latest-ratings")
    table = latest.open_latest_ratings_table(spark, f"{folder}/table")
    latest.upsert_ratings(table, _read_valid_ratings(spark, data_dir), latest.STORED)
    incoming = parse_ratings(read_table(spark, data_dir, "rating_lines")).quarantine(
        f"{folder}/quarantine"
    )
    latest.upsert_ratings(table, incoming, latest.DELIVERED)
    return table.read()


def rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, distinct user and movie counts, and mean rating.

    Gives an overview of the table, including the number of invalid rows.
    """
    return popularity.profile_ratings(read_table(spark, data_dir, "ratings"))


def ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating for each catalogued or rated movie.

    Includes unmatched rows from both sides: movies with no ratings and rated movies missing from the catalogue.
    """
    return popularity.aggregate_ratings_by_movie(
        _read_valid_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
    )


def approx_raters_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct user count for each rated movie.

    Distinguishes movies with a wide audience from those rated repeatedly by a few users.
    """
    return popularity.estimate_raters_per_movie(_read_valid_ratings(spark, data_dir))


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 movies by rating count.

    These are the movies that a new user is most likely to have seen.
    """
    return popularity.get_most_rated_movies(
        _read_valid_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
    )


def top_by_rating_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 movies by sum of ratings.

    The sum favors movies that are both frequently and highly rated.
    """
    return popularity.get_top_movies_by_rating_sum(
        _read_valid_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
    )


def rating_candidates_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of about 20% of the 50 most rated movies for a new user to rate.

    Keeps the questionnaire short and consistent across runs.
    """
    return popularity.sample_rating_candidates(
        _read_valid_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
    )


def popular_unseen_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each user the ten most rated movies that they have not rated.

    A fallback that needs no model. Candidates are limited to the 50 most rated movies.
    """
    return popularity.recommend_popular_unseen(
        _read_valid_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
    )


def rating_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the ratings partitioned by split and return summary statistics for the three splits.

    Splits are assigned by the last digit of the timestamp, so they are deterministic across runs.
    """
    partitioned = write_table(
        _read_valid_ratings(spark, data_dir),
        resolve_output_path(spark, output, "rating-splits"),
        ["split_name"],
    )
    return splits.summarize_splits(partitioned)


def training_set_with_new_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split with the new user's ratings appended.

    The ratings are added only to this split, so the evaluation data is unchanged.
    """
    return splits.append_answers_to_training(
        _read_valid_ratings(spark, data_dir),
        read_table(spark, data_dir, "personal_ratings"),
    )


def cold_start_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out ratings whose user or movie is missing from the training split.

    Factor models cannot score these ratings, so they show how much data the RMSE excludes.
    """
    return evaluation.find_cold_start_ratings(_read_valid_ratings(spark, data_dir))


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RMSE of three mean baselines that a trained model must outperform.

    The baselines are evaluated on the same ratings that a factor model can score, so the metrics are comparable.
    """
    return evaluation.evaluate_baselines(_read_valid_ratings(spark, data_dir))


def factor_model_train(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a model with the default hyperparameters, and return its user and movie factors.

    Training is expensive, so the model is saved for downstream jobs to load.
    """
    return _train_model(spark, data_dir, output).factors


def factor_model_predict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the model's predictions for the held-out ratings, excluding cold-start users and movies.

    Each row has both the predicted and the actual rating, for error analysis.
    """
    held_out = filter_by_split(_read_valid_ratings(spark, data_dir), TEST, VALIDATION)
    return (
        _train_model(spark, data_dir, output)
        .predict(held_out)
        .filter(F.col("prediction").isNotNull())
    )


def factor_model_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation RMSE of eight models and the test RMSE of the best one.

    Only the best model is evaluated on the test split, so its test RMSE is free of selection bias.
    """
    ratings = _read_valid_ratings(spark, data_dir)
    return evaluation.run_grid_search(filter_by_split(ratings, TRAIN), ratings).table()


def recommend_all_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the 50 highest-scoring movies for each training user, including movies they have already rated.

    Precomputes all recommendations so that serving only needs a lookup.
    """
    model = _train_model(spark, data_dir, output)
    recommendations = recommend.recommend_top_items(model, model.vectors("user"))
    return popularity.with_titles(
        recommendations, read_table(spark, data_dir, "movies")
    )


def recommend_unseen_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the ten highest-scoring movies that each training user has not rated.

    These recommendations are user-facing, so movies the user has rated in any split are excluded.
    """
    model = _train_model(spark, data_dir, output)
    recommendations = recommend.recommend_top_items(
        model, model.vectors("user"), 10, seen=read_table(spark, data_dir, "ratings")
    )
    return popularity.with_titles(
        recommendations, read_table(spark, data_dir, "movies")
    )


def new_user_fold_in(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend ten movies to each user who first appears in the raw rating files, without retraining the model.

    New users do not have to wait for the next training run. Both their vectors and the model are saved.
    """
    model = _train_model(spark, data_dir, output)
    incoming = splits.filter_valid_ratings(
        parse_ratings(read_table(spark, data_dir, "rating_lines")).valid
    )
    folder = resolve_output_path(spark, output, "new-user-vectors")
    user_vectors = write_table(recommend.fold_in_new_users(model, incoming), folder)
    rating_counts = user_vectors.select(
        F.col("id").alias("user_id"), F.col("n_ratings").alias("n_known")
    )
    recommendations = recommend.recommend_top_items(model, user_vectors, 10).join(
        rating_counts, "user_id"
    )
    return recommendations.select("user_id", "position", "n_known", "item_id", "score")


def similar_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each movie's ten nearest neighbors in the latent factor space.

    Supports "more like this" recommendations: movies are similar when the same preferences explain their ratings.
    """
    return recommend.find_similar_items(_train_model(spark, data_dir, output))


def recommendation_hit_rate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each user's hit count and recall@50 on the test movies they liked, and save the recommendations.

    A low RMSE does not guarantee good top results, so this evaluates the recommendations directly.
    """
    model = _train_model(spark, data_dir, output)
    liked_items = materialize(
        recommend.get_liked_items(
            model, filter_by_split(_read_valid_ratings(spark, data_dir), TEST)
        )
    )
    user_vectors = model.vectors("user").join(
        liked_items.select(F.col("user_id").alias("id")).distinct(), "id"
    )
    recommendations = write_table(
        recommend.recommend_top_items(model, user_vectors),
        resolve_output_path(spark, output, "measured-lists"),
    )
    return recommend.compute_hit_rates(recommendations, liked_items)


def streaming_rating_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the raw rating files as a stream and return a saved model's RMSE per file.

    A rising RMSE or a falling fraction of scored lines indicates that the model needs retraining.
    """
    folder = resolve_output_path(spark, output, "rating-scores")
    _train_model(spark, data_dir, folder)
    model = FactorModel.load(spark, f"{folder}/model")
    replay = Replay.of_files(read_table(spark, data_dir, "rating_lines"))
    replay.feed(
        monitoring.build_scoring_job(
            replay.stream, model, f"{folder}/tallies", f"{folder}/checkpoint"
        )
    )
    return monitoring.aggregate_errors_by_file(spark, f"{folder}/tallies")


def model_refresh_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the saved model with one retrained with the raw rating files, and report which is selected for serving.

    Both are evaluated on the same held-out ratings, so bad input data cannot get a worse model promoted.
    """
    folder = resolve_output_path(spark, output, "model-refresh")
    existing = _read_valid_ratings(spark, data_dir)
    ALSTrainer(filter_by_split(existing, TRAIN)).fit(path=f"{folder}/current")
    incoming = parse_ratings(read_table(spark, data_dir, "rating_lines")).quarantine(
        f"{folder}/quarantine"
    )
    return refresh.refresh_model(
        f"{folder}/current",
        existing.union(splits.filter_valid_ratings(incoming)),
        folder,
    )


def _read_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.filter_valid_ratings(read_table(spark, data_dir, "ratings"))


def _train_model(spark: SparkSession, data_dir: str, output: str | None) -> FactorModel:
    return ALSTrainer(filter_by_split(_read_valid_ratings(spark, data_dir), TRAIN)).fit(
        path=resolve_output_path(spark, output, "model")
    )
