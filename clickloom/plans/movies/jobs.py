"""End-to-end job that recommends movies to a new user from raw rating and movie files and the user's own ratings."""

from operator import call
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from clickloom.concurrency import map_concurrently
from clickloom.plans.movies import popularity, splits
from clickloom.plans.movies.evaluation import (
    PARAM_GRID,
    GridSearchResult,
    run_grid_search,
)
from clickloom.plans.movies.recommend import NUM_RECOMMENDATIONS, recommend_top_items
from clickloom.sources.ratings import get_latest_titles, parse_movies, parse_ratings
from clickloom.sources.text_files import TextFiles
from clickloom.storage.folders import create_run_folder
from clickloom.storage.outputs import write_lines, write_table
from clickloom.storage.scratch import cached

# Summary line templates. The last one (position and title) is also used for the text output.
COUNTS_LINE_FORMAT = "Got %s ratings from %s users on %s movies."
SPLITS_LINE_FORMAT = "Training: %s , Validation: %s, Test: %s"
GRID_LINE_FORMAT = "RMSE (validation) = %s for the model trained with rank = %s, lambda = %s, and numIter = %s."
BEST_MODEL_LINE_FORMAT = (
    "The best model was trained using rank %s and lambda %s, and its RMSE on test is %s"
)
RECOMMENDATION_LINE_FORMAT = "%s: %s"


class RecommendationResult(NamedTuple):
    """The job's output ``folder``, recommendation ``rows`` and human-readable ``summary`` lines keyed by section."""

    folder: str
    rows: DataFrame
    summary: dict[str, list[str]]


def recommend_for_new_user(
    rating_files: TextFiles,
    movie_file: TextFiles,
    personal_ratings: DataFrame,
    output: str,
    user_id: int = splits.NEW_USER_ID,
    seed: int = 0,
) -> RecommendationResult:
    """Select the best of eight factor models and recommend 50 movies to the user who gave ``personal_ratings``.

    Writes the ``recommendations`` table, the best ``model``, invalid lines (``quarantine``) and ``reports`` to the run
    folder. The ``candidates`` report lists the movies to ask the user to rate. Without personal ratings there are no
    recommendations, but the reports are still written.
    """
    spark = personal_ratings.sparkSession
    folder = create_run_folder(spark, output)
    parsed = parse_ratings(rating_files.lines()), parse_movies(movie_file.lines())
    rating_lines, movie_lines = map_concurrently(
        spark, lambda lines: lines.stored(), parsed
    )
    movie_lines = movie_lines.numbered()
    ratings = splits.filter_valid_ratings(rating_lines.valid)
    movies = get_latest_titles(movie_lines.valid)
    training = splits.append_answers_to_training(
        ratings, personal_ratings, user_id
    ).withColumn("split_name", F.lit(splits.TRAIN))
    held_out = splits.filter_by_split(ratings, splits.TEST, splits.VALIDATION)

    def write_report(name: str, report: DataFrame) -> list[Row]:
        """Write a report as JSON and return its rows. Reports have at most 50 rows, so they are safe to collect."""
        with cached(report):
            report.write.json(f"{folder}/reports/{name}")
            return report.collect()

    def quarantine_and_profile_input() -> tuple[Row, list[Row]]:
        rating_lines.numbered().invalid.write.parquet(f"{folder}/quarantine/ratings")
        movie_lines.invalid.write.parquet(f"{folder}/quarantine/movies")
        write_report(
            "candidates",
            popularity.sample_rating_candidates(ratings, movies, seed=seed),
        )
        [profile] = write_report(
            "profile", popularity.profile_ratings(ratings).drop("n_skipped")
        )
        all_splits = training.unionByName(held_out, allowMissingColumns=True)
        return profile, write_report("splits", splits.summarize_splits(all_splits))

    def select_best_model() -> GridSearchResult:
        search = run_grid_search(
            training,
            held_out,
            [settings._replace(seed=seed) for settings in PARAM_GRID],
        )
        search.best.save(f"{folder}/model")
        write_report("models", search.table())
        return search

    # Training runs many sequential stages, so run the independent work concurrently to use idle executors.
    search, (profile, split_stats) = map_concurrently(
        spark, call, [select_best_model, quarantine_and_profile_input]
    )
    recommendations = write_table(
        _build_recommendations(search, user_id, movies), f"{folder}/recommendations"
    )
    ranked = recommendations.orderBy("position")
    write_lines(
        ranked,
        f"{folder}/reports/recommendations",
        RECOMMENDATION_LINE_FORMAT,
        "position",
        "title",
    )
    return RecommendationResult(
        folder,
        recommendations,
        _format_summary(profile, split_stats, search, ranked.take(NUM_RECOMMENDATIONS)),
    )


def _format_summary(
    profile: Row,
    split_stats: list[Row],
    search: GridSearchResult,
    recommendations: list[Row],
) -> dict[str, list[str]]:
    def format_line(template: str, *values: object) -> str:
        return template % tuple("null" if value is None else value for value in values)

    split_sizes = {row.split_name: row.n_ratings for row in split_stats}
    best_settings = search.best.settings
    return {
        "counts": [
            format_line(
                COUNTS_LINE_FORMAT, profile.n_ratings, profile.n_users, profile.n_items
            )
        ],
        "splits": [
            format_line(
                SPLITS_LINE_FORMAT,
                split_sizes[splits.TRAIN],
                split_sizes[splits.VALIDATION],
                split_sizes[splits.TEST],
            )
        ],
        "grid": [
            format_line(
                GRID_LINE_FORMAT,
                score.rmse,
                settings.rank,
                settings.regularization,
                settings.iterations,
            )
            for settings, score in search.validation.items()
        ],
        "best": [
            format_line(
                BEST_MODEL_LINE_FORMAT,
                best_settings.rank,
                best_settings.regularization,
                search.test.rmse,
            )
        ],
        "movies": [
            format_line(RECOMMENDATION_LINE_FORMAT, row.position, row.title)
            for row in recommendations
        ],
    }


def _build_recommendations(
    search: GridSearchResult, user_id: int, movies: DataFrame
) -> DataFrame:
    """Return the user's top movies with titles, adding the best model's hyperparameters and test RMSE to each row."""
    model = search.best
    top_items = recommend_top_items(
        model, model.vectors("user").filter(F.col("id") == user_id)
    ).drop("user_id")
    return popularity.with_titles(
        top_items, movies, max_rows=NUM_RECOMMENDATIONS
    ).withColumns(
        {
            "model_rank": F.lit(model.settings.rank),
            "model_iterations": F.lit(model.settings.iterations),
            "model_lambda": F.lit(model.settings.regularization),
            "test_rmse": F.lit(search.test.rmse).cast("double"),
        }
    )
