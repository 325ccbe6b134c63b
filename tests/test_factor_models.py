"""Verify that factor models fit the data and that derived results match brute-force computations."""

import math
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from clickloom import settings
from clickloom.operators.factors import (
    FACTOR_SCHEMA,
    FactorModel,
    ModelGrid,
    ModelSettings,
    ALSTrainer,
)
from clickloom.operators.least_squares import initial_factors
from clickloom.plans.movies import evaluation, monitoring, queries, refresh
from clickloom.plans.movies.sql import VALID_RATINGS, VALID_RATING_LINES
from clickloom.sources.text_files import TextFiles
from tests.support import (
    FORCE_SPLIT_OPTIONS,
    assert_same_table,
    fail,
    run_sql,
    running,
    session_options,
    collect_sorted_rows,
    write_files,
)

MODEL_QUERIES = (
    queries.factor_model_train,
    queries.factor_model_predict,
    queries.recommend_all_users,
    queries.recommend_unseen_movies,
    queries.similar_movies,
    queries.new_user_fold_in,
    queries.recommendation_hit_rate,
    queries.streaming_rating_scores,
    queries.factor_model_grid_search,
)


def root_mean_square(errors) -> float:
    return math.sqrt(np.mean(np.square(list(errors))))


def solve_least_squares_vector(
    vectors: list[np.ndarray], ratings: list[float]
) -> np.ndarray:
    design_matrix = np.array(vectors)
    penalty = math.sqrt(0.1 * len(ratings)) * np.eye(design_matrix.shape[1])
    return np.linalg.lstsq(
        np.vstack([design_matrix, penalty]),
        np.r_[ratings, np.zeros(design_matrix.shape[1])],
    )[0]


def split_user_item_vectors(factors_df) -> tuple[dict, dict]:
    rows = collect_sorted_rows(factors_df)
    return tuple(
        {row[1]: np.array(row[3]) for row in rows if row[0] == side}
        for side in ("user", "item")
    )


def assert_top_k(
    rows: list[tuple], scores: dict[int, dict[int, float]], k: int
) -> None:
    """Assert that sorted ``(key, position, item, score)`` rows hold each key's top ``k`` candidates in ``scores``."""
    rankings = defaultdict(list)
    for key, position, item, score in rows:
        assert position == len(rankings[key])
        assert score == pytest.approx(scores[key][item], abs=1e-4)
        rankings[key].append((-score, item))
    assert rankings.keys() == {key for key, candidates in scores.items() if candidates}
    for key, ranking in rankings.items():
        items = {item for _, item in ranking}
        assert ranking == sorted(ranking) and len(items) == len(ranking) == min(
            k, len(scores[key])
        )
        assert all(
            score <= -ranking[-1][0] + 1e-4
            for item, score in scores[key].items()
            if item not in items
        )


class TrainedModel:
    """The default model for a dataset and its input data, collected into plain Python values."""

    def __init__(self, data_dir: str, futures: dict):
        self.data_dir = data_dir
        self._results = futures
        self.factors = futures[queries.factor_model_train].result()
        self.users, self.items = split_user_item_vectors(self.factors)
        ratings = collect_sorted_rows(run_sql(VALID_RATINGS, data_dir))
        self.training = [row[1:4] for row in ratings if row[0] == "train"]
        self.held_out = [row for row in ratings if row[0] != "train"]
        self.warm = [row for row in self.held_out if self.knows(*row[1:3])]
        self.mean = sum(row[2] for row in self.training) / max(1, len(self.training))
        self.delivered = collect_sorted_rows(run_sql(VALID_RATING_LINES, data_dir))
        self.titles = dict(
            collect_sorted_rows(run_sql("SELECT item_id, title FROM movies", data_dir))
        )

    def rows(self, query) -> list[tuple]:
        return collect_sorted_rows(self._results[query].result())

    def knows(self, user: int, item: int) -> bool:
        return user in self.users and item in self.items

    def predict(self, user: int, item: int) -> float:
        return self.users[user] @ self.items[item]

    def scores(self, vectors: dict) -> dict[int, dict[int, float]]:
        return {
            user: {
                item: vector @ item_vector for item, item_vector in self.items.items()
            }
            for user, vector in vectors.items()
        }


@pytest.fixture(scope="module")
def trained(spark, data_dir):
    with running(spark, MODEL_QUERIES, data_dir) as futures:
        yield TrainedModel(data_dir, futures)


def test_training_fits_a_vector_for_every_user_and_item(trained):
    counts = Counter(
        key
        for user, item, _ in trained.training
        for key in (("user", user), ("item", item))
    )
    rows = collect_sorted_rows(trained.factors)
    assert [row[:3] for row in rows] == sorted(
        (*key, count) for key, count in counts.items()
    )
    assert all(len(row[3]) == 8 and np.isfinite(row[3]).all() for row in rows)
    if trained.training:
        rmse = root_mean_square(
            trained.predict(user, item) - rating
            for user, item, rating in trained.training
        )
        assert rmse <= 0.7 * root_mean_square(
            trained.mean - row[2] for row in trained.training
        )


def test_predictions_match_dot_products_from_model_with_same_seed(trained):
    rows = trained.rows(queries.factor_model_predict)
    assert sorted(row[:5] for row in rows) == sorted(trained.warm)
    assert [row[5] for row in rows] == pytest.approx(
        [trained.predict(*row[1:3]) for row in rows], abs=1e-4
    )
    if len(trained.training) >= 2000:
        baseline_rmse = root_mean_square(trained.mean - row[3] for row in rows)
        assert root_mean_square(row[5] - row[3] for row in rows) <= 0.8 * baseline_rmse


def test_recommends_top_k_movies_for_all_users(trained):
    rows = trained.rows(queries.recommend_all_users)
    assert all(row[3] == trained.titles.get(row[2]) for row in rows)
    assert_top_k(
        [(*row[:3], row[4]) for row in rows], trained.scores(trained.users), 50
    )


def test_unseen_recommendations_exclude_all_existing_user_item_pairs(trained):
    scores = trained.scores(trained.users)
    for user, item in collect_sorted_rows(
        run_sql("SELECT user_id, item_id FROM ratings", trained.data_dir)
    ):
        scores.get(user, {}).pop(item, None)
    rows = trained.rows(queries.recommend_unseen_movies)
    assert all(row[3] == trained.titles.get(row[2]) for row in rows)
    assert_top_k([(*row[:3], row[4]) for row in rows], scores, 10)


def test_similar_movies_are_ranked_by_cosine_similarity(trained):
    normalized = {
        item: vector / (np.linalg.norm(vector) or 1)
        for item, vector in trained.items.items()
    }
    expected = {
        item: {
            other: normalized[item] @ normalized[other]
            for other in normalized
            if other != item
        }
        for item in normalized
    }
    rows = trained.rows(queries.similar_movies)
    assert_top_k(rows, expected, 10)
    actual = {(item, other): cosine for item, _, other, cosine in rows}
    assert all(
        -1 <= cosine <= 1 and actual.get(pair[::-1], cosine) == cosine
        for pair, cosine in actual.items()
    )


def test_new_user_fold_in_matches_least_squares_solution(trained):
    ratings_by_user = defaultdict(list)
    for _, _, user, item, rating, *_ in trained.delivered:
        if user not in trained.users and item in trained.items:
            ratings_by_user[user].append((trained.items[item], rating))
    vectors = {
        user: solve_least_squares_vector(*zip(*user_ratings))
        for user, user_ratings in ratings_by_user.items()
    }
    rows = trained.rows(queries.new_user_fold_in)
    assert all(row[2] == len(ratings_by_user[row[0]]) for row in rows)
    assert_top_k([(*row[:2], *row[3:]) for row in rows], trained.scores(vectors), 10)


def test_hit_rates_match_brute_force(trained):
    relevant_items = defaultdict(set)
    for split, user, item, rating, _ in trained.warm:
        if split == "test" and rating >= 4:
            relevant_items[user].add(item)
    expected = []
    for user, scores in sorted(
        trained.scores({user: trained.users[user] for user in relevant_items}).items()
    ):
        hits = len(
            relevant_items[user].intersection(
                sorted(scores, key=lambda item: (-round(scores[item], 12), item))[:50]
            )
        )
        expected.append(
            (user, len(relevant_items[user]), hits, hits / len(relevant_items[user]))
        )
    assert trained.rows(queries.recommendation_hit_rate) == expected


def test_streaming_scores_each_file_exactly_once(trained):
    line_counts = collect_sorted_rows(
        run_sql(
            "SELECT file_name, count(*) FROM rating_lines GROUP BY ALL",
            trained.data_dir,
        )
    )
    rows = trained.rows(queries.streaming_rating_scores)
    assert [row[:2] for row in rows] == line_counts
    for file_name, _, n_valid, n_scored, rmse in rows:
        valid_ratings = [row[2:5] for row in trained.delivered if row[0] == file_name]
        errors = [
            trained.predict(user, item) - rating
            for user, item, rating in valid_ratings
            if trained.knows(user, item)
        ]
        assert (n_valid, n_scored) == (len(valid_ratings), len(errors))
        assert rmse == (
            pytest.approx(root_mean_square(errors), abs=1e-4) if errors else None
        )


def test_grid_search_evaluates_only_best_model_on_test_set(trained):
    rows = trained.rows(queries.factor_model_grid_search)
    rows.sort(key=lambda row: row[:3])
    assert [row[:3] for row in rows] == [
        (r, i, reg_param) for r in (8, 12) for i in (10, 20) for reg_param in (0.1, 10)
    ]
    scored = [row for row in trained.warm if row[0] == "validation"]
    n_validation = sum(row[0] == "validation" for row in trained.held_out)
    assert {row[3:5] for row in rows} == {(len(scored), n_validation - len(scored))}
    best = min(rows, key=lambda row: row[5] or 0)
    assert [row for row in rows if row[6]] == [best]
    assert all(row[7] is None for row in rows if row != best)
    if scored:
        default_rmse = root_mean_square(
            trained.predict(*row[1:3]) - row[3] for row in scored
        )
        assert rows[0][5] == pytest.approx(default_rmse, abs=1e-4)
    if len(trained.training) >= 2000:
        for split, rmse in (("validation", best[5]), ("test", best[7])):
            assert rmse <= 0.8 * root_mean_square(
                trained.mean - row[3] for row in trained.warm if row[0] == split
            )


def test_refresh_serves_model_with_lower_validation_rmse(spark, trained, tmp_path):
    current, candidate = queries.model_refresh_job(
        spark, trained.data_dir, str(tmp_path)
    ).collect()
    split_by_bucket = {
        bucket: "train" if bucket < 6 else "test" if bucket < 8 else "validation"
        for bucket in range(-9, 10)
    }
    new_ratings = [(split_by_bucket[row[6]], *row[2:5]) for row in trained.delivered]
    eval_ratings = [
        row[:4] for row in trained.held_out + new_ratings if trained.knows(*row[1:3])
    ]
    assert current[1:4] == (
        len(trained.training),
        len(trained.users),
        len(trained.items),
    )
    assert candidate.n_train == len(trained.training) + sum(
        row[0] == "train" for row in new_ratings
    )
    assert (
        current.n_compared
        == candidate.n_compared
        == sum(row[0] == "validation" for row in eval_ratings)
    )
    selected, rejected = sorted(
        [current, candidate], key=lambda row: row.validation_rmse or 0
    )
    assert selected.serving and not rejected.serving and rejected.test_rmse is None

    users, items = split_user_item_vectors(
        refresh.load_serving_model(spark, f"{tmp_path}/model-refresh").factors
    )
    errors = [
        users[user] @ items[item] - rating
        for split, user, item, rating in eval_ratings
        if split == "test"
    ]
    assert selected.test_rmse == (
        pytest.approx(root_mean_square(errors), abs=1e-4) if errors else None
    )
    if len(trained.training) >= 2000:
        assert selected.test_rmse <= 0.8 * root_mean_square(
            trained.mean - row[3] for row in eval_ratings if row[0] == "test"
        )


def test_rmse_pairs_each_rating_with_its_own_prediction(spark):
    df = spark.createDataFrame(
        [(5.0, 4.5), (3.0, 3.5), (4.0, 4.5), (1.0, None)], "rating DOUBLE, guess DOUBLE"
    )
    assert df.agg(evaluation.rmse(df.guess)).first()[0] == 0.5


@pytest.fixture(scope="module")
def lopsided_ratings(spark):
    """Return skewed rank-2 ratings in which one movie and one duplicated row each make up about a third of the rows."""
    pairs = [
        (user, item)
        for user in range(60)
        for item in range(1, 20)
        if (user + item) % 4 == 0
    ]
    pairs += [(user, 0) for user in range(60)] * 5 + [(7, 1)] * 300
    rows = [(user, item, float(1 + (user % 3) * (item % 3))) for user, item in pairs]
    return spark.createDataFrame(rows, "user_id BIGINT, item_id BIGINT, rating DOUBLE")


def test_save_and_load_preserve_settings_and_predictions(
    spark, lopsided_ratings, tmp_path
):
    model = ALSTrainer(lopsided_ratings).fit(
        ModelSettings(rank=3, iterations=2, regularization=1, seed=5)
    )
    model.save(str(tmp_path / "model"))
    loaded = FactorModel.load(spark, str(tmp_path / "model"))
    assert loaded.settings == model.settings
    assert_same_table(loaded.predict(lopsided_ratings), model.predict(lopsided_ratings))


def test_replayed_micro_batch_is_scored_exactly_once(spark, tmp_path):
    factors_df = spark.createDataFrame(
        [("user", 1, 1, [2.0]), ("item", 7, 1, [1.5])], FACTOR_SCHEMA
    )
    lines_df = TextFiles(
        spark,
        write_files(tmp_path / "in", {"new": ["1::7::5::0", "2::7::5::0", "1::7"]}),
    ).stream()
    metrics_dir = str(tmp_path / "tallies")
    checkpoint_dir = str(tmp_path / "checkpoint")
    job = monitoring.build_scoring_job(
        lines_df,
        FactorModel(factors_df, ModelSettings(rank=1)),
        metrics_dir,
        checkpoint_dir,
    )
    with pytest.raises(StreamingQueryException):
        replace(job, sinks=[*job.sinks, fail]).catch_up()
    job.catch_up()
    assert collect_sorted_rows(
        monitoring.aggregate_errors_by_file(spark, metrics_dir)
    ) == [("new", 3, 2, 1, 2.0)]


def train_reference_als(
    ratings: list[tuple], model_settings: ModelSettings
) -> tuple[dict, dict]:
    by_user = defaultdict(list)
    by_item = defaultdict(list)
    for user, item, rating in ratings:
        by_user[user].append((item, rating))
        by_item[item].append((user, rating))

    def solve_factors(groups: dict, fixed_factors: dict) -> dict:
        return {
            id: solve_least_squares_vector(
                *zip(*((fixed_factors[other], r) for other, r in group))
            )
            for id, group in groups.items()
        }

    users = dict(
        zip(by_user, initial_factors(np.array(list(by_user)), model_settings.track))
    )
    for _ in range(model_settings.iterations):
        items = solve_factors(by_item, users)
        users = solve_factors(by_user, items)
    return users, items


@pytest.mark.parametrize(("partitions", "block_size"), [(1, 2_000_000), (3, 100)])
def test_model_matches_reference_als_across_partitions_and_block_sizes(
    spark, lopsided_ratings, partitions, block_size
):
    """A block size of 100 splits the aggregation for two hot keys: a movie and a user with a 64-bit ID."""
    hot_user_ratings = [(2**40, item, float(1 + item % 3)) for item in range(20)]
    ratings = collect_sorted_rows(lopsided_ratings) + hot_user_ratings
    model_settings = ModelSettings(rank=3, iterations=6, seed=-3)
    ratings_df = spark.createDataFrame(ratings, lopsided_ratings.schema).repartition(
        partitions
    )
    with session_options(
        spark, FORCE_SPLIT_OPTIONS | {settings.RATINGS_PER_BLOCK.option: block_size}
    ):
        model = ALSTrainer(ratings_df).fit(model_settings)
    users, items = split_user_item_vectors(model.factors)
    assert model.factors.count() == len(users) + len(items) == 81
    assert collect_sorted_rows(model.factors.groupBy("side").sum("n_ratings")) == [
        ("item", len(ratings)),
        ("user", len(ratings)),
    ]
    for actual, expected in zip(
        (users, items), train_reference_als(ratings, model_settings)
    ):
        assert all(
            actual[id] == pytest.approx(vector, abs=1e-5)
            for id, vector in expected.items()
        )
    rmse = root_mean_square(
        users[user] @ items[item] - rating for user, item, rating in ratings
    )
    assert rmse <= 0.4 * np.std([row[2] for row in ratings])


def test_jointly_trained_models_match_separate_fits(lopsided_ratings):
    grid = [ModelSettings(2, 1), ModelSettings(3, 2), ModelSettings(3, 1, seed=1)]
    for model_settings, model in zip(
        grid, ALSTrainer(lopsided_ratings).fit_all(grid), strict=True
    ):
        reference_factors = train_reference_als(
            collect_sorted_rows(lopsided_ratings), model_settings
        )
        for actual, expected in zip(
            split_user_item_vectors(model.factors), reference_factors
        ):
            assert all(
                actual[id] == pytest.approx(vector, abs=1e-5)
                for id, vector in expected.items()
            )


@pytest.mark.parametrize(
    "options", [{}, FORCE_SPLIT_OPTIONS], ids=["broadcast", "salted"]
)
def test_models_of_different_ranks_are_scored_in_one_pass(spark, options):
    def make_factors_df(user_vector: list[float], item_vector: list[float]):
        return spark.createDataFrame(
            [("user", 1, 1, user_vector), ("item", 1, 1, item_vector)], FACTOR_SCHEMA
        )

    low_rank = ModelSettings(rank=1, iterations=1)
    high_rank = ModelSettings(rank=3, iterations=2)
    factors_by_iteration = {
        1: make_factors_df([2.0] * 4, [2.0] * 4),
        2: make_factors_df([9.0, 1.0, 2.0, 0.5], [9.0, 1.0, 0.5, -2.0]),
    }
    models = ModelGrid(
        [low_rank, high_rank],
        factors_by_iteration,
        {low_rank.track: 0, high_rank.track: 1},
    )
    rows = [(1, 1, 3.0)] * 10 + [(1, 2, 3.0), (2, 1, 3.0), (None, 1, 3.0)]
    ratings_df = spark.createDataFrame(
        rows, "user_id BIGINT, item_id BIGINT, rating DOUBLE"
    )
    with session_options(spark, options):
        assert evaluation.score_models(models, ratings_df) == [
            (10, 3, 1.0),
            (10, 3, 2.0),
        ]
        assert (
            evaluation.score_models(models, ratings_df.filter("user_id = 2"))
            == [(0, 1, None)] * 2
        )
