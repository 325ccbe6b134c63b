"""Evaluation of factor models and baseline predictors on held-out ratings."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.operators.factors import (
    SIDES,
    FactorModel,
    ModelGrid,
    ModelSettings,
    ALSTrainer,
)
from clickloom.operators.skew import lookup_join
from clickloom.plans.movies.splits import TEST, TRAIN, VALIDATION, filter_by_split
from clickloom.storage.scratch import Snapshot

# Hyperparameter grid for model selection: rank x iterations x regularization.
PARAM_GRID = tuple(
    ModelSettings(*params) for params in product((8, 12), (10, 20), (0.1, 10.0))
)

_GRID_SCHEMA = pa.schema(
    {
        "model_rank": pa.int32(),
        "model_iterations": pa.int32(),
        "model_lambda": pa.float64(),
        "n_scored": pa.int64(),
        "n_dropped": pa.int64(),
        "validation_rmse": pa.float64(),
        "is_best": pa.bool_(),
        "test_rmse": pa.float64(),
    }
)


def rmse(prediction: Column) -> Column:
    """Return an aggregate expression for the RMSE of ``prediction`` against ``rating``, ignoring null predictions."""
    return F.sqrt(F.avg((prediction - F.col("rating")) ** 2))


class ModelScore(NamedTuple):
    """Evaluation metrics for a model. Cold-start ratings (unknown user or item) are counted as dropped."""

    n_scored: int
    n_dropped: int
    rmse: float | None


def score_model(
    model: FactorModel, ratings: DataFrame, max_rows: int | None = None
) -> ModelScore:
    """Evaluate a model on ``ratings``."""
    prediction = F.col("prediction")
    agg_exprs = F.count(prediction), F.count_if(prediction.isNull()), rmse(prediction)
    return ModelScore(*model.predict(ratings, max_rows).agg(*agg_exprs).first())


def score_models(models: ModelGrid, ratings: DataFrame) -> list[ModelScore]:
    """Evaluate all models in a grid in a single pass over ``ratings``."""
    snapshot = Snapshot(ratings.select("user_id", "item_id", "rating"))
    metrics = (
        models.predict(snapshot.rows, snapshot.count)
        .groupBy("model")
        .agg(F.count("*"), rmse(F.col("prediction")))
    )
    scores = {
        index: ModelScore(n_scored, snapshot.count - n_scored, error)
        for index, n_scored, error in metrics.collect()
    }
    snapshot.discard()
    return [
        scores.get(index, ModelScore(0, snapshot.count, None))
        for index in range(len(models.settings))
    ]


@dataclass(frozen=True)
class GridSearchResult:
    """Validation scores for each hyperparameter combination, plus the best model and its test score."""

    validation: dict[ModelSettings, ModelScore]
    best: FactorModel
    test: ModelScore

    def table(self) -> DataFrame:
        """Return one row per hyperparameter combination. ``test_rmse`` is set only for the best model."""
        rows = []
        for settings, score in self.validation.items():
            is_best = settings == self.best.settings
            params = (
                settings.rank,
                settings.iterations,
                float(settings.regularization),
            )
            rows.append((*params, *score, is_best, self.test.rmse if is_best else None))
        return self.best.factors.sparkSession.createDataFrame(
            pa.table(list(zip(*rows)), schema=_GRID_SCHEMA)
        )


def run_grid_search(
    training: DataFrame, held_out: DataFrame, grid: Sequence[ModelSettings] = PARAM_GRID
) -> GridSearchResult:
    """Fit the whole grid in shared passes and select the lowest RMSE on the validation split of ``held_out``.

    Ties are broken by grid order. Only the best model is evaluated on the test split, and it is not refit.
    """
    models = ALSTrainer(training).fit_all(grid)
    scores = score_models(models, filter_by_split(held_out, VALIDATION))
    best_model, _ = min(
        zip(models, scores),
        key=lambda pair: inf if pair[1].rmse is None else pair[1].rmse,
    )
    return GridSearchResult(
        dict(zip(grid, scores)),
        best_model,
        score_model(best_model, filter_by_split(held_out, TEST)),
    )


def find_cold_start_ratings(ratings: DataFrame) -> DataFrame:
    """Return held-out ratings that cannot be scored because their user or item is not in the training split."""
    cold_start_flags = [
        F.col(f"{side}_mean").isNull().alias(f"cold_{side}") for side in SIDES
    ]
    return (
        _with_training_means(ratings)
        .select(*ratings.columns, *cold_start_flags)
        .filter(F.col("cold_user") | F.col("cold_item"))
    )


def evaluate_baselines(ratings: DataFrame) -> DataFrame:
    """Evaluate the global, item and user training means on both held-out splits, excluding cold-start ratings."""
    global_mean = filter_by_split(ratings, TRAIN).agg(F.avg("rating")).scalar()
    is_scorable = F.col("user_mean").isNotNull() & F.col("item_mean").isNotNull()

    def build_metrics_struct(predictor: str, split: str) -> Column:
        in_split = F.col("split_name") == split
        return F.struct(
            F.lit(predictor).alias("predictor"),
            F.lit(split).alias("split_name"),
            F.count_if(in_split & is_scorable).alias("n_scored"),
            F.count_if(in_split & ~is_scorable).alias("n_dropped"),
            rmse(F.when(in_split & is_scorable, F.col(predictor))).alias("rmse"),
        )

    cases = product(("global_mean", "item_mean", "user_mean"), (TEST, VALIDATION))
    held_out = _with_training_means(ratings).withColumn("global_mean", global_mean)
    return held_out.agg(
        F.array(*(build_metrics_struct(*case) for case in cases)).alias("errors")
    ).select(F.inline("errors"))


def _with_training_means(ratings: DataFrame) -> DataFrame:
    """Return held-out ratings with the training ``user_mean`` and ``item_mean`` (null for unknown users or items)."""
    held_out = joined = filter_by_split(ratings, TEST, VALIDATION)
    for side in SIDES:
        means = (
            filter_by_split(ratings, TRAIN)
            .groupBy(f"{side}_id")
            .agg(F.avg("rating").alias(f"{side}_mean"))
        )
        joined = lookup_join(joined, means, f"{side}_id", "left", keys_from=held_out)
    return joined
