"""Model refresh: retrain on new ratings and promote the candidate if it outperforms the current model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.factors import FactorModel, ALSTrainer
from clickloom.plans.movies.evaluation import score_model
from clickloom.plans.movies.splits import TEST, TRAIN, VALIDATION, filter_by_split
from clickloom.storage import folders
from clickloom.storage.scratch import materialize

_REPORT_SCHEMA = (
    "model STRING, n_train BIGINT, n_users BIGINT, n_items BIGINT, n_compared BIGINT, "
    "validation_rmse DOUBLE, serving BOOLEAN, test_rmse DOUBLE"
)


def refresh_model(current_path: str, ratings: DataFrame, folder: str) -> DataFrame:
    """Train a ``candidate`` in ``folder`` with the current model's settings and return one report row per model.

    Both models are evaluated on the held-out ``ratings`` that the current model can score. The candidate is promoted
    only if its validation RMSE is lower. Only the serving model is evaluated on the test split, and its path is
    written to the ``serving`` file.
    """
    spark = ratings.sparkSession
    paths = {"current": current_path, "candidate": f"{folder}/candidate"}
    current = FactorModel.load(spark, current_path)
    candidate = ALSTrainer(filter_by_split(ratings, TRAIN)).fit(
        current.settings, paths["candidate"]
    )
    models = {"current": current, "candidate": candidate}
    predictions = current.predict(filter_by_split(ratings, TEST, VALIDATION))
    eval_ratings = materialize(
        predictions.dropna(subset="prediction").drop("prediction")
    )
    scores = {
        name: score_model(model, filter_by_split(eval_ratings, VALIDATION))
        for name, model in models.items()
    }
    serving_name = min(
        scores,
        key=lambda name: (
            float("inf") if scores[name].rmse is None else scores[name].rmse
        ),
    )
    test_rmse = score_model(
        models[serving_name], filter_by_split(eval_ratings, TEST)
    ).rmse
    folders.write_text(spark, f"{folder}/serving", paths[serving_name])

    def build_report_row(name: str) -> tuple:
        is_user = F.col("side") == "user"
        is_serving = name == serving_name
        n_train = F.coalesce(F.sum(F.when(is_user, F.col("n_ratings"))), F.lit(0))
        counts = (
            models[name]
            .factors.agg(n_train, F.count_if(is_user), F.count_if(~is_user))
            .first()
        )
        return (
            name,
            *counts,
            scores[name].n_scored,
            scores[name].rmse,
            is_serving,
            test_rmse if is_serving else None,
        )

    return spark.createDataFrame(list(map(build_report_row, models)), _REPORT_SCHEMA)


def load_serving_model(spark: SparkSession, folder: str) -> FactorModel:
    """Load the model that :func:`refresh_model` selected for serving."""
    return FactorModel.load(spark, folders.read_text(spark, f"{folder}/serving"))
