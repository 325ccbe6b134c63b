"""Streaming monitoring of a saved model's prediction error on incoming rating files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.factors import FactorModel
from clickloom.sources.ratings import parse_ratings
from clickloom.sources.tables import read_parquet_paths
from clickloom.sources.text_files import file_name
from clickloom.storage import folders
from clickloom.storage.outputs import write_once
from clickloom.streaming.job import StreamJob

_BATCH_METRICS_SCHEMA = (
    "path STRING, n_lines BIGINT, n_valid BIGINT, n_scored BIGINT, squared_error DOUBLE"
)


def build_scoring_job(
    lines: DataFrame, model: FactorModel, metrics_path: str, checkpoint_path: str
) -> StreamJob:
    """Build a job that scores a ``path``/``line`` stream and idempotently writes per-file metrics for each batch.

    The factors are joined per micro-batch because a streaming join could not salt hot keys (popular movies).
    """

    def write_batch_metrics(batch: DataFrame, batch_label: str) -> None:
        is_valid = F.col("valid")
        scored = model.predict(batch.filter(is_valid)).unionByName(
            batch.filter(~is_valid), allowMissingColumns=True
        )
        metrics = scored.groupBy("path").agg(
            F.count("*").alias("n_lines"),
            F.count_if(is_valid).alias("n_valid"),
            F.count("prediction").alias("n_scored"),
            F.sum((F.col("prediction") - F.col("rating")) ** 2).alias("squared_error"),
        )
        write_once(metrics, metrics_path, batch_label)

    return StreamJob(
        parse_ratings(lines).rows.drop("line", "ts"),
        "append",
        [write_batch_metrics],
        checkpoint_path,
    )


def aggregate_errors_by_file(spark: SparkSession, metrics_path: str) -> DataFrame:
    """Aggregate the metrics from :func:`build_scoring_job` into total, valid and scored line counts and RMSE per file."""
    batch_paths = [
        f"{metrics_path}/{name}" for name in folders.children(spark, metrics_path)
    ]
    metrics_by_file = read_parquet_paths(
        spark, _BATCH_METRICS_SCHEMA, batch_paths
    ).groupBy(file_name())
    count_exprs = (
        F.sum(name).alias(name) for name in ("n_lines", "n_valid", "n_scored")
    )
    return metrics_by_file.agg(
        *count_exprs,
        F.sqrt(F.try_divide(F.sum("squared_error"), F.sum("n_scored"))).alias("rmse"),
    )
