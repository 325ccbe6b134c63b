"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss. It also gives Spark accurate size statistics, so it is broadcast in joins
only when it really is small.
"""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickloom.session import is_single_machine
from clickloom.storage import folders

CHECKPOINT_OPTION = "spark.checkpoint.dir"


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    If none is configured, only single-machine sessions fall back to a local temp folder, deleted on process exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_OPTION, None) or sc.getCheckpointDir()
    if not folder:
        if not is_single_machine(sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_OPTION} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="clickloom-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint folder. Data written there is not cleaned up automatically."""
    return f"{ensure_checkpoint_folder(spark).rstrip('/')}/clickloom/{prefix}-{uuid4().hex}"


def resolve_output_path(spark: SparkSession, output_path: str | None, name: str) -> str:
    """Return the path of subfolder ``name`` under ``output_path``, or a new scratch path if no output path is given."""
    return f"{output_path}/{name}" if output_path else new_scratch_path(spark, name)


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a unique scratch folder that is deleted when the application exits."""
    folder = folders.create(spark, new_scratch_path(spark, prefix))
    file_system, hadoop_path = folders.resolve_path(spark, folder)
    file_system.deleteOnExit(hadoop_path)
    return folder


class Snapshot:
    """A DataFrame materialized to Parquet and kept until it is discarded or the application exits.

    ``rows`` reads the table. ``count`` and the aggregates in ``measures`` are observed during the write, so they
    require no extra scan.
    """

    def __init__(self, rows: DataFrame, **measures: Column):
        spark = rows.sparkSession
        self.folder = folder = new_scratch_path(spark, "snapshot")
        observation = Observation()
        aggregates = [measure.alias(name) for name, measure in measures.items()]
        rows.observe(
            observation, F.count("*").alias("count"), *aggregates
        ).write.parquet(folder)
        self._file_system, self._location = folders.resolve_path(spark, folder)
        self._file_system.deleteOnExit(self._location)
        self.rows: DataFrame = spark.read.schema(rows.schema).parquet(folder)
        self.measures: dict = observation.get
        self.count: int = self.measures["count"]

    def discard(self) -> None:
        """Delete the table immediately. ``rows`` must not be read afterwards."""
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a temporary Parquet table, so that it can be reused without recomputation."""
    return Snapshot(rows).rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Partitions on a lost executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
