"""File and folder operations on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_PATH_CLASS = "org.apache.hadoop.fs.Path"


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, _PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_exists(spark: SparkSession, glob: str) -> bool:
    """Return whether any file or folder matches ``glob``."""
    file_system, hadoop_path = resolve_path(spark, glob)
    return bool(file_system.globStatus(hadoop_path))


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder does not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def create(spark: SparkSession, path: str) -> str:
    """Create a folder and its parents, and return its path."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")
    return path


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder. The target's parent must exist and the target must not."""
    file_system, target_path = resolve_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(resolve_path(spark, source)[1], target_path):
        raise OSError(f"cannot move {source} to {target}")


def create_run_folder(spark: SparkSession, output_path: str) -> str:
    """Create the next ``run-NNNNN`` folder under ``output_path``, so that reruns do not overwrite earlier results."""
    run_ids = (
        name.removeprefix("run-")
        for name in children(spark, output_path)
        if name.startswith("run-")
    )
    latest_run_id = max(
        (int(run_id) for run_id in run_ids if run_id.isdecimal()), default=0
    )
    return create(spark, f"{output_path}/run-{latest_run_id + 1:05d}")


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new hidden staging folder for output that the caller then moves into ``parent`` atomically.

    On exit, only the staging folder and its remaining contents are deleted.
    """
    path = create(spark, f"{parent}/_staging-{uuid4().hex}")
    try:
        yield path
    finally:
        file_system, hadoop_path = resolve_path(spark, path)
        file_system.delete(hadoop_path, True)
