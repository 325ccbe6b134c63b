"""Helpers for building inputs and comparing results."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from clickloom import settings
from clickloom.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}

# Tuned for a short-lived session on small datasets, where startup and allocation overhead dominate.
TEST_SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "2m",
    "spark.shuffle.sort.bypassMergeThreshold": "0",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Low thresholds that force small inputs through the code paths for large, skewed tables.
FORCE_SPLIT_OPTIONS = {
    settings.ROWS_PER_JOIN_KEY.option: 3,
    settings.LINKS_PER_TASK.option: 5,
    settings.VECTORS_PER_BLOCK.option: 4,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 5,
}


@contextmanager
def session_options(spark, options: dict):
    """Temporarily set Spark session options, restoring the previous values on exit."""
    previous_options = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_options.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def running(spark, queries, data_dir: str):
    """Submit queries to a thread pool and yield a dict mapping each query to a future of its Arrow table."""
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            query: pool.submit(lambda query: query(spark, data_dir).toArrow(), query)
            for query in queries
        }
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def bytes_read(spark):
    """Yield a function that returns the number of bytes Spark has read from local files since entering the context."""

    def get_total_bytes_read() -> int:
        statistics = (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
                "file"
            )
        )
        return statistics.getLong("bytesRead") if statistics else 0

    baseline = get_total_bytes_read()
    yield lambda: get_total_bytes_read() - baseline


def fail(*_):
    """Raise an error to simulate a failing sink or callback."""
    raise RuntimeError("failure made up for the test")


def make_timestamp(seconds: float) -> datetime:
    """Return the UTC timestamp ``seconds`` after the start of 2024."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Create an Arrow table from rows using the named table's schema."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema({column: _ARROW_TYPES[sql_type] for column, sql_type in columns})
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_dataframe(spark, table_name: str, rows: list[tuple]):
    """Create a DataFrame from rows using the named table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def numbered(files: dict[str, list[str]]) -> list[tuple]:
    """Return (file name, line number, line) rows for a lines table, numbering each file from 1."""
    return [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every table to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, files: dict[str, list[str]]) -> str:
    """Write plain text files to ``folder``, creating it if needed, and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(folder)


def text_lines(folder: str | Path) -> list[str]:
    """Read the lines of a text output directory in part-file order."""
    assert Path(folder).is_dir()
    content = b"".join(
        part_file.read_bytes() for part_file in sorted(Path(folder).glob("part-*"))
    )
    return content.decode().split("\n")[:-1]


def read_file_contents(folder: str | Path) -> dict[Path, bytes]:
    """Snapshot the contents of every file under ``folder`` so tests can assert that nothing changed."""
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result) -> list[tuple]:
    """Collect a DataFrame or Arrow table as sorted tuples, with timestamps in UTC."""
    table = _to_arrow(result)
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.field(index).type),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in sort_indices
        ],
    )


def assert_same_table(actual, expected) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for found, wanted in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(map(_values_match, found, wanted)), f"{found} != {wanted}"


def assert_estimates_within_tolerance(
    estimates: dict, exact: dict, p95_error: float, max_error: float
) -> None:
    """Assert relative error <= ``p95_error`` for 95% of keys and <= ``max_error`` for all, ignoring absolute errors <= 2."""
    assert estimates.keys() == exact.keys()
    errors = [
        abs(estimates[key] - value) / value
        for key, value in exact.items()
        if abs(estimates[key] - value) > 2
    ]
    assert sum(error > p95_error for error in errors) <= 0.05 * len(exact)
    assert max(errors, default=0) <= max_error


def _to_arrow(result) -> pa.Table:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    fields = [
        (f.name, _ARROW_TYPES["TIMESTAMP"] if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
