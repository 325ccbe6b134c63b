"""Test keyed tables, scratch tables and incrementally updated tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clickloom import settings
from clickloom.plans.movies import latest
from clickloom.plans.traffic import incremental, totals
from clickloom.storage import folders
from clickloom.storage.keyed_table import KeyedTable
from clickloom.storage.outputs import write_once
from clickloom.storage.scratch import (
    CHECKPOINT_OPTION,
    Snapshot,
    ensure_checkpoint_folder,
)
from tests.awkward_tables import PAGECOUNTS
from tests.support import (
    read_file_contents,
    make_dataframe,
    numbered,
    session_options,
    collect_sorted_rows,
)

SCHEMA = "key STRING, value INT"


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])


def put(table: KeyedTable, rows: list[tuple], label: str | None = None) -> None:
    table.upsert(table.spark.createDataFrame(rows, SCHEMA), label)


def get_versions_read(table: KeyedTable) -> set[str]:
    return {path.split("/")[-3] for path in table.read().inputFiles()}


def test_upsert_replaces_all_rows_for_matching_keys_only(table):
    assert collect_sorted_rows(table.read()) == []
    put(table, [("a", 1), ("a", 2), ("b", 3), (None, 4)])
    put(table, [("a", 5), ("c", 6), ("c", 7)])
    put(table, [("c", 8), (None, 9)])
    assert collect_sorted_rows(table.read()) == [
        (None, 9),
        ("a", 5),
        ("b", 3),
        ("c", 8),
    ]


def test_upsert_skips_committed_label_after_compaction(table):
    put(table, [("a", 1), ("b", 1)], "batch-0")
    put(table, [("a", 2)], "batch-1")
    table.compact()
    put(table, [("a", 1), ("b", 1)], "batch-0")
    assert get_versions_read(table) == {"0000000003"}
    put(table, [("b", 3)], "batch-2")
    assert collect_sorted_rows(table.read()) == [("a", 2), ("b", 3)]


def test_deletes_survive_partial_compaction_and_keys_can_be_reinserted(spark, table):
    put(table, [("a", 1), (None, 2), *[("large", 0)] * 20])
    with session_options(spark, {settings.MAX_LIVE_VERSIONS.option: 2}):
        table.delete(
            spark.createDataFrame([("a",), (None,), ("absent",)], "key STRING")
        )
        put(table, [("a", 3)])
    assert get_versions_read(table) == {"0000000001", "0000000004"}
    assert collect_sorted_rows(table.read().distinct()) == [("a", 3), ("large", 0)]


def test_many_upserts_keep_live_versions_bounded_and_skip_committed_labels(
    spark, table
):
    def upsert_batch(batch_id: int) -> None:
        table.upsert(
            spark.sql(f"SELECT '{batch_id % 50}' AS key, {batch_id} AS value"),
            f"batch-{batch_id}",
        )

    for batch_id in [*range(200), 0, 120]:
        upsert_batch(batch_id)
    assert len(get_versions_read(table)) <= settings.MAX_LIVE_VERSIONS.default
    assert collect_sorted_rows(table.read().select("value")) == [
        (batch_id,) for batch_id in range(150, 200)
    ]


@pytest.mark.parametrize("hint", ["1\n", ""])
def test_reads_latest_version_despite_stale_or_truncated_version_hint(
    spark, table, hint
):
    for value in range(3):
        put(table, [("a", value)])
    folders.write_text(spark, f"{table.path}/_newest", hint)
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_failed_upsert_leaves_table_files_unchanged(spark, table):
    put(table, [("a", 1)])
    files_before = read_file_contents(table.path)
    failing_df = spark.range(1).select(
        F.raise_error("failure made up for the test").cast("int").alias("x")
    )
    with pytest.raises(PySparkException):
        table.upsert(
            spark.createDataFrame([("a", 2)], SCHEMA), extras={"side": failing_df}
        )
    assert read_file_contents(table.path) == files_before


def test_write_once_does_not_overwrite_existing_output(spark, tmp_path):
    write_once(spark.range(1), str(tmp_path), "step")
    assert collect_sorted_rows(write_once(spark.range(5), str(tmp_path), "step")) == [
        (0,)
    ]


def test_snapshots_are_stored_in_shared_checkpoint_folder(spark):
    snapshot = Snapshot(spark.range(5), highest=F.max("id"))
    files = snapshot.rows.inputFiles()
    assert (snapshot.count, snapshot.measures["highest"]) == (5, 4)
    assert files and all(
        ensure_checkpoint_folder(spark).removeprefix("file:") in path for path in files
    )
    snapshot.discard()
    assert not any(Path(urlparse(path).path).exists() for path in files)


def make_fake_session(master: str, options: dict, checkpoint_dirs: list):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=options, sparkContext=context)


def test_cluster_requires_configured_checkpoint_folder():
    assert (
        ensure_checkpoint_folder(
            make_fake_session("yarn", {CHECKPOINT_OPTION: "hdfs:///shared"}, [])
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_OPTION):
        ensure_checkpoint_folder(make_fake_session("yarn", {}, []))


def test_local_mode_falls_back_to_local_checkpoint_folder():
    checkpoint_dirs = []
    assert [
        ensure_checkpoint_folder(make_fake_session("local[2]", {}, checkpoint_dirs))
    ] == checkpoint_dirs


def test_log_files_are_merged_once_when_batches_overlap_or_reuse_file_names(
    spark, tmp_path
):
    table = incremental.open_daily_totals_table(spark, str(tmp_path))
    first_file = {"part-0": ["20240102-000000 en A 1 0", "20240101-230000 en A 2 0"]}
    second_file = {"part-1": ["20240102-010000 en A 10 0", "20240102-010000 en B 20 0"]}
    same_name_file = {"part-0": ["20240102-020000 en A 100 0"] * 2}
    for batch in (first_file, first_file | second_file, same_name_file):
        incremental.merge_log_files(
            table, make_dataframe(spark, "pagecount_lines", numbered(batch))
        )
    assert collect_sorted_rows(table.read()) == [
        ("20240101", "A", 2),
        ("20240102", "A", 211),
        ("20240102", "B", 20),
    ]

    table.compact()
    files_before = read_file_contents(tmp_path)
    incremental.merge_log_files(
        table,
        make_dataframe(
            spark, "pagecount_lines", numbered(first_file | second_file)[::-1]
        ),
    )
    assert read_file_contents(tmp_path) == files_before


def test_upsert_ratings_is_idempotent(spark, tmp_path):
    table = latest.open_latest_ratings_table(spark, str(tmp_path))
    incoming_df = make_dataframe(
        spark,
        "ratings",
        [(1, 1, 1.0, 10), (1, 2, 1.0, 9), (1, 3, 2.0, 5), (1, 3, 3.0, 5)],
    )
    latest.upsert_ratings(
        table,
        make_dataframe(spark, "ratings", [(1, 1, 5.0, 10), (1, 2, 5.0, 10)]),
        latest.STORED,
    )
    latest.upsert_ratings(table, incoming_df, latest.DELIVERED)
    files_before = read_file_contents(tmp_path)
    latest.upsert_ratings(table, incoming_df, latest.DELIVERED)
    assert read_file_contents(tmp_path) == files_before
    expected = [
        (1, 1, 1.0, 10, "delivered"),
        (1, 2, 5.0, 10, "stored"),
        (1, 3, 3.0, 5, "delivered"),
    ]
    assert collect_sorted_rows(table.read()) == expected


def test_read_project_totals_prunes_other_partitions(spark, tmp_path):
    path = tmp_path / "totals"
    totals.write_project_totals(
        totals.aggregate_by_project_and_page(
            make_dataframe(spark, "pagecounts", PAGECOUNTS)
        ),
        str(path),
    )
    # Corrupt these files so that any attempt to read them fails.
    for part_file in path.glob("project=en/*.parquet"):
        part_file.write_text("not parquet")
    for project in ("007", ""):
        assert collect_sorted_rows(
            totals.read_project_totals(spark, str(path), project)
        ) == [(project, "Main_Page", 1, 2, 1)]
