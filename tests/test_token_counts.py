"""Tests that token counts are exact on edge cases and shuffles stay small and balanced. All messages are synthetic."""

import pytest
from pyspark.sql import functions as F

from clickloom.plans.hashtags.archive import token_counts
from clickloom.settings import ROWS_PER_JOIN_KEY
from tests.support import (
    make_timestamp,
    make_dataframe,
    session_options,
    collect_sorted_rows,
)

# Duplicate rows, texts that change on redelivery, null ids, null or blank texts, and irregular whitespace.
EDGE_CASE_TEXTS = [
    (1, "#a #a b"),
    (1, "#a #a b"),
    (2, "b c"),
    (2, "c d"),
    (2, None),
    (3, " #  B\tb b\u00a0c "),
    (4, ""),
    (5, "   "),
    (6, None),
    (7, "d"),
    (None, "b orphan"),
    (None, "orphan"),
]


def collect_shuffle_metrics(df) -> list[tuple[int, list[int]]]:
    """Run the query and return (records written, bytes per partition) for each shuffle in its plan."""

    def iter_shuffle_stats(node):
        if node.nodeName() == "ShuffleQueryStage":
            yield node.shuffle().metrics().apply(
                "shuffleRecordsWritten"
            ).value(), node.mapStats().get()
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_stats(node.plan())
        for index in range(node.children().size()):
            yield from iter_shuffle_stats(node.children().apply(index))

    df.collect()
    plan = df._jdf.queryExecution().executedPlan().executedPlan()
    return [
        (records_written, list(map_stats.bytesByPartitionId()))
        for records_written, map_stats in iter_shuffle_stats(plan)
    ]


@pytest.mark.parametrize(
    "limit", [100, 4, 1], ids=["no hot id", "some hot ids", "null id hot too"]
)
def test_edge_case_counts_are_independent_of_hot_key_threshold(spark, limit):
    statuses_df = make_dataframe(
        spark,
        "statuses",
        [
            (status_id, make_timestamp(0), make_timestamp(0), 1, text)
            for status_id, text in EDGE_CASE_TEXTS
        ],
    )
    with session_options(spark, {ROWS_PER_JOIN_KEY.option: limit}):
        assert collect_sorted_rows(token_counts(statuses_df)) == [
            ("#", True, 1, 1),
            ("#a", True, 4, 1),
            ("B\tb", False, 1, 1),
            ("b", False, 4, 2),
            ("b\u00a0c", False, 1, 1),
            ("c", False, 2, 1),
            ("d", False, 2, 2),
            ("orphan", False, 2, 0),
        ]


@pytest.mark.parametrize("texts", [[], [None, "", "  "]], ids=["no rows", "blank rows"])
def test_archive_without_tokens_returns_no_counts(spark, texts):
    assert (
        collect_sorted_rows(
            token_counts(
                make_dataframe(
                    spark,
                    "statuses",
                    [
                        (1, make_timestamp(0), make_timestamp(0), 1, text)
                        for text in texts
                    ],
                )
            )
        )
        == []
    )


def test_shuffle_records_scale_with_statuses_not_tokens(spark):
    text = " ".join(f"word{i}" for i in range(20))
    statuses_df = make_dataframe(
        spark,
        "statuses",
        [
            (status_id, make_timestamp(0), make_timestamp(0), 1, text)
            for status_id in range(5000)
        ],
    )
    assert (
        0
        < sum(
            records_written
            for records_written, _ in collect_shuffle_metrics(token_counts(statuses_df))
        )
        < 2 * 5000
    )


@pytest.mark.parametrize("hot_id", [0, None])
def test_hot_key_does_not_skew_shuffle_partitions(spark, hot_id):
    row_id = F.col("id")
    statuses_df = spark.range(20_000, numPartitions=2).select(
        F.when(row_id % 5 == 0, hot_id).otherwise(row_id).alias("status_id"),
        F.format_string("common a%d b%d", row_id, row_id).alias("text"),
    )
    with session_options(
        spark, {ROWS_PER_JOIN_KEY.option: 5000, "spark.sql.shuffle.partitions": 20}
    ):
        counts_df = token_counts(statuses_df)
        assert (
            max(
                max(partition_bytes) / sum(partition_bytes)
                for _, partition_bytes in collect_shuffle_metrics(counts_df)
            )
            < 0.1
        )
        assert (
            "common",
            False,
            20_000,
            16_000 + (hot_id is not None),
        ) in collect_sorted_rows(counts_df)
