"""Test salted joins, row numbering, co-occurrence counts and seeded sampling."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from clickloom import settings
from clickloom.operators import ranking
from clickloom.operators.cooccurrence import ITEMS_PER_RUN, cooccurrences
from clickloom.operators.sampling import bernoulli_sample_positions
from clickloom.operators.skew import HotKeys, lookup_join
from tests.support import (
    FORCE_SPLIT_OPTIONS,
    assert_same_table,
    session_options,
    collect_sorted_rows,
)


@pytest.fixture
def skewed(spark):
    """Return a 30,000-row DataFrame in which every third row has the same key."""
    return spark.range(30_000, numPartitions=24).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.createDataFrame(
        [(key, 1) for key in [1] * 20 + [2] * 20 + [None] * 20 + [3, 4]],
        "key INT, x INT",
    )
    lookup_df = spark.createDataFrame(
        [(1, "hot"), (3, "cold"), (5, "unused")], "key INT, value STRING"
    )
    with session_options(spark, FORCE_SPLIT_OPTIONS):
        assert_same_table(
            lookup_join(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
        )


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_join_distributes_duplicate_rows_across_partitions(
    spark, skewed, hot_key
):
    lookup_df = spark.range(30_000).select(
        F.col("id").alias("key"), F.col("id").alias("value")
    )
    options = {
        settings.ROWS_PER_JOIN_KEY.option: 200,
        "spark.sql.shuffle.partitions": 12,
    }
    with session_options(spark, FORCE_SPLIT_OPTIONS | options):
        joined_df = lookup_join(skewed.replace(0, hot_key), lookup_df, "key", "left")
        partition_sizes = [
            n
            for _, n in collect_sorted_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 5_000


def test_tables_without_hot_keys_are_not_salted(skewed):
    assert HotKeys.find(skewed, "key").pieces is None


def test_lookup_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError):
        lookup_join(skewed, skewed.distinct(), "key", "full")


def test_row_numbers_are_contiguous_across_partitions(spark):
    df = spark.range(1000).select(
        "id", F.greatest(F.col("id") % 10, F.lit(6)).alias("group")
    )
    with session_options(
        spark, FORCE_SPLIT_OPTIONS | {"spark.sql.shuffle.partitions": 7}
    ):
        global_rows = collect_sorted_rows(ranking.number_rows(df, [F.desc("id")]))
        grouped_rows = collect_sorted_rows(
            ranking.number_rows_per_group(df, "group", [F.desc("id")])
        )
    assert [position for _, _, position in global_rows] == list(range(999, -1, -1))
    for group, size in {6: 700, 7: 100, 8: 100, 9: 100}.items():
        assert [row[2] for row in grouped_rows if row[1] == group] == list(
            range(size - 1, -1, -1)
        )


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame(
        [(4, 1), (3, 7), (2, 7), (1, 5), (0, 5)], "id INT, n INT"
    )
    assert collect_sorted_rows(ranking.top_k(df, "n", "id", 3)) == [
        (0, 2, 7),
        (1, 3, 7),
        (2, 0, 5),
    ]


def test_cooccurrence_counts_match_brute_force_around_chunk_size_boundary(spark):
    sizes = (
        0,
        1,
        2,
        ITEMS_PER_RUN,
        ITEMS_PER_RUN + 1,
        ITEMS_PER_RUN + 1,
        2 * ITEMS_PER_RUN,
        3 * ITEMS_PER_RUN + 5,
    )
    baskets = [list(range(size, 0, -1)) for size in sizes] + [[5, 5, 200]]
    item_counts = Counter(item for basket in baskets for item in set(basket))
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    baskets_df = spark.createDataFrame(
        [(basket,) for basket in [*baskets, None]], "basket ARRAY<INT>"
    )
    expected = sorted(
        (a, b, n, item_counts[a], item_counts[b]) for (a, b), n in pair_counts.items()
    )
    assert collect_sorted_rows(cooccurrences(baskets_df, "basket")) == expected


def test_bernoulli_sample_is_deterministic_for_fixed_seed():
    assert bernoulli_sample_positions(50, 0.2, seed=0) == [
        11,
        12,
        13,
        16,
        28,
        29,
        33,
        35,
        36,
        43,
        46,
    ]


@pytest.mark.parametrize("seed", [1, -7, 2**40])
def test_bernoulli_sample_matches_java_random(spark, seed):
    java_rng = spark._jvm.java.util.Random(seed)
    assert bernoulli_sample_positions(40, 0.5, seed) == [
        position for position in range(40) if java_rng.nextDouble() < 0.5
    ]
