"""Tests that ALS task input, memory use and output stay small as the ratings grow. All ratings are synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickloom import settings
from clickloom.operators.factors import ModelSettings, ALSTrainer
from clickloom.operators.least_squares import HalfStep, ModelVariant
from tests.support import session_options
from tests.test_factor_models import train_reference_als, split_user_item_vectors

HALF_STEP = HalfStep([ModelVariant(rank=8, regularization=0.1, seed=0)])

# Arrow buffers reference the pool that allocated them, so each proxy pool must outlive the test that uses it.
_MEMORY_POOLS = []


def make_training_block(
    n_ids: int, ratings_per_id: int, whole: bool = True
) -> pa.Table:
    """Return a training block in which no two ids share a neighbor in the user-item graph."""
    neighbor_ids = np.arange(n_ids * ratings_per_id)
    ratings = pa.StructArray.from_arrays(
        [neighbor_ids, np.ones_like(neighbor_ids), 1.0 + neighbor_ids % 5],
        ["other", "n", "mean"],
    )
    return pa.table(
        {
            "id": np.arange(n_ids),
            "whole": [whole] * n_ids,
            "n_ratings": [ratings_per_id] * n_ids,
            "needed_by": pa.array([[0]] * n_ids, pa.list_(pa.int32())),
            "ratings": pa.ListArray.from_arrays(
                np.arange(n_ids + 1, dtype=np.int32) * ratings_per_id, ratings
            ),
        }
    )


def measure_peak_memory(func) -> tuple[pa.Table, int]:
    """Call ``func`` and return its result and the sum of its peak NumPy and Arrow allocations in bytes."""
    original_pool = pa.default_memory_pool()
    _MEMORY_POOLS.append(pa.proxy_memory_pool(original_pool))
    pa.set_memory_pool(_MEMORY_POOLS[-1])
    tracemalloc.start()
    try:
        return (
            func(),
            tracemalloc.get_traced_memory()[1] + _MEMORY_POOLS[-1].max_memory(),
        )
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(original_pool)


@pytest.mark.parametrize("crowd", ["user", "item"])
def test_vector_is_sent_to_one_block_regardless_of_hot_neighbor_count(spark, crowd):
    """All 301 ids share six hot neighbors; id 0 also has enough rare neighbors to be split across blocks."""
    pairs = [(id, neighbor_id) for id in range(301) for neighbor_id in range(6)] + [
        (0, rare_id) for rare_id in range(6, 106)
    ]
    pairs = pairs if crowd == "user" else [pair[::-1] for pair in pairs]
    ratings = [(user, item, float(1 + (user % 3) * (item % 3))) for user, item in pairs]
    ratings_df = spark.createDataFrame(
        ratings, "user_id BIGINT, item_id BIGINT, rating DOUBLE"
    )
    model_settings = ModelSettings(3, 2)
    with session_options(spark, {settings.RATINGS_PER_BLOCK.option: 500}):
        grid = ALSTrainer(ratings_df).fit_all([model_settings])
    unsplit_factors_df = grid.tables[model_settings.iterations].filter(
        (F.col("side") == crowd) & (F.col("id") > 0)
    )
    assert [len(row.needed_by) for row in unsplit_factors_df.collect()] == [1] * 300
    [model] = grid
    assert model.factors.count() == 301 + 106
    for actual, expected in zip(
        split_user_item_vectors(model.factors),
        train_reference_als(ratings, model_settings),
    ):
        assert all(
            actual[id] == pytest.approx(vector, abs=1e-5)
            for id, vector in expected.items()
        )


def test_partial_sums_of_split_ids_are_merged_without_copying():
    block = make_training_block(100, 10, whole=False)
    partial_sums = pa.concat_tables([HALF_STEP.solve_block(block, None)] * 200)
    solved, peak_bytes = measure_peak_memory(lambda: HALF_STEP.finish(partial_sums))
    assert peak_bytes < partial_sums.nbytes / 2
    assert solved["n_ratings"].to_pylist() == [2000] * 100
    expected = HALF_STEP.solve_block(make_training_block(100, 10), None)[
        "factors"
    ].to_pylist()
    assert solved["factors"].to_pylist() == pytest.approx(np.array(expected), abs=1e-5)


def test_sparse_block_does_not_materialize_all_normal_equations():
    block = make_training_block(50_000, 1)
    vectors = np.random.default_rng(0).random((50_000, 8), np.float32)
    fixed_factors = pa.table(
        {"id": np.arange(50_000)[::-1], "factors": list(vectors[::-1])}
    )
    solved, peak_bytes = measure_peak_memory(
        lambda: HALF_STEP.solve_block(block, fixed_factors)
    )
    assert peak_bytes < 16_000_000
    scales = (1 + np.arange(50_000) % 5) / (np.square(vectors).sum(axis=1) + 0.1)
    assert np.allclose(
        solved["factors"].to_pylist(), scales[:, None] * vectors, atol=1e-5
    )


def test_partial_sums_store_symmetric_entries_once_per_grid_model():
    step = HalfStep([ModelVariant(8, 0.1, 0), ModelVariant(12, 10.0, 0)])
    partial_sums = step.solve_block(make_training_block(5, 20, whole=False), None)
    assert [len(sums) for sums in partial_sums["sums"].to_pylist()] == [
        (36 + 8) + (78 + 12)
    ] * 5
    expected = step.solve_block(make_training_block(5, 20), None)["factors"].to_pylist()
    assert step.finish(partial_sums)["factors"].to_pylist() == pytest.approx(
        np.array(expected), abs=1e-6
    )


def test_first_half_step_peak_memory_does_not_grow_with_rating_count():
    small_block = make_training_block(200, 300)
    large_block = make_training_block(2000, 300)
    _, small_peak_bytes = measure_peak_memory(
        lambda: HALF_STEP.solve_block(small_block, None)
    )
    solved, large_peak_bytes = measure_peak_memory(
        lambda: HALF_STEP.solve_block(large_block, None)
    )
    assert solved["id"].to_pylist() == list(range(2000))
    assert large_peak_bytes < 1.2 * small_peak_bytes
