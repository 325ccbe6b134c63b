"""Test that top-k search matches brute force whether or not the targets fit in one block."""

import numpy as np
import pyarrow as pa
import pytest

from clickloom import settings
from clickloom.operators.kernels import find_candidate_cones
from clickloom.operators.matching import best_matches
from clickloom.storage.scratch import materialize
from tests.support import session_options, collect_sorted_rows

VECTOR_SCHEMA = "id BIGINT, factors ARRAY<FLOAT>"


@pytest.mark.parametrize("block_size", [1000, 40, 3])
def test_top_k_search_matches_brute_force(spark, block_size):
    # Small integers produce many exact ties, zero vectors and query vectors whose scores are all negative.
    rng = np.random.default_rng(3)
    queries = dict(
        enumerate([[0, 0, 0], [-1, 0, 0], *rng.integers(-3, 4, (28, 3)).tolist()])
    )
    targets = dict(
        zip(range(2**40, 0, -7), rng.integers([1, -3, -3], 4, (260, 3)).tolist())
    )
    targets[-5] = [0, 0, 0]
    excluded = [(2, target_id) for target_id in targets] + [
        (3, target_id) for target_id in list(targets)[2:]
    ]
    excluded += [(4, target_id) for target_id in list(targets)[::2]] * 2 + [
        (1, -5),
        (5, 12345),
        (999, -5),
    ]

    expected = []
    for query_id, query in queries.items():
        ranked = sorted(
            (-np.dot(query, target), id)
            for id, target in targets.items()
            if (query_id, id) not in excluded
        )
        expected += [
            (query_id, position, id, -neg_score)
            for position, (neg_score, id) in enumerate(ranked[:5])
        ]

    def make_vectors_df(vectors):
        return spark.createDataFrame(
            [(id, list(map(float, vector))) for id, vector in vectors.items()],
            VECTOR_SCHEMA,
        )

    with session_options(spark, {settings.VECTORS_PER_BLOCK.option: block_size}):
        excluded_df = spark.createDataFrame(excluded, "id BIGINT, match_id BIGINT")
        assert (
            collect_sorted_rows(
                best_matches(
                    make_vectors_df(queries), make_vectors_df(targets), 5, excluded_df
                )
            )
            == expected
        )


def test_prunes_cones_with_upper_bound_below_score_threshold():
    cones = pa.table(
        {
            "cone": [1, 2, 3, 4],
            "factors": [[1.0, 0.0], [1.0, 0.0], [0.0, 1.0], [0.0, 1.0]],
            "least_cosine": [0.99, 0.99, 0.99, 0.5],
            "longest": [1.0, 0.5, 1.0, 1.0],
        }
    )
    query_batch = pa.record_batch({"id": [0], "factors": [[2.0, 0.0]], "floor": [1.5]})
    assert [
        batch["cones"][0].as_py()
        for batch in find_candidate_cones([query_batch], cones)
    ] == [[1, 4]]


def test_nearest_neighbour_search_on_unit_vectors_is_exact_and_prunes_most_pairs(
    spark, caplog
):
    vectors = np.random.default_rng(0).normal(size=(120_000, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    targets_df = materialize(
        spark.createDataFrame(
            pa.table({"id": np.arange(len(vectors)), "factors": list(vectors)})
        )
    )
    with caplog.at_level("INFO", "clickloom.operators.matching"):
        actual = collect_sorted_rows(
            best_matches(targets_df.filter("id < 200"), targets_df, 10)
        )
    expected = [np.argsort(-vectors @ vector)[:10] for vector in vectors[:200]]
    assert [row[2] for row in actual] == np.ravel(expected).tolist()
    scored_pairs, total_pairs = caplog.records[-1].args
    assert total_pairs == 200 * len(vectors) and scored_pairs < 0.1 * total_pairs
