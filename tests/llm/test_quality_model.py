"""Tests that CRF inference matches brute-force enumeration and the line-level model detects low-quality text."""

from itertools import pairwise, product

import numpy as np
import pytest

from clickloom.llm.chain_model import fit_crf, forward_backward
from clickloom.llm.quality_model import train_quality_model
from tests.llm.corpus import (
    NO_FAST_PATHS_CONF,
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    records,
)
from tests.support import session_options

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def make_sample_text(doc_id: int) -> str:
    """Generate sample prose, corrupting every third document in one of three ways."""
    text = generate_prose(doc_id, 60 + doc_id % 200)
    corrupted = [
        text.replace(" ", "$$$ "),
        text.upper(),
        " ".join(word for word in text.split()[:9] for _ in range(12)),
    ]
    return text if doc_id % 3 else corrupted[doc_id // 3 % 3]


def train(spark, labels: list[tuple], partitions: int = 1, **kwargs):
    docs = documents(
        spark,
        [(doc_id, make_sample_text(doc_id)) for doc_id in range(10, 310)]
        + EDGE_CASE_ROWS,
    )
    return train_quality_model(
        docs.repartition(partitions),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        **kwargs
    )


TRUE_LABELS = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(10, 310)]


@pytest.fixture(scope="module")
def model(spark):
    return train(spark, TRUE_LABELS)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 6, 0])
    transitions = rng.normal(size=(2, 2))
    scores = rng.normal(size=lengths.sum()) * 3
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0.0
    for chain_scores in filter(len, np.split(scores, np.cumsum(lengths))):
        paths = np.array(list(product([0, 1], repeat=len(chain_scores))))
        weights = np.exp(
            [
                labels @ chain_scores
                + sum(transitions[pair] for pair in pairwise(labels))
                for labels in paths
            ]
        )
        marginals.extend(weights @ paths / weights.sum())
        log_partition += np.log(weights.sum())
        for labels, weight in zip(paths, weights / weights.sum()):
            np.add.at(transition_counts, (labels[:-1], labels[1:]), weight)
    actual = forward_backward(scores, transitions, lengths)
    assert actual == (
        pytest.approx(marginals),
        pytest.approx(transition_counts),
        pytest.approx(log_partition),
    )


def test_fit_crf_converges_and_favors_self_transitions():
    rng = np.random.default_rng(0)
    labels = np.repeat(rng.integers(0, 2, 100), 6)
    lengths = np.full(20, 30)
    features = labels[:, None] + rng.normal(size=(600, 2))
    weights, transitions = fit_crf(features, labels, lengths)
    marginals = forward_backward(features @ weights, transitions, lengths).marginals
    assert (labels - marginals) @ features == pytest.approx(weights, abs=0.02)
    assert np.trace(transitions) > np.trace(transitions[::-1]) + 2


def test_held_out_documents_are_classified_correctly(spark, model):
    scored = records(
        model.score(
            documents(
                spark,
                [(doc_id, make_sample_text(doc_id)) for doc_id in range(1000, 1300)],
            )
        )
    )
    assert (
        np.mean([(row["score"] >= 0.7) == (row["doc_id"] % 3 > 0) for row in scored])
        >= 0.98
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    lines = [generate_prose(seed, 30).replace("\n", " ") for seed in range(8)]
    lines[4:] = [line.replace(" ", "$$$ ") for line in lines[4:]]
    [row] = records(model.score(documents(spark, [(1, "\n \n".join(lines))])))
    assert [score > 0.5 for score in row["line_scores"]] == [True] * 4 + [False] * 4
    assert row["score"] == pytest.approx(
        np.average(row["line_scores"], weights=list(map(len, lines)))
    )


def test_invalid_labels_and_partitioning_do_not_affect_model(spark, model):
    invalid_labels = [
        (None, 1),
        (3, 1),
        (5, 0),
        (2, 0),
        (2, 1),
        (1, None),
        (1, 7),
        (999, 0),
        (2**62, 0),
    ]
    with session_options(
        spark,
        NO_FAST_PATHS_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": 100},
    ):
        retrained_model = train(spark, invalid_labels + TRUE_LABELS * 2, partitions=3)
    assert retrained_model.weights == pytest.approx(model.weights)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_scores_every_row_and_filters_by_threshold(spark, model, rows):
    docs = documents(spark, rows)
    scores = [row["score"] for row in records(model.score(docs))]
    for (_, text, _), score in zip(rows, scores, strict=True):
        assert 0 < score <= 1 if (text or "").strip() else score == 0
    assert records(model.keep_good(docs, 0.7)) == [
        row for row, score in zip(records(docs), scores) if score >= 0.7
    ]


@pytest.mark.parametrize("labels", [[], [(1, 1)]], ids=["none", "one"])
def test_model_trained_without_negative_examples_keeps_normal_text(spark, labels):
    assert (
        train(spark, labels)
        .keep_good(documents(spark, [(1, generate_prose(1, 80)), (2, None)]), 0.7)
        .count()
        == 1
    )
