"""Weak supervision and redaction. All names, numbers and addresses are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickloom.llm import label_model
from clickloom.llm.personal_data import find_personal_data, train_classifiers
from clickloom.llm.spans import redact, redact_documents
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_random_texts, records

REDACTION_CASES = {
    "Write to a.b@mail.example.com, from 192.0.2.7.": "Write to [EMAIL], from [IP].",
    "Pay by 4111 1111 1111 1111 or call +1 (202) 555-0100!": "Pay by [CARD] or call [PHONE]!",
    "a mistyped card 4111 1111 1111 1112": "a mistyped card [CARD]",
    "192.0.2.7 4111111111111111 5555555555554444": "[IP] [ADJOINING_CARD] [ADJOINING_CARD]",
    "tel: 030 5550100 or (202) 555-0100": "tel: [LOCAL_PHONE] or [LOCAL_PHONE]",
    "her ssn is 123-45-6789": "her ssn is [NATIONAL_ID]",
    "ask Alice Smith or Dr. Zorblat Quux": "ask [NAME] or Dr. [NAME]",
}
NON_PII_TEXTS = [
    "order 1234567890123",
    "version 300.1.2.3",
    "up by +12.5",
    "The Old Bridge",
    "Fresh Bread",
    "10 000 000",
]


@pytest.fixture(scope="module")
def classifiers(spark):
    return train_classifiers(
        documents(spark, list(enumerate([*REDACTION_CASES, *NON_PII_TEXTS] * 30)))
    )


def test_label_model_recovers_reliabilities_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    y_true = rng.choice([-1, 1], 40_000)
    reliabilities = np.array([0.95, 0.75, 0.65, 0.6])
    votes = (
        y_true[:, None]
        * np.where(rng.random((40_000, 4)) < reliabilities, 1, -1)
        * (rng.random((40_000, 4)) < 0.7)
    )
    patterns, counts = np.unique(votes[:30_000], axis=0, return_counts=True)
    estimated = label_model.estimate_reliabilities(patterns, counts)
    assert estimated == pytest.approx(reliabilities, abs=0.03)
    weights = label_model.fit_logistic(
        patterns, label_model.soft_labels(patterns, estimated), counts, np.zeros(4)
    )
    model_accuracy, majority_accuracy = (
        np.mean((votes[30_000:] @ w > 0) == (y_true[30_000:] > 0))
        for w in (weights, np.ones(4))
    )
    assert model_accuracy > majority_accuracy + 0.03


def test_agreement_increases_labeling_function_reliability(classifiers):
    [reliabilities] = [
        classifier.reliabilities
        for classifier in classifiers
        if classifier.kind.name == "name"
    ]
    assert (
        reliabilities["given_names"]
        > reliabilities["regex"]
        == label_model.PRIOR_RELIABILITY
    )


def test_redacts_pii_and_preserves_other_text(spark, classifiers):
    docs = documents(
        spark, [*enumerate([*REDACTION_CASES, *NON_PII_TEXTS]), *EDGE_CASE_ROWS]
    )
    expected = records(docs)
    for row, text in zip(expected, REDACTION_CASES.values()):
        row.update(text=text, n_chars=len(text))
    assert (
        records(
            redact_documents(
                find_personal_data(docs.withColumn("spans", F.lit(0)), classifiers)
            )
        )
        == expected
    )


def test_certain_spans_match_brute_force(spark, classifiers):
    fragments = [
        "a@b.c",
        "1.2.",
        "255.",
        "0256",
        "4111 1111 ",
        "1111-1111",
        "+1",
        "555",
        "0000000",
    ]
    fragments += "@._- ()\n\U0001f600"
    texts = [
        None,
        *generate_random_texts(fragments, 12, 2500),
        "0" * 3000 + "1.2.3.4",
        "a@b.c " * 3000,
    ]
    actual = records(
        find_personal_data(documents(spark, list(enumerate(texts))), classifiers)
    )
    certain_spans = [
        [tuple(span.values())[:3] for span in row["spans"] if span["certain"]]
        for row in actual
    ]
    assert certain_spans == list(map(brute_force.certain_personal_data, texts))
    assert {span[0] for spans in certain_spans for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_long_repetitive_input_does_not_overflow_or_hang(spark, classifiers):
    texts = [
        "7" * 300_000,
        "7 " * 150_000,
        "a" * 300_000 + "@",
        "+1" + " " * 300_000,
        "a@b" + ".c" * 150_000,
    ]
    spans_df = find_personal_data(documents(spark, list(enumerate(texts))), classifiers)
    assert [[span["kind"] for span in row["spans"]] for row in records(spans_df)] == [
        [],
        [],
        [],
        [],
        ["email"],
    ]


def test_redacts_overlapping_and_adjacent_spans_and_preserves_surrounding_text(spark):
    spans = [("c", 7, 8), ("a", 2, 6), ("inner", 3, 4), ("b", 5, 7)]
    schema = "t STRING, s ARRAY<STRUCT<kind STRING, start INT, end INT>>"
    df = spark.createDataFrame([("\ufeff\U0001f600234567\ufeff", spans)], schema)
    assert df.select(redact(df.t, df.s)).first()[0] == "\ufeff\U0001f600[A][C]\ufeff"


def test_empty_input_returns_no_rows(spark):
    assert redact_documents(find_personal_data(documents(spark, []))).count() == 0
