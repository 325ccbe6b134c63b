"""Finding personal data by weak supervision, with built-in functions only.

Patterns propose spans, on which regex, gazetteer and context labelers vote. One pass counts the distinct combinations
of votes and traits in the whole corpus. From those counts, expectation-maximisation estimates the labelers'
reliabilities, and the resulting soft labels train a logistic span classifier for each kind. A second pass applies the
classifiers as column expressions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from clickloom.functions.columns import once
from clickloom.llm import label_model
from clickloom.llm.expressions import text_or_empty
from clickloom.llm.personal_kinds import ENTITY_TYPES, EntityType
from clickloom.llm.spans import find_matches

# What the classifier sees of a span besides the votes.
SPAN_FEATURES = {
    "long": lambda match: F.length(match["text"]) >= 20,
    "grouped": lambda match: match["text"].rlike("[ -]"),
    "inside_word": lambda match: F.right(match["before"], F.lit(1)).rlike(
        r"[\p{L}\p{N}]"
    ),
    "after_colon": lambda match: F.right(match["before"], F.lit(2)).contains(":"),
    "starts_sentence": lambda match: F.right(match["before"], F.lit(2)).rlike(
        r"\A\z|[.!?] |\n\z"
    ),
}

# Before training, a span needs a vote in its favour to be accepted.
_PRIOR_BIAS = -0.5


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic model for one kind. ``weights`` cover the votes and then the :data:`TRAITS`."""

    kind: EntityType
    reliabilities: Mapping[str, float]
    weights: Sequence[float]
    bias: float

    def spans(self, text: Column, threshold: float) -> Column:
        """Return the proposed spans that are ``certain`` or whose ``score`` reaches the threshold, in text order."""

        def judge(match: Column) -> Column:
            terms = (
                weight * value
                for weight, value in zip(
                    self.weights, _extract_features(self.kind, match), strict=True
                )
            )
            return F.struct(
                F.lit(self.kind.name).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
                (
                    self.kind.validator(match) if self.kind.validator else F.lit(False)
                ).alias("certain"),
                (1 / (1 + F.exp(-sum(terms, self.bias)))).alias("score"),
            )

        judged = F.transform(_candidate_spans(self.kind, text), judge)
        return F.filter(
            judged, lambda span: span["certain"] | (span["score"] >= threshold)
        )


def train_classifiers(
    docs: DataFrame, kinds: Sequence[EntityType] = ENTITY_TYPES
) -> list[SpanClassifier]:
    """Learn a classifier per kind from every proposed span of every ``text``.

    Only the counts are collected: at most ``3 ** labelers * 2 ** traits`` rows per kind, whatever the corpus. A kind
    that is never proposed, as in an empty table, keeps its priors and decides by majority.
    """

    def observe(kind: EntityType) -> Column:
        def describe(match: Column) -> Column:
            return F.struct(
                F.lit(kind.name).alias("kind"),
                F.array(*_extract_features(kind, match)).alias("evidence"),
            )

        return F.transform(_candidate_spans(kind, text_or_empty()), describe)

    counted = (
        docs.select(F.inline(F.concat(*map(observe, kinds))))
        .groupBy("kind", "evidence")
        .count()
    )
    patterns = sorted(counted.collect())
    return [
        _train_classifier(kind, [row for row in patterns if row["kind"] == kind.name])
        for kind in kinds
    ]


def find_personal_data(
    docs: DataFrame,
    classifiers: Sequence[SpanClassifier] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``spans``, the personal data in ``text`` ordered by kind and then by start, replacing a column of that name.

    Without ``classifiers`` they are trained on ``docs``, where repeated rows count each time. Spans that pass their
    kind's validator always stay, and a score equal to the threshold is accepted. Null and empty texts have no spans.
    Every row stays, with its other columns unread.
    """
    classifiers = classifiers or train_classifiers(docs)
    return docs.withColumn(
        "spans",
        once(
            F.concat(*(each.spans(text_or_empty(), threshold) for each in classifiers))
        ),
    )


def _candidate_spans(kind: EntityType, text: Column) -> Column:
    possible = (
        reduce(or_, map(text.contains, kind.needs_any))
        if kind.needs_any
        else F.lit(True)
    )
    return F.when(possible, find_matches(text, kind.pattern)).otherwise(F.array())


def _extract_features(kind: EntityType, match: Column) -> list[Column]:
    return [
        test(match).cast("int")
        for test in (*kind.labelers.values(), *SPAN_FEATURES.values())
    ]


def _train_classifier(kind: EntityType, patterns: Sequence[Row]) -> SpanClassifier:
    voters = len(kind.labelers)
    features = np.array([[*row["evidence"], 1] for row in patterns], float).reshape(
        -1, voters + len(SPAN_FEATURES) + 1
    )
    votes = features[:, :voters]
    counts = np.array([row["count"] for row in patterns], float)
    reliabilities = label_model.estimate_reliabilities(votes, counts)
    prior = np.concatenate(
        [
            label_model.log_odds(reliabilities),
            np.zeros(len(SPAN_FEATURES)),
            [_PRIOR_BIAS],
        ]
    )
    labels = label_model.soft_labels(votes, reliabilities)
    *weights, bias = label_model.fit_logistic(features, labels, counts, prior).tolist()
    return SpanClassifier(
        kind, dict(zip(kind.labelers, reliabilities.tolist())), weights, bias
    )
