"""Document quality scoring with a line-level conditional random field (CRF).

The CRF labels each line good or bad using its own features and those of the previous and next lines. A document's
score is the mean of its lines' forward-backward marginals, weighted by line length.

Labels are document-level, so each line inherits its document's label during training. Documents are concatenated in
pairs so that the CRF sees real transitions between good and bad; otherwise it would learn that labels never change.
"""

import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import log
from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.batches import lengths_to_offsets, split_batches
from clickloom.llm.chain_model import fit_crf, forward_backward

FEATURES = (
    "present",
    "log_length",
    "log_word_length",
    "capitals",
    "digits",
    "symbols",
    "punctuation",
    "plain_words",
    "repeated_words",
    "repeated_pairs",
    "stutter",
    "ends_sentence",
    "starts_with_capital",
    "repeated_line",
)

# Character classes for the features "capitals" through "punctuation".
_CHARACTER_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b"!#$%&*<=>@\\^_`{|}~",
    b",.:;?",
)

# Default log-odds of a good line when there is no training data, so an untrained model accepts any non-blank text.
_UNTRAINED_ODDS = 3.0


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A line-level CRF. ``weights`` apply to the :data:`FEATURES` of the current, previous and next line."""

    weights: np.ndarray
    transitions: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1) and ``line_scores`` (the probability that each line is good).

        Blank lines are skipped, and null or blank text scores 0. Rows are scored independently from their text, so
        null ids and duplicate rows are preserved and other columns are ignored. Empty input gives empty output.
        """

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "text"):
                scores, line_scores = self.judge(batch["text"])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "score": scores,
                        "line_scores": line_scores,
                    }
                )

        texts = docs.select(F.col("doc_id").cast("bigint"), "text")
        return texts.mapInArrow(
            score_batches, "doc_id BIGINT, score DOUBLE, line_scores ARRAY<DOUBLE>"
        )

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows scoring at least ``threshold``. Preserves all columns and does not shuffle."""

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            batches = split_batches([pa.record_batch({"text": texts})], "text")
            return pa.array(
                np.concatenate(
                    [[], *(self.judge(batch["text"])[0] for batch in batches)]
                )
            )

        return docs.filter(score("text") >= threshold)

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return the document scores and per-line scores for a batch of texts."""
        features, line_lengths, line_counts = line_features(texts)
        marginals = forward_backward(
            _add_neighbour_features(features, line_counts) @ self.weights,
            self.transitions,
            line_counts,
        ).marginals
        doc_indices = np.repeat(np.arange(len(texts)), line_counts)
        weighted_sum, total_chars = (
            np.bincount(doc_indices, weights, len(texts))
            for weights in (marginals * line_lengths, line_lengths)
        )
        return weighted_sum / np.maximum(total_chars, 1), pa.ListArray.from_arrays(
            lengths_to_offsets(line_counts).astype(np.int32), marginals
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_lines: int = 500,
    seed: int = 0,
) -> QualityModel:
    """Fit the CRF on a sample of the documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    Sampling is hash-based. To bound the data collected to the driver, it takes at most ``max_documents`` documents and
    skips any with more than ``max_lines`` lines. Conflicting labels are resolved by majority vote. Ties, other label
    values, null ids and blank texts are ignored, and documents are deduplicated by id.
    """
    mean_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("share"))
    )
    valid_labels = mean_labels.filter(F.col("share") != 0.5).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = valid_labels.orderBy(
        F.xxhash64(F.lit(seed), "doc_id"), "doc_id"
    ).limit(max_documents)
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    featurized = texts.select(
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
        F.xxhash64("text").alias("variant"),
        (F.col("share") > 0.5).cast("int").alias("label"),
        "text",
    ).mapInArrow(
        _featurize_batches,
        "draw BIGINT, variant BIGINT, label INT, features ARRAY<FLOAT>",
    )
    eligible = featurized.filter(
        F.size("features").between(1, max_lines * len(FEATURES))
    )
    sample = (
        eligible.groupBy("draw", "label")
        .agg(F.min_by("features", "variant").alias("features"))
        .toArrow()
    )
    return _fit(sample.sort_by("draw"))


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the :data:`FEATURES` and length of each non-blank line, and the non-blank line count of each text."""
    features, line_lengths, line_counts = [], [], []
    for text in texts.fill_null("").to_pylist():
        lines = list(filter(None, map(str.strip, text.split("\n"))))
        features_by_line = {
            line: _compute_line_features(line, occurrences)
            for line, occurrences in Counter(lines).items()
        }
        features.extend(map(features_by_line.get, lines))
        line_lengths.extend(map(len, lines))
        line_counts.append(len(lines))
    return (
        np.array(features, np.float32).reshape(-1, len(FEATURES)),
        np.array(line_lengths),
        np.array(line_counts, np.int64),
    )


def _compute_line_features(line: str, occurrences: int) -> tuple[float, ...]:
    words, encoded = line.split(), line.encode()
    return (
        1.0,
        log(len(line)),
        log(len(line) / len(words)),
        *(
            1 - len(encoded.translate(None, char_class)) / len(encoded)
            for char_class in _CHARACTER_CLASSES
        ),
        sum(map(str.isalpha, words)) / len(words),
        1 - len(set(words)) / len(words),
        1 - (len(set(pairwise(words))) + 1) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        line[-1] in ".?",
        line[0].isupper(),
        occurrences > 1,
    )


def _add_neighbour_features(
    features: np.ndarray, chain_lengths: np.ndarray
) -> np.ndarray:
    """Append the previous and next lines' features to each line, zero-padded at chain boundaries."""
    chain_starts = lengths_to_offsets(chain_lengths)[:-1][chain_lengths > 0]
    prev_features = np.roll(features, 1, axis=0)
    next_features = np.roll(features, -1, axis=0)
    prev_features[chain_starts] = next_features[chain_starts - 1] = 0
    return np.hstack([features, prev_features, next_features])


def _featurize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        features, _, line_counts = line_features(batch["text"])
        offsets = lengths_to_offsets(line_counts * len(FEATURES)).astype(np.int32)
        feature_lists = pa.ListArray.from_arrays(offsets, features.ravel())
        yield batch.drop_columns(["text"]).append_column("features", feature_lists)


def _fit(sample: pa.Table) -> QualityModel:
    if not sample.num_rows:
        return QualityModel(
            np.eye(3 * len(FEATURES))[0] * _UNTRAINED_ODDS, np.zeros((2, 2))
        )
    line_counts = pc.list_value_length(sample["features"]).to_numpy() // len(FEATURES)
    chain_lengths = np.add.reduceat(line_counts, np.arange(0, len(line_counts), 2))
    features = _add_neighbour_features(
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURES)),
        chain_lengths,
    )

    # Fit on standardised features. The first feature is the intercept, which absorbs the mean shift afterwards.
    mean = features.mean(axis=0, dtype=np.float64)
    std = features.std(axis=0, dtype=np.float64).clip(0.05)
    mean[0], std[0] = 0, 1
    labels = np.repeat(sample["label"].to_numpy(), line_counts)
    weights, transitions = fit_crf((features - mean) / std, labels, chain_lengths)
    weights = weights / std
    weights[0] -= weights @ mean
    return QualityModel(weights, transitions)
