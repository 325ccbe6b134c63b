"""Tests that scaled sketches approximate the metrics of exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from clickloom.llm import fingerprints
from clickloom.llm.fingerprints import (
    Sketcher,
    containment,
    estimate_jaccard,
    sketch_documents,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    NO_FAST_PATHS_CONF,
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    records,
)
from tests.support import session_options, collect_sorted_rows

BOOK = generate_prose(0, 20_000).lower()
EXCERPT = " ".join(BOOK.split()[5000:5600])
HALF_QUOTED = f"{EXCERPT} {generate_prose(1, 600).lower()}"


def evaluate(spark, *columns) -> tuple:
    return tuple(spark.range(1).select(*columns).first())


def test_estimates_are_exact_at_scale_one(spark):
    query, book = (
        Sketcher(scale=1).sketch(F.lit(text)) for text in (HALF_QUOTED, BOOK)
    )
    query_set = brute_force.shingles(HALF_QUOTED)
    book_set = brute_force.shingles(BOOK)
    expected = (
        len(query_set),
        len(query_set & book_set) / len(query_set),
        len(query_set & book_set) / len(query_set | book_set),
    )
    assert (
        evaluate(
            spark,
            F.size(query),
            containment(query, book),
            estimate_jaccard(query, book),
        )
        == expected
    )


def test_containment_detects_excerpt_in_long_text(spark):
    excerpt, half, book = (
        Sketcher().sketch(F.lit(text)) for text in (EXCERPT, HALF_QUOTED, BOOK)
    )
    actual = evaluate(
        spark,
        containment(excerpt, book),
        containment(half, book),
        Sketcher().estimated_shingles(book),
    )
    assert actual == (
        1.0,
        pytest.approx(0.5, abs=0.12),
        pytest.approx(20_000, rel=0.06),
    )


def test_merged_and_downsampled_sketches_match_direct_sketch(spark):
    words = HALF_QUOTED.split()
    sketch = Sketcher().sketch
    # The parts overlap by four words, so the union of their shingles equals the full text's shingle set.
    merged = Sketcher().merge(
        *(sketch(F.lit(" ".join(part))) for part in (words[:404], words[400:]))
    )
    downsampled = Sketcher().thin(Sketcher(scale=2).sketch(F.lit(HALF_QUOTED)))
    expected, *actual = evaluate(spark, sketch(F.lit(HALF_QUOTED)), merged, downsampled)
    assert expected and actual == [expected, expected]


def test_sketches_without_hashes_below_threshold_are_distinct_and_merge_exactly(spark):
    sketcher, words = Sketcher(), BOOK.split()
    rows = [
        [
            " ".join(words[i + start : i + end])
            for start, end in ((0, 5), (1, 6), (0, 6))
        ]
        for i in range(200)
    ]
    first, second, both = (sketcher.sketch(F.col(name)) for name in "abc")
    result_df = spark.createDataFrame(rows, list("abc")).select(
        F.count_distinct(first),
        F.max(estimate_jaccard(first, second)),
        F.every(sketcher.merge(first, second) == both),
    )
    assert tuple(result_df.first()) == (200, 0.0, True)


def test_containment_splits_skewed_hashes_across_tasks(spark, capsys):
    sketches_df = sketch_documents(
        documents(
            spark,
            [(doc_id, generate_prose(7, 40)) for doc_id in range(30)] + [(30, None)],
        )
    )
    with session_options(spark, NO_FAST_PATHS_CONF):
        result_df = fingerprints.estimate_containment(
            sketches_df, fingerprints.merge_sketches(sketches_df)
        )
        result_df.explain()
        assert sorted(collect_sorted_rows(result_df)) == [
            (doc_id, float(doc_id < 30)) for doc_id in range(31)
        ]
    assert "_piece" in capsys.readouterr().out


def test_containment_in_merged_corpus(spark):
    corpus_df = fingerprints.merge_sketches(
        sketch_documents(documents(spark, [(1, BOOK), (2, BOOK), (3, None)])), "source"
    )
    queries_df = sketch_documents(
        documents(spark, [(1, EXCERPT), (2, generate_prose(9, 300)), (3, None)])
    )
    assert collect_sorted_rows(
        fingerprints.estimate_containment(queries_df, corpus_df)
    ) == [(1, 1.0), (2, 0.0), (3, 0.0)]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_sketching_preserves_rows_and_is_deterministic(spark, rows):
    sketches_df = sketch_documents(
        documents(spark, rows).withColumn("sketch", F.lit("clash"))
    )
    actual = records(
        sketches_df.withColumn(
            "itself", estimate_jaccard(F.col("sketch"), F.col("sketch"))
        )
    )
    assert [(row["doc_id"], row["text"], row["itself"]) for row in actual] == [
        (*row[:2], 1.0) for row in rows
    ]
    assert len({(row["text"], tuple(row["sketch"])) for row in actual}) == len(
        {row[1] for row in rows}
    )
    assert all(
        row["sketch"] == [] for row in actual if not brute_force.words(row["text"])
    )
