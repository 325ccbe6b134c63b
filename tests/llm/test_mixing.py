"""Tests that Poisson resampling reaches the target source shares deterministically."""

from collections import Counter
from itertools import count, product
from math import exp, lgamma, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickloom.llm.mixing import Mixture, mix_sources, poisson_quantile, source_rates
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    NO_FAST_PATHS_CONF,
    EDGE_CASE_ROWS,
    documents,
    records,
)
from tests.support import session_options, collect_sorted_rows

SKEWED_ROWS = [
    (i, "ten chars.", source)
    for i, source in enumerate(["web"] * 3000 + ["books"] * 500 + [None] * 500)
]
WEIGHTS = {"web": 1, "books": 2, None: 1, "absent": 4}


def test_poisson_quantile_matches_inverse_cdf(spark):
    def invert_cdf(probability: float, mean: float) -> int:
        cdf = 0.0
        for k in count():
            cdf += exp(k * log(mean) - mean - lgamma(k + 1)) if mean else 1
            if cdf >= probability:
                return k

    cases = list(
        product(
            [1e-9, 0.01, 0.3, 0.5, 0.9, 0.999999],
            [0.0, 0.001, 1.0, 7.5, 800.0, 50_000.0],
        )
    )
    quantile = poisson_quantile(F.col("p"), F.col("mean"))
    result_df = spark.createDataFrame(cases, "p DOUBLE, mean DOUBLE").withColumn(
        "quantile", quantile
    )
    assert sorted(collect_sorted_rows(result_df)) == [
        (*case, invert_cdf(*case)) for case in cases
    ]


def test_sampling_rates_follow_weights_or_source_sizes(spark):
    docs = documents(spark, SKEWED_ROWS)
    rates_df = source_rates(docs, Mixture(WEIGHTS, epochs=3))
    assert collect_sorted_rows(rates_df) == [
        (None, 5000, 0.25, 6.0),
        ("books", 5000, 0.5, 12.0),
        ("web", 30_000, 0.25, 1.0),
    ]
    assert {
        row[3] for row in collect_sorted_rows(source_rates(docs, Mixture(exponent=1)))
    } == {1.0}


def test_mix_matches_target_shares_and_order_depends_only_on_seed(spark):
    docs = documents(spark, SKEWED_ROWS)
    mixed = records(mix_sources(docs, Mixture(WEIGHTS)))
    assert Counter(row["source"] for row in mixed) == pytest.approx(
        {"web": 1000, "books": 2000, None: 1000}, rel=0.1
    )
    copy_counts = Counter(row["doc_id"] for row in mixed)
    assert np.var(
        [copy_counts[doc_id] for doc_id in range(3000, 3500)]
    ) == pytest.approx(4, rel=0.25)
    assert {(row["doc_id"], row["copy"]) for row in mixed} == {
        (doc_id, k) for doc_id, n in copy_counts.items() for k in range(n)
    }
    assert mixed == sorted(mixed, key=lambda row: row["shuffle_key"])
    assert (
        abs(np.corrcoef(range(len(mixed)), [row["doc_id"] for row in mixed])[0, 1])
        < 0.05
    )

    with session_options(
        spark,
        NO_FAST_PATHS_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": 1000},
    ):
        assert records(mix_sources(docs.repartition(5), Mixture(WEIGHTS))) == mixed
    assert (
        Counter(
            row["doc_id"]
            for row in records(mix_sources(docs, Mixture(WEIGHTS, seed=1)))
        )
        != copy_counts
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_replicates_edge_case_rows_and_drops_sources_without_text(spark, rows):
    docs = documents(spark, [*rows, (9, "", "hollow")]).withColumn(
        "copy", F.lit("clash")
    )
    mixed = records(mix_sources(docs, Mixture(exponent=1, epochs=12)))
    assert {(row["doc_id"], row["text"], row["source"]) for row in mixed} == set(rows)
    assert all(row[name] == "extra" for row in mixed for name in CONFLICTING_COLUMNS)
    duplicate_rows = [row for row in mixed if row["doc_id"] == 1]
    assert all(len(duplicate_rows) == 2 * row["n_copies"] for row in duplicate_rows)


def test_empty_input_or_weights_return_no_rows_and_negative_weights_raise(spark):
    assert mix_sources(documents(spark, [])).count() == 0
    assert mix_sources(documents(spark, EDGE_CASE_ROWS), Mixture({})).count() == 0
    with pytest.raises(ValueError):
        Mixture({"web": -1})
