"""Tests that the LSH forest and exact prefix join find the same components as an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from clickloom import settings
from clickloom.llm.lsh_forest import LSHForest
from clickloom.llm.near_duplicates import NearDuplicates
from clickloom.llm.prefix_join import cross_component_candidates
from clickloom.llm.shingles import Shingler
from clickloom.storage.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpus import (
    NO_FAST_PATHS_CONF,
    EDGE_CASE_ROWS,
    documents,
    make_near_duplicate,
    generate_prose,
)
from tests.support import session_options, collect_sorted_rows

ORIGINAL = generate_prose(0, 204)


def generate_borderline_texts() -> list[str]:
    rng = random.Random(0)
    words = [f"w{i}" for i in range(400)]
    return [
        # Near-duplicates of the original but not of each other, plus some below the threshold even for the original.
        ORIGINAL,
        *(
            make_near_duplicate(ORIGINAL, rng.sample(range(204), 3 + i % 2), i)
            for i in range(60)
        ),
        # Variants of a text that is not in the corpus, where only a few pairs meet the threshold.
        *(
            make_near_duplicate(
                generate_prose(1, 204), rng.sample(range(0, 204, 6), 2), i
            )
            for i in range(50)
        ),
        # Distinct texts with a long common prefix, and a chain of sliding windows whose ends do not overlap.
        *(f"{generate_prose(2, 100)} {generate_prose(100 + i, 25)}" for i in range(40)),
        *(" ".join(words[start : start + 100]) for start in range(0, 200, 5)),
        # 17 of 20 shingles is exactly the threshold, and 16 of 19 just under it.
        *(
            " ".join(words[start : start + size])
            for start, size in [(320, 24), (320, 21), (360, 23), (360, 20)]
        ),
        *["Two words", "two\tWORDS\n", "words two", "É", "é"] * 3,
    ]


@pytest.mark.parametrize("options", [{}, NO_FAST_PATHS_CONF], ids=["small", "split"])
def test_components_match_brute_force(spark, options):
    texts = generate_borderline_texts()
    texts_by_id = dict(zip(random.Random(1).sample(range(1000), len(texts)), texts))
    overrides = (
        {settings.ROWS_PER_JOIN_KEY.option: 20, settings.LINKS_PER_TASK.option: 100}
        if options
        else {}
    )
    with session_options(
        spark,
        options | overrides | {"spark.sql.execution.arrow.maxRecordsPerBatch": 100},
    ):
        actual = collect_sorted_rows(
            NearDuplicates(0.85).components(documents(spark, list(texts_by_id.items())))
        )
    expected = brute_force.components(texts_by_id, 85)
    assert actual == [
        (id, len(brute_force.shingles(texts_by_id[id])), root, id == root)
        for id, root in expected.items()
    ]


def test_signature_agreement_approximates_jaccard_similarity():
    shingler = Shingler(width=5, digits=4000)
    texts = [ORIGINAL, make_near_duplicate(ORIGINAL, [20, 60, 100, 140], 0)]
    left, right = map(brute_force.shingles, texts)
    signatures = [
        np.frombuffer(
            shingler.signature(shingler.shingle_set(text.encode())), np.uint16
        )
        for text in texts
    ]
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        len(left & right) / len(left | right), abs=0.02
    )


def test_large_cluster_yields_few_candidates_and_pairs_each_duplicate_with_original(
    spark,
):
    forest = LSHForest(0.85)
    texts = [
        ORIGINAL,
        *(
            make_near_duplicate(ORIGINAL, [10 + i % 90, 105 + i * 7 % 91], i)
            for i in range(500)
        ),
    ]
    batch = pa.record_batch({"id": range(len(texts)), "text": texts})
    signatures_df = spark.createDataFrame(
        pa.Table.from_batches(Shingler(5, forest.digits).sign_batches([batch]))
    )
    pairs = collect_sorted_rows(
        forest.candidates(materialize(forest.plant(signatures_df)))
    )
    assert len(pairs) < 6 * len(texts)
    assert {(0, doc_id) for doc_id in range(1, len(texts))} <= set(pairs)


def test_prefix_join_finds_all_similar_pairs_across_components_only(spark):
    rng = random.Random(0)
    sets = [set(rng.sample(range(24), rng.randint(17, 22))) for _ in range(120)]
    component_ids = [id if id % 3 == 0 else -1 for id in range(len(sets))]
    table = pa.table(
        {
            "id": range(len(sets)),
            "shingles": list(map(sorted, sets)),
            "component": component_ids,
        }
    )
    cross_pairs = {
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if component_ids[a] != component_ids[b]
    }
    similar = {
        (a, b)
        for a, b in cross_pairs
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    }
    assert (
        similar
        and similar
        <= set(
            collect_sorted_rows(
                cross_component_candidates(spark.createDataFrame(table), 0.85)
            )
        )
        < cross_pairs
    )


def test_edge_case_rows_are_assigned_components_and_deduplicated(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (2**62 + 1, make_near_duplicate(EDGE_CASE_ROWS[-1][1], [9], 0)),
        (7, EDGE_CASE_ROWS[2][1]),
        (8, EDGE_CASE_ROWS[3][1]),
    ]
    root_ids = {2**62 + 1: 2**62, 7: 2, 8: 2}
    docs = documents(spark, rows)
    expected = [
        (id, len(brute_force.shingles(text)), root_ids.get(id, id), id not in root_ids)
        for id, text, *_ in rows
    ]
    assert Counter(collect_sorted_rows(NearDuplicates().components(docs))) == Counter(
        expected
    )
    deduplicated_df = NearDuplicates().drop_copies(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(
        collect_sorted_rows(deduplicated_df.select("doc_id", "text", "source"))
    ) == Counter(set(EDGE_CASE_ROWS))


def test_empty_input_returns_no_rows(spark):
    assert NearDuplicates().drop_copies(documents(spark, [])).count() == 0
