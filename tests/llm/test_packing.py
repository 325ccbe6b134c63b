"""Tests that packing places every token exactly once, in the best-fit sequence allowed by the packing rules."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from clickloom.llm.packing import (
    PackingRules,
    best_fit,
    build_sequences,
    count_document_tokens,
    pack_documents,
)
from clickloom.llm.tokenizer import read_tokenizer
from tests.llm.corpus import (
    NO_FAST_PATHS_CONF,
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    records,
)
from tests.support import session_options, collect_sorted_rows

ITEMS_SCHEMA = "doc_id BIGINT, source STRING, cluster BIGINT, doc_tokens BIGINT"


def can_share_sequence(chunks: list[tuple], rules: PackingRules) -> bool:
    """Return whether the (size, source, cluster) chunks can be packed into one sequence."""
    sources, clusters = (
        Counter(chunk[field] for chunk in chunks if chunk[field] is not None)
        for field in (1, 2)
    )
    return (
        sum(chunk[0] for chunk in chunks) <= rules.capacity
        and max(clusters.values(), default=0) <= 1
        and max(sources.values(), default=0) <= (rules.per_source or len(chunks))
        and not any(set(pair) <= set(sources) for pair in rules.rival_sources)
    )


@given(
    st.lists(
        st.tuples(
            st.integers(1, 10),
            st.sampled_from([None, *"abc"]),
            st.none() | st.integers(0, 5),
        ),
        min_size=1,
    ),
    st.sampled_from([None, 1, 2]),
)
def test_best_fit_matches_brute_force(chunks, max_per_source):
    rules = PackingRules(10, max_per_source, [("a", "b")])
    bins = [[] for _ in chunks]
    expected = []
    for chunk in chunks:
        loads = {
            i: sum(size for size, *_ in items)
            for i, items in enumerate(bins)
            if can_share_sequence([*items, chunk], rules)
        }
        expected.append(max(loads.items(), key=lambda entry: entry[1]))
        bins[expected[-1][0]].append(chunk)
    assert list(best_fit(*map(list, zip(*chunks)), rules)) == expected


def test_packing_skewed_input_is_complete_efficient_and_deterministic(spark):
    rng = random.Random(0)
    rows = [
        (i, rng.choice("hhhabcdef"), i // 2, int(rng.lognormvariate(3.5, 0.8)) + 1)
        for i in range(2000)
    ]
    rows += [(-1, "z", -1, 12)] * 600
    items_df = spark.createDataFrame(
        [*rows, (-2, "a", None, None), (-3, "a", None, 0)], ITEMS_SCHEMA
    )
    rules = PackingRules(capacity=100, shard_pieces=500)
    packed_df = pack_documents(items_df, rules)

    sequences = defaultdict(list)
    chunks_by_doc = defaultdict(list)
    for row in records(packed_df.orderBy("offset")):
        assert row["offset"] == sum(size for size, *_ in sequences[row["sequence_id"]])
        sequences[row["sequence_id"]].append(
            (row["n_tokens"], row["source"], row["cluster"])
        )
        chunks_by_doc[row["doc_id"], row["doc_tokens"], row["copy"]].append(
            (row["token_start"], row["n_tokens"])
        )
    assert all(can_share_sequence(chunks, rules) for chunks in sequences.values())
    assert Counter(key[:2] for key in chunks_by_doc) == Counter(
        (row[0], row[3]) for row in rows
    )
    for (_, doc_tokens, _), chunks in chunks_by_doc.items():
        starts, sizes = zip(*sorted(chunks))
        assert [*starts, doc_tokens] == list(accumulate(sizes, initial=0)) and set(
            sizes[:-1]
        ) <= {100}
    assert sum(row[3] for row in rows) >= 0.96 * 100 * len(sequences)
    assert (
        len({id >> 32 for id, chunks in sequences.items() if (12, "z", -1) in chunks})
        > 4
    )

    with session_options(
        spark,
        NO_FAST_PATHS_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": 100},
    ):
        assert collect_sorted_rows(
            pack_documents(items_df.repartition(3), rules)
        ) == collect_sorted_rows(packed_df)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_packed_token_counts_match_tokenizer(spark, rows):
    encode = Tokenizer.from_str(read_tokenizer()).encode
    expected = Counter()
    actual = Counter()
    for doc_id, text, source in rows:
        expected[doc_id, source] += (
            len(encode(text or "", add_special_tokens=False)) + 1
        )
    packed_rows = records(pack_documents(count_document_tokens(documents(spark, rows))))
    for row in packed_rows:
        actual[row["doc_id"], row["source"]] += row["n_tokens"]
    assert actual == expected
    assert len(
        {row["sequence_id"] for row in packed_rows if row["doc_id"] == 1}
    ) == sum(row[0] == 1 for row in rows)


@pytest.mark.parametrize(
    ("rows", "options"),
    [
        (EDGE_CASE_ROWS, {}),
        (
            EDGE_CASE_ROWS[:-1] + [(None, generate_prose(6, 300), None)] * 20,
            NO_FAST_PATHS_CONF,
        ),
        ([], {}),
    ],
    ids=["odd", "hot", "empty"],
)
def test_build_sequences_follows_packing_plan(spark, rows, options):
    encode = Tokenizer.from_str(read_tokenizer()).encode
    rules = PackingRules(512)
    docs = documents(spark, rows)
    encoded = [
        (id, source, [*encode(text or "", add_special_tokens=False).ids, 2])
        for id, text, source in rows
    ]
    token_ids_by_doc = {
        (doc_id, source, len(ids)): ids for doc_id, source, ids in encoded
    }
    with session_options(spark, options):
        plan = pack_documents(count_document_tokens(docs), rules)
        chunks = records(plan.orderBy("offset"))
        sequences = records(build_sequences(plan, docs, rules, pad_id=7))

    assert sorted(row["sequence_id"] for row in sequences) == sorted(
        {chunk["sequence_id"] for chunk in chunks}
    )
    for row in sequences:
        sequence_chunks, expected = [
            chunk for chunk in chunks if chunk["sequence_id"] == row["sequence_id"]
        ], []
        for chunk in sequence_chunks:
            token_ids = token_ids_by_doc[
                chunk["doc_id"], chunk["source"], chunk["doc_tokens"]
            ]
            expected += token_ids[
                chunk["token_start"] : chunk["token_start"] + chunk["n_tokens"]
            ]
        assert row["input_ids"] == expected + [7] * (512 - len(expected))
        assert list(zip(row["doc_ids"], row["lengths"])) == [
            (chunk["doc_id"], chunk["n_tokens"]) for chunk in sequence_chunks
        ]


def test_build_sequences_rejects_mismatched_documents(spark):
    plan = pack_documents(count_document_tokens(documents(spark, [(1, "one text")])))
    with pytest.raises(PySparkException, match="other documents"):
        build_sequences(plan, documents(spark, [(1, "another text")])).collect()
