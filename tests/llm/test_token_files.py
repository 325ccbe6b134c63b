"""Tests that token files round-trip the tokenizer's token IDs exactly."""

import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickloom.llm.token_files import (
    ShardLayout,
    TokenSequences,
    read_token_documents,
    write_token_files,
)
from clickloom.llm.tokenizer import Encoder, read_tokenizer
from tests.llm.corpus import (
    NO_FAST_PATHS_CONF,
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    records,
)
from tests.support import session_options

TEXT_FRAGMENTS = [
    *"   \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000a1.<é€\U0001f600\0",
    "'s",
    "the",
    "<|endoftext|>",
]
SMALL_LAYOUT = ShardLayout(
    sequence_length=16, batch_sequences=3, shard_tokens=200, pad_id=7
)


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(read_tokenizer())


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain, texts):
    ids, lengths = encoder.encode(pa.array(["cut off", *texts], pa.string())[1:])
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == list(
        map(plain, texts)
    )


def test_tokenizer_with_normalizer_uses_full_text_encoding(plain):
    normalizer = {"type": "Strip", "strip_left": True, "strip_right": True}
    tokenizer_config = json.loads(read_tokenizer()) | {"normalizer": normalizer}
    ids, lengths = Encoder(json.dumps(tokenizer_config)).encode(
        pa.array([" two words ", None])
    )
    assert (ids.tolist(), lengths.tolist()) == (plain("two words"), [2, 0])


def test_documents_round_trip_in_order_and_sequence_reads_are_zero_copy(
    spark, plain, tmp_path
):
    rows = EDGE_CASE_ROWS + [
        (doc_id, generate_prose(doc_id, doc_id % 40)) for doc_id in range(99, 9, -1)
    ]
    path = str(tmp_path / "token files")
    with session_options(spark, NO_FAST_PATHS_CONF):
        manifest = records(
            write_token_files(documents(spark, rows), path, layout=SMALL_LAYOUT)
        )
    # Simulate an orphaned shard left by a failed task.
    (tmp_path / "token files/shard-000000-0000-lost.arrow").write_text("unfinished")

    actual = records(read_token_documents(spark, path).orderBy("start"))
    stored = [
        (row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist()) for row in actual
    ]
    assert sorted(stored, key=repr) == sorted(
        ((row[0], [*plain(row[1]), 2]) for row in rows), key=repr
    )
    assert [row["doc_id"] for row in actual] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0]),
    ]
    assert [row["start"] + row["n_tokens"] for row in actual] == np.cumsum(
        [len(ids) for _, ids in stored]
    ).tolist()

    sequences = TokenSequences(path)
    allocated_before = pa.total_allocated_bytes()
    loaded_sequences = list(sequences)
    assert pa.total_allocated_bytes() <= allocated_before
    assert len(manifest) > 3 and {
        (len(ids), len(mask)) for ids, mask in loaded_sequences
    } == {(16, 16)}
    ids, mask = (np.concatenate(column) for column in zip(*loaded_sequences))
    assert ids.dtype == np.uint16 and set(ids[~mask]) == {7}
    assert ids[mask].tolist() == [
        token for _, token_ids in stored for token in token_ids
    ]


def test_handles_large_token_ids_and_empty_input_and_rejects_existing_path(
    spark, tmp_path
):
    write_token_files(
        documents(spark, [(1, None)]),
        f"{tmp_path}/wide",
        layout=ShardLayout(2**31, sequence_length=1),
    )
    assert [ids.to_pylist() for ids, _ in TokenSequences(f"{tmp_path}/wide")] == [
        [2**31]
    ]
    assert write_token_files(documents(spark, []), f"{tmp_path}/empty").count() == 0
    assert (
        read_token_documents(spark, f"{tmp_path}/empty").count()
        == len(TokenSequences(f"{tmp_path}/empty"))
        == 0
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), f"{tmp_path}/wide")
