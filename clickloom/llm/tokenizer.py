"""Encode text with a pretrained tokenizer inside Spark tasks."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from clickloom.llm.batches import lengths_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Possible leading bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

# Matches a word with one leading space or newline and no other whitespace.
_PLAIN_WORD = r"^[ \n][^\s\v\x85\p{Z}]+$"

_MAX_CACHE_BYTES = 2**25
_WORDS_PER_CALL = 256


def read_tokenizer(path: str | None = None) -> str:
    """Return the JSON definition of a tokenizer; by default :data:`DEFAULT_TOKENIZER` in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Byte-level BPE never merges across the space or newline that starts a word. For such tokenizers, texts are split at
    those boundaries and each distinct word is encoded once, which is several times faster. Other tokenizers fall back
    to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self.vocabulary_size = max(vocabulary.values()) + 1
        self._by_word = _preserves_word_boundaries(self._tokenizer)

        self._token_bytes = np.zeros(self.vocabulary_size, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._starts_word = np.ones(256, bool)
        self._starts_word[_WHITESPACE_LEAD_BYTES] = False
        for token_id, token in added_tokens.items():
            self._token_bytes[token_id] = len(token.content.encode())
            self._starts_word[token.content.encode()[0]] = False
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. Null texts produce no tokens."""
        texts = texts.fill_null("").cast(pa.large_string())
        if not self._by_word:
            encoded = self._encode_each(texts)
            return encoded.flatten().to_numpy(), np.diff(encoded.offsets.to_numpy())
        words, first_word_indices = self._cut(texts)
        words = words.dictionary_encode()
        encoded = self._look_up(words.dictionary).take(words.indices)
        return encoded.flatten().to_numpy(), np.diff(
            encoded.offsets.to_numpy()[first_word_indices]
        )

    def _cut(
        self, texts: pa.LargeStringArray
    ) -> tuple[pa.LargeStringArray, np.ndarray]:
        """Return a zero-copy view of the words, with leading spaces, and the index of each text's first word."""
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        text_bytes = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        is_boundary[bounds - bounds[0]] = True
        separators = np.flatnonzero(
            (text_bytes[:-1] == ord(" ")) | (text_bytes[:-1] == ord("\n"))
        )
        is_boundary[
            separators[
                self._starts_word[text_bytes[separators + 1]]
                & ~is_boundary[separators + 1]
            ]
        ] = True
        splits = np.flatnonzero(is_boundary) + bounds[0]
        return pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), data
        ), np.searchsorted(splits, bounds)

    def _look_up(self, words: pa.LargeStringArray) -> pa.ListArray:
        if self._words.nbytes + self._word_ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        # Build the hash table from the batch, which has far fewer words than the cache.
        matches = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)

        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(words.take(misses), _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        batchable = words.take(misses[is_plain])
        others = words.take(misses[~is_plain])
        cache_indices[np.concatenate([misses[is_plain], misses[~is_plain]])] = len(
            self._words
        ) + np.arange(len(misses))
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_joined(batchable), self._encode_each(others)]
        )
        self._words = pa.concat_arrays([self._words, batchable, others])
        return self._word_ids.take(cache_indices)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.uint32()))

    def _encode_joined(self, words: pa.LargeStringArray) -> pa.ListArray:
        """Encode whitespace-prefixed words in concatenated chunks, then split the ids per word by byte offset."""
        values = words.to_pylist()
        chunks = [
            "".join(values[start : start + _WORDS_PER_CALL])
            for start in range(0, len(values), _WORDS_PER_CALL)
        ]
        ids = self._encode_each(pa.array(chunks, pa.large_string())).flatten()
        word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy())
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids.to_numpy()]), word_starts
        )
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))


class SharedEncoder:
    """Provides one :class:`Encoder` per Python worker, so its word cache is reused across tasks.

    The tokenizer definition is broadcast, so only the driver needs the file.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._shared = spark.sparkContext.broadcast(
            {"definition": read_tokenizer(path)}
        )

    def get(self) -> Encoder:
        """Return this worker's encoder, cached for the lifetime of the worker's copy of the broadcast."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        )
    )
