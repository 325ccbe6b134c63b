"""Shingle sets and MinHash signatures, computed on the executors. Each shingle is represented by a 64-bit hash."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from clickloom.llm.batches import lengths_to_offsets, split_batches

DIGIT_BYTES = 2

_SHINGLES_PER_STEP = 1024


@dataclass(frozen=True)
class Shingler:
    """Computes a text's distinct ``width``-word shingles and their MinHash signature of ``digits`` values."""

    width: int
    digits: int
    seed: int = 0

    def shingle_set(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingles of UTF-8 text, after lowercasing A-Z and splitting on ASCII whitespace.

        A text with fewer than ``width`` words produces one shingle, and a text with no words produces none.
        """
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        sorted_shingles = np.sort(
            np.convolve(word_hashes, self._place_values[: len(word_hashes)], "valid")
        )
        return sorted_shingles[
            np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
        ]

    def signature(self, shingles: np.ndarray) -> bytes:
        """Return the MinHash signature: :data:`DIGIT_BYTES` bytes of the minimum for each of ``digits`` permutations."""
        keys = (shingles >> 32).astype(np.uint32) | 1
        min_hashes = np.full(self.digits, 2**32 - 1, np.uint32)
        for start in range(0, len(keys), _SHINGLES_PER_STEP):
            permuted = (
                keys[start : start + _SHINGLES_PER_STEP, None] * self._multipliers
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return (min_hashes >> 1).astype(np.uint16).tobytes()

    def sign_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with a 128-bit ``digest`` of its shingle set, ``n_shingles`` and ``signature``."""
        for batch, shingle_sets in self._digested(batches):
            with_counts = batch.append_column(
                "n_shingles", pa.array(map(len, shingle_sets), pa.int64())
            )
            yield with_counts.append_column(
                "signature", pa.array(map(self.signature, shingle_sets), pa.binary())
            )

    def set_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with a 128-bit ``digest`` of its shingle set, and the set itself as ``shingles``."""
        for batch, shingle_sets in self._digested(batches):
            offsets = lengths_to_offsets(list(map(len, shingle_sets))).astype(np.int32)
            yield batch.append_column(
                "shingles",
                pa.ListArray.from_arrays(
                    offsets, np.concatenate(shingle_sets).view(np.int64)
                ),
            )

    def _digested(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
        for batch in split_batches(batches, "text"):
            shingle_sets = list(
                map(
                    self.shingle_set,
                    batch["text"].fill_null("").cast(pa.large_binary()).to_pylist(),
                )
            )
            digests = pa.array(
                (xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets),
                pa.binary(),
            )
            yield batch.drop_columns(["text"]).append_column(
                "digest", digests
            ), shingle_sets

    @cached_property
    def _place_values(self) -> np.ndarray:
        return self._odd_numbers("place", self.width)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return self._odd_numbers("digit", self.digits).astype(np.uint32)

    def _odd_numbers(self, namespace: str, count: int) -> np.ndarray:
        return np.array(
            [
                xxh3_64_intdigest(f"{namespace} {i}".encode(), self.seed) | 1
                for i in range(count)
            ],
            np.uint64,
        )
