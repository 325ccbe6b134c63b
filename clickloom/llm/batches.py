"""Helpers for code that runs on Arrow batches inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = 2**21
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of whole rows with about ``size`` bytes in ``column``, to bound working memory."""
    for batch in filter(len, batches):
        filled = (
            np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy()) // size
        )
        cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1), len(batch)]
        for start, end in pairwise(cuts):
            yield batch.slice(start, end - start)
            # Arrow otherwise holds on to freed memory for as long as the worker lives.
            pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return where each of consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
