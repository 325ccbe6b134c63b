"""Executor-side kernels for one half-step of alternating least squares (ALS).

Several model variants are trained together: a row's ``factors`` is the concatenation of their vectors. Like
:mod:`~clickloom.operators.kernels`, this module is pickled by value.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEP_SCHEMA = "id BIGINT, n_ratings BIGINT, needed_by ARRAY<INT>, factors ARRAY<FLOAT>, sums ARRAY<DOUBLE>"
_METADATA_SCHEMA = pa.schema(
    {"id": pa.int64(), "n_ratings": pa.int64(), "needed_by": pa.list_(pa.int32())}
)

# Number of factor and normal equation elements held in memory at a time.
_NUMBERS_PER_CHUNK = 250_000


class ModelVariant(NamedTuple):
    """The hyperparameters of one model, excluding the iteration count."""

    rank: int
    regularization: float
    seed: int


@dataclass(frozen=True)
class HalfStep:
    """Solves one side's factors for every model variant while holding the other side fixed."""

    tracks: Sequence[ModelVariant]

    @property
    def starts(self) -> list[int]:
        """The offset of each variant's vector in ``factors``."""
        return list(
            accumulate((variant.rank for variant in self.tracks[:-1]), initial=0)
        )

    def solve_block(self, block: pa.Table, fixed_factors: pa.Table | None) -> pa.Table:
        """Return a :data:`STEP_SCHEMA` row for each row of ``block``, given the other side's factors.

        An id whose ratings are all in this block (``whole``) gets ``factors``. Any other gets ``sums``, the partial
        sums of its normal equations. If ``fixed_factors`` is ``None``, the other side uses its initial factors.
        """
        get_vectors = (
            self._starting_vectors
            if fixed_factors is None
            else _vector_lookup(fixed_factors)
        )
        return pa.concat_tables(
            part
            for batch in block.to_batches()
            for part in self._solve_batch(batch, get_vectors)
        )

    def finish(self, table: pa.Table) -> pa.Table:
        """Merge the partial ``sums`` of each id split across blocks and solve it. Solved rows pass through."""
        partials = (
            table.select(_METADATA_SCHEMA.names)
            .filter(table["sums"].is_valid())
            .sort_by("id")
        )
        if not partials.num_rows:
            return table
        ids, offsets = np.unique(partials["id"].to_numpy(), return_index=True)
        needed_by = [
            np.unique(np.concatenate(lists))
            for lists in np.split(partials["needed_by"].to_numpy(), offsets[1:])
        ]
        metadata = pa.table(
            [
                ids,
                np.add.reduceat(partials["n_ratings"].to_numpy(), offsets),
                needed_by,
            ],
            schema=_METADATA_SCHEMA,
        )
        *split_points, width = accumulate(
            variant.rank * (variant.rank + 3) // 2 for variant in self.tracks
        )
        sums = np.split(_merge_partial_sums(table, ids, width), split_points, axis=1)
        systems = [
            _unpack_systems(packed, variant.rank)
            for packed, variant in zip(sums, self.tracks)
        ]
        solved = _with_solutions(metadata, systems, solve=True).cast(table.schema)
        return pa.concat_tables([table.filter(table["sums"].is_null()), solved])

    def _solve_batch(
        self, batch: pa.RecordBatch, get_vectors: Callable[[np.ndarray], np.ndarray]
    ) -> Iterator[pa.Table]:
        """Read the ratings without copying and solve them in chunks to bound memory usage."""
        fixed_ids, counts, means = (
            column.to_numpy() for column in batch["ratings"].flatten().flatten()
        )
        offsets = batch["ratings"].offsets.to_numpy()
        is_complete = batch["whole"].to_numpy(zero_copy_only=False)
        metadata = pa.table(batch.select(_METADATA_SCHEMA.names)).cast(_METADATA_SCHEMA)
        ranks = [variant.rank for variant in self.tracks]
        for rows, indices, mask in _padded_chunks(
            offsets - offsets[0], is_complete, ranks
        ):
            systems = self._normal_equations(
                get_vectors(fixed_ids[indices]), counts[indices] * mask, means[indices]
            )
            yield _with_solutions(
                metadata.take(rows), systems, solve=is_complete[rows[0]]
            )

    def _starting_vectors(self, ids: np.ndarray) -> np.ndarray:
        return np.hstack(
            [initial_factors(ids.ravel(), variant) for variant in self.tracks]
        ).reshape(*ids.shape, -1)

    def _normal_equations(
        self, vectors: np.ndarray, counts: np.ndarray, means: np.ndarray
    ) -> list[np.ndarray]:
        """Return, per variant, each row's augmented matrix: the coefficients with the constants as the last column."""
        systems = []
        for start, variant in zip(self.starts, self.tracks):
            factors = vectors[:, :, start : start + variant.rank].astype(np.float64)
            weighted = (factors * counts[:, :, None]).transpose(0, 2, 1)
            penalty = (
                variant.regularization
                * counts.sum(axis=1)[:, None, None]
                * np.eye(variant.rank)
            )
            systems.append(
                np.concatenate(
                    [weighted @ factors + penalty, weighted @ means[:, :, None]], axis=2
                )
            )
        return systems


def initial_factors(ids: np.ndarray, variant: ModelVariant) -> np.ndarray:
    """Return unit vectors with positive entries, derived deterministically from the seed and each 64-bit id."""
    keys = _splitmix64(
        ids.astype(np.uint64) + _splitmix64(np.array([variant.seed]).astype(np.uint64))
    )
    samples = (
        _splitmix64(keys[:, None] + np.arange(variant.rank, dtype=np.uint64)) + 1.0
    )
    return (samples / np.linalg.norm(samples, axis=1, keepdims=True)).astype(np.float32)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64 (Steele, Lea and Flood, 2014)."""
    values = values + 0x9E3779B97F4A7C15
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _vector_lookup(fixed_factors: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps ids to their ``factors`` in ``fixed_factors``."""
    ids, rows = np.unique(fixed_factors["id"].to_numpy(), return_index=True)
    vectors = _to_matrix(fixed_factors["factors"])
    return lambda lookup_ids: vectors[rows[np.searchsorted(ids, lookup_ids)]]


def _padded_chunks(
    offsets: np.ndarray, is_complete: np.ndarray, ranks: list[int]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Bucket rows with similar rating counts, so that each chunk's sums take one batched matrix product.

    Yields the row indices, the padded rating indices for each row, and a mask that is false for padding.
    """
    sizes = np.diff(offsets)
    buckets = 2 * np.ceil(np.log2(sizes)) + is_complete
    for bucket in np.unique(buckets):
        bucket_rows = np.flatnonzero(buckets == bucket)
        positions = np.arange(sizes[bucket_rows].max())
        elements_per_row = sum(rank * (len(positions) + rank + 1) for rank in ranks)
        chunk_size = max(_NUMBERS_PER_CHUNK // elements_per_row, 1)
        for rows in np.split(
            bucket_rows, range(chunk_size, len(bucket_rows), chunk_size)
        ):
            mask = positions < sizes[rows, None]
            yield rows, offsets[rows, None] + positions * mask, mask


def _merge_partial_sums(table: pa.Table, ids: np.ndarray, width: int) -> np.ndarray:
    """Accumulate the partial ``sums`` for each of the sorted ``ids``, without copying the input."""
    totals = np.zeros((len(ids), width))
    for batch in table.to_batches():
        id_indices = np.searchsorted(
            ids, batch["id"].filter(batch["sums"].is_valid()).to_numpy()
        )
        np.add.at(
            totals, id_indices, batch["sums"].flatten().to_numpy().reshape(-1, width)
        )
    return totals


def _with_solutions(
    metadata: pa.Table, systems: list[np.ndarray], solve: bool
) -> pa.Table:
    factors, sums = (
        pa.nulls(metadata.num_rows, pa.list_(dtype))
        for dtype in (pa.float32(), pa.float64())
    )
    if solve:
        solutions = (
            np.linalg.solve(system[:, :, :-1], system[:, :, -1:]) for system in systems
        )
        factors = _to_list_array(
            [solution.astype(np.float32) for solution in solutions]
        )
    else:
        sums = _to_list_array([_pack_systems(system) for system in systems])
    return metadata.append_column("factors", factors).append_column("sums", sums)


def _pack_systems(systems: np.ndarray) -> np.ndarray:
    """Pack each system as its constants and the upper triangle of its symmetric coefficient matrix."""
    rows, columns = np.triu_indices(systems.shape[1], m=systems.shape[2])
    return systems[:, rows, columns]


def _unpack_systems(sums: np.ndarray, rank: int) -> np.ndarray:
    rows, columns = np.triu_indices(rank, m=rank + 1)
    systems = np.empty((len(sums), rank + 1, rank + 1))
    systems[:, rows, columns] = systems[:, columns, rows] = sums
    return systems[:, :rank]


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    stacked = np.hstack([array.reshape(len(array), -1) for array in arrays])
    return pa.ListArray.from_arrays(
        np.arange(0, stacked.size + 1, stacked.shape[1], dtype=np.int32),
        stacked.ravel(),
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
