"""Vectorised NumPy and Arrow kernels that run on executors.

This module is pickled by value, so executors need NumPy and PyArrow but not this package.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of scores held in memory at a time.
_SCORES_PER_CHUNK = 2_000_000

# Scores are rounded so that equal vectors tie exactly, regardless of their position in the matrix.
_SCORE_DECIMALS = 12

# Tolerance on score and angle bounds, so that floating-point error never prunes a true match.
_EPSILON = 1e-6


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a float64 matrix."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def top_k_dot_products(
    queries: Iterable[pa.RecordBatch], targets: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` targets by dot product for each query, breaking ties by ascending id.

    Queries may have an ``excluded`` list of target ids to skip, and a minimum score in ``floor``.
    """
    if not targets.num_rows:
        return
    targets = targets.sort_by("id")
    target_ids = targets["id"].to_numpy()
    target_matrix = to_matrix(targets["factors"]).T
    for chunk in _chunk_batches(queries, len(target_ids)):
        scores = to_matrix(chunk["factors"]) @ target_matrix
        if "excluded" in chunk.schema.names:
            excluded = chunk["excluded"]
            query_indices = np.repeat(
                np.arange(len(chunk)), pc.list_value_length(excluded).fill_null(0)
            )
            scores[
                query_indices, np.searchsorted(target_ids, pc.list_flatten(excluded))
            ] = -np.inf
        min_scores = (
            chunk["floor"].to_numpy() if "floor" in chunk.schema.names else -np.inf
        )
        rows, positions, columns, top_scores = _top_k_per_row(scores, k, min_scores)
        yield pa.record_batch(
            {
                "id": chunk["id"].take(rows),
                "position": positions,
                "match_id": target_ids[columns],
                "score": top_scores,
            }
        )


def find_candidate_cones(
    queries: Iterable[pa.RecordBatch], cones: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Add ``cones``, the list of cones whose score upper bound reaches the query's minimum score, ``floor``."""
    cone_ids = cones["cone"].combine_chunks()
    axes = to_matrix(cones["factors"]).T
    max_norms = cones["longest"].to_numpy()
    half_angles = np.arccos(cones["least_cosine"].to_numpy().clip(-1, 1)) + _EPSILON
    for chunk in _chunk_batches(queries, len(max_norms)):
        vectors = to_matrix(chunk["factors"])
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        angles = np.arccos((vectors / np.where(norms > 0, norms, 1) @ axes).clip(-1, 1))
        upper_bounds = (
            norms * max_norms * np.cos((angles - half_angles).clip(0, np.pi / 2))
        )
        rows, columns = np.nonzero(
            upper_bounds + _EPSILON >= chunk["floor"].to_numpy()[:, None]
        )
        offsets = np.searchsorted(rows, np.arange(len(chunk) + 1)).astype(np.int32)
        yield chunk.append_column(
            "cones", pa.ListArray.from_arrays(offsets, cone_ids.take(columns))
        )


def solve_linear_systems(systems: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each row's ``coefficients`` (a flattened square matrix) and ``constants`` with the solved ``factors``."""
    for batch in filter(len, systems):
        constants = to_matrix(batch["constants"])
        size = constants.shape[1]
        solutions = np.linalg.solve(
            to_matrix(batch["coefficients"]).reshape(-1, size, size),
            constants[:, :, None],
        )
        factors = pa.FixedSizeListArray.from_arrays(
            pa.array(solutions.astype(np.float32).ravel()), size
        )
        passthrough = batch.drop_columns(["coefficients", "constants"])
        yield passthrough.append_column("factors", factors.cast(pa.list_(pa.float32())))


def frequent_item_summary(
    batches: Iterable[pa.RecordBatch], n_counters: int
) -> Iterator[pa.RecordBatch]:
    """Summarise ``item`` and ``weight`` rows in at most ``n_counters`` rows, plus one null item with the total weight.

    Each weight is underestimated by at most ``total / (n_counters + 1)`` (Misra and Gries, 1982).
    """
    summary, total = None, 0
    for batch in filter(len, batches):
        total += pc.sum(batch["weight"]).as_py()
        incoming = pa.table({"item": batch["item"], "weight": batch["weight"]})
        merged = incoming if summary is None else pa.concat_tables([summary, incoming])
        sums = merged.group_by("item", use_threads=False).aggregate([("weight", "sum")])
        weights = sums["weight_sum"].to_numpy()
        if len(weights) > n_counters:
            weights = weights - np.partition(weights, -n_counters - 1)[-n_counters - 1]
        summary = pa.table({"item": sums["item"], "weight": weights}).filter(
            weights > 0
        )
    if summary is not None:
        yield from summary.to_batches()
        yield pa.record_batch(
            {"item": [None], "weight": [total]}, schema=summary.schema
        )


def local_leaders(
    links: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Map each ``id`` to its ``leader``, the vertex with the lowest ``hash`` in its batch-local connected component.

    ``links`` has columns ``src``, ``dst``, ``src_hash`` and ``dst_hash``. It is coalesced into batches of about
    ``size`` rows, which are processed independently.
    """
    for batch in _coalesce_batches(links, size):
        endpoints = pa.concat_arrays([batch["src"], batch["dst"]]).dictionary_encode()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[endpoints.indices] = np.concatenate(
            [batch["src_hash"], batch["dst_hash"]]
        )
        hash_order = np.argsort(hashes)
        edges = np.argsort(hash_order)[endpoints.indices].reshape(2, -1)
        leaders = np.arange(len(hashes))
        while (edges := edges[:, edges[0] != edges[1]]).size:
            np.minimum.at(leaders, edges.max(axis=0), edges.min(axis=0))
            while (leaders[leaders] != leaders).any():
                leaders = leaders[leaders]
            edges = leaders[edges]
        ids = endpoints.dictionary.take(hash_order)
        yield pa.record_batch(
            {
                "id": ids,
                "leader": ids.take(leaders),
                "hash": hashes[hash_order][leaders],
            }
        )


def _top_k_per_row(
    scores: np.ndarray, k: int, min_scores: np.ndarray | float
) -> tuple[np.ndarray, ...]:
    """Return the row, position, column and rounded value of each row's top ``k`` scores that reach ``min_scores``."""
    kth = -min(k, scores.shape[1])
    thresholds = (
        np.maximum(np.partition(scores, kth, axis=1)[:, kth], min_scores) - _EPSILON
    )
    is_candidate = scores >= thresholds.clip(np.finfo(np.float64).min)[:, None]
    rows, columns = np.divmod(np.flatnonzero(is_candidate), scores.shape[1])
    values = scores[rows, columns].round(_SCORE_DECIMALS)
    order = np.lexsort((columns, -values, rows))
    positions = (np.arange(len(rows)) - np.searchsorted(rows, rows)).astype(np.int32)
    in_top_k = positions < k
    return (
        rows[in_top_k],
        positions[in_top_k],
        columns[order][in_top_k],
        values[order][in_top_k],
    )


def _chunk_batches(
    batches: Iterable[pa.RecordBatch], scores_per_row: int
) -> Iterator[pa.RecordBatch]:
    chunk_size = max(1, _SCORES_PER_CHUNK // scores_per_row)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield batch.slice(start, chunk_size)


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they have at least ``size`` rows. The last batch may be smaller."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= size:
            yield pa.concat_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.concat_batches(buffer)
