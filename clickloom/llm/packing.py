"""Best-fit packing of documents into training sequences, subject to conflict constraints.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language Modeling", 2024).
Chunks are hash-partitioned into shards of a fixed target size, which spreads a large source or cluster across all
shards. Each shard is packed independently, longest chunk first. Large clusters take priority over that order: each of
their chunks needs a separate sequence, and the existing sequences would be full if they were packed last.

Packing shuffles only lengths and produces a plan. :func:`build_sequences` then assembles the token ids from that plan.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.batches import lengths_to_offsets, split_batches
from clickloom.llm.rows import replicate, shuffle_partitions
from clickloom.llm.tokenizer import SharedEncoder
from clickloom.operators.skew import lookup_join
from clickloom.storage.scratch import Snapshot, materialize

_ITEM_COLUMNS = ("doc_id", "source", "cluster", "doc_tokens")
_ITEM_SCHEMA = "doc_id BIGINT, source STRING, cluster BIGINT, doc_tokens BIGINT"
_PIECE_COLUMNS = (*_ITEM_COLUMNS, "copy", "token_start")

# Clusters with more than this many chunks in a shard are packed first.
_LARGE_CLUSTER = 16


@dataclass(frozen=True)
class PackingRules:
    """Constraints on which chunks may share a sequence of ``capacity`` tokens.

    A sequence holds at most one chunk per duplicate cluster, at most ``per_source`` chunks per source (``None`` for no
    limit), and never both sources of a pair in ``rival_sources``. ``shard_pieces`` is the average number of chunks per
    shard: larger values slightly improve packing efficiency but slow down each search.
    """

    capacity: int = 2048
    per_source: int | None = 2
    rival_sources: Collection[tuple[str, str]] = ()
    shard_pieces: int = 4096

    def __post_init__(self) -> None:
        if (
            min(
                self.capacity,
                self.shard_pieces,
                1 if self.per_source is None else self.per_source,
            )
            < 1
        ):
            raise ValueError("capacity, per_source and shard_pieces must be positive")


def count_document_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, cluster: Column | None = None
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``cluster`` and ``doc_tokens`` (including one EOS token) for every row.

    ``cluster`` is an integer id, such as a near-duplicate component. By default, identical texts form a cluster, except
    for null and empty texts, which consist of only the EOS token.
    """
    count_tokens = partial(
        _count_tokens, shared=SharedEncoder(docs.sparkSession, tokenizer_path)
    )
    return _select_text_columns(docs, cluster).mapInArrow(count_tokens, _ITEM_SCHEMA)


def pack_documents(
    token_counts: DataFrame, rules: PackingRules = PackingRules()
) -> DataFrame:
    """Assign every document token to a sequence and return a packing plan with one row per chunk.

    Each row maps ``n_tokens`` tokens, starting at ``token_start``, to ``offset`` in ``sequence_id``. Sequence ids are
    unique but not consecutive. Duplicate rows are all packed and distinguished by ``copy``. Null sources and clusters
    never conflict, and rows with null or non-positive ``doc_tokens`` produce no chunks. Ties go to the smaller
    ``doc_id`` and the earlier sequence, so the result is independent of partitioning. Other columns are ignored.
    """
    size = F.col("doc_tokens")
    capacity = rules.capacity
    counts = (
        token_counts.filter(size > 0)
        .groupBy(*_ITEM_COLUMNS)
        .agg(F.count("*").alias("n_copies"))
    )
    snapshot = Snapshot(
        counts,
        largest=F.max("n_copies"),
        pieces=F.sum(F.col("n_copies") * F.ceil(size / capacity)),
    )
    n_shards = ceil((snapshot.measures["pieces"] or 1) / rules.shard_pieces)
    chunks = (
        replicate(snapshot.rows, snapshot.measures["largest"] or 0, *_ITEM_COLUMNS)
        .withColumn(
            "token_start",
            F.explode(F.sequence(F.lit(0), size.cast("bigint") - 1, F.lit(capacity))),
        )
        .select(
            *_PIECE_COLUMNS,
            F.least(size - F.col("token_start"), F.lit(capacity)).alias("n_tokens"),
        )
    )
    schema = f"sequence_id BIGINT, offset BIGINT, {chunks.schema.toNullable().toDDL()}"
    sharded = chunks.withColumn(
        "shard", F.pmod(F.xxhash64(*_PIECE_COLUMNS), F.lit(n_shards))
    )
    grouped = sharded.repartition(shuffle_partitions(token_counts), "shard").groupBy(
        "shard"
    )
    return grouped.applyInArrow(lambda shard: _pack_shard(shard, rules), schema)


def build_sequences(
    plan: DataFrame,
    docs: DataFrame,
    rules: PackingRules = PackingRules(),
    tokenizer_path: str | None = None,
    cluster: Column | None = None,
    end_id: int = 2,
    pad_id: int = 0,
) -> DataFrame:
    """Build token sequences from a plan, using the documents, rules, tokenizer and ``cluster`` that produced it.

    Returns one row per ``sequence_id`` with ``input_ids``, padded to capacity, and the ordered ``doc_ids`` and
    ``lengths`` of its chunks, from which a trainer derives attention masks and position ids. Fails if a planned chunk
    is missing from ``docs``. Rows with the same id, source, cluster and length are assumed to have the same text, which
    holds for the default clusters. A null or empty text is encoded as just ``end_id``, an empty plan gives no
    sequences, and other columns are ignored.
    """
    capacity = rules.capacity
    chunk_key = F.struct(*_ITEM_COLUMNS, "token_start", "n_tokens").alias("piece")
    tokenize = partial(
        _tokenize_and_split,
        shared=SharedEncoder(docs.sparkSession, tokenizer_path),
        size=capacity,
        end_id=end_id,
    )
    schema = f"{_ITEM_SCHEMA}, token_start BIGINT, n_tokens BIGINT, ids ARRAY<INT>"
    chunks = _select_text_columns(docs, cluster).mapInArrow(tokenize, schema)
    distinct_chunks = materialize(
        chunks.select(chunk_key, "ids").dropDuplicates(["piece"])
    )
    joined = lookup_join(
        plan.select("sequence_id", "offset", "doc_id", chunk_key),
        distinct_chunks,
        "piece",
        "left",
    )

    ids = F.coalesce(
        "ids",
        F.raise_error("the plan was made from other documents or with other settings"),
    ).alias("ids")
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", ids))
    ).alias("pieces")
    padded_ids = F.concat(
        F.flatten("pieces.ids"), F.array_repeat(F.lit(pad_id), capacity)
    )
    sequences = joined.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id",
        F.slice(padded_ids, 1, capacity).alias("input_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.transform("pieces.ids", lambda token_ids: F.size(token_ids)).alias("lengths"),
    )


@dataclass
class _Bin:
    """A partially packed sequence, with bitmasks of the sources and clusters it can no longer accept."""

    closed_sources: int = 0
    clusters: int = 0
    pieces_by_source: Counter = field(default_factory=Counter)


def best_fit(
    sizes: list[int], sources: list, clusters: list, rules: PackingRules
) -> Iterator[tuple[int, int]]:
    """Yield the bin id and offset for each chunk, choosing the fullest bin with enough space and no conflict."""
    source_bits = _assign_bitmasks(sources)
    cluster_bits = _assign_bitmasks(
        cluster for cluster, count in Counter(clusters).items() if count > 1
    )
    conflict_masks = Counter()
    for source_a, source_b in rules.rival_sources:
        conflict_masks[source_a] |= source_bits.get(source_b, 0)
        conflict_masks[source_b] |= source_bits.get(source_a, 0)

    bins: list[_Bin] = []
    bins_by_free_space: list[tuple[int, int]] = []
    for size, source, cluster in zip(sizes, sources, clusters, strict=True):
        source_bit = source_bits.get(source, 0)
        cluster_bit = cluster_bits.get(cluster, 0)
        for index in range(
            bisect_left(bins_by_free_space, (size, 0)), len(bins_by_free_space)
        ):
            target_bin = bins[bins_by_free_space[index][1]]
            if not (
                target_bin.closed_sources & source_bit
                or target_bin.clusters & cluster_bit
            ):
                free_space, bin_id = bins_by_free_space.pop(index)
                break
        else:
            free_space = rules.capacity
            bin_id = len(bins)
            target_bin = _Bin()
            bins.append(target_bin)
        target_bin.pieces_by_source[source] += 1
        quota_met = target_bin.pieces_by_source[source] == rules.per_source
        target_bin.closed_sources |= conflict_masks[source] | (
            source_bit if quota_met else 0
        )
        target_bin.clusters |= cluster_bit
        if free_space > size:
            insort(bins_by_free_space, (free_space - size, bin_id))
        yield bin_id, rules.capacity - free_space


def _assign_bitmasks(values: Iterable) -> dict:
    return {
        value: 1 << index
        for index, value in enumerate(dict.fromkeys(values))
        if value is not None
    }


def _pack_shard(shard: pa.Table, rules: PackingRules) -> pa.Table:
    base_id = shard["shard"][0].as_py() << 32
    sort_keys = [
        ("n_tokens", "descending"),
        *((name, "ascending") for name in _PIECE_COLUMNS),
    ]
    chunks = shard.drop_columns("shard").sort_by(sort_keys)
    clusters = chunks["cluster"].to_pylist()
    large_clusters = {
        cluster
        for cluster, count in Counter(clusters).items()
        if count > _LARGE_CLUSTER
    } - {None}
    chunks = chunks.take(
        sorted(range(len(clusters)), key=lambda i: clusters[i] not in large_clusters)
    )
    assignments = best_fit(
        *(chunks[name].to_pylist() for name in ("n_tokens", "source", "cluster")), rules
    )
    bin_ids, offsets = zip(*assignments)
    sequence_ids = pa.array([base_id + bin_id for bin_id in bin_ids])
    return chunks.add_column(0, "offset", pa.array(offsets)).add_column(
        0, "sequence_id", sequence_ids
    )


def _select_text_columns(docs: DataFrame, cluster: Column | None) -> DataFrame:
    if cluster is None:
        cluster = F.when(F.col("text") != "", F.xxhash64("text"))
    return docs.select(
        F.col("doc_id").cast("bigint"),
        "source",
        cluster.cast("bigint").alias("cluster"),
        "text",
    )


def _count_tokens(
    batches: Iterable[pa.RecordBatch], shared: SharedEncoder
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        _, lengths = shared.get().encode(batch["text"])
        yield batch.drop_columns(["text"]).append_column(
            "doc_tokens", pa.array(lengths + 1, pa.int64())
        )


def _tokenize_and_split(
    batches: Iterable[pa.RecordBatch], shared: SharedEncoder, size: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        ids, lengths = shared.get().encode(batch["text"])
        with_eos = np.insert(ids, np.cumsum(lengths), end_id)
        doc_tokens = lengths.astype(np.int64) + 1
        chunk_counts = -(-doc_tokens // size)
        doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
        starts = (
            np.arange(len(doc_indices)) - lengths_to_offsets(chunk_counts)[doc_indices]
        ) * size
        sizes = np.minimum(doc_tokens[doc_indices] - starts, size)
        chunks = pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(sizes), pa.int32()),
            pa.array(with_eos, pa.int32()),
        )
        metadata = batch.drop_columns(["text"]).take(doc_indices)
        new_columns = {
            "doc_tokens": doc_tokens[doc_indices],
            "token_start": starts,
            "n_tokens": sizes,
            "ids": chunks,
        }
        yield pa.record_batch(
            dict(zip(metadata.schema.names, metadata.columns)) | new_columns
        )
