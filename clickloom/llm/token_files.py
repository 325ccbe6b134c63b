"""Store token ids as Arrow files of fixed-length sequences.

A dataset is a directory of shards and a Parquet ``manifest`` that lists them in order. A shard is an uncompressed Arrow
IPC stream with the file footer, so a trainer can memory-map it for zero-copy access to any sequence. Each row is one
sequence:

- ``input_ids``: a fixed-size list of 16-bit ids, or of 32-bit ids for a larger vocabulary;
- ``attention_mask``: a fixed-size list of booleans, false for the padding at the end of a shard's last sequence;
- ``doc_ids`` and ``doc_ends``: the documents that end in this sequence, and their exclusive end offsets within it.

Documents are packed contiguously and may span sequences, but never shards.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.llm.batches import split_batches
from clickloom.llm.rows import shuffle_partitions
from clickloom.llm.tokenizer import SharedEncoder
from clickloom.storage import folders
from clickloom.storage.outputs import write_table

_SHARD_SCHEMA = "key_range INT, part INT, file STRING, n_documents BIGINT, n_tokens BIGINT, n_sequences BIGINT"
_DOCUMENT_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"


@dataclass(frozen=True)
class ShardLayout:
    """Token layout settings. A shard is closed after the batch of documents that brings it to ``shard_tokens``."""

    end_id: int = 2
    pad_id: int = 0
    sequence_length: int = 2048
    batch_sequences: int = 256
    shard_tokens: int = 2**28

    def __post_init__(self) -> None:
        if (
            min(self.sequence_length, self.batch_sequences, self.shard_tokens) < 1
            or min(self.end_id, self.pad_id) < 0
        ):
            raise ValueError("sizes must be positive and ids must not be negative")


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    layout: ShardLayout = ShardLayout(),
) -> DataFrame:
    """Tokenize each ``text``, append the end token and write shards in ascending ``doc_id`` order. Return the manifest.

    ``path`` must not exist, and must be accessible to both Spark and PyArrow from every executor. Each task attempt
    writes uniquely named shards, and the manifest, written last, lists only those from successful attempts.

    A null or empty text produces only the end token. Null ``doc_id`` values sort first, ties are broken by a hash of
    the text, and duplicate rows are kept. Empty input produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    if folders.exists(spark, path):
        raise FileExistsError(path)
    write_partition = partial(
        _write_shards, shared=SharedEncoder(spark, tokenizer_path), layout=layout
    )
    root = _qualify_path(spark, folders.create(spark, path))
    sort_keys = ["doc_id", F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = sorted_texts.mapInArrow(partial(write_partition, root=root), _SHARD_SCHEMA)

    # An unpartitioned window is safe here: there is only one small row per shard.
    preceding = Window.orderBy("key_range", "part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_columns = {
        f"first_{unit}": F.coalesce(F.sum(f"n_{unit}s").over(preceding), F.lit(0))
        for unit in ("token", "sequence")
    }
    return write_table(
        shards.withColumns(offset_columns).drop("key_range", "part"), f"{path}/manifest"
    )


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the shards back as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned 32-bit integers, including the
    end token and excluding padding.
    """
    manifest = spark.read.parquet(f"{path}/manifest").select("file", "first_token")
    repartitioned = manifest.repartition(shuffle_partitions(manifest), "file")
    return repartitioned.mapInArrow(
        partial(_read_shards, root=_qualify_path(spark, path)), _DOCUMENT_SCHEMA
    )


class TokenSequences:
    """Random access to a dataset's sequences for training. Does not require a Spark session."""

    def __init__(self, path: str):
        self._store, self._folder = _open_filesystem(path)
        manifest = pq.read_table(
            f"{self._folder}/manifest", filesystem=self._store
        ).sort_by("first_sequence")
        self._files = manifest["file"].to_pylist()
        self._firsts = manifest["first_sequence"].to_pylist()
        self._length = pc.sum(manifest["n_sequences"], min_count=0).as_py()

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask. For local files, both are memory-mapped views."""
        if not 0 <= index < self._length:
            raise IndexError(index)
        shard = bisect_right(self._firsts, index) - 1
        with self._store.open_input_file(
            f"{self._folder}/{self._files[shard]}"
        ) as source:
            reader = pa.ipc.open_file(source)
            batch_index, row = divmod(
                index - self._firsts[shard],
                int(reader.schema.metadata[b"batch_sequences"]),
            )
            batch = reader.get_batch(batch_index)
        return batch["input_ids"][row].values, batch["attention_mask"][row].values


class _ShardWriter:
    """Buffers token ids and writes fixed-size batches, so a sequence's position can be computed from its index."""

    def __init__(self, sink: pa.NativeFile, layout: ShardLayout, id_dtype: type):
        self._layout = layout
        fields = {
            "input_ids": pa.list_(
                pa.from_numpy_dtype(id_dtype), layout.sequence_length
            ),
            "attention_mask": pa.list_(pa.bool_(), layout.sequence_length),
            "doc_ids": pa.list_(pa.int64()),
            "doc_ends": pa.list_(pa.int32()),
        }
        self._schema = pa.schema(
            fields, {name: str(value) for name, value in vars(layout).items()}
        )
        self._file = pa.ipc.new_file(sink, self._schema)
        self._ids = np.empty(0, id_dtype)
        self._ends = np.empty(0, np.int64)
        self._doc_ids = pa.array([], pa.int64())
        self.totals = {"n_documents": 0, "n_tokens": 0, "n_sequences": 0}

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        ids = np.insert(
            ids.astype(self._ids.dtype), np.cumsum(lengths), self._layout.end_id
        )
        self._ends = np.concatenate(
            [self._ends, len(self._ids) + np.cumsum(lengths + 1)]
        )
        self._ids, self._doc_ids = np.concatenate([self._ids, ids]), pa.concat_arrays(
            [self._doc_ids, doc_ids]
        )
        self.totals["n_documents"] += len(doc_ids)
        self.totals["n_tokens"] += len(ids)
        tokens_per_batch = self._layout.sequence_length * self._layout.batch_sequences
        while len(self._ids) >= tokens_per_batch:
            self._write(tokens_per_batch)

    def close(self) -> None:
        if len(self._ids):
            self._write(len(self._ids))
        self._file.close()

    def _write(self, size: int) -> None:
        seq_len = self._layout.sequence_length
        padded = np.pad(
            self._ids[:size], (0, -size % seq_len), constant_values=self._layout.pad_id
        )
        offsets = np.searchsorted(
            self._ends, np.arange(0, len(padded) + 1, seq_len), side="right"
        ).astype(np.int32)
        n_docs = offsets[-1]
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(padded), seq_len),
            pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(len(padded)) < size), seq_len
            ),
            pa.ListArray.from_arrays(offsets, self._doc_ids[:n_docs]),
            pa.ListArray.from_arrays(
                offsets, pa.array((self._ends[:n_docs] - 1) % seq_len + 1, pa.int32())
            ),
        ]
        self._file.write_batch(pa.record_batch(columns, schema=self._schema))
        self.totals["n_sequences"] += len(padded) // seq_len
        self._ids, self._ends, self._doc_ids = (
            self._ids[size:],
            self._ends[n_docs:] - size,
            self._doc_ids[n_docs:],
        )


def _write_shards(
    batches: Iterable[pa.RecordBatch],
    root: str,
    shared: SharedEncoder,
    layout: ShardLayout,
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = _open_filesystem(root)
    partition_id = TaskContext.get().partitionId()
    chunks = split_batches(batches, "text", 2**22)
    for part, first_chunk in enumerate(chunks):
        encoder = shared.get()
        fits_16_bits = (
            max(encoder.vocabulary_size - 1, layout.end_id, layout.pad_id) < 2**16
        )
        filename = f"shard-{partition_id:06d}-{part:04d}-{uuid4().hex}.arrow"
        with filesystem.open_output_stream(f"{folder}/{filename}") as sink:
            writer = _ShardWriter(
                sink, layout, np.uint16 if fits_16_bits else np.uint32
            )
            for chunk in chain([first_chunk], chunks):
                writer.add(chunk["doc_id"], *encoder.encode(chunk["text"]))
                if writer.totals["n_tokens"] >= layout.shard_tokens:
                    break
            writer.close()
        row = {
            "key_range": np.int32(partition_id),
            "part": np.int32(part),
            "file": filename,
            **writer.totals,
        }
        yield pa.RecordBatch.from_pylist([row])


def _read_shards(
    manifest: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = _open_filesystem(root)
    for shard in chain.from_iterable(batch.to_pylist() for batch in manifest):
        with filesystem.open_input_file(f"{folder}/{shard['file']}") as source:
            yield from _read_documents(pa.ipc.open_file(source), shard["first_token"])


def _read_documents(
    reader: pa.ipc.RecordBatchFileReader, token_offset: int
) -> Iterator[pa.RecordBatch]:
    pending_ids = np.empty(0, "<u4")
    for batch in map(reader.get_batch, range(reader.num_record_batches)):
        sequences = batch["input_ids"]
        doc_ends = batch["doc_ends"]
        ends = (
            pc.list_parent_indices(doc_ends).to_numpy() * sequences.type.list_size
            + doc_ends.flatten().to_numpy()
        )
        doc_offsets = np.concatenate([[0], len(pending_ids) + ends])
        unpadded_ids = sequences.flatten().filter(batch["attention_mask"].flatten())
        ids = np.concatenate([pending_ids, unpadded_ids.to_numpy()], dtype="<u4")
        buffers = [
            None,
            pa.py_buffer((doc_offsets * ids.itemsize).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": token_offset + doc_offsets[:-1],
                "n_tokens": np.diff(doc_offsets),
                "ids": pa.Array.from_buffers(pa.binary(), len(ends), buffers),
            }
        )
        token_offset = token_offset + doc_offsets[-1]
        pending_ids = ids[doc_offsets[-1] :]


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that PyArrow uses the same filesystem as Spark."""
    filesystem, hadoop_path = folders.resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def _open_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(use_mmap=True), path.removeprefix(
            "file://"
        ).removeprefix("file:")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
