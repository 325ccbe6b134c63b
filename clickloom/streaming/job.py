"""Streaming jobs that write micro-batches to sinks and resume from a checkpoint."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickloom.concurrency import map_concurrently
from clickloom.storage.keyed_table import KeyedTable
from clickloom.storage.scratch import cached

# Receives a micro-batch and its label. After a failure, a batch may be replayed with the same label.
Sink = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class StreamJob:
    """Writes every non-empty micro-batch of ``rows`` to each of ``sinks``, computing it only once."""

    rows: DataFrame
    output_mode: str
    sinks: Sequence[Sink]
    checkpoint: str

    def start(self, interval: str = "1 second") -> StreamingQuery:
        """Start a query that triggers every ``interval`` until it is stopped."""
        return self._writer().trigger(processingTime=interval).start()

    def catch_up(self) -> None:
        """Resume from the checkpoint, process all available input, and stop."""
        self._writer().trigger(availableNow=True).start().awaitTermination()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch as the ``foreachBatch`` callback."""
        self.deliver(batch_df, f"batch-{batch_id}")

    def deliver(self, batch_df: DataFrame, label: str) -> None:
        """Materialize a batch and write it to the sinks unless it is empty."""
        with cached(batch_df):
            # Counting evaluates every partition, which Spark requires to commit the batch's state.
            if batch_df.count():
                self.hand_over(batch_df, label)

    def hand_over(self, batch_df: DataFrame, label: str) -> None:
        """Write a materialized batch to all sinks concurrently."""
        map_concurrently(
            batch_df.sparkSession, lambda sink: sink(batch_df, label), self.sinks
        )

    def _writer(self) -> DataStreamWriter:
        writer = self.rows.writeStream.outputMode(self.output_mode).option(
            "checkpointLocation", self.checkpoint
        )
        return writer.foreachBatch(self.process)


@dataclass(frozen=True)
class UpsertJob(StreamJob):
    """Keeps ``table`` in sync with a streaming aggregate by upserting each batch's updated rows."""

    table: KeyedTable

    @classmethod
    def of(
        cls,
        aggregate_df: DataFrame,
        key_columns: Sequence[str],
        base_dir: str,
        finish: Callable[[DataFrame], DataFrame] = lambda updates_df: updates_df,
    ) -> "UpsertJob":
        """Create a job for an aggregate grouped by ``key_columns``, with its table and checkpoint under ``base_dir``.

        ``finish`` transforms each batch's updated rows before the upsert. The batch size is known by then, so Spark
        can broadcast a small batch in a join instead of shuffling a large table.
        """
        table = KeyedTable(
            aggregate_df.sparkSession,
            f"{base_dir}/table",
            finish(aggregate_df).schema,
            key_columns,
        )
        sinks = [lambda updates_df, label: table.upsert(finish(updates_df), label)]
        return cls(aggregate_df, "update", sinks, f"{base_dir}/checkpoint", table)
