"""Sliding-window aggregations for batch DataFrames and out-of-order streams."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.storage import folders
from clickloom.storage.keyed_table import KeyedTable
from clickloom.storage.outputs import write_once
from clickloom.storage.scratch import cached
from clickloom.streaming.job import Sink, StreamJob

_PROVISIONAL_LABEL_PREFIX = "open-after-batch-"
CORRECTION_LABEL_PREFIX = "correction-"


@dataclass(frozen=True)
class SlidingWindow:
    """Half-open windows of ``length`` seconds that start every ``slide`` seconds, aligned to the epoch."""

    length: int = 120
    slide: int = 30

    def __post_init__(self):
        if not 0 < self.slide <= self.length or self.length % self.slide:
            raise ValueError(
                "a window's length must be a positive multiple of its slide"
            )

    def over(self, time_col: str) -> Column:
        """Assign a row to every ``window`` that contains its ``time_col`` timestamp."""
        return F.window(time_col, f"{self.length} seconds", f"{self.slide} seconds")


def window_bounds() -> tuple[Column, Column]:
    """Flatten the ``window`` column into ``window_start`` and ``window_end``."""
    return F.col("window.start").alias("window_start"), F.col("window.end").alias(
        "window_end"
    )


def count_by_window(
    df: DataFrame, time_col: str, key_col: str, window: SlidingWindow
) -> DataFrame:
    """Count a batch DataFrame's rows per window and key, as ``window_start``, ``window_end``, ``key_col`` and ``n``.

    Rows are pre-aggregated per slide, so only the partial counts are replicated across overlapping windows.
    """
    slide_counts_df = df.groupBy(
        F.window(time_col, f"{window.slide} seconds")["start"].alias(time_col), key_col
    ).count()
    window_counts_df = slide_counts_df.groupBy(window.over(time_col), key_col).agg(
        F.sum("count").alias("n")
    )
    return window_counts_df.select(*window_bounds(), key_col, "n")


@dataclass(frozen=True)
class WindowAggregate:
    """Computes named ``measures``, grouped by ``keys`` and by event-time windows over ``time``.

    Partial aggregates are summed unless ``merges`` specifies another merge expression for the measure.
    """

    time: str
    window: SlidingWindow
    keys: Sequence[str]
    measures: Mapping[str, Column]
    merges: Mapping[str, Column] = field(default_factory=dict)

    @classmethod
    def counting(cls, time_col: str, window: SlidingWindow, key_col: str) -> Self:
        """Create an aggregate that counts rows per window and ``key_col`` as ``n``."""
        return cls(time_col, window, [key_col], {"n": F.count("*")})

    def of(self, df: DataFrame) -> DataFrame:
        """Aggregate a batch or streaming DataFrame."""
        grouped = df.select(self.window.over(self.time), "*").groupBy(
            "window", *self.keys
        )
        aggregate_df = grouped.agg(
            *(measure.alias(name) for name, measure in self.measures.items())
        )
        return aggregate_df.select(*window_bounds(), *self.keys, *self.measures)

    def merge(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates from :meth:`of` that cover disjoint rows of the same windows."""
        merge_exprs = (
            self.merges.get(name, F.sum(name)).alias(name) for name in self.measures
        )
        return partials_df.groupBy("window_start", "window_end", *self.keys).agg(
            *merge_exprs
        )


@dataclass(frozen=True)
class WindowJob(StreamJob):
    """Keeps ``table`` in sync with a windowed streaming aggregate, including arbitrarily late data.

    Once the watermark passes a window, Spark evicts its state and drops its late rows. To recover those rows, the raw
    input is unioned with the aggregate. Late data for evicted windows is merged into the stored results, which are
    re-emitted to the sinks with a label that satisfies :func:`is_correction`.
    """

    table: KeyedTable
    extract: Callable[[DataFrame], DataFrame]
    aggregate: WindowAggregate

    @classmethod
    def of(
        cls,
        stream_df: DataFrame,
        extract: Callable[[DataFrame], DataFrame],
        aggregate: WindowAggregate,
        watermark_delay: str,
        base_dir: str,
        sinks: Sequence[Sink] = (),
    ) -> Self:
        """Create a job that aggregates ``extract(stream_df)``, with ``windows`` and ``checkpoint`` under ``base_dir``.

        A window's state is evicted ``watermark_delay`` after its end. Every input row counts toward the watermark,
        even if ``extract`` filters it out.
        """
        output_mode, key_columns = cls._delivery(aggregate)
        windows_df = aggregate.of(
            extract(stream_df.withWatermark(aggregate.time, watermark_delay))
        )
        table = KeyedTable(
            stream_df.sparkSession,
            f"{base_dir}/windows",
            windows_df.schema.toNullable().toDDL(),
            key_columns,
        )
        combined_df = windows_df.unionByName(
            stream_df.select(F.struct("*").alias("input")), allowMissingColumns=True
        )
        return cls(
            combined_df,
            output_mode,
            [table.upsert, *sinks],
            f"{base_dir}/checkpoint",
            table,
            extract,
            aggregate,
        )

    @staticmethod
    def _delivery(aggregate: WindowAggregate) -> tuple[str, list[str]]:
        """Return the output mode and the upsert key, which identifies rows that are emitted together."""
        return "update", ["window_start", *aggregate.keys]

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Emit a micro-batch's late-data corrections, followed by its window aggregates."""
        watermark = self._released_until(batch_id)
        is_window = F.col("input").isNull()
        is_late = F.col("input")[self.aggregate.time] < watermark
        with cached(batch_df.filter(is_window | is_late)) as filtered_df:
            # Counting evaluates every partition, which Spark requires to commit the batch's state.
            n_windows, n_late = filtered_df.agg(
                F.count_if(is_window), F.count("input")
            ).first()
            if n_late:
                late_df = self.aggregate.of(
                    self.extract(filtered_df.filter(is_late).select("input.*"))
                )
                self._correct(
                    late_df.filter(F.col("window_end") <= watermark),
                    f"{CORRECTION_LABEL_PREFIX}{batch_id}",
                )
            if n_windows:
                self.hand_over(
                    filtered_df.filter(is_window).drop("input"), f"batch-{batch_id}"
                )

    def _correct(self, late_df: DataFrame, label: str) -> None:
        start_micros = F.unix_micros("window_start")
        bounds = late_df.agg(F.min(start_micros), F.max(start_micros)).first()
        if bounds[0] is not None:
            pruned_df = self.table.read().filter(
                F.col("window_start").between(
                    *map(F.timestamp_micros, map(F.lit, bounds))
                )
            )
            stored_df = pruned_df.join(
                late_df.select(*self.table.key).distinct(),
                list(self.table.key),
                "left_semi",
            )
            # Write the merged result only once, so replaying the batch does not double-count late rows.
            corrected_df = write_once(
                self.aggregate.merge(stored_df.unionByName(late_df)),
                f"{self.checkpoint}/late",
                label,
            )
            self.hand_over(corrected_df, label)

    def _released_until(self, batch_id: int) -> Column:
        """Return the previous batch's watermark, which Spark uses to identify late rows in this batch."""
        if batch_id == 0:
            return F.timestamp_millis(F.lit(0))
        offset_log = folders.read_text(
            self.rows.sparkSession, f"{self.checkpoint}/offsets/{batch_id - 1}"
        )
        return F.timestamp_millis(
            F.lit(json.loads(offset_log.splitlines()[1])["batchWatermarkMs"])
        )


class WindowCountJob(WindowJob):
    """A :class:`WindowJob` for :meth:`WindowAggregate.counting` that emits complete windows.

    A window is emitted once the watermark passes its end, and is re-emitted only as a correction.
    """

    @staticmethod
    def _delivery(aggregate: WindowAggregate) -> tuple[str, list[str]]:
        return "append", ["window_start"]

    def flush(self, final: bool = False) -> None:
        """Emit open windows to the sinks, labeled as provisional unless the input is known to be ``final``.

        The last windows of a bounded input never close, because no later row advances the watermark. They are read
        from the stopped job's state store without modifying it, so if input resumes they are re-emitted on closing.
        Spark cannot read state from a checkpoint whose path needs URI escaping, such as one with spaces.
        """
        spark = self.rows.sparkSession
        committed_batches = folders.children(spark, f"{self.checkpoint}/commits")
        if committed_batches:
            state_df = (
                spark.read.format("statestore")
                .load(self.checkpoint)
                .select("key.*", "value.count")
            )
            counts_df = state_df.select(
                *window_bounds(), *self.aggregate.keys, F.col("count").alias("n")
            )
            self.deliver(
                counts_df,
                f"{'last-batch-' if final else _PROVISIONAL_LABEL_PREFIX}{max(map(int, committed_batches))}",
            )


def is_provisional(label: str) -> bool:
    """Return whether a batch contains windows that were flushed while still open."""
    return label.startswith(_PROVISIONAL_LABEL_PREFIX)


def is_correction(label: str) -> bool:
    """Return whether a batch contains closed windows that replace previously emitted results."""
    return label.startswith(CORRECTION_LABEL_PREFIX)
