"""Locating, listing and replacing stretches of text with built-in functions only.

A span is a struct with ``kind``, ``start`` and ``end``, counted in code points from 0 with the end excluded.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.columns import once
from clickloom.llm.expressions import let, prefix_scan

_UTF32_MARK = b"\x00\x00\xfe\xff"


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a pattern that cannot match the empty text.

    Each has its ``text``, ``start`` and ``end``, and in ``before`` what lies between it and the previous match.
    """

    def place(found: Column, gaps: Column) -> Column:
        def describe(match: Column, i: Column, ends: Column) -> Column:
            start = (ends[i] - F.length(match)).alias("start")
            return F.struct(
                match.alias("text"),
                start,
                ends[i].alias("end"),
                gaps[i].alias("before"),
            )

        strides = F.transform(
            found, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        ends = prefix_scan(strides, lambda left, right: left + right)
        return let(
            ends,
            lambda ends: F.transform(found, lambda match, i: describe(match, i, ends)),
        )

    def locate(found: Column) -> Column:
        placed = let(F.split(text, pattern), lambda gaps: place(found, gaps))
        return F.when(F.size(found) > 0, placed).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate)


def count_kind(spans: Column, kind: str) -> Column:
    """Count the spans of one kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("bigint")


def sort_spans(
    spans: Column, key: Callable[[Column], Column] = lambda span: span["start"]
) -> Column:
    """Order spans by a key, by default their start. Ties keep their order."""
    keyed = F.transform(
        spans,
        lambda span, i: F.struct(
            key(span).alias("key"), i.alias("place"), span.alias("span")
        ),
    )
    return F.sort_array(keyed)["span"]


def format_spans(spans: Column) -> Column:
    """Write spans as ``kind:start:end``, joined by commas."""
    written = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(written, ",")


def redact(text: Column, spans: Column) -> Column:
    """Replace each span by ``[KIND]``. Overlapping spans are replaced together, under the kind of the first."""

    def rewrite(ordered: Column, reached: Column, wide: Column) -> Column:
        # Four bytes per character make a slice cost its own length, wherever it starts.
        def between(start: Column, end: Column) -> Column:
            return F.decode(
                F.concat(
                    F.lit(_UTF32_MARK),
                    F.substring(wide, start * 4 + 1, (end - start) * 4),
                ),
                "UTF-32",
            )

        def lead_up(span: Column, i: Column) -> Column:
            done = F.coalesce(F.get(reached, i - 1), F.lit(0))
            label = F.translate(
                span["kind"], "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
            )
            return F.when(
                span["start"] >= done,
                F.concat(between(done, span["start"]), F.lit("["), label, F.lit("]")),
            )

        return F.concat_ws(
            "",
            F.transform(ordered, lead_up),
            between(F.element_at(reached, -1), F.length(text)),
        )

    def with_order(ordered: Column) -> Column:
        reached = prefix_scan(ordered["end"], F.greatest)
        return let(
            reached,
            lambda ends: let(
                F.encode(text, "UTF-32"), lambda wide: rewrite(ordered, ends, wide)
            ),
        )

    return let(
        spans,
        lambda found: F.when(
            F.size(found) > 0, let(sort_spans(found), with_order)
        ).otherwise(text),
    )


def redact_documents(found: DataFrame) -> DataFrame:
    """Redact ``text`` by the column ``spans``, which is dropped. A null text stays null.

    ``n_chars``, where the table has it, follows the texts that changed.
    """
    redacted = found.withColumn("text", once(redact(F.col("text"), F.col("spans"))))
    if "n_chars" in found.columns:
        length = F.length("text").cast(found.schema["n_chars"].dataType)
        redacted = redacted.withColumn(
            "n_chars", F.when(F.size("spans") > 0, length).otherwise(F.col("n_chars"))
        )
    return redacted.drop("spans")
