"""Document-level column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are separated by ASCII whitespace only.
SPACE = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    An expression referenced inside an array lambda is otherwise re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def text_or_empty(name: str = "text") -> Column:
    """Return the named text column with nulls replaced by empty strings."""
    return F.coalesce(name, F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace, preserving their order."""
    return F.array_remove(F.split(text, f"[{SPACE}]"), "")


def map_windows(
    words: Column, width: int, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(window, start)`` to each sliding window of ``width`` words, where ``start`` is 1-based.

    An array shorter than ``width`` yields one partial window, and an empty array yields none. ``words`` must be a
    column reference or a bound value (see :func:`let`).
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (width - 1), F.lit(1)))
    windows = F.transform(
        starts, lambda start: func(F.slice(words, start, width), start)
    )
    return F.when(F.size(words) > 0, windows).otherwise(F.array())


def window_hashes(words: Column, width: int) -> Column:
    """Return a 64-bit hash of each window produced by :func:`map_windows`."""
    return map_windows(words, width, lambda window, _: F.xxhash64(window))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using an associative ``combine`` function.

    The stride doubles at each step, which takes ``O(n log n)`` operations versus ``O(n^2)`` for appending to an array.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(steps, array, scan_step)

    return let(values, scan)


def safe_divide(
    numerator: Column, denominator: Column, if_empty: float = 0.0
) -> Column:
    """Divide two counts, returning ``if_empty`` if the denominator is zero or either count is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(if_empty))
