"""Date and timestamp expressions that are independent of the session time zone and parser settings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMPACT_DATE = r"\A(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})\z"


def log_day(dt: Column) -> Column:
    """Return the part of a ``yyyyMMdd-HHmmss`` string before the first dash, without validating it."""
    return F.substring_index(dt, "-", 1)


def parse_compact_date(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` date. Return null unless the input is eight digits forming a valid date."""
    return F.when(
        text.rlike(_COMPACT_DATE),
        F.regexp_replace(text, _COMPACT_DATE, "$1-$2-$3").try_cast("date"),
    )


def add_seconds(timestamp: Column, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp, regardless of local clock changes such as DST."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * 1_000_000)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return _to_utc_ntz(timestamp).cast("date")


def utc_stamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyyMMddTHHmmssZ``, which sorts chronologically and is safe in folder names."""
    return F.concat(
        F.translate(_to_utc_ntz(timestamp).cast("string"), " -:", "T"), F.lit("Z")
    )


def _to_utc_ntz(timestamp: Column) -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(
        secs=F.unix_seconds(timestamp)
    )
