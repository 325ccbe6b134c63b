"""Strict parsing of delimited text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.functions.columns import once

# Accepted formats: an optional sign and ASCII digits. Decimals may also have a point followed by more digits.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"

# Padding characters: U+0000 to U+0020 (control characters and space).
_PADDING = "".join(map(chr, range(0x21)))


def split_fields(line: Column, separator: str, num_fields: int) -> Column:
    """Split off the first ``num_fields`` fields with no quote handling. Any remainder becomes one extra element."""
    return once(F.split(line, separator, num_fields + 1))


def field(fields: Column, index: int) -> Column:
    """Return the field at ``index``, or null if it is missing or empty."""
    return F.nullif(F.get(fields, index), F.lit(""))


def has_second_field(line: Column, fields: Column, separator: str) -> Column:
    """Check whether a line has at least two fields, ignoring trailing empty fields."""
    return field(fields, 1).isNotNull() | (
        F.replace(line, F.lit(separator)) != F.get(fields, 0)
    )


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer. Return null for padded, fractional or out-of-range values."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal as a double. Return null for padded values, exponents, decimal commas and ``NaN``."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def trim_padding(text: Column) -> Column:
    """Trim all characters up to U+0020 from both ends. Non-breaking spaces are preserved."""
    return F.btrim(text, F.lit(_PADDING))


def lower_case(text: Column) -> Column:
    """Lowercase using Unicode rules. Plain ``lower`` depends on the JVM locale, which can differ between machines."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")
