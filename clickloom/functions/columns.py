"""Helpers for composing column expressions."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column) -> Column:
    """Evaluate an expensive expression once per row.

    Spark inlines a regular expression into every filter that references it, but cannot inline a generator's output.
    """
    return F.explode(F.array(value))


def all_not_null(*columns: str) -> Column:
    """Check whether all the named columns are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))
