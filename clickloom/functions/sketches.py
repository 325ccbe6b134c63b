"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def distinct_sketch(value: Column, precision: int) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch with a standard error of ``1.04 / sqrt(2 ** precision)``.

    Values are hashed first, because the sketch itself would ignore the empty string.
    """
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), precision)
