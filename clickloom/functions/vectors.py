"""Vector operations on short numeric arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str, right: str, size: int) -> Column:
    """Return the double-precision dot product of two columns, unrolled so that Spark can use code generation."""
    return F.expr(
        " + ".join(
            f"double({left}[{index}]) * {right}[{index}]" for index in range(size)
        )
    )


def length(vector: Column) -> Column:
    """Return the Euclidean (L2) norm."""
    return F.sqrt(
        F.aggregate(
            vector, F.lit(0.0), lambda acc, value: acc + value.cast("double") * value
        )
    )


def l2_normalize(vector: Column) -> Column:
    """Scale a vector to unit length. A zero vector is left unchanged."""
    return F.transform(
        vector,
        lambda value: F.coalesce(F.try_divide(value, length(vector)), F.lit(0.0)),
    )
