"""Size thresholds that control how work is partitioned. Each can be set like any other Spark config option."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    """A positive integer limit read from the session configuration."""

    option: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured for ``spark``, or the default if unset."""
        value = int(spark.conf.get(self.option, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.option} must be positive, not {value}")
        return value


# Skew threshold: a join key with more rows than this is salted into buckets of about this size.
ROWS_PER_JOIN_KEY = ConfigLimit("spark.clickloom.rowsPerJoinKey", 100_000)

# Number of edges that one task merges into connected components at a time.
LINKS_PER_TASK = ConfigLimit("spark.clickloom.linksPerTask", 500_000)

# Ratings per training block. Sums for a user or movie with more than 1/8 of this limit are split across blocks.
RATINGS_PER_BLOCK = ConfigLimit("spark.clickloom.ratingsPerBlock", 2_000_000)

# Maximum number of factor vectors to broadcast, or to hold on one side of a scoring task.
VECTORS_PER_BLOCK = ConfigLimit("spark.clickloom.vectorsPerBlock", 100_000)

# Rows per input batch, and therefore per micro-batch, when a stored table is replayed as a stream.
ROWS_PER_DELIVERY = ConfigLimit("spark.clickloom.rowsPerDelivery", 500_000_000)

# Maximum bytes that a file stream reads per micro-batch. A backlog is processed over multiple batches.
BYTES_PER_BATCH = ConfigLimit("spark.clickloom.bytesPerBatch", 64 * 2**30)

# Maximum number of versions of an upsert table that a read has to scan.
MAX_LIVE_VERSIONS = ConfigLimit("spark.clickloom.liveVersions", 16)
