"""A persisted table of the latest rating per user and movie.

The row with the highest ``ts`` is kept. Ties are broken by origin (delivered over stored), then by the higher rating.
Upserts are therefore idempotent and independent of delivery order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.storage.keyed_table import KeyedTable

STORED, DELIVERED = "stored", "delivered"

_KEY_COLUMNS = ["user_id", "item_id"]


def open_latest_ratings_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the latest ratings table at ``path``, keyed by user and movie."""
    return KeyedTable(
        spark,
        path,
        "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT, origin STRING",
        _KEY_COLUMNS,
    )


def upsert_ratings(table: KeyedTable, ratings: DataFrame, origin: str) -> None:
    """Deduplicate ``ratings`` by key and upsert those that are new or take precedence over the existing row."""
    incoming = (
        ratings.withColumn("origin", F.lit(origin))
        .groupBy(*_KEY_COLUMNS)
        .agg(F.max(_precedence()).alias("offer"))
    )
    existing = table.read().select(*_KEY_COLUMNS, _precedence().alias("held"))
    updates = incoming.join(existing, _KEY_COLUMNS, "left").filter(
        F.col("held").isNull() | (F.col("offer") > F.col("held"))
    )
    table.upsert(
        updates.select(
            *_KEY_COLUMNS, "offer.rating", "offer.ts", F.lit(origin).alias("origin")
        )
    )


def _precedence() -> Column:
    return F.struct("ts", (F.col("origin") == DELIVERED).alias("delivered"), "rating")
