"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Use RocksDB because running totals keep one state row per key, which can far exceed the heap at cluster scale.
CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SINGLE_MACHINE_DEFAULTS = {
    "spark.sql.shuffle.partitions": "8",
    # Listing a local folder on the driver is faster than launching a Spark job to list it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Without Hadoop's native library, the default checkpoint writer spawns several processes for every local file.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def is_single_machine(master: str) -> bool:
    """Return whether ``master`` is a local mode, where all executors share this machine's file system."""
    return master.partition("[")[0] in ("local", "local-cluster")


def build_session(
    master: str, app_name: str = "clickloom", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on ``master``; ``options`` override the defaults above."""
    defaults = DEFAULTS | (
        SINGLE_MACHINE_DEFAULTS if is_single_machine(master) else CLUSTER_DEFAULTS
    )
    builder = SparkSession.builder.master(master).appName(app_name)
    return builder.config(map=defaults | dict(options or {})).getOrCreate()
