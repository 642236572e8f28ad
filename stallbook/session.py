"""SparkSession builders with the settings the jobs are tuned for. The jobs also run in any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split partitions skewed by a hot seller, product or customer key, even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when every dimension partition is small, to avoid sorting the orders.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Sketches are grouped by day or by category and month; the default of 128 groups would force a sort.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # A Gold run compiles more stages than the default cache size of 100, which would evict those its loops reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

CLUSTER_SETTINGS = {
    # Streams accept arbitrarily late data, so their state outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
    # Listing local directories on the driver is faster than launching a partition discovery job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Each sort and aggregate allocates at least one memory page; the 64 MB default far exceeds a local partition.
    "spark.buffer.pageSize": "2m",
    # A single user doesn't need per-session class loaders, and generated code compiles faster without them.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -Xmn600m -XX:MetaspaceSize=256m",
}


def cluster_session(app_name: str = "stallbook") -> SparkSession:
    """Get or create the session for a job launched by spark-submit, which supplies the master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **CLUSTER_SETTINGS})
        .getOrCreate()
    )


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    config = {
        **SETTINGS,
        **LOCAL_SETTINGS,
        "spark.sql.shuffle.partitions": str(cores),
        **(settings or {}),
    }
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("stallbook")
        .config(map=config)
        .getOrCreate()
    )
