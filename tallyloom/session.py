"""Spark session setup with the settings that the jobs are tuned for. Any other classic session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Unlike the default INT96, this type has Parquet statistics, so filters on load time skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and micro-batches repeat the same stages, so generated code is cached and shared between them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}

# Defaults for streaming queries. Values set on the session take precedence.
STREAM_SETTINGS = {
    # State is as large as the ledger, so store it on executor disks instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Spark rejects chained aggregations because a watermark could drop rows between them. These streams have none.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
    # Each micro-batch re-lists its files, by default with one task per file, which costs far more than the listing.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _local_stream_settings(spark: SparkSession) -> dict[str, str]:
    cores = str(spark.sparkContext.defaultParallelism)
    return {
        # Spark's defaults for these task counts suit a cluster, and a stream cannot reduce them at run time.
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        # On a local disk the default manager spawns several processes for every file rename.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }


def stream_session(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Clone the session for a streaming query, so streaming settings do not affect the original."""
    defaults = {
        **STREAM_SETTINGS,
        **(_local_stream_settings(spark) if is_local(spark) else {}),
        **(settings or {}),
    }
    missing_settings = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), missing_settings
    )


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit `master` under spark-submit, which supplies its own."""
    builder = SparkSession.builder.appName("tallyloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
