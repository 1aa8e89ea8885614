"""SparkSession creation and configuration helpers."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Streaming jobs rebuild their plans every micro-batch, so disable call-site capture and cache generated code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Allow AQE to coalesce the partitions of small cached batches.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

_ROCKSDB_STATE_CONFIG = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "metricwatch", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master, memory and time zone are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULTS, **(config or {})})
        .getOrCreate()
    )


def configure_rocksdb_state_store(spark: SparkSession) -> None:
    """Default new streams to the RocksDB state store with changelog checkpointing, preserving explicit settings."""
    for name, value in _ROCKSDB_STATE_CONFIG.items():
        config_key = f"spark.sql.streaming.stateStore.{name}"
        spark.conf.set(config_key, spark.conf.get(config_key, value))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
