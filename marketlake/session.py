"""Build a Spark session with the recommended settings. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike INT96, this type has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming queries keep one state row per ticker; RocksDB stores it on disk, so heap size is not a limit.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A job or micro-batch generates more classes than the default cache size (100), forcing recompilation on every run.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the one passed to spark-submit is used."""
    builder = SparkSession.builder.appName("marketlake").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if spark.sparkContext.master.startswith("local") and not spark.conf.get(
        _SHUFFLE_PARTITIONS, None
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark
