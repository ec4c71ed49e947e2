"""Recommended Spark session settings and task parallelism helpers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Results never depend on these; they only affect speed and memory.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.ui.explainMode": "simple",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tastegrid",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def core_count(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a compute-heavy stage, whose partitions AQE would coalesce too aggressively."""
    return max(core_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def get_task_count_for_groups(spark: SparkSession, n_groups: int) -> int:
    """Return the task count for equal-cost groups: one task per group, capped at a few task waves."""
    return min(n_groups, max(get_task_count(spark), 3 * core_count(spark)))
