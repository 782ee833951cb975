"""SparkSession defaults and configuration helpers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.orderloom.rowsPerTask"

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Large enough to cache a full ingestion cycle's generated code for reuse by the next cycle.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state grows with the number of users, so keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "orderloom",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session with the recommended settings. The jobs also run in any other session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Clone a session with SQL config overrides, so that they don't affect other jobs."""
    cloned = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in conf.items():
        cloned.conf.set(key, value)
    return cloned


def set_if_unset(spark: SparkSession, key: str, value: str) -> None:
    """Set a SQL option unless it is already set explicitly on the session."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the per-task row limit for a single key, above which the key is split."""
    return int(spark.conf.get(ROWS_PER_TASK, "100000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local_session(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where tasks share the driver's files and memory."""
    return spark.sparkContext.master.partition("[")[0] == "local"
