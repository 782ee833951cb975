"""Sizing heuristics that use a plan's input statistics and don't trigger a Spark job."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession

from orderloom.session import get_shuffle_partitions

TARGET_FILE_BYTES = 256 * 1024 * 1024
MIN_FILE_BYTES = 8 * 1024 * 1024
# About half a million narrow rows of Parquet, which one task can sort in memory.
SORT_BYTES = 16 * 1024 * 1024

_UNKNOWN_BYTES = 2**62
# Spark's estimates can be far too high, so cap tasks at this multiple of the shuffle partitions.
_MAX_TASKS_PER_PARTITION = 16


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total bytes a DataFrame reads. Unknown sizes yield a very large value."""
    inputs = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(inputs.apply(i).stats().sizeInBytes()) for i in range(inputs.size()))


def is_small_input(rows: DataFrame) -> bool:
    """Return whether the inputs are within Spark's auto-broadcast threshold.

    At this size, skew detection or pruning would take longer than just processing the rows.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_input_bytes(rows) <= threshold


def file_count(
    spark: SparkSession, size: int, file_bytes: int = TARGET_FILE_BYTES
) -> int:
    """Return the output file count, targeting ``file_bytes`` each, or less to avoid idle cores."""
    usable_cores = min(spark.sparkContext.defaultParallelism, size // MIN_FILE_BYTES)
    return max(1, math.ceil(size / file_bytes), usable_cores)


def repartition_for_sort(rows: DataFrame, key: Column, size: int) -> DataFrame:
    """Repartition ``size`` input bytes by ``key`` into partitions of about ``SORT_BYTES`` each.

    AQE uses compressed sizes, and would coalesce them into partitions that spill.
    """
    if size >= _UNKNOWN_BYTES:
        return rows.repartition(key)
    spark = rows.sparkSession
    max_partitions = _MAX_TASKS_PER_PARTITION * get_shuffle_partitions(spark)
    return rows.repartition(
        min(file_count(spark, size, SORT_BYTES), max_partitions), key
    )
