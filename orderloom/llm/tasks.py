"""Helpers for running Python functions over Arrow batches in Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Item = TypeVar("Item")
RecordBatches = Iterator[pa.RecordBatch]


def make_importable(spark: SparkSession) -> None:
    """Add this package's location on the driver to the Python workers' ``PYTHONPATH``."""
    import_root = str(Path(__file__).resolve().parents[2])
    environment = spark.sparkContext.environment
    python_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if import_root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, import_root])


def map_values(
    spark: SparkSession, values: Column, result_type: str, func: Callable[[Any], Any]
) -> Column:
    """Apply ``func`` to each value, converting only one value at a time to a Python object."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(batch: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in batch], arrow_type)

    return map_batches(spark, values, result_type, apply)


def map_batches(
    spark: SparkSession,
    values: Column,
    result_type: str,
    func: Callable[[pa.Array], pa.Array],
) -> Column:
    """Apply ``func`` to the column as a vectorized Arrow UDF. ``func`` must be a pure function."""
    make_importable(spark)

    def apply(batch: pa.Array) -> pa.Array:
        return func(batch)

    # Mark the UDF nondeterministic, or the optimizer would copy it into every filter on its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(values)


def map_partitions(
    df: DataFrame, schema: str, func: Callable[[RecordBatches], RecordBatches]
) -> DataFrame:
    make_importable(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    keys: list[str],
    schema: str,
    func: Callable[[RecordBatches], RecordBatches],
) -> DataFrame:
    """Apply ``func`` to each group, passing its rows as an iterator of record batches."""
    make_importable(df.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)

    return df.groupBy(*keys).applyInArrow(apply, schema)


def chunk_by_size(
    items: Iterable[Item], get_size: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Group consecutive items into chunks, yielding each once its total size reaches ``limit``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += get_size(item)
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def rebatch_by_text_size(
    batches: RecordBatches, text_column: str, limit: int
) -> RecordBatches:
    """Regroup rows into batches of about ``limit`` bytes of text. A longer text is never split."""
    parts = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_counts(
            pc.binary_length(batch[text_column]).to_numpy(), limit // 4
        )
    )
    return map(pa.concat_batches, chunk_by_size(parts, lambda part: part.nbytes, limit))


def ragged_range(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and offset within its group.

    Counts ``[2, 3]`` give indices ``[0, 0, 1, 1, 1]`` and offsets ``[0, 1, 0, 1, 2]``.
    """
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(counts) - counts)[group_indices],
    )


def slice_by_counts(counts: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose counts sum to about ``limit``, never splitting a count."""
    slice_ids = (np.cumsum(counts) - counts) // limit
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(counts)]
    return (
        slice(start, stop) for start, stop in zip(bounds, bounds[1:]) if stop > start
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)
