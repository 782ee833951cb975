"""Intermediate tables on shared scratch storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession

from orderloom.operators.sizing import is_small_input
from orderloom.session import is_local_session
from orderloom.sources.files import Location, Written, unique_name, write_new

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scope: ContextVar[list[Written] | None] = ContextVar("scratch_scope", default=None)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the per-process temporary directory, which is removed on exit."""
    return tempfile.TemporaryDirectory(prefix="orderloom-", ignore_cleanup_errors=True)


def get_scratch_root(spark: SparkSession) -> Location:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    scratch_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not scratch_dir:
        if not is_local_session(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        scratch_dir = f"file://{_get_local_temp_dir().name}"
    return Location(spark, scratch_dir)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return (get_scratch_root(spark) / f"{prefix}-{unique_name()}").path


def materialize(rows: DataFrame, **measures: Column) -> Written:
    """Compute a DataFrame once and write it to scratch storage as Parquet.

    This truncates the lineage and gives the planner the actual size, so broadcast decisions are
    based on bytes on disk rather than on estimates.
    """
    result = write_new(
        rows, get_scratch_root(rows.sparkSession) / "intermediate", **measures
    )
    if (scope := _scope.get()) is not None:
        scope.append(result)
    return result


def reusable(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse, unless its input is small and cheaper to recompute."""
    return rows if is_small_input(rows) else materialize(rows).rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized in this context on exit, so recurring jobs don't leak files."""
    results: list[Written] = []
    token = _scope.set(results)
    try:
        yield
    finally:
        _scope.reset(token)
        for result in results:
            result.discard()
