"""Concurrent execution of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run jobs in separate threads so that they share the cluster, and return their results.

    Jobs inherit the caller's job group, so stopping a stream cancels them. If a job fails, its
    exception is raised after all jobs have finished.
    """
    # Wrap each job separately: jobs wrapped by one call would share their Spark local properties.
    wrapped_jobs = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(copy_context().run, job) for job in wrapped_jobs]
    return [future.result() for future in futures]
