"""Helpers for passing input columns through an operator without name collisions."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_COLUMN = "row"
MAX_ID = 2**63 - 1

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def utf8_bytes(name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit("")).cast("binary")


def sortable_id(name: str) -> Column:
    """Cast an id to long, mapping null to ``MAX_ID`` to sort last. ``MAX_ID`` is also a valid id."""
    return F.coalesce(column(name).cast("long"), F.lit(MAX_ID))


def nest_columns(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest all input columns in one struct and add the working columns alongside it."""
    return rows.select(
        F.struct("*").alias(ROW_COLUMN),
        *[c.alias(name) for name, c in working_columns.items()],
    )


def row_hash() -> Column:
    """Hash the nested input columns, casting to string because Spark cannot hash some types."""
    return F.xxhash64(F.col(ROW_COLUMN).cast("string"))


def unnest_columns(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Restore the nested input columns and append the results, which replace same-named inputs."""
    names = [
        name
        for name in rows.schema[ROW_COLUMN].dataType.names
        if name.lower() not in result_columns
    ]
    input_columns = [F.col(ROW_COLUMN)[name].alias(name) for name in names]
    return rows.select(
        *input_columns, *[c.alias(name) for name, c in result_columns.items()]
    )


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each write in the block finishes, instead of waiting for GC."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
