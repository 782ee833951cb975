"""Read tables with declared schemas from a data directory with one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.schemas import Table
from orderloom.sources.files import read_files


class SchemaMismatch(ValueError):
    """An input's columns or types don't match the declared schema."""


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir.rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_files(spark, [table_path(data_dir, table)], table.schema)


def read_validated(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read Parquet and fail on schema drift, which an explicit read schema would mask with nulls."""
    df = spark.read.option("mergeSchema", "true").parquet(path)
    actual = set(df.dtypes)
    expected = {(field.name, field.dataType.simpleString()) for field in table.schema}
    if actual != expected:
        raise SchemaMismatch(
            f"{path} is not a {table.name} table: "
            f"it lacks {sorted(expected - actual)} and has {sorted(actual - expected)}"
        )
    return df.select(*table.columns)
