"""Small DataFrames built from literal values."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Sequence[Sequence[Any]] = ()
) -> DataFrame:
    """Create a small or empty DataFrame without the Python worker ``createDataFrame`` needs."""

    def to_literal_columns(values: Sequence[Any]) -> list[Column]:
        pairs = zip(schema, values, strict=True)
        return [
            F.lit(value).cast(field.dataType).alias(field.name)
            for field, value in pairs
        ]

    single_row_df = spark.range(1, numPartitions=1)
    if not rows:
        return single_row_df.select(to_literal_columns([None] * len(schema))).limit(0)
    return single_row_df.select(
        F.inline(F.array(*[F.struct(to_literal_columns(row)) for row in rows]))
    )
