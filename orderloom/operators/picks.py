"""Select the first, last or top-k rows per key.

Rows are reduced map-side first, so a hot key contributes only one row, or ``k`` rows, per task to
the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's first row by ``order``, preserving nulls, plus any per-key ``aggregates``."""
    return _select_row_per_key(F.min_by, rows, keys, order, aggregates)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's last row by ``order``, plus any per-key ``aggregates``."""
    return _select_row_per_key(F.max_by, rows, keys, order, aggregates)


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return each key's first ``k`` rows by ``order``, numbered from 1 in ``position``."""
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= k)


def most_frequent(value: Column, count: Column) -> Column:
    """Return the mode of pre-counted values, ignoring nulls and breaking ties by smallest value."""
    return F.min_by(value, F.when(value.isNotNull(), F.struct(-count, value)))


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    fields = [field for field in rows.schema if field.name not in keys]
    sort_key = F.struct(*order) if len(order) > 1 else F.col(order[0])
    if (
        len(order) == 1
        and fields
        and all(isinstance(f.dataType, _FIXED_WIDTH_TYPES) for f in fields)
    ):
        # A struct forces sort aggregation, while fixed-width columns allow hash aggregation. Each
        # aggregate sees the rows in the same order, so all values come from one row even on a tie.
        row = F.struct(
            *[
                agg_func(F.col(field.name), sort_key).alias(field.name)
                for field in fields
            ]
        )
    else:
        row = agg_func(F.struct(*[field.name for field in fields]), sort_key)
    aggregated = rows.groupBy(*keys).agg(
        row.alias("_row"), *[value.alias(name) for name, value in aggregates.items()]
    )
    return aggregated.select(*keys, "_row.*", *aggregates)
