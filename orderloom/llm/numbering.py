"""Assign consecutive row numbers within groups that are too large for a single task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.rows import row_hash
from orderloom.operators.skew import join_dimension
from orderloom.session import get_rows_per_task, get_shuffle_partitions
from orderloom.sources.files import Written
from orderloom.sources.scratch import materialize

# A bucket that exceeds this multiple of the rows per task is skewed and is split further.
_SKEW_FACTOR = 2


def with_hash_order(df: DataFrame) -> DataFrame:
    """Add the columns that ``with_row_numbers`` needs to the output of ``nest_columns``.

    ``order`` is a row hash used as the sort key, and ``serial`` distinguishes duplicate rows.
    """
    return df.withColumns(
        {"order": row_hash(), "serial": F.monotonically_increasing_id()}
    )


def with_row_numbers(
    materialized: Written, group_column: str, output_column: str
) -> DataFrame:
    """Number each group's rows from 0. Expects the materialized output of ``with_hash_order``.

    The hash range is split into task-sized buckets (the ``band`` column). Rows are numbered within
    their bucket, then offset by the row count of the group's preceding buckets. Only duplicate
    rows can skew a bucket, which is then split further by hash and by salting the duplicates.
    The row numbers don't depend on how the data is split.
    """
    spark = materialized.rows.sparkSession
    rows_per_task = get_rows_per_task(spark)
    num_buckets = max(
        get_shuffle_partitions(spark), math.ceil(materialized.count / rows_per_task), 2
    )
    bucketed = materialized.rows.withColumn(
        "band", F.shiftright(F.shiftright("order", 32) * num_buckets, 32)
    )
    partition_keys = [group_column, "band"]
    offset = F.col("first")
    bucket_offsets = materialize(
        _compute_offsets(bucketed, [group_column], ["band"]), largest=F.max("size")
    )
    joined = join_dimension(bucketed, bucket_offsets.rows, partition_keys)

    if (bucket_offsets.measures["largest"] or 0) > _SKEW_FACTOR * rows_per_task:
        is_skewed = F.col("size") > _SKEW_FACTOR * rows_per_task
        salt = F.pmod(F.xxhash64("serial"), F.ceil(F.col("size") / rows_per_task))
        split_columns = {
            "tie": F.when(is_skewed, F.col("order")).otherwise(0),
            "share": F.when(is_skewed, salt).otherwise(0),
        }
        joined = joined.withColumns(split_columns)
        split_offsets = _compute_offsets(
            joined.filter(is_skewed), partition_keys, list(split_columns)
        )
        partition_keys = [*partition_keys, *split_columns]
        split_offsets = materialize(
            split_offsets.select(*partition_keys, offset.alias("further"))
        ).rows
        joined = join_dimension(joined, split_offsets, partition_keys, "left")
        offset += F.coalesce("further", F.lit(0))

    row_number = F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy("order")
    )
    return joined.select(
        *materialized.rows.columns, (offset + row_number - 1).alias(output_column)
    )


def _compute_offsets(
    df: DataFrame, group_keys: list[str], bucket_keys: list[str]
) -> DataFrame:
    """Compute each bucket's row count (``size``) and starting offset in its group (``first``)."""
    sizes = df.groupBy(*group_keys, *bucket_keys).agg(F.count("*").alias("size"))
    running_total = F.sum("size").over(
        Window.partitionBy(*group_keys).orderBy(*bucket_keys)
    )
    return sizes.withColumn("first", running_total - F.col("size"))
