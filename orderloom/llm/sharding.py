"""Shard rows with jump consistent hashing, which needs no hash ring and minimizes data movement.

See Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). Growing from
``n`` to ``m`` shards moves a fraction ``1 - n / m`` of the keys, all of them to the new shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.numbering import with_hash_order, with_row_numbers
from orderloom.llm.rows import nest_columns, column, unnest_columns
from orderloom.llm.tasks import map_batches
from orderloom.sources.scratch import materialize

# The multiplier of the paper's 64-bit linear congruential generator.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each unsigned 64-bit key to a shard: its last jump target below ``num_shards``."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    candidates = np.zeros(len(keys))
    while len(active_indices):
        shard_ids[active_indices] = candidates
        keys = keys * _LCG_MULTIPLIER + np.uint64(1)
        candidates = np.floor(
            (candidates + 1) * (2.0**31 / ((keys >> np.uint64(33)) + np.uint64(1)))
        )
        in_range = candidates < num_shards
        active_indices = active_indices[in_range]
        keys = keys[in_range]
        candidates = candidates[in_range]
    return shard_ids


def shard_for_key(spark: SparkSession, key: Column, num_shards: int) -> Column:
    """Compute the shard for a key of any type by hashing it as a string. Null is a valid key."""
    if not 1 <= num_shards < 2**31:
        raise ValueError("shards must be a positive 32-bit number")

    def assign_shards(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy().view(np.uint64), num_shards))

    return map_batches(spark, F.xxhash64(key.cast("string")), "int", assign_shards)


def with_shards(
    df: DataFrame, num_shards: int, key_column: str = "doc_id"
) -> DataFrame:
    """Add ``shard``, which depends only on the key and the shard count, and ``slot``.

    ``slot`` is a contiguous, zero-based row number within the shard, in a hash order that is
    independent of partitioning. Rows with the same key get the same shard but different slots. No
    single task processes an entire shard or all copies of a heavily duplicated row.
    """
    shard = shard_for_key(df.sparkSession, column(key_column), num_shards)
    numbered_df = with_row_numbers(
        materialize(with_hash_order(nest_columns(df, shard=shard))), "shard", "slot"
    )
    return unnest_columns(numbered_df, shard=F.col("shard"), slot=F.col("slot"))


def rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key_column: str = "doc_id"
) -> DataFrame:
    """Return the rows that resharding moves, with their old ``shard`` and new ``grown_shard``."""
    spark, key = df.sparkSession, column(key_column)
    assignments_df = nest_columns(
        df,
        old=shard_for_key(spark, key, num_shards),
        new=shard_for_key(spark, key, new_num_shards),
    )
    return unnest_columns(
        assignments_df.filter("old != new"),
        shard=F.col("old"),
        grown_shard=F.col("new"),
    )


def write_shards(
    df: DataFrame, path: str, num_shards: int, key_column: str = "doc_id"
) -> None:
    """Write a new Parquet dataset partitioned by ``shard``. Large shards span multiple files."""
    shard = shard_for_key(df.sparkSession, column(key_column), num_shards)
    sharded_df = unnest_columns(nest_columns(df, shard=shard), shard=F.col("shard"))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
