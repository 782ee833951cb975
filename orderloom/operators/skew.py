"""Salted joins that spread a hot key over many tasks.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle, and only considers input size. That misses joins with an aggregate, such as each user's
latest version, and joins whose output explodes, such as orders times versions. These operators
detect hot keys first and salt only those; without hot keys they are plain joins.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    VariantType,
)

from orderloom.operators.sizing import is_small_input
from orderloom.session import get_rows_per_task, get_shuffle_partitions

# Limits on the literals embedded in a query plan. A key outside the top thousand holds less than
# a thousandth of the rows.
MAX_HOT_KEYS = 1_000
MAX_SPLITS = 20_000
SAMPLES_PER_SPLIT = 32

_SPLITS_PER_PARTITION = 4
_LEFT_PIECE = "_left_piece"
_RIGHT_PIECE = "_right_piece"


@dataclass(frozen=True)
class HotKeys:
    """The split count for each hot key, by key hash. Each split has about ``piece_rows`` rows."""

    piece_rows: int = 1
    pieces: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def among(cls, spark: SparkSession, sizes: Mapping[int, float]) -> HotKeys:
        max_splits = min(
            _SPLITS_PER_PARTITION * get_shuffle_partitions(spark), MAX_SPLITS
        )
        rows_per_split = max(
            get_rows_per_task(spark), math.ceil(sum(sizes.values()) / max_splits)
        )
        split_counts = {
            key: math.ceil(n / rows_per_split)
            for key, n in sizes.items()
            if n > rows_per_split
        }
        return cls(rows_per_split, split_counts)

    def __bool__(self) -> bool:
        return bool(self.pieces)


def fingerprint(keys: Sequence[str]) -> Column:
    """Hash the key columns. Collisions are harmless: at worst, an unskewed key is also split."""
    return F.xxhash64(*keys)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Estimate the hot keys from a small sample of the key columns."""
    if is_small_input(rows):
        return HotKeys()
    spark = rows.sparkSession
    sample_rate = min(1.0, SAMPLES_PER_SPLIT / get_rows_per_task(spark))
    sample = rows.select(fingerprint(keys).alias("key")).sample(
        fraction=sample_rate, seed=0
    )
    sizes = sample.groupBy("key").agg((F.count("*") / sample_rate).alias("size"))
    largest_keys = _collect_largest_keys(sizes, above=get_rows_per_task(spark))
    return HotKeys.among(spark, {row.key: row.size for row in largest_keys})


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on shared columns, null-safe if ``nulls_match``."""
    if not nulls_match:
        return left.join(right, list(keys), how)
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension that has one row, or a few, per key.

    The dimension must be no larger than its inputs, and is broadcast if those are within Spark's
    broadcast threshold. Wrap an aggregate that is likely to be small in ``reusable`` so that its
    actual size is used. Above the threshold, facts with a hot key are salted and only the matching
    dimension rows are replicated. ``skew_of`` is a cheaper DataFrame to sample for hot keys,
    usually the stored table that the facts come from.
    """
    if is_small_input(dimension):
        return equi_join(facts, F.broadcast(dimension), keys, how, nulls_match)
    hot = find_hot_keys(facts if skew_of is None else skew_of, keys)
    if not hot:
        return equi_join(facts, dimension, keys, how, nulls_match)
    num_splits = _split_count_for_key(keys, hot.pieces)
    salted = facts.withColumn(_LEFT_PIECE, _deterministic_salt(facts, num_splits))
    replicated = dimension.withColumn(_LEFT_PIECE, _explode_salts(num_splits))
    return equi_join(salted, replicated, [*keys, _LEFT_PIECE], how, nulls_match).drop(
        _LEFT_PIECE
    )


def fan_out(
    left: DataFrame,
    right: DataFrame,
    key: str,
    *,
    skew_of: tuple[DataFrame, DataFrame] | None = None,
    counts: Sequence[Row] | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join with the output balanced across tasks.

    A key with too large an output is salted on both sides, forming a grid in which each cell joins
    one left split to one right split. Pass ``counts`` to reuse an existing ``count_join_pairs``
    result for the two sides.
    """
    spark = left.sparkSession
    counts = (
        count_join_pairs(*(skew_of or (left, right)), key) if counts is None else counts
    )
    # If the largest keys together fit in one task, every other key has a negligible pair count.
    if sum(row.size for row in counts) <= get_rows_per_task(spark):
        return left.join(right, key)
    join_keys = [key]
    if hot := HotKeys.among(spark, {row.key: row.size for row in counts}):
        left_splits, right_splits = _salt_grid_dimensions(key, counts, hot)
        left = left.withColumn(_LEFT_PIECE, _deterministic_salt(left, left_splits))
        left = left.withColumn(_RIGHT_PIECE, _explode_salts(right_splits))
        right = right.withColumn(_RIGHT_PIECE, _deterministic_salt(right, right_splits))
        right = right.withColumn(_LEFT_PIECE, _explode_salts(left_splits))
        join_keys += [_LEFT_PIECE, _RIGHT_PIECE]
    # Fix the partition count to prevent AQE coalescing: small inputs produce a large output.
    num_partitions = get_shuffle_partitions(spark)
    joined = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys), join_keys
    )
    return joined.drop(_LEFT_PIECE, _RIGHT_PIECE)


def repeat_rows(
    rows: DataFrame, count_col: str, num_partitions: int | None = None
) -> DataFrame:
    """Repeat each row by its ``count_col`` value, spreading large counts across tasks."""
    chunk_size = get_rows_per_task(rows.sparkSession)
    count = F.col(count_col).cast("long")
    offsets = F.sequence(
        F.lit(0).cast("long"), count - 1, F.lit(chunk_size).cast("long")
    )
    chunks = rows.filter(count > 0).withColumn("_start", F.explode(offsets))
    num_tasks = num_partitions or get_shuffle_partitions(rows.sparkSession)
    partitioned = chunks.repartition(num_tasks, *chunks.columns)
    copies = F.array_repeat(
        F.lit(0), F.least(count - F.col("_start"), F.lit(chunk_size)).cast("int")
    )
    return partitioned.withColumn("_copy", F.explode(copies)).drop(
        count_col, "_start", "_copy"
    )


def count_join_pairs(
    left: DataFrame, right: DataFrame, key: str, weight_col: str | None = None
) -> list[Row]:
    """Return ``left`` and ``right`` row counts and the join output ``size`` for the largest keys.

    If ``weight_col`` is given, each left row is weighted by that column when computing ``size``.
    """
    key_hash = fingerprint([key]).alias("key")
    weight = F.col(weight_col) if weight_col else F.lit(1)
    right_count = F.count_if(~F.col("is_left"))
    counts = (
        left.select(key_hash, F.lit(True).alias("is_left"), weight.alias("weight"))
        .union(right.select(key_hash, F.lit(False), F.lit(0)))
        .groupBy("key")
        .agg(
            F.count_if("is_left").alias("left"),
            right_count.alias("right"),
            (F.sum("weight").cast("double") * right_count).alias("size"),
        )
    )
    return _collect_largest_keys(counts)


def _collect_largest_keys(sizes: DataFrame, above: int = 0) -> list[Row]:
    return (
        sizes.filter(F.col("size") > above)
        .orderBy(F.desc("size"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )


def _salt_grid_dimensions(
    key: str, counts: Sequence[Row], hot: HotKeys
) -> tuple[Column, Column]:
    """Return the left and right split counts for a row's key. Square cells minimize replication."""
    left_splits, right_splits = {}, {}
    for row in counts:
        if num_cells := hot.pieces.get(row.key):
            ideal_left_splits = math.ceil(math.sqrt(num_cells * row.left / row.right))
            left_splits[row.key] = min(ideal_left_splits, num_cells, row.left)
            right_splits[row.key] = math.ceil(num_cells / left_splits[row.key])
    return _split_count_for_key([key], left_splits), _split_count_for_key(
        [key], right_splits
    )


def _split_count_for_key(
    keys: Sequence[str], split_counts: Mapping[int, int]
) -> Column:
    """Return the split count for a row's key. Only rows with a hot key incur the map lookup."""
    entries = ", ".join(
        f"{key_hash}L, {count}" for key_hash, count in split_counts.items()
    )
    key_hash = fingerprint(keys)
    return F.when(
        key_hash.isin(list(split_counts)), F.expr(f"map({entries})")[key_hash]
    ).otherwise(1)


def _deterministic_salt(rows: DataFrame, num_splits: Column) -> Column:
    """Return a salt that is stable across retries, so executor loss can't drop or duplicate rows.

    The salt is a hash of the row. It excludes floats, whose last digits depend on summation order,
    and maps and variants, which Spark can't hash. The partition id spreads out exact duplicates.
    """
    columns = [
        (F.col("`" + f.name.replace("`", "``") + "`"), f.dataType) for f in rows.schema
    ]
    hash_cols = [
        col
        for value, data_type in columns
        for col in _extract_deterministic_fields(value, data_type)
    ]
    return F.pmod(F.xxhash64(F.spark_partition_id(), *hash_cols), num_splits).cast(
        "int"
    )


def _extract_deterministic_fields(value: Column, data_type: DataType) -> list[Column]:
    if _is_deterministic_type(data_type):
        return [value]
    fields = data_type.fields if isinstance(data_type, StructType) else []
    return [
        col
        for f in fields
        for col in _extract_deterministic_fields(value[f.name], f.dataType)
    ]


def _is_deterministic_type(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_deterministic_type(f.dataType) for f in data_type)
    if isinstance(data_type, ArrayType):
        return _is_deterministic_type(data_type.elementType)
    return not isinstance(data_type, (FloatType, DoubleType, MapType, VariantType))


def _explode_salts(num_splits: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_splits - 1))
