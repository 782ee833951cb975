"""Match a batch against a much larger stored table without shuffling that table.

When a batch is tiny relative to the table, its keys are pushed down as a scan filter: Spark prunes
buckets, and Parquet skips row groups by Bloom filter and pages by min/max statistics. A larger
batch is repartitioned to match the table's buckets. These choices affect the plan, not the result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.sizing import estimate_input_bytes, is_small_input
from orderloom.session import set_if_unset
from orderloom.sources.clustering import StoredTable
from orderloom.sources.scratch import materialize, reusable

# Maximum keys per scan that Parquet checks individually against page min/max statistics.
MAX_PUSHED_KEYS = 256
# Maximum keys to look up in a clustered table, across multiple scans.
MAX_LOOKUP_KEYS = 16_384

# Approximate bytes read per key lookup. A table with fewer bytes per key gets a full scan.
_BYTES_PER_KEY = 8_192
_IN_FILTER_THRESHOLD = "spark.sql.parquet.pushdown.inFilterThreshold"
_LOOKUP_SHARE = 1 / 100
_BROADCAST_RATIO = 1 / 10
# Each bucket's share of the batch is the build side of a hash join; the stored keys are streamed.
_MAX_BYTES_PER_BUCKET = 64 * 2**20

Stored = DataFrame | StoredTable


def prefilter_by_keys(stored: Stored, batch: DataFrame, key: str) -> DataFrame:
    """Prune stored rows before a join, keeping every row whose key is in ``batch``.

    Pruning is best effort, so unmatched rows may remain. The table is returned unfiltered if it is
    not much larger than the batch, or if there are too many keys to broadcast.
    """
    if (
        _is_bucketed(stored, key)
        and (keys := _collect_lookup_keys(stored, batch)) is not None
    ):
        # Materialize so the optimizer doesn't copy a long key list to every side of the join.
        return materialize(
            lookup_by_keys(stored, keys).union(filter_by_keys(stored.loose, key, keys))
        ).rows
    table = stored.rows if isinstance(stored, StoredTable) else stored
    table_bytes = estimate_input_bytes(table)
    batch_bytes = estimate_input_bytes(batch)
    if is_small_input(table) or batch_bytes > table_bytes:
        return table
    if (
        batch_bytes <= _LOOKUP_SHARE * table_bytes
        and (keys := collect_distinct_keys(batch, key)) is not None
    ):
        return filter_by_keys(table, key, keys)
    batch = batch.select(key)
    if batch_bytes <= _BROADCAST_RATIO * table_bytes and not is_small_input(batch):
        batch = reusable(batch.distinct())
    return (
        table.join(F.broadcast(batch), key, "left_semi")
        if is_small_input(batch)
        else table
    )


def anti_join_stored(rows: DataFrame, stored: Stored, key: str) -> DataFrame:
    """Return the rows whose key is not stored yet. Only the stored key column is read."""
    if not _is_bucketed(stored, key):
        table = stored.rows if isinstance(stored, StoredTable) else stored
        return rows.join(
            prefilter_by_keys(table.select(key), rows, key), key, "left_anti"
        )
    num_buckets = stored.layout.buckets
    if estimate_input_bytes(rows) > num_buckets * _MAX_BYTES_PER_BUCKET:
        return anti_join_stored(rows, stored.rows, key)
    candidates = (
        anti_join_stored(rows, stored.loose, key) if stored.loose_folders else rows
    )
    if (keys := _collect_lookup_keys(stored, rows)) is not None:
        return candidates.join(
            materialize(lookup_by_keys(stored, keys).select(key)).rows, key, "left_anti"
        )
    batch_keys = rows.select(key).repartition(num_buckets, key).hint("shuffle_hash")
    matched = stored.clustered.join(batch_keys, key, "left_semi")
    matched = matched.select(key, F.lit(True).alias("_is_stored"))
    # The optimizer would push an anti-join below the repartition and shuffle the other side.
    flagged = candidates.repartition(num_buckets, key).join(
        matched.hint("shuffle_hash"), key, "left"
    )
    return flagged.filter(F.col("_is_stored").isNull()).drop("_is_stored")


def anti_join_stored_by_sequence(
    rows: DataFrame, stored: DataFrame, number: str
) -> DataFrame:
    """Apply ``anti_join_stored`` on a sequence column that increases over time.

    A range filter skips older files. The overlap is usually small enough to avoid a shuffle.
    """
    if not is_small_input(stored):
        low, high = rows.agg(F.min(number), F.max(number)).first()
        stored = reusable(
            stored.select(number).filter(F.col(number).between(low, high))
        )
    return anti_join_stored(rows, stored, number)


def lookup_by_keys(stored: StoredTable, keys: Sequence) -> DataFrame:
    """Return the clustered rows matching ``keys``. Sort keys by bucket to open fewer files per scan.

    A dated table has many files per bucket, few of which contain any of the keys, so it gets one
    scan per bucket and relies on Bloom filters. Other tables use chunks small enough for page
    skipping.
    """
    keys_per_bucket = (
        math.ceil(len(keys) / stored.layout.buckets) if stored.table.dated_by else 0
    )
    chunk_size = max(keys_per_bucket, MAX_PUSHED_KEYS)
    chunks = [
        keys[start : start + chunk_size] for start in range(0, len(keys), chunk_size)
    ] or [[]]
    scans = [
        filter_by_keys(stored.clustered, stored.table.lookup_key, chunk)
        for chunk in chunks
    ]
    return reduce(DataFrame.union, scans).select(stored.table.columns)


def collect_distinct_keys(
    rows: DataFrame, key: str, limit: int = MAX_PUSHED_KEYS, group: Column | None = None
) -> list | None:
    """Collect distinct non-null keys sorted by ``group`` and key, or return None if over ``limit``."""
    distinct_keys = (
        rows.select(key)
        .dropna()
        .distinct()
        .select(F.lit(0) if group is None else group, key)
    )
    collected = distinct_keys.limit(limit + 1).collect()
    return (
        [value for _, value in sorted(collected)] if len(collected) <= limit else None
    )


def filter_by_keys(table: DataFrame, key: str, keys: Sequence) -> DataFrame:
    """Filter to the given keys with a predicate that is pushed down to the files or database."""
    set_if_unset(table.sparkSession, _IN_FILTER_THRESHOLD, str(MAX_PUSHED_KEYS))
    if keys and all(
        isinstance(value, str) and re.fullmatch(r"(?a)\w*", value) for value in keys
    ):
        # Build a single SQL expression, since isin would make one JVM call per key.
        return table.filter(f"`{key}` IN ({', '.join(map(repr, keys))})")
    return table.filter(F.col(key).isin(*keys) if keys else F.lit(False))


def _is_bucketed(stored: Stored, key: str) -> bool:
    has_layout = isinstance(stored, StoredTable) and stored.layout is not None
    return has_layout and stored.table.lookup_key == key


def _collect_lookup_keys(stored: StoredTable, batch: DataFrame) -> list | None:
    if estimate_input_bytes(batch) > _LOOKUP_SHARE * stored.clustered_bytes:
        return None
    key = stored.table.lookup_key
    break_even_count = stored.clustered_bytes // _BYTES_PER_KEY
    return collect_distinct_keys(
        batch, key, min(break_even_count, MAX_LOOKUP_KEYS), stored.layout.bucket_of(key)
    )
