"""Detect near-duplicate documents using SimHash and bit-sliced Hamming distance comparisons.

Fingerprints are deduplicated, then bucketed by several blocking keys so that any two within the
Hamming radius share a key (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). Each
bucket is compared one bit plane at a time, and buckets too large for one task are split into tiles.
Tasks emit spanning forests instead of all matching pairs; clusters are their connected components.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.bit_slices import unpack_bits, find_pairs_within_radius
from orderloom.llm.forest import UnionFind
from orderloom.llm.rows import ROW_COLUMN, nest_columns, column, sortable_id, utf8_bytes
from orderloom.llm.tasks import RecordBatches, map_groups, map_values, run_starts
from orderloom.operators.components import connected_components
from orderloom.operators.skew import join_dimension
from orderloom.session import get_rows_per_task, get_shuffle_partitions
from orderloom.sources.scratch import materialize

SEED = 42

_SHINGLES_PER_BATCH = 2**15
_MAX_KEYS = 100
_IDENTITY_COLUMNS = ("id", "is_null", "variant")
_NODE_FIELDS = ["id", "is_null", "fingerprint"]
_NODE_TYPE = "struct<id: long, is_null: boolean, fingerprint: long>"


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """Compute a text's SimHash: the bits set in more than half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Text shorter than one shingle is
    treated as a single shingle, and text with no words returns 0. The result is a signed long.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        stop = min(start + _SHINGLES_PER_BATCH, num_shingles)
        shingles = map(
            b" ".join, zip(*(words[start + i : stop + i] for i in range(width)))
        )
        hashes = np.array(
            [xxhash.xxh64_intdigest(s, SEED) for s in shingles], np.uint64
        )
        bit_counts += unpack_bits(hashes).sum(axis=0, dtype=np.uint16)
    majority_bits = np.packbits(2 * bit_counts > num_shingles, bitorder="little")
    return int.from_bytes(majority_bits.tobytes(), "little", signed=True)


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_rows: int = 4_096,
) -> DataFrame:
    """Return one row per document with its id, ``fingerprint`` and ``component_id``.

    Documents are connected if their fingerprints differ in at most ``radius`` bits, and
    ``component_id`` is the smallest id in the connected component. Null and empty texts have
    fingerprint 0 and are clustered normally. Rows with duplicate ids are each clustered by their
    own text. ``tile_rows`` limits the comparisons per task and does not affect the result.
    """
    fingerprints_df = _compute_fingerprints(docs, shingle_words, id_column, text_column)
    distinct_df = _deduplicate_fingerprints(fingerprints_df)
    roots_df = _find_component_roots(distinct_df, radius, tile_rows).select(
        "node.fingerprint", "root"
    )
    root = F.coalesce("root", F.struct(*_NODE_FIELDS))
    component_id = F.when(~root["is_null"], root["id"]).alias("component_id")
    joined_df = distinct_df.join(roots_df, "fingerprint", "left")
    components = materialize(joined_df.select("fingerprint", component_id))
    doc_id = F.when(~F.col("is_null"), F.col("id")).alias(id_column)
    return join_dimension(fingerprints_df, components.rows, ["fingerprint"]).select(
        doc_id, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_rows: int = 4_096,
) -> DataFrame:
    """Keep exactly one row per ``cluster_by_simhash`` cluster: the one with the smallest id.

    Full documents are joined only against the keys of duplicates, and only rows with identical id
    and text are aggregated.
    """
    fingerprints_df = _compute_fingerprints(docs, shingle_words, id_column, text_column)
    join_keys = list(_IDENTITY_COLUMNS)
    distinct_df = _deduplicate_fingerprints(fingerprints_df)
    non_roots_df = _find_component_roots(distinct_df, radius, tile_rows).select(
        "node.fingerprint"
    )
    canonical_df = distinct_df.join(non_roots_df, "fingerprint", "anti").select(
        *join_keys, F.lit(True).alias("stays")
    )
    counts_df = (
        fingerprints_df.groupBy(join_keys).count().join(canonical_df, join_keys, "left")
    )
    duplicates = materialize(
        counts_df.filter("stays IS NULL OR count > 1"), repeated=F.count("stays")
    )
    keyed_df = nest_columns(docs, **_build_identity_columns(id_column, text_column))
    deduped_df = join_dimension(
        keyed_df,
        duplicates.rows.select(join_keys),
        join_keys,
        "anti",
        skew_of=fingerprints_df,
    ).select(ROW_COLUMN)
    if duplicates.measures["repeated"]:
        repeated_keys_df = materialize(
            duplicates.rows.filter("stays").select(join_keys)
        ).rows
        copies_df = join_dimension(
            keyed_df, repeated_keys_df, join_keys, "semi", skew_of=fingerprints_df
        )
        deduped_df = deduped_df.union(
            copies_df.groupBy(join_keys).agg(F.first(ROW_COLUMN)).drop(*join_keys)
        )
    return deduped_df.select(f"{ROW_COLUMN}.*")


def build_key_masks(num_fingerprints: int, radius: int, tile_rows: int) -> list[int]:
    """Build bit masks so that any two fingerprints within ``radius`` match under at least one.

    The bits are split into blocks, of which at most ``radius`` can differ. More blocks produce more
    keys, but longer ones, so blocks are added when ``num_fingerprints`` would overfill the buckets.
    """
    if not 0 <= radius < 64:
        raise ValueError("radius must be between 0 and 63")
    num_blocks = radius + 1
    while (
        num_fingerprints / 2 ** (64 * (num_blocks - radius) / num_blocks)
        > tile_rows / 4
        and num_blocks < 64
        and math.comb(num_blocks + 1, radius) <= _MAX_KEYS
    ):
        num_blocks += 1
    block_masks = [
        2 ** (64 * (i + 1) // num_blocks) - 2 ** (64 * i // num_blocks)
        for i in range(num_blocks)
    ]
    unsigned_masks = map(sum, combinations(block_masks, num_blocks - radius))
    return [mask - 2**64 if mask >= 2**63 else mask for mask in unsigned_masks]


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, id_column: str, text_column: str
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    text = utf8_bytes(text_column)
    fingerprint_col = map_values(
        docs.sparkSession,
        text,
        "long",
        partial(fingerprint, shingle_words=shingle_words),
    )
    identity_columns = [
        value.alias(name)
        for name, value in _build_identity_columns(id_column, text_column).items()
    ]
    return materialize(
        docs.select(*identity_columns, fingerprint_col.alias("fingerprint"))
    ).rows


def _build_identity_columns(id_column: str, text_column: str) -> dict[str, Column]:
    """Build the columns that identify and order rows: id (nulls last), null flag and text hash."""
    values = (
        sortable_id(id_column),
        column(id_column).isNull(),
        F.xxhash64(utf8_bytes(text_column)),
    )
    return dict(zip(_IDENTITY_COLUMNS, values))


def _deduplicate_fingerprints(fingerprints_df: DataFrame) -> DataFrame:
    """Return one row per fingerprint, keeping the document with the smallest id."""
    first_doc = F.min(F.struct(*_IDENTITY_COLUMNS)).alias("first")
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(first_doc)
    return materialize(distinct_df.select("fingerprint", "first.*")).rows


def _find_component_roots(
    distinct_df: DataFrame, radius: int, tile_rows: int
) -> DataFrame:
    """Map each non-root ``node`` (id and fingerprint) to its connected component's ``root``."""
    spark = distinct_df.sparkSession
    num_fingerprints = distinct_df.count()
    masks = build_key_masks(num_fingerprints, radius, tile_rows)
    blocking_keys = [
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(m))
        for i, m in enumerate(masks)
    ]
    bucketed_df = distinct_df.select(
        *_NODE_FIELDS, F.explode(F.array(*blocking_keys)).alias("key")
    )
    num_strips = F.ceil(F.count("*") / tile_rows).alias("strips")
    skewed_buckets = materialize(
        bucketed_df.groupBy("key").agg(num_strips).filter("strips > 1")
    )
    tiled_df = _replicate_to_tiles(
        join_dimension(bucketed_df, skewed_buckets.rows, ["key"], "left")
    )
    estimated_rows = num_fingerprints * len(masks) + _estimate_tiled_rows(
        skewed_buckets.rows, tile_rows
    ) * bool(skewed_buckets.count)
    num_work_units = max(
        get_shuffle_partitions(spark),
        math.ceil(estimated_rows / get_rows_per_task(spark)),
    )
    assigned_df = tiled_df.withColumn("unit", F.pmod("tile", F.lit(num_work_units)))
    find_edges = partial(_link_tiles, radius=radius)
    return connected_components(
        map_groups(assigned_df, ["unit"], f"a {_NODE_TYPE}, b {_NODE_TYPE}", find_edges)
    )


def _estimate_tiled_rows(skewed_buckets_df: DataFrame, tile_rows: int) -> int:
    """Estimate the row count of the skewed buckets after replication to tiles."""
    return (
        skewed_buckets_df.agg(F.sum(F.col("strips") * F.col("strips"))).first()[0] or 0
    ) * tile_rows


def _replicate_to_tiles(bucketed_df: DataFrame) -> DataFrame:
    """Hash each bucket into strips and replicate each row to every tile (strip pair) it is in."""
    num_strips = F.coalesce("strips", F.lit(1))
    strip = F.pmod(F.xxhash64("fingerprint"), num_strips)
    other_strip = F.col("other")
    replicated_df = bucketed_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), num_strips - 1))
    )
    tile = F.xxhash64(
        "key", F.least(strip, other_strip), F.greatest(strip, other_strip)
    )
    return replicated_df.select(
        *_NODE_FIELDS, tile.alias("tile"), _tile_side(strip, other_strip).alias("side")
    )


def _tile_side(strip: Column, other_strip: Column) -> Column:
    """Return 0 for a diagonal tile, otherwise -1 for the tile's first strip and 1 for its second."""
    return F.signum(strip - other_strip).cast("byte")


def _link_tiles(batches: RecordBatches, radius: int) -> RecordBatches:
    table = pa.Table.from_batches(list(batches))
    table = table.sort_by([("tile", "ascending"), ("side", "ascending")])
    fingerprints, tiles, sides = (
        table[name].to_numpy() for name in ("fingerprint", "tile", "side")
    )
    tile_starts = run_starts(tiles)
    tile_sizes = np.diff(tile_starts, append=len(tiles))
    candidate_ends = np.repeat(tile_starts + tile_sizes, tile_sizes)
    second_strip_starts = np.repeat(
        tile_starts + np.add.reduceat(sides < 0, tile_starts, dtype=np.int64),
        tile_sizes,
    )
    candidate_starts = np.select(
        [sides == 0, sides < 0],
        [np.arange(len(tiles)) + 1, second_strip_starts],
        candidate_ends,
    )

    _, first_indices, node_ids = np.unique(
        fingerprints, return_index=True, return_inverse=True
    )
    forest = UnionFind(len(first_indices))
    for left, right in find_pairs_within_radius(
        fingerprints.view(np.uint64), candidate_starts, candidate_ends, radius
    ):
        forest.join(node_ids[left], node_ids[right])
    distinct_nodes = (
        table.select(_NODE_FIELDS)
        .take(first_indices)
        .to_struct_array()
        .combine_chunks()
    )
    yield pa.record_batch(
        [distinct_nodes.take(endpoints) for endpoints in forest.edges()], ["a", "b"]
    )
