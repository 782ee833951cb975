from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm.queries import document_shards
from orderloom.llm.sharding import jump_hash, rows_to_move, with_shards, write_shards
from tests.llm.support import (
    collect_multiset,
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import (
    LARGE_SCALE_CONF,
    get_input_data_dir,
    settings,
    read_table_rows,
)

KEYS = np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64)


def reference_shard(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 24, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    expected = [reference_shard(key, shards) for key in KEYS[:500].tolist()]
    assert jump_hash(KEYS[:500], shards).tolist() == expected


def test_shards_are_balanced_and_resharding_moves_minimal_keys():
    before = jump_hash(KEYS, 24)
    after = jump_hash(KEYS, 30)
    assert np.bincount(before) == pytest.approx(len(KEYS) / 24, rel=0.1)
    assert after[before != after].min() == 24
    assert (before != after).mean() == pytest.approx(6 / 30, rel=0.05)


def test_slots_are_contiguous_and_independent_of_query_plan(spark):
    rows = [
        *make_edge_case_documents(),
        *[(doc_id, "same") for doc_id in range(300)],
        *[(7, "same")] * 50,
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assignments = collect_multiset(
        with_shards(docs_df, 5), "doc_id", "text", "shard", "slot", "order"
    )
    with settings(spark, LARGE_SCALE_CONF):
        rerun_df = with_shards(docs_df.coalesce(1), 5)
        assert (
            collect_multiset(rerun_df, "doc_id", "text", "shard", "slot", "order")
            == assignments
        )
    assert Counter(row[:2] for row in assignments.elements()) == Counter(rows)
    assert len({(doc_id, shard) for doc_id, _, shard, _, _ in assignments}) == len(
        {doc_id for doc_id, _ in rows}
    )
    for shard in range(5):
        slots = sorted(row[3] for row in assignments.elements() if row[2] == shard)
        assert slots == list(range(len(slots)))


def test_slot_assignment_spreads_duplicate_rows_across_partitions(spark):
    docs_df = documents(
        spark, [*[(doc_id, "other") for doc_id in range(400)], *[(7, "copy")] * 200]
    )
    with settings(
        spark,
        {**LARGE_SCALE_CONF, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        sharded_df = with_shards(docs_df.coalesce(1), 1).withColumn(
            "task", F.spark_partition_id()
        )
        sharded_rows = sharded_df.collect()
    assert sorted(row.slot for row in sharded_rows) == list(range(600))
    assert (
        max(Counter(row.task for row in sharded_rows if row.text == "copy").values())
        < 100
    )


def test_preserves_map_columns(spark):
    docs_df = documents(spark, [(1, "a"), (2, None)])
    docs_df = docs_df.withColumn("meta", F.create_map("doc_id", "text"))
    sharded_rows = with_shards(docs_df, 2).collect()
    assert sorted((row.doc_id, row.meta) for row in sharded_rows) == [
        (1, {1: "a"}),
        (2, {2: None}),
    ]


def test_rows_to_move_matches_written_shards(spark, tmp_path):
    docs_df = documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(200)])
    assignments = {}
    for num_shards in (3, 4):
        write_shards(docs_df, str(tmp_path / str(num_shards)), num_shards)
        written_df = spark.read.parquet(str(tmp_path / str(num_shards))).select(
            "doc_id", "shard"
        )
        assignments[num_shards] = dict(map(tuple, written_df.collect()))
    expected_moves = [
        (doc_id, old_shard, 3)
        for doc_id, old_shard in assignments[3].items()
        if assignments[4][doc_id] != old_shard
    ]
    assert collect_multiset(
        rows_to_move(docs_df, 3, 4), "doc_id", "shard", "grown_shard"
    ) == Counter(expected_moves)
    assert len(assignments[3]) == 200


def test_shard_assignments_on_sample_data(spark):
    data_dir = get_input_data_dir("sf0.01")
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(data_dir, "documents")
    }
    sharded_rows = document_shards(spark, data_dir).collect()
    assert sorted(row[:4] for row in sharded_rows) == sorted(
        (doc_id, len(text) + 8, zlib.crc32(text), "key")
        for doc_id, text in texts.items()
    )
    assert {
        row.grown_shard for row in sharded_rows if row.grown_shard != row.shard
    } == {24}
    for shard in range(24):
        slots = sorted(row.slot for row in sharded_rows if row.shard == shard)
        assert slots == list(range(len(slots))) != []
