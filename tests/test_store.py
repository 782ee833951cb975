"""Test the store's guarantees and the shared scratch directory for intermediate tables."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderloom.schemas import LONG, TEXT, Table
from orderloom.sources import store as store_module
from orderloom.sources.files import Location
from orderloom.sources.literals import create_literal_df
from orderloom.sources.scratch import (
    CHECKPOINT_DIR,
    materialize,
    scratch_scope,
    get_scratch_root,
)
from orderloom.sources.store import ConcurrentWrite, Store
from tests.support import to_sorted_tuples

NOTES = Table.of("notes", id=LONG, text=TEXT)
OTHER_NOTES = NOTES.named("other")
KEYED_NOTES = NOTES.named("keyed").keyed_by("id")


def append(store: Store, table: Table, *rows: tuple) -> None:
    with store.transaction() as transaction:
        transaction.append(table, create_literal_df(store.spark, table.schema, rows))


def test_unwritten_table_is_empty(store):
    assert store.read(NOTES).dtypes == [("id", "bigint"), ("text", "string")]
    assert to_sorted_tuples(store.read(NOTES)) == []


def test_transaction_commits_atomically(spark, store):
    with store.transaction() as transaction:
        transaction.append(NOTES, create_literal_df(spark, NOTES.schema, [(1, "a")]))
        transaction.append(OTHER_NOTES, transaction.read(NOTES))
        transaction.facts["seen"] = 1
        assert to_sorted_tuples(store.read(NOTES)) == []
    assert (
        to_sorted_tuples(store.read(NOTES))
        == to_sorted_tuples(store.read(OTHER_NOTES))
        == [(1, "a")]
    )
    assert store.snapshot().facts == {"seen": 1}


def test_failed_replace_leaves_table_unchanged(store):
    append(store, NOTES, (1, "a"))
    with pytest.raises(
        Exception, match="out of luck"
    ), store.transaction() as transaction:
        failing_df = store.read(NOTES).withColumn(
            "text", F.raise_error("out of luck").cast(TEXT)
        )
        transaction.replace(NOTES, failing_df)
    assert to_sorted_tuples(store.read(NOTES)) == [(1, "a")]


def test_snapshot_is_isolated_when_table_is_replaced_from_itself(store):
    append(store, NOTES, (1, "a"))
    old_snapshot = store.snapshot()
    with store.transaction() as transaction:
        transaction.replace(
            NOTES, transaction.read(NOTES).withColumn("id", F.col("id") + 1)
        )
    assert to_sorted_tuples(old_snapshot.read(NOTES)) == [(1, "a")]
    assert to_sorted_tuples(store.read(NOTES)) == [(2, "a")]
    assert store.snapshot().unused_folders() == old_snapshot.folders(NOTES)


def test_empty_append_creates_no_commit_or_files(store):
    append(store, NOTES)
    assert store.snapshot().version == 0
    assert [path for path in Path(store.root.path).rglob("*") if path.is_file()] == []


def test_conflicting_commit_is_rejected(store):
    with pytest.raises(ConcurrentWrite), store.transaction() as slow_transaction:
        slow_transaction.facts["writer"] = "slow"
        with store.transaction() as fast_transaction:
            fast_transaction.facts["writer"] = "fast"
    assert store.snapshot().facts == {"writer": "fast"}


def test_snapshot_resolves_latest_commit(store):
    for version in range(1, 20):
        with store.transaction() as transaction:
            transaction.facts["number"] = version
        assert (store.snapshot().version, store.snapshot().facts["number"]) == (
            version,
            version,
        )


def test_append_upserts_by_key_including_nulls(store):
    append(store, KEYED_NOTES, (1, "a"), (2, "b"), (None, "c"))
    append(store, KEYED_NOTES, (2, None), (None, "d"), (3, "e"))
    assert to_sorted_tuples(store.read(KEYED_NOTES)) == [
        (None, "d"),
        (1, "a"),
        (2, None),
        (3, "e"),
    ]


@pytest.mark.parametrize("table", [NOTES, KEYED_NOTES])
def test_small_folders_are_compacted_automatically(store, monkeypatch, table):
    monkeypatch.setattr(store_module, "MAX_SMALL_FOLDERS", 3)
    rows = [(i % 2, f"write {i}") for i in range(7)]
    for row in rows:
        append(store, table, row)
    assert len(store.snapshot().folders(table)) <= 3
    assert to_sorted_tuples(store.read(table)) == sorted(
        rows[-2:] if table.key else rows
    )


def test_compaction_keeps_files_sorted_by_clustering_key(store):
    table = NOTES.clustered_by("text")
    append(store, table, (1, "d"), (2, "b"))
    append(store, table, (3, "c"), (4, "a"))
    with store.transaction() as transaction:
        transaction.compact(table)
    (folder,) = store.snapshot().folders(table)
    values_per_file = [
        pq.read_table(file)["text"].to_pylist()
        for file in Path(folder).glob("*.parquet")
    ]
    assert all(values == sorted(values) for values in values_per_file)
    assert sorted(sum(values_per_file, [])) == ["a", "b", "c", "d"]


def test_external_files_are_read_in_place_and_never_modified(spark, store, tmp_path):
    external_dir = tmp_path / "outside"
    create_literal_df(spark, NOTES.schema, [(1, "a")]).write.parquet(str(external_dir))
    original_files = sorted(external_dir.iterdir())
    with store.transaction() as transaction:
        transaction.adopt(KEYED_NOTES, str(external_dir))
    append(store, KEYED_NOTES, (2, "b"))
    assert to_sorted_tuples(store.read(KEYED_NOTES)) == [(1, "a"), (2, "b")]
    with store.transaction() as transaction:
        transaction.replace(KEYED_NOTES, create_literal_df(spark, KEYED_NOTES.schema))
    assert to_sorted_tuples(store.read(KEYED_NOTES)) == []
    assert sorted(external_dir.iterdir()) == original_files


def test_glob_characters_in_path_are_treated_literally(spark, tmp_path):
    store = Store(spark, str(tmp_path / "shop [1] {a,b}"))
    for i in range(2):
        append(store, NOTES, (i, "a"))
    assert to_sorted_tuples(store.read(NOTES)) == [(0, "a"), (1, "a")]


def test_store_can_be_moved(spark, store, tmp_path):
    append(store, NOTES, (1, "a"))
    store.root.move_to(Location(spark, str(tmp_path / "elsewhere")))
    assert to_sorted_tuples(Store(spark, str(tmp_path / "elsewhere")).read(NOTES)) == [
        (1, "a")
    ]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_scratch_root(session)


def test_intermediate_tables_use_checkpoint_dir_and_are_deleted_only_if_scoped(spark):
    unscoped = materialize(spark.range(3))
    with scratch_scope():
        scoped = materialize(spark.range(3), total=F.sum("id"))
        assert (scoped.count, scoped.measures) == (3, {"total": 3})
    assert unscoped.location.path.startswith(spark.conf.get(CHECKPOINT_DIR))
    assert unscoped.location.exists()
    assert not scoped.location.exists()
