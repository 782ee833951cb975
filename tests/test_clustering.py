"""Tests for the clustered store: data skipping, read correctness and file layout."""

from __future__ import annotations

import re
from datetime import timedelta
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from orderloom.operators import keysets
from orderloom.operators.keysets import anti_join_stored, lookup_by_keys
from orderloom.plans import store_compaction
from orderloom.plans.store_compaction import compact_store
from orderloom.schemas import (
    LINK_ORDERS,
    MART_ORDERS,
    ORDER_KEY,
    SAT_ORDER_DETAILS,
    SAT_USERS,
    STAGING_ORDERS,
    USER_KEY,
    Table,
)
from orderloom.sources.clustering import Layout
from orderloom.sources.scratch import materialize
from orderloom.sources.store import Store
from orderloom.sources.tables import read_table
from orderloom.vault.load import load_vault
from orderloom.vault.model import Vault
from tests.support import (
    make_dataframe,
    get_input_data_dir,
    md5,
    get_table_scans,
    read_table_rows,
    to_sorted_tuples,
    utc,
)

BUCKETS = 4
LAST_WEEK = utc("2025-04-22 12:00")


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory) -> Store:
    """Build a clustered store of the sf0.1 link and satellites at a path that needs quoting."""
    store = Store(spark, str(tmp_path_factory.mktemp("large") / "Ann's ${shop} [1]"))
    with store.transaction() as transaction:
        for table in (LINK_ORDERS, SAT_ORDER_DETAILS, SAT_USERS):
            df = read_table(spark, get_input_data_dir("sf0.1"), table)
            transaction.append_clustered(
                table, df, Layout(BUCKETS, weekly=True), tasks=4
            )
    return store


def keys(spark, key_col: str, values) -> DataFrame:
    table = Table.of("keys", **{key_col: LINK_ORDERS.schema[key_col].dataType})
    return materialize(
        make_dataframe(spark, table, [{key_col: value} for value in values]).coalesce(1)
    ).rows


@pytest.fixture(scope="module")
def order_keys() -> tuple[list[str], list[str]]:
    stored_keys = [
        row[ORDER_KEY]
        for row in read_table_rows(get_input_data_dir("sf0.1"), LINK_ORDERS.name)
    ]
    return stored_keys, [md5(f"new {i}") for i in range(2_000)]


@pytest.fixture
def always_looking_up(monkeypatch) -> None:
    monkeypatch.setattr(keysets, "_LOOKUP_SHARE", 1)
    monkeypatch.setattr(keysets, "_BYTES_PER_KEY", 1)


def test_large_batch_uses_bucketed_join_without_shuffling_stored_keys(
    spark, large, order_keys, as_if_huge
):
    (stored_keys, new_keys), links = order_keys, large.snapshot().stored(LINK_ORDERS)
    unmatched_df = anti_join_stored(
        keys(spark, ORDER_KEY, new_keys + stored_keys[::5]), links, ORDER_KEY
    )
    assert sorted(key for (key,) in unmatched_df.collect()) == sorted(new_keys)
    (scan,) = get_table_scans(unmatched_df, LINK_ORDERS)
    assert "Bucketed: true" in scan.text and not scan.is_exchanged_before_a_join


def test_bloom_filters_skip_most_rows_for_small_batch(
    spark, large, order_keys, always_looking_up
):
    (stored_keys, new_keys), links = order_keys, large.snapshot().stored(LINK_ORDERS)
    unmatched_df = anti_join_stored(
        keys(spark, ORDER_KEY, new_keys + stored_keys[:3]), links, ORDER_KEY
    )
    assert sorted(key for (key,) in unmatched_df.collect()) == sorted(new_keys)
    matched_df = lookup_by_keys(links, new_keys + stored_keys[:3])
    assert len(matched_df.collect()) == 3
    scans = get_table_scans(matched_df, LINK_ORDERS)
    assert not any(scan.is_exchanged_before_a_join for scan in scans)
    assert 3 <= sum(scan.rows for scan in scans) < len(stored_keys) / 10


def test_user_lookup_scans_few_pages_of_one_bucket(large):
    versions = read_table_rows(get_input_data_dir("sf0.1"), SAT_USERS.name)
    user_key = next(row[USER_KEY] for row in versions if row[USER_KEY] != md5(42))
    matched_df = lookup_by_keys(large.snapshot().stored(SAT_USERS), [user_key])
    expected_seqs = {row["seq"] for row in versions if row[USER_KEY] == user_key}
    assert {row.seq for row in matched_df.collect()} == expected_seqs
    (scan,) = get_table_scans(matched_df, SAT_USERS)
    (bucket,) = matched_df.select(Layout(BUCKETS).bucket_of(USER_KEY)).first()
    files = large.read(SAT_USERS).inputFiles()
    assert (
        scan.files == sum(f"_{bucket:05d}." in file for file in files) < len(files) / 2
    )
    assert scan.rows < len(expected_seqs) + 500


def test_files_are_sorted_by_key_and_have_key_bloom_filter(large, tmp_path):
    for i, directory in enumerate(large.snapshot().folders(LINK_ORDERS)[:3]):
        copy_path = tmp_path / f"{i}.parquet"
        copy_path.write_bytes(next(Path(directory).glob("*.parquet")).read_bytes())
        stored_keys = duckdb.sql(f"SELECT {ORDER_KEY} FROM '{copy_path}'").fetchall()
        assert stored_keys == sorted(stored_keys)
        bloom_sql = f"SELECT path_in_schema FROM parquet_metadata('{copy_path}') WHERE bloom_filter_length"
        assert duckdb.sql(f"{bloom_sql} > 0").fetchall() == [(ORDER_KEY,)]


def test_period_read_prunes_partitions_as_history_grows(spark, store):
    def append_days(start_offset: int, end_offset: int) -> None:
        timestamps = [
            LAST_WEEK - timedelta(days=age) for age in range(start_offset, end_offset)
        ]
        df = make_dataframe(
            spark,
            MART_ORDERS,
            [{"order_ref": "a", "created_at": ts} for ts in timestamps],
        )
        with store.transaction() as transaction:
            transaction.append_clustered(MART_ORDERS, df)

    for start_offset, end_offset in ((0, 4), (4, 40)):
        append_days(start_offset, end_offset)
        start = LAST_WEEK - timedelta(days=2)
        end = LAST_WEEK - timedelta(days=1)
        period_df = store.snapshot().stored(MART_ORDERS).period(start, end)
        assert len(period_df.collect()) == 1
        (scan,) = get_table_scans(period_df, MART_ORDERS)
        assert re.search(
            r"PartitionFilters: \[.*order_date#\d+ >= 2025-04-20", scan.text
        )
        assert scan.files == 2


def test_compaction_splits_skewed_key_into_balanced_files(spark, store):
    with store.transaction() as transaction:
        versions_df = read_table(spark, get_input_data_dir("sf0.1"), SAT_USERS)
        skewed_key = F.when(F.col("seq") % 3 == 0, md5(42)).otherwise(F.col(USER_KEY))
        table_bytes = transaction.append(
            SAT_USERS, versions_df.withColumn(USER_KEY, skewed_key)
        ).location.size()
    file_counts = compact_store(
        spark, store.root.path, store.root.path, file_bytes=table_bytes // 12
    )
    assert 12 <= file_counts[SAT_USERS.name].after <= 30
    rows_per_file_df = (
        store.snapshot().read_with_files(SAT_USERS).groupBy("file").count()
    )
    assert (
        max(row["count"] for row in rows_per_file_df.collect())
        < versions_df.count() / 8
    )


@pytest.mark.parametrize(
    ("size", "days", "layout"),
    [
        (10**6, 100, Layout(2, True)),
        (10**14, 1_000, Layout(512)),
        (10**14, 1, Layout(2**16)),
    ],
)
def test_layout_scales_with_table_size(spark, size, days, layout):
    assert Layout.fitting(spark, size, days) == layout
