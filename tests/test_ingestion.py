"""Tests for the ingestion cycle, using six orders with hand-computed expected results.

The orders cover a duplicate order ID, a city change that is later reverted, an unchanged
user version and a midnight boundary.
"""

from __future__ import annotations

import json
import shutil
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderloom import schemas
from orderloom.functions.clock import EPOCH
from orderloom.mart import upkeep
from orderloom.schemas import MART_ORDERS, STAGING_ORDERS, VAULT_TABLES
from orderloom.sources.store import create_working_store
from orderloom.sources.tables import read_table
from orderloom.vault import current, load
from orderloom.vault.model import Vault
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_dataframe,
    md5,
    records,
    to_sorted_tuples,
    utc,
)

FIELDS = "seq batch_id order_id user_id user_name user_city product_id price load_date".split()
ORDERS = [
    dict(zip(FIELDS, (*values, Decimal(price), utc(load_date))))
    for *values, price, load_date in [
        (1, 1, 1001, 1, "Ann", "Austin", 1, "100.00", "2024-01-01 23:57:01"),
        (2, 1, 1002, 2, "Bo", "Zurich", 2, "20.50", "2024-01-01 23:57:02"),
        (3, 1, 1003, 1, "Ann", "Boston", 2, "300.00", "2024-01-01 23:57:03"),
        (4, 2, 1001, 3, "Cy", "Köln", 3, "999.99", "2024-01-01 23:59:01"),
        (5, 2, 1004, 2, "Bo", "Zurich", 1, "9.50", "2024-01-01 23:59:02"),
        (6, 3, 1005, 1, "Ann", "Austin", 1, "70.00", "2024-01-02 00:01:01"),
    ]
]


def stage(landing_dir: Path, name: str, rows: list[dict]) -> str:
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(STAGING_ORDERS, rows), landing_dir / f"{name}.parquet"
    )
    return str(landing_dir)


def list_files(path: str) -> list[Path]:
    return sorted(file for file in Path(path).rglob("*") if file.is_file())


def test_failure_in_one_table_rolls_back_all_tables(spark, store, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("disk full")

    monkeypatch.setattr(load, "new_products", raise_disk_full)
    with pytest.raises(OSError, match="disk full"), store.transaction() as transaction:
        load.consume_staging(transaction, make_dataframe(spark, STAGING_ORDERS, ORDERS))
    assert [store.read(table).count() for table in (*VAULT_TABLES, load.CONSUMED)] == [
        0
    ] * 6


@pytest.mark.parametrize("versioning", list(load.Versioning))
def test_vault_load_is_idempotent_and_independent_of_batching(spark, versioning):
    full_store = create_working_store(spark)
    incremental_store = create_working_store(spark)
    for store, batches in (
        (full_store, [ORDERS]),
        (incremental_store, [ORDERS[:2], ORDERS[1:5], ORDERS]),
    ):
        for batch in batches:
            with store.transaction() as transaction:
                load.load_vault(
                    transaction,
                    make_dataframe(spark, STAGING_ORDERS, batch),
                    versioning,
                )
    for table in VAULT_TABLES:
        assert_same_rows(incremental_store.read(table), full_store.read(table))
    assert (
        full_store.read(schemas.SAT_USERS).count()
        == {"all": 6, "changes": 5, "first": 3}[versioning]
    )


def test_mart_maintenance_rewrites_only_changed_partitions(spark, store, as_if_huge):
    def make_mart_row(day: int, user_id: int, city: str) -> dict:
        ts = utc(f"2024-01-0{day} 12:00")
        return {
            "order_ref": f"{day}",
            "user_id": user_id,
            "user_city": city,
            "created_at": ts,
        }

    def make_user_version(seq: int, user_id: int, city: str) -> dict:
        return {
            "seq": seq,
            "user_hash_key": md5(user_id),
            "city": city,
            "load_date": EPOCH,
        }

    def run_maintenance(job, table, rows) -> set[str]:
        with store.transaction() as transaction:
            transaction.append(table, make_dataframe(spark, table, rows))
        files_before = set(store.read(MART_ORDERS).inputFiles())
        with store.transaction() as transaction:
            job(transaction)
        new_files = set(store.read(MART_ORDERS).inputFiles()) - files_before
        return {
            Path(file).parent.name.removeprefix("order_date=2024-01-0")
            for file in new_files
        }

    with store.transaction() as transaction:
        rows = [
            make_mart_row(1, 1, "Old"),
            make_mart_row(2, 2, "Old"),
            *[make_mart_row(3, 3, "Old")] * 40,
        ]
        transaction.append(MART_ORDERS, make_dataframe(spark, MART_ORDERS, rows))
    assert run_maintenance(
        upkeep.restate, schemas.SAT_USERS, [make_user_version(1, 1, "New")]
    ) == {"1", "2", "3"}
    assert run_maintenance(
        upkeep.restate, schemas.SAT_USERS, [make_user_version(2, 3, "New")]
    ) == {"3"}
    assert store.read(upkeep.RESTATEMENTS).count() == 41
    # The 40 duplicate rows were written by multiple tasks.
    assert len(store.read(upkeep.RESTATEMENTS).inputFiles()) > 3
    assert run_maintenance(upkeep.repair, schemas.SAT_USERS, []) == {"3"}
    cities = to_sorted_tuples(store.read(MART_ORDERS), "user_id", "user_city")
    assert cities == [(1, "New"), (2, "Old"), (3, "New")]


@pytest.mark.parametrize(
    "merge", [current.merge_user_profiles, current.merge_order_states]
)
def test_merge_is_idempotent(spark, store, merge):
    for _ in range(2):
        with store.transaction() as transaction:
            merge(transaction, make_dataframe(spark, STAGING_ORDERS, ORDERS))
    assert store.snapshot().version == 1
