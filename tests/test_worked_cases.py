"""Test upserts, snapshots, the backfill and revenue by layer against hand-computed results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from orderloom.mart.queries import mart_backfill, revenue_by_layer
from orderloom.vault.queries import (
    order_status_upsert,
    user_point_in_time,
    user_profile_upsert,
)
from tests.support import md5, to_sorted_tuples, utc, write_data_folder


def make_message(seq, order_id, user_id, city, price, load_time) -> dict:
    return {
        "seq": seq,
        "batch_id": 1,
        "order_id": order_id,
        "user_id": user_id,
        "user_city": city,
        "price": price and Decimal(price),
        "load_date": utc(load_time),
    }


def version(seq, user_id, city, load_time) -> dict:
    return {
        "seq": seq,
        "user_hash_key": md5(user_id),
        "city": city,
        "load_date": utc(load_time),
    }


def make_order_details(seq, order_id, price, load_time) -> dict:
    hash_key = md5(order_id)
    load_date = utc(load_time)
    return {
        "seq": seq,
        "order_hash_key": hash_key,
        "final_price": Decimal(price),
        "load_date": load_date,
    }


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write the sample dataset and return its path. 6 and 13 January 2025 are Mondays."""
    return write_data_folder(
        tmp_path_factory.mktemp("worked"),
        hub_users=[
            {"user_hash_key": md5(user_id), "user_id": user_id} for user_id in (1, 2)
        ],
        sat_users=[
            version(1, 1, "Bern", "2025-01-06"),
            version(2, 1, "Chur", "2025-01-13"),
            version(3, 2, "Zug", "2025-01-12 23:59:59"),
            version(4, 9, "No hub", "2025-01-07"),
        ],
        sat_order_details=[
            make_order_details(1, 100, "1", "2025-01-06"),
            make_order_details(2, 101, "20", "2025-01-13"),
        ],
        mart_orders=[{"price": Decimal(1), "created_at": utc("2025-01-06")}] * 2,
        staging_orders=[
            make_message(10, 100, 1, "Late", None, "2025-01-10"),
            make_message(11, 102, 2, "Aarau", "300", "2025-01-20 00:00:01"),
            make_message(12, 102, 2, None, "999", "2025-01-20 00:02:00"),
            make_message(13, 103, 3, "Sion", "4000", "2025-01-20 00:02:00"),
            make_message(14, 104, 3, "Thun", None, "2025-01-20 00:02:01"),
        ],
    )


def test_profile_upsert_ignores_late_rows_and_applies_newer_nulls(spark, shop):
    assert to_sorted_tuples(
        user_profile_upsert(spark, shop), "seq", "city", "action"
    ) == [
        (2, "Chur", "kept"),
        (4, "No hub", "kept"),
        (12, None, "updated"),
        (14, "Thun", "inserted"),
    ]


def test_order_upsert_applies_last_message_regardless_of_timestamp(spark, shop):
    assert to_sorted_tuples(
        order_status_upsert(spark, shop), "seq", "final_price", "action"
    ) == [
        (2, 20, "kept"),
        (10, None, "updated"),
        (12, 999, "inserted"),
        (13, 4000, "inserted"),
        (14, None, "inserted"),
    ]


def test_version_on_week_boundary_belongs_to_new_week(spark, shop):
    assert to_sorted_tuples(user_point_in_time(spark, shop), "snapshot_at", "city") == [
        (utc("2025-01-13"), "Bern"),
        (utc("2025-01-13"), "Zug"),
        (utc("2025-01-20"), "Chur"),
        (utc("2025-01-20"), "Zug"),
    ]


def test_backfill_uses_values_as_of_order_sync_time(spark, shop):
    assert to_sorted_tuples(
        mart_backfill(spark, shop), "order_id", "user_city", "price", "synced_at"
    ) == [
        (100, "Late", None, utc("2025-01-10")),
        (102, None, 300, utc("2025-01-20 00:02")),
        (103, "Sion", 4000, utc("2025-01-20 00:02")),
        (104, "Thun", None, utc("2025-01-20 00:04")),
    ]


def test_each_layer_counts_only_orders_not_yet_loaded_downstream(spark, shop):
    assert to_sorted_tuples(
        revenue_by_layer(spark, shop), "layer", "order_count", "revenue"
    ) == [
        ("mart", 2, 2),
        ("staging", 3, 4300),
        ("total", 6, 4322),
        ("vault", 1, 20),
    ]
