"""Test that bulk loads (large relative to the vault) minimize shuffles and writes per order."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from orderloom.mart.rows import build_from_vault
from orderloom.operators import sizing
from orderloom.operators.picks import first_per_key
from orderloom.schemas import (
    HUB_USERS,
    LINK_ORDERS,
    MART_ORDERS,
    ORDER_KEY,
    SAT_ORDER_DETAILS,
    STAGING_ORDERS,
    USER_KEY,
)
from orderloom.sources import store as store_module
from orderloom.sources.scratch import materialize
from orderloom.sources.store import Transaction
from orderloom.vault import load as load_module
from orderloom.vault import model
from orderloom.vault.load import find_new_orders, load_vault
from tests.support import make_dataframe, md5, settings, to_sorted_tuples, utc

NOON = utc("2024-01-01 12:00")


def order(number: int, **overrides) -> dict:
    ids = dict.fromkeys(("seq", "order_id", "user_id"), number)
    return {
        **ids,
        "product_id": 1,
        "price": Decimal(number),
        "load_date": NOON,
        **overrides,
    }


def staged(spark, rows: list[dict]):
    return materialize(make_dataframe(spark, STAGING_ORDERS, rows).coalesce(1)).rows


def users(spark, user_ids: range):
    return make_dataframe(
        spark, HUB_USERS, [{USER_KEY: md5(n), "user_id": n} for n in user_ids]
    ).coalesce(1)


@pytest.fixture
def plans_written(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of the last DataFrame appended to each table."""
    plans, original_append = {}, Transaction.append

    def append_spy(self, table, df, **metrics):
        plans[table.name] = df._jdf.queryExecution().executedPlan().toString()
        return original_append(self, table, df, **metrics)

    monkeypatch.setattr(Transaction, "append", append_spy)
    return plans


def test_clustering_of_large_loads_is_deferred_until_small_loads_follow(
    spark, store, monkeypatch
):
    def load_and_check_clustered(user_ids: range) -> bool:
        with store.transaction() as transaction:
            transaction.append(HUB_USERS, users(spark, user_ids))
        return bool(store.snapshot().stored(HUB_USERS).clustered_folders)

    monkeypatch.setattr(store_module, "TARGET_FILE_BYTES", 50_000)
    assert [
        load_and_check_clustered(range(n, n + 3_000)) for n in (0, 3_000, 6_000)
    ] == [False, False, False]
    assert [load_and_check_clustered(range(n, n + 1)) for n in (9_000, 9_001)] == [
        False,
        True,
    ]
    assert to_sorted_tuples(store.read(HUB_USERS), "user_id") == [
        (n,) for n in range(9_002)
    ]


def test_links_and_details_share_one_exact_match_lookup_for_new_orders(
    spark, store, as_if_huge, plans_written
):
    # Synthetic near matches for the keys of orders 3, 4 and 27 (the MD5 of 27 has a leading zero).
    similar_keys = [
        md5(3).upper(),
        f"{md5(4)} ",
        f"{md5(4)}\n",
        md5(27).removeprefix("0"),
        None,
    ]
    with store.transaction() as transaction:
        for table, existing_id in ((LINK_ORDERS, 1), (SAT_ORDER_DETAILS, 2)):
            keys = [md5(existing_id), md5(existing_id), md5(5), *similar_keys]
            transaction.append(
                table, make_dataframe(spark, table, [{ORDER_KEY: key} for key in keys])
            )
    rows = [order(n) for n in (1, 2, 3, 3, 4, 5, 27)]
    rows += [order(30, order_id=3), order(31, order_id=None), order(32, order_id=None)]
    with store.transaction() as transaction:
        loaded = load_vault(transaction, staged(spark, rows))
    for table, missing_id in ((LINK_ORDERS, 2), (SAT_ORDER_DETAILS, 1)):
        expected = [(n, md5(n)) for n in (missing_id, 3, 4, 27)] + [(31, md5(None))]
        assert to_sorted_tuples(loaded[table.name].rows, "seq", ORDER_KEY) == expected
        assert "Exchange" not in plans_written[table.name]


def test_mart_joins_do_not_shuffle_full_order_key(spark, odd_data, as_if_huge):
    vault = model.Vault.in_folder(spark, odd_data)
    mart_df = build_from_vault(vault, materialize(vault.orders()).rows)
    plan = mart_df._jdf.queryExecution().optimizedPlan().toString()
    plan_above_joins, _ = plan.split("Join", 1)
    assert "order_ref" in plan_above_joins and ORDER_KEY not in plan_above_joins


@pytest.mark.parametrize(("chosen", "codec"), [(None, "ZSTD"), ("gzip", "GZIP")])
def test_hash_keys_use_zstd_unless_session_sets_codec(spark, store, chosen, codec):
    conf = {"spark.sql.parquet.compression.codec": chosen} if chosen else {}
    with settings(spark, conf), store.transaction() as transaction:
        write_result = transaction.append(HUB_USERS, users(spark, range(5_000)))
    (file,) = Path(write_result.location.path).glob("*.parquet")
    key_metadata = pq.read_metadata(file).row_group(0).column(0)
    assert (
        key_metadata.compression == codec
        and key_metadata.total_compressed_size < 24 * 5_000
    )


def run_bulk_load_with_shuffles(
    spark, monkeypatch, rows: list[dict]
) -> tuple[list[tuple], list]:
    """Return a bulk load's new orders and the shuffles in its plan that include the price column."""
    shuffles = []

    def walk(node) -> None:
        if node.nodeName() == "Exchange" and "price" in node.toString():
            shuffles.append(node)
        for i in range(node.children().size()):
            walk(node.children().apply(i))

    def materialize_spy(flagged_df):
        flagged_df.collect()
        walk(flagged_df._jdf.queryExecution().executedPlan())
        return materialize(flagged_df)

    monkeypatch.setattr(load_module, "materialize", materialize_spy)
    existing_df = materialize(
        make_dataframe(spark, LINK_ORDERS, [{ORDER_KEY: md5(0)}])
    ).rows
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        new_orders_df = find_new_orders(staged(spark, rows), existing_df, existing_df)
    return to_sorted_tuples(new_orders_df, "seq", "order_id"), shuffles


def test_messages_are_shuffled_once_without_sort_or_hash_keys(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(sizing, "SORT_BYTES", 200, raising=False)
    rows = [order(n) for n in range(50)] + [order(50, order_id=7)]
    orders, (shuffle,) = run_bulk_load_with_shuffles(spark, monkeypatch, rows)
    assert orders == [(n, n) for n in range(1, 50)]
    assert "Sort" not in shuffle.toString()
    assert not {"key", ORDER_KEY} & set(shuffle.schema().fieldNames())
    assert shuffle.numPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("hot", [7, None])
def test_hot_order_key_is_deduplicated_before_shuffle(
    spark, as_if_huge, monkeypatch, hot
):
    rows = [order(n, order_id=hot) for n in range(300, 99, -1)] + [order(1), order(2)]
    orders, shuffles = run_bulk_load_with_shuffles(spark, monkeypatch, rows)
    assert orders == [(1, 1), (2, 2), (100, hot)]
    assert (
        max(s.metrics().apply("shuffleRecordsWritten").value() for s in shuffles) == 3
    )


def test_first_per_key_selects_whole_fixed_width_rows_without_sort(spark):
    rows = [
        order(2, user_id=1),
        order(1, price=None),
        order(3, product_id=8, price=None),
    ]
    rows += [order(3, product_id=None), order(4, user_id=None)]
    fixed_width_df = staged(spark, rows).select(
        "user_id", "seq", "product_id", "price", "load_date"
    )
    first_df = first_per_key(fixed_width_df, ["user_id"], ["seq"])
    null_key_row, earliest_row, tied_row = to_sorted_tuples(
        first_df, "user_id", "seq", "product_id", "price"
    )
    assert (null_key_row, earliest_row) == ((None, 4, 1, 4), (1, 1, 1, None))
    assert tied_row in ((3, 3, 8, None), (3, 3, None, 3))
    assert "Sort" not in first_df._jdf.queryExecution().executedPlan().toString()
