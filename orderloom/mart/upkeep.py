"""Detect and repair drift between the append-only mart and the vault.

The watermark skips late-arriving orders, retried syncs append duplicates, and names and cities go
stale. The mart has no primary key, so orders are identified by ``(order_ref, created_at)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.clock import newest, utc_date
from orderloom.functions.keys import hash_key, order_ref
from orderloom.functions.money import revenue
from orderloom.mart.rows import build_from_vault
from orderloom.mart.sync import adjust_revenue, mart_state
from orderloom.operators.skew import join_dimension, repeat_rows
from orderloom.schemas import (
    INSTANT,
    LONG,
    MART_ORDERS,
    ORDER_KEY,
    TEXT,
    USER_KEY,
    Table,
)
from orderloom.sources.scratch import reusable, scratch_scope
from orderloom.sources.store import Transaction
from orderloom.vault.model import Vault, get_latest_versions

REPAIRS = MART_ORDERS.named("mart_repairs").with_columns(action=TEXT)
RESTATEMENTS = Table.of(
    "mart_restatements",
    order_ref=TEXT,
    user_id=LONG,
    created_at=INSTANT,
    old_name=TEXT,
    old_city=TEXT,
    new_name=TEXT,
    new_city=TEXT,
)

_ORDER_IDENTITY_COLUMNS = ["order_ref", "created_at"]


def reconcile(mart_df: DataFrame, vault: Vault) -> DataFrame:
    """Compare daily orders and revenue up to the watermark, counting missing and surplus rows."""
    actual_df = mart_df.select(
        *_ORDER_IDENTITY_COLUMNS, F.lit(True).alias("in_mart"), "price"
    )
    expected_df = _get_orders_up_to_watermark(mart_df, vault).select(
        *_ORDER_IDENTITY_COLUMNS, F.lit(False), "final_price"
    )
    in_mart = F.col("in_mart")
    in_vault = ~F.col("in_mart")
    per_order_df = (
        actual_df.union(expected_df)
        .groupBy(*_ORDER_IDENTITY_COLUMNS)
        .agg(
            F.count_if(in_vault).alias("due"),
            F.count_if(in_mart).alias("held"),
            F.sum(F.when(in_vault, F.col("price"))).alias("due_revenue"),
            F.sum(F.when(in_mart, F.col("price"))).alias("held_revenue"),
        )
    )
    count_diff = F.col("due") - F.col("held")
    return per_order_df.groupBy(utc_date("created_at").alias("order_date")).agg(
        F.sum("due").alias("vault_orders"),
        F.sum("held").alias("mart_rows"),
        F.sum(F.greatest(count_diff, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(-count_diff, F.lit(0))).alias("surplus_rows"),
        revenue("due_revenue").alias("vault_revenue"),
        revenue("held_revenue").alias("mart_revenue"),
    )


def repair(transaction: Transaction) -> DataFrame:
    """Delete exact duplicates and insert missing orders. Log and return each change's ``action``.

    Only directories containing a date with duplicates are rewritten, as one directory per date.
    """
    mart_df = transaction.read(MART_ORDERS)
    vault = Vault(transaction.read)
    is_insert = F.col("action") == "insert"
    with scratch_scope():
        distinct_df = reusable(
            _count_row_copies(mart_df).withColumn("copies", F.col("copies") - 1)
        )
        missing_df = (
            _get_orders_up_to_watermark(mart_df, vault)
            .join(distinct_df, _ORDER_IDENTITY_COLUMNS, "left_anti")
            .drop(*_ORDER_IDENTITY_COLUMNS)
        )
        deletes_df = repeat_rows(distinct_df, "copies").withColumn(
            "action", F.lit("delete")
        )
        inserts_df = build_from_vault(vault, reusable(missing_df)).withColumn(
            "action", F.lit("insert")
        )
        revenue_delta = revenue(
            F.when(is_insert, F.col("price")).otherwise(-F.col("price"))
        )
        changes = transaction.append(
            REPAIRS, deletes_df.union(inserts_df), gain=revenue_delta
        )
        if changes.count:
            adjust_revenue(
                transaction, mart_state(transaction), changes.measures["gain"]
            )
            affected_df = _pop_date_partitions(
                transaction, changes.rows.filter(~is_insert)
            )
            new_rows_df = changes.rows.filter(is_insert).drop("action")
            transaction.append_clustered(
                MART_ORDERS, affected_df.distinct().union(new_rows_df)
            )
    return changes.rows.select("action", *MART_ORDERS.columns)


def restate(transaction: Transaction) -> DataFrame:
    """Update names and cities to each user's latest version. Log and return the changed rows.

    Only directories containing a date with changes are rewritten, as one directory per date.
    """
    with scratch_scope():
        latest_users_df = get_latest_versions(Vault(transaction.read).sat_users)
        profiles_df = reusable(
            latest_users_df.select(USER_KEY, F.struct("name", "city").alias("latest"))
        )
        comparison_df = _join_old_and_new_profiles(
            transaction.read(MART_ORDERS), profiles_df
        )
        changed_df = comparison_df.filter("is_changed").select(
            *RESTATEMENTS.columns, "copies"
        )
        changes = transaction.append(RESTATEMENTS, repeat_rows(changed_df, "copies"))
        if changes.count:
            comparison_df = _join_old_and_new_profiles(
                _pop_date_partitions(transaction, changes.rows), profiles_df
            )
            restated_df = comparison_df.withColumnsRenamed(
                {"new_name": "user_name", "new_city": "user_city"}
            )
            row_counts_df = restated_df.select(*MART_ORDERS.columns, "copies")
            transaction.append_clustered(
                MART_ORDERS, repeat_rows(row_counts_df, "copies")
            )
    return changes.rows


def _count_row_copies(mart_df: DataFrame) -> DataFrame:
    return mart_df.groupBy(mart_df.columns).agg(F.count("*").alias("copies"))


def _join_old_and_new_profiles(mart_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Return each distinct row with its old and new name and city.

    Salting cannot separate exact duplicates, so they are collapsed into a ``copies`` count.
    """
    distinct_df = _count_row_copies(mart_df).withColumn(USER_KEY, hash_key("user_id"))
    old_profile = F.struct(
        F.col("user_name").alias("name"), F.col("user_city").alias("city")
    )
    new_profile = F.coalesce("latest", old_profile)
    comparison_columns = {
        "old_name": F.col("user_name"),
        "old_city": F.col("user_city"),
        "new_name": new_profile["name"],
        "new_city": new_profile["city"],
        "is_changed": old_profile != new_profile,
    }
    keys_df = mart_df.select(hash_key("user_id").alias(USER_KEY))
    joined_df = join_dimension(
        distinct_df, profiles_df, [USER_KEY], "left", skew_of=keys_df
    ).withColumns(comparison_columns)
    return joined_df.drop(USER_KEY, "latest", "user_name", "user_city")


def _pop_date_partitions(transaction: Transaction, changes_df: DataFrame) -> DataFrame:
    """Remove the mart directories containing any date in ``changes_df`` and return their rows."""
    day = utc_date("created_at").alias("day")
    file_dates_df = (
        transaction.read_with_files(MART_ORDERS).select(day, "file").distinct()
    )
    return transaction.take_out(
        MART_ORDERS, file_dates_df.join(changes_df.select(day).distinct(), "day")
    )


def _get_orders_up_to_watermark(mart_df: DataFrame, vault: Vault) -> DataFrame:
    """Return vault orders at or before the mart's watermark, or no rows if the mart is empty."""
    orders_df = vault.orders().filter(
        F.col("load_date") <= F.lit(newest(mart_df, "created_at"))
    )
    return orders_df.withColumns(
        {"order_ref": order_ref(ORDER_KEY), "created_at": F.col("load_date")}
    )
