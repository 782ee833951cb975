"""Entry points for running mart jobs on a data directory. Each write job uses an isolated store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.mart import revenue, rows, upkeep
from orderloom.schemas import (
    MART_ORDERS,
    SAT_ORDER_DETAILS,
    SAT_USERS,
    STAGING_ORDERS,
    VAULT_TABLES,
)
from orderloom.sources.database import Database
from orderloom.sources.files import unique_name
from orderloom.sources.literals import create_literal_df
from orderloom.sources.scratch import materialize
from orderloom.sources.store import publish, create_working_store
from orderloom.sources.tables import read_table
from orderloom.vault.model import Vault


def mart_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and publish the mart from the staged backlog, as if synced every two minutes."""
    mart_df = rows.build_as_of_sync_ticks(read_table(spark, data_dir, STAGING_ORDERS))
    return publish(create_working_store(spark), "backfilled_mart", mart_df)


def mart_vault_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of the orders that syncs missed or duplicated."""
    mart_df = read_table(spark, data_dir, MART_ORDERS)
    return upkeep.reconcile(mart_df, Vault.in_folder(spark, data_dir))


def mart_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the mart, insert missing late-arriving orders, and return the changes."""
    with create_working_store(
        spark, data_dir, *VAULT_TABLES, MART_ORDERS
    ).transaction() as transaction:
        return upkeep.repair(transaction)


def mart_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the mart's stale user names and cities, and return the rows that changed."""
    with create_working_store(
        spark, data_dir, SAT_USERS, MART_ORDERS
    ).transaction() as transaction:
        return upkeep.restate(transaction)


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart's all-time revenue."""
    return revenue.all_time(read_table(spark, data_dir, MART_ORDERS))


def revenue_by_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current revenue by layer, including orders not yet synced to the mart."""
    layers = (MART_ORDERS, SAT_ORDER_DETAILS, STAGING_ORDERS)
    return revenue.aggregate_by_layer(
        *[read_table(spark, data_dir, table) for table in layers]
    )


def running_revenue_by_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running revenue totals after each sync."""
    return revenue.aggregate_by_tick(read_table(spark, data_dir, MART_ORDERS))


def daily_revenue_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue by order status: completed, pending, cancelled or refunded."""
    return revenue.aggregate_by_day_and_status(
        read_table(spark, data_dir, SAT_ORDER_DETAILS)
    )
