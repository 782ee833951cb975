"""Entry points that run the end-to-end jobs on a data folder. Each job uses its own stores."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.concurrency import run_concurrently
from orderloom.lake.lines import restore_files
from orderloom.operators.sizing import MIN_FILE_BYTES, file_count, estimate_input_bytes
from orderloom.plans.erasure import erase_users
from orderloom.plans.store_compaction import TABLES, compact_store, build_inventory
from orderloom.schemas import (
    ARCHIVE_LINES,
    CITY_STATS,
    COUNTED_CITY_STATS,
    HISTORY_REQUESTS,
    HUB_USERS,
    MART_ORDERS,
    SAT_USERS,
    STAGING_ORDERS,
    VAULT_TABLES,
    Table,
)
from orderloom.sources.scratch import new_scratch_path, scratch_scope
from orderloom.sources.store import Store, create_working_store
from orderloom.sources.tables import read_table, table_path
from orderloom.vault.load import load_vault

SMALL_FILES = 64


def store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a small-file copy of the vault and mart, and return daily statistics per table."""
    source = new_scratch_path(spark, "small-files")
    target = new_scratch_path(spark, "store")

    def write_small_files(table: Table) -> None:
        df = read_table(spark, data_dir, table)
        num_files = max(
            file_count(spark, estimate_input_bytes(df), MIN_FILE_BYTES), SMALL_FILES
        )
        df.repartition(num_files).write.parquet(table_path(source, table))

    run_concurrently(spark, *[partial(write_small_files, table) for table in TABLES])
    compact_store(spark, source, target)
    return build_inventory(Store(spark, target).snapshot())


def user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the name and city of every user with a history request; return a receipt per user."""
    store = create_working_store(
        spark, data_dir, STAGING_ORDERS, HUB_USERS, SAT_USERS, MART_ORDERS
    )
    users, lines = (
        read_table(spark, data_dir, t) for t in (HISTORY_REQUESTS, ARCHIVE_LINES)
    )
    result = erase_users(users, store, lines)
    result.write_archive(new_scratch_path(spark, "archive"))
    return result.receipts
