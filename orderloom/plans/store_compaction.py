"""Compact the small files that frequent runs leave in the vault and the mart.

The new tables are clustered according to their size; see ``sources.clustering``. Each is read back
and validated against its source, and all of them are published in one commit.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.concurrency import run_concurrently
from orderloom.functions.clock import utc_date
from orderloom.functions.money import revenue
from orderloom.mart.sync import set_counter
from orderloom.operators.sizing import (
    TARGET_FILE_BYTES,
    file_count,
    estimate_input_bytes,
)
from orderloom.schemas import (
    AMOUNT,
    MART_ORDERS,
    SAT_ORDER_DETAILS,
    SAT_USERS,
    VAULT_TABLES,
    Table,
)
from orderloom.sources.clustering import Layout
from orderloom.sources.files import read_with_merged_schema
from orderloom.sources.store import Snapshot, Store, Transaction
from orderloom.sources.tables import table_path
from orderloom.vault.load import ORDERS_UP_TO
from orderloom.vault.model import get_latest_versions
from orderloom.vault.stored import CURRENT_PROFILES, declare_profiles_current

TABLES = (*VAULT_TABLES, MART_ORDERS)

_PRICE_COLUMNS = {SAT_ORDER_DETAILS.name: "final_price", MART_ORDERS.name: "price"}

log = logging.getLogger(__name__)


class RowMismatch(RuntimeError):
    """Raised when a rewritten table's rows don't match the source."""


@dataclass(frozen=True)
class FileCounts:
    before: int
    after: int


@dataclass(frozen=True)
class _TableFingerprint:
    """A summary of a table's contents. Equality ignores row order and file layout."""

    rows: int = 0
    checksum: Decimal | None = None
    newest: int | None = None
    amount: Decimal | None = None
    days: int = field(default=0, compare=False)
    files: int = field(default=0, compare=False)


def compact_store(
    spark: SparkSession, source: str, target: str, file_bytes: int = TARGET_FILE_BYTES
) -> dict[str, FileCounts]:
    """Compact the six source tables into the ``target`` store and return file counts per table.

    The source is either a store, possibly the target itself, or a data folder with one
    ``<table>.parquet`` per table. Source files are retained. The target's current profiles and
    revenue counter are rebuilt, and its other tables are untouched. A failure leaves the target
    unchanged, and a rerun overwrites the tables again.
    """
    if file_bytes < 1:
        raise ValueError("file_bytes must be positive")
    with Store(spark, target).transaction() as transaction:
        snapshot = _load_snapshot(spark, source)
        jobs = [
            partial(_rewrite_table, snapshot, transaction, t, file_bytes)
            for t in TABLES
        ]
        results = dict(zip(TABLES, run_concurrently(spark, *jobs)))
        details_stats = results[SAT_ORDER_DETAILS][1]
        mart_stats = results[MART_ORDERS][1]
        transaction.facts[ORDERS_UP_TO] = details_stats.newest
        set_counter(
            transaction, mart_stats.newest, mart_stats.amount or Decimal("0.00")
        )
        declare_profiles_current(transaction)
    return {
        table.name: FileCounts(old.files, new.files)
        for table, (old, new) in results.items()
    }


def build_inventory(snapshot: Snapshot) -> DataFrame:
    """Return the row count, timestamp range and total amount per day for each of the six tables."""

    def compute_daily_stats(table: Table) -> DataFrame:
        time_col = _time_column(table)
        price_col = _PRICE_COLUMNS.get(table.name)
        by_day = snapshot.read(table).groupBy(
            F.lit(table.name).alias("target"), utc_date(time_col).alias("day")
        )
        return by_day.agg(
            F.count("*").alias("row_count"),
            F.min(time_col).alias("first_at"),
            F.max(time_col).alias("last_at"),
            (
                revenue(price_col, AMOUNT) if price_col else F.lit(None).cast(AMOUNT)
            ).alias("amount"),
        )

    return reduce(DataFrame.union, map(compute_daily_stats, TABLES))


def _load_snapshot(spark: SparkSession, location: str) -> Snapshot:
    snapshot = Store(spark, location).snapshot()
    if snapshot.version:
        return snapshot
    uncommitted = Transaction(snapshot)
    for table in TABLES:
        uncommitted.adopt(table, table_path(location, table))
    return uncommitted


def _rewrite_table(
    source: Snapshot, transaction: Transaction, table: Table, file_bytes: int
) -> tuple[_TableFingerprint, _TableFingerprint]:
    spark = source.root.spark
    before = _compute_fingerprint(source, table)
    output_tables = [table, CURRENT_PROFILES] if table == SAT_USERS else [table]
    for output_table in output_tables:
        transaction.clear(output_table)
    if before.rows:
        df = read_with_merged_schema(spark, source.folders(table), table.schema)
        size_bytes = estimate_input_bytes(df)
        layout = Layout.fitting(
            spark, size_bytes, before.days if table.dated_by else 1, file_bytes
        )
        transaction.append_clustered(
            table, df, layout, file_count(spark, size_bytes, file_bytes)
        )
        if table == SAT_USERS:
            transaction.append_clustered(
                CURRENT_PROFILES, get_latest_versions(df), layout
            )
    if (after := _compute_fingerprint(transaction, table)) != before:
        raise RowMismatch(f"{table.name} held {before}, but was rewritten as {after}")
    log.info("rewrote %s from %d files into %d", table.name, before.files, after.files)
    return before, after


def _compute_fingerprint(snapshot: Snapshot, table: Table) -> _TableFingerprint:
    time_col = _time_column(table)
    price_col = _PRICE_COLUMNS.get(table.name)
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*table.columns, *map(F.isnull, table.columns)).cast(
        "decimal(28,0)"
    )
    grouped = snapshot.read_with_files(table).groupBy(
        "file", utc_date(time_col).alias("day")
    )
    subtotals = grouped.agg(
        F.count("*").alias("rows"),
        F.sum(row_hash).alias("checksum"),
        F.max(time_col).alias("newest"),
        F.sum(price_col or F.lit(None).cast(AMOUNT)).alias("amount"),
    )
    totals = subtotals.agg(
        F.coalesce(F.sum("rows"), F.lit(0)),
        F.sum("checksum"),
        F.unix_micros(F.max("newest")),
        F.sum("amount"),
        F.count_distinct("day"),
        F.count_distinct("file"),
    )
    return _TableFingerprint(*totals.first())


def _time_column(table: Table) -> Column:
    return F.col(table.dated_by or "load_date")
