"""Streaming aggregations that maintain live metrics. Each batch writes only the changed rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.clock import run_label, runs_looking_back_at, utc_date
from orderloom.functions.money import coalesce_zero, price_totals, ratio, revenue
from orderloom.lake.compaction import ParsedArchive
from orderloom.operators.picks import last_per_key
from orderloom.operators.skew import equi_join
from orderloom.schemas import (
    AMOUNT,
    DATE,
    DOUBLE,
    INSTANT,
    LAKE_ORDERS,
    LONG,
    REVENUE,
    TEXT,
    VERSION_ORDER,
    Table,
)
from orderloom.sources.literals import create_literal_df
from orderloom.sources.store import Snapshot, Store, Transaction
from orderloom.streaming.batches import Schedule, write_exactly_once
from orderloom.vault.load import new_orders

LIVE_REVENUE = Table.of(
    "live_revenue", row_count=LONG, total_revenue=REVENUE, last_created_at=INSTANT
)
LIVE_PROFILES = Table.of(
    "live_profiles",
    user_id=LONG,
    user_name=TEXT,
    user_city=TEXT,
    load_date=INSTANT,
    seq=LONG,
    version_count=LONG,
).keyed_by("user_id")
ARCHIVE_RUNS = Table.of(
    "archive_runs", run_at=INSTANT, run_label=TEXT, order_count=LONG, revenue=REVENUE
).keyed_by("run_at")

_TOTAL_COLUMNS = {"rows": LONG, "priced": LONG, "amount": AMOUNT}
_METRIC_COLUMNS = {**_TOTAL_COLUMNS, "average_check": DOUBLE}
DAY_TOTALS = Table.of("day_totals", order_date=DATE, **_METRIC_COLUMNS).keyed_by(
    "order_date"
)
CITY_TOTALS = Table.of("city_totals", user_city=TEXT, **_METRIC_COLUMNS).keyed_by(
    "user_city"
)
COUNTED_ORDERS = Table.of("counted_orders", order_hash_key=TEXT)


def track_revenue(
    mart_rows: DataFrame, store: Store, schedule: Schedule
) -> StreamingQuery:
    """Maintain the all-time row count, revenue and latest timestamp of a stream of mart rows."""
    totals = mart_rows.agg(
        F.count("*").alias("row_count"),
        revenue("price").alias("total_revenue"),
        F.max("created_at").alias("last_created_at"),
    )
    return write_exactly_once(
        totals,
        store,
        schedule,
        lambda txn, batch: txn.replace(LIVE_REVENUE, batch),
        "complete",
    )


def live_revenue(snapshot: Snapshot) -> DataFrame:
    """Read the single row maintained by ``track_revenue``, or zeros before its first batch."""
    if snapshot.folders(LIVE_REVENUE):
        return snapshot.read(LIVE_REVENUE)
    return create_literal_df(
        snapshot.root.spark, LIVE_REVENUE.schema, [(0, Decimal(0), None)]
    )


def track_profiles(
    staged: DataFrame, store: Store, schedule: Schedule
) -> StreamingQuery:
    """Maintain each user's latest name and city, even when rows arrive out of order."""
    versions = staged.select("user_id", "user_name", "user_city", *VERSION_ORDER)
    profiles = last_per_key(
        versions, ["user_id"], VERSION_ORDER, version_count=F.count("*")
    )
    return _upsert_changes(profiles, LIVE_PROFILES, store, schedule)


def track_archive_runs(
    order_details: DataFrame, store: Store, schedule: Schedule
) -> StreamingQuery:
    """Maintain the order count and revenue for each scheduled archive run's lookback window."""
    run_totals = (
        order_details.withColumn("run_at", F.explode(runs_looking_back_at("load_date")))
        .groupBy("run_at")
        .agg(
            run_label("run_at").alias("run_label"),
            F.count("*").alias("order_count"),
            revenue("final_price").alias("revenue"),
        )
    )
    return _upsert_changes(run_totals, ARCHIVE_RUNS, store, schedule)


def track_daily_revenue(
    staged: DataFrame, store: Store, schedule: Schedule
) -> StreamingQuery:
    """Maintain daily totals of deduplicated orders, counting late orders on their event date."""
    columns = ["seq", "price", "load_date"]

    def write_batch(transaction: Transaction, batch: DataFrame) -> None:
        deduplicated = new_orders(batch, transaction.read(COUNTED_ORDERS), *columns)
        appended = transaction.append(COUNTED_ORDERS, deduplicated).rows
        with_order_date = appended.withColumn("order_date", utc_date("load_date"))
        _increment_totals(transaction, DAY_TOTALS, with_order_date)

    return write_exactly_once(
        staged.select("order_id", *columns), store, schedule, write_batch
    )


def read_daily_revenue(snapshot: Snapshot) -> DataFrame:
    """Read the daily totals maintained by ``track_daily_revenue``."""
    return snapshot.read(DAY_TOTALS).select(
        "order_date",
        F.col("rows").alias("order_count"),
        coalesce_zero("amount").alias("revenue"),
        "average_check",
    )


def track_city_stats(
    lines: DataFrame, store: Store, schedule: Schedule
) -> StreamingQuery:
    """Append incoming archive lines to the lake table and update city totals in the same commit."""

    def write_batch(transaction: Transaction, batch: DataFrame) -> None:
        appended = transaction.append(LAKE_ORDERS, ParsedArchive(batch).records())
        _increment_totals(transaction, CITY_TOTALS, appended.rows)

    return write_exactly_once(lines.select("line"), store, schedule, write_batch)


def city_stats(snapshot: Snapshot) -> DataFrame:
    """Read the per-city statistics maintained by ``track_city_stats``."""
    line_count = F.col("rows").alias("line_count")
    return snapshot.read(CITY_TOTALS).select("user_city", line_count, "average_check")


def _upsert_changes(
    aggregate: DataFrame, table: Table, store: Store, schedule: Schedule
) -> StreamingQuery:
    return write_exactly_once(
        aggregate,
        store,
        schedule,
        lambda txn, batch: txn.append(table, batch),
        "update",
    )


def _increment_totals(
    transaction: Transaction, table: Table, orders: DataFrame
) -> None:
    """Add the orders' counts and prices to the stored totals for the affected keys."""
    increments = orders.groupBy(*table.key).agg(*price_totals())
    stored = transaction.read(table).withColumnsRenamed(
        {name: f"old_{name}" for name in _TOTAL_COLUMNS}
    )
    sums = [
        (F.coalesce(name, F.lit(0)) + F.coalesce(f"old_{name}", F.lit(0)))
        .cast(data_type)
        .alias(name)
        for name, data_type in _TOTAL_COLUMNS.items()
    ]
    merged = equi_join(increments, stored, table.key, "left", nulls_match=True).select(
        *table.key, *sums
    )
    transaction.append(
        table, merged.withColumn("average_check", ratio("amount", "priced"))
    )
