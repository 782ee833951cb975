"""Revenue metrics. Unless grouped by status, they include cancelled and refunded orders."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.clock import EPOCH, instant, next_tick, utc_date
from orderloom.functions.money import money_text, coalesce_zero, ratio, revenue
from orderloom.functions.text import normalize_status
from orderloom.operators.ordered import running_total
from orderloom.schemas import INSTANT, LONG, REVENUE, TEXT, Table
from orderloom.sources.literals import create_literal_df
from orderloom.sources.scratch import reusable
from orderloom.vault.load import new_orders

_LAYER_REVENUE = Table.of(
    "layers", layer=TEXT, order_count=LONG, revenue=REVENUE, newest_at=INSTANT
)


class _RevenueMetrics(NamedTuple):
    order_count: int
    revenue: Decimal
    newest_at: datetime | None


def all_time(mart_df: DataFrame) -> DataFrame:
    """Return one row with total revenue as a number and as display text; 0 for an empty mart."""
    total = revenue("price")
    return mart_df.agg(
        total.cast("double").alias("total_revenue"),
        money_text(total).alias("revenue_text"),
    )


def aggregate_by_layer(
    mart_df: DataFrame, details_df: DataFrame, staging_df: DataFrame
) -> DataFrame:
    """Return mart revenue, unsynced vault revenue, unloaded staging revenue and their total."""

    def compute_metrics(
        df: DataFrame, price_column: str, timestamp_column: str
    ) -> _RevenueMetrics:
        totals_df = df.agg(
            F.count("*"), revenue(price_column), F.unix_micros(F.max(timestamp_column))
        )
        count, amount, latest_micros = totals_df.first()
        return _RevenueMetrics(count, amount, instant(latest_micros))

    mart_metrics = compute_metrics(mart_df, "price", "created_at")
    unsynced_df = details_df.filter(
        F.col("load_date") > (mart_metrics.newest_at or EPOCH)
    )
    unloaded_df = new_orders(staging_df, details_df, "seq", "price", "load_date")
    layer_metrics = {
        "mart": mart_metrics,
        "vault": compute_metrics(unsynced_df, "final_price", "load_date"),
        "staging": compute_metrics(unloaded_df, "price", "load_date"),
    }
    counts, amounts, timestamps = zip(*layer_metrics.values())
    layer_metrics["total"] = _RevenueMetrics(
        sum(counts), sum(amounts), max(filter(None, timestamps), default=None)
    )
    rows = [(layer, *metrics) for layer, metrics in layer_metrics.items()]
    return create_literal_df(mart_df.sparkSession, _LAYER_REVENUE.schema, rows)


def aggregate_by_tick(mart_df: DataFrame) -> DataFrame:
    """Return revenue per sync tick, with daily and all-time running totals."""
    ticks_df = reusable(
        mart_df.groupBy(next_tick("created_at").alias("tick")).agg(
            F.count("*").alias("row_count"), revenue("price").alias("tick_revenue")
        )
    )
    day = utc_date("tick")
    amount = F.col("tick_revenue")
    daily_running_total = F.sum(amount).over(Window.partitionBy(day).orderBy("tick"))
    return running_total(ticks_df, "total_revenue", amount, day, ["tick"]).select(
        *ticks_df.columns,
        coalesce_zero(daily_running_total).alias("day_revenue"),
        coalesce_zero("total_revenue").alias("total_revenue"),
    )


def aggregate_by_day_and_status(details_df: DataFrame) -> DataFrame:
    """Return daily revenue by order status, with each status's share of the daily total."""
    daily_status_df = details_df.groupBy(
        utc_date("load_date").alias("order_date"),
        normalize_status("status").alias("status"),
    ).agg(F.count("*").alias("order_count"), revenue("final_price").alias("revenue"))
    day_revenue = F.sum("revenue").over(Window.partitionBy("order_date"))
    return daily_status_df.withColumn("revenue_share", ratio("revenue", day_revenue))
