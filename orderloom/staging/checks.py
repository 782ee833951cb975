"""Data quality checks and profiling for staged orders, run before they are loaded."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.concurrency import run_concurrently
from orderloom.functions.money import revenue
from orderloom.functions.text import is_blank
from orderloom.operators.picks import first_per_key
from orderloom.operators.skew import join_dimension
from orderloom.schemas import STAGING_ORDERS, TEXT
from orderloom.sources.files import Written
from orderloom.sources.scratch import reusable
from orderloom.sources.store import Transaction
from orderloom.staging.tiers import price_range

ACCEPTED = STAGING_ORDERS.named("accepted_orders")
REJECTED = STAGING_ORDERS.named("rejected_orders").with_columns(reasons=TEXT)

_SKETCH_GROUPS = 1_000


def failed_rules() -> Column:
    """Return the comma-separated names of the rules a row fails, or an empty string if valid."""
    rules = {
        "no_order_id": F.col("order_id").isNull(),
        "no_user_id": F.col("user_id").isNull(),
        "no_product_id": F.col("product_id").isNull(),
        "no_price": F.col("price").isNull(),
        "bad_price": F.col("price") <= 0,
        "no_city": is_blank("user_city"),
    }
    return F.concat_ws(
        ",", *[F.when(is_violated, name) for name, is_violated in rules.items()]
    )


def validate(transaction: Transaction, staged: DataFrame) -> Written:
    """Split staged rows into the accepted and rejected tables, returning the rejected result."""
    checked = staged.withColumn("reasons", failed_rules())
    is_valid = F.col("reasons") == ""
    _, rejected = run_concurrently(
        staged.sparkSession,
        lambda: transaction.append(ACCEPTED, checked.filter(is_valid).drop("reasons")),
        lambda: transaction.append(REJECTED, checked.filter(~is_valid)),
    )
    return rejected


def find_duplicate_orders(staged: DataFrame) -> DataFrame:
    """Classify each message after an order's first as a resend, status change or conflict."""
    terms = F.struct("user_id", "product_id", "price")
    messages = staged.select("order_id", "seq", terms.alias("terms"), "status")
    first_messages = first_per_key(
        messages, ["order_id"], ["seq"], messages=F.count("*")
    )
    duplicated_orders = first_messages.filter(F.col("messages") > 1).select(
        "order_id", F.struct("seq", "terms", "status").alias("first")
    )
    duplicate_kind = (
        F.when(F.col("terms") != F.col("first.terms"), "conflict")
        .when(~F.col("status").eqNullSafe(F.col("first.status")), "status_change")
        .otherwise("resent")
    )
    return (
        join_dimension(
            messages, reusable(duplicated_orders), ["order_id"], nulls_match=True
        )
        .filter(F.col("seq") != F.col("first.seq"))
        .select(
            "seq",
            "order_id",
            F.col("first.seq").alias("first_seq"),
            duplicate_kind.alias("kind"),
            "terms.price",
        )
    )


def lateness(staged: DataFrame) -> DataFrame:
    """Summarize, per delivery, the late rows that a high-water mark filter would skip.

    A row is late if its ``load_date`` is at or before the maximum of all earlier deliveries.
    That running maximum is computed over just one row per delivery.
    """
    preceding_window = Window.orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = (
        staged.groupBy("batch_id")
        .agg(F.max("load_date").alias("newest"))
        .select("batch_id", F.max("newest").over(preceding_window).alias("mark"))
    )
    is_late = F.col("load_date") <= F.col("mark")
    delay_micros = F.when(is_late, F.unix_micros("mark") - F.unix_micros("load_date"))
    return (
        join_dimension(
            staged.select("batch_id", "load_date", "price"),
            reusable(watermarks),
            ["batch_id"],
        )
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("row_count"),
            F.max("mark").alias("mark"),
            F.count_if(is_late).alias("late_rows"),
            revenue(F.when(is_late, F.col("price"))).alias("late_revenue"),
            F.call_function("div", F.max(delay_micros), F.lit(1_000_000)).alias(
                "max_delay_seconds"
            ),
        )
    )


def check_price_ranges(staged: DataFrame) -> DataFrame:
    """Count each city's prices that are below, within or above its tier's range, or null."""
    (low, high), price = price_range("user_city"), F.col("price")
    return staged.groupBy("user_city").agg(
        low.alias("tier_low"),
        high.alias("tier_high"),
        F.count_if(price < low).alias("below_count"),
        F.count_if(price.between(low, high)).alias("within_count"),
        F.count_if(price > high).alias("above_count"),
        F.count_if(price.isNull()).alias("unpriced_count"),
    )


def find_heavy_hitters(staged: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find the users, products and cities whose fraction of all rows exceeds ``min_support``.

    Runs in one pass with a fixed-size frequent-items sketch per task, avoiding a shuffle by key.
    As a fraction of all rows, each count's error is under ``min_support / 4``, and no key below
    ``min_support / 2`` is reported.
    """
    key_columns = {"user": "user_id", "product": "product_id", "city": "user_city"}
    top_k = F.lit(math.ceil(2 / min_support))
    max_items_tracked = F.lit(math.ceil(20 / min_support))
    # Merge the per-task sketches in two stages so that no single task has to merge them all.
    sketches = staged.groupBy(F.spark_partition_id() % _SKETCH_GROUPS).agg(
        F.count("*").alias("rows"),
        *[
            F.call_function(
                "approx_top_k_accumulate", F.col(column), max_items_tracked
            ).alias(kind)
            for kind, column in key_columns.items()
        ],
    )

    def estimate_top_k(kind: str) -> Column:
        merged = F.call_function("approx_top_k_combine", F.col(kind), max_items_tracked)
        counts = F.call_function("approx_top_k_estimate", merged, top_k)
        string_key_counts = counts.cast(
            "array<struct<key_value:string,estimated_rows:bigint>>"
        )
        return F.struct(
            F.lit(kind).alias("key_kind"), string_key_counts.alias("counts")
        )

    is_heavy_hitter = F.col("estimated_rows") > F.col("rows") * (0.75 * min_support)
    # This yields a single group. A global aggregation would fail to merge sketches on empty input.
    return (
        sketches.groupBy(F.col("rows") > 0)
        .agg(
            F.sum("rows").alias("rows"),
            F.array(*map(estimate_top_k, key_columns)).alias("tops"),
        )
        .select("rows", F.inline("tops"))
        .select("rows", "key_kind", F.inline("counts"))
        .filter(F.col("key_value").isNotNull() & is_heavy_hitter)
        .drop("rows")
    )
