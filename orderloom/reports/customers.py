"""Customer reports: purchase summaries, cohort retention and active buyers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.clock import utc_date, utc_week
from orderloom.functions.money import (
    mean_of_totals,
    coalesce_zero,
    price_totals,
    ratio,
    revenue,
)
from orderloom.operators.ordered import running_total
from orderloom.operators.skew import join_dimension
from orderloom.sources.scratch import reusable

# A sketch has 2**14 registers: at most 16 kB, for a standard error of 0.8%.
SKETCH_BITS = 14

# Revenue is ranked in buckets of this width, so a bucket has at most 100,000 distinct amounts.
_RANK_BUCKET_WIDTH = 1_000


def filter_identified_orders(mart: DataFrame) -> DataFrame:
    return mart.filter(F.col("user_id").isNotNull())


def summarise_customers(mart: DataFrame) -> DataFrame:
    """Aggregate purchases per customer and rank customers by revenue. Ties share a rank."""
    per_product = (
        filter_identified_orders(mart)
        .groupBy("user_id", "product_id")
        .agg(
            *price_totals(),
            F.min("created_at").alias("first"),
            F.max("created_at").alias("last"),
        )
    )
    customers = reusable(
        per_product.groupBy("user_id").agg(
            F.sum("rows").alias("order_count"),
            revenue("amount").alias("revenue"),
            mean_of_totals(),
            F.count("product_id").alias("product_count"),
            F.min("first").alias("first_order_at"),
            F.max("last").alias("last_order_at"),
        )
    )
    tie_count = F.col("count")
    revenue_counts = customers.groupBy("revenue").count()
    bucket = F.floor(-F.col("revenue") / _RANK_BUCKET_WIDTH)
    ranks = running_total(
        revenue_counts, "reached", tie_count, bucket, [F.desc("revenue")]
    ).select("revenue", (F.col("reached") - tie_count + 1).alias("revenue_rank"))
    return join_dimension(customers, ranks, ["revenue"]).select(
        *customers.columns, "revenue_rank"
    )


def compute_cohort_retention(mart: DataFrame) -> DataFrame:
    """Compute weekly retention, with cohorts defined by the week of each customer's first order.

    Both windows have one row per week in each partition, so the number of weeks bounds their size.
    """
    by_week = filter_identified_orders(mart).groupBy(
        "user_id", utc_week("created_at").alias("week")
    )
    first_week = F.min("week").over(Window.partitionBy("user_id"))
    week_offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    cohort_activity = (
        by_week.agg(F.sum("price").alias("amount"))
        .withColumn("cohort_week", first_week)
        .groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(F.count("*").alias("active_users"), F.sum("amount").alias("amount"))
    )
    # Every user in a cohort is active in its first week, so the maximum is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohort_activity.select(
        "cohort_week",
        "week_offset",
        cohort_size.alias("cohort_size"),
        "active_users",
        ratio("active_users", cohort_size).alias("retention"),
        coalesce_zero("amount").alias("revenue"),
    )


def build_daily_buyer_sketches(mart: DataFrame) -> DataFrame:
    """Return the order count and a mergeable HyperLogLog sketch of buyers for each day."""
    return mart.groupBy(utc_date("created_at").alias("order_date")).agg(
        F.count("*").alias("order_count"),
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("buyers"),
    )


def estimate_active_buyers(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct buyers per day and per trailing ``days``-day window from sketches alone."""
    exploded = sketches.withColumn("days_ago", F.explode(F.lit(list(range(days)))))

    def get_current_day_value(column: str) -> Column:
        return F.when(F.col("days_ago") == 0, F.col(column))

    def estimate_distinct(sketch: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch))

    return (
        exploded.groupBy(
            F.date_add("order_date", F.col("days_ago")).alias("order_date")
        )
        .agg(
            F.sum(get_current_day_value("order_count")).alias("order_count"),
            estimate_distinct(get_current_day_value("buyers")).alias("daily_buyers"),
            estimate_distinct(F.col("buyers")).alias("weekly_buyers"),
        )
        .filter(F.col("order_count").isNotNull())
    )
