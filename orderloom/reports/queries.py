"""Entry points that run the reports on a data folder. A report that writes uses its own store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.reports import customers, products
from orderloom.schemas import MART_ORDERS, STAGING_ORDERS
from orderloom.sources.store import publish, create_working_store
from orderloom.sources.tables import read_table
from orderloom.vault.model import Vault


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise purchases in one row per customer, ranked by revenue."""
    return customers.summarise_customers(_read_mart(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by week for each weekly cohort of new customers."""
    return customers.compute_cohort_retention(_read_mart(spark, data_dir))


def approx_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a buyer sketch per day, and estimate daily and seven-day buyers from the sketches."""
    sketches = customers.build_daily_buyer_sketches(_read_mart(spark, data_dir))
    return customers.estimate_active_buyers(
        publish(create_working_store(spark), "daily_buyers", sketches)
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard's revenue rollup at the total, week, city and product levels."""
    rollup = products.build_sales_rollup(_read_mart(spark, data_dir))
    return publish(create_working_store(spark), "revenue_rollup", rollup)


def top_products_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue for each city."""
    return products.find_best_sellers(_read_mart(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five co-purchased products by number of shared buyers."""
    return products.find_bought_together(_read_mart(spark, data_dir))


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank over customers' purchase sequences."""
    return products.compute_product_page_rank(_read_mart(spark, data_dir))


def _read_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MART_ORDERS)
