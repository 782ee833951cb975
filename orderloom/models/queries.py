"""Entry points for fitting and applying the models on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.models import customers, forecast, prices, recommend
from orderloom.schemas import MART_ORDERS, STAGING_ORDERS
from orderloom.sources.tables import read_table


def city_price_tiers_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into low and high price tiers using only their order prices."""
    return prices.cluster_city_tiers(read_table(spark, data_dir, MART_ORDERS))


def order_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the latest batch's prices from city and product."""
    return prices.predict_latest_delivery(read_table(spark, data_dir, STAGING_ORDERS))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by recency, frequency and monetary value (RFM)."""
    return customers.segment_customers(read_table(spark, data_dir, MART_ORDERS))


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of ordering in the mart's last two weeks."""
    return customers.predict_repeat_purchases(read_table(spark, data_dir, MART_ORDERS))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products per customer, holding out the mart's last two weeks."""
    return recommend.recommend_before_holdout(read_table(spark, data_dir, MART_ORDERS))


def city_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's forecast and actual revenue for the mart's last seven days."""
    return forecast.backtest_last_week(read_table(spark, data_dir, MART_ORDERS))
