"""Staging job entry points that run on a data directory. Each job that writes uses its own store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.schemas import STAGING_ORDERS
from orderloom.sources.database import Database
from orderloom.sources.files import unique_name
from orderloom.sources.scratch import materialize
from orderloom.sources.store import create_working_store
from orderloom.sources.tables import read_validated, read_table, table_path
from orderloom.staging import checks, entities, synthetic


def staging_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split staged rows into accepted and rejected tables and return the rejection reasons."""
    staged = read_validated(spark, table_path(data_dir, STAGING_ORDERS), STAGING_ORDERS)
    with create_working_store(spark).transaction() as transaction:
        rejected = checks.validate(transaction, staged)
    return rejected.rows.select("seq", "batch_id", "reasons")


def repeated_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and classify the duplicate messages that the vault will not load as orders."""
    return checks.find_duplicate_orders(_read_staging(spark, data_dir))


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per delivery, the count and revenue of rows that arrive too late for the mart."""
    return checks.lateness(_read_staging(spark, data_dir))


def city_price_tier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each city's prices against its tier's range."""
    return checks.check_price_ranges(_read_staging(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which users, products and cities appear in more than 1% of staged rows."""
    return checks.find_heavy_hitters(_read_staging(spark, data_dir))


def product_catalog_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog from each product's most frequent staged name and category."""
    return entities.build_product_catalog(_read_staging(spark, data_dir))


def same_as_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user IDs that likely belong to the same person."""
    return entities.build_same_as_link(_read_staging(spark, data_dir))


def synthetic_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one synthetic order per staged ``seq`` to a staging table and return the new rows."""
    orders = synthetic.generate_orders(_read_staging(spark, data_dir))
    with create_working_store(spark).transaction() as transaction:
        return transaction.append(STAGING_ORDERS, orders).rows


def database_staging_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staged rows to a new table in the session's database and read it back in partitions."""
    table = STAGING_ORDERS.named(f"staging_{unique_name()}")
    with Database.of_session(spark) as database:
        database.append(table, _read_staging(spark, data_dir))
        return materialize(database.read(table, split_by="seq")).rows


def _read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STAGING_ORDERS)
