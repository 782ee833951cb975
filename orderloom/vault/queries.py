"""Vault jobs that run on a data directory. Each job that writes uses its own working store."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom import schemas
from orderloom.schemas import (
    HISTORY_REQUESTS,
    ORDER_KEY,
    STAGING_ORDERS,
    USER_KEY,
    Table,
)
from orderloom.sources.files import unique_name
from orderloom.sources.scratch import materialize, reusable
from orderloom.sources.store import publish, create_working_store
from orderloom.sources.tables import read_table
from orderloom.vault import audit, current, load, profiles
from orderloom.vault.load import Versioning
from orderloom.vault.model import (
    Attribution,
    Vault,
    get_latest_versions,
    join_version_as_of_order,
)

HISTORY_PAGE_SIZE = 100
HISTORY_PART_SIZE = 1_000


def vault_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging into the stored vault in one commit and return a per-row audit of the inserts."""
    store = create_working_store(spark, data_dir, *schemas.VAULT_TABLES)
    staged = read_table(spark, data_dir, STAGING_ORDERS)
    with store.transaction() as transaction:
        load_result = load.consume_staging(transaction, staged)
    return load.build_load_audit(staged, load_result)


def hub_users_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return the staged users missing from the hub."""
    return _load_table(spark, data_dir, schemas.HUB_USERS, load.new_users)


def hub_products_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return the staged products missing from the hub."""
    return _load_table(spark, data_dir, schemas.HUB_PRODUCTS, load.new_products)


def link_orders_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each new order to the user and product of its first message, and return the links."""
    return _load_table(spark, data_dir, schemas.LINK_ORDERS, load.new_links)


def sat_order_details_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return the price and status from each new order's first message."""
    return _load_table(
        spark, data_dir, schemas.SAT_ORDER_DETAILS, load.new_order_details
    )


def sat_users_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return a user version for every message not already loaded."""
    return _load_table(spark, data_dir, schemas.SAT_USERS, load.new_user_versions)


def sat_users_changes_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return only the user versions that change the name or city."""
    loader = partial(load.new_user_versions, versioning=Versioning.CHANGES)
    return _load_table(spark, data_dir, schemas.SAT_USERS, loader)


def sat_users_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return the first version of each user missing from the satellite."""
    loader = partial(load.new_user_versions, versioning=Versioning.FIRST)
    inserted = _load_table(spark, data_dir, schemas.SAT_USERS, loader)
    return inserted.select(USER_KEY, "name", "city", "load_date", "seq")


def latest_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's current name and city."""
    return profiles.get_current_profiles(Vault.in_folder(spark, data_dir))


def orders_as_of_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its user's name and city as of the order's load time."""
    vault = Vault.in_folder(spark, data_dir)
    order_columns = [ORDER_KEY, USER_KEY, "final_price", "load_date"]
    orders = reusable(vault.orders().select(*order_columns, "seq"))
    return join_version_as_of_order(orders, vault.sat_users).drop("seq")


def user_version_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the user dimension with validity ranges."""
    ranges = profiles.build_validity_ranges(
        read_table(spark, data_dir, schemas.SAT_USERS)
    )
    return publish(create_working_store(spark), "user_dimension", ranges)


def user_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the weekly point-in-time table, which turns as-of lookups into equi-joins."""
    snapshots = profiles.build_weekly_snapshots(Vault.in_folder(spark, data_dir))
    return publish(create_working_store(spark), "user_point_in_time", snapshots)


def user_city_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user moves between cities."""
    return profiles.count_city_transitions(
        read_table(spark, data_dir, schemas.SAT_USERS)
    )


def user_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a profile table from the satellite, upsert staged rows and return the full table."""
    store = create_working_store(spark)
    with store.transaction() as transaction:
        initial_profiles = get_latest_versions(
            read_table(spark, data_dir, schemas.SAT_USERS)
        )
        transaction.replace(current.USER_PROFILES, initial_profiles)
    with store.transaction() as transaction:
        current.merge_user_profiles(
            transaction, read_table(spark, data_dir, STAGING_ORDERS)
        )
    return current.with_last_action(store.snapshot(), current.USER_PROFILES)


def order_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed an order-state table from the satellite, upsert staged rows and return the full table."""
    store = create_working_store(spark)
    with store.transaction() as transaction:
        initial_states = read_table(spark, data_dir, schemas.SAT_ORDER_DETAILS)
        transaction.replace(
            current.ORDER_STATES, initial_states.select(current.ORDER_STATES.columns)
        )
    with store.transaction() as transaction:
        current.merge_order_states(
            transaction, read_table(spark, data_dir, STAGING_ORDERS)
        )
    return current.with_last_action(store.snapshot(), current.ORDER_STATES)


def vault_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned rows and hash key mismatches in the vault."""
    return audit.check_integrity(Vault.in_folder(spark, data_dir))


def order_ref_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct orders that share an ``order_ref`` in the mart."""
    return audit.find_ref_collisions(read_table(spark, data_dir, schemas.LINK_ORDERS))


def _load_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    loader: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    staged = read_table(spark, data_dir, STAGING_ORDERS)
    with create_working_store(spark, data_dir, table).transaction() as transaction:
        write_result = transaction.append(
            table, loader(staged, transaction.read(table))
        )
    return write_result.rows.select(table.columns)
