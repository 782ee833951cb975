"""Build mart rows from the vault or directly from a staged backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.clock import next_tick
from orderloom.functions.keys import hash_key, order_ref, product_label
from orderloom.operators.picks import first_per_key, last_per_key
from orderloom.operators.skew import join_dimension
from orderloom.schemas import ORDER_KEY, VERSION_ORDER
from orderloom.vault.model import Attribution, Vault


def build_from_vault(vault: Vault, orders_df: DataFrame) -> DataFrame:
    """Denormalize the given vault orders, adding each user's latest name and city."""
    # Shorten the order keys before joining, so only the part stored in the mart is shuffled.
    orders_with_ref_df = orders_df.withColumn("order_ref", order_ref(ORDER_KEY)).drop(
        ORDER_KEY
    )
    return vault.describe(orders_with_ref_df, Attribution.LATEST).select(
        "order_ref",
        "user_id",
        F.col("name").alias("user_name"),
        F.col("city").alias("user_city"),
        "product_id",
        product_label("product_id").alias("product_name"),
        F.col("final_price").alias("price"),
        F.col("load_date").alias("created_at"),
    )


def get_first_order_messages(staging_df: DataFrame, *columns: str) -> DataFrame:
    """Select columns from each order's first message. Later messages add no orders or revenue."""
    return first_per_key(
        staging_df.select("order_id", "seq", *columns), ["order_id"], ["seq"]
    )


def get_latest_user_messages(staging_df: DataFrame, *columns: str) -> DataFrame:
    """Select columns from each user's latest message, even if it duplicates an order."""
    messages_df = staging_df.select("user_id", *VERSION_ORDER, *columns)
    return last_per_key(messages_df, ["user_id"], VERSION_ORDER)


def build_from_staging(staging_df: DataFrame) -> DataFrame:
    """Build mart rows from staging, equivalent to loading an empty vault and denormalizing it.

    Every link in such a vault has matching hubs and details, so those three joins are skipped.
    """
    orders_df = get_first_order_messages(
        staging_df, "user_id", "product_id", "price", "load_date"
    )
    users_df = get_latest_user_messages(staging_df, "user_name", "user_city").drop(
        *VERSION_ORDER
    )
    return join_dimension(
        orders_df, users_df, ["user_id"], nulls_match=True, skew_of=staging_df
    ).select(
        order_ref(hash_key("order_id")).alias("order_ref"),
        "user_id",
        "user_name",
        "user_city",
        "product_id",
        product_label("product_id").alias("product_name"),
        "price",
        F.col("load_date").alias("created_at"),
    )


def build_as_of_sync_ticks(staging_df: DataFrame) -> DataFrame:
    """Return staged orders with the user's name and city as of the first sync after each order.

    An order message is also a version of its user record, so the version visible to its sync is
    always from the same tick. An equi-join is therefore sufficient, with no need to replay syncs.
    """
    with_ticks_df = staging_df.withColumn("synced_at", next_tick("load_date"))
    orders_df = get_first_order_messages(
        with_ticks_df, "user_id", "product_id", "price", "load_date", "synced_at"
    )
    join_keys = ["user_id", "synced_at"]
    versions_df = with_ticks_df.select(
        *join_keys, "user_name", "user_city", *VERSION_ORDER
    )
    snapshots_df = last_per_key(versions_df, join_keys, VERSION_ORDER).drop(
        *VERSION_ORDER
    )
    return join_dimension(
        orders_df, snapshots_df, join_keys, nulls_match=True, skew_of=with_ticks_df
    ).select(
        "order_id",
        "user_id",
        "user_name",
        "user_city",
        "product_id",
        "price",
        F.col("load_date").alias("created_at"),
        "synced_at",
    )
