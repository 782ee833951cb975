"""Streaming jobs that copy staged rows, deduplicate them or enrich them with vault data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.keys import hash_key
from orderloom.operators.keysets import prefilter_by_keys
from orderloom.operators.skew import join_dimension
from orderloom.schemas import (
    BOOLEAN,
    INSTANT,
    LONG,
    ORDER_KEY,
    PRICE,
    PRODUCT_KEY,
    STAGING_ORDERS,
    TEXT,
    USER_KEY,
    Table,
)
from orderloom.sources.scratch import materialize
from orderloom.sources.store import Store, Transaction
from orderloom.streaming.batches import Schedule, cached, write_exactly_once
from orderloom.vault.load import new_orders
from orderloom.vault.model import Vault, get_latest_versions

FIRST_ORDERS = Table.of(
    "first_orders",
    order_hash_key=TEXT,
    seq=LONG,
    order_id=LONG,
    user_id=LONG,
    price=PRICE,
    status=TEXT,
    load_date=INSTANT,
)
ENRICHED_ORDERS = STAGING_ORDERS.named("tagged_orders").with_columns(
    known_user=BOOLEAN, known_product=BOOLEAN, stored_city=TEXT, city_changed=BOOLEAN
)


def drain(staged: DataFrame, output_path: str, schedule: Schedule) -> StreamingQuery:
    """Append every staged row to a Parquet table. Spark's file sink skips replayed batches."""
    return schedule.start(
        staged.writeStream.format("parquet").option("path", output_path)
    )


def deduplicate_orders(
    staged: DataFrame, known_orders: DataFrame, store: Store, schedule: Schedule
) -> StreamingQuery:
    """Append the first message of each order not already in ``known_orders`` or the output table.

    The output table serves as the deduplication state. ``dropDuplicates`` would keep an arbitrary
    message from each batch and would retain every order ever seen in the state store.
    """
    columns = [name for name in FIRST_ORDERS.columns if name != ORDER_KEY]

    def write_batch(transaction: Transaction, batch: DataFrame) -> None:
        written_keys = transaction.read(FIRST_ORDERS).select(ORDER_KEY)
        seen_keys = known_orders.select(ORDER_KEY).union(written_keys)
        transaction.append(FIRST_ORDERS, new_orders(batch, seen_keys, *columns))

    return write_exactly_once(staged.select(columns), store, schedule, write_batch)


def build_user_lookup(vault: Vault) -> DataFrame:
    """Materialize each user's hub membership and latest city so no batch rereads the satellite."""
    hub_users = vault.hub_users.select(USER_KEY, F.lit(True).alias("known_user"))
    latest_cities = get_latest_versions(vault.sat_users).select(
        USER_KEY, F.struct("city").alias("stored")
    )
    return materialize(hub_users.join(latest_cities, USER_KEY, "full")).rows


def enrich_orders(
    staged: DataFrame,
    user_lookup: DataFrame,
    hub_products: DataFrame,
    store: Store,
    schedule: Schedule,
) -> StreamingQuery:
    """Append each row, enriched from the ``build_user_lookup`` result and the product hub."""
    product_lookup = hub_products.select(
        PRODUCT_KEY, F.lit(True).alias("known_product")
    )
    city_changed = ~F.col("user_city").eqNullSafe(F.col("stored.city"))
    enrichment_columns = {
        "known_user": F.col("known_user").isNotNull(),
        "known_product": F.col("known_product").isNotNull(),
        "stored_city": F.col("stored.city"),
        "city_changed": F.when(F.col("stored").isNotNull(), city_changed),
    }
    join_keys = {USER_KEY: hash_key("user_id"), PRODUCT_KEY: hash_key("product_id")}

    def write_batch(transaction: Transaction, batch: DataFrame) -> None:
        with cached(batch):
            keyed = batch.withColumns(join_keys)
            with_user = join_dimension(
                keyed,
                prefilter_by_keys(user_lookup, keyed, USER_KEY),
                [USER_KEY],
                "left",
            )
            with_product = join_dimension(
                with_user, product_lookup, [PRODUCT_KEY], "left", skew_of=keyed
            )
            enriched = with_product.withColumns(enrichment_columns).select(
                ENRICHED_ORDERS.columns
            )
            transaction.append(ENRICHED_ORDERS, enriched)

    return write_exactly_once(staged, store, schedule, write_batch)
