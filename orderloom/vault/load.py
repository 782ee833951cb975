"""Load staged orders into the vault.

The vault is insert-only: each loader returns only the rows missing from its table, so loads are
idempotent. Repeated keys are deduplicated by keeping the row with the lowest ``seq``.
Each new row retains the ``seq`` and ``batch_id`` of its staged row for lineage.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from enum import StrEnum
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.concurrency import run_concurrently
from orderloom.functions.keys import hash_key, key_bytes
from orderloom.functions.money import revenue
from orderloom.operators.keysets import (
    Stored,
    anti_join_stored,
    anti_join_stored_by_sequence,
    prefilter_by_keys,
)
from orderloom.operators.ordered import Timeline
from orderloom.operators.picks import first_per_key
from orderloom.operators.sizing import (
    repartition_for_sort,
    estimate_input_bytes,
    is_small_input,
)
from orderloom.operators.skew import find_hot_keys, fingerprint
from orderloom.schemas import (
    LONG,
    ORDER_KEY,
    PRODUCT_KEY,
    USER_KEY,
    VERSION_ORDER,
    Table,
)
from orderloom.sources.files import Written
from orderloom.sources.scratch import materialize, reusable
from orderloom.sources.store import Transaction

# Constant values written for every loaded order.
RECORD_SOURCE = "WEB"
QUANTITY = 1

CONSUMED = Table.of("consumed_staging", seq=LONG)

# Store metadata keys: the last commit that added rows, and a lower bound on the latest order time.
LAST_LOAD = "last_vault_load"
ORDERS_UP_TO = "orders_up_to"

_LINEAGE_COLUMNS = ("load_date", "seq", "batch_id")
_NEW_ROW_FLAGS = {
    schemas.HUB_USERS.name: "new_user",
    schemas.HUB_PRODUCTS.name: "new_product",
    schemas.LINK_ORDERS.name: "new_link",
    schemas.SAT_ORDER_DETAILS.name: "new_details",
    schemas.SAT_USERS.name: "new_version",
}
# Staged input below this fraction of the clustered links' size uses bucket lookups, not a bulk load.
_BULK_LOAD_RATIO = 1 / 10


class Versioning(StrEnum):
    """Strategy for selecting which staged rows are stored as user versions."""

    ALL = "all"
    CHANGES = "changes"
    FIRST = "first"


class LoadResult(dict[str, Written]):
    """Write results by table name. A bulk load also sets ``orders``; see ``find_new_orders``.

    ``orders`` is an intermediate table, valid only within the load's scratch scope.
    """

    orders: DataFrame | None = None


def new_users(staged: DataFrame, hub: Stored) -> DataFrame:
    return _find_new_hub_rows(staged, hub, "user_id", USER_KEY)


def new_products(staged: DataFrame, hub: Stored) -> DataFrame:
    return _find_new_hub_rows(staged, hub, "product_id", PRODUCT_KEY)


def new_orders(staged: DataFrame, stored: Stored, *columns: str) -> DataFrame:
    """Return the key and ``columns`` of the first message of each order missing from ``stored``."""
    messages = staged.select(hash_key("order_id").alias(ORDER_KEY), *columns)
    return anti_join_stored(
        first_per_key(messages, [ORDER_KEY], ["seq"]), stored, ORDER_KEY
    )


def new_links(staged: DataFrame, link: Stored) -> DataFrame:
    return to_order_links(
        new_orders(staged, link, "user_id", "product_id", *_LINEAGE_COLUMNS)
    )


def to_order_links(orders: DataFrame) -> DataFrame:
    return orders.select(
        ORDER_KEY,
        hash_key("user_id").alias(USER_KEY),
        hash_key("product_id").alias(PRODUCT_KEY),
        F.lit(RECORD_SOURCE).alias("record_source"),
        *_LINEAGE_COLUMNS,
    )


def new_order_details(staged: DataFrame, satellite: Stored) -> DataFrame:
    return to_order_details(
        new_orders(staged, satellite, "price", "status", *_LINEAGE_COLUMNS)
    )


def to_order_details(orders: DataFrame) -> DataFrame:
    return orders.select(
        ORDER_KEY,
        F.lit(QUANTITY).alias("quantity"),
        F.col("price").alias("final_price"),
        "status",
        *_LINEAGE_COLUMNS,
    )


def find_new_orders(
    staged: DataFrame, link: DataFrame, satellite: DataFrame
) -> DataFrame:
    """Return the first message of each new order, flagged as ``new_link``, ``new_details`` or both.

    Messages are shuffled once for both tables. Duplicate orders are rare, so there is no sort before
    the shuffle. Stored keys are shuffled as binary. Message keys are neither shuffled nor
    materialized, because rehashing an id is cheaper than reading its key.
    """

    def is_absent_from(df: DataFrame) -> Column:
        stored_keys = df.select(key_bytes(ORDER_KEY).alias("stored_key"))
        return ~stored_keys.filter(F.col("stored_key") == F.col("key").outer()).exists()

    columns = [
        "order_id",
        "user_id",
        "product_id",
        "price",
        "status",
        *_LINEAGE_COLUMNS,
    ]
    key = F.unhex(hash_key("order_id"))
    input_bytes = estimate_input_bytes(staged) + estimate_input_bytes(link)
    repartitioned = repartition_for_sort(
        _deduplicate_hot_orders(staged.select(columns)), key, input_bytes
    )
    flagged_orders = first_per_key(
        repartitioned.withColumn("key", key), ["key"], ["seq"]
    ).select(
        *columns,
        is_absent_from(link).alias("new_link"),
        is_absent_from(satellite).alias("new_details"),
    )
    orders_to_insert = materialize(flagged_orders).rows.filter(
        F.col("new_link") | F.col("new_details")
    )
    return orders_to_insert.withColumn(ORDER_KEY, hash_key("order_id"))


def to_user_versions(staged: DataFrame) -> DataFrame:
    """Convert each staged row to a user version."""
    return staged.select(
        hash_key("user_id").alias(USER_KEY),
        F.col("user_name").alias("name"),
        F.col("user_city").alias("city"),
        *_LINEAGE_COLUMNS,
    )


def new_user_versions(
    staged: DataFrame, satellite: DataFrame, versioning: Versioning = Versioning.ALL
) -> DataFrame:
    versions = to_user_versions(staged)
    match Versioning(versioning):
        case Versioning.ALL:
            return anti_join_stored_by_sequence(versions, satellite, "seq")
        case Versioning.CHANGES:
            return _detect_changes(
                reusable(anti_join_stored_by_sequence(versions, satellite, "seq")),
                satellite,
            )
        case Versioning.FIRST:
            stored_keys = satellite.select(USER_KEY).distinct()
            return anti_join_stored(
                first_per_key(versions, [USER_KEY], ["seq"]), stored_keys, USER_KEY
            )


def get_table_loaders(
    versioning: Versioning = Versioning.ALL,
) -> dict[Table, Callable[..., DataFrame]]:
    """Map each table to a loader that takes staged and stored rows and returns the rows to insert."""
    return {
        schemas.LINK_ORDERS: new_links,
        schemas.SAT_ORDER_DETAILS: new_order_details,
        schemas.SAT_USERS: partial(new_user_versions, versioning=versioning),
        schemas.HUB_USERS: new_users,
        schemas.HUB_PRODUCTS: new_products,
    }


def load_vault(
    transaction: Transaction, staged: DataFrame, versioning: Versioning = Versioning.ALL
) -> LoadResult:
    """Append new rows to all five tables and return them by table name. Empty input is a no-op."""
    load_result = LoadResult()
    if staged.isEmpty():
        return load_result
    loaders = get_table_loaders(versioning)
    link, details = map(
        transaction.stored, (schemas.LINK_ORDERS, schemas.SAT_ORDER_DETAILS)
    )
    if (
        not is_small_input(staged)
        and estimate_input_bytes(staged) > _BULK_LOAD_RATIO * link.clustered_bytes
    ):
        load_result.orders = orders = find_new_orders(staged, link.rows, details.rows)
        loaders[link.table] = lambda *_: to_order_links(orders.filter("new_link"))
        loaders[details.table] = lambda *_: to_order_details(
            orders.filter("new_details")
        )
    detail_metrics = {
        "amount": revenue("final_price"),
        "newest": F.unix_micros(F.max("load_date")),
    }

    def load_table(table: Table) -> Written:
        stored = transaction.stored(table)
        new_rows = loaders[table](
            staged, stored.rows if table == schemas.SAT_USERS else stored
        )
        metrics = detail_metrics if table == schemas.SAT_ORDER_DETAILS else {}
        return transaction.append(table, new_rows, **metrics)

    write_results = run_concurrently(
        staged.sparkSession, *[partial(load_table, table) for table in loaders]
    )
    load_result.update(
        {table.name: result for table, result in zip(loaders, write_results)}
    )
    if any(result.count for result in write_results):
        transaction.facts[LAST_LOAD] = transaction.version
    if (
        latest_time := load_result[schemas.SAT_ORDER_DETAILS.name].measures["newest"]
    ) is not None:
        previous_time = transaction.facts.get(ORDERS_UP_TO)
        transaction.facts[ORDERS_UP_TO] = (
            latest_time if previous_time is None else max(latest_time, previous_time)
        )
    return load_result


def consume_staging(
    transaction: Transaction, staged: DataFrame, versioning: Versioning = Versioning.ALL
) -> LoadResult:
    """Load unconsumed staged rows and mark them as consumed in the same commit.

    Staging is never truncated, so rows that arrive during the run cannot be lost.
    """
    if transaction.folders(CONSUMED):
        staged = reusable(
            anti_join_stored_by_sequence(staged, transaction.read(CONSUMED), "seq")
        )
    load_result = load_vault(transaction, staged, versioning)
    if load_result:
        transaction.append(CONSUMED, staged.select("seq"))
    return load_result


def build_load_audit(
    staged: DataFrame, load_result: Mapping[str, Written]
) -> DataFrame:
    """Return each staged row's three hash keys and flags for the tables it was inserted into."""
    business_keys = {
        USER_KEY: "user_id",
        PRODUCT_KEY: "product_id",
        ORDER_KEY: "order_id",
    }
    dfs = [
        staged.select(
            "seq", *business_keys.values(), F.lit(None).cast("string").alias("table")
        )
    ]
    dfs += [
        result.rows.select("seq", F.lit(name).alias("table"))
        for name, result in load_result.items()
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    return combined.groupBy("seq").agg(
        *[
            hash_key(F.max(business_key)).alias(key)
            for key, business_key in business_keys.items()
        ],
        *[
            F.bool_or(F.col("table").eqNullSafe(name)).alias(flag)
            for name, flag in _NEW_ROW_FLAGS.items()
        ],
    )


def _deduplicate_hot_orders(messages: DataFrame) -> DataFrame:
    """Keep only the first message of each order that has too many messages for a single task."""
    if not (hot_keys := find_hot_keys(messages, ["order_id"])):
        return messages
    is_hot = fingerprint(["order_id"]).isin(list(hot_keys.pieces))
    deduplicated = first_per_key(messages.filter(is_hot), ["order_id"], ["seq"])
    return messages.filter(~is_hot).unionByName(deduplicated)


def _find_new_hub_rows(
    staged: DataFrame, hub: Stored, business_key: str, key: str
) -> DataFrame:
    """Return new hub rows. Business keys repeat often, so they are deduplicated before hashing."""
    deduplicated = first_per_key(
        staged.select(business_key, *_LINEAGE_COLUMNS), [business_key], ["seq"]
    )
    hub_rows = deduplicated.withColumns(
        {key: hash_key(business_key), "record_source": F.lit(RECORD_SOURCE)}
    )
    return anti_join_stored(hub_rows, hub, key)


def _detect_changes(incoming: DataFrame, satellite: DataFrame) -> DataFrame:
    """Return incoming versions whose name or city differs from the preceding version.

    Late-arriving versions are ordered among the stored versions before the comparison.
    """
    history = incoming.withColumn("is_new", F.lit(True)).unionByName(
        prefilter_by_keys(satellite, incoming, USER_KEY), allowMissingColumns=True
    )
    profile = F.struct("name", "city")
    with_previous = (
        Timeline.of(history, [USER_KEY], VERSION_ORDER).previous(before=profile).rows
    )
    has_changed = ~profile.eqNullSafe(F.col("before"))
    return with_previous.filter(F.col("is_new") & has_changed).select(incoming.columns)
