"""Vault tables and the joins that reconstruct orders from them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextvars import copy_context
from datetime import datetime
from enum import StrEnum
from functools import cache, cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.functions.clock import newest
from orderloom.operators.keysets import prefilter_by_keys, filter_by_keys
from orderloom.operators.ordered import as_of_join
from orderloom.operators.picks import last_per_key
from orderloom.operators.sizing import is_small_input
from orderloom.operators.skew import fan_out, join_dimension, count_join_pairs
from orderloom.schemas import ORDER_KEY, PRODUCT_KEY, USER_KEY, VERSION_ORDER, Table
from orderloom.sources.scratch import materialize, reusable
from orderloom.sources.tables import read_table

COPIES = "copies"

# Approximate text size limit for all copies of one row, and line size excluding name and city.
_FOLDED_BYTES, _LINE_BYTES = 128 * 1024, 100


class Attribution(StrEnum):
    """Strategy for selecting which user versions are joined to an order."""

    ALL = "all"
    LATEST = "latest"
    AS_OF = "as_of"


class Vault:
    """The five vault tables, read from one consistent source.

    Jobs query the vault by user or time range. ``StoredVault`` and ``RelationalVault`` serve those
    queries without a full scan.
    """

    def __init__(self, reader: Callable[[Table], DataFrame]):
        self.table = cache(reader)

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Vault:
        return cls(partial(read_table, spark, data_dir))

    @property
    def hub_users(self) -> DataFrame:
        return self.table(schemas.HUB_USERS)

    @property
    def hub_products(self) -> DataFrame:
        return self.table(schemas.HUB_PRODUCTS)

    @property
    def link_orders(self) -> DataFrame:
        return self.table(schemas.LINK_ORDERS)

    @property
    def sat_users(self) -> DataFrame:
        return self.table(schemas.SAT_USERS)

    @property
    def sat_order_details(self) -> DataFrame:
        return self.table(schemas.SAT_ORDER_DETAILS)

    @property
    def spark(self) -> SparkSession:
        return self.hub_products.sparkSession

    def matching(self, table: Table, keys_df: DataFrame, key: str) -> DataFrame:
        """Prefilter a table by the keys in ``keys_df``. The result may include non-matching rows."""
        return prefilter_by_keys(self.table(table), keys_df, key)

    def loaded_after(self, table: Table, cutoff: datetime) -> DataFrame:
        return self.table(table).filter(F.col("load_date") > cutoff)

    def latest_of(self, users: DataFrame) -> DataFrame:
        """Return the latest version of each given user. The result may include other users."""
        return get_latest_versions(self.matching(schemas.SAT_USERS, users, USER_KEY))

    def newest_order(self) -> datetime | None:
        return newest(self.sat_order_details, "load_date")

    def orders(self) -> DataFrame:
        """Join all links to their details. The order timestamp is the details' ``load_date``."""
        return join_order_details(self.link_orders, self.sat_order_details)

    def orders_after(self, cutoff: datetime) -> DataFrame:
        """Return orders strictly after ``cutoff``, without scanning older data where possible.

        A link is nearly always loaded with its details and shares their timestamp, so older files
        are skipped. They are scanned only for details that have no match among the recent links.
        """
        details = self.loaded_after(schemas.SAT_ORDER_DETAILS, cutoff)
        return self._linked(details, self.loaded_after(schemas.LINK_ORDERS, cutoff))

    def _linked(self, details: DataFrame, links: DataFrame) -> DataFrame:
        """Join details to their links, trying ``links`` before falling back to the full table."""
        if is_small_input(links):
            return reusable(join_order_details(self.link_orders, details))
        is_unlinked = F.col(USER_KEY).isNull()
        joined = materialize(
            join_order_details(links, details, "right"),
            unlinked=F.count_if(is_unlinked),
        )
        if not joined.measures["unlinked"]:
            return joined.rows
        unmatched = materialize(
            joined.rows.filter(is_unlinked).drop(USER_KEY, PRODUCT_KEY)
        ).rows
        fallback = materialize(
            join_order_details(
                self.matching(schemas.LINK_ORDERS, unmatched, ORDER_KEY), unmatched
            )
        )
        return joined.rows.filter(~is_unlinked).unionByName(fallback.rows)

    def orders_of(self, users: DataFrame) -> DataFrame:
        """Return the orders of ``users``, which must be ``reusable`` and have distinct keys."""
        links = self.matching(schemas.LINK_ORDERS, users, USER_KEY).select(
            ORDER_KEY, USER_KEY
        )
        links = reusable(
            join_dimension(links, users.select(USER_KEY), [USER_KEY], "left_semi")
        )
        return join_order_details(
            links, self.matching(schemas.SAT_ORDER_DETAILS, links, ORDER_KEY)
        )

    def since(self, cutoff: datetime) -> Vault:
        """Return a view that selects the orders after ``cutoff`` and their hub rows once, for reuse."""
        return _RecentVault(self, cutoff)

    def of_users(self, user_keys: Sequence[str]) -> Vault:
        """Return the vault filtered to a few users, with the key filter pushed down to the scans."""

        def read_filtered(table: Table) -> DataFrame:
            df = self.table(table)
            return (
                filter_by_keys(df, USER_KEY, user_keys)
                if USER_KEY in table.columns
                else df
            )

        return Vault(read_filtered)

    def describe(
        self,
        orders: DataFrame,
        attribution: Attribution,
        compaction_threshold: int | None = None,
    ) -> DataFrame:
        """Enrich ``reusable`` orders with ``user_id``, ``product_id``, ``name`` and ``city``.

        Orders missing a hub row or user version are dropped. If the largest accounts produce more
        than ``compaction_threshold`` order-version pairs, identical versions are collapsed before
        the join, and ``copies`` holds the number of rows that each output row represents.
        """
        users = self.matching(schemas.HUB_USERS, orders, USER_KEY).select(
            USER_KEY, "user_id"
        )
        products = self.matching(schemas.HUB_PRODUCTS, orders, PRODUCT_KEY)
        with_product_id = join_dimension(
            orders, products.select(PRODUCT_KEY, "product_id"), [PRODUCT_KEY]
        )
        if attribution == Attribution.LATEST:
            profiles = self.latest_of(orders).select(USER_KEY, "name", "city")
            return join_dimension(
                with_product_id,
                profiles.join(users, USER_KEY),
                [USER_KEY],
                skew_of=orders,
            )
        versions = self.matching(schemas.SAT_USERS, orders, USER_KEY)
        enriched_orders = join_dimension(
            with_product_id, users, [USER_KEY], skew_of=orders
        )
        if attribution == Attribution.AS_OF:
            return join_user_profile(
                reusable(enriched_orders), reusable(versions), attribution
            )
        versions = reusable(versions.select(USER_KEY, "name", "city"))
        pair_counts = count_join_pairs(orders, versions, USER_KEY)
        if (
            compaction_threshold is None
            or sum(row.size for row in pair_counts) <= compaction_threshold
        ):
            return fan_out(enriched_orders, versions, USER_KEY, counts=pair_counts)
        compacted_versions = materialize(_compact_versions(versions)).rows
        pair_counts = count_join_pairs(compacted_versions, orders, USER_KEY, COPIES)
        # Put versions on the left so each version's rows are adjacent and its text compresses well.
        return fan_out(
            compacted_versions,
            enriched_orders.hint("merge"),
            USER_KEY,
            counts=pair_counts,
        )


class _RecentVault(Vault):
    """Cached view of recent orders. Use only ``orders_after`` and ``describe``, from ``start`` on."""

    def __init__(self, full_vault: Vault, start: datetime):
        super().__init__(full_vault.table)
        self._whole, self._start = full_vault, start
        self._hubs: dict[Table, DataFrame] = {}
        # Tie lazily materialized data to the current scratch scope, not to its first reader's.
        self._context = copy_context()

    @property
    def spark(self) -> SparkSession:
        return self._whole.spark

    @cached_property
    def _orders(self) -> DataFrame:
        return self._context.run(self._whole.orders_after, self._start)

    def orders_after(self, cutoff: datetime) -> DataFrame:
        if cutoff < self._start:
            raise ValueError(f"only the orders after {self._start} were picked out")
        return self._orders.filter(F.col("load_date") > cutoff)

    def matching(self, table: Table, keys_df: DataFrame, key: str) -> DataFrame:
        if table not in (schemas.HUB_USERS, schemas.HUB_PRODUCTS):
            return self._whole.matching(table, keys_df, key)
        if table not in self._hubs:
            hub_rows = self._context.run(self._whole.matching, table, self._orders, key)
            if hub_rows is not self.table(table):
                hub_rows = self._context.run(
                    reusable, hub_rows.drop("load_date", "record_source")
                )
            self._hubs[table] = hub_rows
        return self._hubs[table]

    def latest_of(self, users: DataFrame) -> DataFrame:
        return self._whole.latest_of(users)


def _compact_versions(versions: DataFrame) -> DataFrame:
    """Collapse identical versions into chunks with capped ``copies``, identified by ``first_copy``."""
    line_bytes = F.octet_length(F.concat_ws("", "name", "city")) + _LINE_BYTES
    max_copies = F.ceil(_FOLDED_BYTES / line_bytes)
    total_copies = F.col(COPIES)
    version_counts = versions.groupBy(versions.columns).agg(F.count("*").alias(COPIES))
    chunks = version_counts.withColumn(
        "first_copy", F.explode(F.sequence(F.lit(0), total_copies - 1, max_copies))
    )
    return chunks.withColumn(
        COPIES, F.least(total_copies - F.col("first_copy"), max_copies)
    )


def join_order_details(
    links: DataFrame, details: DataFrame, how: str = "inner"
) -> DataFrame:
    prices = details.select(ORDER_KEY, "final_price", *VERSION_ORDER)
    return links.drop("load_date", "record_source").join(prices, ORDER_KEY, how)


def get_latest_versions(versions: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest version of each user. Nulls are not filled from older versions."""
    profiles = versions.select(USER_KEY, "name", "city", *VERSION_ORDER)
    return last_per_key(profiles, [USER_KEY], VERSION_ORDER, **aggregates)


def join_version_as_of_order(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``version_seq``, ``name`` and ``city`` as of each order, or nulls if no version existed."""
    column_mapping = {"version_seq": "seq", "name": "name", "city": "city"}
    return as_of_join(orders, versions, [USER_KEY], VERSION_ORDER, column_mapping)


def join_user_profile(
    orders: DataFrame, versions: DataFrame, attribution: Attribution
) -> DataFrame:
    """Join orders to the ``name`` and ``city`` of the user versions selected by ``attribution``."""
    profile_columns = [USER_KEY, "name", "city"]
    match Attribution(attribution):
        case Attribution.ALL:
            return fan_out(orders, versions.select(*profile_columns), USER_KEY)
        case Attribution.LATEST:
            return join_dimension(
                orders,
                get_latest_versions(versions).select(*profile_columns),
                [USER_KEY],
            )
        case Attribution.AS_OF:
            joined = join_version_as_of_order(orders, versions)
            return joined.filter(F.col("version_seq").isNotNull()).drop("version_seq")
