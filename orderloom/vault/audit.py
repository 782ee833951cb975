"""Data quality checks for constraints that a file-based vault cannot enforce."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.keys import hash_key, order_ref
from orderloom.operators.skew import join_dimension
from orderloom.schemas import ORDER_KEY, PRODUCT_KEY, USER_KEY
from orderloom.sources.scratch import reusable
from orderloom.vault.model import Vault


def check_integrity(vault: Vault) -> DataFrame:
    """Find orphaned rows and hub keys that do not match the hash of their business key."""

    def find_orphaned_links(hub: DataFrame, key: str) -> DataFrame:
        return join_dimension(
            vault.link_orders.select(ORDER_KEY, key),
            hub.select(key),
            [key],
            "left_anti",
        )

    def find_hash_mismatches(
        finding: str, hub: DataFrame, key: str, business_key: str
    ) -> DataFrame:
        return _label_findings(
            finding, hub.filter(F.col(key) != hash_key(business_key)), key
        )

    users = vault.hub_users
    products = vault.hub_products
    findings = [
        _label_findings(
            "link_without_user", find_orphaned_links(users, USER_KEY), ORDER_KEY
        ),
        _label_findings(
            "link_without_product",
            find_orphaned_links(products, PRODUCT_KEY),
            ORDER_KEY,
        ),
        find_hash_mismatches("user_key_mismatch", users, USER_KEY, "user_id"),
        find_hash_mismatches(
            "product_key_mismatch", products, PRODUCT_KEY, "product_id"
        ),
        _find_unmatched_keys(
            ORDER_KEY,
            link_without_details=vault.link_orders,
            details_without_link=vault.sat_order_details,
        ),
        _find_unmatched_keys(
            USER_KEY, user_without_version=users, version_without_user=vault.sat_users
        ),
    ]
    return reduce(DataFrame.union, findings)


def find_ref_collisions(links: DataFrame) -> DataFrame:
    """Find orders whose short display reference (``order_ref``) collides with another order's."""
    orders = links.select(ORDER_KEY, order_ref(ORDER_KEY).alias("order_ref"), USER_KEY)
    ref_counts = orders.groupBy("order_ref").agg(F.count("*").alias("orders_sharing"))
    duplicate_refs = reusable(ref_counts.filter(F.col("orders_sharing") > 1))
    return join_dimension(orders, duplicate_refs, ["order_ref"]).select(
        *orders.columns, "orders_sharing"
    )


def _label_findings(finding: str | Column, df: DataFrame, key: str) -> DataFrame:
    return df.select(F.lit(finding).alias("finding"), F.col(key).alias("hash_key"))


def _find_unmatched_keys(key: str, **tables: DataFrame) -> DataFrame:
    """Find keys present in only one of two tables, using a single shuffle.

    Each table's keyword name is the finding label for the keys unique to it.
    """
    (left_finding, left_df), (right_finding, right_df) = tables.items()
    tagged_keys = left_df.select(key, F.lit(True).alias("is_first")).union(
        right_df.select(key, F.lit(False))
    )
    key_sources = tagged_keys.groupBy(key).agg(
        F.min("is_first").alias("low"), F.max("is_first").alias("high")
    )
    finding = F.when(F.col("high"), left_finding).otherwise(right_finding)
    return _label_findings(
        finding, key_sources.filter(F.col("low") == F.col("high")), key
    )
