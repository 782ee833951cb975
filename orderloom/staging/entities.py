"""Entity resolution for products and users, based on staged labels the vault does not store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.keys import hash_key
from orderloom.functions.text import is_blank
from orderloom.operators.components import connected_components
from orderloom.operators.picks import most_frequent
from orderloom.operators.skew import join_dimension
from orderloom.schemas import PRODUCT_KEY
from orderloom.sources.scratch import reusable


def build_product_catalog(staged: DataFrame) -> DataFrame:
    """Return each product's most frequent name and category, chosen independently."""
    label_counts = (
        staged.filter(F.col("product_id").isNotNull())
        .select("product_id", F.posexplode(F.array("product_name", "product_category")))
        .groupBy(
            "product_id",
            (F.col("pos") == 0).alias("is_name"),
            F.col("col").alias("label"),
        )
        .count()
    )
    is_name, count = F.col("is_name"), F.col("count")

    def label_when(condition: Column) -> Column:
        return F.when(condition, F.col("label"))

    return label_counts.groupBy("product_id").agg(
        hash_key("product_id").alias(PRODUCT_KEY),
        most_frequent(label_when(is_name), count).alias("product_name"),
        most_frequent(label_when(~is_name), count).alias("product_category"),
        F.count(label_when(is_name)).alias("name_variants"),
        F.sum(F.when(is_name, count)).alias("row_count"),
    )


def build_same_as_link(staged: DataFrame) -> DataFrame:
    """Group user IDs that match on name and city, directly or transitively.

    Users with the same name and city are linked to their minimum user ID instead of pairwise,
    so the edge count stays linear even for very common names.
    """
    rows_with_user_id = staged.filter(F.col("user_id").isNotNull())
    match_keys = ["user_name", "user_city"]
    matchable_rows = rows_with_user_id.filter(
        ~is_blank("user_name") & ~is_blank("user_city")
    )
    aliases = reusable(matchable_rows.select(*match_keys, "user_id").distinct())
    match_groups = (
        aliases.groupBy(*match_keys)
        .agg(F.min("user_id").alias("b"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    edges = join_dimension(aliases, reusable(match_groups), match_keys).select(
        F.col("user_id").alias("a"), "b"
    )
    duplicate_users = connected_components(edges).toDF("user_id", "master_user_id")
    group_sizes = duplicate_users.groupBy("master_user_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    users = (
        rows_with_user_id.select("user_id")
        .distinct()
        .join(duplicate_users, "user_id", "left")
        .withColumn("master_user_id", F.coalesce("master_user_id", "user_id"))
    )
    with_group_size = join_dimension(
        users, group_sizes, ["master_user_id"], "left", skew_of=duplicate_users
    )
    return with_group_size.select("user_id", "master_user_id", "group_size").fillna(
        {"group_size": 1}
    )
