"""Product reports: sales rollup, best sellers, co-purchases and PageRank."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.clock import utc_week
from orderloom.functions.money import revenue
from orderloom.operators.cooccurrence import count_cooccurrences
from orderloom.operators.ordered import Timeline
from orderloom.operators.pagerank import page_rank
from orderloom.operators.picks import top_per_key
from orderloom.sources.scratch import materialize, reusable

_ROLLUP_COLUMNS = ("week_start", "user_city", "product_id")
_ROLLUP_LEVELS = ("total", "week", "city", "product")


@dataclass(frozen=True)
class Purchases:
    """Distinct user-product ``pairs`` and the number of ``buyers`` per product."""

    pairs: DataFrame
    buyers: DataFrame
    pair_count: int
    product_count: int

    @classmethod
    def of(cls, mart: DataFrame) -> Purchases:
        pairs = reusable(mart.select("user_id", "product_id").dropna().distinct())
        buyers = materialize(
            pairs.groupBy("product_id").agg(F.count("*").alias("buyers")),
            pairs=F.sum("buyers"),
        )
        return cls(pairs, buyers.rows, buyers.measures["pairs"] or 0, buyers.count)

    def user_count(self) -> int:
        return self.pairs.select("user_id").distinct().count()

    def shared_users(self) -> DataFrame:
        """Count the shared buyers of each product pair that has at least one."""
        user_items = self.pairs.toDF("owner", "item")
        cooccurrences = count_cooccurrences(
            user_items, self.pair_count, self.product_count
        )
        return cooccurrences.toDF("product_id", "other_product_id", "shared_users")

    def companions(self, k: int) -> DataFrame:
        """Return each product's top ``k`` pairs by ``shared_users``, with both buyer counts."""
        order_by = [F.desc("shared_users"), F.asc("other_product_id")]
        other_buyers = self.buyers.toDF("other_product_id", "other_buyers")
        top_pairs = top_per_key(self.shared_users(), ["product_id"], order_by, k)
        return top_pairs.join(self.buyers, "product_id").join(
            other_buyers, "other_product_id"
        )


def build_sales_rollup(mart: DataFrame) -> DataFrame:
    """Roll up orders, exact buyer counts and revenue by week, city and product, with a total."""
    depth = sum(1 - F.grouping(name) for name in _ROLLUP_COLUMNS)
    rollup = (
        mart.withColumn("week_start", utc_week("created_at"))
        .rollup(*_ROLLUP_COLUMNS)
        .agg(
            F.get(F.lit(list(_ROLLUP_LEVELS)), depth).alias("level"),
            F.count("*").alias("order_count"),
            F.count_distinct("user_id").alias("buyer_count"),
            revenue("price").alias("revenue"),
        )
    )
    return rollup.select(
        "level", *_ROLLUP_COLUMNS, "order_count", "buyer_count", "revenue"
    )


def find_best_sellers(mart: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` products by revenue per city, breaking ties by lowest product id."""
    sales = (
        mart.filter(F.col("product_id").isNotNull())
        .groupBy("user_city", "product_id")
        .agg(F.count("*").alias("order_count"), revenue("price").alias("revenue"))
    )
    top_products = top_per_key(
        sales, ["user_city"], [F.desc("revenue"), F.asc("product_id")], k
    )
    return top_products.select(
        "user_city", "position", "product_id", "order_count", "revenue"
    )


def find_bought_together(mart: DataFrame, k: int = 5) -> DataFrame:
    """Return each product's top ``k`` co-purchased products, with lift over independence."""
    purchases = Purchases.of(mart)
    expected = (
        F.col("buyers").cast("double") * F.col("other_buyers") / purchases.user_count()
    )
    return purchases.companions(k).select(
        "product_id",
        "position",
        "other_product_id",
        "shared_users",
        (F.col("shared_users") / expected).alias("lift"),
    )


def compute_product_page_rank(mart: DataFrame) -> DataFrame:
    """Compute product PageRank, with an edge from each purchase to the same customer's next."""
    order_by = ["created_at", "product_id"]
    # Exact duplicates add no transitions, and dropping them makes each user's sort order unique.
    purchases = reusable(mart.select("user_id", *order_by).dropna().distinct())
    lagged = (
        Timeline.of(purchases, ["user_id"], order_by)
        .previous(source=F.col("product_id"))
        .rows
    )
    edges = (
        lagged.filter(F.col("source") != F.col("product_id"))
        .groupBy("source", F.col("product_id").alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    nodes = purchases.select(F.col("product_id").alias("node")).distinct()
    return page_rank(nodes, edges).toDF("product_id", "score")
