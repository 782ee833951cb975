"""Tests that approximate reports meet their error bounds and iterative ones match brute force."""

from __future__ import annotations
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest

from orderloom.models.queries import city_price_tiers_found
from orderloom.reports.queries import (
    approx_active_buyers,
    product_rank,
)
from orderloom.schemas import STAGING_ORDERS
from orderloom.staging.queries import approx_heavy_keys
from tests.support import make_dataframe, records, read_table_rows


def prices_by_city(data_dir: str) -> dict:
    prices = defaultdict(list)
    for row in read_table_rows(data_dir, "mart_orders"):
        if row["price"] is not None:
            prices[row["user_city"]].append(row["price"])
    return {city: sorted(values) for city, values in prices.items()}


def test_finds_all_heavy_hitters_and_excludes_rare_keys(spark, any_data):
    assert_heavy_hitters(spark, any_data)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    def make_user_id(seq: int) -> int:
        return (
            -1
            if seq % 3 == 0
            else -2 if seq % 62 == 1 else -3 if seq % 250 == 2 else seq
        )

    staging_rows = [{"seq": seq, "user_id": make_user_id(seq)} for seq in range(60_000)]
    table_path = str(tmp_path / "staging_orders.parquet")
    make_dataframe(spark, STAGING_ORDERS, staging_rows).repartition(5).write.parquet(
        table_path
    )
    assert_heavy_hitters(spark, str(tmp_path))


def assert_heavy_hitters(spark, data_dir: str) -> None:
    staging_rows = read_table_rows(data_dir, "staging_orders")
    key_columns = {"user": "user_id", "product": "product_id", "city": "user_city"}
    exact_counts = Counter(
        (kind, str(row[column]))
        for row in staging_rows
        for kind, column in key_columns.items()
        if row[column] is not None
    )
    rows = records(approx_heavy_keys(spark, data_dir))
    estimates = {
        (row["key_kind"], row["key_value"]): row["estimated_rows"] for row in rows
    }
    assert len(estimates) == len(rows)
    assert set(estimates) >= {
        key for key, count in exact_counts.items() if count > 0.01 * len(staging_rows)
    }
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.005 * len(staging_rows)
        assert abs(estimate - exact_counts[key]) <= 0.005 * len(staging_rows)


def test_buyer_estimates_are_within_five_percent(spark, any_data):
    buyers_by_date = defaultdict(set)
    order_counts = Counter()
    for row in read_table_rows(any_data, "mart_orders"):
        order_counts[row["created_at"].date()] += 1
        buyers_by_date[row["created_at"].date()] |= {row["user_id"]} - {None}
    rows = records(approx_active_buyers(spark, any_data))
    assert {row["order_date"]: row["order_count"] for row in rows} == order_counts
    for row in rows:
        daily_buyers = [
            buyers_by_date[row["order_date"] - timedelta(days=lag)] for lag in range(7)
        ]
        for column, exact_buyers in (
            ("daily_buyers", daily_buyers[0]),
            ("weekly_buyers", set().union(*daily_buyers)),
        ):
            assert abs(row[column] - len(exact_buyers)) <= max(
                2, 0.05 * len(exact_buyers)
            )


def test_product_rank_matches_exact_pagerank(spark, any_data):
    purchases_by_user = defaultdict(list)
    for row in read_table_rows(any_data, "mart_orders"):
        if row["user_id"] is not None and row["product_id"] is not None:
            purchases_by_user[row["user_id"]].append(
                (row["created_at"], row["product_id"])
            )
    products = sorted(
        {
            product
            for purchases in purchases_by_user.values()
            for _, product in purchases
        }
    )
    index = {product: i for i, product in enumerate(products)}
    n = len(products)
    weights = np.zeros((n, n))
    for purchases in purchases_by_user.values():
        for (_, src), (_, dst) in pairwise(sorted(purchases)):
            weights[index[src], index[dst]] += src != dst
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    exact_scores = np.linalg.solve(
        np.eye(n) - 0.85 * transition_matrix.T, np.full(n, 0.15 / n)
    )
    scores = {
        row["product_id"]: row["score"]
        for row in records(product_rank(spark, any_data))
    }
    assert scores == pytest.approx(dict(zip(products, exact_scores)), abs=1e-11)


def test_city_tiers_match_exact_two_cluster_kmeans(spark, any_data):
    medians = {
        city: prices[(len(prices) - 1) // 2]
        for city, prices in prices_by_city(any_data).items()
        if city is not None and len(prices) >= 5
    }
    centroids, tiers = {"low": Fraction(10), "high": Fraction(2000)}, None
    while True:
        new_tiers = {
            city: min(
                centroids, key=lambda tier: abs(Fraction(median) - centroids[tier])
            )
            for city, median in medians.items()
        }
        if new_tiers == tiers:
            break
        tiers = new_tiers
        for tier in set(tiers.values()):
            members = [Fraction(medians[city]) for city in tiers if tiers[city] == tier]
            centroids[tier] = sum(members) / len(members)
    rows = records(city_price_tiers_found(spark, any_data))
    assert {row["user_city"]: (row["median_price"], row["tier"]) for row in rows} == {
        city: (medians[city], tiers[city]) for city in medians
    }
    for row in rows:
        assert row["tier_centre"] == pytest.approx(
            float(centroids[row["tier"]]), rel=1e-12
        )
