"""Tests for each model's prediction coverage and performance against a simple baseline."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from statistics import median

import numpy as np
import pandas as pd
import pytest

from orderloom.models import customers, queries, recommend
from orderloom.schemas import MART_ORDERS
from orderloom.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    make_dataframe,
    get_input_data_dir,
    records,
    read_table_rows,
    utc,
    write_data_folder,
)

TWO_WEEKS = timedelta(days=14)


def split_mart(data_dir: str) -> tuple[list[dict], list[dict]]:
    """Split orders with a user ID into train and test sets, holding out the last two weeks."""
    mart_rows = read_table_rows(data_dir, "mart_orders")
    cutoff = max(row["created_at"] for row in mart_rows) - TWO_WEEKS
    rows_with_age = [
        row | {"age": cutoff - row["created_at"]}
        for row in mart_rows
        if row["user_id"] is not None
    ]
    return (
        [row for row in rows_with_age if row["age"] >= timedelta(0)],
        [row for row in rows_with_age if row["age"] < timedelta(0)],
    )


def build_baskets(rows: list[dict]) -> dict[int, set[int]]:
    baskets = defaultdict(set)
    for row in rows:
        if row["user_id"] is not None and row["product_id"] is not None:
            baskets[row["user_id"]].add(row["product_id"])
    return baskets


def area_under_roc(scores: list[float], labels: list[bool]) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    is_positive = np.array(labels)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (ranks[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_price_model_is_comparable_to_median_by_city_initial(spark, any_data):
    staging_rows = read_table_rows(any_data, "staging_orders")
    latest_batch_id = max(row["batch_id"] for row in staging_rows)
    priced_rows = [
        row for row in staging_rows if row["price"] is not None and row["price"] > 0
    ]
    test_rows = {
        row["seq"]: row for row in priced_rows if row["batch_id"] == latest_batch_id
    }
    prices_by_initial = defaultdict(list)
    for row in priced_rows:
        if row["batch_id"] != latest_batch_id:
            prices_by_initial[(row["user_city"] or "")[:1]].append(float(row["price"]))
    baseline = {
        initial: median(prices) for initial, prices in prices_by_initial.items()
    }
    global_median = median(
        price for prices in prices_by_initial.values() for price in prices
    )

    rows = records(queries.order_price_model(spark, any_data))
    assert sorted((row["seq"], row["price"]) for row in rows) == sorted(
        (seq, row["price"]) for seq, row in test_rows.items()
    )
    assert all(math.isfinite(row["predicted_price"]) for row in rows)
    model_error = sum(abs(row["predicted_price"] - float(row["price"])) for row in rows)
    baseline_error = sum(
        abs(
            baseline.get((row["user_city"] or "")[:1], global_median)
            - float(row["price"])
        )
        for row in test_rows.values()
    )
    assert model_error <= 1.05 * baseline_error


def test_price_model_has_no_target_leakage(spark, odd_data, tmp_path):
    staging_rows = read_table_rows(odd_data, "staging_orders")
    latest_batch_id = max(row["batch_id"] for row in staging_rows)
    for row in staging_rows:
        if row["batch_id"] == latest_batch_id and row["price"]:
            row["price"] *= 3
    modified_dir = write_data_folder(tmp_path, staging_orders=staging_rows)
    before_df, after_df = (
        queries.order_price_model(spark, d).drop("price")
        for d in (odd_data, modified_dir)
    )
    assert_same_rows(after_df, before_df)


def test_price_model_returns_no_rows_without_training_batch(spark, odd_data, tmp_path):
    staging_rows = [
        row | {"batch_id": 1} for row in read_table_rows(odd_data, "staging_orders")
    ]
    data_dir = write_data_folder(tmp_path, staging_orders=staging_rows)
    assert queries.order_price_model(spark, data_dir).collect() == []


def test_repeat_purchase_model_scores_every_known_customer(spark, any_data):
    train_rows, test_rows = split_mart(any_data)
    repeat_buyers = {row["user_id"] for row in test_rows}
    rows = records(queries.repeat_purchase_model(spark, any_data))
    assert sorted((row["user_id"], row["bought_again"]) for row in rows) == sorted(
        (user, user in repeat_buyers) for user in {row["user_id"] for row in train_rows}
    )
    assert all(0 <= row["probability"] <= 1 for row in rows)


@pytest.mark.parametrize(("returning", "chances"), [(0, 1), (3, 2), (8, 1)])
def test_repeat_purchase_model_fits_small_datasets(spark, returning, chances):
    end = utc("2025-03-01")
    order_ages = {
        user: (40, 33, 20) if user < returning else (40,) for user in range(8)
    }
    mart_rows = [
        {"user_id": u, "created_at": end - timedelta(d)}
        for u in order_ages
        for d in order_ages[u]
    ]
    orders_df = make_dataframe(spark, MART_ORDERS, [*mart_rows, {"created_at": end}])
    rows = records(customers.predict_repeat_purchases(orders_df))
    probabilities = {row["user_id"]: row["probability"] for row in rows}
    assert len(set(probabilities.values())) == chances
    assert (
        probabilities[0] > probabilities[7]
        if chances == 2
        else probabilities[0] == returning / 8
    )


def test_repeat_purchase_auc_meets_recent_order_count_baseline(spark):
    data_dir = get_input_data_dir("sf0.1")
    train_rows, _ = split_mart(data_dir)
    recent_counts = Counter(
        row["user_id"] for row in train_rows if row["age"] < timedelta(days=28)
    )
    rows = records(queries.repeat_purchase_model(spark, data_dir))
    labels = [row["bought_again"] for row in rows]
    model_auc = area_under_roc([row["probability"] for row in rows], labels)
    assert model_auc >= area_under_roc(
        [recent_counts[row["user_id"]] for row in rows], labels
    )


@pytest.mark.parametrize("products_per_block", [100, 4])
def test_recommends_top_scoring_unpurchased_products(
    spark, odd_data, products_per_block
):
    mart_rows = read_table_rows(odd_data, "mart_orders")
    baskets = build_baskets(mart_rows)
    buyer_counts = Counter(product for basket in baskets.values() for product in basket)
    purchases_df = (
        make_dataframe(spark, MART_ORDERS, mart_rows)
        .select("user_id", "product_id")
        .dropna()
        .distinct()
    )
    model = recommend.LatentFactorModel.learn(materialize(purchases_df))
    user_factors, product_factors = (
        dict(factors.rows.collect()) for factors in (model.users, model.products)
    )

    def score(user: int, product: int) -> float:
        return np.dot(user_factors[user], product_factors[product])

    recommendations = defaultdict(list)
    recommendations_df = model.best_unbought(3, products_per_block).orderBy("position")
    for row in records(recommendations_df):
        recommendations[row["user_id"]].append(row)
    for user, basket in baskets.items():
        ranked_scores = sorted(
            (score(user, product) for product in set(buyer_counts) - basket),
            reverse=True,
        )
        assert [row["position"] for row in recommendations[user]] == [1, 2, 3][
            : len(ranked_scores)
        ]
        assert [row["score"] for row in recommendations[user]] == pytest.approx(
            ranked_scores[:3]
        )
        for row in recommendations[user]:
            assert row["product_id"] not in basket
            assert row["score"] == pytest.approx(score(user, row["product_id"]))


def test_recommendations_beat_popularity_baseline_on_holdout(spark):
    data_dir = get_input_data_dir("sf0.1")
    train, test = (build_baskets(rows) for rows in split_mart(data_dir))
    buyer_counts = Counter(product for basket in train.values() for product in basket)
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommendations = build_baskets(
        records(queries.product_recommendations(spark, data_dir))
    )
    assert set(recommendations) == set(train)
    assert all(len(recommendations[user] - train[user]) == 5 for user in train)
    baseline = {
        user: set([p for p in popular_products if p not in train[user]][:5])
        for user in train
    }
    model_hits, baseline_hits = (
        sum(bool(recs[user] & test[user]) for user in train)
        for recs in (recommendations, baseline)
    )
    assert model_hits > 1.2 * baseline_hits


def test_segments_converge_with_inertia_no_worse_than_quadrant_baseline(
    spark, any_data
):
    mart_pdf = pd.DataFrame(read_table_rows(any_data, "mart_orders"))
    last_day = mart_pdf.created_at.max().date()
    expected = {
        int(user): (
            (last_day - orders.created_at.max().date()).days,
            len(orders),
            sum(orders.price.dropna(), Decimal(0)),
        )
        for user, orders in mart_pdf.groupby("user_id")
    }
    rows = records(queries.customer_segments(spark, any_data))
    rfm_metrics = [
        (row["recency_days"], row["order_count"], row["revenue"]) for row in rows
    ]
    assert dict(zip((row["user_id"] for row in rows), rfm_metrics)) == expected

    features = np.array(
        [(r, math.log1p(f), math.log1p(max(m, 0))) for r, f, m in rfm_metrics]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row["segment"] for row in rows])
    assert set(segments) <= {0, 1, 2, 3}

    def compute_inertia(labels: np.ndarray) -> float:
        return sum(
            features[labels == k].var(axis=0).sum() * sum(labels == k)
            for k in set(labels)
        )

    assert (
        compute_inertia(segments)
        <= compute_inertia(2 * (features[:, 0] > 0) + (features[:, 1] > 0)) + 1e-9
    )
    segment_ids = np.unique(segments)
    centroids = np.array([features[segments == s].mean(axis=0) for s in segment_ids])
    nearest_segments = segment_ids[
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    ]
    assert (nearest_segments == segments).mean() >= 0.98


def compute_daily_revenue(data_dir: str) -> tuple[dict, list]:
    mart_rows = read_table_rows(data_dir, "mart_orders")
    revenue = defaultdict(Decimal)
    for row in mart_rows:
        if row["user_city"] is not None:
            revenue[row["user_city"], row["created_at"].date()] += row["price"] or 0
    last_day = max(row["created_at"] for row in mart_rows).date()
    return dict(revenue), [last_day - timedelta(days=6 - day) for day in range(7)]


def test_forecast_covers_every_known_city_for_a_week(spark, any_data):
    revenue, forecast_dates = compute_daily_revenue(any_data)
    known_cities = {city for city, day in revenue if day < forecast_dates[0]}
    rows = records(queries.city_revenue_forecast(spark, any_data))
    assert sorted(
        (r["user_city"], r["order_date"], r["actual_revenue"]) for r in rows
    ) == sorted(
        (city, day, revenue.get((city, day), 0))
        for city in known_cities
        for day in forecast_dates
    )
    assert all(math.isfinite(row["forecast_revenue"]) for row in rows)


def test_forecast_beats_four_week_mean_baseline(spark):
    data_dir = get_input_data_dir("sf0.1")
    revenue, forecast_dates = compute_daily_revenue(data_dir)
    baseline = defaultdict(float)
    for (city, day), amount in revenue.items():
        if 1 <= (forecast_dates[0] - day).days <= 28:
            baseline[city] += float(amount) / 28
    rows = records(queries.city_revenue_forecast(spark, data_dir))
    model_error = sum(
        (float(row["actual_revenue"]) - row["forecast_revenue"]) ** 2 for row in rows
    )
    assert model_error <= sum(
        (float(r["actual_revenue"]) - baseline[r["user_city"]]) ** 2 for r in rows
    )
