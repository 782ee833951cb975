"""Test that synthetic orders are deterministic, in range and uniformly distributed."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from orderloom.schemas import STAGING_ORDERS
from orderloom.staging.queries import synthetic_orders
from orderloom.staging.synthetic import generate_delivery, generate_orders
from tests.support import (
    assert_same_rows,
    records,
    read_table_rows,
    to_sorted_tuples,
    utc,
)

SIZE = 20_000


@pytest.fixture(scope="module")
def numbers(spark):
    return spark.range(-SIZE * 50, SIZE * 50, 100).toDF("seq")


def test_orders_depend_on_seed_but_not_partitioning(numbers):
    orders_df = generate_orders(numbers)
    assert_same_rows(generate_orders(numbers.repartition(7)), orders_df)
    assert to_sorted_tuples(generate_orders(numbers, seed=1)) != to_sorted_tuples(
        orders_df
    )


def test_values_are_in_range_and_prices_match_city_tier(numbers):
    rows = records(generate_orders(numbers))
    tier_counts = Counter()
    for row in rows:
        assert all(value not in (None, "") for value in row.values())
        assert 1_000 <= row["order_id"] <= 999_999
        assert (row["product_category"], row["status"]) == ("Electronics", "completed")
        min_price, max_price = (
            (500, 2000) if "A" <= row["user_city"][0] <= "H" else (10, 300)
        )
        assert min_price <= row["price"] <= max_price
        tier_counts[min_price] += 1
    assert len(tier_counts) == 2
    assert len({row["price"] % 1 for row in rows}) == 100


@pytest.mark.parametrize(
    ("columns", "values"),
    [(["user_id"], 50), (["product_id"], 10), (["product_id", "product_name"], 100)],
)
def test_draws_are_uniform_and_independent(numbers, columns, values):
    counts = Counter(to_sorted_tuples(generate_orders(numbers), *columns))
    expected = SIZE / values
    assert len(counts) == values
    assert all(
        abs(count - expected) <= 5 * math.sqrt(expected) for count in counts.values()
    )


def test_deliveries_have_staging_schema_and_unique_sequence_numbers(spark):
    first_df, second_df = (
        generate_delivery(spark, n, 50, utc("2025-01-01")) for n in (1, 2)
    )
    assert first_df.dtypes == [
        (f.name, f.dataType.simpleString()) for f in STAGING_ORDERS.schema
    ]
    assert first_df.union(second_df).select("seq").distinct().count() == 100


def test_one_order_is_stored_per_staged_sequence_number(spark, odd_data):
    staged_seqs = sorted(
        (row["seq"],) for row in read_table_rows(odd_data, "staging_orders")
    )
    assert to_sorted_tuples(synthetic_orders(spark, odd_data), "seq") == staged_seqs
