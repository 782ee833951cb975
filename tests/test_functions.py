"""Tests for column expressions against values computed by hand or in plain Python."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from orderloom.functions import clock, keys, money, text
from orderloom.schemas import INSTANT, LONG, PRICE, REVENUE, TEXT, Table
from tests.support import make_dataframe, records, utc


def apply_to_values(spark: SparkSession, column_fn, data_type, values: list) -> list:
    table = Table.of("values", number=LONG, value=data_type)
    df = make_dataframe(
        spark, table, [{"number": i, "value": v} for i, v in enumerate(values)]
    )
    result: Column = column_fn("value")
    return [
        row["result"]
        for row in records(df.orderBy("number").select(result.alias("result")))
    ]


def test_hash_keys(spark):
    hash_of_one = "c4ca4238a0b923820dcc509a6f75849b"
    hash_of_null = "6adf97f83acf6453d4a6a4b1070f3754"
    assert apply_to_values(spark, keys.hash_key, LONG, [1, None]) == [
        hash_of_one,
        hash_of_null,
    ]
    assert apply_to_values(spark, keys.hash_key, TEXT, ["1"]) == [hash_of_one]


def test_order_refs_can_collide(spark):
    refs = apply_to_values(
        spark, lambda c: keys.order_ref(keys.hash_key(c)), LONG, [25302, 82945]
    )
    assert refs == ["7b763dcb", "7b763dcb"]


def test_product_labels(spark):
    assert apply_to_values(spark, keys.product_label, LONG, [7, None]) == [
        "Product_7",
        None,
    ]


def test_money_text_is_exact_for_large_amounts(spark):
    amounts = [
        Decimal(a) for a in ("0", "-12", "1234.5", "-0.05", "98765432109876543210.99")
    ]
    assert apply_to_values(spark, money.money_text, REVENUE, amounts) == [
        "$0.00",
        "$-12.00",
        "$1,234.50",
        "$-0.05",
        "$98,765,432,109,876,543,210.99",
    ]


def test_cents_round_trip_is_lossless(spark):
    prices = [Decimal("9999999999.99"), Decimal("-0.01"), Decimal("2.67"), None]
    assert (
        apply_to_values(
            spark, lambda c: money.from_cents(money.to_cents(c)), PRICE, prices
        )
        == prices
    )


def test_date_functions_use_utc_regardless_of_session_timezone(spark):
    timestamps = [
        utc("2025-03-02 23:59:59.999999"),
        utc("2025-03-03"),
        utc("1969-12-31 23:59:59.5"),
    ]
    dates = [date(2025, 3, 2), date(2025, 3, 3), date(1969, 12, 31)]
    assert apply_to_values(spark, clock.utc_date, INSTANT, timestamps) == dates
    week_starts = [date(2025, 2, 24), date(2025, 3, 3), date(1969, 12, 29)]
    assert apply_to_values(spark, clock.utc_week, INSTANT, timestamps) == week_starts
    labels = ["backup_235959", "backup_000000", "backup_235959"]
    assert apply_to_values(spark, clock.run_label, INSTANT, timestamps) == labels


@settings(max_examples=10, deadline=None, database=None)
@given(
    minutes=st.lists(st.integers(-(10**7), 10**8), min_size=1, max_size=20),
    nudge=st.sampled_from([0, 1, -1, 30_000_000]),
)
def test_finds_runs_whose_lookback_window_contains_timestamp(spark, minutes, nudge):
    timestamps = [
        clock.EPOCH + timedelta(minutes=m, microseconds=nudge) for m in minutes
    ]
    expected = [
        [
            run_at
            for minute in range(base_minute - 2, base_minute + 9)
            for run_at in [clock.EPOCH + timedelta(minutes=minute)]
            if minute % 2 == 0 and run_at - timedelta(minutes=5) < ts <= run_at
        ]
        for base_minute, ts in zip(minutes, timestamps)
    ]
    assert (
        apply_to_values(spark, clock.runs_looking_back_at, INSTANT, timestamps)
        == expected
    )
    assert apply_to_values(spark, clock.next_tick, INSTANT, timestamps) == [
        runs[0] for runs in expected
    ]


def test_spelling_key_normalizes_case_whitespace_and_unicode_but_keeps_accents(spark):
    spellings = [" KÖLN\t", "Köln", "Koln", "New \n York", "A B", " ", None]
    normalized = ["köln", "köln", "koln", "new york", "a b", None, None]
    assert apply_to_values(spark, text.spelling_key, TEXT, spellings) == normalized


def test_is_blank_matches_only_null_empty_or_spaces(spark):
    blank_flags = apply_to_values(
        spark, text.is_blank, TEXT, [None, "", "  ", "\t", "a"]
    )
    assert blank_flags == [True, True, True, False, False]


def test_all_null_prices_yield_null_average_and_zero_revenue(spark):
    null_prices_df = spark.range(3).select(F.lit(None).cast(PRICE).alias("price"))
    metrics_df = null_prices_df.agg(
        money.average_check("price"), money.revenue("price")
    )
    assert tuple(metrics_df.first()) == (None, 0)
