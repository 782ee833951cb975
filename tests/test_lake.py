"""Tests for compaction, quarantine and the delivery export. Malformed lines are synthetic."""

from __future__ import annotations

import json
from decimal import Decimal
from pathlib import Path

import pytest

from orderloom.lake import audit
from orderloom.lake.lines import parse_lines
from orderloom.schemas import ARCHIVE_LINES, STAGING_ORDERS
from orderloom.sources.tables import read_table
from tests.support import make_dataframe, records, to_sorted_tuples

ZUG_LINE = '{"user_city": "Zug", "price": "20.50"}'
AVON_LINE = '{"user_city": "Avon", "price": 3}'


def write_archive(archive_dir: Path, *lines: str) -> str:
    archive_dir.mkdir(parents=True)
    (archive_dir / "backup_120000.json").write_text(
        "".join(f"{line}\n" for line in lines)
    )
    return str(archive_dir)


def make_archive_df(spark, *lines: str):
    return make_dataframe(
        spark, ARCHIVE_LINES, [{"file_name": "f", "line": line} for line in lines]
    )


def test_price_parsing_accepts_only_in_range_numbers_and_decimal_strings(spark):
    prices = {
        '"20.5"': "20.50",
        "20.5": "20.50",
        '"2.675"': "2.68",
        "2.675": "2.68",
        "-2.675": "-2.68",
        "1e2": "100.00",
        "9999999999.994": "9999999999.99",
        "9999999999.995": None,
        "1e400": None,
        '"1e2"': None,
        '"12,50"': None,
        '"5\\n"': None,
        '""': None,
        "true": None,
        "[5]": None,
        "null": None,
    }
    expected = {
        f'{{"price": {text}}}': price and Decimal(price)
        for text, price in prices.items()
    }
    parsed = records(parse_lines(make_archive_df(spark, *expected)))
    assert {row["line"]: row["price"] for row in parsed} == expected
    assert {row["state"] for row in parsed} == {"good"}


def test_parsing_normalizes_non_string_values_and_rounds_price_from_full_precision(
    spark,
):
    below_half_cent = "0.004" + "9" * 40
    expected = {
        '{"user_city": 1.50}': ("1.5", None),
        '{"user_city": {"a": 1.50}}': ('{"a":1.5}', None),
        f'{{"price": {below_half_cent}}}': (None, Decimal("0.00")),
        f'{{"user_city": "\\"1", "a": {{"price": 9}}, "price": 1{below_half_cent}}}': (
            '"1',
            Decimal(10),
        ),
        '{"price": 4999999999999999999999e-24}': (None, Decimal("0.00")),
        '{"price": 1e-999999999}': (None, Decimal("0.00")),
        f'{{"price": {below_half_cent[:38]}}}': (None, Decimal("0.00")),
    }
    parsed = records(parse_lines(make_archive_df(spark, *expected)))
    assert {row["line"]: (row["user_city"], row["price"]) for row in parsed} == expected


def test_profile_fields_counts_duplicate_json_keys_once(spark):
    archive_df = make_archive_df(spark, '{"a": 1, "a": 2, "b": {"c": 1, "c": 2}}')
    assert to_sorted_tuples(audit.profile_fields(archive_df)) == [
        ("a", "number", 1, 1),
        ("b", "object", 1, 1),
    ]
