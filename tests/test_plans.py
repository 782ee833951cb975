"""Check physical plans for scalability regressions."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from orderloom import catalog
from orderloom.lake.lines import parse_distinct
from orderloom.operators.keysets import anti_join_stored
from orderloom.schemas import ARCHIVE_LINES, LINK_ORDERS, ORDER_KEY
from orderloom.sources.tables import read_table
from orderloom.vault.model import Vault
from tests.support import get_input_data_dir, settings, utc

QUERIES = catalog.queries()


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("total_revenue", {"price"}),
        ("city_price_tier_audit", {"user_city", "price"}),
        ("cohort_retention", {"user_id", "price", "created_at"}),
    ],
)
def test_unused_columns_are_pruned(spark, plan_of, odd_data, name, columns):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(QUERIES[name](spark, odd_data))
    )
    assert {
        column for schema in schemas for column in re.findall(r"(\w+):", schema)
    } == columns


def test_time_filter_is_pushed_down(spark, plan_of, odd_data):
    recent_df = Vault.in_folder(spark, odd_data).orders_after(utc("2025-03-03"))
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThan\(load_date", plan_of(recent_df)
    )


def test_archive_lines_are_parsed_once(spark, plan_of, odd_data):
    parsed_df = parse_distinct(read_table(spark, odd_data, ARCHIVE_LINES))
    assert (
        plan_of(parsed_df.filter("state = 'good' AND price > 0")).count("from_json(")
        == 1
    )


def test_large_stored_table_is_filtered_before_shuffle(spark, plan_of):
    batch_df, stored_df = (
        read_table(spark, get_input_data_dir(s), LINK_ORDERS)
        for s in ("sf0.001", "sf0.1")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100KB"}):
        plan = plan_of(anti_join_stored(batch_df, stored_df, ORDER_KEY))
    shuffle_over_filter = (
        r"Exchange hashpartitioning\(order_hash_key.*\n.*BroadcastHash.*LeftSemi"
    )
    assert re.search(shuffle_over_filter, plan)


def test_small_key_set_is_pushed_down_to_large_table(
    spark, plan_of, as_if_huge, tmp_path
):
    stored_df = read_table(spark, get_input_data_dir("sf0.1"), LINK_ORDERS)
    stored_df.select(ORDER_KEY).limit(20).write.parquet(str(tmp_path / "few"))
    unmatched_df = anti_join_stored(
        spark.read.parquet(str(tmp_path / "few")), stored_df, ORDER_KEY
    )
    assert re.search(r"PushedFilters: \[In\(order_hash_key", plan_of(unmatched_df))
    assert unmatched_df.isEmpty()


@pytest.mark.parametrize(
    "name",
    [
        "orders_as_of_profile",
        "user_city_moves",
        "vault_integrity_audit",
        "mart_vault_reconciliation",
        "archive_field_profile",
        "cohort_retention",
        "top_products_per_city",
        "product_recommendations",
        "products_bought_together",
        "mart_repair",
        "mart_restatement",
        "user_erasure",
    ],
)
def test_plans_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, plan_of, as_if_huge, odd_data, monkeypatch, name
):
    """Check the plans of the query result and of every intermediate table it writes."""
    dataframe_cls = type(spark.range(0))
    written_dfs = []
    original_observe = dataframe_cls.observe

    def observe_spy(df, *metrics):
        written_dfs.append(df)
        return original_observe(df, *metrics)

    monkeypatch.setattr(dataframe_cls, "observe", observe_spy)
    result_df = QUERIES[name](spark, odd_data)
    assert not re.search("SinglePartition", plan_of(result_df))
    for plan in map(plan_of, [*written_dfs, result_df]):
        # Only running-total offsets (one row per band) may require a single partition.
        # Size-based partition and file counts also resolve to one on this small dataset.
        plan = re.sub(r"Sort \[_band.*\n.*SinglePartition", "", plan)
        plan = plan.replace("SinglePartition, REPARTITION_BY_NUM", "")
        if name == "product_recommendations":
            # Its only Python step multiplies vectors and emits just the top results per customer.
            plan = plan.replace("MapInArrow choose", "")
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|SinglePartition|Python|InArrow", plan
        )
