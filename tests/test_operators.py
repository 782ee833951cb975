"""Test operators against brute-force results and check that they spread hot keys across tasks."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators import kmeans
from orderloom.operators.components import connected_components
from orderloom.operators.cooccurrence import count_cooccurrences
from orderloom.operators.ordered import Timeline, as_of_join, running_total
from orderloom.operators.pagerank import page_rank
from orderloom.operators.picks import first_per_key, last_per_key
from orderloom.operators.quantiles import exact_quantiles
from orderloom.operators.skew import (
    equi_join,
    fan_out,
    find_hot_keys,
    join_dimension,
    repeat_rows,
)
from orderloom.schemas import LONG, TEXT, Table
from orderloom.session import ROWS_PER_TASK
from tests.support import (
    assert_same_rows,
    make_dataframe,
    records,
    settings,
    to_sorted_tuples,
)

EVENTS = Table.of("events", key=TEXT, at=LONG, number=LONG, value=LONG)
ORDER_COLUMNS = ["at", "number"]

pytestmark = pytest.mark.usefixtures("as_if_huge")


def events(seed: int, count: int = 300) -> list[dict]:
    """Generate events with two hot keys (one null), many tied times and long runs of nulls."""
    rng = random.Random(seed)
    return [
        {
            "key": rng.choice(["hot", "hot", None, f"cool {rng.randrange(30)}"]),
            "at": (event_time := rng.choice([5, rng.randrange(-10, 20)])),
            "number": number,
            "value": (
                None if 0 <= event_time < 10 and number % 25 else rng.randrange(-9, 99)
            ),
        }
        for number in range(count)
    ]


def group_sorted_by_key(rows: list[dict]) -> dict:
    by_key = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["at"], row["number"])):
        by_key[row["key"]].append(row)
    return by_key


def largest_task_share(df: DataFrame) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def one_hot_key(spark):
    """Yield 60,000 rows, two thirds sharing a key and time, using 32 fixed shuffle partitions."""
    conf = {
        ROWS_PER_TASK: "500",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    is_hot = F.col("id") % 3 > 0
    with settings(spark, conf):
        yield spark.range(60_000, numPartitions=8).select(
            F.when(is_hot, 0).otherwise(F.col("id")).alias("key"),
            F.when(is_hot, 0).otherwise(F.col("id")).alias("at"),
            F.col("id").alias("number"),
        )


def test_first_and_last_per_key_return_complete_rows(spark):
    rows = events(1)
    for select_row, index in ((first_per_key, 0), (last_per_key, -1)):
        result_df = select_row(
            make_dataframe(spark, EVENTS, rows), ["key"], ORDER_COLUMNS, n=F.count("*")
        )
        assert {row["key"]: row for row in records(result_df)} == {
            key: group[index] | {"n": len(group)}
            for key, group in group_sorted_by_key(rows).items()
        }


@pytest.mark.parametrize("seed", [1, 2])
def test_timeline_operations_match_python_reference(spark, seed):
    rows, expected = events(seed), {}
    for group in group_sorted_by_key(rows).values():
        seen = []
        all_values = [row["value"] for row in group if row["value"] is not None]
        for row in group:
            previous = seen[-1] if seen else None
            seen += [row["value"]] if row["value"] is not None else []
            running_values = (sum(seen), seen[-1]) if seen else (None, None)
            expected[row["number"]] = (
                *running_values,
                previous,
                sum(all_values) if all_values else None,
            )
    value = F.col("value")
    timeline = Timeline.of(make_dataframe(spark, EVENTS, rows), ["key"], ORDER_COLUMNS)
    result = (
        timeline.running_sum(a=value)
        .last_known(b=value)
        .previous(c=value)
        .total(d=value)
    )
    assert {
        row[0]: row[1:] for row in to_sorted_tuples(result.rows, "number", *"abcd")
    } == expected


def test_as_of_join_matches_latest_version_at_or_before_each_row(spark):
    left, expected = events(3), {}
    right = left[::4] + [row | {"number": -row["number"] - 1} for row in events(4)]
    for row in left:
        expected[row["number"]] = (None, None)
        for version in group_sorted_by_key(right)[row["key"]]:
            if (version["at"], version["number"]) <= (row["at"], row["number"]):
                expected[row["number"]] = (version["number"], version["value"])
    joined_df = as_of_join(
        make_dataframe(spark, EVENTS, left),
        make_dataframe(spark, EVENTS, right),
        ["key"],
        ORDER_COLUMNS,
        {"version": "number", "version_value": "value"},
    )
    actual = to_sorted_tuples(joined_df, "number", "version", "version_value")
    assert {row[0]: row[1:] for row in actual} == expected


def test_running_total_accumulates_across_bands(spark):
    df = spark.range(-20, 50)
    totals_df = running_total(
        df, "total", F.col("id"), F.floor(F.col("id") / 7), ["id"]
    )
    assert to_sorted_tuples(totals_df) == [
        (i, sum(range(-20, i + 1))) for i in range(-20, 50)
    ]


def test_exact_quantiles(spark):
    rows = events(5)
    quantiles = {"low": Fraction(1, 4), "middle": Fraction(1, 2), "top": Fraction(1)}
    expected = {}
    for key, group in group_sorted_by_key(rows).items():
        if values := sorted(row["value"] for row in group if row["value"] is not None):
            n = len(values)
            expected[key] = (
                n,
                values[(n + 3) // 4 - 1],
                values[(n + 1) // 2 - 1],
                values[-1],
            )
    actual = to_sorted_tuples(
        exact_quantiles(
            make_dataframe(spark, EVENTS, rows), ["key"], "value", quantiles
        )
    )
    assert {row[0]: row[1:] for row in actual} == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_equi_join(spark, how, nulls_match):
    fact_df = make_dataframe(spark, EVENTS, events(6) + events(6)[:1] * 50)
    dim_df = fact_df.filter(~F.col("key").eqNullSafe("cool 3")).groupBy("key").count()
    assert find_hot_keys(fact_df, ["key"])
    assert_same_rows(
        join_dimension(fact_df, dim_df, ["key"], how, nulls_match=nulls_match),
        equi_join(fact_df, dim_df, ["key"], how, nulls_match),
    )


def test_fan_out_matches_inner_join(spark):
    left_df = make_dataframe(spark, EVENTS, events(7, 120)).select("key", "at")
    right_df = make_dataframe(spark, EVENTS, events(8, 40)).select("key", "value")
    assert_same_rows(fan_out(left_df, right_df, "key"), left_df.join(right_df, "key"))


def test_join_dimension_spreads_hot_key_across_partitions(one_hot_key):
    dim_df = one_hot_key.groupBy("key").count().withColumnRenamed("count", "rows")
    assert largest_task_share(one_hot_key.join(dim_df, "key")) > 0.6
    assert largest_task_share(join_dimension(one_hot_key, dim_df, ["key"])) < 0.15


def test_salting_is_deterministic_across_task_retries(one_hot_key):
    dim_df = one_hot_key.groupBy("key").count().withColumnRenamed("count", "rows")

    def get_partition_assignments(attempt: int) -> DataFrame:
        """Map rows to partitions, varying row order and float rounding as a task retry might."""
        fact_df = one_hot_key.sortWithinPartitions(F.rand(attempt))
        fact_df = fact_df.withColumn("sum", F.lit(1.0 + attempt * 1e-15))
        joined_df = join_dimension(fact_df, dim_df, ["key"], skew_of=one_hot_key)
        return joined_df.select("number", F.spark_partition_id().alias("task"))

    assert_same_rows(get_partition_assignments(1), get_partition_assignments(2))


def test_timeline_spreads_hot_key_across_partitions(one_hot_key):
    numbered_df = (
        Timeline.of(one_hot_key, ["key"], ORDER_COLUMNS)
        .running_sum(position=F.lit(1))
        .rows
    )
    assert largest_task_share(numbered_df.filter(F.col("position") > 0)) < 0.15
    stats_df = numbered_df.filter("key = 0").agg(
        F.count_distinct("position"), F.max("position")
    )
    assert tuple(stats_df.first()) == (40_001, 40_001)


def test_fan_out_spreads_hot_key_across_partitions(one_hot_key):
    df = one_hot_key.filter(F.col("number") < 900).select("key", "number")
    pairs_df = fan_out(df, df.withColumnRenamed("number", "other"), "key")
    assert largest_task_share(pairs_df) < 0.15


def test_fan_out_spreads_medium_frequency_keys_across_partitions(spark):
    df = spark.range(2_000, numPartitions=1).select(
        (F.col("id") % 100).alias("key"), "id"
    )
    with settings(spark, {ROWS_PER_TASK: "500"}):
        pairs_df = fan_out(df, df.withColumnRenamed("id", "other"), "key")
        assert largest_task_share(pairs_df) < 0.3


def test_rows_are_repeated_across_chunks(spark):
    counts_df = (
        spark.range(1).select(F.posexplode(F.lit([0, 1, 8, 9, 100]))).toDF("id", "n")
    )
    assert Counter(to_sorted_tuples(repeat_rows(counts_df, "n"))) == {
        (1,): 1,
        (2,): 8,
        (3,): 9,
        (4,): 100,
    }


def test_salting_supports_complex_column_types(spark):
    complex_cols = [
        F.create_map("id", "id").alias("map"),
        F.parse_json(F.lit("[1]")).alias("variant"),
    ]
    fact_df = spark.range(200).select(
        (F.col("id") % 2).alias("key"),
        F.struct("id", *complex_cols).alias("a.b"),
        F.array(complex_cols[0]),
    )
    dim_df = spark.range(2).toDF("key").withColumn("found", F.lit(True))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined_df = join_dimension(fact_df.coalesce(1), dim_df, ["key"]).select(
            "*", F.spark_partition_id()
        )
        partition_sizes = Counter(row[-1] for row in joined_df.collect())
    assert partition_sizes.total() == 200 and max(partition_sizes.values()) < 100


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(9).sample(range(-50, 250), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1_200, n) for n in range(1_000, 1_100)),
        (7_000, 7_000),
    ]
    table = Table.of("edges", a=LONG, b=LONG)
    components_df = connected_components(
        make_dataframe(spark, table, [{"a": a, "b": b} for a, b in edges * 2])
    )
    star = [(n, 1_000) for n in [*range(1_001, 1_100), 1_200]]
    assert to_sorted_tuples(components_df) == [(n, -50) for n in range(-49, 250)] + star


def test_page_rank_converges_with_dangling_nodes_and_cycle(spark):
    rng = random.Random(10)
    weights = np.zeros((16, 16))
    for a, b in [
        *((a, b) for a, b in permutations(range(12), 2) if a < 10),
        (14, 15),
        (15, 14),
    ]:
        weights[a, b] = rng.randint(1, 5)
    table = Table.of("edges", source=LONG, target=LONG, weight=LONG)
    edges = [
        dict(zip(table.columns, (a, b, int(weights[a, b]))))
        for a, b in np.argwhere(weights)
    ]
    ranks_df = page_rank(
        spark.range(16).toDF("node"), make_dataframe(spark, table, edges), 0.5, 1e-7
    )
    scores = dict(to_sorted_tuples(ranks_df))
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(16) - 0.5 * transition_matrix.T, np.full(16, 0.5 / 16)
    )
    assert sum(abs(scores[node] - expected[node]) for node in range(16)) <= 1e-7


def test_k_means_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_STEPS", 2)
    with pytest.raises(RuntimeError, match="did not settle"):
        kmeans.k_means(spark.range(100), [F.col("id").cast("double")], [(0.0,), (1.0,)])


@pytest.mark.parametrize("items_per_tile", [4, 100])
def test_cooccurrence_counts_are_exact_across_tiles_and_shards(spark, items_per_tile):
    rng = random.Random(11)
    baskets = {
        owner: rng.sample(range(-3, 17), rng.choice([1, 2, 5])) for owner in range(60)
    }
    baskets[60] = list(range(-3, 17))
    rows = [
        {"owner": owner, "item": item}
        for owner, items in baskets.items()
        for item in items
    ]
    owner_items_df = make_dataframe(
        spark, Table.of("holdings", owner=LONG, item=LONG), rows
    )
    expected = Counter(
        pair for items in baskets.values() for pair in permutations(items, 2)
    )
    actual = to_sorted_tuples(
        count_cooccurrences(owner_items_df, len(rows), 20, items_per_tile)
    )
    assert actual == sorted((*pair, count) for pair, count in expected.items())


def test_cooccurrences_are_counted_in_parallel_without_truncating_largest_basket(spark):
    rows = [
        {"owner": owner, "item": owner % 7 + i}
        for owner in range(1, 400)
        for i in (0, 1)
    ]
    rows += [{"owner": 0, "item": item} for item in range(300)]
    owner_items_df = make_dataframe(
        spark, Table.of("holdings", owner=LONG, item=LONG), rows
    )
    counts_df = count_cooccurrences(owner_items_df, len(rows), 300)
    assert counts_df.agg(F.count("*"), F.sum("shared")).first() == (
        300 * 299,
        300 * 299 + 2 * 399,
    )
    plan = counts_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    num_partitions = re.search(
        r"hashpartitioning\(tile.*, (\d+)\), REPARTITION_BY_NUM", plan
    )[1]
    assert int(num_partitions) >= spark.sparkContext.defaultParallelism
