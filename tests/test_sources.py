"""Test schema validation, and JDBC reads and writes against an embedded database."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from orderloom.schemas import INSTANT, LONG, MART_ORDERS, STAGING_ORDERS, Table
from orderloom.sources.database import Database
from orderloom.sources.tables import SchemaMismatch, read_validated, read_table
from orderloom.staging import checks
from tests.support import assert_same_rows, make_dataframe, to_sorted_tuples, utc

NUMBERS = Table.of("numbers", n=LONG)


@pytest.mark.parametrize(
    "drift",
    [
        lambda df: df.drop("status"),
        lambda df: df.withColumn("channel", F.lit("app")),
        lambda df: df.withColumn("price", F.col("price").cast("double")),
    ],
)
def test_schema_drift_is_rejected(spark, odd_data, tmp_path, drift):
    drift(read_table(spark, odd_data, STAGING_ORDERS)).write.parquet(
        str(tmp_path / "staged")
    )
    with pytest.raises(SchemaMismatch):
        read_validated(spark, str(tmp_path / "staged"), STAGING_ORDERS)


def test_union_of_accepted_and_rejected_rows_equals_input(spark, odd_data, store):
    staged_df = read_table(spark, odd_data, STAGING_ORDERS)
    with store.transaction() as transaction:
        checks.validate(transaction, staged_df)
    rejected_df = store.read(checks.REJECTED).drop("reasons")
    assert_same_rows(store.read(checks.ACCEPTED).union(rejected_df), staged_df)


@pytest.mark.parametrize(
    "numbers",
    [
        [*range(1_000, 1_800), 0, 10**15],
        [*range(-400, 400), -(2**63), 2**63 - 1, None],
        [2**power + offset for power in range(20, 60) for offset in range(20)],
    ],
)
def test_partitioned_read_is_complete_and_balanced_with_skewed_keys(
    spark, database, numbers
):
    df = make_dataframe(spark, NUMBERS, [{"n": n} for n in numbers])
    database.append(NUMBERS, df)
    result_df = database.read(NUMBERS, split_by="n")
    assert_same_rows(result_df, df)
    sizes = [
        row["count"]
        for row in result_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(sizes) <= 1.5 * len(numbers) / database.connections


def test_timestamps_round_trip_across_dst_transitions(spark, database):
    table = Table.of("times", at=INSTANT)
    timestamps = [
        "2025-11-02 05:30",
        "2025-11-02 06:30",
        "2025-03-09 02:30:00.000001",
        "1500-03-01",
    ]
    df = make_dataframe(
        spark, table, [{"at": utc(timestamp)} for timestamp in timestamps] + [{}]
    )
    timezone_cls = getattr(spark._jvm, "java.util.TimeZone")
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone("America/New_York"))
    try:
        database.append(table, df)
        assert_same_rows(database.read(table, split_by="at"), df)
        assert database.newest(table, "at") == utc("2025-11-02 06:30")
    finally:
        timezone_cls.setDefault(original_timezone)


def test_append_reuses_existing_timestamp_column(spark, database):
    table = Table.of("times", at=INSTANT)
    df = make_dataframe(spark, table, [{"at": utc("2025-01-02 03:04:05.000006")}])
    df.write.jdbc(database.url, table.name)
    database.append(table, df)
    assert_same_rows(database.read(table), df.union(df))


def test_task_retries_after_commit_do_not_duplicate_rows(spark, database, monkeypatch):
    original_save = Database._save

    def save_twice(self, df, name, mode):
        for _ in range(2 if mode == "append" else 1):
            original_save(self, df, name, mode)

    monkeypatch.setattr(Database, "_save", save_twice)
    df = make_dataframe(
        spark, NUMBERS, [{"n": n % 20} for n in range(100)]
    ).repartition(3)
    database.append(NUMBERS, df)
    assert_same_rows(database.read(NUMBERS), df)


def test_multi_table_append_rolls_back_on_failure(spark, database):
    df = make_dataframe(spark, NUMBERS, [{"n": 1}, {"n": 1}])
    unique_table = NUMBERS.named("distinct_numbers")
    with database._transaction() as execute:
        execute(f'CREATE TABLE {unique_table.name} ("n" BIGINT PRIMARY KEY)')
    with pytest.raises(Exception, match="duplicate key"):
        database.append_together([(NUMBERS, df), (unique_table, df)])
    assert database.read(NUMBERS).isEmpty()
    tables_df = database._query(
        "SELECT TABLENAME FROM SYS.SYSTABLES WHERE TABLETYPE = 'T'"
    )
    assert to_sorted_tuples(tables_df) == [("DISTINCT_NUMBERS",), ("NUMBERS",)]


def test_in_memory_database_is_dropped_on_exit(spark):
    with Database.of_session(spark) as database:
        database.create(NUMBERS)
    with pytest.raises(Exception, match="not found"):
        database._connect()


def test_database_repr_hides_credentials(spark):
    # The URL and passwords are dummy test values.
    database = Database(
        spark, "jdbc:postgresql://db/shop?password=one", {"password": "two"}
    )
    assert "one" not in repr(database) and "two" not in repr(database)
