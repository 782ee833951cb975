"""Test helpers for building data directories, querying them with DuckDB and comparing rows."""

from __future__ import annotations

import hashlib
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path
from typing import Any, NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom import schemas
from orderloom.schemas import Table
from orderloom.session import ROWS_PER_TASK

INPUT_TABLES = (
    schemas.STAGING_ORDERS,
    *schemas.VAULT_TABLES,
    schemas.MART_ORDERS,
    schemas.ARCHIVE_LINES,
    schemas.HISTORY_REQUESTS,
)

# Disable automatic broadcast joins and lower the hot-key threshold to a few rows, so that
# small tables exercise the same code paths as very large ones.
LARGE_SCALE_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1", ROWS_PER_TASK: "8"}


def get_input_data_dir(scale: str) -> str:
    if not (data_root := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(data_root) / scale)


def utc(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp).replace(tzinfo=timezone.utc)


def md5(business_key: Any) -> str:
    return hashlib.md5(f"{business_key}".encode()).hexdigest()


def make_arrow_table(table: Table, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build an Arrow table from dicts, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), schema=to_arrow_schema(table.schema))


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_data_folder(data_dir: Path, **rows: list[Mapping[str, Any]]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        arrow_table = make_arrow_table(table, rows.get(table.name, []))
        pq.write_table(arrow_table, data_dir / f"{table.name}.parquet")
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            path = Path(data_dir) / f"{table.name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table.name} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def read_table_rows(data_dir: str, table_name: str) -> list[dict[str, Any]]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def records(rows: DataFrame | pa.Table) -> list[dict[str, Any]]:
    return _as_arrow(rows).to_pylist()


def to_sorted_tuples(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by value."""
    tuples = [tuple(row[name] for name in columns or row) for row in records(rows)]
    return sorted(tuples, key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and allowing a float tolerance."""
    actual_table = _as_arrow(actual)
    expected_table = _as_arrow(expected)
    assert actual_table.column_names == expected_table.column_names
    assert actual_table.num_rows == expected_table.num_rows
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual_table), to_sorted_tuples(expected_table)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


class Scan(NamedTuple):
    text: str
    rows: int
    files: int | None
    is_exchanged_before_a_join: bool


def get_table_scans(collected_df: DataFrame, table: Table) -> list[Scan]:
    """Return Spark's metrics for each scan of a table. The DataFrame must have just been collected."""

    def count_scanned_files(node: Any) -> int:
        partitions = node.inputRDD().filePartitions()
        splits = [
            split
            for i in range(partitions.size())
            for split in partitions.apply(i).files()
        ]
        return len({split.urlEncodedPath() for split in splits})

    def walk(node: Any, is_exchanged: bool) -> Iterator[Scan]:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan(), is_exchanged)
        elif name.endswith("QueryStage"):
            yield from walk(node.plan(), is_exchanged)
        elif name.startswith("Scan") and table.name in (text := node.simpleString(100)):
            num_rows = node.metrics().apply("numOutputRows").value()
            yield Scan(
                text,
                num_rows,
                None if "JDBC" in name else count_scanned_files(node),
                is_exchanged,
            )
        is_exchanged = "Exchange" in name or (is_exchanged and "Join" not in name)
        for i in range(children.size()):
            yield from walk(children.apply(i), is_exchanged)

    return list(walk(collected_df._jdf.queryExecution().executedPlan(), False))


def _as_arrow(rows: DataFrame | pa.Table) -> pa.Table:
    return rows if isinstance(rows, pa.Table) else rows.toArrow()


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return got == wanted and type(got) is type(wanted)


def _sort_key(row: tuple) -> tuple:
    def to_string(value: Any) -> str:
        if isinstance(value, datetime):
            return value.astimezone(timezone.utc).isoformat()
        return repr(value)

    def to_key(value: Any) -> tuple:
        if isinstance(value, (int, float, Decimal)):
            return 1, value
        return (0, 0) if value is None else (2, to_string(value))

    non_floats = [value for value in row if not isinstance(value, float)]
    return [to_key(value) for value in non_floats], [
        value for value in row if isinstance(value, float)
    ]
