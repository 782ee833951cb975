"""Read and write relational database tables over JDBC.

Spark tasks never write directly to a target table. They load a staging table, and a single database
transaction then copies each row exactly once, so writes are atomic and task retries add no duplicates.

New tables store timestamps as epoch microseconds, because JDBC converts SQL timestamps through the
JVM time zone, where the repeated hour at the end of DST is ambiguous. Timestamp columns in existing
tables are used as is; make them time zone aware, or run the JVMs in UTC.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager, suppress
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from orderloom.concurrency import run_concurrently
from orderloom.functions.clock import newest
from orderloom.operators.keysets import collect_distinct_keys, filter_by_keys
from orderloom.schemas import HASH_KEYS, INSTANT, LONG, Table
from orderloom.session import is_local_session
from orderloom.sources.files import unique_name
from orderloom.sources.literals import create_literal_df
from orderloom.sources.scratch import materialize, scratch_scope

JDBC_URL = "spark.orderloom.jdbc.url"

_BUCKETS_PER_PROBE = 256
_ROW, _TAG = "work_row", "work_tag"
# Some databases map Spark strings to CLOBs, which they cannot compare or index.
_KEY_TYPE = "VARCHAR(255)"


class KeyRange(NamedTuple):
    low: int
    high: int
    rows: int


@dataclass(frozen=True)
class Database:
    """A database client built from a JDBC URL and Spark ``options``. Never persists credentials."""

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    @contextmanager
    def of_session(cls, spark: SparkSession) -> Iterator[Database]:
        """Yield the database configured by ``spark.orderloom.jdbc.url``.

        A local session without that setting gets a new in-memory Derby database. It opens no
        port, is private to the process, and is dropped when the context exits.
        """
        if url := spark.conf.get(JDBC_URL, None):
            yield cls(spark, url)
            return
        if not is_local_session(spark):
            raise RuntimeError(
                f"set {JDBC_URL} to a database that every executor can reach"
            )
        system = getattr(spark._jvm, "java.lang.System")
        system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        url = f"jdbc:derby:memory:orderloom{unique_name()}"
        cls(spark, f"{url};create=true")._connect().close()
        try:
            yield cls(spark, url)
        finally:
            # Derby raises an exception even when the drop succeeds.
            with suppress(Py4JJavaError):
                cls(spark, f"{url};drop=true")._connect()

    def has(self, table: Table) -> bool:
        connection = self._connect()
        try:
            connection.createStatement().executeQuery(
                f"SELECT 1 FROM {table.name} t WHERE 1 = 0"
            )
        except Py4JJavaError:
            return False
        finally:
            connection.close()
        return True

    def create(self, table: Table) -> None:
        """Create the table if it does not exist."""
        if not self.has(table):
            empty_df = create_literal_df(self.spark, table.schema)
            casts = {
                c.name: _cast_for_write(F.col(c.name), c.dataType, LONG)
                for c in table.schema
            }
            self._save(empty_df.withColumns(casts), table.name, "ignore")

    def index(self, table: Table, *columns: str) -> None:
        """Create a separate index on each column."""
        identifiers = self.column_names(table)
        with self._transaction() as execute:
            for column in columns:
                execute(
                    f"CREATE INDEX index_{unique_name()} ON {table.name} ({identifiers[column]})"
                )

    def column_names(self, table: Table) -> dict[str, str]:
        """Map each declared column to its quoted SQL identifier, matching case-insensitively."""
        db_names = {name.lower(): name for name in self._raw(table).columns}
        return {name: self._quoted(db_names[name.lower()]) for name in table.columns}

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows atomically and exactly once, creating the table if needed."""
        self.append_together([(table, rows)])

    def append_together(self, batches: Sequence[tuple[Table, DataFrame]]) -> None:
        """Append to multiple tables in one transaction."""
        with self._work_tables(
            batches
        ) as staging_tables, self._transaction() as execute:
            for (table, _), staging_table in zip(batches, staging_tables):
                if staging_table:
                    execute(self._copy_statement(table, staging_table))

    def insert_if_absent(
        self,
        inserts: Sequence[tuple[Table, DataFrame, str]],
        deletions: Sequence[tuple[Table, DataFrame]] = (),
    ) -> dict[str, int]:
        """Insert rows with new keys and apply ``deletions`` in one transaction.

        Each insert specifies a key column, which must be unique within its rows. Keys are matched
        in the database with one ``MERGE`` per table. Return the affected row count per table.
        """
        delete_batches = [
            (Table(table.name, keys_df.schema), keys_df) for table, keys_df in deletions
        ]
        batches = [*(insert[:2] for insert in inserts), *delete_batches]
        builders = [partial(self._merge_statement, key=key) for _, _, key in inserts]
        builders += [self._delete_statement] * len(delete_batches)
        with self._work_tables(batches) as staging_tables:
            statements = [
                (table.name, staging_table and build_sql(table, staging_table))
                for (table, _), build_sql, staging_table in zip(
                    batches, builders, staging_tables
                )
            ]
            counts = Counter()
            with self._transaction() as execute:
                for name, statement in statements:
                    counts[name] += execute(statement) if statement else 0
        return dict(counts)

    def refill(self, table: Table, rows: DataFrame) -> int:
        """Atomically overwrite a table's rows, preserving its definition and grants.

        Return the number of rows inserted. Empty input leaves the table unchanged.
        """
        with self._work_table(
            table, rows
        ) as staging_table, self._transaction() as execute:
            if not staging_table:
                return 0
            execute(f"DELETE FROM {table.name}")
            return execute(self._copy_statement(table, staging_table))

    def delete(self, table: Table, keys_df: DataFrame) -> int:
        """Delete rows matching the single-column ``keys_df`` and return the number deleted."""
        return self.insert_if_absent([], [(table, keys_df)])[table.name]

    def read(self, table: Table, split_by: str | None = None) -> DataFrame:
        """Read a table, optionally in balanced partitions on the numeric column ``split_by``.

        Spark's built-in JDBC partitioning uses equal strides, so one outlier can skew nearly all
        rows into a single partition. These bounds are based on row counts from the database.
        Timestamps stored as epoch microseconds count as numeric.
        """
        key = split_by and self.column_names(table)[split_by]
        return _cast_to_schema(
            self._raw(table, key and self._balanced_predicates(table, key)), table
        )

    def read_dealt(
        self,
        table: Table,
        id_col: str,
        time_range: tuple[str, datetime, datetime] | None = None,
    ) -> DataFrame:
        """Read in parallel using modulo partitioning on a sequential ID, with no probe queries.

        As in ``read_matching``, the table name may be a parenthesized subquery. A ``time_range``
        of ``(column, start, end)`` pushes the filter ``start < column <= end`` down to the
        database.
        """
        remainder = f"ABS(MOD(COALESCE({self.column_names(table)[id_col]}, 0), {self.connections}))"
        df = self._raw(
            table,
            [f"{remainder} = {partition}" for partition in range(self.connections)],
        )
        if time_range:
            time_col = time_range[0]
            stored_type = _types_by_name(df)[time_range[0].lower()]
            start, end = (
                _cast_for_write(F.lit(ts), INSTANT, stored_type)
                for ts in time_range[1:]
            )
            df = df.filter((F.col(time_col) > start) & (F.col(time_col) <= end))
        return _cast_to_schema(df, table)

    def read_matching(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read rows matching the single-column ``keys_df``, filtering in the database.

        Small key sets are inlined in the query and need only read access. Larger ones are loaded
        into a staging table and joined in the database.
        """
        (key,) = keys_df.columns
        if (key_values := collect_distinct_keys(keys_df, key)) is not None:
            return filter_by_keys(self.read(table), key, key_values)
        with self._work_table(
            Table(table.name, keys_df.schema), keys_df.dropna().distinct()
        ) as staging_table:
            self.index(Table(staging_table, keys_df.schema), key)
            condition = key_equality_sql(
                key, f"r.{self.column_names(table)[key]}", f"w.{self._quoted(key)}"
            )
            joined = table.with_columns(**{_ROW: LONG}).named(
                f"(SELECT r.*, w.{self._quoted(_ROW)} FROM {staging_table} w JOIN {table.name} r ON {condition})"
            )
            return materialize(self.read_dealt(joined, _ROW).drop(_ROW)).rows

    def newest(self, table: Table, column: str) -> datetime | None:
        """Return a column's latest timestamp, computed in the database to transfer only one row."""
        identifier = self.column_names(table)[column]
        max_df = self._query(f"SELECT MAX({identifier}) AS newest FROM {table.name}")
        timestamp = _cast_for_read("newest", INSTANT, _types_by_name(max_df))
        return newest(max_df.select(timestamp), "newest")

    def total(self, table: Table, column: str) -> Any:
        """Return a column's sum, computed in the database, or None if it has no values."""
        identifier = self.column_names(table)[column]
        return self._query(
            f"SELECT SUM({identifier}) AS total FROM {table.name}"
        ).first()[0]

    @contextmanager
    def _work_tables(
        self, batches: Sequence[tuple[Table, DataFrame]]
    ) -> Iterator[list]:
        """Load one ``_work_table`` per batch concurrently and yield the results."""
        with ExitStack() as stack:
            loaders = [
                partial(stack.enter_context, self._work_table(*batch))
                for batch in batches
            ]
            yield run_concurrently(self.spark, *loaders)

    @contextmanager
    def _work_table(self, table: Table, rows: DataFrame) -> Iterator[str | None]:
        """Stage each row exactly once and yield the staging table name, or None for empty input."""
        staging_table = Table.of(f"work_{unique_name()}")
        try:
            yield (
                staging_table.name
                if self._fill(staging_table.name, table, rows)
                else None
            )
        finally:
            if self.has(staging_table):
                with self._transaction() as execute:
                    execute(f"DROP TABLE {staging_table.name}")

    def _fill(self, staging_table: str, table: Table, rows: DataFrame) -> int:
        with scratch_scope():
            numbered_df = rows.select(
                *table.columns, F.monotonically_increasing_id().alias(_ROW)
            )
            materialized = materialize(numbered_df)
            self.create(table)
            if not materialized.count:
                return 0
            stored_types = _types_by_name(self._raw(table))
            casts = {
                c.name: _cast_for_write(
                    F.col(c.name), c.dataType, stored_types[c.name.lower()]
                )
                for c in table.schema
            }
            # Unlike Spark's seeded random functions, this differs on every task attempt.
            attempt_tag = F.xxhash64(
                F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID"))
            )
            tagged_df = materialized.rows.withColumns({**casts, _TAG: attempt_tag})
            self._save(tagged_df.limit(0), staging_table, "error")
            self._save(tagged_df, staging_table, "append")
        if (
            self._query(f"SELECT COUNT(*) AS n FROM {staging_table}").first()[0]
            != materialized.count
        ):
            self._drop_repeated_attempts(staging_table)
        return materialized.count

    def _drop_repeated_attempts(self, staging_table: str) -> None:
        id_col = self._quoted(_ROW)
        tag_col = self._quoted(_TAG)
        with self._transaction() as execute:
            execute(
                f"CREATE INDEX {staging_table}_rows ON {staging_table} ({id_col}, {tag_col})"
            )
            execute(
                f"DELETE FROM {staging_table} WHERE EXISTS (SELECT 1 FROM {staging_table} other "
                f"WHERE other.{id_col} = {staging_table}.{id_col} AND other.{tag_col} < {staging_table}.{tag_col})"
            )

    def _copy_statement(self, table: Table, staging_table: str) -> str:
        target_cols = ", ".join(self.column_names(table).values())
        source_cols = ", ".join(map(self._quoted, table.columns))
        return f"INSERT INTO {table.name} ({target_cols}) SELECT {source_cols} FROM {staging_table}"

    def _merge_statement(self, table: Table, staging_table: str, key: str) -> str:
        identifiers = self.column_names(table)
        condition = key_equality_sql(
            key, f"t.{identifiers[key]}", f"w.{self._quoted(key)}"
        )
        values = ", ".join(f"w.{self._quoted(name)}" for name in identifiers)
        return (
            f"MERGE INTO {table.name} t USING {staging_table} w ON ({condition}) "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(identifiers.values())}) VALUES ({values})"
        )

    def _delete_statement(self, table: Table, staging_table: str) -> str:
        (key,) = table.columns
        self.index(table.named(staging_table), key)
        return (
            f"DELETE FROM {table.name} WHERE {self.column_names(table)[key]} "
            f"IN (SELECT {self._quoted(key)} FROM {staging_table})"
        )

    @contextmanager
    def _transaction(self) -> Iterator[Callable[[str], int]]:
        """Open a transaction and yield a function that runs SQL and returns its row count."""
        connection = self._connect()
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement().executeUpdate
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _connect(self) -> Any:
        jvm = self.spark._jvm
        properties = getattr(jvm, "java.util.Properties")()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        return getattr(jvm, "java.sql.DriverManager").getConnection(
            self.url, properties
        )

    def _balanced_predicates(self, table: Table, key: str) -> list[str] | None:
        """Build partition predicates matching each row once, including null or out-of-range keys."""
        (full_range,) = self._ranges(f"SELECT {key} AS k FROM {table.name}", "")
        rows_per_partition = full_range.rows / self.connections
        bounds, cumulative_rows = [], 0
        for key_range in self._refine(table, key, full_range, rows_per_partition / 4):
            if cumulative_rows and cumulative_rows >= rows_per_partition * (
                len(bounds) + 1
            ):
                bounds.append(key_range.low)
            cumulative_rows += key_range.rows
        if not bounds:
            return None
        inner = [
            f"{key} >= {low} AND {key} < {high}"
            for low, high in zip(bounds, bounds[1:])
        ]
        return [
            f"{key} < {bounds[0]} OR {key} IS NULL",
            *inner,
            f"{key} >= {bounds[-1]}",
        ]

    def _refine(
        self, table: Table, key: str, key_range: KeyRange, max_rows: float
    ) -> Iterator[KeyRange]:
        """Recursively split a key range until each subrange has at most ``max_rows`` or one key."""
        if key_range.rows <= max_rows or key_range.low == key_range.high:
            yield key_range
            return
        width = (key_range.high - key_range.low) // _BUCKETS_PER_PROBE + 1
        bucket_query = (
            f"SELECT {key} AS k, {key} - MOD({key}, {width}) AS bucket FROM {table.name} "
            f"WHERE {key} BETWEEN {key_range.low} AND {key_range.high}"
        )
        for subrange in sorted(self._ranges(bucket_query, "GROUP BY bucket")):
            yield from self._refine(table, key, subrange, max_rows)

    def _ranges(self, key_query: str, group_by: str) -> list[KeyRange]:
        stats_df = self._query(
            f"SELECT MIN(k) AS low, MAX(k) AS high, COUNT(k) AS n FROM ({key_query}) t {group_by}"
        )
        ranges_df = stats_df.select(
            *[F.col(name).cast(LONG) for name in stats_df.columns]
        )
        return [KeyRange(*row) for row in ranges_df.collect()]

    def _raw(self, table: Table, predicates: list[str] | None = None) -> DataFrame:
        """Read a table with its database column names and types, one partition per predicate."""
        return self._reader().jdbc(self.url, f"{table.name} t", predicates=predicates)

    def _query(self, query: str) -> DataFrame:
        return self._reader().format("jdbc").options(url=self.url, query=query).load()

    def _quoted(self, column: str) -> str:
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.url).quoteIdentifier(column)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.options(**{"fetchsize": "10000", **self.options})

    def _save(self, rows: DataFrame, table_name: str, mode: str) -> None:
        options = {
            "batchsize": "10000",
            "numPartitions": str(self.connections),
            **self.options,
        }
        if key_types := [
            f"{name} {_KEY_TYPE}" for name in rows.columns if name in HASH_KEYS
        ]:
            options["createTableColumnTypes"] = ", ".join(key_types)
        # A new table's columns must be nullable even if this DataFrame's columns are not.
        nullable_cols = [
            F.when(F.isnotnull(c), F.col(c)).alias(c) for c in rows.columns
        ]
        writer = rows.select(nullable_cols).write.format("jdbc").mode(mode)
        writer.options(url=self.url, dbtable=table_name, **options).save()


def key_equality_sql(key: str, left: str, right: str) -> str:
    """Build a key equality predicate, checking hash key lengths as SQL ignores trailing spaces."""
    length_check = f" AND LENGTH({left}) = LENGTH({right})" if key in HASH_KEYS else ""
    return f"{left} = {right}{length_check}"


def _types_by_name(rows: DataFrame) -> dict[str, DataType]:
    return {column.name.lower(): column.dataType for column in rows.schema}


def _cast_to_schema(raw_df: DataFrame, table: Table) -> DataFrame:
    stored_types = _types_by_name(raw_df)
    return raw_df.select(
        [_cast_for_read(c.name, c.dataType, stored_types) for c in table.schema]
    )


def _cast_for_write(
    value: Column, declared_type: DataType, stored_type: DataType
) -> Column:
    is_epoch_micros = declared_type == INSTANT and isinstance(stored_type, NumericType)
    return F.unix_micros(value) if is_epoch_micros else value.cast(declared_type)


def _cast_for_read(
    name: str, declared_type: DataType, stored_types: Mapping[str, DataType]
) -> Column:
    if declared_type == stored_types[name.lower()]:
        # Even a no-op cast would prevent predicate pushdown on a VARCHAR column.
        return F.col(name).alias(name)
    if declared_type == INSTANT and isinstance(stored_types[name.lower()], NumericType):
        return F.timestamp_micros(F.col(name).cast(LONG)).alias(name)
    return F.col(name).cast(declared_type).alias(name)
