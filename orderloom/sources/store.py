"""A file-based table store with atomic multi-table commits.

Plain Parquet has no transactions, but a vault load writes five tables and a stream may replay a
batch. Data is therefore always written to new directories, and only becomes visible once a
versioned manifest listing every table's directories is committed::

    <root>/_commits/000000000007.json
    <root>/hub_users/<unique name>/part-....parquet

A failed job leaves the previous snapshot readable, and readers are isolated from writers.
A store supports one writer at a time; a concurrent writer fails on commit.
"""

from __future__ import annotations

import json
import logging
import math
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from copy import deepcopy
from typing import Any, NotRequired, TypedDict
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.picks import last_per_key
from orderloom.operators.sizing import TARGET_FILE_BYTES, file_count
from orderloom.schemas import LONG, Table
from orderloom.sources.clustering import Layout, StoredTable, write_clustered
from orderloom.sources.files import (
    Location,
    Written,
    read_files,
    read_with_merged_schema,
    unique_name,
    write_new,
)
from orderloom.sources.scratch import new_scratch_path
from orderloom.sources.tables import table_path

# This many directories below the target file size trigger compaction on a table's next append.
MAX_SMALL_FOLDERS = 32
# Clustering pays off when loads are small relative to the table, so defer it until unclustered data
# reaches both the target file size and this multiple of the latest load's size.
_LOADS_PER_CLUSTERING = 8

_VERSION_COLUMN = "_store_version"
_ADOPTED = "adopted"

log = logging.getLogger(__name__)


class ConcurrentWrite(RuntimeError):
    """Another writer committed to the store first."""


class TablePart(TypedDict):
    """A manifest entry: a managed directory relative to the root, or external files of unknown size."""

    path: str
    bytes: int | None
    layout: NotRequired[list]


class Snapshot:
    """A store's tables as of one commit, with that commit's JSON metadata in ``facts``."""

    def __init__(self, root: Location, version: int, manifest: Mapping[str, Any]):
        self.root = root
        self.version = version
        self.facts: dict[str, Any] = deepcopy(manifest["facts"])
        self._tables: dict[str, dict[str, TablePart]] = deepcopy(manifest["tables"])

    def folders(self, table: Table) -> list[str]:
        """Return the table's data paths, for tools that read the files directly."""
        return [self._path(part) for part in self._tables.get(table.name, {}).values()]

    def read(self, table: Table) -> DataFrame:
        """Read the table, returning an empty DataFrame if it was never written."""
        spark = self.root.spark
        paths = self.folders(table)
        if not table.key or len(paths) <= 1:
            return read_files(spark, paths, table.schema, table.format)
        versioned_schema = table.with_columns(**{_VERSION_COLUMN: LONG}).schema
        df = read_files(spark, paths, versioned_schema, table.format).fillna(
            {_VERSION_COLUMN: 0}
        )
        return _get_latest_rows(df, table).select(*table.columns)

    def stored(self, table: Table) -> StoredTable:
        """Return the physical table, including superseded rows, for reads with data skipping."""
        parts = self._tables.get(table.name, {}).values()
        clustered = [part for part in parts if "layout" in part]
        return StoredTable(
            table,
            home=self.root / table.name,
            loose_folders=[self._path(part) for part in parts if "layout" not in part],
            clustered_folders=[self._path(part) for part in clustered],
            clustered_bytes=sum(part["bytes"] for part in clustered),
            layout=Layout(*clustered[0]["layout"]) if clustered else None,
        )

    def read_with_files(self, table: Table) -> DataFrame:
        """Read all stored rows, adding each row's source path as a ``file`` column."""
        file_path = F.col("_metadata.file_path") if self.folders(table) else F.lit("")
        return self.stored(table).rows.withColumn("file", file_path)

    def has_adopted(self, table: Table) -> bool:
        """Return whether the table references external files registered with ``adopt``."""
        return any(
            part["bytes"] is None for part in self._tables.get(table.name, {}).values()
        )

    def unused_folders(self) -> list[str]:
        """List orphaned directories that were superseded or never committed.

        The store doesn't delete them: only its owner knows when all readers have finished and
        no transaction is in progress.
        """
        used_paths = self._used_paths()
        used_parents = {path.rpartition("/")[0] for path in used_paths}

        def find_unused(parent: str) -> Iterator[str]:
            for name in sorted((self.root / parent).names()):
                if (folder := f"{parent}/{name}") in used_parents:
                    yield from find_unused(folder)
                elif folder not in used_paths and not name.startswith(("_", ".")):
                    yield (self.root / folder).path

        return [
            folder for table in sorted(self._tables) for folder in find_unused(table)
        ]

    def unused_inputs(self) -> list[str]:
        """List registered external paths whose rows have since been rewritten or replaced."""
        return sorted(set(self.facts.get(_ADOPTED, [])) - self._used_paths())

    def _used_paths(self) -> set[str]:
        return {
            part["path"] for table in self._tables.values() for part in table.values()
        }

    def _path(self, part: TablePart) -> str:
        return (
            part["path"] if part["bytes"] is None else (self.root / part["path"]).path
        )


class Transaction(Snapshot):
    """A pending commit. It reads its own writes, which are invisible to others until committed."""

    def __init__(self, base: Snapshot):
        self._base = {"tables": base._tables, "facts": base.facts}
        super().__init__(base.root, base.version + 1, self._base)

    def append(self, table: Table, rows: DataFrame, **measures: Column) -> Written:
        """Append rows. For a keyed table, this upserts over rows from earlier commits.

        Columns outside the declared schema are also stored, and can be read by declaring them.
        """
        sizes = [
            part["bytes"]
            for part in self._own_parts(table).values()
            if "layout" not in part
        ]
        clustering_threshold = max(
            TARGET_FILE_BYTES, _LOADS_PER_CLUSTERING * sum(sizes[-1:])
        )
        should_cluster = table.is_clustered and sum(sizes) >= clustering_threshold
        if (
            should_cluster
            or sum(size < TARGET_FILE_BYTES for size in sizes) >= MAX_SMALL_FOLDERS
        ):
            self.compact(table, TARGET_FILE_BYTES)
        if table.key:
            rows = rows.withColumn(_VERSION_COLUMN, F.lit(self.version).cast(LONG))
        result = write_new(rows, self.root / table.name, table.format, **measures)
        if result.count:
            self._list(table, unique_name(), result.location)
            log.info("wrote %d rows for %s", result.count, table.name)
        else:
            result.discard()
        return result

    def replace(self, table: Table, rows: DataFrame, **measures: Column) -> Written:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self.clear(table)
        return self.append(table, rows, **measures)

    def clear(self, table: Table) -> None:
        self._tables.get(table.name, {}).clear()

    def replace_partitions(
        self, table: Table, rows: DataFrame, partition_col: str
    ) -> None:
        """Overwrite only the ``<partition_col>=<value>`` partitions present in ``rows``."""
        result = write_new(
            rows, self.root / table.name, table.format, partition_by=partition_col
        )
        for name in result.location.names():
            if name.startswith(f"{partition_col}="):
                self._list(table, name, result.location / name)

    def append_clustered(
        self,
        table: Table,
        rows: DataFrame,
        layout: Layout = Layout(),
        tasks: int | None = None,
    ) -> None:
        """Append rows, bucketed and partitioned by date. An existing layout takes precedence."""
        layout = self.stored(table).layout or layout
        for folder in write_clustered(
            rows, table, self.root / table.name, layout, tasks
        ):
            self._list(table, unique_name(), folder, layout=list(layout))

    def take_out(self, table: Table, files_df: DataFrame) -> DataFrame:
        """Remove directories containing the given files from the manifest and return their rows.

        ``files_df`` has the ``file`` column from ``read_with_files``. The caller is responsible for
        appending the updated rows. Other directories are unchanged.
        """
        spark = self.root.spark
        parts = self._tables.get(table.name, {})
        parents_df = files_df.select(F.regexp_replace("file", "/[^/]*$", "")).distinct()
        affected_dirs = {
            _strip_scheme(unquote(parent)) for (parent,) in parents_df.collect()
        }
        removed_paths = []
        for name, part in list(parts.items()):
            part_path = _strip_scheme(Location(spark, self._path(part)).absolute())
            in_affected_dir = (
                part["bytes"] is None and part_path.rpartition("/")[0] in affected_dirs
            )
            if in_affected_dir or any(
                f"{path}/".startswith(f"{part_path}/") for path in affected_dirs
            ):
                removed_paths.append(self._path(parts.pop(name)))
        return read_files(spark, removed_paths, table.schema, table.format)

    def adopt(self, table: Table, path: str) -> None:
        """Register external files with a table without copying them. They are never modified."""
        uri = Location(self.root.spark, path).absolute()
        self._tables.setdefault(table.name, {})[uri] = TablePart(path=uri, bytes=None)
        self.facts[_ADOPTED] = sorted({*self.facts.get(_ADOPTED, []), uri})

    def compact(self, table: Table, threshold_bytes: float = math.inf) -> None:
        """Compact a Parquet table's managed directories, dropping superseded rows.

        For a clustered table, this clusters all unclustered directories. Unaffected date
        partitions are not rewritten.
        """
        spark = self.root.spark
        layout = self.stored(table).layout
        managed = self._own_parts(table)
        selected = {
            name: part
            for name, part in managed.items()
            if part["bytes"] < threshold_bytes
        }
        unclustered = {
            name: part for name, part in managed.items() if "layout" not in part
        }
        if not (unclustered if table.is_clustered else len(selected) > 1):
            return
        num_days = 1
        if table.dated_by:
            df = read_files(
                spark, list(map(self._path, unclustered.values())), table.schema
            )
            date = (layout or Layout()).date_of(F.col(table.dated_by)).cast("string")
            dates, num_days = df.agg(
                F.collect_set(date), F.count_distinct(date)
            ).first()
            selected = {
                n: p
                for n, p in selected.items()
                if p["path"].rpartition("=")[2] in dates
            }
        selected |= unclustered if table.is_clustered else {}
        parts = [self._tables[table.name].pop(name) for name in selected]
        df = read_with_merged_schema(spark, list(map(self._path, parts)), table.schema)
        df = _get_latest_rows(df, table)
        total_bytes = sum(part["bytes"] for part in parts)
        if table.is_clustered:
            layout = layout or Layout.fitting(spark, total_bytes, num_days)
            self.append_clustered(table, df, layout, file_count(spark, total_bytes))
        else:
            result = write_new(
                df.coalesce(file_count(spark, total_bytes)), self.root / table.name
            )
            self._list(table, unique_name(), result.location)

    def commit(self) -> None:
        manifest = {"tables": self._tables, "facts": self.facts}
        if manifest == self._base:
            return
        try:
            _manifest_file(self.root, self.version).create_text(json.dumps(manifest))
        except FileExistsError as exc:
            raise ConcurrentWrite(
                f"{self.root.path} changed during the transaction"
            ) from exc
        log.info("committed version %d of %s", self.version, self.root.path)

    def _list(
        self, table: Table, name: str, folder: Location, **extra_fields: list
    ) -> None:
        relative_path = folder.path.removeprefix(f"{self.root.path}/")
        part = TablePart(path=relative_path, bytes=folder.size(), **extra_fields)
        self._tables.setdefault(table.name, {})[name] = part

    def _own_parts(self, table: Table) -> dict[str, TablePart]:
        parts = self._tables.get(table.name, {}) if table.format == "parquet" else {}
        return {name: part for name, part in parts.items() if part["bytes"] is not None}


class Store:
    """A directory of tables that are updated transactionally."""

    transaction_type = Transaction

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, defaulting to the latest commit."""
        version = self._newest_version() if version is None else version
        if version == 0:
            return Snapshot(self.root, 0, {"tables": {}, "facts": {}})
        manifest = json.loads(_manifest_file(self.root, version).read_text())
        return Snapshot(self.root, version, manifest)

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it if the context exits without an error."""
        transaction = self.transaction_type(self.snapshot())
        yield transaction
        transaction.commit()

    def _newest_version(self) -> int:
        """Binary search for the latest version. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not _manifest_file(self.root, version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def create_working_store(
    spark: SparkSession, data_dir: str | None = None, *tables: Table
) -> Store:
    """Create a store in scratch storage, seeded with the given tables from ``data_dir``."""
    store = Store(spark, new_scratch_path(spark, "store"))
    with store.transaction() as transaction:
        for table in tables:
            transaction.adopt(table, table_path(data_dir, table))
    return store


def publish(
    store: Store, name: str, rows: DataFrame, format: str = "parquet"
) -> DataFrame:
    """Overwrite a result table and return its committed contents."""
    table = Table(name, rows.schema, format=format)
    with store.transaction() as transaction:
        transaction.replace(table, rows)
    return transaction.read(table)


def _get_latest_rows(rows: DataFrame, table: Table) -> DataFrame:
    return (
        last_per_key(rows, table.key, table.newest_by or [_VERSION_COLUMN])
        if table.key
        else rows
    )


def _strip_scheme(uri: str) -> str:
    return uri.partition(":")[2].lstrip("/")


def _manifest_file(root: Location, version: int) -> Location:
    return root / f"_commits/{version:012d}.json"
