"""Store large tables as bucketed, date-partitioned Parquet tables.

A clustered table is partitioned by the date of its ``dated_by`` column, so time range reads list
and open only the matching partitions. It is bucketed and sorted by its ``lookup_key``, so joins
don't shuffle it and lookups open only the matching buckets. Within a file, Parquet Bloom filters
and page statistics skip all but a few rows.

Spark gets bucket and partition metadata from its catalog, so each table is registered as an
external table on its first clustered read.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.clock import EPOCH, utc_date, utc_week
from orderloom.operators.sizing import MIN_FILE_BYTES, TARGET_FILE_BYTES, file_count
from orderloom.schemas import Table
from orderloom.sources.files import (
    Location,
    enable_timestamp_statistics,
    read_files,
    unique_name,
)

ORDER_DATE = "order_date"

MIN_BUCKETS, MAX_BUCKETS = 2, 2**16

_FOLDER_COLUMN = "store_folder"
_NO_GLOB_OPTIONS = {"__globPaths__": False}
_ROWS_PER_GROUP = 4_096
_ROWS_PER_PAGE = 128
# A row group's Bloom filter is probed for thousands of keys, and one false positive forces a read.
_BLOOM_FILTER_FPP = 1e-7

_catalog_entries: dict[tuple[str, str], set[str]] = {}
_catalog_lock = Lock()


class Layout(NamedTuple):
    """A table's bucket count and partition granularity (daily or weekly)."""

    buckets: int = MIN_BUCKETS
    weekly: bool = False

    @classmethod
    def fitting(
        cls,
        spark: SparkSession,
        size: int,
        days: int = 1,
        file_bytes: int = TARGET_FILE_BYTES,
    ) -> Layout:
        """Choose a layout for ``size`` bytes over ``days`` days, given the target file size."""
        day_bytes = size // max(days, 1)
        weekly = day_bytes < min(MIN_FILE_BYTES, file_bytes)
        num_files = file_count(
            spark, min(size, 7 * day_bytes) if weekly else day_bytes, file_bytes
        )
        return cls(
            min(max(1 << (num_files - 1).bit_length(), MIN_BUCKETS), MAX_BUCKETS),
            weekly,
        )

    def date_of(self, time_col: Column) -> Column:
        """Return the partition date for a timestamp."""
        return (utc_week if self.weekly else utc_date)(
            F.coalesce(time_col, F.lit(EPOCH))
        )

    def bucket_of(self, key: str) -> Column:
        return F.pmod(F.hash(key), F.lit(self.buckets))


@dataclass(frozen=True)
class StoredTable:
    """A table's files under ``home``: clustered files and unclustered ones appended since."""

    table: Table
    home: Location
    loose_folders: list[str]
    clustered_folders: list[str]
    clustered_bytes: int
    layout: Layout | None

    @cached_property
    def rows(self) -> DataFrame:
        """All rows, read in even splits. A bucketed scan would read a hot key in a single task."""
        return self._read([*self.clustered_folders, *self.loose_folders])

    @cached_property
    def loose(self) -> DataFrame:
        return self._read(self.loose_folders) if self.layout else self.rows

    @cached_property
    def clustered(self) -> DataFrame:
        """The clustered rows, read through the Spark catalog, including partition columns."""
        dirs = {
            self._partition(folder)[_FOLDER_COLUMN] for folder in self.clustered_folders
        }
        return self.home.spark.table(self._enter()).filter(
            F.col(_FOLDER_COLUMN).isin(sorted(dirs))
        )

    def period(self, start: datetime, end: datetime | None = None) -> DataFrame:
        """Return the rows in ``[start, end)``. Other partitions are pruned before file listing."""
        time_col = F.col(self.table.dated_by)
        date_col = F.col(ORDER_DATE)
        df = self.loose
        if self.layout:
            pruned = self.clustered.filter(
                date_col >= self.layout.date_of(F.lit(start))
            )
            pruned = (
                pruned.filter(date_col <= self.layout.date_of(F.lit(end)))
                if end
                else pruned
            )
            df = pruned.select(self.table.columns).union(df)
        return df.filter(
            (time_col >= start) & (time_col < end) if end else time_col >= start
        )

    def _read(self, folders: list[str]) -> DataFrame:
        return read_files(
            self.home.spark, folders, self.table.schema, self.table.format
        )

    def _partition(self, folder: str) -> dict[str, str]:
        subdir, _, date = folder.removeprefix(f"{self.home.path}/").partition(
            f"/{ORDER_DATE}="
        )
        return (
            {_FOLDER_COLUMN: subdir, ORDER_DATE: date}
            if date
            else {_FOLDER_COLUMN: subdir}
        )

    def _enter(self) -> str:
        """Register the table and any missing partitions in the catalog; return the table name."""
        spark = self.home.spark
        table = self.table
        root = self.home.absolute()
        partitions = f"{_FOLDER_COLUMN} STRING" + (
            f", {ORDER_DATE} DATE" if table.dated_by else ""
        )
        ddl = f"({table.schema.toDDL()}) USING parquet PARTITIONED BY ({partitions})"
        if key := table.lookup_key:
            buckets = self.layout.buckets
            ddl += f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS"
        ddl += f" LOCATION {_quoted(root)}"
        name = f"orderloom_{table.name}_{hashlib.sha256(ddl.encode()).hexdigest()[:16]}"
        with _catalog_lock:
            registered = _catalog_entries.setdefault(
                (spark.sparkContext.applicationId, name), set()
            )
            if missing := sorted(set(self.clustered_folders) - registered):
                spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {ddl}")
                clauses = " ".join(
                    self._partition_clause(folder, root) for folder in missing
                )
                spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {clauses}")
                registered.update(missing)
        return name

    def _partition_clause(self, folder: str, root: str) -> str:
        spec = ", ".join(
            f"{name} = {_quoted(v)}" for name, v in self._partition(folder).items()
        )
        location = root + folder.removeprefix(self.home.path)
        return f"PARTITION ({spec}) LOCATION {_quoted(location)}"


def write_clustered(
    df: DataFrame,
    table: Table,
    root: Location,
    layout: Layout,
    num_tasks: int | None = None,
) -> list[Location]:
    """Write ``df`` to a new folder under ``root``; return that folder or its date partitions.

    Rows are range-partitioned evenly across ``num_tasks`` tasks if given, or else rebalanced by
    shuffle size. Either way, a date or key too large for one task is split across several files.
    """
    spark = df.sparkSession
    key = table.lookup_key
    folder = root / unique_name()
    enable_timestamp_statistics(spark)
    cluster_cols = (
        {ORDER_DATE: layout.date_of(F.col(table.dated_by))} if table.dated_by else {}
    )
    cluster_cols |= {"_bucket": layout.bucket_of(key)} if key else {}
    output = df.withColumns(cluster_cols)
    if num_tasks is None:
        output = output.hint("rebalance", *cluster_cols)
    else:
        salt = F.xxhash64(F.spark_partition_id(), *table.columns)
        output = output.repartitionByRange(
            num_tasks, *cluster_cols, *filter(None, [key]), salt
        )
    writer = (
        output.drop("_bucket").write.format("parquet").option("path", folder.absolute())
    )
    writer = writer.partitionBy(ORDER_DATE) if table.dated_by else writer
    if key:
        # Bucketed writes require a catalog table. Dropping an external table keeps its files.
        temp_table = f"orderloom_new_{folder.name}"
        writer = writer.options(**_lookup_options(key), **_NO_GLOB_OPTIONS)
        writer.bucketBy(layout.buckets, key).sortBy(key).saveAsTable(temp_table)
        spark.sql(f"DROP TABLE {temp_table}")
    else:
        writer.save()
    if not table.dated_by:
        return [folder]
    return [
        folder / name for name in folder.names() if name.startswith(f"{ORDER_DATE}=")
    ]


def _lookup_options(key: str) -> dict[str, object]:
    return {
        "parquet.block.row.count.limit": _ROWS_PER_GROUP,
        "parquet.page.row.count.limit": _ROWS_PER_PAGE,
        f"parquet.bloom.filter.enabled#{key}": True,
        f"parquet.bloom.filter.expected.ndv#{key}": _ROWS_PER_GROUP,
        f"parquet.bloom.filter.fpp#{key}": _BLOOM_FILTER_FPP,
    }


def _quoted(text: str) -> str:
    return "'" + re.sub(r"['\\{]", r"\\\g<0>", text) + "'"
