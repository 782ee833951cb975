"""Directory and small-file I/O for any Hadoop file system: local, HDFS or an object store."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions.json_text import LOSSLESS_JSON_OPTIONS
from orderloom.schemas import HASH_KEYS
from orderloom.session import set_if_unset
from orderloom.sources.literals import create_literal_df

# Hadoop's Zstandard codec requires a native library, while Parquet's is bundled with Spark.
_ZSTD_CODEC_CLASS = "org.apache.parquet.hadoop.codec.ZstandardCodec"


class Location:
    """A path whose Hadoop file system is resolved from its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.path.rpartition("/")[0])

    @cached_property
    def _hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self) -> Any:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        return self._fs.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def matches(self) -> list[Location]:
        """Expand the path as a glob pattern and return the matching locations."""
        statuses = self._fs.globStatus(self._hadoop_path) or []
        return [
            Location(self.spark, status.getPath().toString()) for status in statuses
        ]

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        children = self._fs.listStatus(self._hadoop_path) if self.exists() else []
        return [child.getPath().getName() for child in children]

    def size(self) -> int:
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    def set_modified(self, epoch_millis: int) -> None:
        self._fs.setTimes(self._hadoop_path, epoch_millis, -1)

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        temp_file = self.parent / f"_{self.name}.{unique_name()}"
        stream = self._fs.create(temp_file._hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, failing if the target already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        self._fs.mkdirs(target._hadoop_path.getParent())
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")


@dataclass(frozen=True)
class Written:
    """The output directory of ``write_new`` and the metrics observed during the write."""

    location: Location
    schema: StructType
    format: str
    count: int
    measures: dict[str, Any]

    @cached_property
    def rows(self) -> DataFrame:
        paths = [self.location.path] if self.count else []
        return read_files(self.location.spark, paths, self.schema, self.format)

    def discard(self) -> None:
        """Delete the output directory. This is the only place where the library deletes files."""
        self.location._fs.delete(self.location._hadoop_path, True)


def unique_name() -> str:
    return uuid.uuid4().hex[:16]


def read_files(
    spark: SparkSession, paths: list[str], schema: StructType, format: str = "parquet"
) -> DataFrame:
    """Read files from literal paths, escaping characters that Spark would treat as a glob."""
    if not paths:
        return create_literal_df(spark, schema)
    return (
        spark.read.schema(schema)
        .format(format)
        .load([unglobbed(path) for path in paths])
    )


def read_with_merged_schema(
    spark: SparkSession, paths: list[str], schema: StructType
) -> DataFrame:
    """Read Parquet with the declared columns first, then any extra columns found in the files."""
    merged_schema = (
        spark.read.option("mergeSchema", "true").parquet(*map(unglobbed, paths)).schema
    )
    extra_fields = [field for field in merged_schema if field.name not in schema.names]
    return read_files(spark, paths, StructType([*schema, *extra_fields]))


def enable_timestamp_statistics(spark: SparkSession) -> None:
    """Enable data skipping on timestamps; Spark's default INT96 encoding has no statistics."""
    set_if_unset(spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def unglobbed(path: str) -> str:
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def write_new(
    rows: DataFrame,
    parent_dir: Location,
    format: str = "parquet",
    partition_by: str | None = None,
    **measures: Column,
) -> Written:
    """Write rows to a new directory under ``parent_dir``, never overwriting existing data.

    The row count and the aggregates in ``measures`` are computed in the same pass.
    """
    enable_timestamp_statistics(rows.sparkSession)
    location = parent_dir / unique_name()
    observation = Observation()
    aggregates = [column.alias(name) for name, column in measures.items()]
    options = (
        LOSSLESS_JSON_OPTIONS
        if format == "json"
        else _compression_options(rows, format)
    )
    observed_df = rows.observe(observation, F.count("*").alias("_count"), *aggregates)
    observed_df.write.save(location.path, format, partitionBy=partition_by, **options)
    metrics = dict(observation.get)
    return Written(location, rows.schema, format, metrics.pop("_count"), metrics)


def write_repeated(
    rows: DataFrame, parent_dir: Location, count_col: str, **measures: Column
) -> Written:
    """Write JSON Lines like ``write_new``, repeating each row by the count in ``count_col``.

    Each count must be at least 1, and all copies of a row must fit in memory. Copies are adjacent,
    so they compress very well with Zstandard. ``measures`` are computed before rows are repeated.
    """
    location = parent_dir / unique_name()
    payload_df = rows.drop(count_col)
    observation = Observation()
    aggregates = [column.alias(name) for name, column in measures.items()]
    count = F.coalesce(F.sum(count_col), F.lit(0))
    observed_df = rows.observe(observation, count.alias("_count"), *aggregates)
    lines_df = observed_df.select(
        F.to_json(F.struct(*payload_df.columns), LOSSLESS_JSON_OPTIONS).alias("line"),
        count_col,
    )
    # The writer adds the trailing newline.
    length = (F.length("line") + 1) * F.col(count_col) - 1
    text = F.rpad("line", length.cast("int"), F.concat(F.lit("\n"), "line"))
    lines_df.select(text).write.text(location.path, _ZSTD_CODEC_CLASS)
    # With the codec's default extension, Spark would wrongly treat the files as splittable.
    for name in location.names():
        if name.endswith(".txt.zstd"):
            (location / name).move_to(location / name.replace(".txt.zstd", ".json.zst"))
    metrics = dict(observation.get)
    return Written(location, payload_df.schema, "json", metrics.pop("_count"), metrics)


def _compression_options(rows: DataFrame, format: str) -> dict[str, str]:
    """Use Zstandard for hash keys unless a codec is set. It halves them; Snappy saves nothing."""
    session_codec = rows.sparkSession.conf.get(
        "spark.sql.parquet.compression.codec", None
    )
    has_hash_keys = format == "parquet" and any(
        name in HASH_KEYS for name in rows.columns
    )
    return {"compression": "zstd"} if has_hash_keys and not session_codec else {}
