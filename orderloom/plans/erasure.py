"""Erase customer PII (name and city) from every store while preserving orders and revenue.

Nothing is modified in place. Tables get new versions and affected archive files get new copies, so
a failed run leaves all data readable. The old files were written by other runs, so deleting them
is left to their owner. ``ErasureResult.superseded`` lists them, and the erasure is complete only
once they have been deleted and the lake has been compacted again.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from orderloom.functions.json_text import VARIANT_MAP_TYPE, json_integer, nullify_fields
from orderloom.functions.keys import hash_key
from orderloom.lake.lines import to_single_line, is_blank, read_lines, with_json_object
from orderloom.mart.upkeep import REPAIRS, RESTATEMENTS
from orderloom.operators.keysets import filter_by_keys
from orderloom.operators.skew import join_dimension
from orderloom.schemas import (
    ARCHIVE_LINES,
    HUB_USERS,
    LONG,
    MART_ORDERS,
    SAT_USERS,
    STAGING_ORDERS,
    USER_KEY,
    PENDING_DELIVERIES,
    Table,
)
from orderloom.sources.files import Location, write_new
from orderloom.sources.scratch import materialize
from orderloom.sources.store import Store, Transaction
from orderloom.vault.stored import (
    CURRENT_PROFILES,
    declare_profiles_current,
    has_current_profiles,
)

_LINE_OWNER_SCHEMA = Table.of("line_owner", user_id=VariantType()).schema
_PII_COLUMNS = ("user_name", "user_city")
_VAULT_PII_COLUMNS = ("name", "city")
# Auxiliary tables that hold additional copies of a user's name and city.
_PII_COLUMNS_BY_TABLE = {
    PENDING_DELIVERIES: _PII_COLUMNS,
    REPAIRS: _PII_COLUMNS,
    RESTATEMENTS: ("old_name", "old_city", "new_name", "new_city"),
}


@dataclass(frozen=True)
class ErasureResult:
    """The result of an erasure. ``receipts`` counts the changed records per user and store.

    ``archive_lines`` holds every line of the ``affected_files`` after the erasure.
    """

    receipts: DataFrame
    affected_files: list[str]
    archive_lines: DataFrame
    unreadable_lines: int
    superseded: list[str]

    def write_archive(self, path: str) -> Location:
        """Write the affected files to a new folder under ``path``, partitioned by file name."""
        lines = self.archive_lines.select("file_name", to_single_line())
        lines, parent = lines.hint("rebalance", "file_name"), Location(
            lines.sparkSession, path
        )
        return write_new(lines, parent, "text", partition_by="file_name").location


def erase_from_locations(
    users: DataFrame, store_path: str, archive_path: str, output_path: str
) -> ErasureResult:
    """Run ``erase_users`` on the store and archive at the given paths.

    Each affected file is written to its extract's folder under ``output_path``. Copy that tree
    over the archive after deleting the superseded files from the archive.
    """
    spark = users.sparkSession
    output = Location(users.sparkSession, output_path)
    result = erase_users(
        users, Store(spark, store_path), read_lines(spark, archive_path)
    )
    archive_root = Location(spark, archive_path).absolute()
    tmp_dir = result.write_archive((output / "_unfinished").path)
    for folder in (
        tmp_dir / name for name in tmp_dir.names() if name.startswith("file_name=")
    ):
        # Decode twice: the file name is a URI, which is escaped again as a partition value.
        source_path = unquote(unquote(folder.name.removeprefix("file_name=")))
        target = output / source_path.removeprefix(f"{archive_root}/")
        part_files = sorted(name for name in folder.names() if name.startswith("part-"))
        for index, part_file in enumerate(part_files):
            name = f"{target.name.removesuffix('.json')}-erased{index}.json"
            (folder / part_file).move_to(target.parent / name)
    return result


def erase_users(
    users: DataFrame, store: Store, archive_lines: DataFrame
) -> ErasureResult:
    """Set the name and city of each ``user_id`` in ``users`` to null.

    The staging table, user satellite, mart and related profile and log tables are updated in one
    commit. Archive lines that hold a single JSON object with a matching id are also redacted,
    preserving the rest of their text. Malformed lines can't be attributed to a user and are only
    counted. The operation is idempotent.
    """
    user_ids = materialize(users.select("user_id").dropna().distinct()).rows
    with store.transaction() as transaction:
        hub = transaction.read(HUB_USERS).join(user_ids, "user_id", "semi")
        derived_keys = user_ids.select("user_id", hash_key("user_id").alias(USER_KEY))
        key_map = materialize(
            derived_keys.union(hub.select("user_id", USER_KEY)).distinct()
        ).rows
        hash_keys = key_map.select(USER_KEY).distinct()
        had_profiles = has_current_profiles(transaction)
        version_counts = _erase_from_table(
            transaction, SAT_USERS, hash_keys, _VAULT_PII_COLUMNS
        )
        changes = {
            "staged_rows": _erase_from_table(
                transaction, STAGING_ORDERS, user_ids, _PII_COLUMNS
            ),
            "version_rows": version_counts.join(key_map, USER_KEY),
            "mart_rows": _erase_from_table(
                transaction, MART_ORDERS, user_ids, _PII_COLUMNS
            ),
        }
        auxiliary = [
            (table, user_ids, columns)
            for table, columns in _PII_COLUMNS_BY_TABLE.items()
        ]
        for table, keys, columns in [
            *auxiliary,
            (CURRENT_PROFILES, hash_keys, _VAULT_PII_COLUMNS),
        ]:
            if transaction.folders(table):
                _erase_from_table(transaction, table, keys, columns)
        if had_profiles:
            declare_profiles_current(transaction)

    flagged_lines = _erase_from_lines(archive_lines, user_ids).filter(
        "is_changed OR is_unreadable"
    )
    unreadable_sum = F.sum(F.when(F.col("is_unreadable"), F.col("count")))
    line_counts = flagged_lines.groupBy("file_name", "user_id", "is_unreadable").count()
    line_counts = materialize(line_counts, unreadable=unreadable_sum)
    changes["archive_rows"] = line_counts.rows.filter(~F.col("is_unreadable"))
    # Safe to collect: Spark already lists the archive's files on the driver.
    files = sorted(
        f for (f,) in changes["archive_rows"].select("file_name").distinct().collect()
    )
    lines = _erase_from_lines(
        filter_by_keys(archive_lines, "file_name", files), user_ids
    )

    tagged = [
        c.select("user_id", F.lit(name).alias("of"), "count")
        for name, c in changes.items()
    ]
    counts = reduce(
        DataFrame.union, [*tagged, user_ids.select("user_id", F.lit(None), F.lit(0))]
    )
    receipts = counts.groupBy("user_id").agg(
        *[
            F.sum(F.when(F.col("of") == n, F.col("count")).otherwise(0)).alias(n)
            for n in changes
        ]
    )
    superseded = [*transaction.unused_folders(), *transaction.unused_inputs(), *files]
    unreadable_lines = line_counts.measures["unreadable"] or 0
    return ErasureResult(
        receipts, files, lines[ARCHIVE_LINES.columns], unreadable_lines, superseded
    )


def _erase_from_table(
    transaction: Transaction,
    table: Table,
    keys: DataFrame,
    pii_columns: tuple[str, ...],
) -> DataFrame:
    """Null the PII for ``keys``, rewriting only affected folders; return counts by key and file."""
    (key,) = keys.columns
    # Loaded rows carry their delivery's batch_id, which the rewrite must preserve.
    table = table if "batch_id" in table.columns else table.with_columns(batch_id=LONG)
    pii_rows = transaction.read_with_files(table).filter(
        F.coalesce(*pii_columns).isNotNull()
    )
    counts = materialize(
        join_dimension(pii_rows, keys, [key], "semi").groupBy(key, "file").count()
    )
    if counts.count:
        rows = transaction.take_out(table, counts.rows.select("file"))
        flagged = join_dimension(
            rows, keys.withColumn("is_listed", F.lit(True)), [key], "left"
        )
        erased = {
            name: F.when(F.col("is_listed").isNull(), F.col(name))
            for name in pii_columns
        }
        transaction.append(table, flagged.withColumns(erased).select(table.columns))
    return counts.rows


def _erase_from_lines(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Null the PII of ``users``. Only their lines are fully parsed; the rest only for the id."""
    record = F.col("object")
    keyed = with_json_object(lines, _LINE_OWNER_SCHEMA).select(
        "file_name",
        F.col("line").alias("text"),
        json_integer(record["user_id"]).alias("user_id"),
        (record.isNull() & ~is_blank()).alias("is_unreadable"),
    )
    flagged = join_dimension(
        keyed, users.withColumn("is_listed", F.lit(True)), ["user_id"], "left"
    )
    to_parse = flagged.withColumn("line", F.when(F.col("is_listed"), F.col("text")))
    parsed = with_json_object(to_parse, VARIANT_MAP_TYPE)
    # A line may contain duplicate JSON keys, and every occurrence must be erased.
    has_pii = F.exists(
        F.map_entries(record),
        lambda field: field["key"].isin(*_PII_COLUMNS)
        & ~F.is_variant_null(field["value"]),
    )
    is_changed = F.coalesce(has_pii, F.lit(False))
    erased = F.when(is_changed, nullify_fields(F.col("text"), _PII_COLUMNS)).otherwise(
        F.col("text")
    )
    return parsed.select(
        "file_name",
        erased.alias("line"),
        "user_id",
        is_changed.alias("is_changed"),
        "is_unreadable",
    )
