"""Entry points for running lake jobs on a data directory. Each job writes to its own directory."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.clock import LOOKBACK
from orderloom.lake import audit, inference
from orderloom.lake.lines import read_lines, restore_files
from orderloom.schemas import (
    ARCHIVE_LINES,
    ARCHIVE_RECORDS,
    LAKE_ORDERS,
    MART_ORDERS,
    STAGING_ORDERS,
)
from orderloom.sources.literals import create_literal_df
from orderloom.sources.scratch import new_scratch_path
from orderloom.sources.store import create_working_store
from orderloom.sources.tables import read_table
from orderloom.vault.model import Vault


def lake_inferred_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive using an inferred schema and profile the resulting columns."""
    archive_path = restore_files(read_table(spark, data_dir, ARCHIVE_LINES))
    inference.compact_inferred(
        spark, archive_path, lake_path := new_scratch_path(spark, "lake")
    )
    return inference.profile_columns(spark, lake_path)


def archive_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report valid and malformed lines per archive file, and quarantine the malformed ones."""
    return audit.audit_files(
        create_working_store(spark), read_table(spark, data_dir, ARCHIVE_LINES)
    )


def archive_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the archive's fields to detect schema drift before compaction hides it."""
    return audit.profile_fields(read_table(spark, data_dir, ARCHIVE_LINES))


def archive_mart_city_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the average order value per city between the archive and the mart."""
    lines_df = read_table(spark, data_dir, ARCHIVE_LINES)
    return audit.compute_city_drift(lines_df, read_table(spark, data_dir, MART_ORDERS))
