"""Recovery drill: inject a failure midway through a delivery and audit ingestion after a restart.

Run it on a new cluster to verify that checkpoints and commits survive a job failure.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.functions.money import coalesce_zero, revenue
from orderloom.mart.sync import SYNC_SUMMARIES
from orderloom.schemas import LONG, Table
from orderloom.sources.files import Written
from orderloom.sources.store import Snapshot, Store, Transaction
from orderloom.streaming.batches import Schedule
from orderloom.streaming.ingestion import Ingestion

_TABLES_BY_COUNT_COLUMN = {
    "new_users": schemas.HUB_USERS,
    "new_products": schemas.HUB_PRODUCTS,
    "new_orders": schemas.LINK_ORDERS,
    "new_versions": schemas.SAT_USERS,
    "mart_rows": schemas.MART_ORDERS,
}


class PlannedStop(Exception):
    """Raised by the drill to simulate a job failure."""


class _StoppingTransaction(Transaction):
    """A transaction that appends to vault tables but fails on any other append or on commit."""

    def append(self, table: Table, rows: DataFrame, **measures: Column) -> Written:
        if table not in schemas.VAULT_TABLES:
            raise PlannedStop
        return super().append(table, rows, **measures)

    def commit(self) -> None:
        raise PlannedStop


class _FailingStore(Store):
    transaction_type = _StoppingTransaction


def inject_failure(ingestion: Ingestion, staged: DataFrame, schedule: Schedule) -> None:
    """Fail ingestion midway through the next delivery, and raise if the partial write is visible."""
    store = ingestion.store
    initial_version = store.snapshot().version
    failing_ingestion = replace(
        ingestion, store=_FailingStore(store.spark, store.root.path)
    )
    try:
        failing_ingestion.start(staged, schedule).awaitTermination()
    except StreamingQueryException as exc:
        if PlannedStop.__name__ not in str(exc):
            raise
    else:
        raise RuntimeError("no delivery was waiting, so there was nothing to interrupt")
    if store.snapshot().version != initial_version:
        raise RuntimeError("readers can see a delivery that was not finished")


def build_delivery_ledger(snapshot: Snapshot) -> DataFrame:
    """Return per-table row counts, revenue and cumulative revenue for each delivery."""
    entries = [
        snapshot.read(table.with_columns(batch_id=LONG)).select(
            "batch_id", F.lit(name).alias("counted"), F.lit(None).alias("amount")
        )
        for name, table in _TABLES_BY_COUNT_COLUMN.items()
    ]
    entries.append(
        snapshot.read(SYNC_SUMMARIES).select("batch_id", F.lit(None), "batch_revenue")
    )
    ledger = (
        reduce(DataFrame.union, entries)
        .groupBy("batch_id")
        .agg(
            *[
                F.count_if(F.col("counted") == name).alias(name)
                for name in _TABLES_BY_COUNT_COLUMN
            ],
            revenue("amount").alias("batch_revenue"),
        )
    )
    # The unpartitioned window is safe because it only processes one row per delivery.
    running_total = F.sum("batch_revenue").over(Window.orderBy("batch_id"))
    return ledger.withColumn("total_revenue", coalesce_zero(running_total))
