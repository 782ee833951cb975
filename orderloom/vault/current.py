"""Current-state tables maintained alongside the insert-only vault by upserting staged rows.

An upsert writes only changed rows, but still reads the stored keys and ordering columns. The tables
are merge-on-read: readers select the latest row per key across folders until compaction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.keys import hash_key
from orderloom.operators.keysets import prefilter_by_keys
from orderloom.operators.picks import last_per_key
from orderloom.schemas import (
    INSTANT,
    LONG,
    ORDER_KEY,
    PRICE,
    TEXT,
    USER_KEY,
    VERSION_ORDER,
    Table,
)
from orderloom.sources.store import Snapshot, Transaction
from orderloom.vault.load import to_user_versions
from orderloom.vault.model import get_latest_versions

USER_PROFILES = Table.of(
    "user_profiles",
    user_hash_key=TEXT,
    name=TEXT,
    city=TEXT,
    load_date=INSTANT,
    seq=LONG,
).keyed_by(USER_KEY)
ORDER_STATES = Table.of(
    "order_states",
    order_hash_key=TEXT,
    final_price=PRICE,
    status=TEXT,
    load_date=INSTANT,
    seq=LONG,
).keyed_by(ORDER_KEY)


def merge_user_profiles(transaction: Transaction, staged: DataFrame) -> None:
    """Upsert the latest profiles by ``load_date``, so late-arriving rows cannot overwrite newer ones."""
    _upsert(
        transaction,
        USER_PROFILES,
        get_latest_versions(to_user_versions(staged)),
        VERSION_ORDER,
    )


def merge_order_states(transaction: Transaction, staged: DataFrame) -> None:
    """Upsert each order's last message by arrival order (``seq``), regardless of its timestamp."""
    messages = staged.select(
        hash_key("order_id").alias(ORDER_KEY),
        F.col("price").alias("final_price"),
        "status",
        *VERSION_ORDER,
    )
    _upsert(
        transaction, ORDER_STATES, last_per_key(messages, [ORDER_KEY], ["seq"]), ["seq"]
    )


def with_last_action(snapshot: Snapshot, table: Table) -> DataFrame:
    """Read a merged table with each row's last ``action``: inserted, updated or kept (unchanged)."""
    return snapshot.read(table.with_columns(action=TEXT)).fillna({"action": "kept"})


def _upsert(
    transaction: Transaction, table: Table, source: DataFrame, order_by: Sequence[str]
) -> None:
    (key,) = table.key
    sort_key = F.struct(*order_by)
    target = prefilter_by_keys(transaction.read(table), source, key).select(
        key, sort_key.alias("stored")
    )
    is_new = F.col("stored").isNull()
    changes = source.join(target, key, "left").filter(
        is_new | (sort_key > F.col("stored"))
    )
    action = F.when(is_new, "inserted").otherwise("updated")
    transaction.append(table, changes.select(*table.columns, action.alias("action")))
