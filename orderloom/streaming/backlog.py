"""Load a backlog of any size into the vault in bounded batches to catch up after an outage.

Spark reads the oldest pending files, up to a limit per micro-batch. Files are read whole, so a
micro-batch that still exceeds the row limit is split by ``seq`` into several batches.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.schemas import INT, LONG, STAGING_ORDERS, Table
from orderloom.sources.literals import create_literal_df
from orderloom.sources.scratch import scratch_scope
from orderloom.sources.store import Store, Transaction
from orderloom.streaming.batches import (
    Schedule,
    cached,
    progress_key,
    read_table_stream,
)
from orderloom.vault.load import Versioning, load_vault

BATCHES = Table.of(
    "backlog_batches", batch_no=LONG, row_count=LONG, first_seq=LONG, last_seq=LONG
)
RECEIPTS = Table.of("backlog_receipts", seq=LONG, batch_no=LONG, rows_inserted=INT)

MAX_BYTES = 2**30

_BATCHES_LOADED_KEY = "backlog_batches_loaded"
# Target slightly below the row limit because the split point is an approximate quantile.
_TARGET_FILL_RATIO = 0.99


class _StreamPaused(Exception):
    """Raised to stop the stream at a batch boundary."""


@dataclass(frozen=True)
class _Batch:
    rows: DataFrame
    count: int
    first_seq: int
    last_seq: int


@dataclass(frozen=True)
class Backlog:
    """A backlog of staged Parquet files in ``landing``, where older files have lower ``seq`` values.

    Each batch has at most ``max_rows`` rows. A micro-batch reads up to ``max_files`` files if set,
    and otherwise about ``max_bytes``.
    """

    landing: str
    store: Store
    checkpoint: str
    max_rows: int
    max_files: int | None = None
    max_bytes: int = MAX_BYTES
    versioning: Versioning = Versioning.ALL

    def drain(self, max_batches: float = math.inf) -> bool:
        """Load up to ``max_batches`` pending batches and return whether the backlog is drained.

        Each batch atomically commits the five vault tables, its ``BATCHES`` entry, its ``RECEIPTS``
        and its progress, so the next call resumes from the last commit even after a failure.
        """
        if self.max_rows < 1:
            raise ValueError("max_rows must be positive")
        max_batch_no = (
            self.store.snapshot().facts.get(_BATCHES_LOADED_KEY, 0) + max_batches
        )
        is_paused = False

        def process_batch(micro_batch: DataFrame, epoch_id: int) -> None:
            nonlocal is_paused
            with cached(micro_batch):
                is_paused = not self._load_admitted(micro_batch, epoch_id, max_batch_no)
            if is_paused:
                raise _StreamPaused

        rate_limit = {"maxBytesPerTrigger": self.max_bytes}
        rate_limit = (
            {"maxFilesPerTrigger": self.max_files} if self.max_files else rate_limit
        )
        stream = read_table_stream(
            self.store.spark, self.landing, STAGING_ORDERS, **rate_limit
        )
        query = Schedule(self.checkpoint).start(
            stream.writeStream.foreachBatch(process_batch)
        )
        try:
            query.awaitTermination()
        except StreamingQueryException:
            if not is_paused:
                raise
        return not is_paused

    def _load_admitted(
        self, micro_batch: DataFrame, epoch_id: int, max_batch_no: float
    ) -> bool:
        """Load a micro-batch's uncommitted rows and return whether all of them were loaded."""
        key = progress_key(micro_batch)
        committed_epoch_id, committed_seq = self.store.snapshot().facts.get(
            key, (-1, None)
        )
        if committed_epoch_id == epoch_id:
            micro_batch = micro_batch.filter(F.col("seq") > committed_seq)
        remaining = _measure_batch(micro_batch)
        while remaining.count:
            with scratch_scope(), self.store.transaction() as transaction:
                batch_no = transaction.facts.get(_BATCHES_LOADED_KEY, 0) + 1
                if batch_no > max_batch_no:
                    return False
                batch = _limit_batch(remaining, self.max_rows)
                self._load(transaction, batch, batch_no)
                transaction.facts |= {
                    _BATCHES_LOADED_KEY: batch_no,
                    key: [epoch_id, batch.last_seq],
                }
            if batch is remaining:
                break
            remaining = _measure_batch(
                micro_batch.filter(F.col("seq") > batch.last_seq)
            )
        return True

    def _load(self, transaction: Transaction, batch: _Batch, batch_no: int) -> None:
        write_results = load_vault(transaction, batch.rows, self.versioning)
        seq_dfs = [
            df.select("seq")
            for df in (batch.rows, *(w.rows for w in write_results.values()))
        ]
        receipts = (
            reduce(DataFrame.union, seq_dfs)
            .groupBy("seq")
            .agg(
                F.lit(batch_no).cast(LONG).alias("batch_no"),
                (F.count("*") - 1).cast(INT).alias("rows_inserted"),
            )
        )
        transaction.append(RECEIPTS, receipts)
        batch_summary = [(batch_no, batch.count, batch.first_seq, batch.last_seq)]
        transaction.append(
            BATCHES, create_literal_df(self.store.spark, BATCHES.schema, batch_summary)
        )


def _measure_batch(df: DataFrame) -> _Batch:
    return _Batch(df, *df.agg(F.count("*"), F.min("seq"), F.max("seq")).first())


def _limit_batch(batch: _Batch, max_rows: int) -> _Batch:
    """Return the rows with the lowest ``seq``, aiming close to ``max_rows`` without exceeding it."""
    while batch.count > max_rows:
        if batch.first_seq == batch.last_seq:
            raise ValueError(
                f"{batch.count} rows share the arrival number {batch.first_seq}"
            )
        (cutoff_seq,) = batch.rows.agg(
            F.percentile_approx("seq", _TARGET_FILL_RATIO * max_rows / batch.count)
        ).first()
        cutoff_seq = min(max(cutoff_seq, batch.first_seq), batch.last_seq - 1)
        batch = _measure_batch(batch.rows.filter(F.col("seq") <= cutoff_seq))
    return batch
