"""Run the ingestion cycle on every clock tick, whether or not orders have arrived.

Spark does not trigger a micro-batch without new rows, so the clock is a second stream unioned with
the orders. Both streams are checkpointed, so a replayed batch sees the same clock time.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.clock import SYNC_INTERVAL, instant, to_micros
from orderloom.functions.money import revenue
from orderloom.lake.extracts import Archive
from orderloom.plans.ingestion import run_cycle
from orderloom.schemas import AMOUNT, INSTANT, LONG, PRICE, PENDING_DELIVERIES, Table
from orderloom.sources.literals import create_literal_df
from orderloom.sources.scratch import scratch_scope
from orderloom.sources.store import Store, Transaction
from orderloom.streaming.batches import Schedule, cached, progress_key
from orderloom.vault.load import LoadResult, Versioning, load_vault
from orderloom.vault.stored import StoredVault

TICK_LOADS = Table.of("tick_loads", run_at=INSTANT, batch_id=LONG, loaded_rows=LONG)

# Store metadata key for the last processed tick (microseconds). Its extract may not be written yet.
_LAST_TICK_KEY = "last_tick"
_RUN_ID = "tick"
_SECOND = timedelta(seconds=1)


@dataclass(frozen=True)
class TickedIngestion:
    """On each tick, load the next due delivery, if any, and then archive the lookback window.

    Ticks are multiples of ``interval``. A delivery is due at the first unprocessed tick at or after
    its latest ``load_date``, and is buffered in the store until then. Extracts are named after
    their tick, so a restart writes only the missing ones.
    """

    store: Store
    archive: Archive
    interval: timedelta = SYNC_INTERVAL
    versioning: Versioning = Versioning.ALL

    def __post_init__(self) -> None:
        if self.interval < _SECOND or self.interval % _SECOND:
            raise ValueError(
                "extracts are labelled by the second, so ticks must be whole seconds"
            )

    def start(
        self, staged: DataFrame, clock: DataFrame, schedule: Schedule
    ) -> StreamingQuery:
        """Start a query that processes every tick reached by ``clock``, a stream of timestamps."""
        events = staged.unionByName(clock.toDF("reading"), allowMissingColumns=True)
        return schedule.start(events.writeStream.foreachBatch(self._handle))

    def report(self) -> DataFrame:
        """Return each extract's line count, price total and number of rows loaded at its tick."""
        extracts = self.archive.read(self.store.spark).groupBy("run_at")
        extract_stats = extracts.agg(
            F.count("*").alias("line_count"),
            revenue(F.col("price").cast(PRICE), AMOUNT).alias("price_sum"),
        )
        loaded_rows = F.coalesce("loaded_rows", F.lit(0)).alias("loaded_rows")
        tick_stats = extract_stats.join(self.store.read(TICK_LOADS), "run_at", "left")
        return tick_stats.select("run_at", loaded_rows, "line_count", "price_sum")

    def _handle(self, batch_df: DataFrame, epoch_id: int) -> None:
        """Process a micro-batch: load due deliveries, write extracts and buffer the rest.

        Progress is ``[epoch_id, batch_id]`` after each load and ``[epoch_id + 1]`` on completion.
        """
        key = progress_key(batch_df)
        snapshot = self.store.snapshot()
        interval_us = to_micros(self.interval)
        progress = snapshot.facts.get(key, [])
        last_tick = snapshot.facts.get(_LAST_TICK_KEY)
        if progress >= [epoch_id + 1]:
            return
        with cached(batch_df):
            events = snapshot.read(PENDING_DELIVERIES).unionByName(
                batch_df, allowMissingColumns=True
            )
            now, deliveries = _collect_clock_and_deliveries(events)
            pending = [
                delivery
                for delivery in deliveries
                if [epoch_id, delivery.batch_id] > progress
            ]
            while pending and now is not None:
                tick = pending[0].newest + -pending[0].newest % interval_us
                tick = tick if last_tick is None else max(tick, last_tick + interval_us)
                if tick > now:
                    break
                self._archive_ticks(last_tick, tick - interval_us)
                self._load(_orders(events), pending.pop(0), tick, key, epoch_id)
                last_tick = tick
            if now is not None:
                first_tick = now - now % interval_us if last_tick is None else last_tick
                last_tick = max(now - now % interval_us, first_tick)
                self._archive_ticks(first_tick, last_tick)
            if not deliveries and last_tick == snapshot.facts.get(_LAST_TICK_KEY):
                return
            with self.store.transaction() as transaction:
                transaction.facts |= {key: [epoch_id + 1], _LAST_TICK_KEY: last_tick}
                if len(pending) < len(deliveries):
                    transaction.clear(PENDING_DELIVERIES)
                if pending:
                    unsaved_orders = _orders(
                        batch_df if len(pending) == len(deliveries) else events
                    )
                    is_pending = F.col("batch_id") >= pending[0].batch_id
                    transaction.append(
                        PENDING_DELIVERIES, unsaved_orders.filter(is_pending)
                    )

    def _load(
        self, staged: DataFrame, delivery: Row, tick: int, key: str, epoch_id: int
    ) -> None:
        def load_delivery(transaction: Transaction) -> LoadResult:
            transaction.facts |= {
                key: [epoch_id, delivery.batch_id],
                _LAST_TICK_KEY: tick,
            }
            log_rows = [(instant(tick), delivery.batch_id, delivery.rows)]
            transaction.append(
                TICK_LOADS,
                create_literal_df(self.store.spark, TICK_LOADS.schema, log_rows),
            )
            delivery_df = staged.filter(F.col("batch_id") == delivery.batch_id)
            return load_vault(transaction, delivery_df, self.versioning)

        run_cycle(
            self.store,
            self.archive,
            load_delivery,
            delivery.batch_id,
            _RUN_ID,
            instant(tick),
        )

    def _archive_ticks(self, first_tick: int | None, last_tick: int) -> None:
        """Backfill missing extracts for a tick range, until the lookback window is past all orders."""
        vault = StoredVault(self.store.snapshot())
        if first_tick is None or (latest_order_time := vault.newest_order()) is None:
            return
        with scratch_scope():
            recent_vault = vault.since(instant(first_tick) - self.archive.lookback)
            for run_at in map(
                instant, range(first_tick, last_tick + 1, to_micros(self.interval))
            ):
                if latest_order_time <= run_at - self.archive.lookback:
                    break
                self.archive.write_extract(recent_vault, run_at, _RUN_ID)


def _orders(events: DataFrame) -> DataFrame:
    return events.filter(F.col("reading").isNull()).drop("reading")


def _collect_clock_and_deliveries(events: DataFrame) -> tuple[int | None, list[Row]]:
    """Return the latest clock time and one summary row per delivery, sorted by ``batch_id``.

    Each summary has a row count (``rows``) and the latest ``load_date`` (``newest``).
    """
    summary_df = events.groupBy("batch_id").agg(
        F.unix_micros(F.max("reading")).alias("now"),
        F.unix_micros(F.max("load_date")).alias("newest"),
        F.count("*").alias("rows"),
    )
    summaries = summary_df.collect()
    now = next((row.now for row in summaries if row.batch_id is None), None)
    return now, sorted(row for row in summaries if row.batch_id is not None)
