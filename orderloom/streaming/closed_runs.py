"""Archive an order stream by event time, writing each run's lines once when the run closes.

Open runs are tracked in the state of a windowed count, with one row per run and delivery. Spark
emits and evicts a run when the event-time watermark passes it. Incoming rows bypass the aggregation
and go to the sink, which reports late lines and buffers each row in the store until its last run
closes. This avoids shuffling lines or holding them in memory.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.clock import (
    LOOKBACK,
    SYNC_INTERVAL,
    instant,
    to_micros,
    next_tick,
)
from orderloom.lake.extracts import RUN_LINES, Archive, add_extract, record_fields
from orderloom.operators.skew import join_dimension
from orderloom.schemas import ARCHIVE_RECORDS, INSTANT, LONG
from orderloom.sources.files import Location
from orderloom.sources.scratch import materialize
from orderloom.sources.store import Store, Transaction
from orderloom.streaming.batches import Schedule, progress_key, write_exactly_once

ALLOWED_LATENESS = timedelta(minutes=10)

LATE_LINES = RUN_LINES.named("late_lines").stored_as("parquet")
# Buffered rows, still to be written to each of their runs after ``closed_to`` (in microseconds).
OPEN_ROWS = (
    ARCHIVE_RECORDS.with_columns(load_date=INSTANT, closed_to=LONG)
    .named("open_rows")
    .stored_as("parquet")
)

_ARRIVAL_ORDER = ["arrived_at", "batch_id"]
_MILLISECOND = timedelta(milliseconds=1)
# Spark's watermark starts at the Unix epoch and would drop older rows, so event times are shifted
# forward by exactly 2,000 years. Streaming progress reports also show the shifted times.
_TIME_OFFSET_MICROS = to_micros(timedelta(days=5 * 146_097))


@dataclass(frozen=True)
class ClosingArchive:
    """An archive of sliding event-time windows (runs), each written when the watermark closes it.

    A run occurs at every multiple of ``interval`` and covers the preceding ``lookback``, including
    the run time. After each delivery, runs at least ``lateness`` behind the maximum event time are
    closed. All three durations must be whole milliseconds.

    Runs that close together share one extract in the archive at ``path``, and each line includes
    its ``run_at``. The ``store`` holds the stream's progress, ``OPEN_ROWS`` and ``LATE_LINES``.
    """

    store: Store
    path: str
    interval: timedelta = SYNC_INTERVAL
    lookback: timedelta = LOOKBACK
    lateness: timedelta = ALLOWED_LATENESS

    def __post_init__(self) -> None:
        durations = self.interval, self.lookback, self.lateness
        if any(
            duration < _MILLISECOND or duration % _MILLISECOND for duration in durations
        ):
            raise ValueError(
                "interval, lookback and lateness must be whole, positive milliseconds"
            )
        if self.lookback < self.interval:
            raise ValueError(
                "with a lookback below the interval, some rows would be in no run"
            )

    def start(
        self, staged: DataFrame, clock: DataFrame, schedule: Schedule
    ) -> StreamingQuery:
        """Start archiving staged rows. Both orders and ``clock`` readings advance the watermark.

        A wall clock therefore closes runs during idle periods, and a ``closing_time`` reading
        flushes a finite stream.
        """
        fields = record_fields("user_name", "user_city", "price")
        lines = staged.select("batch_id", "load_date", *fields)
        events = lines.unionByName(clock.toDF("load_date"), allowMissingColumns=True)
        events = events.withColumn("arrived_at", F.current_timestamp())
        runs_and_events = self._closed_runs(events).unionByName(
            events, allowMissingColumns=True
        )
        return write_exactly_once(runs_and_events, self.store, schedule, self._write)

    def closing_time(self, last_order_time: datetime) -> datetime:
        """Return the clock reading that closes all runs with rows at or before ``last_order_time``."""
        return last_order_time + self.lookback + self.lateness

    def lines(self) -> DataFrame:
        """Return all written lines with their ``run_at``, flagged ``late`` if they missed that run."""
        on_time = (
            Archive(self.path).read(self.store.spark).withColumn("late", F.lit(False))
        )
        all_lines = on_time.unionByName(
            self.store.read(LATE_LINES).withColumn("late", F.lit(True))
        )
        return all_lines.select("run_at", "late", *ARCHIVE_RECORDS.columns)

    def _closed_runs(self, events: DataFrame) -> DataFrame:
        # Spark windows are [start, end) but lookbacks are (start, end], so shift by a microsecond.
        # Watermarks have millisecond precision, so compensate by reducing the delay by 1 ms.
        lookback = to_micros(self.lookback)
        interval = to_micros(self.interval)
        durations = lookback, interval, (_TIME_OFFSET_MICROS - lookback) % interval + 1
        window = F.window(
            "load_date", *[f"{duration} microseconds" for duration in durations]
        )
        delay = f"{to_micros(self.lateness - _MILLISECOND)} microseconds"
        # Reference the event-time column to prevent predicate pushdown, which would drop the
        # clock readings before they advance the watermark.
        is_line = F.col("batch_id").isNotNull() | F.col("load_date").isNull()
        shifted_time = F.timestamp_micros(
            F.unix_micros("load_date") + _TIME_OFFSET_MICROS
        )
        watermarked = events.withColumn("load_date", shifted_time).withWatermark(
            "load_date", delay
        )
        window_counts = (
            watermarked.filter(is_line).groupBy(window, *_ARRIVAL_ORDER).count()
        )
        run_at = F.timestamp_micros(
            F.unix_micros("window.end") - _TIME_OFFSET_MICROS - 1
        )
        return window_counts.withColumn("run_at", run_at).drop("window")

    def _write(self, transaction: Transaction, batch: DataFrame) -> None:
        """Archive the lines of the runs Spark has closed, then ingest the incoming rows."""
        watermark_key = f"{progress_key(batch)}/closed_to"
        run_at = F.col("run_at")
        cutoff = F.unix_micros(F.max("load_date")) - to_micros(self.lateness)
        events = materialize(
            batch, closes=cutoff, last_run=F.unix_micros(F.max(run_at))
        )
        if (last_run := events.measures["last_run"]) is not None:
            self._close(transaction, last_run)
        if events.measures["closes"] is not None:
            closed_to = transaction.facts.get(watermark_key, -_TIME_OFFSET_MICROS)
            transaction.facts[watermark_key] = max(closed_to, events.measures["closes"])
            incoming = events.rows.filter(
                run_at.isNull() & F.col("batch_id").isNotNull()
            )
            delivery_window = Window.partitionBy("arrived_at").orderBy("batch_id")
            prior_cutoff = F.max("closes").over(
                delivery_window.rowsBetween(Window.unboundedPreceding, -1)
            )
            watermark = F.greatest(prior_cutoff, F.lit(closed_to).cast(LONG)).alias(
                "closed_to"
            )
            watermarks = (
                incoming.groupBy(_ARRIVAL_ORDER)
                .agg(cutoff.alias("closes"))
                .select(*_ARRIVAL_ORDER, watermark)
            )
            self._admit(
                transaction,
                join_dimension(incoming, materialize(watermarks).rows, _ARRIVAL_ORDER),
            )

    def _admit(self, transaction: Transaction, df: DataFrame) -> None:
        """Record lines whose run closed before their delivery as late, and buffer rows for open runs.

        Spark's watermark only advances between micro-batches, so it never exceeds ``closed_to``,
        and a run it closes includes no lines that arrive in the same micro-batch.
        """
        late_lines = self._lines_of(df, up_to=F.col("closed_to"))
        transaction.append(LATE_LINES, late_lines.select(LATE_LINES.columns))
        transaction.append(OPEN_ROWS, self._still_open(df))

    def _close(self, transaction: Transaction, last_run: int) -> None:
        """Publish buffered lines through ``last_run`` and retain only the rows in later runs."""
        open_rows = transaction.read(OPEN_ROWS)
        cutoff = F.lit(last_run).cast(LONG)
        ready_lines = self._lines_of(open_rows, up_to=cutoff).filter(
            F.col("run") > F.col("closed_to")
        )
        root = Location(self.store.spark, self.path)
        run_id = f"closed{last_run}"
        add_extract(
            root,
            instant(last_run),
            run_id,
            partial(ready_lines.select, RUN_LINES.columns),
        )
        updated_rows = open_rows.withColumn(
            "closed_to", F.greatest("closed_to", cutoff)
        )
        transaction.replace(OPEN_ROWS, self._still_open(updated_rows))

    def _runs(self) -> tuple[Column, Column]:
        """Return the times of the first and last runs that contain a row, in microseconds."""
        expires_at = F.timestamp_micros(
            F.unix_micros("load_date") + to_micros(self.lookback)
        )
        first_run, end = (
            F.unix_micros(next_tick(ts, self.interval))
            for ts in ("load_date", expires_at)
        )
        return first_run, end - to_micros(self.interval)

    def _lines_of(self, df: DataFrame, up_to: Column) -> DataFrame:
        """Explode rows into one per run through ``up_to``, adding ``run_at`` and ``run`` (microseconds)."""
        first_run, last_run = self._runs()
        runs = F.sequence(
            first_run, last_run, F.lit(to_micros(self.interval)).cast(LONG)
        )
        lines = df.filter(first_run <= up_to).withColumn("run", F.explode(runs))
        return lines.filter(F.col("run") <= up_to).withColumn(
            "run_at", F.timestamp_micros("run")
        )

    def _still_open(self, df: DataFrame) -> DataFrame:
        _, last_run = self._runs()
        return df.filter(last_run > F.col("closed_to")).select(OPEN_ROWS.columns)
