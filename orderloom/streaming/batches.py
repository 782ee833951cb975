"""Stream files from a landing directory and write each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderloom.lake.lines import TEXT_OPTIONS, as_lines
from orderloom.operators.sizing import is_small_input
from orderloom.schemas import Table
from orderloom.sources.scratch import scratch_scope
from orderloom.sources.store import Store, Transaction

# By default Spark ignores files over a week older than the newest, which could skip backlog files.
_LANDING_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger settings for a streaming query.

    Without an ``interval``, the query processes the available data and stops. With one, it uses a
    processing-time trigger. Missed triggers are not replayed; the next one reads all pending data.
    """

    checkpoint: str
    interval: timedelta | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.interval is None:
            return writer.trigger(availableNow=True).start()
        interval_ms = self.interval // timedelta(milliseconds=1)
        return writer.trigger(processingTime=f"{interval_ms} milliseconds").start()


def read_table_stream(
    spark: SparkSession, landing_path: str, table: Table, **options: int
) -> DataFrame:
    """Stream Parquet files from a directory. Producers must move files in once fully written."""
    reader = spark.readStream.schema(table.schema)
    return reader.options(**_LANDING_OPTIONS, **options).parquet(landing_path)


def read_line_stream(spark: SparkSession, archive_path: str) -> DataFrame:
    """Stream text lines from the files arriving in an archive."""
    options = {**TEXT_OPTIONS, **_LANDING_OPTIONS}
    return as_lines(spark.readStream.options(**options).text(archive_path))


def progress_key(batch: DataFrame) -> str:
    """Return the ``facts`` key for a stream's progress. A new checkpoint gets a new query ID and key."""
    return "stream/" + batch.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )


@contextmanager
def cached(batch: DataFrame) -> Iterator[None]:
    """Persist a large micro-batch within the context so that each job need not reread its files."""
    if not is_small_input(batch):
        batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


def write_exactly_once(
    stream: DataFrame,
    store: Store,
    schedule: Schedule,
    write_batch: Callable[[Transaction, DataFrame], object],
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` in a transaction for each micro-batch not yet committed to the store.

    Spark replays a batch that fails before its checkpoint is saved. The epoch ID is committed
    atomically with the batch's rows, so replays are detected and the write is idempotent.
    """

    def process_batch(batch: DataFrame, epoch_id: int) -> None:
        with scratch_scope(), store.transaction() as transaction:
            key = progress_key(batch)
            if transaction.facts.get(key, -1) >= epoch_id:
                # A replayed batch must still be evaluated for Spark to commit its state.
                batch.write.format("noop").mode("append").save()
                return
            write_batch(transaction, batch)
            transaction.facts[key] = epoch_id

    return schedule.start(
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    )
