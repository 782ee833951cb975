"""Heartbeat streams with a single timestamp column, used to trigger jobs when no orders arrive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.schemas import INSTANT, Table
from orderloom.sources.files import Location, write_new
from orderloom.sources.literals import create_literal_df
from orderloom.streaming.batches import read_table_stream

CLOCK_READINGS = Table.of("clock", reading=INSTANT)


def wall_clock(spark: SparkSession) -> DataFrame:
    """Return a stream that emits the current time once per second."""
    rate_stream = spark.readStream.format("rate").option("numPartitions", 1).load()
    return rate_stream.select("timestamp").toDF(*CLOCK_READINGS.columns)


class ManualClock:
    """A manually advanced clock that stores its readings as files in a directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)
        self._folder.make_folder()

    def readings(self) -> DataFrame:
        return read_table_stream(self._folder.spark, self._folder.path, CLOCK_READINGS)

    def advance(self, timestamp: datetime) -> None:
        reading = create_literal_df(
            self._folder.spark, CLOCK_READINGS.schema, [(timestamp,)]
        )
        temp_location = write_new(reading, self._folder / "_unfinished").location
        temp_location.move_to(self._folder / temp_location.name)
