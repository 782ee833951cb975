"""Ingestion schedule and UTC date helpers.

All helpers use epoch arithmetic, so results don't depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import ColumnOrName

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Schedule settings: the run interval, the archive lookback window and the extract label prefix.
SYNC_INTERVAL = timedelta(minutes=2)
LOOKBACK = timedelta(minutes=5)
RUN_LABEL_PREFIX = "backup_"

_SECONDS_PER_DAY = 86_400


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def instant(epoch_micros: int | None) -> datetime | None:
    """Convert ``unix_micros`` to a UTC datetime; collected timestamps would be in local time."""
    return (
        None if epoch_micros is None else EPOCH + timedelta(microseconds=epoch_micros)
    )


def newest(df: DataFrame, column: str) -> datetime | None:
    """Return the latest timestamp in a column, or None if there are no rows."""
    return instant(df.agg(F.unix_micros(F.max(column))).first()[0])


def utc_date(time: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / _SECONDS_PER_DAY).cast("int")
    )


def utc_week(time: ColumnOrName) -> Column:
    """Return the Monday that starts a timestamp's UTC week."""
    return F.trunc(utc_date(time), "week")


def utc_midnight(date: ColumnOrName) -> Column:
    return F.timestamp_seconds(F.unix_date(date).cast("long") * _SECONDS_PER_DAY)


def next_tick(time: ColumnOrName, interval: timedelta = SYNC_INTERVAL) -> Column:
    """Return the first scheduled run time at or after ``time``."""
    epoch_micros = F.unix_micros(time)
    return F.timestamp_micros(
        epoch_micros + F.pmod(-epoch_micros, F.lit(to_micros(interval)))
    )


def runs_looking_back_at(
    time: ColumnOrName,
    lookback: timedelta = LOOKBACK,
    interval: timedelta = SYNC_INTERVAL,
) -> Column:
    """Return an array of the scheduled run times where ``run - lookback < time <= run``.

    Spark's sliding ``window`` covers ``[start, end)``, whereas a lookback window covers
    ``(start, end]``. This matters for rows whose timestamp is exactly a scheduled run time.
    """
    first_run_micros = F.unix_micros(next_tick(time, interval))
    end_micros = F.unix_micros(time) + to_micros(lookback)
    runs = [
        first_run_micros + offset
        for offset in range(0, to_micros(lookback), to_micros(interval))
    ]
    return F.array_compact(
        F.array(*[F.when(run < end_micros, F.timestamp_micros(run)) for run in runs])
    )


def run_label(run_at: ColumnOrName) -> Column:
    """Format a run time as ``backup_HHMMSS``. Labels repeat daily, so they are not unique."""
    second_of_day = F.pmod(F.unix_seconds(run_at), F.lit(_SECONDS_PER_DAY))
    hhmmss = (
        F.floor(second_of_day / 3600) * 10_000
        + F.floor(second_of_day / 60) % 60 * 100
        + second_of_day % 60
    )
    return F.concat(F.lit(RUN_LABEL_PREFIX), F.lpad(hhmmss.cast("string"), 6, "0"))
