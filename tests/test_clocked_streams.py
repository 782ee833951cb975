"""Tests for streams driven by a clock or size limit: idle ticks, run finalization and backlogs."""

from __future__ import annotations

import math
import time
from dataclasses import replace
from datetime import timezone
from decimal import Decimal
from pathlib import Path

import pytest
from orderloom.schemas import MART_ORDERS, STAGING_ORDERS, VAULT_TABLES
from orderloom.sources.tables import read_table
from orderloom.streaming.batches import Schedule, read_table_stream
from orderloom.streaming.clocks import ManualClock
from orderloom.streaming.closed_runs import OPEN_ROWS, ClosingArchive
from orderloom.streaming.ticks import TickedIngestion
from orderloom.vault.load import load_vault
from tests.support import to_sorted_tuples, utc
from tests.test_ingestion import stage


class StreamHarness:
    """Runs streaming jobs with a manual clock and landing, checkpoint and archive directories."""

    def __init__(self, spark, base_dir: Path):
        self.landing = base_dir / "landing"
        self.clock = ManualClock(spark, str(base_dir / "clock"))
        self.landing.mkdir()
        self.staged = read_table_stream(spark, str(self.landing), STAGING_ORDERS)
        self.schedule = Schedule(str(base_dir / "checkpoint"))
        self.archive = str(base_dir / "archive")

    def run(self, job, rows: list[dict] = (), until: str | None = None):
        if rows:
            stage(self.landing, str(rows[0]["seq"]), rows)
        if until:
            self.clock.advance(utc(until))
        query = job.start(self.staged, self.clock.readings(), self.schedule)
        query.awaitTermination()
        return query


@pytest.fixture
def rig(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


def collect_ticks(job: TickedIngestion) -> list[tuple]:
    rows = to_sorted_tuples(job.report(), "run_at", "loaded_rows", "line_count")
    return [
        (f"{run_at.astimezone(timezone.utc):%H:%M}", *counts)
        for run_at, *counts in rows
    ]


def order(seq: int, batch_id: int, load_time: str) -> dict:
    ids = {"seq": seq, "batch_id": batch_id, "user_id": seq}
    return {**ids, "price": Decimal(1), "load_date": utc(f"2024-01-01 {load_time}")}


def collect_lines(job: ClosingArchive) -> list[tuple]:
    rows = to_sorted_tuples(job.lines(), "user_id", "run_at", "late")
    return [
        (user, f"{run_at.astimezone(timezone.utc):%H:%M}", late)
        for user, run_at, late in rows
    ]


def test_run_closes_exactly_at_watermark_and_evicts_state(rig, store):
    def count_state_rows(query) -> int:
        return query.lastProgress["stateOperators"][0]["numRowsTotal"]

    job = ClosingArchive(store, rig.archive)
    query = rig.run(job, [order(1, 1, "12:00"), order(2, 1, "12:09:59.999999")])
    assert collect_lines(job) == [] and count_state_rows(query) == 6
    query = rig.run(job, [order(3, 2, "12:10")])
    assert collect_lines(job) == [(1, "12:00", False)] and count_state_rows(query) == 8
    rig.run(job, [order(4, 3, "11:59")])
    assert collect_lines(job) == [(1, "12:00", False), (4, "12:00", True)]
    query = rig.run(job, until="2024-01-01 12:24")
    assert len(collect_lines(job)) == 11 and collect_lines(job)[-1] == (
        4,
        "12:02",
        False,
    )
    assert count_state_rows(query) == 0


def test_state_size_is_independent_of_rows_per_run(rig, store):
    job = ClosingArchive(store, rig.archive)
    query = rig.run(job, [order(seq, 1, "12:00") for seq in range(50)])
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 3
    rig.run(job, until="2024-01-01 12:12")
    assert len(collect_lines(job)) == 100 and store.read(OPEN_ROWS).count() == 50
    rig.run(job, until="2024-01-01 12:14")
    assert (
        len(set(collect_lines(job))) == job.lines().count() == 150
        and store.read(OPEN_ROWS).isEmpty()
    )
