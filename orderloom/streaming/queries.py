"""Streaming jobs replayed over a data directory, each with its own store and checkpoint.

The ingestion cycle runs continuously. The other jobs are stopped after each input chunk and
restarted from their checkpoint.
"""

from __future__ import annotations

import math
import time
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.clock import (
    LOOKBACK,
    SYNC_INTERVAL,
    instant,
    newest,
    next_tick,
)
from orderloom.lake.lines import to_single_line
from orderloom.schemas import (
    ARCHIVE_LINES,
    LINK_ORDERS,
    MART_ORDERS,
    SAT_ORDER_DETAILS,
    STAGING_ORDERS,
    VAULT_TABLES,
)
from orderloom.sources.files import read_files
from orderloom.sources.scratch import new_scratch_path
from orderloom.sources.store import create_working_store
from orderloom.sources.tables import read_table
from orderloom.streaming import backlog, drill, figures, orders
from orderloom.streaming.batches import read_line_stream, read_table_stream
from orderloom.streaming.clocks import ManualClock
from orderloom.streaming.closed_runs import ClosingArchive
from orderloom.streaming.ticks import TickedIngestion
from orderloom.vault.model import Vault

SIMULATION_INTERVAL = timedelta(seconds=1)
SIMULATION_ARRIVALS = 8

# A batch may hold at most 1/5 of the backlog. Four of 22 files stay below that despite uneven sizes.
BACKLOG_BATCHES = 5
BACKLOG_FILES, FILES_PER_BATCH = 22, 4


def _read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STAGING_ORDERS)


def _get_first_due_ticks(staged: DataFrame) -> dict[int, datetime]:
    """Map each delivery's ``batch_id`` to the first tick at or after its latest ``load_date``."""
    due_ticks = staged.groupBy("batch_id").agg(
        F.unix_micros(next_tick(F.max("load_date")))
    )
    return {batch_id: instant(tick) for batch_id, tick in due_ticks.collect()}
