"""The command line, for a scheduler or a shell: ``python -m orderloom <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
import math
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from orderloom import catalog
from orderloom.functions.clock import LOOKBACK, SYNC_INTERVAL
from orderloom.lake.extracts import Archive
from orderloom.lake.inference import compact_inferred, profile_columns
from orderloom.mart import upkeep
from orderloom.mart.relational import RelationalMart
from orderloom.mart.sync import stored_revenue
from orderloom.operators.sizing import TARGET_FILE_BYTES
from orderloom.plans.city_stats import publish_city_stats, refresh_city_stats
from orderloom.plans.erasure import erase_from_locations
from orderloom.plans.export import export_vault
from orderloom.plans.ingestion import run_ingestion
from orderloom.plans.queue import StagingQueue
from orderloom.plans.store_compaction import compact_store
from orderloom.schemas import LAKE_ORDERS, MART_ORDERS, STAGING_ORDERS, VAULT_TABLES
from orderloom.session import build_session
from orderloom.sources.database import Database
from orderloom.sources.files import Location, write_new
from orderloom.sources.store import Store
from orderloom.sources.tables import table_path
from orderloom.staging.synthetic import DEFAULT_SEED, generate_delivery
from orderloom.streaming.backlog import MAX_BYTES, Backlog
from orderloom.streaming.batches import Schedule, read_table_stream
from orderloom.streaming.clocks import ManualClock, wall_clock
from orderloom.streaming.closed_runs import ALLOWED_LATENESS, ClosingArchive
from orderloom.streaming.ingestion import Ingestion
from orderloom.streaming.ticks import TickedIngestion
from orderloom.vault.history import history_of_user
from orderloom.vault.load import Versioning
from orderloom.vault.model import Attribution
from orderloom.vault.relational import RelationalVault
from orderloom.vault.stored import StoredVault

Args = argparse.Namespace


def generate(spark: SparkSession, args: Args) -> None:
    """Put one delivery of invented orders in a staging folder."""
    now = datetime.now(timezone.utc)
    orders = generate_delivery(spark, args.batch_id, args.rows, now, args.seed)
    staging = Location(spark, args.staging)
    written = write_new(orders, staging / "_unfinished")
    written.location.move_to(staging / f"delivery-{args.batch_id}")
    print(f"{written.count} orders staged")


def adopt(spark: SparkSession, args: Args) -> None:
    """Start a store from a data folder's vault and mart, without copying them."""
    with Store(spark, args.store).transaction() as transaction:
        for table in (*VAULT_TABLES, MART_ORDERS):
            transaction.adopt(table, table_path(args.data_dir, table))


def ingest(spark: SparkSession, args: Args) -> None:
    """Run the vault, mart and archive cycle once on whatever is staged."""
    store = Store(spark, args.store)
    run_ingestion(
        spark, args.staging, store, _build_archive(args), args.versioning
    ).show()


def drain(spark: SparkSession, args: Args) -> None:
    """Run the cycle on a database's staging_orders, and clear the rows that it took."""
    queue = StagingQueue(Database(spark, args.jdbc_url))
    store = Store(spark, args.store)
    queue.drain(store, _build_archive(args), args.run_id, args.versioning).show()


def sync_database(spark: SparkSession, args: Args) -> None:
    """Append the vault's new orders to a database's mart_orders."""
    mart = RelationalMart(Database(spark, args.jdbc_url))
    print(f"{mart.sync(StoredVault(Store(spark, args.store).snapshot()))} orders added")


def load_database(spark: SparkSession, args: Args) -> None:
    """Load a database's staging_orders into the vault in that database, in one transaction."""
    vault = RelationalVault(Database(spark, args.jdbc_url))
    vault.create()
    for table, rows in vault.drain().items():
        print(f"{table}: {rows} rows")


def export_database(spark: SparkSession, args: Args) -> None:
    """Extend a store's mart and write an extract from the vault in a database."""
    vault = RelationalVault(Database(spark, args.jdbc_url))
    written = export_vault(
        vault, Store(spark, args.store), _build_archive(args), args.run_at
    )
    for table, rows in written.items():
        print(f"{table}: {rows.count if rows else 0} rows")


def catch_up(spark: SparkSession, args: Args) -> None:
    """Load a backlog of staged files into the vault, in batches of bounded size."""
    limits = args.max_rows, args.max_files, args.max_bytes
    job = Backlog(
        args.staging,
        Store(spark, args.store),
        args.checkpoint,
        *limits,
        args.versioning,
    )
    print("caught up" if job.drain(args.max_batches) else "files are still waiting")


def tick(spark: SparkSession, args: Args) -> None:
    """Run the cycle on every tick, so that one without orders writes its extract too."""
    job = TickedIngestion(
        Store(spark, args.store), _build_archive(args), args.interval, args.versioning
    )
    _run_on_schedule(spark, job, args)


def close_runs(spark: SparkSession, args: Args) -> None:
    """Archive staged orders by their own times, each run as it closes, and report late ones."""
    spans = args.interval, args.lookback, args.lateness
    _run_on_schedule(
        spark, ClosingArchive(Store(spark, args.store), args.archive, *spans), args
    )


def stream(spark: SparkSession, args: Args) -> None:
    """Run the cycle on each delivery that has arrived, or with --live every two minutes."""
    ingestion = Ingestion(
        Store(spark, args.store), _build_archive(args), args.versioning
    )
    staged = read_table_stream(spark, args.staging, STAGING_ORDERS)
    if args.live:
        query = ingestion.start_live(staged, args.checkpoint, args.interval)
    else:
        query = ingestion.start(staged, Schedule(args.checkpoint))
    query.awaitTermination()


def city_stats(spark: SparkSession, args: Args) -> None:
    """Compact the archive and replace the average check per city."""
    lake = Store(spark, args.lake)
    report = refresh_city_stats(args.archive, lake, Store(spark, args.results))
    if args.database and report.rows_written:
        publish_city_stats(lake.read(LAKE_ORDERS), Database(spark, args.database))
    print(f"{report.rows_written} rows compacted, {report.bad_lines} lines set aside")


def infer_lake(spark: SparkSession, args: Args) -> None:
    """Compact the archive with whatever fields it has, and show the table's columns."""
    report = compact_inferred(spark, args.archive, args.lake)
    print(f"{report.rows_written} rows compacted, {report.bad_lines} lines set aside")
    profile_columns(spark, args.lake).show(100)


def compact(spark: SparkSession, args: Args) -> None:
    """Rewrite the vault and the mart of a store or a data folder in few, clustered files."""
    for table, files in compact_store(
        spark, args.source, args.target, args.file_bytes
    ).items():
        print(f"{table}: {files.before} files before, {files.after} after")


def erase(spark: SparkSession, args: Args) -> None:
    """Erase the users in a Parquet list of user_id, and list the files that must now be deleted."""
    users = spark.read.parquet(args.users)
    erasure = erase_from_locations(
        users, args.store, args.archive, args.rewritten_archive
    )
    _write_or_show(erasure.receipts, args)
    print(f"{erasure.unreadable_lines} unreadable lines", *erasure.superseded, sep="\n")


def revenue(spark: SparkSession, args: Args) -> None:
    """Print the all-time revenue."""
    print(f"${stored_revenue(Store(spark, args.store).snapshot()):,.2f}")


def history(spark: SparkSession, args: Args) -> None:
    """Show or save one user's purchase history, from a store or from a JDBC URL."""
    if args.store.startswith("jdbc:"):
        vault = RelationalVault(Database(spark, args.store))
    else:
        vault = StoredVault(Store(spark, args.store).snapshot())
    _write_or_show(history_of_user(vault, args.user_id, args.attribution), args)


def repair(spark: SparkSession, args: Args) -> None:
    """Remove the mart's copies and insert the late orders that it skipped."""
    with Store(spark, args.store).transaction() as transaction:
        print(f"{upkeep.repair(transaction).count()} rows deleted or inserted")


def restate(spark: SparkSession, args: Args) -> None:
    """Update the mart's names and cities to each user's latest."""
    with Store(spark, args.store).transaction() as transaction:
        print(f"{upkeep.restate(transaction).count()} rows restated")


def unused(spark: SparkSession, args: Args) -> None:
    """List the folders that a store no longer needs."""
    for folder in Store(spark, args.store).snapshot().unused_folders():
        print(folder)


def query(spark: SparkSession, args: Args) -> None:
    """Show or save the result of a ready-made query on a data folder."""
    _write_or_show(catalog.queries()[args.name](spark, args.data_dir), args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *paths: str) -> argparse.ArgumentParser:
        added = commands.add_parser(run.__name__.replace("_", "-"), help=run.__doc__)
        added.description = run.__doc__
        added.set_defaults(run=run)
        for path in paths:
            added.add_argument(path)
        return added

    generating = command(generate, "staging")
    generating.add_argument("--rows", type=int, default=10_000)
    generating.add_argument("--batch-id", type=int, default=1)
    generating.add_argument("--seed", type=int, default=DEFAULT_SEED)

    command(adopt, "data_dir", "store")
    ingesting = command(ingest, "staging", "store", "archive")
    draining = command(drain, "jdbc_url", "store", "archive", "run_id")
    command(sync_database, "store", "jdbc_url")
    streaming = command(stream, "staging", "store", "archive", "checkpoint")
    streaming.add_argument(
        "--live", action="store_true", help="stamp the rows and keep running"
    )
    command(load_database, "jdbc_url")
    exporting = command(export_database, "jdbc_url", "store", "archive")
    exporting.add_argument(
        "--run-at", type=_time, help="by default the newest order's time"
    )

    catching_up = command(catch_up, "staging", "store", "checkpoint")
    catching_up.add_argument(
        "--max-rows", type=int, default=10_000_000, help="of one batch"
    )
    catching_up.add_argument(
        "--max-batches", type=int, default=math.inf, help="then stop"
    )
    admitted = catching_up.add_mutually_exclusive_group()
    admitted.add_argument("--max-files", type=int, help="to read at a time")
    admitted.add_argument(
        "--max-bytes", type=int, default=MAX_BYTES, help="to read at a time"
    )

    ticking = command(tick, "staging", "store", "archive", "checkpoint")
    closing = command(close_runs, "staging", "store", "archive", "checkpoint")
    closing.add_argument(
        "--lateness", type=_seconds, default=ALLOWED_LATENESS, metavar="SECONDS"
    )
    for clocked in (ticking, closing):
        clocked.add_argument(
            "--until",
            type=_time,
            help="run up to this time and stop; needs its own checkpoint",
        )
    for timed in (streaming, ticking, closing):
        timed.add_argument(
            "--interval", type=_seconds, default=SYNC_INTERVAL, metavar="SECONDS"
        )
    cycles = ingesting, draining, streaming, ticking
    for archiving in (*cycles, exporting, closing):
        archiving.add_argument(
            "--lookback", type=_seconds, default=LOOKBACK, metavar="SECONDS"
        )
    for loading in (*cycles, catching_up):
        loading.add_argument(
            "--versioning", choices=list(Versioning), default=Versioning.ALL
        )

    command(infer_lake, "archive", "lake")
    compacting = command(compact, "source", "target")
    compacting.add_argument("--file-bytes", type=int, default=TARGET_FILE_BYTES)
    erasing = command(erase, "users", "store", "archive", "rewritten_archive")

    refreshing = command(city_stats, "archive", "lake", "results")
    refreshing.add_argument(
        "--database", metavar="JDBC_URL", help="also refill city_stats there"
    )
    for run in (revenue, repair, restate, unused):
        command(run, "store")

    looking_up = command(history, "store")
    looking_up.add_argument("user_id", type=int)
    for paired in (*cycles, exporting, looking_up):
        paired.add_argument(
            "--attribution", choices=list(Attribution), default=Attribution.ALL
        )

    querying = command(query)
    queries = catalog.queries()
    querying.formatter_class = argparse.RawDescriptionHelpFormatter
    querying.epilog = "\n".join(
        f"{name:30} {inspect.getdoc(run).splitlines()[0]}"
        for name, run in queries.items()
    )
    querying.add_argument("name", choices=list(queries), metavar="name")
    querying.add_argument("data_dir")
    for reading in (looking_up, erasing, querying):
        reading.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=timezone.utc)


def _run_on_schedule(
    spark: SparkSession, job: TickedIngestion | ClosingArchive, args: Args
) -> None:
    staged = read_table_stream(spark, args.staging, STAGING_ORDERS)
    if args.until:
        clock = ManualClock(spark, f"{args.checkpoint}/clock")
        clock.advance(args.until)
        query = job.start(staged, clock.readings(), Schedule(args.checkpoint))
    else:
        # The clock is read several times an interval, so that a tick is noticed soon.
        query = job.start(
            staged, wall_clock(spark), Schedule(args.checkpoint, args.interval / 8)
        )
    query.awaitTermination()


def _build_archive(args: Args) -> Archive:
    return Archive(args.archive, args.lookback, args.attribution)


def _write_or_show(rows: DataFrame, args: Args) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show()
