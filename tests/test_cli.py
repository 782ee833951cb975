"""End-to-end CLI tests, from generating synthetic orders to publishing metrics."""

from __future__ import annotations

import pytest

from orderloom.cli import main
from orderloom.schemas import CITY_STATS, MART_ORDERS, STAGING_ORDERS
from orderloom.sources.store import Store
from tests.support import assert_same_rows, make_dataframe, records
from tests.test_ingestion import ORDERS, stage


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


@pytest.mark.parametrize("command", ["ingest", "stream"])
def test_pipeline_from_generated_orders_to_city_stats(
    spark, run, database, tmp_path, command
):
    staging, store, archive, results = (
        tmp_path / name for name in ("in", "store", "raw", "out")
    )
    checkpoint_args = [tmp_path / "checkpoint"] if command == "stream" else []
    for batch_id in (1, 2):
        assert "200 orders" in run(
            "generate", staging, "--rows", 200, "--batch-id", batch_id
        )
        run(
            command, staging, store, archive, *checkpoint_args, "--attribution", "as_of"
        )
    mart_rows = records(Store(spark, str(store)).read(MART_ORDERS))
    assert 395 <= len(mart_rows) <= 400
    assert run("revenue", store) == f"${sum(row['price'] for row in mart_rows):,.2f}\n"

    output = run("city-stats", archive, results, results, "--database", database.url)
    assert "0 lines set aside" in output
    assert_same_rows(
        database.read(CITY_STATS), Store(spark, str(results)).read(CITY_STATS)
    )
    for city in records(database.read(CITY_STATS)):
        assert (city["average_check"] >= 500) == (city["user_city"][0] <= "H")

    run(
        "history", store, 1, "--attribution", "latest", "--output", tmp_path / "history"
    )
    history_df = spark.read.parquet(str(tmp_path / "history"))
    assert history_df.count() == sum(row["user_id"] == 1 for row in mart_rows)


def test_drains_database_queue_and_syncs_mart(spark, run, database, tmp_path):
    database.append(STAGING_ORDERS, make_dataframe(spark, STAGING_ORDERS, ORDERS))
    run("drain", database.url, tmp_path / "store", tmp_path / "raw", "first")
    assert database.read(STAGING_ORDERS).isEmpty()
    assert run("sync-database", tmp_path / "store", database.url) == "5 orders added\n"


def test_maintenance_commands_on_adopted_store(run, odd_data, tmp_path):
    run("adopt", odd_data, tmp_path)
    for command in ("repair", "restate"):
        assert not run(command, tmp_path).startswith("0 ")
        assert run(command, tmp_path).startswith("0 ")
    assert run("unused", tmp_path).startswith(f"{tmp_path}/mart_orders/")


def test_runs_predefined_query(run, odd_data):
    assert "revenue_text" in run("query", "total_revenue", odd_data)


def test_loads_database_vault_from_queue_and_exports_it(spark, run, database, tmp_path):
    database.append(STAGING_ORDERS, make_dataframe(spark, STAGING_ORDERS, ORDERS))
    assert "link_orders: 5 rows" in run("load-database", database.url)
    output = run("export-database", database.url, tmp_path / "store", tmp_path / "raw")
    assert output == "mart_orders: 5 rows\narchive: 13 rows\n"
    assert run("history", database.url, 2).count("Zurich") == 4
    assert "13 rows compacted" in run("infer-lake", tmp_path / "raw", tmp_path / "lake")


def test_catch_up_compact_and_erase_commands(spark, run, tmp_path):
    staging = stage(tmp_path / "in", "all", ORDERS)
    store = tmp_path / "store"
    catch_up_args = "catch-up", staging, store, tmp_path / "saved", "--max-rows", 4
    assert run(*catch_up_args, "--max-batches", 1) == "files are still waiting\n"
    assert run(*catch_up_args) == "caught up\n"
    assert "sat_users: 2 files before" in run("compact", store, store)
    erasure_list = stage(tmp_path / "listed", "first", ORDERS[:1])
    assert f"{store}/sat_users/" in run(
        "erase", erasure_list, store, tmp_path / "raw", tmp_path / "new"
    )


def test_time_driven_streams_run_until_given_timestamp(spark, run, tmp_path):
    staging = stage(tmp_path / "in", "all", ORDERS[:3])
    store = tmp_path / "store"
    run(
        "tick",
        staging,
        store,
        tmp_path / "raw",
        tmp_path / "ticks",
        "--until",
        "2024-01-02",
    )
    assert len(list(tmp_path.glob("raw/20*/backup_*"))) == 2
    closed_runs_dir = tmp_path / "closed"
    until = "2024-01-02 00:10"
    run(
        "close-runs",
        staging,
        store,
        closed_runs_dir,
        tmp_path / "runs",
        "--until",
        until,
    )
    assert "6 rows compacted" in run("city-stats", closed_runs_dir, store, store)
