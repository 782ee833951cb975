from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from orderloom.session import build_session
from orderloom.sources.database import Database
from orderloom.sources.store import Store
from tests.odd_shop import make_edge_case_tables
from tests.support import (
    LARGE_SCALE_CONF,
    get_input_data_dir,
    settings,
    write_data_folder,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "orderloom-tests",
        # Retry failed tasks as a cluster would; plain local mode does not retry.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The tables are tiny, so the optimizing JIT compiler would cost more than it saves.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m"
            ),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def database(spark: SparkSession) -> Iterator[Database]:
    with Database.of_session(spark) as in_memory_db:
        yield in_memory_db


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(params=["odd", "sf0.01"])
def any_data(request: pytest.FixtureRequest, odd_data: str) -> str:
    """Return a data directory: edge cases with hot-key splitting, or sf0.01 with default config."""
    if request.param != "odd":
        return get_input_data_dir(request.param)
    request.getfixturevalue("as_if_huge")
    return odd_data


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))
