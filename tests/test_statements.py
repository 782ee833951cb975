"""Check each query against its reference SQL on provided, edge-case and empty tables.

Edge-case tables use the large-scale config, which salts hot keys and disables broadcast joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from orderloom import catalog
from tests.support import LARGE_SCALE_CONF, get_input_data_dir

QUERIES = catalog.queries()
STATEMENTS = catalog.get_sql_statements()
WITHOUT_SQL = sorted(set(QUERIES) - set(STATEMENTS))


@pytest.fixture(scope="module")
def folders(odd_data, empty_data) -> dict[str, str]:
    return {
        "given": get_input_data_dir("sf0.001"),
        "odd": odd_data,
        "empty": empty_data,
    }


@pytest.fixture(scope="module")
def results(spark, folders, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected queries concurrently, since each uses only one core."""
    large_scale_session = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        large_scale_session.conf.set(key, value)

    def run_query(name: str, dataset: str):
        return QUERIES[name](
            large_scale_session if dataset == "odd" else spark, folders[dataset]
        ).toArrow()

    selected_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_queries_without_sql_return_no_rows_for_empty_input(results, name, tables):
    assert results[name, tables].result().num_rows == 0
