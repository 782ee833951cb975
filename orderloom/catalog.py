"""Registry of the built-in queries and their reference SQL.

Every package has a ``queries`` module whose public functions take ``(spark, data_dir)``. A query
with an exact result also has a ``sql/<query name>.sql`` file in its package. Those files run on
DuckDB over views named after the tables and favor clarity over scalability. The tests compare
query results against them.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "staging",
    "vault",
    "mart",
    "lake",
    "plans",
    "streaming",
    "reports",
    "models",
)

# Maps each alternative implementation to the query whose result and reference SQL it shares.
_EQUIVALENT_QUERIES = {}


def queries() -> dict[str, Query]:
    """Return all queries keyed by name, in package order."""
    modules = [import_module(f"orderloom.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_sql_statements() -> dict[str, str]:
    """Return the available reference SQL, keyed by query name."""
    sql_files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    statements = {path.stem: path.read_text(encoding="utf-8") for path in sql_files}
    return statements | {
        name: statements[equivalent] for name, equivalent in _EQUIVALENT_QUERIES.items()
    }
