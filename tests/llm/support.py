"""Helpers and small tables for the corpus tests. All texts, pages and URLs are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"
MAX_LONG = 2**63 - 1

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row id doc variant order rank length shard sequence runs rest node best counts matches "
    "_band _first band first size serial tie share further digest wave a.b"
).split()


def table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).repartition(num_partitions)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def with_unhashable_columns(df: DataFrame) -> DataFrame:
    headers = F.create_map(F.lit("server"), F.lit("none"))
    return df.withColumns(
        {"headers": headers, "extra": F.parse_json(F.lit('{"a": [1]}'))}
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    selected_df = df.select(*columns) if columns else df
    return Counter(tuple(row) for row in selected_df.collect())


def prose(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sa vé or in dü pe lan".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, a very long text, and duplicate texts, rows and IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (903, "one"),
        (904, prose(904, 45_000)),
        (905, prose(905, 80)),
        (905, prose(905, 80)),
        (905, prose(906, 60)),
        (907, prose(905, 80)),
        (None, prose(906, 60)),
        (None, None),
        (-3, "Ünï 漢字 😀\x00 x y " * 9),
        (908, "a" * 3_000),
        (909, "b" + "a" * 70),
    ]


def find_component_min_ids(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the minimum ID in each row's connected component. Edges are pairs of row indices."""
    min_ids, edges = list(ids), list(edges)
    while any(min_ids[a] != min_ids[b] for a, b in edges):
        for a, b in edges:
            min_ids[a] = min_ids[b] = min(min_ids[a], min_ids[b])
    return min_ids


def null_to_sentinel(doc_id: int | None) -> int:
    return MAX_LONG + 1 if doc_id is None else doc_id


def sentinel_to_null(doc_id: int) -> int | None:
    return None if doc_id > MAX_LONG else doc_id
