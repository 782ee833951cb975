from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderloom.llm import queries
from orderloom.llm.packing import pack_pieces
from orderloom.llm.sharding import with_shards
from orderloom.llm.url_filter import apply_url_rules, create_rules_df
from tests.llm.support import (
    collect_multiset,
    documents,
    make_edge_case_documents,
    prose,
    table,
    with_conflicting_columns,
    with_unhashable_columns,
)
from tests.support import get_input_data_dir, read_table_rows

FULL_DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long"
)
QUERIES = [
    queries.embedding_near_duplicates,
    queries.repeated_passages,
    queries.simhash_near_duplicates,
    queries.url_verdicts,
    queries.word_piece_counts,
    queries.benchmark_contamination,
    queries.page_main_texts,
    queries.document_shards,
    queries.packed_sequences,
    queries.quality_scores,
    queries.vector_codes,
    queries.toxicity_scores,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "embeddings", "pages", "benchmark", "labels"):
        schema = pq.read_schema(Path(get_input_data_dir("sf0.001")) / f"{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    data_dir = get_input_data_dir("sf0.01")
    high_quality_ids = {
        row["doc_id"]
        for row in read_table_rows(data_dir, "labels")
        if row["quality"] == 1
    }
    clean_texts = [
        row["text"]
        for row in read_table_rows(data_dir, "documents")
        if row["doc_id"] in high_quality_ids
    ]
    words = " ".join(clean_texts).split()
    # Reorder real words so that the only duplicate passages are those injected below.
    texts = [" ".join(words[start::211][:300]) + "." for start in range(6)]
    benchmark_text = read_table_rows(data_dir, "benchmark")[0]["text"]
    rows = [
        *enumerate(texts[:4]),
        (10, " ".join(f"{word}$$$" for word in texts[4].split())),
        (11, texts[0]),
        (12, texts[1].replace(" ", "  ", 1)),
        (13, f"{texts[4]}\n{texts[2][:400]}"),
        (14, f"{texts[5]}\n{benchmark_text}"),
    ]
    docs_df = table(
        spark,
        FULL_DOCUMENTS_SCHEMA,
        [(doc_id, text, "en", None, len(text)) for doc_id, text in rows],
    )
    dropped_ids_by_stage = []
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        input_ids = {row.doc_id for row in docs_df.collect()}
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        assert spark.read.parquet(str(tmp_path / name)).dtypes == docs_df.dtypes
        docs_df = spark.read.parquet(str(tmp_path / name))
        dropped_ids_by_stage.append(
            input_ids - {row.doc_id for row in docs_df.collect()}
        )
    assert dropped_ids_by_stage == [{10}, {11, 12}, set(), {14}]
    expected_texts = {**dict(enumerate(texts[:4])), 13: f"{texts[4]}\n"}
    assert {r.doc_id: (r.text, r.n_chars) for r in docs_df.collect()} == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.PIPELINE_STAGES,
    ids=dict(corpus_pipeline.PIPELINE_STAGES),
)
def test_stage_handles_edge_case_rows_and_extra_columns(spark, name, stage):
    docs_df = with_conflicting_columns(
        table(spark, FULL_DOCUMENTS_SCHEMA, make_edge_case_documents())
    )
    result_df = stage(spark, docs_df, get_input_data_dir("sf0.001"))
    id_counts = Counter(row.doc_id for row in result_df.collect())
    if name == "packing":
        assert id_counts.keys() == {doc_id for doc_id, _ in make_edge_case_documents()}
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert id_counts and id_counts <= Counter(
            doc_id for doc_id, _ in make_edge_case_documents()
        )


@pytest.mark.parametrize("name", ["near_duplicates", "repeated_passages", "packing"])
def test_task_retries_do_not_change_results(spark, name):
    def fail_on_first_attempt(batches):
        from pyspark import TaskContext

        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    data_dir = get_input_data_dir("sf0.001")
    stage = dict(corpus_pipeline.PIPELINE_STAGES)[name]
    docs_df = queries.read(spark, data_dir, "documents")
    flaky_df = docs_df.mapInArrow(fail_on_first_attempt, docs_df.schema)
    assert collect_multiset(stage(spark, flaky_df, data_dir)) == collect_multiset(
        stage(spark, docs_df, data_dir)
    )


@pytest.mark.parametrize(
    "name", [*dict(corpus_pipeline.PIPELINE_STAGES), "shards", "urls"]
)
def test_map_and_variant_columns_pass_through_when_hot_keys_are_split(
    spark, as_if_huge, name
):
    docs_df = documents(
        spark, [(1, prose(1, 60)), *[(2, f"{prose(1, 60)} {prose(2, 60)}")] * 60]
    )
    docs_df = docs_df.withColumns(
        {"url": F.lit("http://a.net/"), "length": F.lit(100).cast("long")}
    )
    aliases_df = table(spark, "source string, target string", [])
    extra_operators = {
        "shards": lambda _, df, __: with_shards(df, 2),
        "packing": lambda _, df, __: pack_pieces(df),
        "urls": lambda _, df, __: apply_url_rules(
            df, create_rules_df(spark, queries.URL_RULES), aliases_df
        ),
    }
    operator = {**dict(corpus_pipeline.PIPELINE_STAGES), **extra_operators}[name]
    rows = operator(
        spark, with_unhashable_columns(docs_df), get_input_data_dir("sf0.001")
    ).collect()
    assert len(rows) == (2 if name == "near_duplicates" else 61) or name == "quality"
    assert all(
        row.headers == {"server": "none"} and str(row.extra) == '{"a":[1]}'
        for row in rows
    )


def test_full_pipeline_packs_most_documents(spark):
    packed_rows = corpus_pipeline.run(spark, get_input_data_dir("sf0.001")).collect()
    assert 120 < len({row.doc_id for row in packed_rows}) < 180
