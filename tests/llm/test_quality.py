from __future__ import annotations

import math
import zlib

import numpy as np
import pytest

from orderloom.llm import queries
from orderloom.llm.boosting import BoostingParams, fit_trees
from orderloom.llm.quality import (
    FEATURE_NAMES,
    drop_low_quality,
    statistics,
    train_quality_model,
    with_quality_score,
)
from tests.llm.support import (
    collect_multiset,
    documents,
    make_edge_case_documents,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import get_input_data_dir, read_table_rows

LABELS_SCHEMA = "doc_id long, quality int"


def test_trees_learn_xor_and_vectorized_scores_match_scalar_traversal():
    samples = np.random.default_rng(0).uniform(size=(6_000, 3))
    labels = ((samples[:, 0] > 0.3) ^ (samples[:, 1] > 0.6)).astype(int)
    model = fit_trees(samples[:4_000], labels[:4_000], BoostingParams(trees=20))
    scores = model.probabilities(samples)
    assert ((scores >= 0.5) == labels)[4_000:].mean() > 0.98
    for sample, score in zip(samples[:20], scores):
        margin = model.base
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            margin += leaves[node - len(features)]
        assert score == pytest.approx(1 / (1 + math.exp(-margin)))


@pytest.mark.parametrize("text", [b"", b" \n", b"\xff\xfe", b"a" * 10**6], ids=range(4))
def test_statistics_are_finite(text):
    assert np.isfinite(statistics(text)).sum() == len(FEATURE_NAMES)


def test_held_out_accuracy_on_sample_data(spark):
    data_dir = get_input_data_dir("sf0.1")
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }
    scored_rows = queries.quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored_rows
    )
    is_correct = [
        r.predicted == true_labels[r.doc_id]
        for r in scored_rows
        if r.held_out and r.doc_id in true_labels
    ]
    assert np.mean(is_correct) > 0.95


def test_scores_edge_case_rows_and_ignores_invalid_labels(spark):
    # Even IDs get synthetic spam: uppercase text with repeated symbols.
    rows = [
        (doc_id, prose(doc_id, 60) if doc_id % 2 else "BUY!! NOW$$ " * (doc_id + 5))
        for doc_id in range(60)
    ]
    labels = [
        *[(doc_id, doc_id % 2) for doc_id in range(60)],
        (0, 1),
        (1, None),
        (None, 0),
        (3, 7),
        (77, 1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows + make_edge_case_documents())
    )
    model = train_quality_model(
        docs_df, table(spark, LABELS_SCHEMA, labels), max_training_rows=50
    )
    scores = [row.score for row in with_quality_score(docs_df, model).collect()]
    assert len(scores) == docs_df.count() and all(0 <= score <= 1 for score in scores)
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    labelled_df = filtered_df.filter("doc_id BETWEEN 0 AND 59")
    assert collect_multiset(labelled_df, "doc_id") == {
        (doc_id,): 1 for doc_id in range(1, 60, 2)
    }


@pytest.mark.parametrize(("labels", "kept"), [([], 2), ([(1, 1)], 2), ([(1, 0)], 0)])
def test_predicts_base_rate_with_too_few_labels(spark, labels, kept):
    docs_df = documents(spark, [(1, "Some text."), (2, None)])
    model = train_quality_model(docs_df, table(spark, LABELS_SCHEMA, labels))
    assert drop_low_quality(docs_df, model).count() == kept
