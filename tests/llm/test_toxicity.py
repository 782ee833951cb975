from __future__ import annotations

import random
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm import queries
from orderloom.llm.dictionaries import CompressionDictionary
from orderloom.llm.toxicity import (
    drop_toxic,
    train_toxicity_model,
    count_windows,
    with_toxicity_score,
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

LABELS_SCHEMA = "doc_id long, toxic int"

# Nonsense words used as placeholders for insults.
INSULTS = ["grobnak", "zwixel", "fnordish", "quaggut", "blörp", "yuk"]


def make_toxic_text(seed, num_words=60):
    rng = random.Random(seed)
    words = prose(seed, num_words).split()
    for insult in rng.sample(INSULTS, 3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def labelled(num_docs=200):
    rows = [
        (doc_id, prose(doc_id, 60) if doc_id % 5 else make_toxic_text(doc_id))
        for doc_id in range(num_docs)
    ]
    return rows, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(num_docs)]


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = labelled()
    labels += [
        (1, 1),
        (2, None),
        (None, 1),
        (3, 7),
        (777, 1),
        (900, 0),
        (901, 0),
        (908, 0),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows + make_edge_case_documents())
    )
    return train_toxicity_model(docs_df, table(spark, LABELS_SCHEMA, labels))


@pytest.mark.parametrize("count", [1, 6, 300, 1_000])
def test_dictionary_compresses_training_words_better_than_unseen_words(count):
    words = list(dict.fromkeys(prose(1, 4_000).encode().split()))[:count]
    compressed_size = (dictionary := CompressionDictionary.train(words)).measurer()
    assert (
        np.mean([compressed_size(word) <= dictionary.usual + 1 for word in words]) > 0.9
    )
    assert all(
        compressed_size(word.encode()) > dictionary.usual + 1 for word in INSULTS
    )


def test_dictionary_matches_all_windows_when_trained_on_sorted_input():
    words = sorted(set(prose(1, 4_000).encode().split()))[:1_000]
    sizes = list(map(CompressionDictionary.train(words).measurer(), words))
    assert max(sizes) <= min(sizes) + 1


def test_prefixes_and_suffixes_compress_worse_than_full_windows():
    compressed_size = (
        dictionary := CompressionDictionary.train([word.encode() for word in INSULTS])
    ).measurer()
    assert all(
        compressed_size(part) > dictionary.usual + 1
        for part in (b"grob", b"nak", b"dish", b"el")
    )


def test_detects_unseen_forms_of_toxic_stem(spark):
    def make_text(doc_id):
        forms = [
            f"snarglefritz{suffix}"
            for suffix in prose(doc_id, 4).replace(".", "").split()
        ]
        return " ".join(
            [prose(doc_id, 60), *(form[:14] for form in forms if doc_id % 5 == 0)]
        )

    docs_df = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(200)])
    trained_model = train_toxicity_model(
        docs_df, table(spark, LABELS_SCHEMA, labelled()[1]), min_evidence=20
    )
    unseen_text = (
        f"{prose(300, 60)} snarglefritzqx snarglefritzzy snarglefritzww snarglefritzj"
    )
    filtered_df = drop_toxic(
        documents(spark, [(1, unseen_text), (2, prose(300, 60))]), trained_model
    )
    assert collect_multiset(filtered_df, "doc_id") == {(2,): 1}


def test_sliding_windows_cover_entire_text():
    assert count_windows(b"A b, a B!", 2) == {b"a b": 2, b"b a": 1}
    assert count_windows(b"one", 3) == {b"one": 1}
    assert count_windows(b" ?", 2) == {}


def test_classifies_unseen_texts_and_reports_toxic_windows(spark, model):
    rows = [
        (doc_id, make_toxic_text(doc_id) if doc_id % 2 else prose(doc_id, 60))
        for doc_id in range(1_000, 1_100)
    ]
    for row in with_toxicity_score(documents(spark, rows), model).collect():
        assert (row.score >= 0.5) == row.doc_id % 2
        assert row.toxic_windows == [
            word for word in row.text.split() if word in INSULTS
        ]


def test_detects_insults_at_end_of_long_text(spark, model):
    text = f"{prose(1, 200_000)} {', '.join(INSULTS).upper()}!"
    (row,) = with_toxicity_score(documents(spark, [(1, text)]), model).collect()
    assert row.toxic_windows == INSULTS and row.score >= 0.5


def test_adding_insults_never_lowers_score(spark, model):
    rows = [(n, " ".join([*(INSULTS * 5)[:n], *["ka"] * (200 - n)])) for n in range(30)]
    scored_rows = (
        with_toxicity_score(documents(spark, rows), model).orderBy("doc_id").collect()
    )
    assert (np.diff([row.score for row in scored_rows]) >= 0).all() and (
        model.weights[1:] >= 0
    ).all()


def test_long_windows_are_classified_but_not_cached(model):
    is_toxic = model.flagger()
    tracemalloc.start()
    try:
        assert not any(is_toxic(b"%d" % i + b"x" * 100_000) for i in range(200))
        assert tracemalloc.get_traced_memory()[0] < 2**20
    finally:
        tracemalloc.stop()


def test_edge_case_rows_are_scored_and_preserved(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [*make_edge_case_documents(), (1, make_toxic_text(1))])
    )
    docs_df = docs_df.withColumns(dict.fromkeys(["judged", "score"], F.lit("mine")))
    scores = [row.score for row in with_toxicity_score(docs_df, model).collect()]
    assert len(scores) == docs_df.count() and all(0 < score < 1 for score in scores)
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_multiset(filtered_df, "doc_id", "text") == collect_multiset(
        documents(spark, make_edge_case_documents())
    )


def test_benign_words_in_toxic_near_duplicates_are_not_flagged(spark):
    rows, labels = labelled()
    near_duplicates = [
        (doc_id, f"{make_toxic_text(0)} harmless bystanders nr{doc_id}")
        for doc_id in range(300, 400)
    ]
    labels += [(doc_id, 1) for doc_id, _ in near_duplicates]
    trained_model = train_toxicity_model(
        documents(spark, rows + near_duplicates), table(spark, LABELS_SCHEMA, labels)
    )
    is_toxic = trained_model.flagger()
    assert (
        is_toxic(b"grobnak")
        and not is_toxic(b"harmless")
        and not is_toxic(b"bystanders")
    )


def test_bigram_windows_learn_toxic_phrase_of_benign_words(spark):
    def make_text(doc_id):
        return f"{prose(doc_id, 40)} {'pickled walrus' if doc_id % 5 == 0 else 'walrus or pickled'}"

    docs_df = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(250)])
    trained_model = train_toxicity_model(
        docs_df, table(spark, LABELS_SCHEMA, labelled()[1]), window_words=2
    )
    filtered_df = drop_toxic(docs_df.filter("doc_id >= 200"), trained_model)
    assert collect_multiset(filtered_df, "doc_id") == {
        (doc_id,): 1 for doc_id in range(200, 250) if doc_id % 5
    }


@pytest.mark.parametrize(
    ("labels", "kept"), [([], 4), ([(1, 0)], 4), ([(1, 1), (2, 1), (3, 1)], 0)]
)
def test_falls_back_to_base_rate_with_too_few_labels(spark, labels, kept):
    docs_df = documents(
        spark, [(1, "Some text."), (2, None), (3, "More."), (4, "Unlabelled.")]
    )
    trained_model = train_toxicity_model(docs_df, table(spark, LABELS_SCHEMA, labels))
    assert drop_toxic(docs_df, trained_model).count() == kept


def test_held_out_accuracy_on_sample_data(spark):
    data_dir = get_input_data_dir("sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    scored_rows = queries.toxicity_scores(spark, data_dir).collect()
    assert len(scored_rows) == len(read_table_rows(data_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in scored_rows)
    eval_rows = [row for row in scored_rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted for row in eval_rows if labels[row.doc_id]]) > 0.85
    assert (
        np.mean([row.predicted for row in eval_rows if not labels[row.doc_id]]) < 0.01
    )
