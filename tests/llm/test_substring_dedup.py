from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import queries, substring_dedup
from orderloom.llm.substring_dedup import remove_repeated_passages, with_repeated_spans
from orderloom.llm.suffixes import longest_previous_factors
from tests.llm.support import (
    collect_multiset,
    documents,
    null_to_sentinel,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import get_input_data_dir, read_table_rows


def brute_force_spans(rows, length):
    texts = [(null_to_sentinel(doc_id), (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(texts):
        for start in range(len(text) - length + 1):
            first_doc_ids.setdefault(text[start : start + length], doc_id)
    for doc_id, text in texts:
        covered = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if first_doc_ids[text[start : start + length]] < doc_id:
                covered[start : start + length] = b"\1" * length
        yield tuple(match.span() for match in re.finditer(b"\1+", covered))


def make_spliced_documents():
    """Build documents from excerpts of a few sources, giving overlapping repeats of varied length."""
    rng = random.Random(1)
    sources = [prose(seed, 120) for seed in range(5)]

    def sample_excerpt():
        start = rng.randrange(500)
        return rng.choice(sources)[start : start + rng.randint(20, 130)]

    return [
        (doc_id, "".join(sample_excerpt() for _ in range(rng.randint(1, 6))))
        for doc_id in range(150)
    ]


@given(
    st.lists(
        st.tuples(st.text("ab\0", min_size=6, max_size=6), st.integers(0, 5)),
        min_size=1,
    )
)
@settings(deadline=None)
def test_longest_previous_factors_match_brute_force(suffixes):
    def lcp_length(a, b):
        return next((i for i in range(6) if a[i] != b[i]), 6)

    rows = np.array([list(text.encode()) for text, _ in suffixes], np.uint8)
    actual = longest_previous_factors(
        rows, np.array([position for _, position in suffixes])
    )
    expected = [
        max([lcp_length(a, b) for b, q in suffixes if q < p], default=0)
        for a, p in suffixes
    ]
    assert actual.tolist() == expected


@pytest.mark.parametrize(
    ("length", "capacity", "fan_out"),
    [(50, 4_000_000, 1_024), (50, 150, 1_024), (16, 5_000, 1_024), (33, 900, 8)],
)
def test_spans_match_brute_force_regardless_of_suffix_bucketing(
    spark, monkeypatch, length, capacity, fan_out
):
    monkeypatch.setattr(substring_dedup, "MAX_FAN_OUT", fan_out)
    long_text = prose(904, 45_000)
    boundary_text = long_text.encode()[2**17 - 40 : 2**17 + 40].decode(errors="ignore")
    rows = [
        *make_spliced_documents(),
        *make_edge_case_documents(),
        (950, boundary_text),
        (-9, boundary_text),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    results = with_repeated_spans(docs_df, length, bucket_suffixes=capacity).collect()
    actual = Counter(
        (r.doc_id, r.text, tuple(map(tuple, r.repeated_spans)), r.runs) for r in results
    )
    expected = zip(rows, brute_force_spans(rows, length))
    assert actual == Counter((*row, spans, "mine") for row, spans in expected)


def test_keeps_first_occurrence_and_removes_partially_matched_character(spark):
    passage = "x" * 20 + "0123456789" * 4
    rows = [(1, f"{passage}é"), (2, f"Start {passage}è end"), (3, f"{passage}é")]
    rows += [(4, None), (5, "")]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (6, passage[::-1] * 2)])
    )
    deduped_df = remove_repeated_passages(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [rows[0], (2, "Start  end"), (4, None), (5, ""), (6, passage[::-1] * 2)]
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(expected)


def test_digests_match_brute_force_on_sample_data(spark):
    rows = [
        (r["doc_id"], r["text"])
        for r in read_table_rows(get_input_data_dir("sf0.001"), "documents")
    ]
    expected = Counter()
    for (doc_id, text), spans in zip(rows, brute_force_spans(rows, 50)):
        data, offsets = text.encode(), [
            0,
            *(offset for span in spans for offset in span),
            None,
        ]
        deduped = b"".join(
            data[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )
        digest = hashlib.sha256(deduped).hexdigest()
        expected[doc_id, len(data), len(data) - len(deduped), len(spans), digest] += 1
    assert (
        collect_multiset(
            queries.repeated_passages(spark, get_input_data_dir("sf0.001"))
        )
        == expected
    )


def test_removes_split_characters_at_both_span_ends_and_preserves_others(spark):
    passage = "0123456789" * 5
    # The replacement characters are intentional: they simulate previously misdecoded text.
    rows = [(1, f"😀{passage}😀"), (2, f"\ufffd a\ufffd𠘀{passage}😁\ufffdb \ufffd")]
    deduped_df = remove_repeated_passages(documents(spark, rows))
    assert collect_multiset(deduped_df) == Counter(
        [rows[0], (2, "\ufffd a\ufffd\ufffdb \ufffd")]
    )


def test_text_column_name_is_case_insensitive(spark):
    docs_df = documents(spark, [(1, prose(1, 40)), (2, f"{prose(1, 40)}!")]).toDF(
        "Doc_Id", "Text"
    )
    assert collect_multiset(remove_repeated_passages(docs_df), "Text") == {
        (prose(1, 40),): 1,
        ("!",): 1,
    }
