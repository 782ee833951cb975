from __future__ import annotations

import random
from collections import Counter
from functools import cache

import pytest
import regex
from pyspark import Broadcast, SparkContext

from orderloom.llm import queries
from orderloom.llm.decontamination import drop_contaminated, with_benchmark_matches
from tests.llm.support import (
    collect_multiset,
    documents,
    make_edge_case_documents,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import get_input_data_dir, read_table_rows

BENCHMARK_SCHEMA = "item_id long, text string"


@cache
def plain_shingles(text, width):
    words = regex.findall(
        r"\p{Han}|[^\p{Han}\s[:punct:]$+<=>^`|~]+", (text or "").lower()
    )
    return len(words), {
        tuple(words[i : i + width]) for i in range(len(words) - width + 1)
    }


def brute_force_matches(text, items):
    overlaps = {}
    for item_id, item_text in items:
        if width := min(plain_shingles(item_text, 1)[0], 5):
            (_, item_shingles), (_, doc_shingles) = plain_shingles(
                item_text, width
            ), plain_shingles(text, width)
            overlaps[item_id] = len(item_shingles & doc_shingles) / len(item_shingles)
    return tuple(
        sorted((i, overlap) for i, overlap in overlaps.items() if overlap >= 0.8)
    )


@pytest.mark.parametrize("block_bytes", [2**24, 4_000])
def test_matches_equal_brute_force_at_all_sizes(spark, block_bytes):
    rng = random.Random(3)
    items = [
        (i, prose(1_000 + i, size))
        for i, size in enumerate([5, 6, 9, 14, 24, 54, 150, 600])
    ]
    rows = make_edge_case_documents()
    for doc_id in range(160):
        words = rng.choice(items)[1].split()
        passage = " ".join(words[: round(len(words) * rng.uniform(0.7, 1.1))])
        filler = prose(doc_id, rng.choice([0, 10, 500, 5_000]))
        rows.append((doc_id, f"{filler} {passage} {filler[:90]}"))
    items += [items[3], (50, items[3][1]), (51, None), (52, ""), (53, "one")]
    cjk_text = "".join(chr(0x4E00 + 37 * i) for i in range(30))
    items += [(54, "Name the saltiest sea"), (55, cjk_text), (56, cjk_text[-3:])]
    rows += [(200, "So name the saltiest sea."), (201, "name the saltiest lake, sea")]
    rows += [(202, f"文本{cjk_text}。文本"), (203, cjk_text[:27]), (204, cjk_text[15:])]

    docs_df = with_conflicting_columns(documents(spark, rows))
    result_df = with_benchmark_matches(
        docs_df, table(spark, BENCHMARK_SCHEMA, items), block_bytes=block_bytes
    )
    actual = Counter(
        (r.doc_id, tuple(map(tuple, r.matches))) for r in result_df.collect()
    )
    assert actual == Counter(
        (doc_id, brute_force_matches(text, items)) for doc_id, text in rows
    )
    assert {
        (200, ((54, 1.0),)),
        (201, ()),
        (202, ((55, 1.0), (56, 1.0))),
    } <= actual.keys()
    assert 50 < sum(bool(matches) for _, matches in actual) < 150


def test_large_benchmark_is_broadcast_one_block_at_a_time(spark, monkeypatch):
    events = []
    original_broadcast = SparkContext.broadcast
    original_destroy = Broadcast.destroy
    monkeypatch.setattr(
        SparkContext,
        "broadcast",
        lambda *args: events.append("+") or original_broadcast(*args),
    )
    monkeypatch.setattr(
        Broadcast,
        "destroy",
        lambda *args: events.append("-") or original_destroy(*args),
    )
    items = [(i, prose(i, 30)) for i in range(9)]
    block_bytes = sum(len(text.encode()) for _, text in items) // 3 + 1
    docs_df = documents(spark, [*items, items[0], (9, None), (10, prose(10, 30))])
    clean_df = drop_contaminated(
        docs_df, table(spark, BENCHMARK_SCHEMA, items), block_bytes=block_bytes
    )
    assert collect_multiset(clean_df, "doc_id") == Counter([(9,), (10,)])
    assert "".join(events) == "+-" * 3


def test_matching_ignores_case_punctuation_and_whitespace(spark):
    item_text = "Which élan of the seven seas is the saltiest one?"
    reformatted_text = "Quiz: “WHICH ÉLAN of the\nseven-seas  is the saltiest one”"
    rows = [(1, reformatted_text), (2, item_text[:30]), (3, None)]
    docs_df = with_conflicting_columns(documents(spark, rows))
    clean_df = drop_contaminated(
        docs_df, table(spark, BENCHMARK_SCHEMA, [(None, item_text)])
    )
    assert clean_df.columns == docs_df.columns
    assert collect_multiset(clean_df, "doc_id", "matches") == Counter(
        [(2, "mine"), (3, "mine")]
    )
    assert drop_contaminated(docs_df, table(spark, BENCHMARK_SCHEMA, [])).count() == 3


def test_contamination_matches_brute_force_on_sample_data(spark):
    data_dir = get_input_data_dir("sf0.01")
    expected = Counter()
    items = [
        (row["item_id"], row["text"]) for row in read_table_rows(data_dir, "benchmark")
    ]
    for row in read_table_rows(data_dir, "documents"):
        matches = dict(brute_force_matches(row["text"], items))
        max_overlap = max(matches.values(), default=None)
        item_ids = ",".join(map(str, matches))
        expected[row["doc_id"], bool(matches), len(matches), max_overlap, item_ids] += 1
    assert (
        collect_multiset(queries.benchmark_contamination(spark, data_dir)) == expected
    )
    assert any(row[1] for row in expected)
