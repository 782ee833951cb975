from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderloom.llm import queries
from orderloom.llm.encoder import Encoder
from orderloom.llm.packing import pack_pieces, sequences
from orderloom.llm.packing_plan import (
    enumerate_exact_fills,
    non_negative_least_squares,
    plan_packing,
)
from orderloom.llm.tokenization import tokenize_into_pieces, resolve_tokenizer_path
from tests.llm.support import (
    collect_multiset,
    documents,
    make_edge_case_documents,
    table,
    with_conflicting_columns,
)
from tests.support import get_input_data_dir, read_table_rows


def summarize_packing_plan(plan):
    """Return the token count per sequence and the number of packed pieces per length."""
    token_counts, piece_counts = Counter(), Counter()
    for length, first_rank, num_pieces, first_sequence, pieces_per_sequence in plan:
        assert first_rank == piece_counts[length]
        piece_counts[length] += num_pieces
        for rank in range(num_pieces):
            token_counts[first_sequence + rank // pieces_per_sequence] += length
    return token_counts, piece_counts


def reference_token_chunks(rows, tokenizer_name, max_length):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), max_length):
            piece = np.array(ids[start : start + max_length], "<u4")
            yield doc_id, start, len(piece), len(ids), piece.tobytes()


def test_enumerates_all_exact_fills_up_to_max_depth():
    assert list(enumerate_exact_fills(5, 3)) == [
        (5,),
        (4, 1),
        (3, 2),
        (3, 1, 1),
        (2, 2, 1),
    ]


@pytest.mark.parametrize("seed", range(5))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(3, size=(12, 40)).astype(float)
    target = rng.uniform(0, 99, 12)
    solution = non_negative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and neg_gradient.max() < 1e-6
        and np.abs(neg_gradient[solution > 0]).max() < 1e-6
    )


@given(
    st.lists(st.integers(0, 30), min_size=1, max_size=45),
    st.integers(1, 20),
    st.integers(1, 4),
)
@settings(deadline=None)
def test_plan_packs_all_pieces_within_sequence_length(counts, num_classes, depth):
    token_counts, piece_counts = summarize_packing_plan(
        plan_packing(np.array([0, *counts]), depth, num_classes)
    )
    assert piece_counts == Counter(dict(enumerate(counts, 1)))
    assert sorted(token_counts) == list(range(len(token_counts)))
    assert max(token_counts.values(), default=0) <= len(counts)


def test_plan_avoids_padding_where_longest_first_is_suboptimal():
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = 600, 600, 600, 1_200
    assert len(summarize_packing_plan(plan_packing(histogram, depth=4))[0]) == 900


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_pieces_match_reference_tokenizer(spark, name):
    rows = [
        *make_edge_case_documents(),
        (1, "ΟΔΟΣ ́e İ\x1cx\x85y it'S <|endoftext|>z 123 \v"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    pieces_df = tokenize_into_pieces(docs_df, resolve_tokenizer_path(name), 1, 64)
    assert collect_multiset(pieces_df) == Counter(
        reference_token_chunks(rows, name, 64)
    )


@pytest.fixture(scope="module")
def encoder():
    return Encoder(
        Path(resolve_tokenizer_path(queries.PACKING_TOKENIZER)).read_text(
            encoding="utf-8"
        )
    )


@given(st.lists(st.text("aZßÉİ'st.,!#<|>1 \n\x85\u0301") | st.text(), max_size=5))
@settings(max_examples=300, deadline=None)
def test_cached_word_encoding_matches_full_text_encoding(encoder, texts):
    expected = [
        encoder._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    actual = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    assert encoder.is_by_words
    assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == expected


def test_sequences_preserve_all_pieces_and_are_padded(spark):
    docs_df = documents(
        spark,
        make_edge_case_documents()
        + [(doc_id, "word " * doc_id) for doc_id in range(90)],
    )
    pieces_df = tokenize_into_pieces(
        docs_df, resolve_tokenizer_path(queries.PACKING_TOKENIZER), 1, 128
    )
    packed_df = pack_pieces(
        pieces_df.withColumns({"rank": pieces_df.start, "offset": pieces_df.start}), 128
    )
    sequences_by_id = {
        row.sequence_id: row for row in sequences(packed_df, 128, pad_id=7).collect()
    }
    for piece in packed_df.collect():
        ids = sequences_by_id[piece.sequence_id].ids
        assert ids[4 * piece.offset : 4 * (piece.offset + piece.length)] == piece.ids
        assert piece.rank == piece.start
    for row in sequences_by_id.values():
        assert np.frombuffer(row.ids, "<u4")[sum(row.piece_lengths) :].tolist() == [
            7
        ] * (128 - sum(row.piece_lengths))


@pytest.mark.parametrize("length", [None, 0, 9])
def test_raises_on_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(table(spark, "length int", [(3,), (length,)]), 8)


def test_packs_sample_data_contiguously_with_little_padding(spark):
    rows = [
        (r["doc_id"], r["text"])
        for r in read_table_rows(get_input_data_dir("sf0.01"), "documents")
    ]
    packed_rows = queries.packed_sequences(
        spark, get_input_data_dir("sf0.01")
    ).collect()
    expected = reference_token_chunks(rows, queries.PACKING_TOKENIZER, 2_048)
    assert Counter(tuple(row)[:5] for row in packed_rows) == Counter(
        (doc_id, start, length, zlib.crc32(ids), total)
        for doc_id, start, length, total, ids in expected
    )
    end_offsets = defaultdict(int)
    for piece in sorted(packed_rows, key=lambda row: row.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values()) <= 2_048
    assert sum(end_offsets.values()) > 0.98 * 2_048 * len(end_offsets)
