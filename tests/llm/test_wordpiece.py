from __future__ import annotations

import re
import tracemalloc
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from orderloom.llm import wordpiece
from orderloom.llm.queries import COUNTING_VOCABULARY, word_piece_counts
from orderloom.llm.tokenization import resolve_tokenizer_path
from orderloom.llm.wordpiece import (
    WordPieceAutomaton,
    read_vocabulary,
    with_token_counts,
)
from tests.llm.support import (
    collect_multiset,
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import get_input_data_dir, read_table_rows

PIECES = st.builds(
    str.__add__, st.sampled_from(["", "##"]), st.text("abc", min_size=1, max_size=4)
)


def count_longest_match_tokens(word, vocabulary):
    count = 0
    while word:
        prefix = "##" * (count > 0)
        end = next(
            (n for n in range(len(word), 0, -1) if prefix + word[:n] in vocabulary),
            None,
        )
        if end is None:
            return None
        word, count = word[end:], count + 1
    return count


@given(st.sets(PIECES, max_size=25), st.text("abc", max_size=12))
@settings(max_examples=1_000, deadline=None)
def test_automaton_count_equals_greedy_longest_match(vocabulary, word):
    assert WordPieceAutomaton(vocabulary).count(word) == count_longest_match_tokens(
        word, vocabulary
    )


def test_counts_match_wordpiece_tokenizer(spark):
    vocabulary = read_vocabulary(resolve_tokenizer_path(COUNTING_VOCABULARY))
    token_to_id = {token: i for i, token in enumerate(["[UNK]", *vocabulary])}
    model = WordPiece(token_to_id, unk_token="[UNK]", max_input_chars_per_word=10_000)
    rows = [row for row in make_edge_case_documents() if row[0] != 908]
    rows += [(908, "a" * 300), (1, "Unbelievably, it's ##tokenized: 𓀀𓀁!")]
    expected = Counter()
    for doc_id, text in rows:
        words = re.findall(r"\w+|[^\w\s]", text or "")
        token_ids = [token.id for word in words for token in model.tokenize(word)]
        expected[doc_id, len(words), len(token_ids), token_ids.count(0), "mine"] += 1
    counts_df = with_token_counts(
        with_conflicting_columns(documents(spark, rows)), vocabulary
    )
    assert (
        collect_multiset(
            counts_df, "doc_id", "n_words", "n_tokens", "n_unknown", "counts"
        )
        == expected
    )


def test_counts_match_reference_on_sample_data(spark):
    data_dir = get_input_data_dir("sf0.001")
    expected = Counter()
    vocabulary = set(read_vocabulary(resolve_tokenizer_path(COUNTING_VOCABULARY)))
    for row in read_table_rows(data_dir, "documents"):
        words = re.findall(r"\w+|[^\w\s]", row["text"])
        counts = [count_longest_match_tokens(word, vocabulary) for word in words]
        expected[
            row["doc_id"], len(words), sum(n or 1 for n in counts), counts.count(None)
        ] += 1
    assert collect_multiset(word_piece_counts(spark, data_dir)) == expected


def test_long_texts_without_spaces_are_not_cached():
    cache = wordpiece._ChunkCountCache(WordPieceAutomaton(["a"]))
    tracemalloc.start()
    assert {cache[b"%d" % i + b"x" * 100_000] for i in range(100)} == {(1, 1, 1)}
    retained_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert retained_bytes < 100_000


def test_reads_vocabulary_file_with_one_token_per_line(tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##do\n")
    assert (
        WordPieceAutomaton(read_vocabulary(str(tmp_path / "vocab.txt"))).count("undodo")
        == 3
    )
