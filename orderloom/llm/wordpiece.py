"""Linear-time WordPiece token counting, without building the tokens.

See Song et al., "Fast WordPiece Tokenization" (2021). The vocabulary is stored in a trie. When a
node has no edge for the next character, its failure link gives the state that greedy longest-match
would reach after emitting the completed tokens, and the node stores how many are emitted. The input
is therefore scanned once, with no backtracking.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable
from functools import lru_cache
from pathlib import Path

import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.rows import nest_columns, unnest_columns, utf8_bytes
from orderloom.llm.tasks import map_values

CONTINUATION_PREFIX = "##"

_WORD_START, _INSIDE_WORD, _NOWHERE = 0, 1, -1
_SENTENCEPIECE_SPACE = "▁"
_WORD_PATTERN = re.compile(r"\w+|[^\w\s]")
_MAX_CACHE_ENTRIES = 2**18
_MAX_CACHED_CHUNK_BYTES = 64


def read_vocabulary(path: str) -> list[str]:
    """Read a vocabulary from a file with one piece per line, or from a SentencePiece ``.model``.

    SentencePiece pieces with a leading space become word-initial pieces, and the rest become
    continuations. Single characters are added as both, as is usual in WordPiece vocabularies.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = set()
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        text = piece.removeprefix(_SENTENCEPIECE_SPACE)
        is_special = model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
        if is_special or not text or _SENTENCEPIECE_SPACE in text:
            continue
        if text == piece or len(text) == 1:
            pieces.add(CONTINUATION_PREFIX + text)
        if (text != piece or len(text) == 1) and not text.startswith(
            CONTINUATION_PREFIX
        ):
            pieces.add(text)
    return sorted(pieces)


class WordPieceAutomaton:
    """A trie with failure links and separate roots for word-initial and continuation pieces."""

    def __init__(self, vocabulary: Iterable[str]):
        self.edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary if piece}
        self.failure = [_NOWHERE] * len(self.edges)
        self.popped = [0] * len(self.edges)
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            node = queue.popleft()
            for character, child in self.edges[node].items():
                queue.append(child)
                if child in terminal_nodes:
                    self.failure[child], self.popped[child] = _INSIDE_WORD, 1
                    continue
                fallback = self.failure[node]
                pop_count = self.popped[node]
                while fallback != _NOWHERE and character not in self.edges[fallback]:
                    fallback, pop_count = (
                        self.failure[fallback],
                        pop_count + self.popped[fallback],
                    )
                if fallback != _NOWHERE:
                    self.failure[child] = self.edges[fallback][character]
                    self.popped[child] = pop_count

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _INSIDE_WORD if is_continuation else _WORD_START
        for character in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            if character not in self.edges[node]:
                self.edges[node][character] = len(self.edges)
                self.edges.append({})
            node = self.edges[node][character]
        return node

    def count(self, word: str) -> int | None:
        """Return a word's greedy longest-match token count, or None if it cannot be tokenized."""
        edges = self.edges
        failure_links = self.failure
        pop_counts = self.popped
        node, token_count = _WORD_START, 0
        for character in word:
            while character not in edges[node]:
                node, token_count = failure_links[node], token_count + pop_counts[node]
                if node == _NOWHERE:
                    return None
            node = edges[node][character]
        while node > _INSIDE_WORD:
            node, token_count = failure_links[node], token_count + pop_counts[node]
        return None if node == _NOWHERE else token_count


def with_token_counts(
    docs_df: DataFrame, vocabulary: Iterable[str], text_column: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` for each full text, without a shuffle.

    A word is a run of letters, digits and underscores, or any other single non-whitespace
    character; case is preserved. A word that cannot be tokenized counts as one unknown token.
    Word length is unlimited. Null and empty texts have counts of 0. The automaton is broadcast; its
    size is proportional to the vocabulary.
    """
    automaton = docs_df.sparkSession.sparkContext.broadcast(
        WordPieceAutomaton(vocabulary)
    )
    counts_type = "struct<n_words: long, n_tokens: long, n_unknown: long>"

    def count_tokens(text: bytes) -> tuple[int, int, int]:
        chunk_counts = map(
            _get_chunk_count_cache(automaton.value).__getitem__, text.split()
        )
        return tuple(map(sum, zip((0, 0, 0), *chunk_counts)))

    counts = map_values(
        docs_df.sparkSession, utf8_bytes(text_column), counts_type, count_tokens
    )
    counts_df = nest_columns(docs_df, counts=counts)
    return unnest_columns(
        counts_df,
        **{
            name: F.col("counts")[name] for name in ("n_words", "n_tokens", "n_unknown")
        },
    )


class _ChunkCountCache(dict):
    """Bounded cache of counts per whitespace-delimited chunk. Only short chunks are cached."""

    def __init__(self, automaton: WordPieceAutomaton):
        self._count = automaton.count

    def __missing__(self, chunk: bytes) -> tuple[int, int, int]:
        token_counts = [
            self._count(word)
            for word in _WORD_PATTERN.findall(chunk.decode(errors="replace"))
        ]
        unknown_count = token_counts.count(None)
        counts = (
            len(token_counts),
            sum(filter(None, token_counts)) + unknown_count,
            unknown_count,
        )
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if len(chunk) <= _MAX_CACHED_CHUNK_BYTES:
            self[chunk] = counts
        return counts


@lru_cache(maxsize=1)
def _get_chunk_count_cache(automaton: WordPieceAutomaton) -> _ChunkCountCache:
    """Return the worker-local count cache, which is reused across tasks."""
    return _ChunkCountCache(automaton)
