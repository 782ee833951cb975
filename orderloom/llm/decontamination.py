"""Detect short benchmark items in long documents using size-partitioned MinHash containment.

Jaccard similarity is uninformative when one set is a thousand times larger than the other, so the
search uses containment. As in LSH Ensemble (Zhu et al., 2016), sets are partitioned by size and
each partition's signature is tuned to its size bounds. Signatures are bottom-k MinHash, which
allows tuning without false negatives: if a document contains ``required`` of an item's shingles,
their smallest hash is among the ``size - required + 1`` smallest of both sets, regardless of
document length. Every candidate is then verified against the actual word shingles.

The benchmark is broadcast in size-bounded blocks, one at a time. A single block needs only a scan
of the documents. With multiple blocks, each block's hits are materialized and joined back on the
text digest.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.rows import (
    ROW_COLUMN,
    nest_columns,
    column,
    unnest_columns,
    utf8_bytes,
)
from orderloom.llm.tasks import map_values, ragged_range
from orderloom.llm.words import generate_shingles, tokenize_words
from orderloom.operators.skew import join_dimension
from orderloom.sources.scratch import materialize

_MATCHES_TYPE = "array<struct<item_id: long, containment: double>>"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the shingle at each position. The hash serves as the MinHash permutation."""
    count = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:count]
    for i in range(1, width):
        hashes = hashes * _HASH_MULTIPLIER + word_hashes[i : i + count]
    return hashes


def _min_matching_shingles(size: int, threshold: float) -> int:
    """Return the minimum number of matching shingles an item needs to reach the threshold."""
    return max(1, math.ceil(round(size * threshold, 9)))


@dataclass(frozen=True)
class _SizePartition:
    """Hash-sorted signatures of the items whose sizes lie between consecutive powers of two."""

    least_needed: int
    hashes: np.ndarray
    items: np.ndarray

    def candidates(self, sorted_hashes: np.ndarray) -> np.ndarray:
        """Return the items whose signatures overlap the document's signature for this partition."""
        length = min(
            len(sorted_hashes) - self.least_needed + 1,
            sorted_hashes.searchsorted(self.hashes[-1], "right"),
        )
        signature = sorted_hashes[: max(length, 0)]
        starts = self.hashes.searchsorted(signature)
        is_match = self.hashes[starts] == signature
        if not is_match.any():
            return self.items[:0]
        signature = np.unique(signature[is_match])
        starts = np.unique(starts[is_match])
        hash_indices, offsets = ragged_range(
            self.hashes.searchsorted(signature, "right") - starts
        )
        return self.items[starts[hash_indices] + offsets]


class ContainmentIndex:
    """An index over one block of benchmark items, queried by document text."""

    def __init__(
        self, items: Iterable[tuple[int, bytes]], width: int, threshold: float
    ):
        self.threshold = threshold
        self.items: list[tuple[int, bytes]] = []
        size_buckets = defaultdict(lambda: defaultdict(list))
        for item_id, text in items:
            if item_width := min(width, len(words := tokenize_words(text))):
                hashes = np.unique(_shingle_hashes(_word_hashes(words), item_width))
                size_buckets[item_width][len(hashes).bit_length()].append(
                    (len(self.items), hashes)
                )
                self.items.append((item_id, text))
        self.partitions = {
            w: list(map(self._partition, s.values())) for w, s in size_buckets.items()
        }

    def _partition(self, members: list[tuple[int, np.ndarray]]) -> _SizePartition:
        sizes = [len(hashes) for _, hashes in members]
        length = max(sizes) - _min_matching_shingles(max(sizes), self.threshold) + 1
        values = np.concatenate([hashes[:length] for _, hashes in members])
        items = np.repeat([item for item, _ in members], np.minimum(sizes, length))
        order = np.argsort(values)
        return _SizePartition(
            _min_matching_shingles(min(sizes), self.threshold),
            values[order],
            items[order],
        )

    def search(self, text: bytes) -> list[tuple[int, float]]:
        """Return the id and exact containment score of each item found in the text."""
        words = tokenize_words(text)
        word_hashes = _word_hashes(words)
        return [
            match
            for width in self.partitions
            for match in self._search_at(width, words, word_hashes)
        ]

    def _search_at(
        self, width: int, words: list[bytes], word_hashes: np.ndarray
    ) -> list[tuple]:
        sorted_hashes = np.sort(_shingle_hashes(word_hashes, width))
        partitions = self.partitions[width]
        candidates = {
            i
            for partition in partitions
            for i in partition.candidates(sorted_hashes).tolist()
        }
        if not candidates:
            return []
        candidate_shingles = {
            i: set(generate_shingles(tokenize_words(self.items[i][1]), width))
            for i in candidates
        }
        matched_shingles = (
            set()
            .union(*candidate_shingles.values())
            .intersection(generate_shingles(words, width))
        )
        return [
            (self.items[i][0], overlap / len(shingles))
            for i, shingles in candidate_shingles.items()
            if (overlap := len(shingles & matched_shingles))
            >= _min_matching_shingles(len(shingles), self.threshold)
        ]


def with_benchmark_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    text_column: str = "text",
    block_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Add a ``matches`` column listing ``(item_id, containment)`` for each item found in a document.

    ``benchmark_df`` has the columns ``item_id`` and ``text``. Containment is the fraction of an
    item's distinct word shingles that occur in the document; it must reach ``threshold``. An item
    shorter than a shingle is treated as one shingle and must match in full. In scripts without
    spaces, each character is a word. Null or empty items and documents match nothing. Duplicate
    items are listed once. ``block_bytes`` is the approximate amount of benchmark text held in
    memory per executor.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError("shingle_words must be positive, and threshold within (0, 1]")
    spark = docs_df.sparkSession
    digest = F.sha2(utf8_bytes(text_column), 256).alias("digest")
    items_df = benchmark_df.select(
        column("item_id").cast("long"), utf8_bytes("text").alias("text")
    ).distinct()
    num_blocks = math.ceil(
        (items_df.agg(F.sum(F.length("text"))).first()[0] or 1) / block_bytes
    )

    def broadcast_index(block: int) -> Broadcast:
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        )
        texts = ((row.item_id, bytes(row.text)) for row in block_df.collect())
        return spark.sparkContext.broadcast(
            ContainmentIndex(texts, shingle_words, threshold)
        )

    def find_matches(index: Broadcast) -> Column:
        return map_values(
            spark,
            utf8_bytes(text_column),
            _MATCHES_TYPE,
            lambda text: index.value.search(text),
        )

    def materialize_hits(block: int) -> DataFrame:
        index = broadcast_index(block)
        hits = materialize(
            docs_df.select(digest, F.explode(find_matches(index)).alias("match"))
        )
        index.destroy()
        return hits.rows

    if num_blocks == 1:
        matches_df = nest_columns(docs_df, matches=find_matches(broadcast_index(0)))
    else:
        hits_df = reduce(DataFrame.union, map(materialize_hits, range(num_blocks)))
        matches_by_digest = materialize(
            hits_df.groupBy("digest").agg(F.collect_set("match").alias("matches"))
        )
        matches_df = join_dimension(
            nest_columns(docs_df, digest=digest),
            matches_by_digest.rows,
            ["digest"],
            "left",
        )
    return unnest_columns(
        matches_df,
        matches=F.array_distinct(F.sort_array(F.coalesce("matches", F.array()))),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    text_column: str = "text",
    **options: float,
) -> DataFrame:
    """Drop documents that contain any benchmark item; see ``with_benchmark_matches``."""
    matches_df = with_benchmark_matches(
        nest_columns(docs_df, text=column(text_column)), benchmark_df, **options
    )
    return matches_df.filter(F.size("matches") == 0).select(f"{ROW_COLUMN}.*")
