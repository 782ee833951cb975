"""Split texts into fragments so that suffixes with a long common prefix go to the same task.

A *window* is the first ``length`` bytes of a suffix. Its *anchor* is its 16-byte substring with
the smallest hash (its minimizer), so equal windows have equal anchors. Adjacent windows usually
share an anchor and are grouped into a *fragment*, which cuts shuffle size from ``length`` bytes
per suffix to about four.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from orderloom.llm.tasks import ragged_range, run_starts

ANCHOR_BYTES = 16

# Row indices of ``Fragments.places``: the source document and variant, the first window's offset
# in the text and in the fragment's data row, and the number of windows.
DOC, VARIANT, START, FIRST, COUNT = range(5)

# Odd constants of the SplitMix64 generator, used to mix hashes.
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_HALF_WORD_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(2**32 - 1)

Excerpt = tuple[int, int, int, bytes]


@dataclass(frozen=True)
class Fragments:
    """Fragments stored one per row of ``data``, anchor-aligned and zeroed outside their windows."""

    length: int
    places: np.ndarray
    data: np.ndarray

    @classmethod
    def cut(cls, excerpts: Sequence[Excerpt], length: int) -> Fragments:
        """Split ``(doc, variant, offset, bytes)`` excerpts into fragments.

        Each excerpt must be at least one window long.
        """
        max_anchor_offset = length - ANCHOR_BYTES
        *metadata, texts = zip(*excerpts)
        sizes = np.array([len(text) for text in texts])
        text_starts = np.cumsum(sizes) - sizes
        padded = np.frombuffer(
            b"".join([bytes(max_anchor_offset), *texts, bytes(max_anchor_offset)]),
            np.uint8,
        )
        anchors = _anchor_positions(
            padded[max_anchor_offset : len(padded) - max_anchor_offset],
            max_anchor_offset + 1,
        )
        cross_boundary_windows = (text_starts[1:, None] - np.arange(1, length)).ravel()
        anchors[cross_boundary_windows] = -1
        starts = run_starts(anchors)
        counts = np.diff(starts, append=len(anchors))
        is_valid = anchors[starts] >= 0
        starts = starts[is_valid]
        counts = counts[is_valid]
        excerpt_idx = np.searchsorted(text_starts, starts, "right") - 1
        docs, variants, offsets = np.array(metadata, np.int64)[:, excerpt_idx]
        row_offsets = starts - anchors[starts] + max_anchor_offset
        locations = np.stack(
            [
                docs,
                variants,
                offsets + starts - text_starts[excerpt_idx],
                row_offsets,
                counts,
            ]
        )
        data = sliding_window_view(padded, length + max_anchor_offset)[anchors[starts]]
        return cls(length, locations, data * _coverage_mask(locations, length))

    @classmethod
    def together(cls, parts: Sequence[Fragments]) -> Fragments:
        locations = np.concatenate([part.places for part in parts], axis=1)
        return cls(
            parts[0].length, locations, np.concatenate([part.data for part in parts])
        )

    @classmethod
    def unpacked(
        cls, compressed_locations: bytes, compressed_text: bytes, length: int
    ) -> Fragments:
        byte_planes = np.frombuffer(
            zstandard.decompress(compressed_locations), np.uint8
        ).reshape(5, 8, -1)
        locations = np.ascontiguousarray(byte_planes.transpose(0, 2, 1)).view(np.int64)[
            :, :, 0
        ]
        mask = _coverage_mask(locations, length)
        data = np.zeros(mask.shape, np.uint8)
        data[mask] = np.frombuffer(zstandard.decompress(compressed_text), np.uint8)
        return cls(length, locations, data)

    def packed(self, compressor: zstandard.ZstdCompressor) -> tuple[bytes, bytes]:
        """Compress ``places`` (as byte planes, for a better ratio) and the covered text bytes."""
        byte_planes = np.ascontiguousarray(self.places).view(np.uint8).reshape(5, -1, 8)
        text = self.data[_coverage_mask(self.places, self.length)]
        return compressor.compress(
            byte_planes.transpose(0, 2, 1).tobytes()
        ), compressor.compress(text)

    def __len__(self) -> int:
        return len(self.data)

    def __getitem__(self, index: np.ndarray | slice) -> Fragments:
        return Fragments(self.length, self.places[:, index], self.data[index])

    def anchors(self) -> np.ndarray:
        anchor_start = self.length - ANCHOR_BYTES
        return hash_rows(self.data[:, anchor_start : self.length])

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's fragment index, offset within that fragment, and bytes."""
        fragment_idx, offsets = ragged_range(self.places[COUNT])
        all_windows = sliding_window_view(self.data, self.length, axis=1)
        return (
            fragment_idx,
            offsets,
            all_windows[fragment_idx, self.places[FIRST][fragment_idx] + offsets],
        )

    def singles(self) -> tuple[Fragments, np.ndarray]:
        """Return one fragment per window, along with the hash of each full window."""
        fragment_idx, offsets, windows = self.windows()
        locations = self.places[:, fragment_idx]
        locations[START] += offsets
        locations[FIRST] += offsets
        locations[COUNT] = 1
        data = self.data[fragment_idx] * _coverage_mask(locations, self.length)
        return Fragments(self.length, locations, data), hash_rows(windows)

    def later_copies(self) -> np.ndarray:
        """Return a mask of fragments that exactly duplicate a fragment of an earlier document."""
        span_keys = self.places[FIRST] * self.length + self.places[COUNT]
        keys = hash_rows(self.data) + span_keys.view(np.uint64)
        order = np.argsort(keys)
        starts = run_starts(keys[order])
        run_lengths = np.diff(starts, append=len(order))
        docs = self.places[DOC][order]
        is_later = docs > np.repeat(np.minimum.reduceat(docs, starts), run_lengths)
        earliest = np.maximum.reduceat(np.where(is_later, -1, order), starts)
        candidates = order[is_later]
        originals = np.repeat(earliest, run_lengths)[is_later]
        bytes_match = (self.data[candidates] == self.data[originals]).all(axis=1)
        is_duplicate = np.zeros(len(self), bool)
        is_duplicate[candidates] = bytes_match & (
            span_keys[candidates] == span_keys[originals]
        )
        return is_duplicate

    def may_match(self) -> np.ndarray:
        """Return a mask of fragments that could share a window with another document.

        At least half of a window's non-anchor bytes lie on one side of its anchor, so two fragments
        that share a window must match on that many bytes to the left or to the right.
        """
        anchor_start = self.length - ANCHOR_BYTES
        context_bytes = (anchor_start + 1) // 2
        is_candidate = np.zeros(len(self), bool)
        for offset in (anchor_start - context_bytes, anchor_start):
            keys = hash_rows(
                self.data[:, offset : offset + ANCHOR_BYTES + context_bytes]
            )
            order = np.argsort(keys)
            starts = run_starts(keys[order])
            docs = self.places[DOC][order]
            has_multiple_docs = np.minimum.reduceat(
                docs, starts
            ) != np.maximum.reduceat(docs, starts)
            is_candidate[
                order[np.repeat(has_multiple_docs, np.diff(starts, append=len(order)))]
            ] = True
        return is_candidate


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of bytes.

    Use it only for partitioning and pruning, since equal hashes do not prove a match.
    """
    num_rows, width = rows.shape
    padded = np.zeros((num_rows, -(-width // 8) * 8), np.uint8)
    padded[:, :width] = rows
    hashes = np.zeros(num_rows, np.uint64)
    for words in padded.view(np.uint64).T:
        hashes = (hashes ^ words) * _HASH_MULTIPLIERS[0]
        hashes ^= hashes >> _HALF_WORD_BITS
    return hashes


def _coverage_mask(locations: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the bytes in each fragment's row that its windows cover."""
    width = 2 * length - ANCHOR_BYTES
    suffix_masks = sliding_window_view(np.arange(2 * width) >= width, width)
    ends = locations[FIRST] + locations[COUNT] + length - 1
    return suffix_masks[width - locations[FIRST]] & ~suffix_masks[width - ends]


def _anchor_positions(text: np.ndarray, num_candidates: int) -> np.ndarray:
    """Return the start offset of each window's 16-byte minimizer, taking the leftmost on ties."""
    words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,)) * _HASH_MULTIPLIERS[0]
    words ^= words >> _HALF_WORD_BITS
    minimizers = words[:-8] * _HASH_MULTIPLIERS[1]
    minimizers += words[8:]
    minimizers *= _HASH_MULTIPLIERS[0]
    minimizers &= ~_LOW_HALF_MASK
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    num_covered = 1
    while num_covered < num_candidates:
        step = min(num_covered, num_candidates - num_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        num_covered += step
    return (minimizers & _LOW_HALF_MASK).view(np.int64)
