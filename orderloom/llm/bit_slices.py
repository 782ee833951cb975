"""Bit-sliced Hamming distance search that compares 64 fingerprints at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from orderloom.llm.tasks import ragged_range, slice_by_counts

LANES = 64

_BLOCKS_PER_BATCH = 2**14
_PLANES_BETWEEN_CHECKS = 8
_ALL_LANES_MASK = np.uint64(2**64 - 1)


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant first."""
    return np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose so ``planes[bit, block]`` holds that bit of a block's 64 fingerprints, one per lane."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    transposed_bits = np.ascontiguousarray(unpack_bits(padded).T)
    return np.packbits(transposed_bits, axis=1, bitorder="little").view(np.uint64)


def find_pairs_within_radius(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all ``(i, j)`` within Hamming distance ``radius``, where ``starts[i] <= j < ends[i]``."""
    planes = to_bit_planes(fingerprints)
    block_counts = np.where(ends > starts, (ends - 1) // LANES - starts // LANES + 1, 0)
    for batch in slice_by_counts(block_counts, _BLOCKS_PER_BATCH):
        queries, offsets = ragged_range(block_counts[batch])
        queries += batch.start
        blocks = starts[queries] // LANES + offsets
        lanes_before = np.maximum(starts[queries] - blocks * LANES, 0).astype(np.uint64)
        lanes_after = np.maximum((blocks + 1) * LANES - ends[queries], 0).astype(
            np.uint64
        )
        range_masks = (_ALL_LANES_MASK << lanes_before) & (
            _ALL_LANES_MASK >> lanes_after
        )
        hits, match_masks = _find_lanes_within_radius(
            planes, fingerprints[queries], blocks, range_masks, radius
        )
        hit_indices, lanes = np.nonzero(unpack_bits(match_masks))
        yield queries[hits[hit_indices]], blocks[hits[hit_indices]] * LANES + lanes


def _find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    active_lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of (query, block) pairs with a lane within the radius.

    Each lane has a binary counter whose bits are stored in separate words. It starts ``radius``
    below its maximum value, so an overflow means the lane's distance exceeds the radius.
    """
    num_digits = max(radius.bit_length(), 1)
    initial = 2**num_digits - 1 - radius
    counter = [
        np.full_like(active_lanes, _ALL_LANES_MASK if initial >> digit & 1 else 0)
        for digit in range(num_digits)
    ]
    active_pairs = np.arange(len(queries))

    def get_mismatch_mask(bit: int) -> np.ndarray:
        return (
            planes[bit][blocks]
            ^ (queries >> np.uint64(bit) & np.uint64(1)) * _ALL_LANES_MASK
        )

    for bit in range(0, 64, 2):
        # A carry-save adder adds two planes to the lowest digit with a single carry.
        first = get_mismatch_mask(bit)
        second = get_mismatch_mask(bit + 1)
        partial_sum = first ^ second
        carry = (first & second) | (partial_sum & counter[0])
        counter[0] ^= partial_sum
        for digit in range(1, num_digits):
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
        active_lanes = active_lanes & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            remaining = np.flatnonzero(active_lanes)
            active_pairs, queries, blocks, active_lanes, *counter = (
                values[remaining]
                for values in (active_pairs, queries, blocks, active_lanes, *counter)
            )
            if not len(remaining):
                break
    return active_pairs, active_lanes
