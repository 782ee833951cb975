"""Suffix arrays and longest previous factors (LPF) for the suffixes in a single bucket.

See Crochemore and Ilie, "Computing Longest Previous Factor in linear time and applications"
(2008): of all earlier suffixes, the one that has the longest common prefix (LCP) with a given
suffix is its previous or next smaller value in the suffix array.
"""

from __future__ import annotations

import numpy as np


def suffix_array(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP array (bytes shared with the preceding sorted suffix).

    Each row of ``suffixes`` holds the leading bytes of one suffix; the row width is the sort depth.
    """
    num_suffixes, depth = suffixes.shape
    order = np.argsort(suffixes.view(f"S{depth}").ravel())
    sorted_suffixes = suffixes[order]
    is_mismatch = np.ones((num_suffixes, depth + 1), bool)
    np.not_equal(sorted_suffixes[1:], sorted_suffixes[:-1], out=is_mismatch[1:, :depth])
    return order, is_mismatch.argmax(axis=1)


def longest_previous_factors(
    suffixes: np.ndarray, positions: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of each suffix's longest match at a strictly smaller position.

    Lengths are capped at the sort depth. Matches shorter than ``min_length`` are reported as 0.
    """
    order, lcp = suffix_array(suffixes)
    positions = positions[order]
    left_lcp = _match_with_previous_smaller(positions, lcp, min_length)
    right_lcp = _match_with_previous_smaller(
        positions[::-1], np.roll(lcp, -1)[::-1], min_length
    )
    factors = np.empty_like(lcp)
    factors[order] = np.maximum(left_lcp, right_lcp[::-1])
    return factors


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP with its previous smaller value, found by pointer jumping."""
    previous = np.arange(-1, len(positions) - 1)
    min_lcp = lcp.copy()
    active = np.flatnonzero(min_lcp >= min_length)
    while len(active := active[positions[previous[active]] >= positions[active]]):
        skipped = previous[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[skipped])
        previous[active] = previous[skipped]
        active = active[min_lcp[active] >= min_length]
    return np.where(min_lcp >= min_length, min_lcp, 0)
