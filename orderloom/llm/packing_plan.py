"""Build a sequence packing plan using only the histogram of piece lengths.

See Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The plan's size
depends only on the window size, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9


class Placement(NamedTuple):
    """An assignment of consecutively ranked pieces of one length to consecutive sequences."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int


def enumerate_exact_fills(
    total: int, depth: int, max_part: int | None = None
) -> Iterator[tuple[int, ...]]:
    """Yield every integer partition of ``total`` into at most ``depth`` parts, largest first."""
    if total == 0:
        yield ()
    elif depth > 0:
        for first in range(min(total, max_part or total), -(-total // depth) - 1, -1):
            for rest in enumerate_exact_fills(total - first, depth - 1, first):
                yield first, *rest


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Find ``x >= 0`` minimizing ``|matrix @ x - target|`` (Lawson-Hanson active-set method).

    The solution has at most one positive entry per matrix row, so rounding adds little error.
    """
    solution = np.zeros(matrix.shape[1])
    passive_set = np.zeros(0, np.int64)
    gradient_tolerance = _TOLERANCE * max(1.0, np.abs(target).max(initial=0))
    for _ in range(10 * len(target) if matrix.size else 0):
        neg_gradient = (
            target - matrix[:, passive_set] @ solution[passive_set]
        ) @ matrix
        neg_gradient[passive_set] = 0
        if neg_gradient.max() <= gradient_tolerance:
            break
        passive_set = np.append(passive_set, neg_gradient.argmax())
        while True:
            columns = matrix[:, passive_set]
            gram = columns.T @ columns + _TOLERANCE**1.5 * np.eye(len(passive_set))
            candidate = np.linalg.solve(gram, target @ columns)
            current = solution[passive_set]
            if (candidate > 0).all():
                solution[passive_set] = candidate
                break
            infeasible = candidate <= 0
            step = (
                current[infeasible]
                / np.maximum(current - candidate, _TOLERANCE)[infeasible]
            ).min()
            updated = current + step * (candidate - current)
            solution[passive_set] = np.where(updated > _TOLERANCE, updated, 0)
            passive_set = passive_set[updated > _TOLERANCE]
    return solution


def plan_packing(
    histogram: np.ndarray, depth: int = 3, num_size_classes: int = 256
) -> list[Placement]:
    """Pack ``histogram[n]`` pieces of each length ``n`` into windows of ``len(histogram) - 1``.

    Lengths are rounded up to ``num_size_classes`` sizes. A pattern is a combination of up to
    ``depth`` sizes that exactly fills a window. Pattern repeat counts are fitted to the size counts
    by non-negative least squares, then rounded. The remainder is packed greedily by exact length.
    """
    window = len(histogram) - 1
    num_size_classes = min(num_size_classes, window)
    size_by_length = -(-np.arange(window + 1) * num_size_classes // window)
    size_counts = np.bincount(size_by_length, histogram, num_size_classes + 1).astype(
        np.int64
    )
    patterns = [
        p
        for p in enumerate_exact_fills(num_size_classes, depth)
        if size_counts[list(p)].all()
    ]
    packing_matrix = np.zeros((num_size_classes + 1, len(patterns)))
    for i, pattern in enumerate(patterns):
        np.add.at(packing_matrix[:, i], list(pattern), 1)
    repeats = non_negative_least_squares(packing_matrix, size_counts.astype(float))

    plan = _PlanBuilder(histogram)
    for i in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        sizes = Counter(patterns[i])
        count = min(
            round(repeats[i]), *(size_counts[size] // n for size, n in sizes.items())
        )
        for size in patterns[i]:
            size_counts[size] -= count
            plan.take_longest(np.flatnonzero(size_by_length == size), count)
        plan.sequences += int(count)
    plan.pack_rest()
    return plan.placements


class _PlanBuilder:
    """Builds placements, allocating per-length ranks and sequence IDs without gaps."""

    def __init__(self, histogram: np.ndarray):
        self.histogram = histogram
        self.left = histogram.copy()
        self.sequences = 0
        self.placements: list[Placement] = []

    def take_longest(self, lengths: np.ndarray, count: int) -> None:
        """Assign one piece of any of these lengths to each of the next ``count`` sequences."""
        num_assigned = 0
        for length in lengths[::-1]:
            if num_pieces := min(count - num_assigned, self.left[length]):
                self._place(length, num_pieces, self.sequences + num_assigned, 1)
                num_assigned += num_pieces

    def pack_rest(self) -> None:
        """Greedily pack the remainder, longest first, repeating each pattern as often as possible."""
        while self.left.any():
            capacity, pattern = len(self.left) - 1, {}
            max_length = capacity
            while len(candidate_lengths := np.flatnonzero(self.left[: max_length + 1])):
                length = candidate_lengths[-1]
                pattern[length] = min(self.left[length], capacity // length)
                capacity -= length * pattern[length]
                max_length = min(capacity, length - 1)
            count = min(self.left[length] // n for length, n in pattern.items())
            for length, n in pattern.items():
                self._place(length, n * count, self.sequences, n)
            self.sequences += int(count)

    def _place(
        self, length: int, num_pieces: int, first_sequence: int, per_sequence: int
    ) -> None:
        first_rank = self.histogram[length] - self.left[length]
        fields = length, first_rank, num_pieces, first_sequence, per_sequence
        self.placements.append(Placement(*map(int, fields)))
        self.left[length] -= num_pieces
