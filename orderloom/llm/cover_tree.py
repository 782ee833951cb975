"""Cover trees over unit vectors, with dual-tree search for pairs above a cosine threshold.

See Beygelzimer et al., "Cover Trees for Nearest Neighbor" (2006), and Curtin et al.,
"Tree-Independent Dual-Tree Algorithms" (2013). Distances are Euclidean: ``d * d = 2 - 2 * cosine``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from orderloom.llm.tasks import ragged_range, slice_by_counts

# Safety margin on distance bounds, so rounding errors never wrongly prune or accept a pair.
DISTANCE_TOLERANCE = 1e-6

_MIN_SCALE = 1e-4
_CELLS_PER_BATCH = 2**20
_PAIRS_PER_BATCH = 2**14
_DENSITY_THRESHOLD = 1 / 16


def distance(cosines: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Normalize finite, nonzero vectors to unit length, scaling first to avoid overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class CoverTree:
    """A cover tree stored depth-first, so each node is a range of points starting with its centre.

    ``bounds[level]`` delimits the level's nodes, and ``radii[level]`` holds each node's maximum
    distance from its centre. The scale halves at each level: a node's radius is within the scale,
    sibling centres are separated by more than the scale, and a centre remains a centre on all
    lower levels. The last level has one node per point.
    """

    points: np.ndarray
    bounds: list[np.ndarray]
    radii: list[np.ndarray]

    @classmethod
    def build(cls, points: np.ndarray, scale: float) -> tuple[CoverTree, np.ndarray]:
        """Return a tree and its point permutation, using ``scale`` for the level below the root."""
        order = np.arange(len(points))
        bounds, radii = [np.array([0, len(points)])], []
        while True:
            starts = bounds[-1][:-1]
            sizes = np.diff(bounds[-1])
            cosines = np.einsum(
                "ij,ij->i", points[order], points[np.repeat(order[starts], sizes)]
            )
            radii.append(
                np.where(sizes > 1, np.maximum.reduceat(distance(cosines), starts), 0)
            )
            if len(starts) == len(points):
                return cls(points[order], bounds, radii), order
            if scale < _MIN_SCALE:
                bounds.append(np.arange(len(points) + 1))
                continue
            next_bounds = [bounds[-1]]
            for node in np.flatnonzero(radii[-1] > scale):
                members = order[starts[node] : starts[node] + sizes[node]]
                centres = _assign_centres(points[members], scale)
                centre_order = np.argsort(centres, kind="stable")
                members[:] = members[centre_order]
                next_bounds.append(
                    starts[node] + np.flatnonzero(np.diff(centres[centre_order])) + 1
                )
            bounds.append(np.unique(np.concatenate(next_bounds)))
            scale /= 2

    def level(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounds and radii at ``depth``, clamped to the leaf level."""
        depth = min(depth, len(self.bounds) - 1)
        return self.bounds[depth], self.radii[depth]


def _assign_centres(points: np.ndarray, scale: float) -> np.ndarray:
    """Assign each point to the first centre within ``scale``, or make it a new centre."""
    centres = np.full(len(points), -1)
    batch_size = max(1, _CELLS_PER_BATCH // len(points))
    for start in range(0, len(points), batch_size):
        unassigned = start + np.flatnonzero(centres[start : start + batch_size] < 0)
        within_scale = points[unassigned] @ points[start:].T >= 1 - scale * scale / 2
        for point, covered in zip(unassigned, within_scale):
            if centres[point] < 0:
                centres[start:][covered & (centres[start:] < 0)] = point
                centres[point] = point
    return centres


def find_linked_ranges(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[np.ndarray]:
    """Yield rows ``left start, left stop, right start, right stop`` covering each linked pair once.

    Both trees are traversed together. A node pair is pruned if the distance between its centres
    exceeds the threshold plus both radii, and accepted in full if it is below the threshold minus
    both radii. A dense cluster therefore produces a single entry instead of all its pairs.
    """
    max_distance = distance(min_cosine)
    left_nodes = right_nodes = np.zeros(1, np.int64)
    depth = 0
    while len(left_nodes):
        (left_bounds, left_radii), (right_bounds, right_radii) = left.level(
            depth
        ), right.level(depth)
        pending = np.zeros(len(left_nodes), bool)
        for start in range(0, len(left_nodes), _PAIRS_PER_BATCH):
            a = left_nodes[start : start + _PAIRS_PER_BATCH]
            b = right_nodes[start : start + _PAIRS_PER_BATCH]
            endpoints = [
                left_bounds[a],
                left_bounds[a + 1],
                right_bounds[b],
                right_bounds[b + 1],
            ]
            ranges = np.stack(endpoints)
            cosines = np.einsum(
                "ij,ij->i", left.points[ranges[0]], right.points[ranges[2]]
            )
            distances = distance(cosines)
            radius_sums = left_radii[a] + right_radii[b] + DISTANCE_TOLERANCE
            is_leaf_pair = (ranges[1] - ranges[0] == 1) & (ranges[3] - ranges[2] == 1)
            is_linked = np.where(
                is_leaf_pair,
                cosines >= min_cosine,
                distances + radius_sums <= max_distance,
            )
            pending[start : start + len(a)] = (
                ~is_leaf_pair & ~is_linked & (distances - radius_sums <= max_distance)
            )
            yield ranges[:, is_linked]
        left_nodes, right_nodes = _expand_child_pairs(
            left, right, depth, left_nodes[pending], right_nodes[pending], max_distance
        )
        depth += 1


def _expand_child_pairs(
    left: CoverTree,
    right: CoverTree,
    depth: int,
    left_nodes: np.ndarray,
    right_nodes: np.ndarray,
    reach: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand pending node pairs into child pairs, pruning by matrix product when they are dense."""
    left_bounds, left_radii = left.level(depth + 1)
    right_bounds, right_radii = right.level(depth + 1)
    left_starts = left_bounds.searchsorted(left.level(depth)[0])
    right_starts = right_bounds.searchsorted(right.level(depth)[0])
    left_counts = np.diff(left_starts)
    right_counts = np.diff(right_starts)
    pair_counts = left_counts[left_nodes] * right_counts[right_nodes]
    if pair_counts.sum() <= _DENSITY_THRESHOLD * len(left_radii) * len(right_radii):
        pair_ids, offsets = ragged_range(pair_counts)
        left_offsets, right_offsets = np.divmod(
            offsets, right_counts[right_nodes][pair_ids]
        )
        return (
            left_starts[left_nodes][pair_ids] + left_offsets,
            right_starts[right_nodes][pair_ids] + right_offsets,
        )

    pending = np.zeros((len(left_counts), len(right_counts)), bool)
    pending[left_nodes, right_nodes] = True
    left_parents = ragged_range(left_counts)[0]
    right_parents = ragged_range(right_counts)[0]
    # Augment the vectors so their dot product is nonnegative exactly when distance <= x + y.
    x = left_radii + reach + DISTANCE_TOLERANCE
    y = right_radii
    rows = np.column_stack(
        [left.points[left_bounds[:-1]], x, x * x / 2 - 1, np.ones_like(x)]
    )
    columns = np.column_stack(
        [right.points[right_bounds[:-1]], y, np.ones_like(y), y * y / 2]
    )
    child_pairs = []
    for batch in slice_by_counts(np.full(len(rows), len(columns)), _CELLS_PER_BATCH):
        a, b = np.divmod(
            np.flatnonzero(rows[batch] @ columns.T >= -(DISTANCE_TOLERANCE**2)),
            len(columns),
        )
        a += batch.start
        child_pairs.append(
            np.stack([a, b])[:, pending[left_parents[a], right_parents[b]]]
        )
    return tuple(np.concatenate(child_pairs, axis=1))
