"""Histogram gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ROWS_PER_BATCH = 4_096


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. ``l2`` regularizes leaf values, and ``min_leaf_rows`` limits overfitting."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_rows: int = 3


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row: node ``n`` has children ``2n + 1`` and ``2n + 2``.

    A row goes right if its feature is greater than the threshold. Unsplit nodes have an infinite
    threshold, so all trees have the same depth and are traversed together.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each feature row."""
        margins = np.empty(len(rows))
        trees = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        for start in range(0, len(rows), _ROWS_PER_BATCH):
            batch = rows[start : start + _ROWS_PER_BATCH]
            nodes = np.zeros((len(batch), len(trees)), np.int64)
            for _ in range(num_internal_nodes.bit_length()):
                values = np.take_along_axis(batch, self.features[trees, nodes], axis=1)
                nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
            margins[start : start + len(batch)] = self.leaves[
                trees, nodes - num_internal_nodes
            ].sum(axis=1)
        return _sigmoid(self.base + margins)


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> BoostedTrees:
    """Fit trees with logistic loss. Empty input scores 0.5; single-class input scores near its label."""
    num_internal_nodes = 2**params.depth - 1
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    features = np.zeros((params.trees, num_internal_nodes), np.int64)
    thresholds = np.full((params.trees, num_internal_nodes), np.inf)
    leaves = np.zeros((params.trees, num_internal_nodes + 1))
    if not len(rows):
        return BoostedTrees(base_margin, features, thresholds, leaves)

    edges = np.stack([_bin_edges(values, params.bins) for values in rows.T])
    binned = np.stack(
        [
            feature_edges.searchsorted(values)
            for feature_edges, values in zip(edges, rows.T)
        ]
    )
    margins = np.full(len(rows), base_margin)
    row_indices = np.arange(len(rows))
    for tree in range(params.trees):
        probabilities = _sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(rows), np.int64)
        for level in range(params.depth):
            feature, split_bin = _find_best_splits(
                binned, nodes, 2**level, gradients, hessians, params
            )
            level_nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            features[tree, level_nodes], thresholds[tree, level_nodes] = (
                feature,
                edges[feature, split_bin],
            )
            nodes = 2 * nodes + (binned[feature[nodes], row_indices] > split_bin[nodes])
        gradient_sums, hessian_sums = (
            np.bincount(nodes, w, num_internal_nodes + 1) for w in (gradients, hessians)
        )
        leaves[tree] = (
            -params.learning_rate * gradient_sums / (hessian_sums + params.l2)
        )
        margins += leaves[tree, nodes]
    return BoostedTrees(base_margin, features, thresholds, leaves)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return upper quantile bin edges, midway between adjacent values and padded with infinity."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, bins) / bins, method="lower")
    lower_indices = (
        np.arange(len(distinct))
        if len(distinct) < bins
        else distinct.searchsorted(quantiles)
    )
    lower_indices = np.unique(lower_indices[lower_indices < len(distinct) - 1])
    edges = (distinct[lower_indices] + distinct[lower_indices + 1]) / 2
    return np.pad(edges, (0, bins - len(edges)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    node_count: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best feature and last left-side bin (the final bin if no gain is positive)."""
    node_offsets = nodes * params.bins
    size = node_count * params.bins
    histograms = np.array(
        [
            [np.bincount(bin_ids, w, size) for w in (gradients, hessians, None)]
            for bin_ids in binned + node_offsets
        ]
    )
    left = (
        histograms.reshape(len(binned), 3, node_count, params.bins)
        .transpose(1, 2, 0, 3)
        .cumsum(3)
    )
    total = left[..., -1:]
    right = total - left

    def score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.l2)

    is_valid_split = np.minimum(left[2], right[2]) >= params.min_leaf_rows
    gains = np.where(
        is_valid_split, score(left) + score(right) - score(total), 0
    ).reshape(node_count, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), params.bins)
    return feature, np.where(gains.max(axis=1) > 0, split_bin, params.bins - 1)
