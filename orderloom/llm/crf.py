"""A linear-chain conditional random field with two labels and named binary features.

See Lafferty et al., "Conditional Random Fields" (2001).
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

import numpy as np

Features = Sequence[str]
Example = tuple[Sequence[Features], Sequence[bool]]


@dataclass(frozen=True)
class LinearChainCRF:
    """``weights`` score label 1 against label 0; ``transitions[a][b]`` scores ``b`` after ``a``."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def to_json(self) -> str:
        """Serialize the model to JSON so it can be reused without retraining."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> LinearChainCRF:
        return cls(**json.loads(text))

    def score(self, features: Iterable[str]) -> float:
        return sum(filter(None, map(self.weights.get, features)))

    def decode(self, scores: Sequence[float]) -> list[bool]:
        """Return the most likely label sequence using Viterbi decoding. Ties resolve to label 0."""
        if not scores:
            return []
        (t00, t01), (t10, t11) = self.transitions
        best_0, best_1, backpointers = 0.0, scores[0], []
        for score in scores[1:]:
            backpointers.append(
                (best_1 + t10 > best_0 + t00, best_1 + t11 > best_0 + t01)
            )
            best_0, best_1 = (
                max(best_0 + t00, best_1 + t10),
                max(best_0 + t01, best_1 + t11) + score,
            )
        labels = [best_1 > best_0]
        for previous_labels in reversed(backpointers):
            labels.append(previous_labels[labels[-1]])
        return labels[::-1]


class TrainingSequences:
    """Training sequences concatenated into flat arrays for computing the loss and its gradient."""

    def __init__(self, examples: Sequence[Example], min_feature_count: int = 1):
        examples = sorted((e for e in examples if len(e[1])), key=lambda e: -len(e[1]))
        items = [features for sequence, _ in examples for features in sequence]
        feature_counts = Counter(name for features in items for name in features)
        self.names = sorted(
            name for name, count in feature_counts.items() if count >= min_feature_count
        )
        feature_index = {name: i for i, name in enumerate(self.names)}
        active_features = [
            [feature_index[name] for name in features if name in feature_index]
            for features in items
        ]
        self.features = np.array(
            [i for feature_ids in active_features for i in feature_ids], np.int64
        )
        self.owners = np.repeat(
            np.arange(len(items)), [len(feature_ids) for feature_ids in active_features]
        )
        self.labels = np.array(
            [label for _, labels in examples for label in labels], np.int64
        )
        lengths = np.array([len(labels) for _, labels in examples], np.int64)
        self.firsts = np.cumsum(lengths) - lengths
        self.lasts = self.firsts + lengths - 1
        # Vectorize across sequences: each step holds the item indices for one time step.
        self.steps = [
            self.firsts[lengths > t] + t for t in range(1, lengths.max(initial=0))
        ]
        self.followers = np.setdiff1d(np.arange(len(items)), self.firsts)
        self.chain_of = np.repeat(np.arange(len(lengths)), lengths)

    def loss(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the negative log likelihood and its gradient using forward-backward.

        The last four parameters are the transition scores.
        """
        weights = parameters[:-4]
        transitions = parameters[-4:].reshape(2, 2)
        scores = np.zeros((len(self.labels), 2))
        scores[:, 1] = np.bincount(self.owners, weights[self.features], len(scores))
        forward = scores.copy()
        backward = np.zeros_like(scores)
        for idx in self.steps:
            forward[idx] += np.logaddexp.reduce(
                forward[idx - 1, :, None] + transitions, axis=1
            )
        for idx in reversed(self.steps):
            suffix_scores = scores[idx] + backward[idx]
            backward[idx - 1] = np.logaddexp.reduce(
                transitions + suffix_scores[:, None, :], axis=2
            )
        log_z = np.logaddexp(*forward[self.lasts].T)
        item_log_z = log_z[self.chain_of]
        idx = self.followers

        residuals = np.exp(forward[:, 1] + backward[:, 1] - item_log_z) - self.labels
        suffix_scores = scores[idx] + backward[idx] - item_log_z[idx, None]
        expected = np.exp(
            forward[idx - 1, :, None] + transitions + suffix_scores[:, None, :]
        ).sum(axis=0)
        observed = np.bincount(2 * self.labels[idx - 1] + self.labels[idx], minlength=4)
        loss = log_z.sum() - scores[:, 1] @ self.labels - observed @ transitions.ravel()
        weight_gradient = np.bincount(
            self.features, residuals[self.owners], len(weights)
        )
        return float(loss), np.concatenate(
            [weight_gradient, expected.ravel() - observed]
        )


def fit_crf(
    examples: Sequence[Example],
    l2: float = 0.3,
    steps: int = 150,
    min_feature_count: int = 3,
) -> LinearChainCRF:
    """Fit an L2-regularized CRF using RMSProp. With no examples, the model always predicts label 0."""
    sequences = TrainingSequences(examples, min_feature_count)
    parameters = np.zeros(len(sequences.names) + 4)
    squared_gradients = np.full_like(parameters, 1e-8)
    for _ in range(steps if len(sequences.labels) else 0):
        gradient = sequences.loss(parameters)[1] + l2 * parameters
        squared_gradients = 0.95 * squared_gradients + gradient**2
        parameters -= 0.5 * gradient / np.sqrt(squared_gradients)
    weights = dict(zip(sequences.names, parameters[:-4].tolist()))
    return LinearChainCRF(weights, parameters[-4:].reshape(2, 2).tolist())
