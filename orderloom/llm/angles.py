"""Bound dot products using precomputed angles to a few reference directions.

Angles obey the triangle inequality. If two vectors lie at angles ``a`` and ``b`` from a direction,
the angle between them is between ``|a - b|`` and ``min(a + b, 2 pi - a - b)``. This bounds their
cosine and, given their norms, their dot product. Every step is widened by more than its worst-case
rounding error, so the bounds always contain the exact integer dot product.
"""

from __future__ import annotations

import math

import numpy as np

_KMEANS_ITERATIONS = 5
# Exceeds the float32 rounding error from storing two angles, adding them and taking a cosine.
_FLOAT32_TOLERANCE = 4e-6


def fit_reference_directions(sample: np.ndarray, num_directions: int) -> np.ndarray:
    """Fit unit centroids with spherical k-means, since cluster centres give the tightest bounds."""
    norms = np.linalg.norm(sample, axis=1)
    unit_vectors = sample[norms > 0] / norms[norms > 0, None]
    if not len(unit_vectors):
        return np.ones((1, 1))
    seed_indices = [0]
    max_similarity = unit_vectors @ unit_vectors[0]
    while len(seed_indices) < min(num_directions, len(unit_vectors)):
        seed_indices.append(int(max_similarity.argmin()))
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[seed_indices[-1]]
        )
    directions = unit_vectors[seed_indices]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(directions)
        np.add.at(sums, (unit_vectors @ directions.T).argmax(axis=1), unit_vectors)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, lengths, out=directions, where=lengths > 0.5)
    return directions


def norms_and_angles(
    vectors: np.ndarray, directions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's norm and angle to each direction, zero-padding if dimensions differ."""
    points = vectors.astype(np.float64)
    shared_dims = min(vectors.shape[1], directions.shape[1])
    norms = np.linalg.norm(points, axis=1)
    cosines = (
        points[:, :shared_dims]
        @ directions[:, :shared_dims].T
        / np.maximum(norms, 1)[:, None]
    )
    return norms, np.arccos(cosines.clip(-1, 1)).astype(np.float32)


def angle_tolerance(dimensions: int) -> float:
    """Bound the combined error of two stored angles. Near 0, it scales as sqrt(cosine error)."""
    cosine_error = (2 * dimensions + 8) * 2.0**-52
    return math.pi * math.sqrt(2 * cosine_error) + _FLOAT32_TOLERANCE


def dot_product_bounds(
    query_angles: np.ndarray,
    candidate_angles: np.ndarray,
    norm_products: np.ndarray,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return integer lower and upper bounds on a query's dot product with each candidate.

    ``query_angles`` has one angle per reference direction; ``candidate_angles`` has one row per direction.
    """
    query_angles = query_angles[:, None]
    pi = np.float32(math.pi)
    min_angle = np.abs(candidate_angles - query_angles).max(axis=0) - np.float32(
        tolerance
    )
    max_angle = (
        pi
        - np.abs(candidate_angles - (pi - query_angles)).max(axis=0)
        + np.float32(tolerance)
    )
    lower = (
        np.cos(np.minimum(max_angle, pi)) - np.float32(_FLOAT32_TOLERANCE)
    ) * norm_products
    upper = (
        np.cos(np.maximum(min_angle, 0)) + np.float32(_FLOAT32_TOLERANCE)
    ) * norm_products
    return np.floor(lower).astype(np.int64), np.ceil(upper).astype(np.int64)
