"""Fast, exact integer matrix multiplication using BLAS, which only supports floating point.

A double represents every integer below 2**53 exactly. Each operand is therefore split into limbs
narrow enough that a dot product of limbs stays below that bound, regardless of summation order.
The limb products are then shifted into place and accumulated as 64-bit integers.
"""

from __future__ import annotations

import numpy as np

_EXACT_BITS = 53


def exact_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right.T`` for int64 matrices; exact wherever the result fits in 64 bits."""
    left_bits, right_bits = limb_widths(left, right)
    right_limbs = split_into_limbs(right, right_bits)
    total = None
    for i, left_limb in enumerate(split_into_limbs(left, left_bits)):
        for j, right_limb in enumerate(right_limbs):
            product = (left_limb @ right_limb.T).astype(np.int64)
            if total is None:
                total = product
            else:
                total += product << (i * left_bits + j * right_bits)
    return total


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest entry and the squared distance to it.

    Ties resolve to the lowest index.
    """
    partial_distances = exact_dot_products(points, -2 * entries)
    partial_distances += np.einsum("ij,ij->i", entries, entries)
    indices = partial_distances.argmin(axis=1)
    squared_norms = np.einsum("ij,ij->i", points, points)
    return indices, squared_norms + partial_distances[np.arange(len(points)), indices]


def limb_widths(left: np.ndarray, right: np.ndarray) -> tuple[int, int]:
    """Return each operand's limb width in bits. Bits one operand doesn't need go to the other."""
    bit_budget = _EXACT_BITS - max(left.shape[1] - 1, 0).bit_length()
    left_bits = min(
        _max_bit_length(left), bit_budget - min(_max_bit_length(right), bit_budget // 2)
    )
    return left_bits, bit_budget - left_bits


def split_into_limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Split into signed float64 limbs of magnitude below ``2**bits``, least significant first."""
    required_bits = _max_bit_length(values)
    if required_bits <= bits:
        return [values.astype(np.float64)]
    signs = np.sign(values).astype(np.float64)
    magnitudes = np.abs(values)
    return [
        signs * (magnitudes >> shift & 2**bits - 1)
        for shift in range(0, required_bits, bits)
    ]


def _max_bit_length(values: np.ndarray) -> int:
    return max(int(values.max(initial=1)), -int(values.min(initial=0))).bit_length()
