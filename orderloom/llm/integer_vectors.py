"""Represent embeddings as integer matrices, so sums are exact and order-independent."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.llm.rows import column
from orderloom.llm.tasks import ragged_range

_CELLS_PER_BATCH = 2**20


def finite_vector(column_name: str) -> Column:
    """Cast a vector column to doubles; vectors containing a null, NaN or infinity become null."""
    vector = column(column_name).cast("array<double>")
    # array_contains returns null if there is no match and the array has a null element.
    has_nan, has_inf, has_neg_inf = (
        F.array_contains(vector, float(value)) for value in ("nan", "inf", "-inf")
    )
    return F.when(~(has_nan | has_inf | has_neg_inf), vector)


def pad_vectors(vectors: pa.Array, dimensions: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to ``dimensions`` (default: the longest vector)."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    values = vectors.flatten().to_numpy()
    shape = len(vectors), (
        int(lengths.max(initial=0)) if dimensions is None else dimensions
    )
    if (lengths > shape[1]).any():
        raise ValueError(
            f"a vector has {lengths.max()} components, more than {shape[1]}"
        )
    if (lengths == shape[1]).all():
        return values.reshape(shape)
    matrix = np.zeros(shape, values.dtype)
    matrix[ragged_range(lengths)] = values
    return matrix


def quantize_vectors(vectors: np.ndarray, scale: int, max_norm: float) -> np.ndarray:
    """Quantize each component to ``floor(scale * x)``.

    Raises ``ValueError`` if a quantized norm reaches ``max_norm``, as later sums would overflow.
    """
    with np.errstate(over="ignore"):
        quantized = np.floor(vectors * scale)
        if (np.einsum("ij,ij->i", quantized, quantized) >= max_norm**2).any():
            raise ValueError(
                f"at a scale of {scale}, a vector is too large for 64-bit results"
            )
    return quantized.astype(np.int64)


def row_slices(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Return row slices that split a matrix into batches of a few megabytes each."""
    batch_size = max(_CELLS_PER_BATCH // max(num_columns, 1), 1)
    return (
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    )


def longest(vectors: pa.Array) -> int:
    return int(vectors.value_lengths().fill_null(0).to_numpy().max(initial=0))


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
