"""Compress embeddings to a few bytes each using product quantization with integer arithmetic.

Each vector is split into subvectors, and each subvector is encoded as the index of its nearest
centroid (Jégou et al., 2011). Codebooks are trained on all rows with Lloyd's algorithm (k-means).
Each iteration is a single scan: tasks compute partial sums per centroid, and only those sums are
shuffled. The arithmetic is exact, so codes are deterministic across machines and partitionings.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.integer_vectors import (
    finite_vector,
    pad_vectors,
    quantize_vectors,
    row_slices,
)
from orderloom.llm.limbs import nearest
from orderloom.llm.rows import nest_columns, column, unnest_columns
from orderloom.llm.tasks import (
    RecordBatches,
    map_batches,
    map_partitions,
    map_values,
    run_starts,
)

MAX_ENTRIES = 256


@dataclass(frozen=True)
class Codebooks:
    """One codebook per subspace. ``entries[part, index]`` is a scaled and floored centroid."""

    entries: np.ndarray
    scale: int

    def cut(self, vectors: pa.Array) -> np.ndarray:
        """Quantize vectors and split them into subvectors, with shape ``(parts, rows, width)``."""
        parts, _, width = self.entries.shape
        # This norm limit keeps the sum of squared subvector distances from overflowing a long.
        max_norm = 2**31 / (1 + math.sqrt(parts))
        quantized = quantize_vectors(
            pad_vectors(vectors, parts * width), self.scale, max_norm
        )
        return quantized.reshape(len(vectors), parts, width).transpose(1, 0, 2)

    def assign(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return nearest centroid indices by part and row, and each row's total squared error."""
        indices, distances = zip(*map(nearest, parts, self.entries))
        return np.array(indices), sum(distances)

    def slices(self, vectors: pa.Array) -> list[pa.Array]:
        """Split a batch into chunks to bound the memory used by components and distances."""
        parts, count, width = self.entries.shape
        return [
            vectors[row_slice]
            for row_slice in row_slices(len(vectors), max(parts * width, 4 * count))
        ]


def train_codebooks(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = MAX_ENTRIES,
    rounds: int = 4,
    scale: int = 1_024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> Codebooks:
    """Train a codebook for each of ``parts`` contiguous, equal-width subvectors, using all rows.

    Components are quantized as ``floor(scale * x)``. Centroids are initialized from the ``entries``
    rows with the smallest ids (nulls last, ties broken by vector), or all rows if there are fewer.
    Each iteration updates a centroid to the floored mean of its assigned subvectors. Ties go to the
    lower index, and centroids of empty clusters are unchanged. Rows are not deduplicated.

    Null vectors and vectors with a null or non-finite component are ignored. Vectors are
    zero-padded to the maximum length, rounded up to a multiple of ``parts``. Training fails if a
    vector is large enough for its squared error to overflow a long; reduce ``scale`` in that case.
    """
    if parts < 1 or rounds < 0 or not 1 <= entries <= MAX_ENTRIES:
        raise ValueError(
            f"parts and entries must be positive, and entries at most {MAX_ENTRIES}"
        )
    training_df = vectors.select(column(id_column), finite_vector(vector_column)).toDF(
        "id", "vector"
    )
    training_df = training_df.dropna(subset="vector")
    max_dimensions, seed_vectors = _max_dimensions_and_seed_vectors(
        training_df, entries
    )
    width = math.ceil(max_dimensions / parts)
    codebooks = Codebooks(np.zeros((parts, 0, width), np.int64), scale)
    codebooks = replace(codebooks, entries=codebooks.cut(seed_vectors))
    for _ in range(rounds if codebooks.entries.size else 0):
        codebooks = _update_centroids(codebooks, training_df.select("vector"))
    return codebooks


def with_codes(
    vectors: DataFrame, codebooks: Codebooks, vector_column: str = "embedding"
) -> DataFrame:
    """Add ``code`` (one byte per subvector) and ``error`` (the squared quantization error).

    Both are null if the vector is null or has a null or non-finite component. Encoding fails if a
    vector has more dimensions than the codebooks were trained for.
    """
    parts = len(codebooks.entries)

    def encode(chunk: pa.Array) -> pa.Array:
        indices = np.zeros((parts, len(chunk)), np.int64)
        errors = np.zeros(len(chunk), np.int64)
        if chunk.null_count < len(chunk):
            indices, errors = codebooks.assign(codebooks.cut(chunk))
        packed = pa.py_buffer(indices.T.astype(np.uint8).tobytes())
        codes = pa.Array.from_buffers(
            pa.binary(parts), len(chunk), [None, packed]
        ).cast(pa.binary())
        return pa.StructArray.from_arrays(
            [codes, errors], ["code", "error"], mask=chunk.is_null()
        )

    encoded = map_batches(
        vectors.sparkSession,
        finite_vector(vector_column),
        "struct<code: binary, error: long>",
        lambda batch: pa.concat_arrays(
            [encode(chunk) for chunk in codebooks.slices(batch)]
        ),
    )
    nested_df = nest_columns(vectors, coded=encoded)
    return unnest_columns(
        nested_df, code=F.col("coded.code"), error=F.col("coded.error")
    )


def with_decoded_vectors(
    codes: DataFrame, codebooks: Codebooks, code_column: str = "code"
) -> DataFrame:
    """Add ``decoded``, the reconstructed vector at the original scale, or null for a null code."""
    part_indices = np.arange(len(codebooks.entries))

    def decode(code: bytes | None) -> np.ndarray | None:
        return (
            code
            and codebooks.entries[part_indices, list(code)].ravel() / codebooks.scale
        )

    decoded = map_values(
        codes.sparkSession, column(code_column), "array<double>", decode
    )
    return unnest_columns(
        nest_columns(codes, decoded=decoded), decoded=F.col("decoded")
    )


def _max_dimensions_and_seed_vectors(
    df: DataFrame, num_seeds: int
) -> tuple[int, pa.Array]:
    """Return the maximum vector length and the vectors with the ``num_seeds`` smallest ids.

    The minimum ids per hash bucket give an upper bound on the seed ids, so few rows need sorting.
    """
    buckets = df.groupBy(F.pmod(F.xxhash64("id"), F.lit(4 * num_seeds)))
    bucket_stats = buckets.agg(
        F.min("id").alias("id"), F.max(F.size("vector")).alias("size")
    ).collect()
    min_ids = sorted(row.id for row in bucket_stats if row.id is not None)
    if len(min_ids) >= num_seeds:
        df = df.filter(F.col("id") <= min_ids[num_seeds - 1])
    seed_vectors = (
        df.orderBy(F.asc_nulls_last("id"), "vector")
        .limit(num_seeds)
        .toArrow()["vector"]
    )
    return (
        max((row.size for row in bucket_stats), default=0),
        seed_vectors.combine_chunks(),
    )


def _update_centroids(codebooks: Codebooks, vectors: DataFrame) -> Codebooks:
    parts, count, width = codebooks.entries.shape

    def compute_partial_sums(batches: RecordBatches) -> RecordBatches:
        sums = np.zeros((parts, count, width), np.int64)
        cluster_sizes = np.zeros((parts, count), np.int64)
        for chunk in (
            chunk for batch in batches for chunk in codebooks.slices(batch["vector"])
        ):
            subvectors = codebooks.cut(chunk)
            for part, indices in enumerate(codebooks.assign(subvectors)[0]):
                order = np.argsort(indices)
                starts = run_starts(indices[order])
                sums[part, indices[order[starts]]] += np.add.reduceat(
                    subvectors[part][order], starts
                )
                cluster_sizes[part] += np.bincount(indices, minlength=count)
        member_counts = np.repeat(cluster_sizes.ravel(), width)
        nonempty = np.flatnonzero(member_counts)
        yield pa.record_batch(
            {
                "cell": nonempty,
                "total": sums.ravel()[nonempty],
                "members": member_counts[nonempty],
            }
        )

    # Per-task sums fit in a long, but sums over the whole corpus may overflow it.
    total = F.sum(F.col("total").cast("decimal(28,0)"))
    member_count = F.sum("members")
    floored_mean = F.call_function(
        "div", total - F.pmod(total, member_count), member_count
    )
    partial_sums_df = map_partitions(
        vectors, "cell long, total long, members long", compute_partial_sums
    )
    means = partial_sums_df.groupBy("cell").agg(floored_mean.alias("mean")).toArrow()
    centroids = codebooks.entries.flatten()
    centroids[means["cell"].to_numpy()] = means["mean"].to_numpy()
    return replace(codebooks, entries=centroids.reshape(parts, count, width))
