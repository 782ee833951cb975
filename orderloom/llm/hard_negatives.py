"""Mine hard negatives for contrastive training: rows of another label scoring just below a positive.

Each row is materialized once with its quantized vector, norm and angles to a few reference
directions. Anchors are then broadcast in size-limited blocks, and the rows are scanned twice per
block: once for positives, and once for negatives within each positive's score window. A dot product
is computed only if its angle-based bounds overlap a window, and a window narrows as soon as a task
has found k rows in it. Each task emits only its top-k candidates, so vectors are never shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.llm.angles import (
    angle_tolerance,
    norms_and_angles,
    dot_product_bounds,
    fit_reference_directions,
)
from orderloom.llm.integer_vectors import (
    to_list_array,
    finite_vector,
    longest,
    pad_vectors,
    quantize_vectors,
    row_slices,
)
from orderloom.llm.rows import column
from orderloom.llm.tasks import RecordBatches, map_partitions
from orderloom.operators.picks import top_per_key
from orderloom.sources.files import Written, read_files
from orderloom.sources.scratch import materialize

TRIPLET_SCHEMA = (
    "anchor_id long, positive_id long, rank int, negative_id long, "
    "positive_score long, negative_score long"
)

_POINT_SCHEMA = "id long, label string, is_anchor boolean, vector array<int>, norm double, angles array<float>"
_MAX_NORM = 2**31
_NARROW_SCORE_LIMIT = 2**30
_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max
# An angle interval is at most twice as wide as the anchor's angle to the reference direction, so
# only the anchor's nearest directions are needed.
_DIRECTIONS_PER_ANCHOR = 4


@dataclass(frozen=True)
class Points:
    """Materialized rows as NumPy arrays. ``angles`` has one row per reference direction."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch, known_labels: pa.Array) -> Points:
        return cls(
            rows["id"].to_numpy(),
            pc.index_in(rows["label"], known_labels).fill_null(-1).to_numpy(),
            pad_vectors(rows["vector"]),
            rows["norm"].to_numpy(),
            np.ascontiguousarray(pad_vectors(rows["angles"]).T),
        )

    def labelled(self, label: int) -> Points:
        indices = np.flatnonzero(self.labels == label)
        row_fields = self.ids, self.labels, self.vectors, self.norms
        return Points(
            *(values[indices] for values in row_fields),
            self.angles.take(indices, axis=1),
        )


class WindowSearch:
    """Tracks the running top ``k`` rows for each anchor and score window."""

    def __init__(
        self,
        anchors: Points,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
        k: int,
        same_label: bool,
    ):
        self.anchors = anchors
        self.same_label = same_label
        self.lows = min_scores.copy()
        self.highs = max_scores
        self.scores = np.full((*min_scores.shape, k), _LOWEST)
        self.ids = np.zeros_like(self.scores)
        self.pairs_scored = 0
        self._directions = np.argsort(anchors.angles.T, axis=1)[
            :, :_DIRECTIONS_PER_ANCHOR
        ]

    def offer(self, rows: Points) -> None:
        is_active = (self.lows <= self.highs).any(axis=1)
        labels = self.anchors.labels
        if self.same_label:
            for label in np.intersect1d(labels, rows.labels):
                self._search(
                    np.flatnonzero(is_active & (labels == label)), rows.labelled(label)
                )
        else:
            self._search(np.flatnonzero(is_active), rows)

    def found(self) -> pa.RecordBatch:
        is_filled = self.scores > _LOWEST
        anchor, window, _ = np.nonzero(is_filled)
        return pa.record_batch(
            [
                anchor,
                self.anchors.ids[anchor],
                window,
                self.ids[is_filled],
                self.scores[is_filled],
            ],
            ["anchor", "anchor_id", "window", "id", "score"],
        )

    def _search(self, anchor_indices: np.ndarray, rows: Points) -> None:
        anchors = self.anchors
        dims = anchors.vectors.shape[1], rows.vectors.shape[1]
        common_dim = min(dims)
        tolerance = angle_tolerance(max(dims))
        # Use the faster int32 when safe: no partial sum of a score exceeds the product of the norms.
        fits_int32 = (
            anchors.norms[anchor_indices].max(initial=0) * rows.norms.max()
            < _NARROW_SCORE_LIMIT
        )
        vectors = rows.vectors[:, :common_dim].astype(
            np.int32 if fits_int32 else np.int64
        )
        for anchor in anchor_indices:
            direction_indices = self._directions[anchor]
            min_scores = self.lows[anchor]
            max_scores = self.highs[anchor]
            norm_products = anchors.norms[anchor] * rows.norms
            anchor_angles = anchors.angles[direction_indices, anchor]
            lower, upper = dot_product_bounds(
                anchor_angles, rows.angles[direction_indices], norm_products, tolerance
            )
            windows = np.flatnonzero(min_scores <= max_scores)
            overlaps = (
                (upper >= min_scores[windows, None])
                & (lower <= max_scores[windows, None])
            ).any(axis=0)
            candidates = np.flatnonzero(overlaps & self._eligible(anchor, rows))
            anchor_vector = anchors.vectors[anchor, :common_dim].astype(vectors.dtype)
            scores = np.einsum(
                "ij,j->i", vectors.take(candidates, axis=0), anchor_vector
            )
            self.pairs_scored += len(candidates)
            qualifying = np.flatnonzero(scores >= min_scores[windows].min())
            scores = scores[qualifying].astype(np.int64)
            ids = rows.ids[candidates[qualifying]]
            for window in windows:
                in_window = np.flatnonzero(
                    (scores >= min_scores[window]) & (scores <= max_scores[window])
                )
                if len(in_window):
                    self._keep_best(anchor, window, scores[in_window], ids[in_window])

    def _eligible(self, anchor: int, rows: Points) -> np.ndarray:
        label_matches = rows.labels == self.anchors.labels[anchor]
        return (
            label_matches & (rows.ids != self.anchors.ids[anchor])
            if self.same_label
            else ~label_matches
        )

    def _keep_best(
        self, anchor: int, window: int, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        index, k = (anchor, window), self.scores.shape[2]
        scores = np.append(scores, self.scores[index])
        ids = np.append(ids, self.ids[index])
        candidates = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        top_k = candidates[np.lexsort((ids[candidates], ~scores[candidates]))[:k]]
        self.scores[index], self.ids[index] = scores[top_k], ids[top_k]
        self.lows[index] = max(self.lows[index], scores[top_k[-1]])


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    min_share: float = 0.5,
    max_share: float = 0.95,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    directions: int = 16,
    sample_rows: int = 2_048,
    block_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Return training triplets with ``TRIPLET_SCHEMA``, identical to a brute-force search.

    Components are quantized to ``floor(scale * x)``, and a row's score is its dot product with the
    anchor. Rows are ranked by score descending, then id ascending. An anchor's positives are the
    top ``positives`` rows with the same label and a different id. Each positive is paired with the
    top ``negatives`` rows of other labels that score between ``min_share`` and ``max_share`` times
    its score, inclusive, so a positive scoring below zero has no negatives.

    Rows with a null id, label, vector or component, or a non-finite component, are ignored.
    Duplicate rows count separately, including as anchors. Shorter vectors are zero-padded. A vector
    large enough for a score to overflow a long raises an error; reduce ``scale`` in that case.

    The last three parameters affect only performance. The reference ``directions`` are fitted on at
    most ``sample_rows`` rows, and ``block_bytes`` is the approximate size of one block of anchors.
    """
    if min(positives, negatives, directions) < 1 or not 0 <= min_share <= max_share:
        raise ValueError(
            "the counts must be positive, and the shares ascending from zero or more"
        )
    valid_df = vectors.select(
        column(id_column).cast("long").alias("id"),
        column(label_column).cast("string").alias("label"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
        finite_vector(vector_column).alias("vector"),
    ).dropna()
    sample_fraction = min(2 * sample_rows / max(vectors.count(), 1), 1.0)
    sample_df = (
        valid_df.sample(fraction=sample_fraction, seed=0)
        .orderBy(F.xxhash64("id"))
        .limit(sample_rows)
    )
    stored_points = _with_angles(
        valid_df, scale, _directions(sample_df, scale, directions)
    )
    values_per_anchor = (
        (stored_points.measures["width"] or 0) + directions + 4 * positives * negatives
    )
    num_anchors = stored_points.measures["anchors"]
    num_blocks = min(
        math.ceil(num_anchors * 8 * values_per_anchor / block_bytes), num_anchors
    )
    score_ratios = Fraction(str(min_share)), Fraction(str(max_share))
    block_results = []
    for block in range(num_blocks):
        in_block = F.col("is_anchor") & (
            F.pmod(F.xxhash64("serial"), F.lit(num_blocks)) == block
        )
        for anchors in (
            stored_points.rows.filter(in_block).toArrow().combine_chunks().to_batches()
        ):
            if anchors.num_rows:
                block_results.append(
                    _mine_block(
                        stored_points.rows, anchors, positives, negatives, score_ratios
                    )
                )
    stored_points.discard()
    paths = [result.location.path for result in block_results]
    return read_files(vectors.sparkSession, paths, StructType.fromDDL(TRIPLET_SCHEMA))


def _directions(sample_df: DataFrame, scale: int, num_directions: int) -> np.ndarray:
    """Fit reference directions on a sample.

    Vectors above the median dimension are excluded to avoid padding all others to their length.
    """
    vectors = sample_df.select("vector").toArrow()["vector"].combine_chunks()
    median_dim = pc.approximate_median(vectors.value_lengths()).as_py() or 0
    filtered_vectors = vectors.filter(
        pc.less_equal(vectors.value_lengths(), math.ceil(median_dim))
    )
    return fit_reference_directions(
        quantize_vectors(pad_vectors(filtered_vectors), scale, _MAX_NORM),
        num_directions,
    )


def _with_angles(rows: DataFrame, scale: int, directions: np.ndarray) -> Written:
    def quantize_and_add_angles(batches: RecordBatches) -> RecordBatches:
        for batch in _slice_batches(batches):
            quantized = quantize_vectors(pad_vectors(batch["vector"]), scale, _MAX_NORM)
            norms, angles = norms_and_angles(quantized, directions)
            derived_columns = [
                to_list_array(quantized.astype(np.int32)),
                norms,
                to_list_array(angles),
            ]
            yield pa.record_batch(
                [*batch.columns[:3], *derived_columns],
                [*batch.column_names, "norm", "angles"],
            )

    return materialize(
        map_partitions(rows, _POINT_SCHEMA, quantize_and_add_angles).withColumn(
            "serial", F.monotonically_increasing_id()
        ),
        anchors=F.count_if("is_anchor"),
        width=F.max(F.when(F.col("is_anchor"), F.size("vector"))),
    )


def _mine_block(
    points_df: DataFrame,
    anchors: pa.RecordBatch,
    positives: int,
    negatives: int,
    score_ratios: tuple[Fraction, Fraction],
) -> Written:
    shape = anchors.num_rows, 1
    full_range = np.full(shape, _LOWEST), np.full(shape, _HIGHEST)
    top_positives = _top_k_per_window(
        points_df, anchors, *full_range, positives, same_label=True
    )

    positive_table = top_positives.rows.select(
        "anchor", F.col("position") - 1, "score"
    ).toArrow()
    anchor, window, scores = (values.to_numpy() for values in positive_table.columns)
    shape = anchors.num_rows, positives
    min_scores = np.full(shape, _HIGHEST)
    max_scores = np.full(shape, _LOWEST)
    min_scores[anchor, window] = -_floor_fraction(-scores, score_ratios[0])
    max_scores[anchor, window] = _floor_fraction(scores, score_ratios[1])
    top_negatives = _top_k_per_window(
        points_df, anchors, min_scores, max_scores, negatives, same_label=False
    )

    pos_df = top_positives.rows
    neg_df = top_negatives.rows
    pairs_df = pos_df.join(
        neg_df,
        (pos_df.anchor == neg_df.anchor) & (pos_df.position - 1 == neg_df.window),
    )
    triplets_df = pairs_df.select(
        pos_df.anchor_id,
        pos_df.id,
        neg_df.position,
        neg_df.id,
        pos_df.score,
        neg_df.score,
    )
    result = materialize(triplets_df.toDF(*StructType.fromDDL(TRIPLET_SCHEMA).names))
    top_positives.discard()
    top_negatives.discard()
    return result


def _top_k_per_window(
    points_df: DataFrame,
    anchors: pa.RecordBatch,
    min_scores: np.ndarray,
    max_scores: np.ndarray,
    k: int,
    same_label: bool,
) -> Written:
    """Find the top ``k`` rows per ``anchor`` and ``window`` in one scan, ranked by ``position``."""
    labels = anchors["label"].unique()
    sc = points_df.sparkSession.sparkContext
    broadcast_block = sc.broadcast(
        (labels, Points.of(anchors, labels), min_scores, max_scores)
    )

    def scan_partition(batches: RecordBatches) -> RecordBatches:
        known_labels, *search_args = broadcast_block.value
        search = WindowSearch(*search_args, k, same_label)
        for batch in _slice_batches(batches):
            search.offer(Points.of(batch, known_labels))
        yield search.found()

    schema = "anchor long, anchor_id long, window long, id long, score long"
    candidates_df = map_partitions(
        points_df.drop("is_anchor", "serial"), schema, scan_partition
    )
    top_k = materialize(
        top_per_key(candidates_df, ["anchor", "window"], [F.desc("score"), "id"], k)
    )
    broadcast_block.destroy()
    return top_k


def _floor_fraction(scores: np.ndarray, ratio: Fraction) -> np.ndarray:
    """Compute ``floor(scores * ratio)`` with Python ints, as the product may overflow a long."""
    floors = scores.astype(object) * ratio.numerator // ratio.denominator
    return floors.clip(-_HIGHEST, _HIGHEST).astype(np.int64)


def _slice_batches(batches: RecordBatches) -> RecordBatches:
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in row_slices(batch.num_rows, longest(batch["vector"]))
        )
