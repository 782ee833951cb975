from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm import queries
from orderloom.llm.angles import (
    angle_tolerance,
    norms_and_angles,
    dot_product_bounds,
    fit_reference_directions,
)
from orderloom.llm.hard_negatives import Points, WindowSearch, mine_hard_negatives
from tests.llm.support import (
    MAX_LONG,
    collect_multiset,
    table,
    with_conflicting_columns,
)
from tests.support import get_input_data_dir, read_table_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_triplets(rows, anchor_interval):
    def is_valid(vec_id, vector, label):
        return None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        )

    valid_rows = [row for row in rows if is_valid(*row)]
    valid_rows = [
        (i, [math.floor(256 * x) for x in vector], label)
        for i, vector, label in valid_rows
    ]
    triplets = Counter()
    for anchor_id, anchor_vector, anchor_label in (
        row for row in valid_rows if row[0] % anchor_interval == 0
    ):
        scored = [
            (sum(a * b for a, b in zip(anchor_vector, v)), i, label)
            for i, v, label in valid_rows
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        positives = [
            (s, i) for s, i, label in scored if label == anchor_label and i != anchor_id
        ]
        for positive_score, positive_id in positives[:5]:
            negatives = [(s, i) for s, i, label in scored if label != anchor_label]
            hard_negatives = [
                (s, i)
                for s, i in negatives
                if 50 * positive_score <= 100 * s <= 95 * positive_score
            ]
            for rank, (negative_score, negative_id) in enumerate(hard_negatives[:3], 1):
                triplets[
                    anchor_id,
                    positive_id,
                    rank,
                    negative_id,
                    positive_score,
                    negative_score,
                ] += 1
    return triplets


def clustered(seed, count, dimensions=12, num_clusters=8, spread=0.1):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(num_clusters, dimensions))
    points = centroids[np.arange(count) % num_clusters] + rng.normal(
        0, spread, (count, dimensions)
    )
    return points * rng.uniform(0.7, 1.3, (count, 1))


def make_edge_case_vectors():
    quantized_vectors = np.random.default_rng(5).integers(-2, 3, (150, 3)) / 256
    rows = [
        (i, vector.tolist(), i % 4) for i, vector in enumerate(quantized_vectors, -50)
    ]
    return [
        *rows,
        *rows[:12],
        (200, [0.0, 0.0, 0.0], 1),
        (205, [], 1),
        (210, [1 / 256], 2),
        (215, [1 / 128] * 700, 2),
        (220, [1.0, 1.0, 1.0], 77),
        (225, [1.0, None, 1.0], 1),
        (230, [math.nan, 1.0, 1.0], 1),
        (235, [math.inf, 1.0, -math.inf], 1),
        (240, None, 1),
        (245, [1.0, 1.0, 1.0], None),
        (None, [1.0, 1.0, 1.0], 1),
        (MAX_LONG, [1 / 128, 0.0, 1 / 128], 3),
        (250, [8e6, 1.0, 0.0], 8),
        (251, [8e6, 2.0, 0.0], 8),
        (252, [6e6 + 1 / 256, 3.0, 0.0], 9),
    ]


@pytest.mark.parametrize("size", [3, 300, 2**27])
@pytest.mark.parametrize("dimensions", [1, 2, 64])
def test_dot_product_bounds_hold_even_when_tight(size, dimensions):
    rng = np.random.default_rng(size)
    vectors = rng.integers(-size, size, (40, dimensions))
    perturbed = vectors + rng.integers(-1, 2, vectors.shape)
    vectors = np.vstack([vectors, -vectors, perturbed, vectors // 2, 0 * vectors[:1]])
    norms, angles = norms_and_angles(
        vectors, fit_reference_directions(vectors[:40], 40)
    )
    for vector, norm, vector_angles in zip(vectors, norms, angles):
        lower, upper = dot_product_bounds(
            vector_angles, angles.T, norm * norms, angle_tolerance(dimensions)
        )
        assert ((lower <= vectors @ vector) & (vectors @ vector <= upper)).all()


def test_search_prunes_most_pairs_of_clustered_vectors():
    vectors = np.floor(256 * clustered(0, 2_000, 64, 16)).astype(np.int64)
    norms, angles = norms_and_angles(
        vectors, fit_reference_directions(vectors[:500], 16)
    )
    ids = np.arange(len(vectors))
    candidates, anchors = (
        Points(
            ids[subset],
            ids[subset] % 3,
            vectors[subset],
            norms[subset],
            angles[subset].T,
        )
        for subset in (slice(None), slice(40))
    )
    self_scores = (anchors.norms[:, None] ** 2).astype(np.int64)
    search = WindowSearch(
        anchors, self_scores * 7 // 10, self_scores, 3, same_label=False
    )
    search.offer(candidates)
    scores = anchors.vectors @ vectors.T
    is_eligible = (
        (scores >= self_scores * 7 // 10)
        & (scores <= self_scores)
        & (anchors.labels[:, None] != candidates.labels)
    )
    assert search.found().num_rows == is_eligible.sum(axis=1).clip(max=3).sum() > 100
    assert search.pairs_scored < 0.1 * 40 * 2_000


@pytest.mark.parametrize("block_bytes", [2**25, 16_000])
def test_triplets_match_brute_force_for_any_block_size(spark, block_bytes):
    rows = [(i, vector.tolist(), i % 3) for i, vector in enumerate(clustered(1, 600))]
    vectors_df = table(spark, VECTORS_SCHEMA, rows)
    triplets_df = mine_hard_negatives(
        vectors_df, F.col("vec_id") % 10 == 0, block_bytes=block_bytes
    )
    expected = brute_force_triplets(rows, 10)
    assert collect_multiset(triplets_df) == expected
    assert expected.total() == 60 * 5 * 3


@pytest.mark.parametrize("norm", [127.0, 129.0, 182.0, 260.0])
def test_scores_are_exact_across_32_bit_boundary(spark, norm):
    points = clustered(2, 120, spread=0.3)
    points *= norm / np.linalg.norm(points, axis=1, keepdims=True)
    rows = [(i, vector.tolist(), i % 3) for i, vector in enumerate(points)]
    triplets_df = mine_hard_negatives(
        table(spark, VECTORS_SCHEMA, rows), F.col("vec_id") % 10 == 0
    )
    assert collect_multiset(triplets_df) == brute_force_triplets(rows, 10) != Counter()


@pytest.mark.usefixtures("as_if_huge")
def test_handles_ties_duplicates_and_edge_case_vectors(spark):
    vectors_df = with_conflicting_columns(
        table(spark, VECTORS_SCHEMA, make_edge_case_vectors())
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["vector", "is_anchor", "anchor_id"], F.lit("x"))
    )
    expected = brute_force_triplets(make_edge_case_vectors(), 5)
    assert (
        collect_multiset(mine_hard_negatives(vectors_df, F.col("vec_id") % 5 == 0))
        == expected
    )
    assert max(expected.values()) > 1 and max(row[5] for row in expected) > 2**53


@pytest.mark.parametrize(
    "rows",
    [[], [(0, None, 1)], [(0, [1.0], 1)], [(1, [1.0], 1)], [(0, [], 1), (1, [], 1)]],
)
def test_returns_no_triplets_without_anchors_or_candidates(spark, rows):
    triplets_df = queries.hard_negative_triplets(table(spark, VECTORS_SCHEMA, rows))
    assert triplets_df.collect() == []
    assert triplets_df.dtypes[:3] == [
        ("anchor_id", "bigint"),
        ("positive_id", "bigint"),
        ("rank", "int"),
    ]


def test_raises_if_score_would_overflow(spark):
    with pytest.raises(ValueError, match="too large"):
        queries.hard_negative_triplets(table(spark, VECTORS_SCHEMA, [(0, [1e300], 1)]))


def test_triplets_match_brute_force_on_sample_data(spark):
    data_dir = get_input_data_dir("sf0.01")
    rows = [
        (r["vec_id"], r["embedding"], r["label"])
        for r in read_table_rows(data_dir, "embeddings")
    ]
    triplets_df = queries.hard_negative_triplets(
        queries.read(spark, data_dir, "embeddings")
    )
    assert collect_multiset(triplets_df) == brute_force_triplets(rows, 50) != Counter()
