from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm import embedding_dedup, queries
from orderloom.llm.cover_tree import (
    CoverTree,
    distance,
    find_linked_ranges,
    normalize_vectors,
)
from orderloom.llm.embedding_dedup import cluster_embeddings, find_similar_pairs
from tests.llm.support import (
    MAX_LONG,
    collect_multiset,
    null_to_sentinel,
    find_component_min_ids,
    sentinel_to_null,
    table,
    with_conflicting_columns,
)
from tests.support import get_input_data_dir, read_table_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def clustered(seed, count, dimension):
    """Generate vectors in tight clusters, clusters near the similarity threshold, and noise."""
    rng = np.random.default_rng(seed)
    centroids = normalize_vectors(rng.normal(size=(6, dimension)))
    noise = np.array([1e-7, 0.02, 0.2, 0.3, 0.45, 5.0]) / math.sqrt(dimension)
    labels = rng.integers(6, size=count)
    return centroids[labels] + rng.normal(size=(count, dimension)) * noise[labels, None]


def test_levels_are_nested_and_radius_bound_halves_per_level():
    tree, _ = CoverTree.build(normalize_vectors(clustered(0, 400, 5)), 1.0)
    for depth in range(1, len(tree.bounds)):
        bounds, radii = tree.level(depth)
        assert set(tree.bounds[depth - 1]) <= set(bounds)
        assert radii.max() <= 2.0 ** (1 - depth) + 1e-7
        for start, stop, radius in zip(bounds, bounds[1:], radii):
            assert (
                distance(tree.points[start:stop] @ tree.points[start]).max()
                <= radius + 1e-7
            )


@pytest.mark.parametrize("dimension", [2, 8, 64])
@pytest.mark.parametrize("threshold", [-0.2, 0.9, 0.999])
def test_traversal_reports_each_linked_pair_once(dimension, threshold):
    points = normalize_vectors(clustered(dimension, 700, dimension))
    left, right = (
        CoverTree.build(part, 0.9)[0] for part in (points[:300], points[300:])
    )
    pair_counts = np.zeros((300, 400), int)
    for ranges in find_linked_ranges(left, right, threshold):
        for left_start, left_stop, right_start, right_stop in ranges.T:
            pair_counts[left_start:left_stop, right_start:right_stop] += 1
    assert (pair_counts == (left.points @ right.points.T >= threshold)).all()


@pytest.mark.parametrize("block_rows", [4_096, 25])
def test_clusters_match_brute_force_regardless_of_block_size(spark, block_rows):
    valid_rows = list(enumerate(clustered(1, 300, 8).tolist()))
    valid_rows += [
        valid_rows[7],
        (7, valid_rows[8][1]),
        (None, valid_rows[9][1]),
        (400, [x * 1e300 for x in valid_rows[3][1]]),
    ]
    valid_rows += [(vec_id, valid_rows[20][1]) for vec_id in range(401, 420)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        [1.0, None] * 4,
        [math.nan] * 8,
        [math.inf] * 8,
    ] * 2
    invalid_rows = list(enumerate(invalid_vectors, 500))

    points = normalize_vectors(np.array([vector for _, vector in valid_rows]))
    adjacency = (points @ points.T >= 0.9) & ~np.eye(len(valid_rows), dtype=bool)
    ids = [null_to_sentinel(vec_id) for vec_id, _ in valid_rows]
    component_ids = find_component_min_ids(ids, np.argwhere(adjacency).tolist())
    expected = [
        (
            sentinel_to_null(vec_id),
            n_links,
            sentinel_to_null(component_id),
            vec_id == component_id,
        )
        for vec_id, n_links, component_id in zip(
            ids, adjacency.sum(axis=1).tolist(), component_ids
        )
    ]
    vectors_df = with_conflicting_columns(
        table(spark, VECTORS_SCHEMA, valid_rows + invalid_rows)
    )
    result_df = cluster_embeddings(vectors_df, block_rows=block_rows)
    assert collect_multiset(result_df) == Counter(
        expected + [(vec_id, 0, vec_id, True) for vec_id, _ in invalid_rows]
    )


def test_pairs_are_exactly_those_at_the_threshold_or_above(spark):
    points = normalize_vectors(clustered(2, 200, 8))
    pairs_df = find_similar_pairs(
        table(spark, VECTORS_SCHEMA, enumerate(points.tolist())), block_rows=40
    )
    expected = np.argwhere(np.triu(points @ points.T >= 0.9, 1)).tolist()
    assert collect_multiset(pairs_df, "left_id", "right_id") == Counter(
        map(tuple, expected)
    )


def test_pairs_are_unchanged_when_processed_in_multiple_waves(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_GROUP_BYTES", 1)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    test_pairs_are_exactly_those_at_the_threshold_or_above(spark)


@pytest.mark.parametrize("groups", [1, 6, 7])
def test_schedules_each_group_pair_once_and_each_tree_at_most_twice_per_wave(
    spark, monkeypatch, groups
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    trees_df = spark.range(groups).selectExpr("id AS own", "id AS tree")
    trees_df = trees_df.withColumn("others", F.lit(list(range(groups))))
    pair_counts = Counter()
    for wave_df in embedding_dedup._schedule_waves(trees_df, groups):
        rows = wave_df.collect()
        assert max(Counter(row.tree for row in rows).values()) <= 2
        assert len({row.task for row in rows}) == len({row[1:4] for row in rows})
        pair_counts.update(
            (row.tree, row.left if row.is_right else row.right) for row in rows
        )
    assert pair_counts == Counter((a, b) for a in range(groups) for b in range(groups))


def test_only_compares_vectors_of_the_same_dimension(spark):
    rows = enumerate(
        [[1.0], [2.0], [1.0, 0.0], [1.0, 0.1], [1.0, 0.1], [1.0, 0.0, 0.0]]
    )
    actual = collect_multiset(
        cluster_embeddings(table(spark, VECTORS_SCHEMA, rows)),
        "vec_id",
        "n_links",
        "component_id",
    )
    assert actual == Counter(
        [(0, 1, 0), (1, 1, 0), (2, 2, 2), (3, 2, 2), (4, 2, 2), (5, 0, 5)]
    )


def test_similarity_threshold_is_inclusive(spark):
    vectors_df = table(
        spark, VECTORS_SCHEMA, [(1, [1.0, 0.0]), (2, [0.0, 3.0]), (3, [-1.0, -1e-3])]
    )
    actual = collect_multiset(
        cluster_embeddings(vectors_df, min_cosine=0.0), "vec_id", "component_id"
    )
    assert actual == Counter([(1, 1), (2, 1), (3, 3)])


def test_max_long_is_a_valid_id_and_sorts_before_null(spark):
    rows = [
        (MAX_LONG, [1.0, 0.0]),
        (None, [1.0, 0.1]),
        (None, [0.0, 1.0]),
        (MAX_LONG, None),
    ]
    linked = [(MAX_LONG, 1, MAX_LONG, True), (None, 1, MAX_LONG, False)]
    singletons = [(None, 0, None, True), (MAX_LONG, 0, MAX_LONG, True)]
    assert collect_multiset(
        cluster_embeddings(table(spark, VECTORS_SCHEMA, rows))
    ) == Counter(linked + singletons)


def test_near_duplicates_query_matches_brute_force_on_sample_data(spark):
    rows = read_table_rows(get_input_data_dir("sf0.1"), "embeddings")
    ids = [r["vec_id"] for r in rows]
    points = np.array([r["embedding"] for r in rows])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (points @ points.T >= 0.9) & ~np.eye(len(rows), dtype=bool)
    component_ids = find_component_min_ids(ids, np.argwhere(adjacency).tolist())
    expected = [
        (i, n, component_id, i == component_id)
        for i, n, component_id in zip(ids, adjacency.sum(axis=1), component_ids)
    ]
    assert collect_multiset(
        queries.embedding_near_duplicates(spark, get_input_data_dir("sf0.1"))
    ) == Counter(expected)
