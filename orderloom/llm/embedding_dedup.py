"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

Identical vectors are deduplicated first. The top level of the tree is shared: its centres are
selected farthest-first from a sample, and each vector is assigned to the cell of its nearest
centre. Cells are split into blocks that fit in a task, and each block's subtree is built once.
Cell pairs are pruned by their covering radii, and each remaining block pair takes one dual-tree
traversal. A task loads two large groups of subtrees and runs all traversals between them, so a
subtree is shuffled once per group rather than once per partner block. The subtrees are materialized
once, and group pairs are scheduled in round-robin waves to limit disk usage to a few copies.

Pruning depends on how clustered the data is. For vectors spread uniformly over many dimensions,
few pairs can be pruned and an exact search takes quadratic time.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    distance,
    find_linked_ranges,
    normalize_vectors,
)
from orderloom.llm.forest import UnionFind
from orderloom.llm.rows import MAX_ID, column, shuffles_released
from orderloom.llm.tasks import (
    RecordBatches,
    map_batches,
    map_groups,
    ragged_range,
    slice_by_counts,
)
from orderloom.operators.components import connected_components
from orderloom.operators.skew import join_dimension
from orderloom.sources.files import read_files
from orderloom.sources.literals import create_literal_df
from orderloom.sources.scratch import materialize

# Limits on the sample collected to build the top level of the tree. They do not affect the result.
MAX_CELLS = 1_024
SAMPLES_PER_CELL = 8

_GROUP_BYTES = 128 * 2**20
_MAX_TASKS = 2**14
# Serial numbers of vectors with only null ids start here, so they sort after the largest id.
_NULL_ID_SERIAL_OFFSET = 2**62
_PAIRS_PER_BATCH = 2**18
_POINT_FIELDS = ("ids", "serials", "copies")
_NODE_TYPE = "struct<id: long, serial: long>"


@dataclass(frozen=True)
class _Block:
    """A subtree with the id, serial number and row count of each of its points."""

    cell: int
    tree: CoverTree
    ids: np.ndarray
    serials: np.ndarray
    copies: np.ndarray


@dataclass(frozen=True)
class _VectorSpace:
    """The centres and cell index range for vectors of one dimensionality."""

    centres: np.ndarray
    cells: slice

    def cells_within(self, reach: float, radii: np.ndarray) -> np.ndarray:
        """Return the cell pairs whose covering radii allow a link, lower index first."""
        centre_distances = distance(self.centres @ self.centres.T)
        radii = radii[self.cells]
        is_candidate = np.triu(
            centre_distances <= reach + DISTANCE_TOLERANCE + radii[:, None] + radii
        )
        return self.cells.start + np.array(np.nonzero(is_candidate))


_LinkReporter = Callable[[_Block, _Block, Iterator[np.ndarray]], RecordBatches]


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = 4_096,
) -> DataFrame:
    """Cluster near-duplicates, returning each row's id, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their double-precision cosine similarity is greater than or equal to
    ``min_cosine``. ``n_links`` counts the other directly linked rows, ``component_id`` is the
    smallest id in the connected component, and ``kept`` flags the rows with that id.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked.
    Vectors of different dimensions are not linked to each other, while duplicate rows are.
    ``block_rows`` controls memory usage per task.
    """
    rows_df, distinct_df = _deduplicate_vectors(vectors, id_column, vector_column)
    schema = f"a {_NODE_TYPE}, b {_NODE_TYPE}, links long"
    edges_df = _traverse_block_pairs(
        distinct_df, min_cosine, block_rows, schema, _summarize_links
    )
    link_counts_df = edges_df.groupBy(F.col("a.serial").alias("serial")).agg(
        F.sum("links").alias("links")
    )
    roots_df = connected_components(edges_df).select("node.serial", "root")
    joined_df = distinct_df.join(link_counts_df, "serial", "left").join(
        roots_df, "serial", "left"
    )
    clusters_df = joined_df.select(
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        _node_id(F.coalesce("root", F.struct("id", "serial"))).alias("least"),
    )
    component_id = F.coalesce("least", "id")
    return join_dimension(
        rows_df, materialize(clusters_df).rows, ["vector"], "left"
    ).select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def find_similar_pairs(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = 4_096,
) -> DataFrame:
    """Return the pairs ``cluster_embeddings`` links, as ``left_id``, ``right_id`` and ``cosine``.

    Identical vectors are represented by their smallest id. A cluster of near-duplicates still
    produces a quadratic number of pairs, which ``cluster_embeddings`` only counts.
    """
    _, distinct_df = _deduplicate_vectors(vectors, id_column, vector_column)
    schema = f"a {_NODE_TYPE}, b {_NODE_TYPE}, cosine double"
    return _traverse_block_pairs(
        distinct_df, min_cosine, block_rows, schema, _expand_links
    ).select(
        _node_id(F.least("a", "b")).alias("left_id"),
        _node_id(F.greatest("a", "b")).alias("right_id"),
        "cosine",
    )


def _node_id(node: Column) -> Column:
    return F.when(node["serial"] < _NULL_ID_SERIAL_OFFSET, node["id"])


def _deduplicate_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return all rows, and the distinct valid vectors materialized with unique serial numbers."""
    vector = column(vector_column).cast("array<double>").alias("vector")
    rows_df = vectors.select(column(id_column).cast("long").alias("id"), vector)
    is_finite = F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    valid_df = rows_df.filter(is_finite & F.exists("vector", lambda x: x != 0))
    distinct_df = valid_df.groupBy("vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    serial = (
        F.monotonically_increasing_id()
        + F.col("id").isNull().cast("long") * _NULL_ID_SERIAL_OFFSET
    )
    node_columns = {"serial": serial, "id": F.coalesce("id", F.lit(MAX_ID))}
    return rows_df, materialize(distinct_df.withColumns(node_columns)).rows


def _traverse_block_pairs(
    distinct_df: DataFrame,
    min_cosine: float,
    block_rows: int,
    schema: str,
    report_links: _LinkReporter,
) -> DataFrame:
    """Traverse each candidate block pair and apply ``report_links`` to its linked ranges."""
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be between -1 and 1")
    spark = distinct_df.sparkSession
    reach = float(distance(min_cosine))
    dim = F.size("vector")
    counts = dict(distinct_df.groupBy(dim).count().filter("count > 1").collect())
    if not counts:
        return create_literal_df(spark, StructType.fromDDL(schema))
    distinct_df = distinct_df.filter(dim.isin(list(counts)))
    spaces = _select_top_centres(distinct_df, counts, block_rows)
    assigned_df = distinct_df.withColumn(
        "place", _nearest_centre(distinct_df, spaces)
    ).select("*", "place.*")
    num_cells = spaces[-1].cells.stop
    block_counts = np.zeros(num_cells, np.int64)
    radii = np.zeros(num_cells)
    cell_stats_df = assigned_df.groupBy("cell").agg(F.count("*"), F.max("distance"))
    for cell, count, radius in cell_stats_df.collect():
        block_counts[cell], radii[cell] = math.ceil(count / block_rows), radius
    block_offsets = np.cumsum(block_counts) - block_counts

    bucket = F.pmod(F.xxhash64("vector"), F.lit(block_counts.tolist())[F.col("cell")])
    blocks_df = assigned_df.withColumn(
        "block", F.lit(block_offsets.tolist())[F.col("cell")] + bucket
    )
    points_df = blocks_df.select(
        F.col("block").cast("long"), "cell", "id", "serial", "copies", "vector"
    )
    trees = map_groups(
        points_df,
        ["block"],
        "block long, tree binary",
        partial(_build_subtree, reach=reach),
    )

    cell_pairs = np.hstack([space.cells_within(reach, radii) for space in spaces])
    left_cells, right_cells = cell_pairs[:, block_counts[cell_pairs].all(axis=0)]
    candidate_pairs = set(zip(left_cells.tolist(), right_cells.tolist()))

    def traverse_group_pair(batches: RecordBatches) -> RecordBatches:
        blocks_by_side = ([], [])
        for batch in batches:
            is_self_join = batch["left"][0] == batch["right"][0]
            for side, tree in zip(batch["is_right"].to_pylist(), batch["tree"]):
                blocks_by_side[side].append(pickle.loads(tree.as_py()))
        pairs = (
            combinations_with_replacement(blocks_by_side[1], 2)
            if is_self_join
            else product(*blocks_by_side)
        )
        for left, right in pairs:
            if (
                min(left.cell, right.cell),
                max(left.cell, right.cell),
            ) in candidate_pairs:
                yield from report_links(
                    left, right, find_linked_ranges(left.tree, right.tree, min_cosine)
                )

    # Use the largest groups that fit in a task, unless too few group pairs would leave cores idle.
    min_groups = math.ceil(math.sqrt(2 * spark.sparkContext.defaultParallelism))
    max_group_size = max(_GROUP_BYTES // (8 * block_rows * max(counts)), 1)
    group_size = min(math.ceil(block_counts.sum() / min_groups), max_group_size)
    block_ranges = [
        bound[cells]
        for cells in (left_cells, right_cells)
        for bound in (block_offsets, block_offsets + block_counts)
    ]
    cell_pairs_df = spark.createDataFrame(
        pa.table(block_ranges, ["a", "a_end", "b", "b_end"])
    )
    num_groups = math.ceil(block_counts.sum() / group_size)
    with shuffles_released(spark):
        stored_trees = materialize(
            _find_partner_groups(cell_pairs_df, group_size).join(
                trees.hint("merge"), "block"
            )
        )
        wave_results = [
            materialize(
                map_groups(
                    wave_df, ["task", "left", "right"], schema, traverse_group_pair
                )
            )
            for wave_df in _schedule_waves(stored_trees.rows, num_groups)
        ]
    stored_trees.discard()
    return read_files(
        spark,
        [result.location.path for result in wave_results],
        StructType.fromDDL(schema),
    )


def _find_partner_groups(cell_pairs_df: DataFrame, group_size: int) -> DataFrame:
    """Return each ``block`` with its group (``own``) and the groups to compare to (``others``)."""
    symmetric_df = cell_pairs_df.union(cell_pairs_df.select("b", "b_end", "a", "a_end"))
    partner_group = F.explode(
        F.expr(f"sequence(b div {group_size}, (b_end - 1) div {group_size})")
    )
    by_cell = symmetric_df.withColumn("other", partner_group).groupBy("a", "a_end")
    partners_df = by_cell.agg(F.sort_array(F.collect_set("other")).alias("others"))
    blocks_df = partners_df.select(
        F.explode(F.expr("sequence(a, a_end - 1)")).alias("block"), "others"
    )
    return blocks_df.withColumn("own", F.expr(f"block div {group_size}"))


def _schedule_waves(trees: DataFrame, num_groups: int) -> Iterator[DataFrame]:
    """Return each wave's trees, partitioned by the ``task`` of each ``left``/``right`` group pair.

    Groups are arranged in a ring, and each wave pairs the groups in a range of ring distances. Each
    distance shuffles two copies of the trees, so a wave covers only enough to keep the cores busy.
    """
    num_distances = num_groups // 2 + 1
    num_cores = trees.sparkSession.sparkContext.defaultParallelism
    distances_per_wave = min(math.ceil(2 * num_cores / num_groups), num_distances)
    num_tasks = min(distances_per_wave * num_groups, _MAX_TASKS)
    own_group = F.col("own")
    other_group = F.col("other")

    def ring_distance(group: Column) -> Column:
        return F.least(F.abs(group - own_group), num_groups - F.abs(group - own_group))

    def build_wave(wave_index: int) -> DataFrame:
        partners = F.filter(
            "others",
            lambda group: F.floor(ring_distance(group) / distances_per_wave)
            == wave_index,
        )
        left = F.least(own_group, other_group)
        right = F.greatest(own_group, other_group)
        start_group = F.when(
            right - left == ring_distance(other_group), left
        ).otherwise(right)
        wave_df = trees.withColumn("other", F.explode(partners)).select(
            "tree",
            ((ring_distance(other_group) * num_groups + start_group) % num_tasks)
            .cast("int")
            .alias("task"),
            left.alias("left"),
            right.alias("right"),
            (own_group >= other_group).alias("is_right"),
        )
        return wave_df.repartitionById(num_tasks, "task")

    return map(build_wave, range(math.ceil(num_distances / distances_per_wave)))


def _to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return normalize_vectors(
        pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
    )


def _select_top_centres(
    distinct_df: DataFrame, counts: dict[int, int], block_rows: int
) -> list[_VectorSpace]:
    """Select centres farthest-first, so every prefix covers the sample and is well separated."""
    rows_per_cell = max(2 * block_rows, sum(counts.values()) / MAX_CELLS)
    cells_by_dim = {
        dim: math.ceil(count / rows_per_cell) for dim, count in counts.items()
    }
    sample = distinct_df.orderBy(F.xxhash64("vector")).limit(
        SAMPLES_PER_CELL * sum(cells_by_dim.values())
    )
    sample = sample.select("vector").toArrow()["vector"]
    spaces = []
    for dim, num_cells in sorted(cells_by_dim.items()):
        dim_sample = sample.filter(pc.equal(pc.list_value_length(sample), dim))
        points = (
            _to_normalized_matrix(dim_sample) if len(dim_sample) else np.eye(1, dim)
        )
        centre_indices = [0]
        max_cosines = points @ points[0]
        while len(centre_indices) < num_cells:
            centre_indices.append(max_cosines.argmin())
            max_cosines = np.maximum(max_cosines, points @ points[centre_indices[-1]])
        first_cell = spaces[-1].cells.stop if spaces else 0
        spaces.append(
            _VectorSpace(
                points[centre_indices], slice(first_cell, first_cell + num_cells)
            )
        )
    return spaces


def _nearest_centre(distinct_df: DataFrame, spaces: list[_VectorSpace]) -> Column:
    spaces_by_dim = {space.centres.shape[1]: space for space in spaces}

    def assign_cells(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        cells = np.zeros(len(vectors), np.int32)
        distances = np.zeros(len(vectors))
        for dim in np.unique(dims):
            space, mask = spaces_by_dim[dim], dims == dim
            cosines = _to_normalized_matrix(vectors.filter(mask)) @ space.centres.T
            cells[mask] = space.cells.start + cosines.argmax(axis=1)
            distances[mask] = distance(cosines.max(axis=1))
        return pa.StructArray.from_arrays([cells, distances], ["cell", "distance"])

    result_type = "struct<cell: int, distance: double>"
    return map_batches(
        distinct_df.sparkSession, F.col("vector"), result_type, assign_cells
    )


def _build_subtree(batches: RecordBatches, reach: float) -> RecordBatches:
    """Build a block's subtree, with halving scales aligned to the distance threshold ``reach``."""
    table = pa.Table.from_batches(list(batches)).sort_by("serial")
    scale = reach * 2 ** math.floor(-math.log2(reach)) if reach else 1.0
    tree, order = CoverTree.build(_to_normalized_matrix(table["vector"]), scale)
    point_fields = (
        table[name].to_numpy()[order] for name in ("id", "serial", "copies")
    )
    block = _Block(table["cell"][0].as_py(), tree, *point_fields)
    yield pa.record_batch(
        [[table["block"][0].as_py()], [pickle.dumps(block)]], ["block", "tree"]
    )


def _build_node_array(
    ids: np.ndarray, serials: np.ndarray, indices: np.ndarray
) -> pa.Array:
    return pa.StructArray.from_arrays(
        [ids[indices], serials[indices]], ["id", "serial"]
    )


def _summarize_links(
    left: _Block, right: _Block, linked: Iterator[np.ndarray]
) -> RecordBatches:
    """Yield each linked point's union-find root and linked row count within this block pair."""
    blocks = [left] if left is right else [left, right]
    ids, serials, copies = (
        np.concatenate([getattr(block, name) for block in blocks])
        for name in _POINT_FIELDS
    )
    right_offset = len(ids) - len(right.ids)
    prefix_sums = np.concatenate([[0], np.cumsum(copies)])
    link_deltas, chain_deltas = np.zeros((2, len(ids) + 1), np.int64)
    union_find = UnionFind(len(ids))
    for ranges in linked:
        left_ranges = ranges[:2]
        right_ranges = ranges[2:] + right_offset
        if left is right:
            # Exclude self-links. All other pairs appear in both directions.
            mask = (
                (left_ranges[0] != right_ranges[0])
                | (left_ranges[1] - left_ranges[0] > 1)
                | (right_ranges[1] - right_ranges[0] > 1)
            )
            left_ranges = left_ranges[:, mask]
            right_ranges = right_ranges[:, mask]
            for self_range in left_ranges[:, left_ranges[0] == right_ranges[0]].T:
                self_copies = copies[self_range[0] : self_range[1]]
                link_deltas[self_range[0] : self_range[1] + 1] -= np.diff(
                    self_copies, prepend=0, append=0
                )
        for (start, stop), (other_start, other_stop) in [
            (left_ranges, right_ranges),
            (right_ranges, left_ranges),
        ][: len(blocks)]:
            np.add.at(
                link_deltas, start, prefix_sums[other_stop] - prefix_sums[other_start]
            )
            np.subtract.at(
                link_deltas, stop, prefix_sums[other_stop] - prefix_sums[other_start]
            )
            np.add.at(chain_deltas, start, 1)
            np.subtract.at(chain_deltas, stop - 1, 1)
        union_find.join(left_ranges[0], right_ranges[0])
    connected_to_next = np.flatnonzero(np.cumsum(chain_deltas))
    union_find.join(connected_to_next, connected_to_next + 1)
    link_counts = np.cumsum(link_deltas)[:-1]
    linked_points = np.flatnonzero(link_counts)
    nodes = [
        _build_node_array(ids, serials, indices)
        for indices in (linked_points, union_find.roots[linked_points])
    ]
    yield pa.record_batch([*nodes, link_counts[linked_points]], ["a", "b", "links"])


def _expand_links(
    left: _Block, right: _Block, linked: Iterator[np.ndarray]
) -> RecordBatches:
    for left_start, left_stop, right_start, right_stop in linked:
        range_idx, offsets = ragged_range(left_stop - left_start)
        left_points, right_start, widths = (
            left_start[range_idx] + offsets,
            right_start[range_idx],
            (right_stop - right_start)[range_idx],
        )
        for chunk in slice_by_counts(
            widths, _PAIRS_PER_BATCH // left.tree.points.shape[1] + 1
        ):
            range_idx, offsets = ragged_range(widths[chunk])
            left_idx = left_points[chunk][range_idx]
            right_idx = right_start[chunk][range_idx] + offsets
            if left is right:
                left_idx, right_idx = (
                    left_idx[left_idx < right_idx],
                    right_idx[left_idx < right_idx],
                )
            cosines = np.einsum(
                "ij,ij->i", left.tree.points[left_idx], right.tree.points[right_idx]
            )
            nodes = _build_node_array(
                left.ids, left.serials, left_idx
            ), _build_node_array(right.ids, right.serials, right_idx)
            yield pa.record_batch([*nodes, cosines], ["a", "b", "cosine"])
