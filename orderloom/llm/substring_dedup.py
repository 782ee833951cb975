"""Exact substring deduplication across documents using longest previous factors (LPF).

No global suffix array is built. Suffixes are partitioned so that any two with a common prefix of
``min_length`` bytes land in the same bucket (see ``fragments``). Each bucket sorts its suffixes
to that depth and finds every suffix's longest match in an earlier document (see ``suffixes``).
Matches are always verified on the raw bytes, so the result is exact.

Skew: a passage shared by many documents is shuffled once per batch, and its duplicates are resolved
map-side. A hot anchor, one that occurs in many *different* windows, is partitioned by window hash.

Disk usage: when there are too many buckets for one pass, the corpus is coarsely partitioned into
the shared scratch directory, then repartitioned and searched in waves. Only one wave's shuffle
files exist at a time, and losing an executor recomputes at most that wave.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.fragments import (
    ANCHOR_BYTES,
    COUNT,
    DOC,
    START,
    VARIANT,
    Excerpt,
    Fragments,
)
from orderloom.llm.rows import (
    ROW_COLUMN,
    nest_columns,
    column,
    shuffles_released,
    sortable_id,
    unnest_columns,
    utf8_bytes,
)
from orderloom.llm.suffixes import longest_previous_factors
from orderloom.llm.tasks import (
    RecordBatches,
    chunk_by_size,
    map_groups,
    map_partitions,
    run_starts,
    slice_by_counts,
)
from orderloom.operators.skew import join_dimension
from orderloom.session import get_shuffle_partitions
from orderloom.sources.files import write_new
from orderloom.sources.scratch import materialize, get_scratch_root

# Affects only the plan, not the result: anchors beyond this limit are partitioned normally.
MAX_HOT_ANCHORS = 100_000
# Maximum number of splits per batch in one pass, so that the parts stay large and compress well.
MAX_FAN_OUT = 1_024
# Passes after the first process about 1 / NUM_WAVES of the fragments at a time.
NUM_WAVES = 32

_SAMPLES_PER_BUCKET = 2_000
_EXCERPT_BYTES = 2**17
_FRAGMENTS_PER_BATCH = 250_000
_SUFFIXES_PER_SORT = 2**14
_SPAN_SCHEMA = "doc long, variant long, start long, end long"
_BUCKET_SCHEMA = "bucket int, source long, places binary, text binary"


def with_repeated_spans(
    docs: DataFrame,
    min_length: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_suffixes: int = 4_000_000,
) -> DataFrame:
    """Add ``repeated_spans``: the maximal ranges ``[start, end)`` of repeated UTF-8 bytes.

    A byte is repeated if it lies in a substring of ``min_length`` bytes that also occurs in a
    document with a smaller id. Repeats within one document, or among rows with the same id, are
    ignored. Null, empty and shorter texts have no spans. Long texts are read in overlapping
    excerpts. ``bucket_suffixes`` controls memory per task and does not affect the result.
    """
    if min_length < ANCHOR_BYTES:
        raise ValueError(f"min_length must be at least {ANCHOR_BYTES}")
    spark = docs.sparkSession
    doc_id = sortable_id(id_column)
    text = utf8_bytes(text_column)
    id_stats_df = docs.groupBy(doc_id).agg(
        F.count("*").alias("rows"), F.sum(F.length(text)).alias("bytes")
    )
    max_rows_per_id, total_bytes = id_stats_df.agg(
        F.max("rows"), F.sum("bytes")
    ).first()
    # Distinguish rows with the same id by a text hash. Skip hashing when ids are unique.
    variant = F.xxhash64(text) if (max_rows_per_id or 0) > 1 else F.lit(0).cast("long")
    texts_df = docs.select(
        doc_id.alias("doc"), variant.alias("variant"), text.alias("text")
    )
    texts_df = texts_df.filter(F.length("text") >= min_length)

    num_partitions = get_shuffle_partitions(spark)
    buckets = num_partitions * math.ceil(
        max(total_bytes or 0, 1) / bucket_suffixes / num_partitions
    )
    spans_df = _find_repeated_spans(texts_df, min_length, buckets, bucket_suffixes)
    with shuffles_released(spark):
        merged_df = materialize(_merge_spans(spans_df)).rows

    joined_df = join_dimension(
        nest_columns(docs, doc=doc_id, variant=variant),
        merged_df,
        ["doc", "variant"],
        "left",
    )
    return unnest_columns(joined_df, repeated_spans=F.coalesce("runs", F.array()))


def remaining_bytes(text_column: str = "text") -> Column:
    """Return the bytes outside ``repeated_spans``. A span may split a multi-byte character."""
    return F.concat_ws("", _remaining_pieces(text_column)).cast("binary")


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove repeated passages from each document, preserving the input columns.

    A character split by a span boundary is removed entirely. Documents without repeats, including
    null and empty ones, are unchanged. Documents left empty by the removal are dropped.
    """
    nested_df = nest_columns(docs, id=column(id_column), text=column(text_column))
    with_spans_df = with_repeated_spans(nested_df, min_length, "id", "text")
    pieces = _remaining_pieces("text", whole_characters=True)
    is_unchanged = F.size("repeated_spans") == 0
    remaining_text = F.when(is_unchanged, F.col("text")).otherwise(
        F.nullif(F.concat_ws("", pieces), F.lit(""))
    )
    deduped_df = with_spans_df.withColumn("rest", remaining_text).filter(
        is_unchanged | F.col("rest").isNotNull()
    )
    other_columns = docs.drop(text_column).columns
    return deduped_df.select(
        *[
            (F.col(ROW_COLUMN)[c] if c in other_columns else F.col("rest")).alias(c)
            for c in docs.columns
        ]
    )


def _remaining_pieces(text_column: str, whole_characters: bool = False) -> Column:
    spans = F.col("repeated_spans")

    def extract_pieces(text: Column) -> Column:
        starts = F.concat(F.array(F.lit(0).cast("long")), spans["end"])
        ends = F.concat(spans["start"], F.array(F.length(text).cast("long")))
        if whole_characters:
            starts = F.transform(
                starts, lambda offset: _snap_to_char_boundary(text, offset, 1)
            )
            ends = F.transform(
                ends, lambda offset: _snap_to_char_boundary(text, offset, -1)
            )
        return F.zip_with(
            starts,
            ends,
            lambda start, end: text.substr(start + 1, end - start).cast("string"),
        )

    # Bind the text as a lambda argument so it is copied from the row once, not once per piece.
    return F.transform(F.array(utf8_bytes(text_column)), extract_pieces)[0]


def _snap_to_char_boundary(text: Column, offset: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary from ``offset`` in the given direction."""
    candidates = [offset + direction * step for step in range(4)]
    continuation_flags = [
        text.substr(pos + 1, F.lit(1)).between(b"\x80", b"\xbf") for pos in candidates
    ]
    return F.coalesce(
        *[F.when(~flag, pos) for pos, flag in zip(candidates, continuation_flags)],
        offset,
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans.

    No window belongs to two spans, so sorting by start also sorts by end.
    """
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    spans = F.col("spans")

    def is_run_start(span: Column, i: Column) -> Column:
        return F.coalesce(span["start"] > F.get(spans, i - 1)["end"], F.lit(True))

    def is_run_end(span: Column, i: Column) -> Column:
        return F.coalesce(F.get(spans, i + 1)["start"] > span["end"], F.lit(True))

    runs = F.zip_with(
        F.filter(spans, is_run_start),
        F.filter(spans, is_run_end),
        lambda first, last: F.struct(
            first["start"].alias("start"), last["end"].alias("end")
        ),
    )
    return (
        spans_df.groupBy("doc", "variant")
        .agg(sorted_spans)
        .select("doc", "variant", runs.alias("runs"))
    )


def _find_repeated_spans(
    texts_df: DataFrame, length: int, buckets: int, capacity: int
) -> DataFrame:
    """Find repeated spans by radix-partitioning the texts into at least ``buckets`` buckets.

    Each pass subdivides the previous pass's buckets and deduplicates co-located fragments.
    Partitioning depends only on the rows, so a retried task produces the same output.
    """
    spark = texts_df.sparkSession
    hot = _find_hot_anchors(texts_df, length, capacity)
    num_passes = max(1, math.ceil(round(math.log(buckets, MAX_FAN_OUT), 9)))
    fan_out = math.ceil(round(buckets ** (1 / num_passes), 9))

    def repartition_and_search(bucketed_df: DataFrame) -> DataFrame:
        for pass_index in range(1, num_passes):
            salt = F.pmod(
                F.xxhash64("source"), F.lit(fan_out ** (num_passes - pass_index))
            )
            repartition = partial(
                _repartition_buckets,
                length=length,
                buckets=fan_out ** (pass_index + 1),
                hot=hot,
            )
            salted_df = bucketed_df.withColumn("source", F.xxhash64("bucket", salt))
            bucketed_df = map_groups(salted_df, ["source"], _BUCKET_SCHEMA, repartition)
        # Buckets are few and large, so assign them round-robin; hash partitioning would be skewed.
        # Make the first pass's digit the most significant so a wave's bucket ids are consecutive.
        bucket_id = F.expr(
            f"bucket % {fan_out} * {fan_out ** (num_passes - 1)} + bucket div {fan_out}"
        )
        assigned_df = bucketed_df.withColumn("bucket", bucket_id.cast("int"))
        assigned_df = assigned_df.repartitionById(
            get_shuffle_partitions(spark), "bucket"
        )
        search = partial(_search_bucket, length=length, capacity=capacity)
        return map_groups(assigned_df, ["bucket"], _SPAN_SCHEMA, search)

    partition = partial(_partition_texts, length=length, buckets=fan_out, hot=hot)
    coarse_df = map_partitions(
        texts_df.sortWithinPartitions("doc", "variant"), _BUCKET_SCHEMA, partition
    )
    return (
        repartition_and_search(coarse_df)
        if num_passes == 1
        else _process_in_waves(coarse_df, fan_out, repartition_and_search)
    )


def _process_in_waves(
    bucketed_df: DataFrame, buckets: int, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to one wave of buckets at a time and union the materialized results."""
    spark = bucketed_df.sparkSession
    num_waves = min(NUM_WAVES, buckets)
    with_wave_df = bucketed_df.withColumn(
        "wave", F.expr(f"bucket * {num_waves} div {buckets}")
    )
    staged = write_new(
        with_wave_df, get_scratch_root(spark) / "intermediate", partition_by="wave"
    )
    results = []
    for wave in range(num_waves):
        with shuffles_released(spark):
            wave_df = staged.rows.filter(F.col("wave") == wave).drop("wave")
            results.append(materialize(transform(wave_df)).rows)
    staged.discard()
    return reduce(DataFrame.union, results)


def _find_hot_anchors(texts_df: DataFrame, length: int, capacity: int) -> np.ndarray:
    """Return anchors that would each fill over half a bucket, estimated from a small sample."""
    sample_rate = min(1.0, _SAMPLES_PER_BUCKET / capacity)

    def count_anchor_windows(batches: RecordBatches) -> RecordBatches:
        for fragments, _ in _iter_distinct_fragments(batches, length):
            columns = [fragments.anchors().view(np.int64), fragments.places[COUNT]]
            yield pa.record_batch(columns, ["anchor", "windows"])

    sample_df = map_partitions(
        texts_df.sample(fraction=sample_rate, seed=0),
        "anchor long, windows long",
        count_anchor_windows,
    )
    sizes_df = sample_df.groupBy("anchor").agg(
        (F.sum("windows") / sample_rate).alias("size")
    )
    hot_df = sizes_df.filter(F.col("size") > capacity / 2).orderBy(F.desc("size"))
    anchors = [row.anchor for row in hot_df.limit(MAX_HOT_ANCHORS).collect()]
    return np.array(anchors, np.int64).view(np.uint64)


def _iter_excerpts(batches: RecordBatches, length: int) -> Iterator[Excerpt]:
    for batch in batches:
        for doc_id, variant, value in zip(
            batch[0].to_pylist(), batch[1].to_pylist(), batch[2]
        ):
            text = value.as_py()
            for offset in range(0, len(text) - length + 1, _EXCERPT_BYTES):
                yield doc_id, variant, offset, text[
                    offset : offset + _EXCERPT_BYTES + length - 1
                ]


def _iter_distinct_fragments(
    batches: RecordBatches, length: int
) -> Iterator[tuple[Fragments, np.ndarray]]:
    """Yield batches of deduplicated fragments, each with the spans of its removed duplicates."""
    chunks = chunk_by_size(
        _iter_excerpts(batches, length), lambda excerpt: len(excerpt[3]), _EXCERPT_BYTES
    )
    for parts in chunk_by_size(
        (Fragments.cut(chunk, length) for chunk in chunks), len, _FRAGMENTS_PER_BATCH
    ):
        fragments = Fragments.together(parts)
        parts.clear()
        yield _deduplicate_fragments(fragments)


def _deduplicate_fragments(fragments: Fragments) -> tuple[Fragments, np.ndarray]:
    is_duplicate = fragments.later_copies()
    locations = fragments.places[:, is_duplicate]
    spans = _windows_to_spans(
        locations[DOC],
        locations[VARIANT],
        locations[START],
        locations[COUNT],
        fragments.length,
    )
    return fragments[~is_duplicate], spans


def _windows_to_spans(
    doc_ids: np.ndarray,
    variants: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    length: int,
) -> np.ndarray:
    """Convert runs of windows to byte spans, merging adjacent runs."""
    ends = starts + counts
    is_start, is_end = np.ones((2, len(doc_ids)), bool)
    is_start[1:] = (doc_ids[1:] != doc_ids[:-1]) | (variants[1:] != variants[:-1])
    is_start[1:] |= starts[1:] != ends[:-1]
    is_end[:-1] = is_start[1:]
    return np.stack(
        [
            doc_ids[is_start],
            variants[is_start],
            starts[is_start],
            ends[is_end] + length - 1,
        ]
    )


def _partition_texts(
    batches: RecordBatches, length: int, buckets: int, hot: np.ndarray
) -> RecordBatches:
    first_source = TaskContext.get().partitionId() * 1_000_003
    deduped_batches = _iter_distinct_fragments(batches, length)
    for source, (fragments, duplicate_spans) in enumerate(
        deduped_batches, first_source
    ):
        yield from _partition_fragments(
            fragments, [duplicate_spans], source, buckets, hot
        )


def _repartition_buckets(
    batches: RecordBatches, length: int, buckets: int, hot: np.ndarray
) -> RecordBatches:
    table = pa.Table.from_batches(list(batches))
    parts, duplicate_spans = [], []
    for part in _unpack_bucket_rows(table.to_batches(), length):
        (parts if isinstance(part, Fragments) else duplicate_spans).append(part)
    fragments = None
    if parts:
        fragments, new_spans = _deduplicate_fragments(Fragments.together(parts))
        duplicate_spans.append(new_spans)
    yield from _partition_fragments(
        fragments, duplicate_spans, table["source"][0].as_py(), buckets, hot
    )


def _partition_fragments(
    fragments: Fragments | None,
    duplicate_spans: list[np.ndarray],
    source: int,
    buckets: int,
    hot: np.ndarray,
) -> RecordBatches:
    """Emit one compressed row per bucket. Known duplicate spans go in a row with null text."""

    def build_batch(
        bucket_ids: Iterable[int], packed: list[tuple[bytes, bytes | None]]
    ) -> pa.RecordBatch:
        locations, texts = (pa.array(values, pa.binary()) for values in zip(*packed))
        columns = [
            pa.array(bucket_ids, pa.int32()),
            np.full(len(packed), source),
            locations,
            texts,
        ]
        return pa.record_batch(columns, ["bucket", "source", "places", "text"])

    compressor = zstandard.ZstdCompressor(level=1)
    for routed, keys in _route_fragments(fragments, hot) if fragments else ():
        bucket_ids = (keys % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket_ids, kind="stable")
        starts = run_starts(bucket_ids[order])
        packed = [
            routed[indices].packed(compressor)
            for indices in np.split(order, starts[1:])
        ]
        yield build_batch(bucket_ids[order[starts]], packed)
    if (spans := np.concatenate(duplicate_spans, axis=1)).size:
        yield build_batch([source % buckets], [(spans.tobytes(), None)])


def _unpack_bucket_rows(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[Fragments | np.ndarray]:
    """Deserialize each bucket row into either fragments or known duplicate spans."""
    for batch in batches:
        for locations, text in zip(batch["places"], batch["text"]):
            if text.is_valid:
                yield Fragments.unpacked(locations.as_py(), text.as_py(), length)
            else:
                yield np.frombuffer(locations.as_py(), np.int64).reshape(4, -1)


def _route_fragments(
    fragments: Fragments, hot: np.ndarray
) -> Iterator[tuple[Fragments, np.ndarray]]:
    """Yield fragments with partition keys: the anchor hash, or the window hash for hot anchors."""
    anchors = fragments.anchors()
    is_hot = np.isin(anchors, hot)
    if not is_hot.all():
        yield (
            (fragments[~is_hot], anchors[~is_hot])
            if is_hot.any()
            else (fragments, anchors)
        )
    hot_fragments = fragments[is_hot]
    for batch_slice in slice_by_counts(
        hot_fragments.places[COUNT], _FRAGMENTS_PER_BATCH
    ):
        yield hot_fragments[batch_slice].singles()


def _search_bucket(batches: RecordBatches, length: int, capacity: int) -> RecordBatches:
    """Yield the spans of a bucket's suffixes whose longest previous factor covers a full window."""
    parts = []
    buffered_windows = 0
    limit = 2 * capacity
    for part in _unpack_bucket_rows(batches, length):
        if not isinstance(part, Fragments):
            yield _spans_to_batch(part)
            continue
        parts.append(part)
        buffered_windows += part.places[COUNT].sum()
        if buffered_windows > limit:
            # Every source sends a copy of a very common passage; deduplicate early to save memory.
            deduped, duplicate_spans = _deduplicate_fragments(Fragments.together(parts))
            yield _spans_to_batch(duplicate_spans)
            parts = [deduped]
            buffered_windows = deduped.places[COUNT].sum()
            limit = max(limit, 2 * buffered_windows)
    if parts:
        fragments = Fragments.together(parts)
        parts.clear()
        spans = list(_find_repeated_windows(fragments[fragments.may_match()]))
        if spans:
            yield _spans_to_batch(np.concatenate(spans, axis=1))


def _find_repeated_windows(fragments: Fragments) -> Iterator[np.ndarray]:
    """Yield the spans of repeated windows.

    Matching suffixes always share an anchor, so they can be sorted a few anchors at a time.
    """
    if not len(fragments):
        return
    anchors = fragments.anchors()
    order = np.argsort(anchors)
    bounds = np.append(run_starts(anchors[order]), len(order))
    sizes = np.add.reduceat(fragments.places[COUNT][order], bounds[:-1])
    for anchor_slice in slice_by_counts(sizes, _SUFFIXES_PER_SORT):
        part = fragments[order[bounds[anchor_slice.start] : bounds[anchor_slice.stop]]]
        fragment_indices, offsets, suffixes = part.windows()
        factors = longest_previous_factors(
            suffixes, part.places[DOC][fragment_indices], part.length
        )
        is_repeated = factors >= part.length
        doc_ids, variants, starts = part.places[
            : START + 1, fragment_indices[is_repeated]
        ]
        yield _windows_to_spans(
            doc_ids, variants, starts + offsets[is_repeated], np.int64(1), part.length
        )


def _spans_to_batch(spans: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(list(spans), ["doc", "variant", "start", "end"])
