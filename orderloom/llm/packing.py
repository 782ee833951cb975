"""Pack token pieces into fixed-length training sequences with little padding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.numbering import with_hash_order, with_row_numbers
from orderloom.llm.packing_plan import Placement, plan_packing
from orderloom.llm.rows import nest_columns, column, unnest_columns
from orderloom.sources.scratch import materialize


def pack_pieces(
    pieces: DataFrame,
    window: int = 2_048,
    length_column: str = "length",
    depth: int = 3,
    num_size_classes: int = 256,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both gapless from 0.

    Only the length histogram is collected and only the plan is broadcast; both are bounded by the
    window size (see ``plan_packing``). Each piece is assigned by its rank among pieces of the same
    length. Duplicate rows count as separate pieces. Raises ``ValueError`` if a length is null or
    outside ``[1, window]``; ``tokenize_into_pieces`` never produces such lengths.
    """
    spark = pieces.sparkSession
    length = column(length_column).cast("long")
    keyed = with_hash_order(nest_columns(pieces, length=length))
    materialized = materialize(
        keyed, fitting=F.count_if(F.col("length").between(1, window))
    )
    if materialized.measures["fitting"] != materialized.count:
        raise ValueError(f"every {length_column} must be between 1 and {window}")
    histogram = np.zeros(window + 1, np.int64)
    for piece_length, count in materialized.rows.groupBy("length").count().collect():
        histogram[piece_length] = count

    placements = np.array(plan_packing(histogram, depth, num_size_classes), np.int64)
    plan = pa.table(
        list(placements.reshape(-1, len(Placement._fields)).T), Placement._fields
    )
    ranked = with_row_numbers(materialized, "length", "rank")
    relative_rank = F.col("rank") - F.col("first_rank")
    assigned = (
        ranked.join(F.broadcast(spark.createDataFrame(plan)), "length")
        .filter(relative_rank.between(0, F.col("pieces") - 1))
        .withColumn(
            "sequence", F.expr("first_sequence + (rank - first_rank) div per_sequence")
        )
    )
    window_spec = Window.partitionBy("sequence").orderBy(F.desc("length"), "rank")
    offset = F.sum("length").over(window_spec) - F.col("length")
    return unnest_columns(assigned, sequence_id=F.col("sequence"), offset=offset)


def sequences(packed: DataFrame, window: int = 2_048, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with its padded ``ids`` and ``piece_lengths``.

    Expects packed ``tokenize_into_pieces`` output. The lengths define the attention mask that
    prevents cross-document attention.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    tokens = F.aggregate("pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids))
    padded = F.rpad(tokens, 4 * window, F.lit(pad_id.to_bytes(4, "little")))
    grouped = packed.groupBy("sequence_id").agg(sorted_pieces)
    return grouped.select(
        "sequence_id",
        padded.alias("ids"),
        F.col("pieces.length").alias("piece_lengths"),
    )
