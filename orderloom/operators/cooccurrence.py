"""Count the owners shared by each pair of items, without shuffling per-owner item pairs.

The co-occurrence matrix is split into square tiles. Each task processes some tiles for some shards
of the owners, so its partial aggregation holds only those tiles' totals. However many items an
owner has, a single row never expands to more pairs than fit in a tile.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.session import get_rows_per_task, get_shuffle_partitions

ITEMS_PER_TILE = 256


def count_cooccurrences(
    owner_items: DataFrame,
    row_count: int,
    item_count: int,
    items_per_tile: int = ITEMS_PER_TILE,
) -> DataFrame:
    """Return nonzero counts as ``(item, other, shared)``, given distinct ``(owner, item)`` rows.

    ``row_count`` and ``item_count`` are only used to size the tiles and shards. There is at least
    one shard per core.
    """
    spark = owner_items.sparkSession
    num_tiles = max(1, math.ceil(item_count / items_per_tile))
    num_cores = spark.sparkContext.defaultParallelism
    num_shards = max(
        num_cores, math.ceil(row_count / num_tiles / get_rows_per_task(spark))
    )
    baskets = owner_items.groupBy(
        "owner", F.pmod(F.xxhash64("item"), F.lit(num_tiles)).alias("tile")
    ).agg(F.collect_list("item").alias("items"))
    blocks = baskets.join(baskets.toDF("owner", "other_tile", "others"), "owner")
    shard = F.pmod(F.xxhash64("owner"), F.lit(num_shards))
    # Fix the partition count to prevent AQE coalescing: small blocks explode into many pairs.
    partitioned = blocks.repartition(
        max(num_cores, get_shuffle_partitions(spark)), "tile", "other_tile", shard
    )
    return (
        partitioned.select(F.explode("items").alias("item"), "others")
        .select("item", F.explode("others").alias("other"))
        .filter(F.col("item") != F.col("other"))
        .groupBy("item", "other")
        .agg(F.count("*").alias("shared"))
    )
