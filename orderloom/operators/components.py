"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in path length, and the number of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.skew import join_dimension
from orderloom.sources.scratch import materialize, reusable


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, map each ``node`` to its ``root``, the smallest node in its component.

    Roots themselves and nodes without an edge to another node are omitted.
    """
    directed = edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
    )
    current = materialize(directed.filter(F.col("node") != F.col("other")).distinct())
    while True:
        bidirectional = current.rows.union(current.rows.select("other", "node"))
        num_smaller_neighbours = F.count_if(F.col("other") < F.col("node"))
        neighbourhoods = materialize(
            bidirectional.groupBy("node").agg(
                F.least(F.min("other"), F.col("node")).alias("least"),
                ((num_smaller_neighbours > 0) & (F.count("*") > 1)).alias(
                    "is_unsettled"
                ),
            ),
            unsettled=F.count_if("is_unsettled"),
        )
        if neighbourhoods.measures["unsettled"] == 0:
            neighbourhoods.discard()
            return current.rows.withColumnRenamed("other", "root")
        updated = materialize(
            _small_star(_large_star(current.rows, neighbourhoods.rows))
        )
        current.discard()
        neighbourhoods.discard()
        current = updated


def _large_star(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_nodes = neighbourhoods.select(F.col("node").alias("other"), "least")
    return (
        join_dimension(edges, min_nodes, ["other"])
        .select("node", F.col("least").alias("other"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges = reusable(edges)
    min_nodes = edges.groupBy("node").agg(F.min("other").alias("least"))
    source = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    joined = join_dimension(edges, min_nodes, ["node"])
    return joined.select(source.alias("node"), F.col("least").alias("other")).distinct()
