"""Join-based PageRank on a weighted graph. Only a few sums per checkpoint reach the driver."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.skew import join_dimension
from orderloom.session import get_rows_per_task
from orderloom.sources.scratch import materialize

STEPS_PER_WRITE = 8
MAX_WRITES = 200


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the ``score`` of every ``node``, given distinct edges ``(source, target, weight)``.

    Dangling nodes distribute their score uniformly over all nodes. Scores sum to 1, with a total
    error of at most about ``tolerance``. Edges are partitioned once and cached, so only scores are
    shuffled. Scores are checkpointed every few iterations to limit recomputation on executor loss.
    """
    # Give each node a zero-weight self-loop so that no iteration drops it.
    self_loops = nodes.select(
        F.col("node").alias("source"), F.col("node").alias("target"), F.lit(0)
    )
    graph = materialize(
        edges.select("source", "target", F.col("weight").cast("double")).union(
            self_loops
        )
    )
    has_outgoing = F.col("outgoing") > 0
    out_weights = materialize(
        graph.rows.groupBy("source").agg(F.sum("weight").alias("outgoing")),
        n=F.count_if(has_outgoing),
    )
    if not (num_nodes := out_weights.count):
        return out_weights.rows.toDF("node", "score")
    probability = (
        F.when(has_outgoing, F.col("weight") / F.col("outgoing"))
        .otherwise(0.0)
        .alias("share")
    )
    transitions = join_dimension(graph.rows, out_weights.rows, ["source"]).select(
        "source", "target", probability
    )
    links = transitions.repartition(
        math.ceil(graph.count / get_rows_per_task(nodes.sparkSession)), "source"
    )

    # If an iteration changes the scores by no more than this, they are within the tolerance.
    convergence_threshold = tolerance * (1 - damping) / damping
    checkpoint = out_weights
    non_dangling_mass = out_weights.measures["n"] / num_nodes
    scores = out_weights.rows.withColumn("score", F.lit(1 / num_nodes))
    links.persist()
    try:
        for _ in range(MAX_WRITES):
            # The teleport and dangling-node contribution is refreshed once per checkpoint.
            base_score = (1 - damping * non_dangling_mass) / num_nodes
            next_scores = scores
            for _ in range(STEPS_PER_WRITE):
                next_scores = _run_iteration(links, next_scores, damping, base_score)
            previous_scores = scores.withColumnRenamed("score", "before")
            next_checkpoint = materialize(
                next_scores.join(previous_scores, "source"),
                total=F.sum("score"),
                sent=F.sum(F.when(has_outgoing, F.col("score")).otherwise(0.0)),
                moved=F.sum(F.abs(F.col("score") - F.col("before"))),
            )
            if checkpoint is not out_weights:
                checkpoint.discard()
            checkpoint, total = next_checkpoint, next_checkpoint.measures["total"]
            scores = checkpoint.rows.drop("before").withColumn(
                "score", F.col("score") / total
            )
            non_dangling_mass = checkpoint.measures["sent"] / total
            if checkpoint.measures["moved"] <= convergence_threshold:
                return scores.select(F.col("source").alias("node"), "score")
    finally:
        links.unpersist()
    raise RuntimeError(
        f"the scores did not settle in {MAX_WRITES * STEPS_PER_WRITE} steps"
    )


def _run_iteration(
    links: DataFrame, scores: DataFrame, damping: float, base_score: float
) -> DataFrame:
    incoming_score = F.sum(F.col("score") * F.col("share"))
    return (
        links.join(scores.select("source", "score").hint("shuffle_hash"), "source")
        .groupBy(F.col("target").alias("source"))
        .agg((base_score + damping * incoming_score).alias("score"))
    )
