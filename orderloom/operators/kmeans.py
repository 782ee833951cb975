"""K-means with explicit initial centroids, which MLlib's estimator doesn't accept."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 1_000

Centroids = list[tuple[float, ...]]


@dataclass(frozen=True)
class KMeansResult:
    """An expression for a point's cluster index, and the centroid of each cluster."""

    cluster: Column
    centres: Centroids


def nearest(features: Sequence[Column], centroids: Centroids) -> Column:
    """Return the index of the nearest centroid, breaking ties by lowest index."""
    distances = F.array(
        *[
            sum(
                (x - mean) * (x - mean)
                for x, mean in zip(features, centroid, strict=True)
            )
            for centroid in centroids
        ]
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def k_means(
    points: DataFrame,
    features: Sequence[Column],
    initial_centroids: Centroids,
    tolerance: float = 0.0,
) -> KMeansResult:
    """Run Lloyd's algorithm, with one aggregation per iteration that returns a row per centroid.

    Converges when the fraction of points that would change cluster is at most ``tolerance``.
    An empty cluster keeps its previous centroid.
    """
    cluster, centroids = F.lit(-1), list(initial_centroids)
    for _ in range(MAX_STEPS):
        new_cluster = nearest(features, centroids)
        summaries = (
            points.groupBy(new_cluster.alias("cluster"))
            .agg(
                F.count("*").alias("size"),
                F.count_if(new_cluster != cluster).alias("restless"),
                F.array(*[F.avg(feature) for feature in features]).alias("mean"),
            )
            .collect()
        )
        num_reassigned = sum(summary.restless for summary in summaries)
        if num_reassigned <= tolerance * sum(summary.size for summary in summaries):
            return KMeansResult(cluster, centroids)
        means = {summary.cluster: tuple(summary.mean) for summary in summaries}
        cluster, centroids = new_cluster, [
            means.get(i, centroid) for i, centroid in enumerate(centroids)
        ]
    raise RuntimeError(f"the clusters did not settle in {MAX_STEPS} steps")
