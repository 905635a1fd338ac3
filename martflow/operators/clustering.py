"""K-means clustering that is robust to random initialisation."""

from __future__ import annotations

import itertools
import warnings
from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.vectors import squared_norm

FINE_CLUSTERS_PER_CLUSTER = 6
MAX_ITERATIONS = 50
# Stop when updating the centroids would reduce inertia (the sum of squared distances) by at most this fraction.
TOLERANCE = 1e-4


class ConvergenceWarning(UserWarning):
    """Issued when an algorithm reaches its iteration limit before converging."""


def k_means(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    seed: int = 0,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Add each row's ``cluster`` (0 to ``k - 1``) and its ``squared_distance`` to the cluster centroid.

    With random initialisation, k-means often splits one large cluster and merges two small ones. Restarts would fix
    that at many times the cost. Instead, this fits several times ``k`` clusters, merges the most similar until ``k``
    remain, and runs Lloyd's algorithm on all rows from those centroids. ``df`` is scanned once per iteration. If the
    centroids have not converged after ``max_iterations``, the last clusters are returned with a ``ConvergenceWarning``.
    """
    if max_iterations < 1:
        raise ValueError("max_iterations must be at least 1")
    if df.isEmpty():
        return df.withColumns({"cluster": F.lit(0), "squared_distance": F.lit(0.0)})

    means = _merge_clusters_ward(
        _fit_fine_clusters(df, features, k * FINE_CLUSTERS_PER_CLUSTER, seed), k
    )
    for _ in range(max_iterations):
        centroids = means
        assigned = _assign_clusters(df, features, centroids)
        cluster_stats = (
            assigned.groupBy("cluster")
            .agg(
                F.count(F.lit(1)),
                F.sum("squared_distance"),
                F.array(*map(F.avg, features)),
            )
            .collect()
        )
        means = centroids.copy()
        sizes = np.zeros(len(centroids))
        inertia = 0.0
        for cluster, size, cluster_inertia, mean in cluster_stats:
            means[cluster], sizes[cluster] = mean, size
            inertia += cluster_inertia
        if sizes @ np.square(means - centroids).sum(axis=1) <= TOLERANCE * inertia:
            break
    else:
        warnings.warn(
            f"k-means had not settled after {max_iterations} iterations",
            ConvergenceWarning,
            stacklevel=2,
        )
    return assigned.withColumn(
        "squared_distance", _squared_distances(features, means)[F.col("cluster")]
    )


def _fit_fine_clusters(
    df: DataFrame, features: Sequence[str], n_clusters: int, seed: int
) -> list[tuple[int, np.ndarray]]:
    vectors = df.select(array_to_vector(F.array(*features)).alias("features"))
    model = KMeans(k=n_clusters, maxIter=1, seed=seed).fit(vectors)
    return [
        (size, centroid)
        for size, centroid in zip(model.summary.clusterSizes, model.clusterCenters())
        if size
    ]


def _merge_clusters_ward(clusters: list[tuple[int, np.ndarray]], k: int) -> np.ndarray:
    """Reduce (size, centroid) clusters to ``k`` by Ward's method, always merging the pair that adds the least inertia."""

    def compute_merge_cost(pair: tuple[int, int]) -> float:
        (size, centroid), (other_size, other_centroid) = (
            clusters[pair[0]],
            clusters[pair[1]],
        )
        return (
            size
            * other_size
            / (size + other_size)
            * np.square(centroid - other_centroid).sum()
        )

    while len(clusters) > k:
        i, j = min(
            itertools.combinations(range(len(clusters)), 2), key=compute_merge_cost
        )
        sizes, centroids = zip(clusters.pop(j), clusters.pop(i))
        clusters.append((sum(sizes), np.average(centroids, axis=0, weights=sizes)))
    return np.array([centroid for _, centroid in clusters])


def _squared_distances(features: Sequence[str], centroids: np.ndarray) -> Column:
    """Return an array column of the row's squared distance to each centroid."""
    offsets = (
        [F.col(name) - coord for name, coord in zip(features, centroid)]
        for centroid in centroids.tolist()
    )
    return F.array(*map(squared_norm, offsets))


def _assign_clusters(
    df: DataFrame, features: Sequence[str], centroids: np.ndarray
) -> DataFrame:
    min_distance = F.array_min("_distances")
    nearest_cluster = (F.array_position("_distances", min_distance) - 1).cast("int")
    return (
        df.withColumn("_distances", _squared_distances(features, centroids))
        .withColumns({"cluster": nearest_cluster, "squared_distance": min_distance})
        .drop("_distances")
    )
