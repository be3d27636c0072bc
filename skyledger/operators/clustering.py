"""Deterministic k-means with multiple restarts to find a good optimum.

Lloyd's algorithm runs on Spark, with one aggregation over all points per iteration. It is sensitive to
initialization, and running many restarts on the full dataset would be slow. Restarts therefore run on a
bounded-size summary: the count and mean of the points in each cell of a fixed grid.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    count,
    floor,
    lit,
    stddev_pop,
    struct,
)

from skyledger.sources.workspace import materialize

MAX_GRID_CELLS = 32_768
NUM_RESTARTS = 24
# This limit only affects initialization. Iterations over the full dataset run until the centroids converge.
MAX_ITERATIONS_PER_RESTART = 100

# A feature whose standard deviation is smaller than this only varies by floating-point error.
_CONSTANT_FEATURE_TOLERANCE = 1e-9
# Centroids that move less than this many standard deviations have converged.
_CONVERGENCE_TOLERANCE = 1e-4


def with_cluster(
    rows: DataFrame, features: Sequence[str], num_clusters: int
) -> DataFrame:
    """Add a zero-based ``cluster_no`` after scaling the features to unit variance. Constant features are ignored.

    Clusters are numbered in centroid order, so a lower number means a lower value of the first feature.
    """
    rows = materialize(rows)
    stat_exprs = (
        struct(avg(name), stddev_pop(name), F.min(name), F.max(name))
        for name in features
    )
    feature_stats = rows.agg(*stat_exprs).first()
    non_constant = {
        name: stats
        for name, stats in zip(features, feature_stats)
        if (stats[1] or 0) > _CONSTANT_FEATURE_TOLERANCE
    }
    if not non_constant:
        return rows.withColumn("cluster_no", lit(0))

    scaled_cols = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev, _, _) in non_constant.items()
    ]
    max_bin = round(MAX_GRID_CELLS ** (1 / len(non_constant))) - 1
    bin_cols = [
        floor((F.col(name) - low) / (high - low) * max_bin)
        for name, (_, _, low, high) in non_constant.items()
    ]
    grid = sorted(
        rows.groupBy(*bin_cols).agg(count("*"), *map(avg, scaled_cols)).collect()
    )
    summary = np.array([cell[len(bin_cols) :] for cell in grid], dtype=float)
    centroids = _refine_centroids(
        rows,
        scaled_cols,
        _best_start(summary[:, 1:], summary[:, 0], num_clusters),
        num_clusters,
    )
    return rows.withColumn(
        "cluster_no",
        _nearest_centroid(scaled_cols, np.array(sorted(centroids.tolist())))[
            "cluster_no"
        ],
    )


def _nearest_centroid(scaled_cols: Sequence[Column], centroids: np.ndarray) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``cluster_no``."""
    candidates = []
    for cluster_no, centroid in enumerate(centroids.tolist()):
        distance = sum(
            (col - value) * (col - value) for col, value in zip(scaled_cols, centroid)
        )
        candidates.append(
            struct(distance.alias("distance"), lit(cluster_no).alias("cluster_no"))
        )
    return array_min(array(*candidates))


def _refine_centroids(
    rows: DataFrame,
    scaled_cols: Sequence[Column],
    centroids: np.ndarray,
    num_clusters: int,
) -> np.ndarray:
    """Run Lloyd's algorithm on all points, seeding any missing cluster with the point farthest from its centroid.

    Every iteration that moves a centroid lowers the sum of squared distances, which guarantees convergence.
    """
    while True:
        assigned = rows.withColumn("nearest", _nearest_centroid(scaled_cols, centroids))
        clusters = sorted(
            assigned.groupBy("nearest.cluster_no")
            .agg(
                array(*map(avg, scaled_cols)).alias("centre"),
                F.max(
                    struct("nearest.distance", array(*scaled_cols).alias("point"))
                ).alias("farthest"),
            )
            .collect()
        )
        new_centroids = np.array([cluster.centre for cluster in clusters])
        farthest = max(cluster.farthest for cluster in clusters)
        if (
            len(new_centroids) < num_clusters
            and farthest.distance > _CONSTANT_FEATURE_TOLERANCE**2
        ):
            new_centroids = np.vstack([new_centroids, farthest.point])
        elif (
            new_centroids.shape == centroids.shape
            and np.abs(new_centroids - centroids).max() < _CONVERGENCE_TOLERANCE
        ):
            return centroids
        centroids = new_centroids


def _best_start(
    points: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return the centroids of the best of several seeded k-means++ runs on the weighted grid."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = np.empty((0, points.shape[1]))
        sampling_weights = weights
        while len(centroids) < num_clusters and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(MAX_ITERATIONS_PER_RESTART):
            labels = squared_distances(centroids).argmin(axis=1)
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            prev_centroids = centroids
            centroids = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True)
            )
            if np.array_equal(prev_centroids, centroids):
                break
        return centroids

    return min(
        (run_kmeans() for _ in range(NUM_RESTARTS)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )
