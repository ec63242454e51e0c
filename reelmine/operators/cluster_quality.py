"""Profile and evaluate the clusters formed by assigning points to a given set of centroids."""

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.functions.vectors import l1_distance, squared_l2_distance, squared_norm
from reelmine.kernels.geometry import silhouettes, sums_by_cluster
from reelmine.operators.centroids import Centroids, assign_clusters, sum_over_points
from reelmine.operators.kmeans import lloyd_step
from reelmine.operators.medians import coordinates
from reelmine.sources.scratch import materialize


def compute_centroid_distances(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Return each point's ``l1`` and ``squared_l2`` distance to every centroid, and ``centroid_norm`` to break ties."""
    records = [
        {"cluster_id": int(i), "centroid": v.tolist()}
        for i, v in zip(centroids.ids, centroids.vectors)
    ]
    centroid_array = F.from_json(
        F.lit(json.dumps(records)),
        "array<struct<cluster_id int, centroid array<double>>>",
    )
    features = F.col("features")
    centroid = F.col("centroid")
    return points.select("point_id", features, F.inline(centroid_array)).select(
        "point_id",
        "cluster_id",
        l1_distance(features, centroid).alias("l1"),
        squared_l2_distance(features, centroid).alias("squared_l2"),
        squared_norm(centroid).alias("centroid_norm"),
    )


def profile_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Compute the count, mean, population standard deviation, minimum and maximum per cluster and feature."""
    assignments = assign_clusters(points, centroids, keep=["features"])
    return (
        coordinates(assignments)
        .groupBy("cluster_id", "dim")
        .agg(
            F.count("*").alias("n_points"),
            F.avg("value").alias("mean_value"),
            F.stddev_pop("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def find_cluster_outliers(
    points: DataFrame, centroids: Centroids, factor: float
) -> DataFrame:
    """Return the points whose ``distance`` exceeds ``factor`` times the ``mean_distance`` of their cluster."""
    assignments = materialize(assign_clusters(points, centroids, keep=["point_id"]))
    mean_distances = assignments.groupBy("cluster_id").agg(
        F.avg("distance").alias("mean_distance")
    )
    # Safe to broadcast: there is only one row per centroid.
    joined = assignments.join(F.broadcast(mean_distances), "cluster_id")
    outliers = joined.filter(F.col("distance") > factor * F.col("mean_distance"))
    return outliers.select("point_id", "cluster_id", "distance", "mean_distance")


def compute_cluster_silhouettes(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Return ``(cluster_id, n_points, silhouette)`` with the exact mean silhouette under squared Euclidean distance.

    Uses two passes and no pairwise distances: the first computes each cluster's mean and variance, which is
    all the second needs to score the points.
    """
    if centroids.norm != 2:
        raise ValueError(
            "silhouettes are defined here for squared Euclidean distance only"
        )
    (step,) = lloyd_step(points, [centroids])
    sizes = step.sizes
    means = step.centroids.vectors
    scores = np.zeros(len(step.sizes))
    if len(sizes) > 1:
        nonempty_indices = np.searchsorted(centroids.ids, step.centroids.ids)
        squared_shifts = np.square(means - centroids.vectors[nonempty_indices]).sum(
            axis=1
        )
        variances = np.maximum(step.costs / sizes - squared_shifts, 0.0)
        find_nearest = centroids.locator()

        def sum_silhouettes(matrix: np.ndarray) -> np.ndarray:
            cluster_indices = np.searchsorted(nonempty_indices, find_nearest(matrix)[0])
            point_scores = silhouettes(matrix, cluster_indices, sizes, means, variances)
            return sums_by_cluster(point_scores[None], cluster_indices, len(sizes))[
                :, 1
            ]

        scores = sum_over_points(points, sum_silhouettes, len(sizes)) / sizes
    summary = pa.table(
        {"cluster_id": step.centroids.ids, "n_points": sizes, "silhouette": scores}
    )
    return points.sparkSession.createDataFrame(summary)
