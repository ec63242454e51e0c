"""Clustering queries over stored points, raw input points and users."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelmine.jobs import clustering
from reelmine.operators import cluster_quality, kmeans, medians, segments
from reelmine.operators.centroids import (
    Centroids,
    assign_clusters,
    build_coordinate_rows,
)
from reelmine.plans.data import DIMENSIONS, N_CLUSTERS, DataFolder, log_and_get_rows
from reelmine.sources.scratch import new_scratch_location


def _cluster_input_points(data: DataFolder, centroid_file: str, norm: int) -> DataFrame:
    scratch_dir = new_scratch_location(data.spark)
    history = clustering.kmeans(
        data.table("point_lines"),
        data.centroid_lines(centroid_file),
        scratch_dir / "centroids",
        scratch_dir / "costs",
        norm=norm,
        k=N_CLUSTERS,
        iterations=3,
        dimensions=DIMENSIONS,
    )
    return log_and_get_rows(history)


def _fit_default_model(data: DataFolder) -> tuple[DataFrame, Centroids]:
    """Return the stored points and their default model: three k-means iterations from the sampled initial centroids."""
    points = data.points()
    return (
        points,
        kmeans.kmeans(points, data.start_centroids(), iterations=3)[-1].centroids,
    )


def kmeans_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return centroids and costs for three iterations on the raw input points, using squared Euclidean distance."""
    return _cluster_input_points(DataFolder(spark, data_dir), "sampled", norm=2)


def kmeans_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return centroids and costs for three iterations on the raw input points, using Manhattan distance."""
    return _cluster_input_points(DataFolder(spark, data_dir), "spread", norm=1)


def resume_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved centroids and costs of a run stopped after two iterations and resumed up to five."""
    data = DataFolder(spark, data_dir)
    output_dir = new_scratch_location(spark)
    cost_log = new_scratch_location(spark)
    points = data.points()
    clustering.save_iterations(
        points,
        data.start_centroids().vectors,
        output_dir,
        cost_log,
        norm=2,
        iterations=2,
    )
    clustering.save_iterations(points, None, output_dir, cost_log, norm=2, iterations=5)
    return clustering.read_history(output_dir, cost_log, iterations=5)


def kmeans_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroids once an iteration lowers the cost by no more than 0.01%, or after 50 iterations."""
    data = DataFolder(spark, data_dir)
    history = kmeans.kmeans_until_stable(
        data.points(),
        data.start_centroids("spread"),
        stable_ratio=0.9999,
        max_iterations=50,
    )
    last_iteration = history[-1]
    return build_coordinate_rows(
        spark,
        last_iteration.centroids.ids,
        coordinate=last_iteration.centroids.vectors,
        n_points=last_iteration.sizes[:, None],
        n_rounds=np.int32(len(history)),
        cost=np.float64(last_iteration.cost),
    )


def kmedians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return centroids after three iterations with Manhattan distance and exact medians (robust to outliers)."""
    data = DataFolder(spark, data_dir)
    last_iteration = kmeans.kmeans(
        data.points(), data.start_centroids(norm=1), iterations=3, center="median"
    )[-1]
    centroids = last_iteration.centroids
    return build_coordinate_rows(
        spark,
        centroids.ids,
        coordinate=centroids.vectors,
        n_points=last_iteration.sizes[:, None],
    )


def approx_cluster_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median of the points assigned to each initial centroid by Manhattan distance."""
    data = DataFolder(spark, data_dir)
    assigned = assign_clusters(
        data.points(), data.start_centroids(norm=1), keep=["features"]
    )
    return medians.estimate_medians(assigned)


def kmeans_cost_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged costs of five iterations for each initial centroid file under the L1 and L2 norms."""
    data = DataFolder(spark, data_dir)
    initializations = clustering.parse_initial_centroids(
        data.table("centroid_lines"), N_CLUSTERS, DIMENSIONS
    )
    return clustering.compare_initializations(
        data.points(), initializations, new_scratch_location(spark), iterations=5
    )


def kmeans_cost_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost after three iterations for several values of k, to help choose the number of clusters."""
    data = DataFolder(spark, data_dir)
    k_values = (2, 4, 8, 12, 16, 20)
    initial_centroids = data.start_centroids(k=max(k_values))
    results = kmeans.fitted_costs(
        data.points(), [initial_centroids.first(k) for k in k_values], iterations=3
    )
    n_clusters, costs = zip(*results)
    summary = pa.table({"k": k_values, "n_clusters": n_clusters, "cost": costs})
    return spark.createDataFrame(summary, "k int, n_clusters int, cost double")


def assign_new_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the default model on the stored points, then assign each raw input point to a cluster."""
    data = DataFolder(spark, data_dir)
    model_dir = new_scratch_location(spark)
    clustering.fit_centroids(
        data.points(), data.start_centroids().vectors, model_dir, iterations=3
    )
    return log_and_get_rows(
        clustering.label_points(
            data.table("point_lines"),
            model_dir,
            new_scratch_location(spark),
            DIMENSIONS,
        )
    )


def vector_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored point's L1 and squared L2 distances to the initial centroids, to explain its assignment."""
    data = DataFolder(spark, data_dir)
    return cluster_quality.compute_centroid_distances(
        data.points(), data.start_centroids()
    )


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and per-feature mean, standard deviation and range of each cluster in the default model."""
    return cluster_quality.profile_clusters(
        *_fit_default_model(DataFolder(spark, data_dir))
    )


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the points whose squared distance to their centroid is more than three times the cluster mean."""
    return cluster_quality.find_cluster_outliers(
        *_fit_default_model(DataFolder(spark, data_dir)), factor=3
    )


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score of each cluster in the default model, using all points."""
    return cluster_quality.compute_cluster_silhouettes(
        *_fit_default_model(DataFolder(spark, data_dir))
    )


def farthest_first_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select eight stored points as initial centroids by farthest-first traversal."""
    points = DataFolder(spark, data_dir).points()
    return log_and_get_rows(
        clustering.select_initial_centroids(
            points, new_scratch_location(spark), N_CLUSTERS
        )
    )


def user_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment users by the distribution of their ratings across the top eight genres."""
    data = DataFolder(spark, data_dir)
    return segments.user_taste_clusters(
        data.ratings(), data.catalog(), n_genres=8, iterations=3
    )


def principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the stored points onto the fewest principal components that explain 80% of the variance."""
    return log_and_get_rows(
        clustering.reduce_dimensions(
            DataFolder(spark, data_dir).points(), new_scratch_location(spark)
        )
    )
