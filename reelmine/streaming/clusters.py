"""Streaming cluster drift monitoring and mini-batch k-means. The state is one row per cluster."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.functions.vectors import divide_vector, squared_l2_distance
from reelmine.operators.centroids import Centroids, assign_clusters
from reelmine.sources.files import Location
from reelmine.sources.scratch import cached
from reelmine.sources.tables import Table
from reelmine.streaming.sink import (
    StreamJob,
    is_batch_committed,
    start_table_sink,
    union_with_existing,
)


def _compute_running_totals(
    assigned_df: DataFrame, table: Table, dimensions: int
) -> DataFrame:
    """Merge a batch's points with the stored totals, returning ``(cluster_id, n_points, cost, total, mean)``."""
    increments_df = assigned_df.select(
        "cluster_id",
        F.lit(1).cast("bigint").alias("n_points"),
        F.col("distance").alias("cost"),
        F.col("features").alias("total"),
    )
    vector_sum = F.array(
        *(F.sum(F.col("total")[dim]) for dim in range(dimensions))
    ).cast("array<double>")
    return (
        union_with_existing(increments_df, table)
        .groupBy("cluster_id")
        .agg(
            F.sum("n_points").alias("n_points"),
            F.sum("cost").alias("cost"),
            vector_sum.alias("total"),
        )
        .withColumn("mean", divide_vector(F.col("total"), F.col("n_points")))
    )


def cluster_drift(
    points: DataFrame,
    centroids: Centroids,
    output: Location,
    interval: str | None = None,
) -> StreamJob:
    """Track each cluster's size, cost and ``drift``, the squared distance from its fixed centroid to its mean.

    Each point's non-feature columns, cluster ID and distance are appended to the ``output/assignments`` table.
    """
    clusters_table = Table(output / "clusters")
    assignments_table = Table(output / "assignments")
    centroids_df = centroids.to_frame(output.spark)

    def update_drift(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            assign_clusters(batch_df, centroids, keep=batch_df.columns)
        ) as assigned_df:
            if not is_batch_committed(assignments_table, batch_id):
                assignments_table.append(assigned_df.drop("features"), batch=batch_id)
            totals_df = _compute_running_totals(
                assigned_df, clusters_table, centroids.vectors.shape[1]
            ).join(centroids_df, "cluster_id")
            drift = squared_l2_distance(F.col("centroid"), F.col("mean"))
            clusters_table.replace(totals_df.withColumn("drift", drift), batch=batch_id)

    return start_table_sink(points, clusters_table, update_drift, interval)


def learn_centroids(
    points: DataFrame, start: Centroids, output: Location, interval: str | None = None
) -> StreamJob:
    """Assign each point to its nearest centroid, and update centroids to their cluster ``mean`` after each batch.

    This is mini-batch k-means (Sculley, 2010) without decay. Centroids with no assigned points keep
    their initial position.
    """
    table = Table(output)

    def update_centroids(batch_df: DataFrame, batch_id: int) -> None:
        vectors = start.vectors.copy()
        for cluster in table.read().collect() if table.version else []:
            vectors[np.searchsorted(start.ids, cluster.cluster_id)] = cluster.mean
        assigned_df = assign_clusters(
            batch_df, replace(start, vectors=vectors), keep=["features"]
        )
        table.replace(
            _compute_running_totals(assigned_df, table, vectors.shape[1]),
            batch=batch_id,
        )

    return start_table_sink(points, table, update_centroids, interval)
