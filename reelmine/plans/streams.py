"""Streaming jobs, each run to completion on a table replayed as several micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.operators.baskets import clean_baskets
from reelmine.operators.centroids import filter_valid_points
from reelmine.operators.ratings import filter_valid_ratings
from reelmine.plans.data import DIMENSIONS, DataFolder, format_movie_ids
from reelmine.plans.mining import STANDARD_SUPPORT
from reelmine.sources.scratch import new_scratch_location
from reelmine.streaming import baskets, clusters, graph, ratings


def stream_ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of rating lines and return the deduplicated, well-formed ratings."""
    lines = DataFolder(spark, data_dir).stream("rating_lines")
    return ratings.ingest_ratings(lines, new_scratch_location(spark)).wait().read()


def stream_genre_period_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean of streamed ratings per genre and five-year period."""
    data = DataFolder(spark, data_dir)
    job = ratings.genre_period_ratings(
        filter_valid_ratings(data.stream("ratings")),
        data.catalog(),
        new_scratch_location(spark),
    )
    return job.wait().read().drop("rating_sum")


def stream_most_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most rated movie per period and genre in the ratings stream."""
    data = DataFolder(spark, data_dir)
    return (
        ratings.most_reviewed(
            filter_valid_ratings(data.stream("ratings")),
            data.catalog(),
            new_scratch_location(spark),
        )
        .wait()
        .read()
    )


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most rated movies per four-week window, sliding by one week."""
    rating_stream = filter_valid_ratings(DataFolder(spark, data_dir).stream("ratings"))
    return (
        ratings.trending_movies(rating_stream, new_scratch_location(spark))
        .wait()
        .read()
    )


def stream_above_mean_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's streamed score lines and the scores that exceed their line's mean."""
    lines = DataFolder(spark, data_dir).stream("score_lines")
    return ratings.above_mean_counts(lines, new_scratch_location(spark)).wait().read()


def stream_user_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one basket per user from the ratings stream."""
    job = baskets.user_baskets(
        DataFolder(spark, data_dir).stream("ratings"), new_scratch_location(spark)
    )
    return format_movie_ids(job.wait().read(), "n_movies", "bigint")


def stream_session_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one basket per user session. A session ends after more than 30 minutes of inactivity."""
    rating_stream = filter_valid_ratings(DataFolder(spark, data_dir).stream("ratings"))
    return format_movie_ids(
        baskets.session_baskets(rating_stream, new_scratch_location(spark))
        .wait()
        .read(),
        "n_movies",
        "bigint",
    )


def stream_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine pairwise association rules from the basket stream."""
    basket_stream = clean_baskets(DataFolder(spark, data_dir).stream("baskets"))
    return (
        baskets.association_rules(
            basket_stream, new_scratch_location(spark), STANDARD_SUPPORT
        )
        .wait()
        .read()
    )


def stream_node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's out-degree and in-degree from a stream of edge lines."""
    return (
        graph.node_degrees(
            DataFolder(spark, data_dir).stream("edge_lines"),
            new_scratch_location(spark),
        )
        .wait()
        .read()
    )


def stream_cluster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign streamed points to fixed centroids and return each cluster's size, cost and drift."""
    data = DataFolder(spark, data_dir)
    point_stream = filter_valid_points(data.stream("points"), DIMENSIONS)
    job = clusters.cluster_drift(
        point_stream, data.start_centroids(), new_scratch_location(spark)
    )
    return job.wait().read().select("cluster_id", "n_points", "cost", "drift")


def stream_learn_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the centroids incrementally with each micro-batch of points."""
    data = DataFolder(spark, data_dir)
    point_stream = filter_valid_points(data.stream("points"), DIMENSIONS)
    job = clusters.learn_centroids(
        point_stream, data.start_centroids(), new_scratch_location(spark)
    )
    coordinates = (
        job.wait().read().select("*", F.posexplode("mean").alias("dim", "coordinate"))
    )
    return coordinates.select("cluster_id", "dim", "n_points", "coordinate")
