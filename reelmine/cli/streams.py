"""Streaming commands that incrementally update a table from incoming text files."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame

from reelmine.jobs.result import Metrics
from reelmine.operators.catalog import catalog_from_lines
from reelmine.operators.centroids import Centroids
from reelmine.operators.itemsets import MinSupport
from reelmine.sources import formats
from reelmine.sources.files import Location
from reelmine.sources.textfiles import parse_initial_vectors
from reelmine.streaming import baskets, clusters, graph, ratings
from reelmine.streaming.sink import StreamJob, with_quarantine


def _run_streaming_job(
    parsed_df: DataFrame,
    name: str,
    interval: str | None,
    start_job: Callable[..., StreamJob],
    *args: Any
) -> Metrics:
    """Run a streaming job on the well-formed parsed rows and quarantine the malformed ones."""
    job = with_quarantine(
        start_job(formats.filter_well_formed(parsed_df), *args, interval),
        parsed_df,
        name,
        interval,
    )
    return _await_metrics(job)


def _await_metrics(job: StreamJob) -> Metrics:
    job.wait()
    return job.figures()


def _read_incoming_catalog(**files: DataFrame) -> DataFrame:
    return catalog_from_lines(
        formats.filter_well_formed(
            formats.parse_catalog(formats.catalog_lines(**files))
        )
    )


def stream_ingest_ratings(
    arrivals: DataFrame, output: Location, interval: str | None = None
) -> Metrics:
    """Ingest a stream of ratings into a typed table, deduplicating redelivered records."""
    return _await_metrics(ratings.ingest_ratings(arrivals, output, interval))


def stream_above_mean_counts(
    arrivals: DataFrame, output: Location, interval: str | None = None
) -> Metrics:
    """Update each user's count of above-mean scores from a stream of score lines."""
    return _await_metrics(ratings.above_mean_counts(arrivals, output, interval))


def stream_node_degrees(
    arrivals: DataFrame, output: Location, interval: str | None = None
) -> Metrics:
    """Update node degrees from a stream of edges."""
    return _await_metrics(graph.node_degrees(arrivals, output, interval))


def stream_genre_period_ratings(
    arrivals: DataFrame,
    genres: DataFrame,
    output: Location,
    interval: str | None = None,
) -> Metrics:
    """Update the mean rating per genre and period from a stream of ratings."""
    parsed_df = formats.parse_ratings(arrivals)
    catalog_df = _read_incoming_catalog(genres=genres)
    return _run_streaming_job(
        parsed_df, "ratings", interval, ratings.genre_period_ratings, catalog_df, output
    )


def stream_most_reviewed(
    arrivals: DataFrame,
    genres: DataFrame,
    titles: DataFrame,
    output: Location,
    interval: str | None = None,
) -> Metrics:
    """Update the most rated movie per period and genre from a stream of ratings."""
    parsed_df = formats.parse_ratings(arrivals)
    catalog_df = _read_incoming_catalog(genres=genres, titles=titles)
    return _run_streaming_job(
        parsed_df, "ratings", interval, ratings.most_reviewed, catalog_df, output
    )


def stream_trending_movies(
    arrivals: DataFrame, output: Location, interval: str | None = None
) -> Metrics:
    """Update the five most rated movies per four-week sliding window from a stream of ratings."""
    return _run_streaming_job(
        formats.parse_ratings(arrivals),
        "ratings",
        interval,
        ratings.trending_movies,
        output,
    )


def stream_user_baskets(
    arrivals: DataFrame, output: Location, interval: str | None = None
) -> Metrics:
    """Update each user's basket from a stream of ratings."""
    return _run_streaming_job(
        formats.parse_ratings(arrivals),
        "ratings",
        interval,
        baskets.user_baskets,
        output,
    )


def stream_session_baskets(
    arrivals: DataFrame, output: Location, interval: str | None = None
) -> Metrics:
    """Build one basket per session from a stream of ratings."""
    return _run_streaming_job(
        formats.parse_ratings(arrivals),
        "ratings",
        interval,
        baskets.session_baskets,
        output,
    )


def stream_association_rules(
    arrivals: DataFrame,
    output: Location,
    min_support: int,
    one_in: int | None = None,
    interval: str | None = None,
) -> Metrics:
    """Update pairwise association rules from a stream of baskets."""
    parsed_df = formats.parse_baskets(arrivals)
    support = MinSupport(min_support, one_in)
    return _run_streaming_job(
        parsed_df, "baskets", interval, baskets.association_rules, output, support
    )


def _parse_points_and_centroids(
    arrivals: DataFrame, centroids: DataFrame, k: int
) -> tuple[DataFrame, Centroids]:
    dimensions = formats.infer_field_count(centroids)
    initial_vectors = parse_initial_vectors(centroids, k, dimensions)
    return formats.parse_points(arrivals, dimensions), Centroids.numbered(
        initial_vectors
    )


def stream_cluster_drift(
    arrivals: DataFrame,
    centroids: DataFrame,
    k: int,
    output: Location,
    interval: str | None = None,
) -> Metrics:
    """Track cluster size, cost and drift against fixed centroids for a stream of points."""
    parsed_df, fixed_centroids = _parse_points_and_centroids(arrivals, centroids, k)
    return _run_streaming_job(
        parsed_df, "points", interval, clusters.cluster_drift, fixed_centroids, output
    )


def stream_learn_centroids(
    arrivals: DataFrame,
    centroids: DataFrame,
    k: int,
    output: Location,
    interval: str | None = None,
) -> Metrics:
    """Incrementally update centroids from a stream of points."""
    parsed_df, initial_centroids = _parse_points_and_centroids(arrivals, centroids, k)
    return _run_streaming_job(
        parsed_df,
        "points",
        interval,
        clusters.learn_centroids,
        initial_centroids,
        output,
    )
