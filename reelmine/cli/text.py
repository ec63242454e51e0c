"""Commands that go from delimited text to delimited text."""

from pyspark.sql import DataFrame

from reelmine.jobs import clustering, mining, ranking, reports
from reelmine.jobs.result import Metrics
from reelmine.operators.itemsets import MinSupport
from reelmine.operators.kmeans import Center
from reelmine.sources.files import Location
from reelmine.sources.formats import catalog_lines


def build_baskets(ratings: DataFrame, output: Location) -> Metrics:
    """Turn ratings into one basket line per user."""
    return reports.build_baskets(ratings, output).figures


def above_mean_counts(scores: DataFrame, output: Location) -> Metrics:
    """Count, per user, the scores above the mean of their own line."""
    return reports.write_above_mean_counts(scores, output).figures


def genre_period_ratings(
    ratings: DataFrame, genres: DataFrame, output: Location, time_zone: str = "UTC"
) -> Metrics:
    """Report the mean rating per genre and five-year period."""
    return reports.write_genre_period_ratings(
        ratings, catalog_lines(genres=genres), output, time_zone
    ).figures


def most_reviewed(
    ratings: DataFrame,
    genres: DataFrame,
    titles: DataFrame,
    output: Location,
    time_zone: str = "UTC",
) -> Metrics:
    """Report the most rated movie per five-year period and genre."""
    catalog = catalog_lines(genres=genres, titles=titles)
    return reports.write_most_reviewed(ratings, catalog, output, time_zone).figures


def frequent_itemsets(
    baskets: DataFrame,
    output: Location,
    min_support: int,
    max_size: int,
    one_in: int | None = None,
    resume: bool = False,
) -> Metrics:
    """Find the frequent movie sets, one folder per size."""
    return mining.frequent_itemsets(
        baskets, output, MinSupport(min_support, one_in), max_size, resume
    ).figures


def association_rules(
    baskets: DataFrame, output: Location, min_support: int, one_in: int | None = None
) -> Metrics:
    """Derive both rules of every frequent movie pair."""
    return mining.mine_association_rules(
        baskets, output, MinSupport(min_support, one_in)
    ).figures


def ratings_to_rules(
    ratings: DataFrame, output: Location, min_support: int, one_in: int | None = None
) -> Metrics:
    """Turn ratings into a basket file, and that into pair rules."""
    return mining.ratings_to_rules(
        ratings, output, MinSupport(min_support, one_in)
    ).figures


def pagerank(
    edges: DataFrame,
    output: Location,
    damping: float,
    iterations: int,
    resume: bool = False,
) -> Metrics:
    """Rank the nodes of a graph, one folder per iteration."""
    return ranking.pagerank(edges, output, damping, iterations, resume).figures


def kmeans(
    points: DataFrame,
    centroids: DataFrame,
    output: Location,
    norm: int,
    k: int,
    iterations: int,
    center: Center = "mean",
    cost_log: Location | None = None,
    dimensions: int | None = None,
    resume: bool = False,
) -> Metrics:
    """Cluster points, one folder per iteration. By default costs go to kmeans-costs beside the output."""
    return clustering.kmeans(
        points,
        centroids,
        output,
        cost_log or output.parent / "kmeans-costs",
        norm=norm,
        k=k,
        iterations=iterations,
        center=center,
        dimensions=dimensions,
        resume=resume,
    ).figures
