"""Commands that load, merge into or derive Parquet tables."""

from pyspark.sql import DataFrame

from reelmine.jobs import loading, merging, ranking, reports
from reelmine.jobs.result import Metrics
from reelmine.operators.itemsets import MinSupport
from reelmine.plans.data import DataFolder
from reelmine.plans.index import get_plans_by_name
from reelmine.sources.files import Location
from reelmine.sources.formats import catalog_lines


def load_ratings(ratings: DataFrame, output: Location) -> Metrics:
    """Load ratings into a typed table partitioned by period."""
    return loading.load_ratings(ratings, output).figures


def load_catalog(genres: DataFrame, titles: DataFrame, output: Location) -> Metrics:
    """Load genres and titles into one catalog table."""
    return loading.load_catalog(
        catalog_lines(genres=genres, titles=titles), output
    ).figures


def load_baskets(baskets: DataFrame, output: Location) -> Metrics:
    """Load baskets into a typed table."""
    return loading.load_baskets(baskets, output).figures


def load_edges(edges: DataFrame, output: Location) -> Metrics:
    """Load edges into a typed table."""
    return loading.load_edges(edges, output).figures


def load_points(points: DataFrame, output: Location, dimensions: int) -> Metrics:
    """Load points into a typed table."""
    return loading.load_points(points, output, dimensions).figures


def init_ratings_table(data: DataFolder, output: Location) -> None:
    """Initialize the current ratings table from historical data."""
    merging.store_ratings(data.ratings(), output)


def merge_ratings(ratings: DataFrame, table: Location) -> Metrics:
    """Merge incoming ratings into the current ratings table."""
    return merging.merge_ratings(ratings, table).figures


def store_catalog(data: DataFolder, output: Location) -> None:
    """Initialize the catalog table from historical data."""
    merging.init_catalog_table(data.catalog(), output)


def merge_catalog(
    table: Location, genres: DataFrame | None = None, titles: DataFrame | None = None
) -> Metrics:
    """Merge incoming genres, titles or both into the catalog table."""
    return merging.merge_catalog(
        catalog_lines(genres=genres, titles=titles), table
    ).figures


def init_genre_summary_table(data: DataFolder, output: Location) -> None:
    """Initialize the summary table by genre and period from historical data."""
    merging.store_genre_summary(data.ratings(), data.catalog(), output)


def merge_genre_summary(
    ratings: DataFrame, data: DataFolder, table: Location
) -> Metrics:
    """Merge unprocessed ratings files into the summary, using the data folder's catalog."""
    return merging.merge_genre_summary(ratings, data.catalog(), table).figures


def init_itemsets_table(
    data: DataFolder,
    output: Location,
    min_support: int,
    max_size: int,
    one_in: int | None = None,
) -> None:
    """Initialize the frequent itemsets table from the stored baskets."""
    merging.store_itemsets(
        data.baskets(), output, MinSupport(min_support, one_in), max_size
    )


def merge_itemsets(baskets: DataFrame, delivery: str, table: Location) -> Metrics:
    """Update the frequent itemsets table with a batch of incoming baskets."""
    return merging.merge_itemsets(baskets, delivery, table).figures


def init_rank_tables(
    data: DataFolder, output: Location, damping: float, iterations: int
) -> None:
    """Initialize the edge and rank tables from the stored edges."""
    merging.store_ranks(data.graph(), output, damping, iterations)


def merge_crawl(edges: DataFrame, table: Location, iterations: int) -> Metrics:
    """Merge a newer crawl into the edge table and update the ranks."""
    return merging.merge_crawl(edges, table, iterations).figures


def write_score_line_means(scores: DataFrame, output: Location) -> Metrics:
    """Write the mean and the count of above-mean scores for each score line."""
    return reports.score_line_means(scores, output).figures


def export_ratings_with_genres(data: DataFolder, output: Location) -> None:
    """Export the stored ratings enriched with title, genre, year and period."""
    loading.export_ratings_with_genres(data.ratings(), data.catalog(), output)


def remove_dead_ends(data: DataFolder, output: Location) -> None:
    """Prune dead ends, which leak PageRank, from the stored graph and write the remaining edges."""
    ranking.remove_dead_ends(data.edges(), output)


def query(name: str, data: DataFolder, output: Location) -> None:
    """Run a named query on a data folder and write its result as Parquet."""
    output.require_absent()
    get_plans_by_name()[name](data.spark, data.path).write.parquet(output.path)
