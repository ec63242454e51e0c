"""Read the tables in a data folder, each stored as ``NAME.parquet``, and filter them to valid rows."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.functions.text import join_with_commas
from reelmine.jobs.result import JobResult
from reelmine.operators.baskets import clean_baskets
from reelmine.operators.catalog import catalog_from_entries
from reelmine.operators.centroids import Centroids, filter_valid_points
from reelmine.operators.links import count_edges, filter_valid_edges
from reelmine.operators.ratings import filter_valid_ratings
from reelmine.sources.streams import replay_table
from reelmine.sources.textfiles import parse_initial_vectors

log = logging.getLogger(__name__)

DIMENSIONS = 16
N_CLUSTERS = 8

SCHEMAS = {
    "ratings": "user_id string, movie_id bigint, rating double, ts bigint",
    "movies": "entry_no bigint, movie_id bigint, title string, genres array<string>",
    "baskets": "basket_id string, movie_ids array<bigint>",
    "edges": "src bigint, dst bigint",
    "points": "point_id bigint, features array<double>",
    "rating_lines": "line_no bigint, file_name string, line string",
    "catalog_lines": "line_no bigint, kind string, line string",
    "score_lines": "line_no bigint, line string",
    "basket_lines": "line_no bigint, line string",
    "edge_lines": "line_no bigint, line string",
    "point_lines": "line_no bigint, line string",
    "centroid_lines": "line_no bigint, file_name string, line string",
}


@dataclass(frozen=True)
class DataFolder:
    """Reader for stored tables (``ratings``, ``movies``, ``baskets``, ``edges``, ``points``) and raw ``*_lines``."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        """Read a table without filtering or cleaning it."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Replay a table as a stream of micro-batches."""
        return replay_table(self.spark, f"{self.path}/{name}.parquet")

    def ratings(self) -> DataFrame:
        """Return the valid stored ratings."""
        return filter_valid_ratings(self.table("ratings"))

    def catalog(self) -> DataFrame:
        """Return the latest catalog entry for each movie."""
        return catalog_from_entries(self.table("movies"))

    def baskets(self) -> DataFrame:
        """Return all stored baskets after cleaning."""
        return clean_baskets(self.table("baskets"))

    def edges(self) -> DataFrame:
        """Return the stored edges with non-null ``src`` and ``dst``."""
        return filter_valid_edges(self.table("edges"))

    def graph(self) -> DataFrame:
        """Return the number of stored edges for each ``(src, dst)`` pair."""
        return count_edges(self.edges())

    def points(self) -> DataFrame:
        """Return the valid stored points."""
        return filter_valid_points(self.table("points"), DIMENSIONS)

    def centroid_lines(self, file_name: str) -> DataFrame:
        """Return the raw lines of one initial centroid file."""
        return self.table("centroid_lines").filter(F.col("file_name") == file_name)

    def start_centroids(
        self, file_name: str = "sampled", k: int = N_CLUSTERS, norm: int = 2
    ) -> Centroids:
        """Return the first ``k`` centroids from an initial centroid file."""
        return Centroids.numbered(
            parse_initial_vectors(self.centroid_lines(file_name), k, DIMENSIONS), norm
        )


def log_and_get_rows(result: JobResult) -> DataFrame:
    """Log a job's metrics and return its output rows."""
    if result.figures:
        log.info("%s", result.figures)
    return result.rows


def format_movie_ids(
    df: DataFrame, size_col: str | None = None, size_type: str = "int"
) -> DataFrame:
    """Format ``movie_ids`` as a comma-separated string, optionally followed by the array size in ``size_col``."""
    movie_cols = [join_with_commas(F.col("movie_ids")).alias("movie_ids")]
    if size_col:
        movie_cols.append(F.size("movie_ids").cast(size_type).alias(size_col))
    position = df.columns.index("movie_ids")
    return df.select(*df.columns[:position], *movie_cols, *df.columns[position + 1 :])
