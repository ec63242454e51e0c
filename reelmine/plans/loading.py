"""Plans for auditing raw input, loading it into tables, and merging it into existing tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.jobs import loading, merging
from reelmine.operators.catalog import (
    catalog_from_lines,
    find_catalog_gaps,
    format_genres,
)
from reelmine.plans.data import (
    DIMENSIONS,
    DataFolder,
    log_and_get_rows,
    format_movie_ids,
)
from reelmine.sources import formats
from reelmine.sources.scratch import new_scratch_location


def audit_input_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the well-formed and malformed lines in each raw input, grouped by parse status."""
    data = DataFolder(spark, data_dir)
    return loading.audit_lines(
        {
            "rating_lines": formats.parse_ratings(data.table("rating_lines")),
            "catalog_lines": formats.parse_catalog(data.table("catalog_lines")),
            "score_lines": formats.parse_scores(data.table("score_lines")),
            "basket_lines": formats.parse_baskets(data.table("basket_lines")),
            "edge_lines": formats.parse_edges(data.table("edge_lines")),
            "point_lines": formats.parse_points(data.table("point_lines"), DIMENSIONS),
            "centroid_lines": formats.parse_points(
                data.table("centroid_lines"), DIMENSIONS
            ),
        }
    )


def audit_stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each stored table's rows before and after dropping invalid or superseded records."""
    data = DataFolder(spark, data_dir)
    valid_dfs = {
        "ratings": data.ratings(),
        "movies": data.catalog(),
        "edges": data.edges(),
        "points": data.points(),
    }
    return loading.audit_rows(
        {name: (data.table(name), valid_df) for name, valid_df in valid_dfs.items()}
    )


def audit_catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rated movies whose genres or title are missing from the incoming catalog."""
    data = DataFolder(spark, data_dir)
    ratings = formats.filter_well_formed(
        formats.parse_ratings(data.table("rating_lines"))
    )
    catalog_entries = formats.filter_well_formed(
        formats.parse_catalog(data.table("catalog_lines"))
    )
    return find_catalog_gaps(ratings, catalog_from_lines(catalog_entries))


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw ratings into a typed table partitioned by period."""
    return log_and_get_rows(
        loading.load_ratings(
            DataFolder(spark, data_dir).table("rating_lines"),
            new_scratch_location(spark),
        )
    )


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw genres and titles into one table, keeping the last line of each kind per movie."""
    lines = DataFolder(spark, data_dir).table("catalog_lines")
    return log_and_get_rows(
        loading.load_catalog(lines, new_scratch_location(spark))
    ).select(
        "movie_id",
        "title",
        format_genres(F.col("genres")).alias("genres"),
        F.coalesce(F.array_size("genres"), F.lit(0)).alias("n_labels"),
    )


def load_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw baskets into a typed table."""
    lines = DataFolder(spark, data_dir).table("basket_lines")
    baskets = log_and_get_rows(loading.load_baskets(lines, new_scratch_location(spark)))
    return format_movie_ids(
        baskets.withColumn("n_distinct", F.size(F.array_distinct("movie_ids"))),
        "n_movies",
    )


def load_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw edges into a typed table, aggregating parallel edges into a count."""
    return log_and_get_rows(
        loading.load_edges(
            DataFolder(spark, data_dir).table("edge_lines"), new_scratch_location(spark)
        )
    )


def load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw points into a table of feature vectors and return one row per coordinate."""
    lines = DataFolder(spark, data_dir).table("point_lines")
    points = log_and_get_rows(
        loading.load_points(lines, new_scratch_location(spark), DIMENSIONS)
    )
    return points.select(
        "point_id", F.posexplode("features").alias("dim", "coordinate")
    )


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming ratings into the stored table and return the latest rating per user and movie."""
    data = DataFolder(spark, data_dir)
    table_dir = new_scratch_location(spark)
    merging.store_ratings(data.ratings(), table_dir)
    return log_and_get_rows(
        merging.merge_ratings(data.table("rating_lines"), table_dir)
    )


def upsert_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming genres and titles into the stored catalog and return the merged catalog."""
    data = DataFolder(spark, data_dir)
    table_dir = new_scratch_location(spark)
    merging.init_catalog_table(data.catalog(), table_dir)
    merged_catalog = log_and_get_rows(
        merging.merge_catalog(data.table("catalog_lines"), table_dir)
    )
    return merged_catalog.withColumn("genres", format_genres(F.col("genres")))


def refresh_genre_period_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored summary per genre and period with the incoming ratings."""
    data = DataFolder(spark, data_dir)
    table_dir = new_scratch_location(spark)
    catalog = data.catalog()
    merging.store_genre_summary(data.ratings(), catalog, table_dir)
    return log_and_get_rows(
        merging.merge_genre_summary(data.table("rating_lines"), catalog, table_dir)
    )
