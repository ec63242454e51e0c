"""The movie catalog ``(movie_id, title, genres)``: one row per movie, with trimmed genre labels."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.functions.text import join_with_commas, trim_label
from reelmine.operators.ranking import last_per_key
from reelmine.operators.skew import lookup_join


def catalog_from_entries(entries: DataFrame) -> DataFrame:
    """Build the catalog from each movie's latest entry by ``entry_no``, even if its values are null."""
    latest = last_per_key(
        entries.filter(F.col("movie_id").isNotNull()), ["movie_id"], ["entry_no"]
    )
    genres = F.transform(F.array_compact("genres"), trim_label)
    return latest.select("movie_id", "title", genres.alias("genres"))


def catalog_from_lines(lines: DataFrame) -> DataFrame:
    """Build the catalog from parsed lines, taking each movie's last non-null title and last non-null genres."""

    def last_non_null(col_name: str) -> Column:
        return F.max_by(
            col_name, F.when(F.col(col_name).isNotNull(), F.col("line_no"))
        ).alias(col_name)

    return lines.groupBy("movie_id").agg(
        last_non_null("title"), last_non_null("genres")
    )


def deduplicate_genres(catalog: DataFrame) -> DataFrame:
    """Deduplicate each movie's genres, for reports that count a movie once per genre."""
    return catalog.withColumn("genres", F.array_distinct("genres"))


def format_genres(genres: Column) -> Column:
    """Format genres as a comma-separated string, or null if there are none."""
    return F.when(F.size(genres) > 0, join_with_commas(genres))


def explode_totals_by_genre(totals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join totals to the catalog and explode to one row per ``genre``. Assumes only a few rows per movie."""
    return totals.join(catalog, "movie_id").withColumn("genre", F.explode("genres"))


def with_genres(
    df: DataFrame,
    catalog: DataFrame,
    on_missing: Literal["drop", "keep", "error"] = "drop",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`explode_totals_by_genre`, but for individual ratings, where a movie may be a hot key.

    Depending on ``on_missing``, a row whose movie has no genres is dropped, is kept once with a null genre,
    or fails the job.
    """
    if on_missing not in ("drop", "keep", "error"):
        raise ValueError(f"on_missing must be drop, keep or error, not {on_missing!r}")
    if on_missing == "drop":
        return lookup_join(df, catalog, "movie_id", probe=probe).withColumn(
            "genre", F.explode("genres")
        )
    genres = F.col("genres")
    if on_missing == "error":
        missing_error = F.raise_error(
            F.format_string("movie %d has no genres", "movie_id")
        )
        genres = F.when(F.size(genres) > 0, genres).otherwise(missing_error)
    return lookup_join(df, catalog, "movie_id", "left", probe).withColumn(
        "genre", F.explode_outer(genres)
    )


def with_titles(
    df: DataFrame, catalog: DataFrame, movie: str = "movie_id", title: str = "title"
) -> DataFrame:
    """Look up the title for the movie id in column ``movie`` and add it as column ``title``; null if missing."""
    titles = catalog.select(F.col("movie_id").alias(movie), F.col("title").alias(title))
    return lookup_join(df, titles, movie, "left")


def find_catalog_gaps(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return rated movies that are missing genres or a title, with their rating counts."""
    rating_counts = ratings.groupBy("movie_id").agg(F.count("*").alias("n_ratings"))
    coverage = rating_counts.join(catalog, "movie_id", "left").select(
        "movie_id",
        F.col("genres").isNotNull().alias("has_genres"),
        F.col("title").isNotNull().alias("has_title"),
        "n_ratings",
    )
    return coverage.filter(~(F.col("has_genres") & F.col("has_title")))


def compute_catalog_upserts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the upsert row for each incoming movie, keeping existing values where incoming ones are null.

    ``outcome`` is ``inserted`` for a new movie, ``updated`` if its title or formatted genres changed, else ``kept``.
    """
    previous = existing.select("movie_id", F.struct("title", "genres").alias("old"))
    title = F.coalesce("title", "old.title")
    genres = F.coalesce("genres", "old.genres")
    same_title = title.eqNullSafe(F.col("old.title"))
    same_genres = format_genres(genres).eqNullSafe(format_genres(F.col("old.genres")))
    outcome = F.when(F.col("old").isNull(), "inserted").when(
        same_title & same_genres, "kept"
    )
    return incoming.join(previous, "movie_id", "left").select(
        "movie_id",
        title.alias("title"),
        genres.alias("genres"),
        outcome.otherwise("updated").alias("outcome"),
    )
