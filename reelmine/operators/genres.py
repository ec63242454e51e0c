"""Reports by genre and five-year period.

Ratings are first aggregated to one row per movie and period. That step uses partial aggregation before its
shuffle, so neither the catalog join nor the genre explode processes a popular movie's individual ratings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmine.functions.dates import PERIOD_YEARS, epoch_year, period_start
from reelmine.operators.catalog import (
    explode_totals_by_genre,
    with_genres,
    deduplicate_genres,
)
from reelmine.operators.ranking import top_n_per_group

# 2**13 HyperLogLog buckets give a standard error of about 1.2%.
_AUDIENCE_SKETCH_BITS = 13


def aggregate_movie_period_totals(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings to ``(movie_id, period, n_ratings, rating_sum)``, the input to the reports below."""
    return ratings.groupBy("movie_id", period_start(F.col("ts")).alias("period")).agg(
        F.count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")
    )


def merge_genre_totals(totals: DataFrame) -> DataFrame:
    """Merge partial totals into ``(genre, period, n_ratings, rating_sum, avg_rating)``."""
    return totals.groupBy("genre", "period").agg(
        F.sum("n_ratings").alias("n_ratings"),
        F.sum("rating_sum").alias("rating_sum"),
        (F.sum("rating_sum") / F.sum("n_ratings")).alias("avg_rating"),
    )


def aggregate_genre_period_ratings(totals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the rating count and mean per genre and period. A rating counts once per label of its movie."""
    return merge_genre_totals(explode_totals_by_genre(totals, catalog))


def count_reviews(totals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``(period, genre, n_reviews, movie_id, title)``. A label listed twice doubles the movie's count."""
    movie_genres = catalog.select(
        "movie_id", "title", F.explode("genres").alias("genre")
    )
    labelled = totals.join(
        movie_genres.groupBy(movie_genres.columns).count(), "movie_id"
    )
    n_reviews = F.col("n_ratings") * F.col("count")
    return labelled.select(
        "period", "genre", n_reviews.alias("n_reviews"), "movie_id", "title"
    )


def get_top_reviewed(counts: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most reviewed movies per period and genre. Ties are broken by title, then movie id."""
    order = [F.desc("n_reviews"), F.asc_nulls_last("title"), "movie_id"]
    return top_n_per_group(counts, ["period", "genre"], order, n)


def get_most_reviewed(counts: DataFrame) -> DataFrame:
    """Return the most reviewed movie per period and genre."""
    return get_top_reviewed(counts, 1).drop("place")


def get_top_rated(
    ratings: DataFrame, catalog: DataFrame, n: int, min_ratings: int
) -> DataFrame:
    """Return the top ``n`` movies per genre by mean rating, among those with at least ``min_ratings`` ratings."""
    movie_stats = ratings.groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )
    candidates = explode_totals_by_genre(
        movie_stats.filter(F.col("n_ratings") >= min_ratings),
        deduplicate_genres(catalog),
    )
    # Round so that floating-point summation order does not break ties between equal means.
    order = [F.round("avg_rating", 9).desc(), F.desc("n_ratings"), "movie_id"]
    return top_n_per_group(candidates.drop("genres"), ["genre"], order, n).select(
        "genre", "place", "movie_id", "title", "n_ratings", "avg_rating"
    )


def genre_trends(summary: DataFrame) -> DataFrame:
    """Add rating share and previous-period metrics to the output of :func:`aggregate_genre_period_ratings`."""
    period_totals = summary.groupBy("period").agg(
        F.sum("n_ratings").alias("period_total")
    )
    shares = summary.join(period_totals, "period").withColumn(
        "rating_share", F.col("n_ratings") / F.col("period_total")
    )
    previous_period = (
        Window.partitionBy("genre")
        .orderBy("period")
        .rangeBetween(-PERIOD_YEARS, -PERIOD_YEARS)
    )
    return shares.select(
        "genre",
        "period",
        "n_ratings",
        "avg_rating",
        "rating_share",
        F.first("rating_share").over(previous_period).alias("previous_share"),
        F.first("avg_rating").over(previous_period).alias("previous_avg"),
    )


def enrich_ratings(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per rating and label, with title, year and period. Unlabelled movies get a null genre."""
    return with_genres(ratings, catalog, on_missing="keep").select(
        *ratings.columns,
        "title",
        "genre",
        epoch_year(F.col("ts")).alias("rating_year"),
        period_start(F.col("ts")).alias("period"),
    )


def estimate_audiences(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate the distinct users per genre and period, and per genre over all time.

    Only fixed-size sketches are shuffled; the all-time estimate uses the union of a genre's period sketches.
    """
    # Hash the user id because HLL sketches ignore empty strings.
    user_activity = ratings.select(
        "movie_id",
        F.xxhash64("user_id").alias("user"),
        period_start(F.col("ts")).alias("period"),
    )
    sketches = (
        with_genres(
            user_activity, deduplicate_genres(catalog.select("movie_id", "genres"))
        )
        .groupBy("genre", "period")
        .agg(F.hll_sketch_agg("user", _AUDIENCE_SKETCH_BITS).alias("sketch"))
    )
    all_time_sketch = F.hll_union_agg("sketch").over(Window.partitionBy("genre"))
    return sketches.select(
        "genre",
        "period",
        F.hll_sketch_estimate("sketch").alias("n_users"),
        F.hll_sketch_estimate(all_time_sketch).alias("n_users_all_time"),
    )
