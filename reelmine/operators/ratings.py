"""Operators that need only the ratings table ``(user_id, movie_id, rating, ts)``."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmine.functions.dates import is_valid_epoch_seconds
from reelmine.operators.ranking import last_per_key
from reelmine.sources.scratch import materialize

RATING_KEY = ("user_id", "movie_id")

_SECONDS_PER_SLICE = 3_600
_SKETCHES_PER_MERGE = 1_000


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the ratings with non-null keys, a finite value and a timestamp in the years 1970 to 9999."""
    has_keys = F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
    is_finite = (F.col("rating") > -math.inf) & (F.col("rating") < math.inf)
    return ratings.filter(
        has_keys & is_finite & is_valid_epoch_seconds(F.col("ts"))
    ).select(*RATING_KEY, "rating", "ts")


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie, breaking timestamp ties by highest rating."""
    return last_per_key(ratings, RATING_KEY, ["ts", "rating"])


def compute_rating_upserts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming ratings to upsert, with an ``outcome`` of ``inserted`` or ``replaced``.

    Ratings older than the stored one are dropped. Timestamp ties in ``incoming`` are broken by highest ``line_no``.
    """
    latest = last_per_key(incoming, RATING_KEY, ["ts", "line_no"])
    # A small incoming batch is broadcast, so the stored table is scanned but not shuffled.
    matched = stored.join(
        incoming.select(*RATING_KEY).distinct(), list(RATING_KEY), "left_semi"
    )
    stored_timestamps = matched.select(*RATING_KEY, F.col("ts").alias("stored_ts"))
    is_new = F.col("stored_ts").isNull()
    outcome = F.when(is_new, "inserted").otherwise("replaced")
    return (
        latest.join(stored_timestamps, list(RATING_KEY), "left")
        .filter(is_new | (F.col("ts") >= F.col("stored_ts")))
        .select(*RATING_KEY, "rating", "ts", outcome.alias("outcome"))
    )


def build_next_movie_edges(ratings: DataFrame) -> DataFrame:
    """Build an edge ``(src, dst)`` for each pair of consecutive ratings of different movies by the same user.

    A user's history is sorted within hourly slices. Only the first and last rating of each slice are used to link
    the slices, so the largest window partition is bounded by the time span, not by the user's activity.
    """
    # Duplicate ratings would be adjacent and produce no edge, so they are safe to drop.
    events = ratings.select("user_id", "ts", F.col("movie_id").alias("dst")).distinct()
    slice_window = Window.partitionBy("user_id", "slice").orderBy("ts", "dst")
    slice_edges = materialize(
        events.withColumn("slice", F.floor(F.col("ts") / _SECONDS_PER_SLICE))
        .withColumns(
            {
                "src": F.lag("dst").over(slice_window),
                "is_last": F.lead("dst").over(slice_window).isNull(),
            }
        )
        .drop("slice")
    )
    is_first = F.col("src").isNull()
    cross_slice_edges = (
        slice_edges.filter(is_first | F.col("is_last"))
        .withColumn(
            "before",
            F.lag("dst").over(Window.partitionBy("user_id").orderBy("ts", "dst")),
        )
        .filter(is_first)
        .select(F.col("before").alias("src"), "dst")
    )
    return (
        slice_edges.select("src", "dst")
        .unionByName(cross_slice_edges)
        .filter(F.col("src") != F.col("dst"))
    )


def find_heavy_hitter_movies(ratings: DataFrame, one_in: int) -> DataFrame:
    """Return ``(movie_id, n_ratings, n_total)`` for the movies with at least ``1 / one_in`` of all ratings.

    Tasks exchange fixed-size frequent-items sketches, merged in two levels, instead of one count
    per movie. The count error is at most a quarter of the threshold, so no movie at the threshold is
    missed and none below half of it is reported.
    """
    # A sketch with m counters has an error of at most 3.5 / m of the total.
    n_counters, top_k = 16 * one_in, 2 * one_in
    partial_sketches = (
        ratings.filter(F.col("movie_id").isNotNull())
        .groupBy(F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE))
        .agg(
            F.expr(f"approx_top_k_accumulate(movie_id, {n_counters}) AS sketch"),
            F.count("*").alias("n_rows"),
        )
    )
    # Without a grouping key, Spark 4.1 fails on the empty sketch of a partition that has no rows.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {top_k}) AS leaders"
        ),
        F.sum("n_rows").alias("n_total"),
    )
    estimates = merged.select(
        F.inline("leaders").alias("movie_id", "n_ratings"), "n_total"
    )
    return estimates.filter(F.col("n_ratings") >= 0.75 * F.col("n_total") / one_in)
