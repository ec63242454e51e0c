"""Streaming jobs that ingest ratings and incrementally update rating reports."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.functions.dates import period_start
from reelmine.operators import genres, preferences
from reelmine.operators.ranking import last_per_key, top_n_per_group
from reelmine.sources.files import Location
from reelmine.sources.formats import parse_ratings, parse_scores, filter_well_formed
from reelmine.sources.scratch import materialize
from reelmine.sources.tables import Table
from reelmine.streaming.sink import (
    StreamJob,
    start_table_sink,
    upsert_updates,
    with_quarantine,
    union_with_existing,
)

# Longer spans have diminishing returns and widen every state row.
_MAX_WINDOWS_PER_SPAN = 8


def ingest_ratings(
    rating_lines: DataFrame, output: Location, interval: str | None = None
) -> StreamJob:
    """Append ratings to a table partitioned by period, dropping duplicates however late they arrive."""
    table = Table(output, partition_by=["period"])
    parsed_df = parse_ratings(rating_lines)
    # The state store compares keys bytewise, so normalize -0.0 to 0.0 first.
    rating = (F.col("rating") + 0.0).alias("rating")
    deduplicated_df = (
        filter_well_formed(parsed_df)
        .select("user_id", "movie_id", rating, "ts")
        .dropDuplicates()
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            batch_df.withColumn("period", period_start(F.col("ts"))), batch=batch_id
        )

    return with_quarantine(
        start_table_sink(deduplicated_df, table, append_batch, interval),
        parsed_df,
        "ratings",
        interval,
    )


def genre_period_ratings(
    ratings: DataFrame,
    catalog: DataFrame,
    output: Location,
    interval: str | None = None,
) -> StreamJob:
    """Maintain the rating count, sum and mean per genre and period. The output table is the only state."""
    table = Table(output)
    movie_genres_df = materialize(catalog.select("movie_id", "genres"))

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = genres.aggregate_genre_period_ratings(
            genres.aggregate_movie_period_totals(batch_df), movie_genres_df
        )
        table.replace(
            genres.merge_genre_totals(union_with_existing(totals_df, table)),
            batch=batch_id,
        )

    return start_table_sink(ratings, table, update_totals, interval)


def most_reviewed(
    ratings: DataFrame,
    catalog: DataFrame,
    output: Location,
    interval: str | None = None,
) -> StreamJob:
    """Maintain the most rated movie per period and genre.

    Counts only increase, so the new top movie is either the previous one or a movie updated in this batch.
    """
    table, catalog = Table(output), materialize(catalog)

    def update_most_reviewed(updates_df: DataFrame, batch_id: int) -> None:
        candidates_df = union_with_existing(
            genres.count_reviews(updates_df, catalog), table
        )
        table.replace(genres.get_most_reviewed(candidates_df), batch=batch_id)

    return start_table_sink(
        genres.aggregate_movie_period_totals(ratings),
        table,
        update_most_reviewed,
        interval,
        output_mode="update",
    )


def trending_movies(
    ratings: DataFrame,
    output: Location,
    interval: str | None = None,
    n: int = 5,
    length: str = "28 days",
    step: str = "7 days",
) -> StreamJob:
    """Maintain the ``n`` most rated movies per sliding event-time window. Late ratings update past windows.

    Counts only increase, so the new ranking is computed from the previous one and the top updated counts.
    """
    table = Table(output)
    counts_df = _aggregate_sliding_windows(ratings, length, step)

    def get_top_movies(df: DataFrame) -> DataFrame:
        return top_n_per_group(
            df, ["window_start"], [F.desc("n_ratings"), "movie_id"], n
        )

    def update_rankings(updates_df: DataFrame, batch_id: int) -> None:
        candidates_df = union_with_existing(
            get_top_movies(updates_df).drop("place"), table
        )
        ranked_df = get_top_movies(
            last_per_key(candidates_df, ["window_start", "movie_id"], ["n_ratings"])
        )
        table.replace(
            ranked_df.select("window_start", "place", *updates_df.columns[1:]),
            batch=batch_id,
        )

    return start_table_sink(
        counts_df, table, update_rankings, interval, output_mode="update"
    )


def _aggregate_sliding_windows(ratings: DataFrame, length: str, step: str) -> DataFrame:
    """Return ``(window_start, movie_id, n_ratings, avg_rating)`` for each sliding window in which a movie was rated.

    Grouping by window would shuffle and store each rating once per overlapping window. Instead, group by *spans* of
    consecutive windows, compute a count and mean for each window, and explode to one row per window after the shuffle.
    """
    length_us, step_us = (
        _duration_to_microseconds(ratings.sparkSession, duration)
        for duration in (length, step)
    )
    span_step_us = step_us * min(
        2 * math.ceil(length_us / step_us), _MAX_WINDOWS_PER_SPAN
    )
    span = F.window(
        "time",
        f"{span_step_us - step_us + length_us} microseconds",
        f"{span_step_us} microseconds",
    )
    events_df = ratings.select(
        "movie_id", "rating", F.timestamp_seconds("ts").alias("time")
    )
    spans_df = events_df.select("*", span).withColumn(
        "span_start", F.unix_micros("window.start")
    )

    window_aggs = []
    for offset in range(0, span_step_us, step_us):
        window_start = F.col("span_start") + offset
        is_in_window = F.unix_micros("time").between(
            window_start, window_start + length_us - 1
        )
        window_aggs.append(
            F.struct(
                F.unix_seconds(F.timestamp_micros(window_start)).alias("window_start"),
                F.count_if(is_in_window).alias("n_ratings"),
                F.avg(F.when(is_in_window, F.col("rating"))).alias("avg_rating"),
            )
        )
    return (
        spans_df.groupBy("span_start", "movie_id")
        .agg(F.array(*window_aggs).alias("windows"))
        .select("movie_id", F.inline("windows"))
        .filter(F.col("n_ratings") > 0)
        .select("window_start", "movie_id", "n_ratings", "avg_rating")
    )


def _duration_to_microseconds(spark: SparkSession, duration: str) -> int:
    """Convert a window duration such as ``"7 days"`` to microseconds."""
    epoch_window_df = spark.sql("VALUES (0) AS epoch(ts)").select(
        F.window(F.timestamp_seconds("ts"), duration)
    )
    return epoch_window_df.select(F.unix_micros("window.end")).first()[0]


def above_mean_counts(
    score_lines: DataFrame, output: Location, interval: str | None = None
) -> StreamJob:
    """Maintain per-user counts of score lines and of scores above their line's mean."""
    parsed_df = parse_scores(score_lines)
    counts_df = preferences.count_scores_above_mean(filter_well_formed(parsed_df))
    job = upsert_updates(counts_df, Table(output, ["user_id"]), interval)
    return with_quarantine(job, parsed_df, "scores", interval)
