"""Incremental sessionization of ratings, without holding a user's full history in memory.

A session ends when the user's next rating is more than ``max_gap`` seconds later. Ratings are grouped by user and
fixed-length time *slot*. A rating near a boundary is replicated to the adjacent slot, so each slot can independently
determine which of its sessions are complete and which are *partial*. Only partial sessions need merging across slots.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Slot length as a multiple of max_gap: about three weeks for a 30-minute session timeout.
SLOT_GAPS = 1_000


def group_ratings_by_slot(
    ratings: DataFrame, batch_id: Column, max_gap: int
) -> DataFrame:
    """Group ratings into ``(user_id, slot, rated)`` rows.

    ``rated`` is an array of ``(ts, movie_id, arrival, is_own)`` for the ratings in or within ``max_gap`` of the slot.
    """

    def get_slot(ts: Column) -> Column:
        return F.floor(ts / (SLOT_GAPS * max(max_gap, 1)))

    ts = F.col("ts")
    overlapping_slots = F.explode(
        F.sequence(get_slot(ts - max_gap), get_slot(ts + max_gap))
    )
    replicated = (
        ratings.select("user_id", "ts", "movie_id")
        .dropna()
        .withColumn("arrival", batch_id)
        .withColumn("slot", overlapping_slots)
    )
    rating = F.struct(
        "ts", "movie_id", "arrival", (get_slot(ts) == F.col("slot")).alias("is_own")
    )
    return replicated.groupBy("user_id", "slot").agg(
        F.collect_list(rating).alias("rated")
    )


def find_changed_sessions(
    slots: DataFrame, batch_id: Column, max_gap: int
) -> DataFrame:
    """Return ``(user_id, first_ts, last_ts, movie_ids, replaces, is_part)`` for sessions with a rating in this batch.

    ``slots`` holds rows from :func:`group_ratings_by_slot` and is not shuffled. ``replaces`` lists the start timestamps
    of the slot's previous sessions, complete or partial, that a row supersedes, excluding the row's own ``first_ts``.
    """

    def find_session_starts(timestamps: Column) -> Column:
        indices = F.transform(timestamps, lambda _, i: i)
        return F.filter(
            indices,
            lambda i: (i == 0) | (timestamps[i] - F.get(timestamps, i - 1) > max_gap),
        )

    def slice_session(start: Column, session_index: Column) -> Column:
        return F.slice(
            "rated",
            start + 1,
            F.coalesce(F.get("starts", session_index + 1), F.size("rated")) - start,
        )

    ordered = slots.withColumn("latest", batch_id).withColumn(
        "rated", _evaluate_once(F.sort_array("rated"))
    )
    with_starts = ordered.withColumn(
        "times", _evaluate_once(F.col("rated.ts"))
    ).withColumn("starts", _evaluate_once(find_session_starts(F.col("times"))))
    sessions = with_starts.select(
        "user_id",
        "latest",
        F.explode(F.transform("starts", slice_session)).alias("rated"),
    )
    changed = sessions.filter(F.array_contains("rated.arrival", F.col("latest")))

    in_slot = changed.withColumn(
        "own", _evaluate_once(F.filter("rated", lambda rating: rating.is_own))
    ).filter(F.size("own") > 0)
    previous_timestamps = F.filter(
        "own", lambda rating: rating.arrival != F.col("latest")
    )["ts"]
    previous_starts = F.transform(
        find_session_starts(F.col("earlier")), lambda start: F.col("earlier")[start]
    )
    return in_slot.withColumn("earlier", _evaluate_once(previous_timestamps)).select(
        "user_id",
        F.array_min("own.ts").alias("first_ts"),
        F.array_max("own.ts").alias("last_ts"),
        F.sort_array("own.movie_id").alias("movie_ids"),
        F.array_remove(previous_starts, F.array_min("own.ts")).alias("replaces"),
        (F.size("own") < F.size("rated")).alias("is_part"),
    )


def merge_partial_sessions(
    partial_sessions: DataFrame, is_changed: Column, max_gap: int
) -> DataFrame:
    """Merge partial sessions and return ``(user_id, first_ts, last_ts, movie_ids, replaces)`` where any part changed.

    A user has at most two partial sessions per slot, which bounds the window partition size.
    """
    first_ts = F.col("first_ts")
    user_window = Window.partitionBy("user_id").orderBy("first_ts")
    is_continuation = F.coalesce(
        first_ts - F.lag("last_ts").over(user_window) <= max_gap, F.lit(False)
    )
    with_start = partial_sessions.withColumn(
        "start", F.when(~is_continuation, first_ts)
    ).withColumn("start", F.max("start").over(user_window))
    merged_starts = F.flatten(F.collect_list(F.array_append("replaces", first_ts)))
    sessions = with_start.groupBy("user_id", "start").agg(
        F.max("last_ts").alias("last_ts"),
        F.sort_array(F.flatten(F.collect_list("movie_ids"))).alias("movie_ids"),
        F.array_remove(merged_starts, F.col("start")).alias("replaces"),
        F.bool_or(is_changed).alias("is_changed"),
    )
    return (
        sessions.filter("is_changed")
        .drop("is_changed")
        .withColumnRenamed("start", "first_ts")
    )


def _evaluate_once(array_expr: Column) -> Column:
    """Wrap an array expression in a generator so it is evaluated once per row, not once per element referencing it."""
    return F.explode(F.array(array_expr))
