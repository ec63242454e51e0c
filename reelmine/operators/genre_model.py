"""Predict a movie's genre from the other movies its users have rated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.operators.ranking import number_rows
from reelmine.operators.skew import lookup_join
from reelmine.session import limit_rows_per_task, get_shuffle_partitions
from reelmine.sources.scratch import materialize, materialize_with_metrics

# Pre-aggregate a movie's votes before the shuffle if it averages more than this many users per task.
_PREAGGREGATION_USER_THRESHOLD = 16


def get_rated_movies(user_movies: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``(movie_id, audience, genres)`` for every rated movie, with its distinct, non-empty labels."""
    audiences = user_movies.groupBy("movie_id").agg(F.count("*").alias("audience"))
    labels = F.coalesce(
        F.array_remove(F.array_distinct("genres"), ""), F.array()
    ).alias("genres")
    return materialize(
        audiences.join(catalog, "movie_id", "left").select(
            "movie_id", "audience", labels
        )
    )


def get_most_common_labels(movies: DataFrame, n: int) -> list[tuple[str, int]]:
    """Return the top ``n`` labels by movie count, with their counts. Ties are broken by label order."""
    counts = movies.select(F.explode("genres").alias("genre")).groupBy("genre").count()
    return [
        tuple(row)
        for row in counts.orderBy(F.desc("count"), "genre").limit(n).collect()
    ]


def predict_genres(user_movies: DataFrame, movies: DataFrame) -> DataFrame:
    """Add a predicted ``genre`` to the output of :func:`get_rated_movies`, null only if no other movie has a label.

    Each user of a movie votes for the labels of their other movies, weighted by frequency. The movie's own labels are
    first subtracted from the users' counts (leave-one-out), so labelled movies can be evaluated without label leakage.
    A movie without votes falls back to the most common label among the other movies.
    """
    genres = movies.select("movie_id", F.explode("genres").alias("genre"))
    # Encode labels as integers in sort order to preserve tie-breaking.
    genre_codes = number_rows(genres.select("genre").distinct(), ["genre"], "code")
    encoded_genres = (
        lookup_join(genres, genre_codes, "genre")
        .groupBy("movie_id")
        .agg(F.collect_list("code").alias("genres"))
    )
    encoded_movies = movies.select("movie_id", "audience").join(
        encoded_genres, "movie_id", "left"
    )
    encoded_movies = materialize(
        encoded_movies.withColumn("genres", F.coalesce("genres", F.array()))
    )
    predicted_codes = materialize(
        _predict_by_vote(
            limit_rows_per_task(user_movies), encoded_movies
        ).withColumnRenamed("genre", "code")
    )
    predictions = lookup_join(predicted_codes, genre_codes, "code").drop("code")

    n_others = _leave_one_out_count()
    max_labels = movies.agg(F.max(F.size("genres"))).first()[0] or 0
    top_labels = F.array(
        *(
            F.struct(*map(F.lit, label))
            for label in get_most_common_labels(movies, max_labels + 1)
        )
    )
    fallback_labels = F.inline(
        top_labels.cast("array<struct<genre: string, count: bigint>>")
    )
    fallback_votes = (
        movies.join(predictions, "movie_id", "left_anti")
        .select("*", fallback_labels)
        .withColumn("votes", n_others)
    )
    return movies.join(
        predictions.unionByName(
            _select_top_voted_genres(fallback_votes.filter(n_others > 0))
        ),
        "movie_id",
        "left",
    )


def _predict_by_vote(user_movies: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``(movie_id, genre)`` for the movies that receive votes. All labels are integer-encoded.

    Most movies have a few users spread across tasks, so partial aggregation would still shuffle one row per vote.
    Instead, the users' label counts are shuffled by movie as arrays, at a few bytes per label, and then aggregated.
    """
    labelled = materialize(lookup_join(user_movies, movies, "movie_id"))
    voter_profiles = lookup_join(
        labelled, _build_user_label_counts(labelled), "user_id"
    ).drop("user_id")
    is_popular = F.col(
        "audience"
    ) > _PREAGGREGATION_USER_THRESHOLD * get_shuffle_partitions(
        user_movies.sparkSession
    )
    # Adding 1 to the denominator down-weights users with few labelled movies. Rounding makes equal sums tie.
    votes = F.round(
        F.sum(_leave_one_out_count() / (F.col("n_labels") - F.size("genres") + 1)), 9
    ).alias("votes")

    def predict_from_profiles(profiles: DataFrame) -> DataFrame:
        exploded = profiles.select("*", F.posexplode("labels").alias("index", "genre"))
        label_counts = exploded.withColumn(
            "count", F.col("counts")[F.col("index")]
        ).filter(_leave_one_out_count() > 0)
        return _select_top_voted_genres(
            label_counts.groupBy("movie_id", "genre").agg(votes)
        )

    long_tail_profiles = voter_profiles.filter(~is_popular).repartition("movie_id")
    return materialize(
        predict_from_profiles(voter_profiles.filter(is_popular))
    ).unionByName(predict_from_profiles(long_tail_profiles))


def _build_user_label_counts(labelled: DataFrame) -> DataFrame:
    """Return each user's ``labels``, their ``counts`` and the total ``n_labels``, using the narrowest array types."""
    user_labels = labelled.repartition("user_id").select(
        "user_id", F.explode("genres").alias("genre")
    )
    per_user = user_labels.groupBy("user_id", "genre").count().groupBy("user_id")
    label_counts = F.sort_array(F.collect_list(F.struct("count", "genre"))).alias(
        "taste"
    )
    array_columns = {"labels": F.col("taste.genre"), "counts": F.col("taste.count")}
    profiles, max_values = materialize_with_metrics(
        per_user.agg(label_counts, F.sum("count").alias("n_labels")),
        **{name: F.max(F.array_max(column)) for name, column in array_columns.items()},
    )
    downcast_columns = (
        _downcast_int_array(column, max_values[name] or 0).alias(name)
        for name, column in array_columns.items()
    )
    return profiles.select("user_id", "n_labels", *downcast_columns)


def _downcast_int_array(column: Column, max_value: int) -> Column:
    bit_widths = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
    return column.cast(
        next(
            f"array<{dtype}>"
            for dtype, bits in bit_widths.items()
            if max_value.bit_length() < bits
        )
    )


def _leave_one_out_count() -> Column:
    """Return the ``count`` of a ``genre``, excluding the movie's own label."""
    return F.col("count") - F.array_contains("genres", F.col("genre")).cast("int")


def _select_top_voted_genres(votes: DataFrame) -> DataFrame:
    return votes.groupBy("movie_id").agg(
        F.min_by("genre", F.struct(-F.col("votes"), "genre")).alias("genre")
    )
