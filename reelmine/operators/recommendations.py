"""Recommend unrated movies from implicit feedback, without scoring every user-movie pair.

Candidates are shuffled as arrays, in rows ``(user_id, offers)``. They are exploded into ``movie_id`` and ``score`` rows
only in the task that aggregates and ranks that user's candidates.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.operators.ranking import number_rows, top_n_per_group
from reelmine.operators.similarity import similar_movies
from reelmine.operators.skew import lookup_join
from reelmine.sources.scratch import materialize, materialize_with_metrics

# Popularity only breaks ties and backfills short lists, so its scores are far below any similarity score.
_POPULARITY_WEIGHT = 1e-9
_MOVIES_PER_PAGE = 64


def generate_popular_candidates(
    ratings: DataFrame, users: DataFrame, n: int
) -> DataFrame:
    """Generate enough candidates from the most rated movies to give each user ``n`` unrated ones."""
    movie_counts = ratings.groupBy("movie_id").count()
    position = F.col("position")
    candidate_limit = F.col("count") + n
    ranked_movies = number_rows(movie_counts, [F.desc("count"), "movie_id"], "position")
    user_counts = ratings.groupBy("user_id").count().join(users, "user_id", "left_semi")
    user_counts, metrics = materialize_with_metrics(
        user_counts, reach=F.max(candidate_limit)
    )

    entry = F.struct(
        position, _candidate_struct(_POPULARITY_WEIGHT / (position + 1)).alias("offer")
    )
    top_movies = ranked_movies.filter(position < (metrics["reach"] or 0)).withColumn(
        "start", position - position % _MOVIES_PER_PAGE
    )
    pages = materialize(
        top_movies.groupBy("start").agg(
            F.sort_array(F.collect_list(entry))["offer"].alias("offers")
        )
    )
    user_pages = user_counts.withColumn(
        "start",
        F.explode(F.sequence(F.lit(0), candidate_limit - 1, F.lit(_MOVIES_PER_PAGE))),
    )
    candidates = F.slice("offers", 1, (candidate_limit - F.col("start")).cast("int"))
    return lookup_join(user_pages, pages, "start").select(
        "user_id", candidates.alias("offers")
    )


def generate_neighbour_candidates(
    ratings: DataFrame, users: DataFrame, n_neighbours: int = 10
) -> DataFrame:
    """Generate candidates from the nearest neighbours of each rated movie, scored by similarity.

    This is the item-based model of Deshpande and Karypis (2004); ``n_neighbours`` is the model size.
    """
    candidate = _candidate_struct(F.col("similarity"), "other_movie_id")
    neighbours = materialize(
        similar_movies(ratings, n_neighbours, min_common=3)
        .groupBy("movie_id")
        .agg(F.collect_list(candidate).alias("offers"))
    )
    user_ratings = lookup_join(ratings, users.select("user_id"), "user_id", "left_semi")
    return lookup_join(user_ratings, neighbours, "movie_id", probe=ratings).select(
        "user_id", "offers"
    )


def _candidate_struct(score: Column, movie_col: str = "movie_id") -> Column:
    return F.struct(F.col(movie_col).alias("movie_id"), score.alias("score"))


def select_top_unrated(candidates: DataFrame, ratings: DataFrame, n: int) -> DataFrame:
    """Return ``(user_id, place, movie_id, score)`` for each user's top ``n`` unrated movies by total score."""
    # Exclude rated movies with a score of -inf, which avoids an anti-join on the large candidate set.
    exclusions = ratings.select(
        "user_id", F.array(_candidate_struct(F.lit(-math.inf))).alias("offers")
    )
    by_user = (
        candidates.unionByName(exclusions)
        .repartition("user_id")
        .select("user_id", F.inline("offers"))
    )
    total_scores = by_user.groupBy("user_id", "movie_id").agg(
        F.sum("score").alias("score")
    )
    unrated = total_scores.filter(F.col("score") > -math.inf)
    recommendations = top_n_per_group(
        unrated, ["user_id"], [F.desc("score"), "movie_id"], n
    )
    return recommendations.select("user_id", "place", "movie_id", "score")


def hit_rate(recommendations: DataFrame, held_out: DataFrame) -> float | None:
    """Return the fraction of held-out ratings whose movie was recommended to the user, or None if none are held out."""
    joined = held_out.join(recommendations, ["user_id", "movie_id"], "left")
    return joined.agg(F.avg(F.col("place").isNotNull().cast("double"))).first()[0]
