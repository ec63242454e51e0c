"""User preferences, measured against each user's mean rating so that strict and generous raters are comparable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.functions.scores import count_above, positive_scores, sequential_mean
from reelmine.operators.catalog import with_genres, deduplicate_genres
from reelmine.operators.ranking import top_n_per_group
from reelmine.operators.skew import lookup_join


def with_line_means(score_lines: DataFrame) -> DataFrame:
    """Add ``n_scores``, ``n_rated``, ``mean_score`` and ``n_above`` to each line of ``scores``."""
    rated_scores = F.col("_given")
    return (
        score_lines.withColumn("_given", positive_scores(F.col("scores")))
        .withColumns(
            {
                "n_scores": F.size("scores"),
                "n_rated": F.size(rated_scores),
                "mean_score": sequential_mean(rated_scores),
            }
        )
        .withColumn("n_above", count_above(rated_scores, F.col("mean_score")))
        .drop("_given")
    )


def count_scores_above_mean(score_lines: DataFrame) -> DataFrame:
    """Return ``(user_id, n_lines, n_above)``. Means are computed per line, never across a user's lines."""
    return (
        with_line_means(score_lines)
        .groupBy("user_id")
        .agg(F.count("*").alias("n_lines"), F.sum("n_above").alias("n_above"))
    )


def filter_liked_ratings(ratings: DataFrame) -> DataFrame:
    """Return ``(user_id, movie_id)`` for every rating strictly above the mean of that user's positive ratings."""
    positive_ratings = ratings.filter(F.col("rating") > 0).select(
        "user_id", "movie_id", "rating"
    )
    user_means = positive_ratings.groupBy("user_id").agg(
        F.avg("rating").alias("user_mean")
    )
    liked_ratings = lookup_join(positive_ratings, user_means, "user_id").filter(
        F.col("rating") > F.col("user_mean")
    )
    return liked_ratings.select("user_id", "movie_id")


def get_favorite_genres(ratings: DataFrame, catalog: DataFrame, n: int) -> DataFrame:
    """Return each user's ``n`` genres with the most liked ratings, breaking ties by genre name."""
    movie_genres = deduplicate_genres(catalog.select("movie_id", "genres"))
    likes = with_genres(filter_liked_ratings(ratings), movie_genres, probe=ratings)
    counts = likes.groupBy("user_id", "genre").agg(F.count("*").alias("n_liked"))
    favorites = top_n_per_group(counts, ["user_id"], [F.desc("n_liked"), "genre"], n)
    return favorites.select("user_id", "place", "genre", "n_liked")
