"""Reports on ratings, genres and users."""

from pyspark.sql import DataFrame, SparkSession

from reelmine.jobs import loading, reports
from reelmine.operators import cohorts, genres, history, preferences, similarity
from reelmine.operators.ratings import find_heavy_hitter_movies
from reelmine.plans.data import DataFolder, log_and_get_rows, format_movie_ids
from reelmine.sources.scratch import new_scratch_location


def build_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one basket per user from the raw ratings, as input for basket mining."""
    baskets = reports.build_baskets(
        DataFolder(spark, data_dir).table("rating_lines"), new_scratch_location(spark)
    )
    return format_movie_ids(log_and_get_rows(baskets), "n_movies", "bigint")


def above_mean_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's raw scores that exceed the mean of their input line."""
    lines = DataFolder(spark, data_dir).table("score_lines")
    return log_and_get_rows(
        reports.write_above_mean_counts(lines, new_scratch_location(spark))
    )


def score_line_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each line's positive scores and the number of scores above it."""
    lines = DataFolder(spark, data_dir).table("score_lines")
    return log_and_get_rows(
        reports.score_line_means(lines, new_scratch_location(spark))
    )


def _compute_genre_means(data: DataFolder, time_zone: str) -> DataFrame:
    genre_lines = data.table("catalog_lines").filter("kind != 'titles'")
    output = new_scratch_location(data.spark)
    return log_and_get_rows(
        reports.write_genre_period_ratings(
            data.table("rating_lines"), genre_lines, output, time_zone
        )
    )


def genre_period_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the raw ratings by genre and five-year period."""
    return _compute_genre_means(DataFolder(spark, data_dir), "UTC")


def genre_period_ratings_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the raw ratings by genre and five-year period, using Los Angeles time for year boundaries."""
    return _compute_genre_means(DataFolder(spark, data_dir), "America/Los_Angeles")


def most_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie with the most raw ratings, including its title, per five-year period and genre."""
    data = DataFolder(spark, data_dir)
    report = reports.write_most_reviewed(
        data.table("rating_lines"),
        data.table("catalog_lines"),
        new_scratch_location(spark),
    )
    return log_and_get_rows(report)


def review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored ratings by movie, period and genre, as input for the rankings."""
    data = DataFolder(spark, data_dir)
    return genres.count_reviews(
        genres.aggregate_movie_period_totals(data.ratings()), data.catalog()
    )


def top_reviewed_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by rating count for each period and genre."""
    ranked = genres.get_top_reviewed(review_counts(spark, data_dir), 10)
    return ranked.select("period", "genre", "place", "movie_id", "title", "n_reviews")


def best_rated_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by mean rating in each genre, among those with at least ten ratings."""
    data = DataFolder(spark, data_dir)
    return genres.get_top_rated(data.ratings(), data.catalog(), n=10, min_ratings=10)


def genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each genre's rating share and mean rating with the previous period."""
    data = DataFolder(spark, data_dir)
    totals = genres.aggregate_movie_period_totals(data.ratings())
    return genres.genre_trends(
        genres.aggregate_genre_period_ratings(totals, data.catalog())
    )


def ratings_with_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a denormalized table of stored ratings with title, genre, year and period."""
    data = DataFolder(spark, data_dir)
    return log_and_get_rows(
        loading.export_ratings_with_genres(
            data.ratings(), data.catalog(), new_scratch_location(spark)
        )
    )


def user_favorite_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three genres by number of ratings above that user's mean."""
    data = DataFolder(spark, data_dir)
    return preferences.get_favorite_genres(data.ratings(), data.catalog(), 3)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and reactivated users per cohort and year, with cohorts defined by first rating year."""
    return cohorts.cohort_retention(DataFolder(spark, data_dir).ratings())


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten most similar movies by audience overlap, requiring at least three shared users."""
    audiences = similarity.audiences(DataFolder(spark, data_dir).ratings())
    return similarity.similar_movies(audiences, n=10, min_common=3)


def approx_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs with similarity >= 0.2 among movies with at least 20 users, without an all-pairs comparison."""
    audiences = similarity.audiences(DataFolder(spark, data_dir).ratings())
    return similarity.similar_pairs(audiences, threshold=0.2, min_audience=20)


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated each genre, per period and overall."""
    data = DataFolder(spark, data_dir)
    return genres.estimate_audiences(data.ratings(), data.catalog())


def approx_heavy_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter movies at a threshold of 0.1% of all rating rows, with estimated counts."""
    return find_heavy_hitter_movies(
        DataFolder(spark, data_dir).table("ratings"), one_in=1_000
    )


def ratings_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add point-in-time user and movie means to each rating, using only earlier ratings."""
    return history.with_history(DataFolder(spark, data_dir).ratings())
