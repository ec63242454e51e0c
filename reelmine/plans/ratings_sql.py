"""DuckDB SQL reference queries for :mod:`reelmine.plans.ratings`."""

from reelmine.plans.data_sql import (
    PARSED_CATALOG,
    PARSED_RATINGS,
    PARSED_SCORES,
    STORED_CATALOG,
    VALID_RATINGS,
    period_sql,
    query,
    year_sql,
)

LINE_MEANS = """
line_means AS (
    SELECT line_no, user_id, len(scores)::INT AS n_scores, len(given)::INT AS n_rated,
           list_reduce([0::DOUBLE] || given, lambda a, b: a + b) / nullif(len(given), 0) AS mean_score, given
    FROM (SELECT *, [x FOR x IN scores IF x > 0] AS given FROM parsed_scores WHERE ok)),
line_hits AS (
    SELECT * EXCLUDE (given), len([x FOR x IN given IF x > mean_score])::INT AS n_above FROM line_means)"""

LIKED_RATINGS = """
liked_ratings AS (
    SELECT * FROM valid_ratings WHERE rating > 0 QUALIFY rating > avg(rating) OVER (PARTITION BY user_id))"""

STORED_REVIEW_COUNTS = """
review_counts AS (
    SELECT period, genre, count(*) AS n_reviews, movie_id, title
    FROM valid_ratings JOIN listed_labels USING (movie_id) GROUP BY ALL)"""

REVIEW_CHART = """
review_chart AS (
    SELECT *, row_number() OVER (
        PARTITION BY period, genre ORDER BY n_reviews DESC, title NULLS LAST, movie_id)::INT AS place
    FROM review_counts)"""

_LABELLED_LINES = f"""
labelled_lines AS (
    SELECT {period_sql("ts")} AS period, unnest(genres) AS genre, movie_id, title, rating
    FROM parsed_ratings JOIN delivered_catalog USING (movie_id) WHERE ts IS NOT NULL)"""

BUILD_BASKETS = query(
    PARSED_RATINGS,
    """
SELECT user_id, string_agg(movie_id, ',' ORDER BY movie_id) AS movie_ids, count(*) AS n_movies
FROM parsed_ratings WHERE movie_id IS NOT NULL GROUP BY user_id""",
)

ABOVE_MEAN_COUNTS = query(
    PARSED_SCORES,
    LINE_MEANS,
    "SELECT user_id, sum(n_above)::BIGINT AS n_above FROM line_hits GROUP BY user_id",
)

SCORE_LINE_MEANS = query(PARSED_SCORES, LINE_MEANS, "SELECT * FROM line_hits")

GENRE_PERIOD_RATINGS = query(
    PARSED_RATINGS,
    PARSED_CATALOG,
    _LABELLED_LINES,
    """
SELECT genre, period, avg(rating) AS avg_rating FROM labelled_lines WHERE rating IS NOT NULL GROUP BY ALL""",
)

# Los Angeles has been at UTC-8 at every year boundary since 1969, so a fixed offset is sufficient.
GENRE_PERIOD_RATINGS_LOCAL_TIME = query(
    PARSED_RATINGS,
    PARSED_CATALOG,
    """
SELECT genre, (year(epoch_ms((ts - 8 * 3600) * 1000)) // 5 * 5)::INT AS period, avg(rating) AS avg_rating
FROM (SELECT unnest(genres) AS genre, rating, ts FROM parsed_ratings JOIN delivered_catalog USING (movie_id))
WHERE rating IS NOT NULL AND ts IS NOT NULL GROUP BY ALL""",
)

COHORT_RETENTION = query(
    VALID_RATINGS,
    f"""
visits AS (
    SELECT rating_year, min(rating_year) OVER in_order AS cohort_year, lag(rating_year) OVER in_order AS previous
    FROM (SELECT DISTINCT user_id, {year_sql("ts")} AS rating_year FROM valid_ratings)
    WINDOW in_order AS (PARTITION BY user_id ORDER BY rating_year)),
grid AS (
    SELECT cohort_year, cohort_size,
           unnest(generate_series(cohort_year, (SELECT max(rating_year) FROM visits)))::INT AS rating_year
    FROM (SELECT cohort_year, count(*) AS cohort_size FROM visits WHERE previous IS NULL GROUP BY ALL))""",
    """
SELECT cohort_year, rating_year, cohort_size, count(visits.rating_year) AS n_active,
       count(*) FILTER (previous < rating_year - 1) AS n_returned, n_active / cohort_size AS retention
FROM grid LEFT JOIN visits USING (cohort_year, rating_year) GROUP BY cohort_year, rating_year, cohort_size""",
)

MOST_REVIEWED = query(
    PARSED_RATINGS,
    PARSED_CATALOG,
    _LABELLED_LINES,
    """
review_counts AS (
    SELECT period, genre, count(*) AS n_reviews, movie_id, title FROM labelled_lines GROUP BY ALL)""",
    REVIEW_CHART,
    "SELECT * EXCLUDE (place) FROM review_chart WHERE place = 1",
)

REVIEW_COUNTS = query(
    VALID_RATINGS, STORED_CATALOG, STORED_REVIEW_COUNTS, "SELECT * FROM review_counts"
)

TOP_REVIEWED_BY_GENRE = query(
    VALID_RATINGS,
    STORED_CATALOG,
    STORED_REVIEW_COUNTS,
    REVIEW_CHART,
    "SELECT period, genre, place, movie_id, title, n_reviews FROM review_chart WHERE place <= 10",
)

BEST_RATED_BY_GENRE = query(
    VALID_RATINGS,
    STORED_CATALOG,
    """
means AS (SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM valid_ratings GROUP BY ALL)""",
    """
SELECT genre, row_number() OVER (
           PARTITION BY genre ORDER BY round(avg_rating, 9) DESC, n_ratings DESC, movie_id)::INT AS place,
       movie_id, title, n_ratings, avg_rating
FROM means JOIN distinct_labels USING (movie_id) WHERE n_ratings >= 10 QUALIFY place <= 10""",
)

GENRE_TRENDS = query(
    VALID_RATINGS,
    STORED_CATALOG,
    """
shares AS (
    SELECT genre, period, count(*) AS n_ratings, avg(rating) AS avg_rating,
           count(*) / sum(count(*)) OVER (PARTITION BY period) AS rating_share
    FROM valid_ratings JOIN listed_labels USING (movie_id) GROUP BY genre, period)""",
    """
SELECT s.*, p.rating_share AS previous_share, p.avg_rating AS previous_avg
FROM shares s LEFT JOIN shares p ON p.genre = s.genre AND p.period = s.period - 5""",
)

RATINGS_WITH_GENRES = query(
    VALID_RATINGS,
    STORED_CATALOG,
    f"""
SELECT user_id, movie_id, rating, ts, c.title, genre, {year_sql("ts")} AS rating_year, period
FROM valid_ratings LEFT JOIN stored_catalog c USING (movie_id) LEFT JOIN listed_labels USING (movie_id)""",
)

USER_FAVORITE_GENRES = query(
    VALID_RATINGS,
    STORED_CATALOG,
    LIKED_RATINGS,
    """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre)::INT AS place,
       genre, count(*) AS n_liked
FROM liked_ratings JOIN distinct_labels USING (movie_id) GROUP BY user_id, genre QUALIFY place <= 3""",
)

SIMILAR_MOVIES = query(
    VALID_RATINGS,
    """
members AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS audience
    FROM (SELECT DISTINCT user_id, movie_id FROM valid_ratings)),
pairs AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS n_common,
           count(*) / sqrt(min(a.audience) * min(b.audience)) AS similarity
    FROM members a JOIN members b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL HAVING count(*) >= 3)""",
    """
SELECT movie_id, row_number() OVER (
           PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, other_movie_id)::INT AS place,
       other_movie_id, n_common, similarity
FROM pairs QUALIFY place <= 10""",
)

RATINGS_AGAINST_HISTORY = query(
    VALID_RATINGS,
    """
SELECT user_id, movie_id, rating, ts,
       count(given) OVER of_user AS user_count, avg(given) OVER of_user AS user_mean,
       count(given) OVER of_movie AS movie_count, avg(given) OVER of_movie AS movie_mean,
       coalesce(rating - user_mean > 1e-9, false) AS is_above
FROM (SELECT *, CASE WHEN rating > 0 THEN rating END AS given FROM valid_ratings)
WINDOW of_user AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       of_movie AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""",
)
