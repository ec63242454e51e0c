"""DuckDB SQL reference queries that compute the final results of :mod:`reelmine.plans.streams` in one batch."""

from reelmine.plans.clustering_sql import centre, nearest, squared_l2, starts
from reelmine.plans.data_sql import (
    PARSED_EDGES,
    PARSED_RATINGS,
    PARSED_SCORES,
    STORED_BASKETS,
    STORED_CATALOG,
    STORED_POINTS,
    VALID_RATINGS,
    period_sql,
    query,
)
from reelmine.plans.mining_sql import mined
from reelmine.plans.ratings_sql import LINE_MEANS, REVIEW_CHART, STORED_REVIEW_COUNTS

_BASKET = (
    "string_agg(movie_id, ',' ORDER BY movie_id) AS movie_ids, count(*) AS n_movies"
)

STREAM_INGEST_RATINGS = query(
    PARSED_RATINGS,
    f"SELECT DISTINCT user_id, movie_id, rating, ts, {period_sql('ts')} AS period FROM parsed_ratings WHERE ok",
)

STREAM_GENRE_PERIOD_RATINGS = query(
    VALID_RATINGS,
    STORED_CATALOG,
    """
SELECT genre, period, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM valid_ratings JOIN listed_labels USING (movie_id) GROUP BY ALL""",
)

STREAM_MOST_REVIEWED = query(
    VALID_RATINGS,
    STORED_CATALOG,
    STORED_REVIEW_COUNTS,
    REVIEW_CHART,
    "SELECT * EXCLUDE (place) FROM review_chart WHERE place = 1",
)

STREAM_TRENDING_MOVIES = query(
    VALID_RATINGS,
    """
windowed AS (SELECT *, (ts // 604800 - unnest(range(4))) * 604800 AS window_start FROM valid_ratings)""",
    """
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, movie_id)::INT AS place,
       movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM windowed GROUP BY window_start, movie_id QUALIFY place <= 5""",
)

STREAM_ABOVE_MEAN_COUNTS = query(
    PARSED_SCORES,
    LINE_MEANS,
    "SELECT user_id, count(*) AS n_lines, sum(n_above)::BIGINT AS n_above FROM line_hits GROUP BY user_id",
)

STREAM_USER_BASKETS = f"""
SELECT user_id, {_BASKET} FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY user_id"""

STREAM_SESSION_BASKETS = query(
    VALID_RATINGS,
    """
paused AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800 AS opens FROM valid_ratings),
sittings AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS sitting FROM paused)""",
    f"""
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, {_BASKET} FROM sittings GROUP BY user_id, sitting""",
)

STREAM_ASSOCIATION_RULES = query(
    STORED_BASKETS,
    mined("b", "stored_baskets", 2),
    "SELECT antecedent, consequent, pair_support, confidence FROM b_rules",
)

STREAM_NODE_DEGREES = query(
    PARSED_EDGES,
    """
SELECT node, sum(1 - is_target)::BIGINT AS out_degree, sum(is_target)::BIGINT AS in_degree
FROM (SELECT unnest([src, dst]) AS node, unnest([0, 1]) AS is_target FROM delivered_edges) GROUP BY node""",
)

STREAM_CLUSTER_DRIFT = query(
    STORED_POINTS,
    starts(),
    f"""
SELECT cluster_id, n_points, cost, {squared_l2("centroid", "mean")} AS drift FROM (
    SELECT cluster_id, centroid, count(*) AS n_points, sum(distance) AS cost, {centre()} AS mean
    FROM {nearest("stored_points", "starts")} GROUP BY cluster_id, centroid)""",
)
