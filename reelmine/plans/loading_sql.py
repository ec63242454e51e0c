"""DuckDB SQL equivalents of the plans in :mod:`reelmine.plans.loading`."""

from reelmine.plans.data_sql import (
    PARSED_BASKETS,
    PARSED_CATALOG,
    PARSED_CENTROIDS,
    PARSED_EDGES,
    PARSED_POINTS,
    PARSED_RATINGS,
    PARSED_SCORES,
    STORED_CATALOG,
    STORED_EDGES,
    STORED_POINTS,
    VALID_RATINGS,
    period_sql,
    query,
)

AUDIT_INPUT_LINES = query(
    PARSED_RATINGS,
    PARSED_CATALOG,
    PARSED_SCORES,
    PARSED_BASKETS,
    PARSED_EDGES,
    PARSED_POINTS,
    PARSED_CENTROIDS,
    """
checked AS (SELECT * FROM (
    SELECT 'rating_lines' AS input_name, line_no, body, len(f) < 4 AS wrong_width, ok FROM parsed_ratings
    UNION ALL SELECT 'catalog_lines', line_no, body, len(f) < 2, ok FROM parsed_catalog
    UNION ALL SELECT 'score_lines', line_no, body, false, ok FROM parsed_scores
    UNION ALL SELECT 'basket_lines', line_no, body, false, ok FROM parsed_baskets
    UNION ALL SELECT 'edge_lines', line_no, body, len(f) < 2, ok FROM parsed_edges
    UNION ALL SELECT 'point_lines', line_no, body, len(f) <> 16, ok FROM parsed_points
    UNION ALL SELECT 'centroid_lines', line_no, body, len(f) <> 16, ok FROM parsed_centroids))""",
    """
SELECT input_name,
       CASE WHEN body = '' THEN 'empty' WHEN wrong_width THEN 'field_count'
            WHEN NOT ok THEN 'bad_value' ELSE 'ok' END AS status,
       count(*) AS n_lines, min(line_no) AS first_line_no
FROM checked GROUP BY ALL""",
)

AUDIT_STORED_ROWS = query(
    VALID_RATINGS,
    STORED_CATALOG,
    STORED_EDGES,
    STORED_POINTS,
    """
SELECT 'ratings' AS table_name, count(*) AS n_rows, (SELECT count(*) FROM valid_ratings) AS n_counted
FROM ratings
UNION ALL SELECT 'movies', count(*), (SELECT count(*) FROM stored_catalog) FROM movies
UNION ALL SELECT 'edges', count(*), (SELECT count(*) FROM stored_edges) FROM edges
UNION ALL SELECT 'points', count(*), (SELECT count(*) FROM stored_points) FROM points""",
)

AUDIT_CATALOG_GAPS = query(
    PARSED_RATINGS,
    PARSED_CATALOG,
    """
SELECT movie_id, genres IS NOT NULL AS has_genres, title IS NOT NULL AS has_title, count(*) AS n_ratings
FROM parsed_ratings LEFT JOIN delivered_catalog USING (movie_id)
WHERE ok AND (genres IS NULL OR title IS NULL) GROUP BY ALL""",
)

LOAD_RATINGS = query(
    PARSED_RATINGS,
    f"SELECT line_no, user_id, movie_id, rating, ts, {period_sql('ts')} AS period FROM parsed_ratings WHERE ok",
)

LOAD_CATALOG = query(
    PARSED_CATALOG,
    """
SELECT movie_id, title, list_aggregate(c.genres, 'string_agg', ',') AS genres,
       coalesce(len(c.genres), 0)::INT AS n_labels
FROM delivered_catalog c""",
)

LOAD_BASKETS = query(
    PARSED_BASKETS,
    """
SELECT line_no, basket_id, coalesce(array_to_string(b.movie_ids, ','), '') AS movie_ids,
       len(b.movie_ids)::INT AS n_movies, list_unique(b.movie_ids)::INT AS n_distinct
FROM parsed_baskets b WHERE ok""",
)

LOAD_EDGES = query(
    PARSED_EDGES,
    "SELECT src, dst, count(*) AS n_edges FROM delivered_edges GROUP BY ALL",
)

LOAD_POINTS = query(
    PARSED_POINTS,
    """
SELECT line_no AS point_id, unnest(range(16))::INT AS dim, unnest(features) AS coordinate
FROM parsed_points WHERE ok""",
)

UPSERT_RATINGS = query(
    VALID_RATINGS,
    PARSED_RATINGS,
    """
candidates AS (SELECT * FROM (
    SELECT user_id, movie_id, rating, ts, NULL AS line_no FROM valid_ratings
    UNION ALL SELECT user_id, movie_id, rating, ts, line_no FROM parsed_ratings WHERE ok))""",
    """
SELECT user_id, movie_id, rating, ts,
       CASE WHEN line_no IS NULL THEN 'kept'
            WHEN bool_or(line_no IS NULL) OVER (PARTITION BY user_id, movie_id) THEN 'replaced'
            ELSE 'inserted' END AS outcome
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY ts DESC, line_no DESC NULLS LAST, rating DESC) = 1""",
)

UPSERT_CATALOG = query(
    STORED_CATALOG,
    PARSED_CATALOG,
    """
merged AS (
    SELECT movie_id, s.movie_id IS NULL AS is_new, s.title AS old_title, coalesce(d.title, s.title) AS title,
           list_aggregate(s.genres, 'string_agg', ',') AS old_genres,
           list_aggregate(coalesce(d.genres, s.genres), 'string_agg', ',') AS genres
    FROM stored_catalog s FULL JOIN delivered_catalog d USING (movie_id))""",
    """
SELECT movie_id, title, genres,
       CASE WHEN is_new THEN 'inserted'
            WHEN title IS DISTINCT FROM old_title OR genres IS DISTINCT FROM old_genres THEN 'updated'
            ELSE 'kept' END AS outcome
FROM merged""",
)

REFRESH_GENRE_PERIOD_RATINGS = query(
    VALID_RATINGS,
    PARSED_RATINGS,
    STORED_CATALOG,
    f"""
SELECT genre, period, count(*) AS n_ratings, sum(added)::BIGINT AS n_added, avg(rating) AS avg_rating
FROM (SELECT movie_id, rating, period, 0 AS added FROM valid_ratings
      UNION ALL SELECT movie_id, rating, {period_sql("ts")}, 1 FROM parsed_ratings WHERE ok)
JOIN listed_labels USING (movie_id) GROUP BY ALL""",
)
