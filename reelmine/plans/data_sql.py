"""Shared DuckDB SQL fragments for the plans: raw line parsing and row validation.

Each constant holds comma-separated common table expressions (CTEs) over views named after the data folder's tables.
"""


def query(*parts: str) -> str:
    """Build a statement from CTEs followed by a final SELECT."""
    return f"WITH RECURSIVE {','.join(parts[:-1])}\n{parts[-1]}"


def integer_sql(expr: str) -> str:
    """Return SQL that parses an integer field, yielding null if it is invalid."""
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]{{1,18}}') THEN try_cast({expr} AS BIGINT) END)"


def number_sql(expr: str) -> str:
    """Return SQL that parses a finite decimal field with optional padding, yielding null if it is invalid."""
    value = f"try_cast(trim({expr}, ' ' || chr(9)) AS DOUBLE)"
    pattern = r"[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*"
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({value}) THEN {value} END)"


def year_sql(epoch_seconds: str) -> str:
    """Return SQL that extracts the UTC year from epoch seconds."""
    return f"year(DATE '1970-01-01' + ({epoch_seconds} // 86400)::INT)::INT"


def period_sql(epoch_seconds: str) -> str:
    """Return SQL that maps epoch seconds to the first year of their five-year period."""
    return f"({year_sql(epoch_seconds)} // 5 * 5)"


def _trim_labels_sql(labels: str) -> str:
    trim_expr = r"regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    return f"[{trim_expr} FOR x IN {labels} IF x IS NOT NULL]"


def _split_fields_sql(table: str) -> str:
    return f"(SELECT *, rtrim(line, ',') AS body, string_split(rtrim(line, ','), ',') AS f FROM {table})"


def _parse_vectors_sql(name: str, table: str) -> str:
    return f"""
{name} AS (
    SELECT *, [{number_sql("x")} FOR x IN f] AS features, len(f) = 16 AND list_count(features) = 16 AS ok
    FROM {_split_fields_sql(table)})"""


PARSED_RATINGS = f"""
parsed_ratings AS (
    SELECT *, f[1] AS user_id, {integer_sql("f[2]")} AS movie_id, {number_sql("f[3]")} AS rating,
           CASE WHEN {integer_sql("f[4]")} BETWEEN 0 AND 253402300799 THEN {integer_sql("f[4]")} END AS ts,
           user_id <> '' AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL AS ok
    FROM {_split_fields_sql("rating_lines")})"""

PARSED_CATALOG = f"""
parsed_catalog AS (
    SELECT *, {integer_sql("f[1]")} AS movie_id,
           kind IN ('genres', 'titles') AND len(f) >= 2 AND movie_id IS NOT NULL AS ok
    FROM {_split_fields_sql("catalog_lines")}),
delivered_catalog AS (
    SELECT movie_id,
           arg_max(array_to_string(f[2:], ','), line_no) FILTER (kind = 'titles') AS title,
           arg_max({_trim_labels_sql("f[2:]")}, line_no) FILTER (kind = 'genres') AS genres
    FROM parsed_catalog WHERE ok GROUP BY movie_id)"""

PARSED_SCORES = f"""
parsed_scores AS (
    SELECT *, f[1] AS user_id,
           [CASE WHEN trim(x, ' ' || chr(9)) = 'NaN' THEN 0 ELSE {number_sql("x")} END FOR x IN f[2:]] AS scores,
           body <> '' AND list_count(scores) = len(scores) AS ok
    FROM {_split_fields_sql("score_lines")})"""

PARSED_BASKETS = f"""
parsed_baskets AS (
    SELECT *, f[1] AS basket_id, [{integer_sql("x")} FOR x IN f[2:]] AS movie_ids,
           body <> '' AND list_count(movie_ids) = len(movie_ids) AS ok
    FROM {_split_fields_sql("basket_lines")}),
delivered_baskets AS (SELECT movie_ids FROM parsed_baskets WHERE ok)"""

PARSED_EDGES = rf"""
parsed_edges AS (
    SELECT *, trim(line, ' ' || chr(9)) AS body, regexp_extract_all(line, '[^ \t]+') AS f,
           {integer_sql("f[1]")} AS src, {integer_sql("f[2]")} AS dst, src IS NOT NULL AND dst IS NOT NULL AS ok
    FROM edge_lines),
delivered_edges AS MATERIALIZED (SELECT src, dst FROM parsed_edges WHERE ok)"""

PARSED_POINTS = _parse_vectors_sql("parsed_points", "point_lines")

PARSED_CENTROIDS = _parse_vectors_sql("parsed_centroids", "centroid_lines")

VALID_RATINGS = f"""
valid_ratings AS MATERIALIZED (
    SELECT user_id, movie_id, rating, ts, {period_sql("ts")} AS period FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
      AND ts BETWEEN 0 AND 253402300799)"""

STORED_CATALOG = f"""
stored_catalog AS (
    SELECT movie_id, title, {_trim_labels_sql("genres")} AS genres FROM movies WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY entry_no DESC) = 1),
listed_labels AS (SELECT movie_id, title, unnest(genres) AS genre FROM stored_catalog),
distinct_labels AS (SELECT DISTINCT * FROM listed_labels)"""

STORED_BASKETS = """
stored_baskets AS (SELECT coalesce([x FOR x IN movie_ids IF x IS NOT NULL], []) AS movie_ids FROM baskets)"""

STORED_EDGES = """
stored_edges AS MATERIALIZED (SELECT src, dst FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL),
nodes AS MATERIALIZED (SELECT DISTINCT unnest([src, dst]) AS node FROM stored_edges)"""

STORED_POINTS = """
stored_points AS MATERIALIZED (
    SELECT point_id, features FROM points
    WHERE len(features) = 16 AND len([x FOR x IN features IF isfinite(x)]) = 16)"""
