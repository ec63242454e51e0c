"""DuckDB SQL equivalents of the plans in :mod:`reelmine.plans.mining`."""

from reelmine.plans.data_sql import (
    PARSED_BASKETS,
    PARSED_RATINGS,
    STORED_BASKETS,
    STORED_CATALOG,
    VALID_RATINGS,
    query,
)
from reelmine.plans.ratings_sql import LIKED_RATINGS


def mined(name: str, baskets: str, max_size: int | None, one_in: int = 500) -> str:
    """Build the CTEs that mine ``baskets``: ``<name>_minimum``, ``_members``, ``_movies``, ``_sets`` and ``_rules``."""
    size_predicate = f"AND len(s.ids) < {max_size}" if max_size else ""
    return f"""
{name}_minimum AS MATERIALIZED (
    SELECT count(*) AS n_baskets, greatest(5, ceil(count(*) / {one_in})) AS minimum FROM {baskets}),
{name}_listed AS MATERIALIZED (
    SELECT basket, unnest(movie_ids) AS movie_id
    FROM (SELECT row_number() OVER () AS basket, movie_ids FROM {baskets})),
{name}_members AS MATERIALIZED (SELECT DISTINCT * FROM {name}_listed),
{name}_movies AS MATERIALIZED (SELECT movie_id, count(*) AS support FROM {name}_listed GROUP BY ALL),
{name}_frequent AS MATERIALIZED (
    SELECT * FROM {name}_members JOIN {name}_movies USING (movie_id), {name}_minimum WHERE support >= minimum),
{name}_grown(basket, ids, support) AS (
    SELECT basket, [movie_id], support FROM {name}_frequent
    UNION ALL
    SELECT s.basket, s.ids || [m.movie_id], count(*) OVER (PARTITION BY s.ids, m.movie_id) AS n
    FROM {name}_grown s JOIN {name}_frequent m ON m.basket = s.basket AND m.movie_id > s.ids[-1] {size_predicate}
    QUALIFY n >= m.minimum),
{name}_sets AS MATERIALIZED (SELECT DISTINCT ids, support FROM {name}_grown),
{name}_rules AS (
    SELECT antecedent, consequent, p.support AS pair_support, a.support AS antecedent_support,
           p.support / a.support AS confidence, p.support / a.support * n_baskets / c.support AS lift
    FROM (SELECT unnest(ids) AS antecedent, unnest(list_reverse(ids)) AS consequent, support
          FROM {name}_sets WHERE len(ids) = 2) p
    JOIN {name}_movies a ON a.movie_id = antecedent JOIN {name}_movies c ON c.movie_id = consequent,
         {name}_minimum)"""


def _support_counts_sql(name: str, candidates: str, basket_items: str) -> str:
    """Build the CTE ``name (ids, support)``, counting the baskets in ``basket_items`` that contain each candidate.

    Candidates with zero support are omitted.
    """
    return f"""
{name} AS (
    SELECT ids, count(*) AS support FROM (
        SELECT ids FROM (SELECT ids, unnest(ids) AS movie_id FROM {candidates}) JOIN {basket_items} USING (movie_id)
        GROUP BY ids, basket HAVING count(*) = len(ids))
    GROUP BY ids)"""


_SETS_AS_TEXT = "SELECT array_to_string(ids, ',') AS movie_ids, len(ids)::INT AS size, support FROM b_sets"

_DISTINCT_BASKETS = "distinct_baskets AS (SELECT list_distinct(movie_ids) AS movie_ids FROM stored_baskets)"

FREQUENT_ITEMSETS = query(
    PARSED_BASKETS, mined("b", "delivered_baskets", 3), _SETS_AS_TEXT
)

ASSOCIATION_RULES = query(
    PARSED_BASKETS,
    mined("b", "delivered_baskets", 2),
    "SELECT antecedent, consequent, confidence FROM b_rules",
)

RATINGS_TO_RULES = query(
    PARSED_RATINGS,
    """
user_baskets AS (
    SELECT list(movie_id) AS movie_ids FROM parsed_ratings WHERE movie_id IS NOT NULL GROUP BY user_id)""",
    mined("b", "user_baskets", 2),
    "SELECT * EXCLUDE (lift) FROM b_rules",
)

RESUME_FREQUENT_ITEMSETS = query(
    STORED_BASKETS, mined("b", "stored_baskets", 5), _SETS_AS_TEXT
)

REFRESH_FREQUENT_ITEMSETS = query(
    STORED_BASKETS,
    PARSED_BASKETS,
    "all_baskets AS (SELECT * FROM (FROM stored_baskets UNION ALL FROM delivered_baskets))",
    mined("b", "stored_baskets", 3),
    mined("a", "all_baskets", 3),
    """
either AS (
    SELECT ids, CASE WHEN b.ids IS NULL THEN 'entered' WHEN a.ids IS NULL THEN 'left' ELSE 'stayed' END AS outcome
    FROM b_sets b FULL JOIN a_sets a USING (ids))""",
    _support_counts_sql("b_held", "either", "b_members"),
    _support_counts_sql("a_held", "either", "a_members"),
    """
SELECT array_to_string(ids, ',') AS movie_ids, coalesce(bm.support, b.support, 0) AS support_before,
       coalesce(am.support, a.support, 0) AS support_after, outcome
FROM either LEFT JOIN b_held b USING (ids) LEFT JOIN a_held a USING (ids)
LEFT JOIN b_movies bm ON ids = [bm.movie_id] LEFT JOIN a_movies am ON ids = [am.movie_id]""",
)

FREQUENT_MOVIES = query(
    STORED_BASKETS,
    mined("b", "stored_baskets", 1),
    "SELECT ids[1] AS movie_id, support FROM b_sets",
)

CANDIDATE_SUPPORTS = query(
    STORED_BASKETS,
    mined("b", "stored_baskets", 2, one_in=100),
    """
candidates AS (
    SELECT s.ids || m.ids AS ids FROM b_sets s JOIN b_sets m ON len(m.ids) = 1 AND m.ids[1] > s.ids[-1])""",
    _support_counts_sql("held", "candidates", "b_members"),
    """
SELECT array_to_string(ids, ',') AS movie_ids, len(ids)::INT AS size, coalesce(held.support, 0) AS support,
       coalesce(held.support, 0) >= minimum AS is_frequent
FROM candidates LEFT JOIN held USING (ids), b_minimum""",
)

CLOSED_ITEMSETS = query(
    STORED_BASKETS,
    _DISTINCT_BASKETS,
    mined("b", "distinct_baskets", None),
    """
SELECT array_to_string(s.ids, ',') AS movie_ids, len(s.ids)::INT AS size, s.support,
       count(t.ids) = 0 AS is_maximal
FROM b_sets s LEFT JOIN b_sets t ON len(t.ids) > len(s.ids) AND list_has_all(t.ids, s.ids)
GROUP BY s.ids, s.support HAVING max(t.support) IS DISTINCT FROM s.support""",
)

MULTI_ITEM_RULES = query(
    STORED_BASKETS,
    _DISTINCT_BASKETS,
    mined("b", "distinct_baskets", 4),
    """
splits AS (
    SELECT [x FOR x IN ids IF x <> consequent] AS rest, consequent, support
    FROM (SELECT *, unnest(ids) AS consequent FROM b_sets))""",
    """
SELECT array_to_string(rest, ',') AS antecedent, consequent, s.support, s.support / a.support AS confidence,
       s.support / a.support * n_baskets / c.support AS lift
FROM splits s JOIN b_sets a ON a.ids = rest JOIN b_movies c ON c.movie_id = consequent, b_minimum
WHERE 2 * s.support >= a.support""",
)

RULE_HOLDOUT_CHECK = query(
    STORED_BASKETS,
    PARSED_BASKETS,
    mined("b", "stored_baskets", 2),
    mined("d", "delivered_baskets", 1),
    _support_counts_sql("held", "b_sets", "d_members"),
    """
SELECT antecedent, consequent, confidence, coalesce(held.support, 0) AS new_pair_support,
       coalesce(m.support, 0) AS new_antecedent_support, coalesce(held.support, 0) / m.support AS new_confidence
FROM b_rules LEFT JOIN held ON ids = list_sort([antecedent, consequent])
LEFT JOIN d_movies m ON m.movie_id = antecedent""",
)

LIKED_MOVIE_RULES = query(
    VALID_RATINGS,
    STORED_CATALOG,
    LIKED_RATINGS,
    "liked_baskets AS (SELECT list(DISTINCT movie_id) AS movie_ids FROM liked_ratings GROUP BY user_id)",
    mined("b", "liked_baskets", 2),
    """
SELECT antecedent, consequent, a.title AS antecedent_title, c.title AS consequent_title,
       pair_support, confidence, lift
FROM b_rules LEFT JOIN stored_catalog a ON a.movie_id = antecedent
LEFT JOIN stored_catalog c ON c.movie_id = consequent""",
)

RULE_RECOMMENDATIONS = query(
    VALID_RATINGS,
    "user_baskets AS (SELECT list(movie_id) AS movie_ids FROM valid_ratings GROUP BY user_id)",
    mined("b", "user_baskets", 2),
    """
offers AS (
    SELECT user_id, consequent AS movie_id, confidence, antecedent AS because_of
    FROM valid_ratings r JOIN b_rules ON antecedent = r.movie_id
    QUALIFY row_number() OVER (PARTITION BY user_id, consequent ORDER BY confidence DESC, antecedent) = 1)""",
    """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY confidence DESC, movie_id)::INT AS place,
       movie_id, confidence, because_of
FROM offers ANTI JOIN valid_ratings USING (user_id, movie_id) QUALIFY place <= 5""",
)

GENRE_RULES_BY_PERIOD = query(
    VALID_RATINGS,
    STORED_CATALOG,
    """
members AS (
    SELECT *, count(*) OVER (PARTITION BY period, genre) AS support,
           count(DISTINCT user_id) OVER (PARTITION BY period) AS n_baskets
    FROM (SELECT DISTINCT period, user_id, genre FROM valid_ratings JOIN listed_labels USING (movie_id)))""",
    """
SELECT period, a.genre AS antecedent, c.genre AS consequent, count(*) AS pair_support,
       count(*) / a.support AS confidence, count(*) / a.support * a.n_baskets / c.support AS lift
FROM members a JOIN members c USING (period, user_id) WHERE a.genre <> c.genre
GROUP BY period, a.genre, c.genre, a.support, c.support, a.n_baskets
HAVING count(*) >= greatest(5, ceil(a.n_baskets / 100))""",
)
