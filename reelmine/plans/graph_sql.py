"""DuckDB SQL equivalents of the plans in :mod:`reelmine.plans.graph`."""

from reelmine.plans.data_sql import (
    PARSED_EDGES,
    STORED_CATALOG,
    STORED_EDGES,
    VALID_RATINGS,
    query,
)


def _pagerank_sql(
    name: str, edges: str, iterations: int, earlier: str | None = None
) -> str:
    """Build the PageRank CTE ``name (iteration, node, in_degree, rank)`` for all nodes.

    If ``earlier`` is given, warm-start from the ranks in that table.
    """
    initial_rank = (
        f"coalesce((SELECT rank FROM {earlier} e WHERE e.node = v.node), 0.2 / n)"
        if earlier
        else None
    )
    return f"""
{name}_links AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY src) AS out_degree FROM {edges}),
{name}_nodes AS MATERIALIZED (
    SELECT node, sum(is_target)::BIGINT AS in_degree, min(is_target) = 0 AS is_source,
           (SELECT count(DISTINCT src) FROM {edges})::DOUBLE AS n
    FROM (SELECT unnest([src, dst]) AS node, unnest([0, 1]) AS is_target FROM {edges}) GROUP BY node),
{name}(iteration, node, in_degree, rank) AS (
    SELECT 0, node, in_degree, {initial_rank or "is_source::INT / n"} FROM {name}_nodes v
    UNION ALL
    SELECT r.iteration + 1, r.node, r.in_degree, 0.2 / v.n + 0.8 * coalesce(f.inflow, 0)
    FROM {name} r JOIN {name}_nodes v USING (node)
    LEFT JOIN (SELECT dst, sum(rank / out_degree) AS inflow
               FROM {name} JOIN {name}_links ON src = node GROUP BY dst) f ON f.dst = r.node
    WHERE r.iteration < {iterations})"""


def _personalized_step_sql(iteration: int) -> str:
    previous_ranks = f"ranks_{iteration - 1}"
    return f"""
ranks_{iteration} AS MATERIALIZED (
    SELECT node, jump, (0.2 + 0.8 * stuck) * jump + 0.8 * coalesce(inflow, 0) AS rank
    FROM {previous_ranks}
    LEFT JOIN (SELECT dst, sum(rank / out_degree) AS inflow
               FROM {previous_ranks} JOIN links ON src = node GROUP BY dst) ON dst = node,
         (SELECT coalesce(sum(rank), 0) AS stuck FROM {previous_ranks} ANTI JOIN links ON src = node))"""


def _hits_step_sql(iteration: int) -> str:
    return f"""
authorities_{iteration} AS MATERIALIZED (
    SELECT dst AS node, sum(hub) / max(sum(hub)) OVER () AS authority
    FROM stored_edges JOIN hubs_{iteration - 1} h ON src = h.node GROUP BY dst),
hubs_{iteration} AS MATERIALIZED (
    SELECT src AS node, sum(authority) / max(sum(authority)) OVER () AS hub
    FROM stored_edges JOIN authorities_{iteration} a ON dst = a.node GROUP BY src)"""


PAGERANK = query(
    PARSED_EDGES,
    _pagerank_sql("ranks", "delivered_edges", 5),
    "SELECT node, rank FROM ranks WHERE iteration = 5 AND in_degree > 0",
)

RESUME_PAGERANK = query(
    STORED_EDGES,
    _pagerank_sql("ranks", "stored_edges", 6),
    "SELECT iteration, node, rank FROM ranks WHERE iteration > 0 AND in_degree > 0",
)

REFRESH_PAGERANK = query(
    STORED_EDGES,
    PARSED_EDGES,
    _pagerank_sql("first_run", "stored_edges", 5),
    """
old_ranks AS MATERIALIZED (SELECT node, rank FROM first_run WHERE iteration = 5 AND in_degree > 0),
merged AS MATERIALIZED (SELECT * FROM (
    FROM stored_edges ANTI JOIN delivered_edges USING (src) UNION ALL FROM delivered_edges))""",
    _pagerank_sql("ranks", "merged", 3, earlier="old_ranks"),
    """
SELECT node, o.rank AS old_rank, r.rank
FROM ranks r LEFT JOIN old_ranks o USING (node) WHERE iteration = 3 AND in_degree > 0""",
)

OUT_DEGREES = query(
    STORED_EDGES,
    "SELECT src AS node, count(*) AS out_degree FROM stored_edges GROUP BY src",
)

TRANSITION_WEIGHTS = query(
    STORED_EDGES,
    """
SELECT src, dst, count(*) AS n_edges, (sum(count(*)) OVER (PARTITION BY src))::BIGINT AS out_degree,
       n_edges / out_degree AS weight
FROM stored_edges GROUP BY src, dst""",
)

MOVIE_PAGERANK = query(
    VALID_RATINGS,
    STORED_CATALOG,
    """
moves AS MATERIALIZED (
    SELECT lag(movie_id) OVER (PARTITION BY user_id ORDER BY ts, movie_id) AS src, movie_id AS dst
    FROM valid_ratings QUALIFY src <> dst)""",
    _pagerank_sql("ranks", "moves", 5),
    """
SELECT node AS movie_id, title, in_degree, rank
FROM ranks LEFT JOIN stored_catalog c ON c.movie_id = node WHERE iteration = 5 AND in_degree > 0""",
)

PAGERANK_ROUND_CHANGES = query(
    STORED_EDGES,
    _pagerank_sql("ranks", "stored_edges", 10),
    """
SELECT iteration, sum(rank) AS total_rank, sum(change) AS total_change, max(change) AS max_change
FROM (SELECT *, abs(rank - lag(rank) OVER (PARTITION BY node ORDER BY iteration)) AS change FROM ranks)
WHERE iteration > 0 GROUP BY iteration""",
)

PERSONALIZED_PAGERANK = query(
    STORED_EDGES,
    """
links AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY src) AS out_degree FROM stored_edges),
trusted_nodes AS (
    SELECT node FROM nodes LEFT JOIN stored_edges ON dst = node
    GROUP BY node ORDER BY count(DISTINCT src) DESC, node LIMIT 10),
ranks_0 AS MATERIALIZED (
    SELECT node, jump, jump AS rank FROM (
        SELECT node, (node IN (FROM trusted_nodes))::INT / (SELECT count(*) FROM trusted_nodes) AS jump
        FROM nodes))""",
    *map(_personalized_step_sql, range(1, 11)),
    "SELECT node, jump > 0 AS is_trusted, rank FROM ranks_10",
)

HUBS_AND_AUTHORITIES = query(
    STORED_EDGES,
    "hubs_0 AS (SELECT node, 1::DOUBLE AS hub FROM nodes)",
    *map(_hits_step_sql, range(1, 6)),
    """
SELECT node, coalesce(hub, 0) AS hub, coalesce(authority, 0) AS authority
FROM nodes LEFT JOIN hubs_5 USING (node) LEFT JOIN authorities_5 USING (node)""",
)

GRAPH_COMPONENTS = query(
    STORED_EDGES,
    """
neighbours AS MATERIALIZED (
    SELECT DISTINCT unnest([src, dst, src, dst]) AS node, unnest([dst, src, src, dst]) AS other
    FROM stored_edges),
spread(node, component) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT other, min(component) FROM spread JOIN neighbours USING (node) WHERE component < other GROUP BY other)""",
    """
SELECT *, count(*) OVER (PARTITION BY component) AS n_nodes
FROM (SELECT node, min(component) AS component FROM spread GROUP BY node)""",
)

LINK_TRIANGLES = query(
    STORED_EDGES,
    """
links AS MATERIALIZED (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM stored_edges WHERE a < b),
degrees AS (SELECT node, count(*) AS degree FROM (SELECT unnest([a, b]) AS node FROM links) GROUP BY node),
corners AS (
    SELECT unnest([x.a, x.b, y.b]) AS node
    FROM links x JOIN links y ON y.a = x.b JOIN links z ON z.a = x.a AND z.b = y.b),
counts AS (SELECT node, count(*) AS n FROM corners GROUP BY node)""",
    """
SELECT node, coalesce(degree, 0) AS degree, coalesce(n, 0) AS n_triangles,
       coalesce(n / (degree * (degree - 1) / 2), 0) AS clustering_coefficient
FROM nodes LEFT JOIN degrees USING (node) LEFT JOIN counts USING (node)""",
)

SHORTEST_LINK_PATHS = query(
    STORED_EDGES,
    """
origins AS (
    SELECT node FROM nodes LEFT JOIN stored_edges ON dst = node
    GROUP BY node ORDER BY count(DISTINCT src) DESC, node LIMIT 10),
reached(origin, node, hops, previous_node) USING KEY (origin, node) AS (
    SELECT node, node, 0, NULL::BIGINT FROM origins
    UNION ALL
    SELECT r.origin, dst, min(r.hops) + 1, min(src) FROM reached r JOIN stored_edges ON src = r.node
    ANTI JOIN recurring.reached known ON known.origin = r.origin AND known.node = dst
    GROUP BY r.origin, dst)""",
    "SELECT * FROM reached",
)
