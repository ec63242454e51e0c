"""DuckDB reference queries for :mod:`reelmine.plans.clustering`."""

from reelmine.plans.data_sql import (
    PARSED_CENTROIDS,
    PARSED_POINTS,
    STORED_CATALOG,
    STORED_POINTS,
    VALID_RATINGS,
    query,
)

_L1 = " + ".join(f"abs(features[{i}] - centroid[{i}])" for i in range(1, 17))


def squared_l2(left: str, right: str, dimensions: int = 16) -> str:
    """Return SQL for the squared Euclidean distance between two lists."""
    diffs = (f"({left}[{i}] - {right}[{i}])" for i in range(1, dimensions + 1))
    return "(" + " + ".join(f"{diff} * {diff}" for diff in diffs) + ")"


def centre(aggregate: str = "avg", dimensions: int = 16) -> str:
    """Return SQL for a coordinate-wise aggregate of ``features``."""
    return (
        "["
        + ", ".join(f"{aggregate}(features[{i}])" for i in range(1, dimensions + 1))
        + "]"
    )


def starts(runs: str = "VALUES ('sampled', 2, 8)") -> str:
    """Build the ``starts`` CTE with the initial centroids of each run ``(file_name, norm, k)``."""
    return f"""{PARSED_CENTROIDS},
starts AS MATERIALIZED (
    SELECT file_name, norm, k, features AS centroid,
           (row_number() OVER (PARTITION BY file_name, norm, k ORDER BY line_no) - 1)::INT AS cluster_id
    FROM parsed_centroids JOIN ({runs}) runs(file_name, norm, k) USING (file_name)
    WHERE ok QUALIFY cluster_id < k)"""


def nearest(points: str, centroids: str) -> str:
    """Build a subquery that joins every point to its nearest centroid in each run."""
    return f"""(
    SELECT *, CASE WHEN norm = 1 THEN {_L1} ELSE {squared_l2("features", "centroid")} END AS distance
    FROM {points}, {centroids}
    QUALIFY row_number() OVER (
        PARTITION BY file_name, norm, k, point_id
        ORDER BY distance, list_dot_product(centroid, centroid), cluster_id) = 1)"""


def _clustering_history_sql(
    iterations: int,
    points: str = "stored_points",
    aggregate: str = "avg",
    until: str = "false",
) -> str:
    """Build the ``history`` CTE (centroids, sizes and costs per run and iteration) and the final ``model`` CTE."""
    active_runs = (
        f"(SELECT * FROM history WHERE iteration < {iterations} AND NOT ({until}))"
    )
    return f"""
history(file_name, norm, k, iteration, cluster_id, centroid, n_points, cost, cost_before) AS (
    SELECT file_name, norm, k, 0, cluster_id, centroid, 0::BIGINT, 0::DOUBLE, 0::DOUBLE FROM starts
    UNION ALL
    SELECT file_name, norm, k, iteration + 1, cluster_id, {centre(aggregate)}, count(*),
           sum(sum(distance)) OVER (PARTITION BY file_name, norm, k), min(cost)
    FROM {nearest(points, active_runs)} GROUP BY file_name, norm, k, iteration, cluster_id),
model AS MATERIALIZED (SELECT * FROM history QUALIFY iteration = max(iteration) OVER ())"""


def _farthest_first_step_sql(pick: int) -> str:
    return f"""
picks_{pick} AS MATERIALIZED (SELECT * FROM (FROM picks_{pick - 1} UNION ALL (
    SELECT {pick}, p.point_id, min({squared_l2("p.features", "c.features")}) AS gap, p.features
    FROM stored_points p, picks_{pick - 1} c GROUP BY p.point_id, p.features
    HAVING gap > 0 ORDER BY gap DESC, p.point_id LIMIT 1)))"""


def _user_clustering_step_sql(iteration: int) -> str:
    return f"""
tastes_{iteration} AS MATERIALIZED (
    SELECT user_id, features, min(cluster_id) AS cluster_id, arg_min(distance, cluster_id) AS distance FROM (
        SELECT *, {squared_l2("features", "centroid", 8)} AS distance
        FROM shares, (SELECT cluster_id, {centre("avg", 8)} AS centroid FROM tastes_{iteration - 1} GROUP BY 1)
        QUALIFY distance <= min(distance) OVER (PARTITION BY user_id) + 1e-12)
    GROUP BY user_id, features)"""


_COORDINATES = (
    "cluster_id, unnest(range(16))::INT AS dim, unnest(centroid) AS coordinate"
)

_DELIVERED_POINTS = f"""{PARSED_POINTS},
delivered_points AS MATERIALIZED (SELECT line_no AS point_id, features FROM parsed_points WHERE ok)"""

_EVERY_ITERATION = (
    f"SELECT iteration, {_COORDINATES}, cost FROM history WHERE iteration > 0"
)

_STANDARD_MODEL = f"""{STORED_POINTS}, {starts()}, {_clustering_history_sql(3)},
assigned AS MATERIALIZED (
    SELECT point_id, features, cluster_id, distance FROM {nearest("stored_points", "model")})"""

KMEANS_L2 = query(
    _DELIVERED_POINTS,
    starts(),
    _clustering_history_sql(3, "delivered_points"),
    _EVERY_ITERATION,
)

KMEANS_L1 = query(
    _DELIVERED_POINTS,
    starts("VALUES ('spread', 1, 8)"),
    _clustering_history_sql(3, "delivered_points"),
    _EVERY_ITERATION,
)

RESUME_KMEANS = query(
    STORED_POINTS,
    starts(),
    _clustering_history_sql(5),
    f"""
SELECT iteration, {_COORDINATES}, cost FROM (
    SELECT * REPLACE ((row_number() OVER (PARTITION BY iteration ORDER BY cluster_id) - 1)::INT AS cluster_id)
    FROM history WHERE iteration > 0)""",
)

KMEANS_CONVERGED = query(
    STORED_POINTS,
    starts("VALUES ('spread', 2, 8)"),
    _clustering_history_sql(
        50, until="iteration >= 2 AND cost >= 0.9999 * cost_before"
    ),
    f"SELECT {_COORDINATES}, n_points, iteration AS n_rounds, cost FROM model WHERE iteration > 0",
)

KMEDIANS = query(
    STORED_POINTS,
    starts("VALUES ('sampled', 1, 8)"),
    _clustering_history_sql(3, aggregate="median"),
    f"SELECT {_COORDINATES}, n_points FROM history WHERE iteration = 3",
)

KMEANS_COST_LOG = query(
    STORED_POINTS,
    starts("SELECT DISTINCT file_name, unnest([1, 2]), 8 FROM centroid_lines"),
    _clustering_history_sql(5),
    """
SELECT *, cost / nullif(first(cost) OVER (PARTITION BY file_name, norm ORDER BY iteration), 0) AS cost_ratio
FROM (SELECT file_name, norm, iteration, coalesce(min(cost), 0) AS cost
      FROM (SELECT file_name, norm, unnest([1, 2, 3, 4, 5]) AS iteration FROM starts)
      LEFT JOIN history USING (file_name, norm, iteration) GROUP BY ALL)""",
)

KMEANS_COST_BY_K = query(
    STORED_POINTS,
    "choices AS (SELECT unnest([2, 4, 8, 12, 16, 20]) AS k)",
    starts("SELECT 'sampled', 2, k FROM choices"),
    _clustering_history_sql(4),
    """
SELECT k, (count(*) FILTER (iteration = 3))::INT AS n_clusters,
       coalesce(min(cost) FILTER (iteration = 4), 0) AS cost
FROM choices LEFT JOIN history USING (k) GROUP BY k""",
)

ASSIGN_NEW_POINTS = query(
    _STANDARD_MODEL,
    _DELIVERED_POINTS,
    f"SELECT point_id AS line_no, cluster_id, distance FROM {nearest('delivered_points', 'model')}",
)

VECTOR_DISTANCES = query(
    STORED_POINTS,
    starts(),
    f"""
SELECT point_id, cluster_id, {_L1} AS l1, {squared_l2("features", "centroid")} AS squared_l2,
       list_dot_product(centroid, centroid) AS centroid_norm
FROM stored_points, starts""",
)

CLUSTER_PROFILES = query(
    _STANDARD_MODEL,
    """
SELECT cluster_id, dim, count(*) AS n_points, avg(x) AS mean_value, stddev_pop(x) AS std_value,
       min(x) AS min_value, max(x) AS max_value
FROM (SELECT cluster_id, unnest(range(16))::INT AS dim, unnest(features) AS x FROM assigned) GROUP BY ALL""",
)

CLUSTER_OUTLIERS = query(
    _STANDARD_MODEL,
    """
SELECT point_id, cluster_id, distance, avg(distance) OVER (PARTITION BY cluster_id) AS mean_distance
FROM assigned QUALIFY distance > 3 * mean_distance""",
)

CLUSTER_SILHOUETTE = query(
    _STANDARD_MODEL,
    f"""
to_clusters AS (
    SELECT p.point_id, p.cluster_id, q.cluster_id AS other_id, avg({squared_l2("p.features", "q.features")}) AS gap
    FROM assigned p LEFT JOIN assigned q ON p.point_id <> q.point_id GROUP BY ALL),
sides AS (
    SELECT point_id, cluster_id, min(gap) FILTER (other_id = cluster_id) AS a,
           min(gap) FILTER (other_id <> cluster_id) AS b
    FROM to_clusters GROUP BY ALL)""",
    """
SELECT cluster_id, count(*) AS n_points, avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS silhouette
FROM sides GROUP BY cluster_id""",
)

FARTHEST_FIRST_CENTROIDS = query(
    STORED_POINTS,
    """
picks_0 AS MATERIALIZED (
    SELECT 0 AS cluster_id, point_id, NULL::DOUBLE AS distance, features
    FROM stored_points ORDER BY point_id LIMIT 1)""",
    *map(_farthest_first_step_sql, range(1, 8)),
    "SELECT cluster_id, point_id, distance FROM picks_7",
)

USER_TASTE_CLUSTERS = query(
    VALID_RATINGS,
    STORED_CATALOG,
    f"""
labelled AS MATERIALIZED (SELECT user_id, genre FROM valid_ratings JOIN distinct_labels USING (movie_id)),
dims AS (
    SELECT genre, row_number() OVER (ORDER BY count(*) DESC, genre) - 1 AS dim
    FROM labelled GROUP BY genre QUALIFY dim < 8),
shares AS MATERIALIZED (
    SELECT user_id, [{", ".join(f"count(*) FILTER (dim = {dim}) / count(*)" for dim in range(8))}] AS features
    FROM labelled JOIN dims USING (genre) GROUP BY user_id),
tastes_0 AS (SELECT *, (list_position(features, list_max(features)) - 1)::INT AS cluster_id FROM shares)""",
    *map(_user_clustering_step_sql, range(1, 4)),
    "SELECT user_id, cluster_id, distance FROM tastes_3",
)
