"""Tests that approximate results stay within their error bounds of the exact results."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from reelmine.operators.ratings import find_heavy_hitter_movies
from reelmine.plans import clustering, graph, mining, ratings, streams
from reelmine.plans.clustering_sql import nearest, starts
from reelmine.plans.data_sql import (
    STORED_BASKETS,
    STORED_CATALOG,
    STORED_EDGES,
    STORED_POINTS,
    VALID_RATINGS,
    query,
)
from tests.compare import run_reference_sql
from tests.helpers import rows
from tests.test_graph import compute_stationary_ranks


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


def run_exact_query(data_dir, *sql_parts):
    return sorted(
        tuple(row.values())
        for row in run_reference_sql(query(*sql_parts), data_dir).to_pylist()
    )


def test_approx_genre_audience_is_within_tolerance(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        VALID_RATINGS,
        STORED_CATALOG,
        """SELECT DISTINCT genre, period, count(DISTINCT user_id) OVER (PARTITION BY genre, period) AS n,
                  count(DISTINCT user_id) OVER (PARTITION BY genre) AS n_all_time
           FROM valid_ratings JOIN listed_labels USING (movie_id)""",
    )
    estimates = rows(ratings.approx_genre_audience(spark, data_dir))
    assert [row[:2] for row in estimates] == [row[:2] for row in expected]
    assert np.array([row[2:] for row in estimates]) == pytest.approx(
        np.array([row[2:] for row in expected]), rel=0.1
    )


def test_finds_heavy_hitters_with_far_more_movies_than_counters(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    n_rows = 200_000
    inverse_threshold = 100
    true_counts = {-1: 60_000, -2: 2_000, -3: 999}
    movie_id = (
        F.when(F.col("id") < 60_000, -1)
        .when(F.col("id") < 62_000, -2)
        .when(F.col("id") < 62_999, -3)
    )
    ratings_df = (
        spark.range(n_rows)
        .orderBy(F.xxhash64("id"))
        .select(movie_id.otherwise(F.col("id")).alias("movie_id"))
    )
    heavy_hitters = find_heavy_hitter_movies(ratings_df, inverse_threshold).collect()
    assert {row.movie_id for row in heavy_hitters} == {-1, -2}
    assert all(
        abs(row.n_ratings - true_counts[row.movie_id]) <= n_rows / inverse_threshold / 2
        for row in heavy_hitters
    )
    assert {row.n_total for row in heavy_hitters} == {n_rows}


def test_approx_frequent_itemsets_counts_support_over_all_baskets(spark, data_dir):
    baskets = [
        set(movies)
        for (movies,) in run_exact_query(
            data_dir, STORED_BASKETS, "SELECT * FROM stored_baskets"
        )
    ]
    min_support = max(5, -(-len(baskets) // 200))
    bitmaps = {}
    for basket_idx, basket in enumerate(baskets):
        for movie in basket:
            bitmaps[movie] = bitmaps.get(movie, 0) | 1 << basket_idx
    frequent, expected = {(): -1}, []
    for size in (1, 2, 3):
        candidates = {
            (*prefix, item): frequent[prefix] & bitmaps[item]
            for prefix in frequent
            for item in bitmaps
            if (item,) > prefix[-1:]
        }
        frequent = {
            itemset: bitmap
            for itemset, bitmap in candidates.items()
            if bitmap.bit_count() >= min_support
        }
        expected += [
            (",".join(map(str, itemset)), size, bitmap.bit_count())
            for itemset, bitmap in frequent.items()
        ]
    assert rows(mining.approx_frequent_itemsets(spark, data_dir)) == sorted(expected)


def assert_similar_pairs(actual, movies, incidence):
    n_raters = incidence.sum(axis=1, dtype=float)
    similarities = (
        incidence.astype(np.float32)
        @ incidence.T
        / np.sqrt(np.outer(n_raters, n_raters))
    )
    expected_pairs = np.argwhere(
        np.triu(similarities * np.outer(n_raters >= 20, n_raters >= 20), 1) >= 0.2
    )
    assert [list(row[:2]) for row in actual] == movies[expected_pairs].tolist() != []
    assert [row[2] for row in actual] == pytest.approx(
        similarities[tuple(expected_pairs.T)]
    )


def test_approx_similar_movies_matches_exact_cosine_similarity(spark, data_dir):
    users, movies = zip(
        *run_exact_query(
            data_dir, VALID_RATINGS, "SELECT user_id, movie_id FROM valid_ratings"
        )
    )
    (users, user_idx), (movies, movie_idx) = np.unique(
        users, return_inverse=True
    ), np.unique(movies, return_inverse=True)
    incidence = np.zeros((len(movies), len(users)), bool)
    incidence[movie_idx, user_idx] = True
    assert_similar_pairs(
        rows(ratings.approx_similar_movies(spark, data_dir)), movies, incidence
    )


def test_approx_cluster_medians_are_between_49th_and_51st_percentiles(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        STORED_POINTS,
        starts("VALUES ('sampled', 1, 8)"),
        f"""SELECT cluster_id, dim, list(x ORDER BY x) AS sorted_values
            FROM (SELECT cluster_id, unnest(range(16)) AS dim, unnest(features) AS x
                  FROM {nearest("stored_points", "starts")}) GROUP BY ALL""",
    )
    estimates = rows(clustering.approx_cluster_medians(spark, data_dir))
    for (*key, n, estimate), (*expected_key, values) in zip(
        estimates, expected, strict=True
    ):
        assert (key, n) == (expected_key, len(values))
        assert (
            values[max(1, n * 49 // 100) - 1]
            <= estimate
            <= values[-(-n * 51 // 100) - 1]
        )


def test_streaming_centroids_cover_all_points_and_match_one_batch_iteration(
    spark, data_dir
):
    assignments = run_exact_query(
        data_dir,
        STORED_POINTS,
        starts(),
        f"SELECT cluster_id, features FROM {nearest('stored_points', 'starts')}",
    )
    labels, points = map(np.array, zip(*assignments))
    model = np.array(rows(streams.stream_learn_centroids(spark, data_dir))).reshape(
        -1, 16, 4
    )
    sizes, centroids = model[:, 0, 2], model[:, :, 3]

    def compute_cost(centres):
        return np.square(points[:, None] - centres).sum(axis=2).min(axis=1).sum()

    assert sizes.sum() == len(points)
    assert sizes @ centroids == pytest.approx(points.sum(axis=0))
    assert compute_cost(centroids) <= 1.05 * compute_cost(
        [points[labels == label].mean(axis=0) for label in set(labels)]
    )


def test_approx_top_ranked_nodes_includes_all_nodes_well_above_cutoff(spark, data_dir):
    exact_ranks = compute_stationary_ranks(
        run_exact_query(data_dir, STORED_EDGES, "SELECT * FROM stored_edges"),
        graph.DAMPING,
    )
    top_ranks = {
        node: rank
        for node, _, rank in rows(graph.approx_top_ranked_nodes(spark, data_dir))
    }
    cutoff = sorted(exact_ranks.values())[-100]
    assert (
        set()
        < {node for node, rank in exact_ranks.items() if rank > 1.25 * cutoff}
        <= top_ranks.keys()
    )
    assert top_ranks == pytest.approx(
        {node: exact_ranks[node] for node in top_ranks}, rel=0.1
    )
