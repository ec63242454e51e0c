"""Tests that task count scales with input size while task size stays bounded. All rows are synthetic."""

import pytest

from reelmine.jobs.loading import export_ratings_with_genres
from reelmine.operators.itemsets import MinSupport
from reelmine.operators.paths import find_shortest_paths
from reelmine.operators.rules import mine_genre_rules, recommend_by_rules
from tests.helpers import rows

N_ROWS, ROWS_PER_TASK = 16_000, 1_000


@pytest.fixture(autouse=True)
def few_partitions(setting, monkeypatch):
    """Configure the session with two shuffle partitions, far too few for the input."""
    monkeypatch.setattr("reelmine.session.ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr("reelmine.operators.skew.HOT_KEY_ROWS", ROWS_PER_TASK // 2)
    setting("spark.sql.shuffle.partitions", "2")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")


@pytest.fixture
def ratings(spark):
    return spark.range(N_ROWS).selectExpr(
        "string(id) user_id", "id % 1000 movie_id", "3D rating", "id ts"
    )


@pytest.fixture
def catalog(spark):
    return spark.range(1_000).selectExpr(
        "id movie_id", "'Title' title", "array('A', 'B') genres"
    )


def test_genre_rule_mining_has_bounded_task_size(ratings, catalog, traffic):
    actual, metrics = traffic(
        lambda: rows(mine_genre_rules(ratings, catalog, MinSupport(5)))
    )
    assert actual == [
        (1970, "A", "B", N_ROWS, 1.0, 1.0),
        (1970, "B", "A", N_ROWS, 1.0, 1.0),
    ]
    assert metrics.most_rows_received < 6 * ROWS_PER_TASK


@pytest.fixture
def recommend(spark, traffic, setting, monkeypatch):
    """Return a function that applies all pairwise rules over 40 movies to users with eight ratings and returns shuffle metrics."""
    monkeypatch.setattr(
        "reelmine.operators.rules._OFFERS_PER_TASK", 4 * ROWS_PER_TASK, raising=False
    )
    # Enough partitions for the input rows, but not for the candidate recommendations they generate.
    setting("spark.sql.shuffle.partitions", "8")
    ratings_df = spark.range(N_ROWS).selectExpr(
        "string(id DIV 8) user_id", "id % 40 movie_id"
    )
    rules_df = spark.range(40 * 40).selectExpr(
        "id DIV 40 antecedent", "id % 40 consequent", "0.5D confidence"
    )

    def run_recommendations():
        actual, metrics = traffic(
            lambda: rows(
                recommend_by_rules(
                    ratings_df, rules_df.filter("antecedent != consequent"), 1
                )
            )
        )
        assert actual == sorted(
            (str(user), 1, 0 if user % 5 else 8, 0.5, user % 5 * 8)
            for user in range(N_ROWS // 8)
        )
        return metrics

    return run_recommendations


def test_recommendation_tasks_are_sized_by_candidate_count(recommend):
    assert recommend().most_rows_received < 6 * ROWS_PER_TASK


def test_candidates_are_not_shuffled_when_rules_are_broadcast(recommend, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "10m")
    assert recommend().rows_shuffled < 2 * N_ROWS


def test_denormalized_export_has_bounded_task_size(ratings, catalog, traffic, output):
    result, metrics = traffic(
        lambda: export_ratings_with_genres(ratings, catalog, output)
    )
    assert rows(result.rows.groupBy("genre").count()) == [("A", N_ROWS), ("B", N_ROWS)]
    assert metrics.most_rows_received < 3 * ROWS_PER_TASK


def test_shortest_path_search_and_reconstruction_have_bounded_task_size(
    spark, traffic, monkeypatch
):
    monkeypatch.setattr("reelmine.operators.paths._ARCS_PER_TASK", 2 * ROWS_PER_TASK)
    tree_df = spark.range(1, N_ROWS).selectExpr("(id - 1) DIV 30 src", "id dst")
    actual, metrics = traffic(lambda: rows(find_shortest_paths(tree_df, [0])))
    descendants = [
        (0, node, 1 + (node > 30) + (node > 930), (node - 1) // 30)
        for node in range(1, N_ROWS)
    ]
    assert actual == [(0, 0, 0, None), *descendants]
    assert metrics.most_rows_received < 6 * ROWS_PER_TASK
