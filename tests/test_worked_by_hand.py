"""Tests for named queries on small synthetic tables with hand-computed expected results."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmine.plans.data import SCHEMAS
from reelmine.plans.index import get_plans_by_name
from tests.helpers import rows

YEAR_SECONDS = 366 * 86_400
MOVIES = [(1, 1, "One", ["A"]), (2, 2, "Two", ["B"]), (3, 3, None, ["C"])]


def make_ratings(users, *movies):
    """Build ratings of the movies, in the given order, for each single-character user ID in `users`."""
    return [(user, movie, 3.0, ts) for user in users for ts, movie in enumerate(movies)]


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query_name, expected, **tables):
        for table_name, records in {"movies": MOVIES, **tables}.items():
            schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
            arrow_table = pa.Table.from_pylist(
                [dict(zip(schema.names, record)) for record in records], schema
            )
            pq.write_table(arrow_table, tmp_path / f"{table_name}.parquet")
        assert rows(get_plans_by_name()[query_name](spark, tmp_path)) == [
            pytest.approx(row) for row in expected
        ]

    return assert_query_result


def test_similar_movies(check):
    similarity = 3 / 12**0.5
    expected = [
        (1, 1, 2, 3, similarity),
        (1, 2, 3, 3, similarity),
        (2, 1, 3, 3, 1),
        (2, 2, 1, 3, similarity),
    ]
    expected += [(3, 1, 2, 3, 1), (3, 2, 1, 3, similarity)]
    check(
        "similar_movies",
        expected,
        ratings=make_ratings("abc", 1, 2, 3) + make_ratings("d", 1, 1, 4),
    )


def test_rule_recommendations(check):
    ratings = (
        make_ratings("abcde", 1, 2)
        + make_ratings("x", 1, 1)
        + make_ratings("y", 2)
        + make_ratings("z", 3)
    )
    check(
        "rule_recommendations",
        [("x", 1, 2, 5 / 7, 1), ("y", 1, 1, 5 / 6, 2)],
        ratings=ratings,
    )


def test_movie_pagerank(check):
    expected = [(1, "One", 1, 0.2888), (2, "Two", 1, 0.21552), (3, None, 1, 0.21552)]
    check(
        "movie_pagerank",
        expected,
        ratings=make_ratings("a", 1, 2, 2, 1) + make_ratings("b", 1, 3),
    )


def test_personalized_pagerank(check):
    # Dangling node 1 gets a tenth of the teleported rank: r' = (0.2 + 0.8 r) / 10. The self-loop nodes share the rest.
    dangling_rank = 1 / 46 + (0.1 - 1 / 46) * 0.08**10
    expected = [
        (0, False, 0),
        (1, True, dangling_rank),
        *((node, True, (1 - dangling_rank) / 9) for node in range(2, 11)),
    ]
    check(
        "personalized_pagerank",
        expected,
        edges=[(0, 1), *((node, node) for node in range(2, 11))],
    )


def test_hubs_and_authorities(check):
    # The scores are ratios of consecutive Fibonacci numbers.
    expected = [(1, 1, 0), (2, 89 / 144, 0), (3, 0, 1), (4, 0, 55 / 89)]
    check("hubs_and_authorities", expected, edges=[(1, 3), (1, 4), (2, 3)])


def test_genre_rules_by_period(check):
    ratings = [
        *make_ratings("abcde", 1, 2),
        *make_ratings("f", 1),
        ("f", 2, 3.0, 30 * YEAR_SECONDS),
        *make_ratings("gh", 3),
    ]
    expected = [(1970, "A", "B", 5, 5 / 6, 4 / 3), (1970, "B", "A", 5, 1, 4 / 3)]
    check("genre_rules_by_period", expected, ratings=ratings)


def test_multi_item_rules(check):
    full_confidence_rules = [
        ("1,2", 3),
        ("1,3", 2),
        ("2", 1),
        ("2", 3),
        ("2,3", 1),
        ("3", 1),
        ("3", 2),
    ]
    expected = [
        (lhs, rhs, 5, 1, 12 / 11 if rhs == 1 else 12 / 5)
        for lhs, rhs in full_confidence_rules
    ]
    check(
        "multi_item_rules",
        expected,
        baskets=[("a", [1, 2, 3, 3])] * 5 + [("b", [1])] * 6 + [("c", None)],
    )


def test_genre_trends(check):
    ratings = [
        ("a", 1, 2.0, 0),
        ("a", 1, 4.0, 0),
        ("a", 2, 5.0, 0),
        ("a", 1, 1.0, 5 * YEAR_SECONDS),
        ("a", 1, 3.0, 15 * YEAR_SECONDS),
    ]
    expected = [
        ("A", 1970, 2, 3, 2 / 3, None, None),
        ("A", 1975, 1, 1, 1, 2 / 3, 3),
        ("A", 1985, 1, 3, 1, None, None),
        ("B", 1970, 1, 5, 1 / 3, None, None),
    ]
    check("genre_trends", expected, ratings=ratings)


def test_user_taste_clusters(check):
    ratings = (
        make_ratings("a", 1, 1, 1, 1)
        + make_ratings("b", 1, 1, 1, 2)
        + make_ratings("c", 2, 2)
        + make_ratings("d", 99)
    )
    check(
        "user_taste_clusters",
        [("a", 0, 1 / 32), ("b", 0, 1 / 32), ("c", 1, 0)],
        ratings=ratings,
    )


def test_kmeans_converged(check):
    # The centroids start at 0 and 2, move to 0 and 8, then converge to 1 and 11. The costs are 164, 24, 4 and 4.
    points = [(x, [x] + [0] * 15) for x in (0, 2, 10, 12)]
    initial_centroids = [(x, "spread", f"{x}{',0' * 15}") for x in (0, 2)]
    expected = [
        (cluster, dim, 0 if dim else x, 2, 4, 4)
        for cluster, x in enumerate((1, 11))
        for dim in range(16)
    ]
    check("kmeans_converged", expected, points=points, centroid_lines=initial_centroids)


def test_cohort_retention(check):
    active_years = {"a": (0, 0, 1, 3), "b": (0,), "c": (2,)}
    expected = [
        (1970, 1970, 2, 2, 0, 1),
        (1970, 1971, 2, 1, 0, 0.5),
        (1970, 1972, 2, 0, 0, 0),
    ]
    expected += [
        (1970, 1973, 2, 1, 1, 0.5),
        (1972, 1972, 1, 1, 0, 1),
        (1972, 1973, 1, 0, 0, 0),
    ]
    ratings = [
        (user, 1, 3.0, year * YEAR_SECONDS)
        for user, years in active_years.items()
        for year in years
    ]
    check("cohort_retention", expected, ratings=ratings)
    check("cohort_retention", [], ratings=[])


def test_genre_period_ratings_local_time(check):
    lines = [
        (i, "file", f"u,1,{i},{ts}")
        for i, ts in enumerate((0, 946_713_599, 946_713_600))
    ]
    expected = [("A", 1965, 0), ("A", 1995, 1), ("A", 2000, 2)]
    check(
        "genre_period_ratings_local_time",
        expected,
        rating_lines=lines,
        catalog_lines=[(1, "genres", "1,A")],
    )
