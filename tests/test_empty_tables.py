"""Tests that plans with iteration, persisted layouts or state complete on empty tables."""

import pytest

from reelmine.plans.data import SCHEMAS
from reelmine.plans.index import get_plans_by_name
from tests.helpers import rows

PLANS = [
    "build_baskets",
    "ratings_against_history",
    "similar_movies",
    "frequent_itemsets",
    "rule_recommendations",
    "resume_pagerank",
    "refresh_pagerank",
    "pagerank_converged",
    "dead_end_layers",
    "shortest_link_paths",
    "stream_user_baskets",
    "stream_session_baskets",
]


@pytest.fixture(scope="module")
def data_dir(frame, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in ("ratings", "edges", "rating_lines", "basket_lines", "edge_lines"):
        frame([], SCHEMAS[name]).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", PLANS)
def test_empty_input_returns_no_rows(spark, data_dir, name):
    assert rows(get_plans_by_name()[name](spark, data_dir)) == []
