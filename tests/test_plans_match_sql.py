"""Test that every plan with a reference SQL query matches it on the test tables plus edge-case rows."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from reelmine.plans import (
    clustering_sql,
    graph_sql,
    loading_sql,
    mining_sql,
    ratings_sql,
    streams_sql,
)
from reelmine.plans.index import get_plans_by_name
from reelmine.session import derive_session
from tests.compare import assert_same_rows, run_reference_sql
from tests.helpers import physical_plan
from tests.odd_rows import copy_with_edge_case_rows

SQL = {
    name: getattr(module, name.upper())
    for name in get_plans_by_name()
    for module in (
        ratings_sql,
        mining_sql,
        graph_sql,
        clustering_sql,
        loading_sql,
        streams_sql,
    )
    if hasattr(module, name.upper())
}

SALTED_JOIN_PLANS = [
    "ratings_with_genres",
    "user_favorite_genres",
    "transition_weights",
    "rule_recommendations",
]


def assert_scalable(df):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", physical_plan(df)
    )


@pytest.fixture(scope="module")
def data_dir(request, data_root, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    copy_with_edge_case_rows(
        data_root / request.config.getoption("--tables"), tables_dir
    )
    return str(tables_dir)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected plans concurrently in a session whose time zone is far from UTC.

    Much of their work happens in intermediate table writes, so those physical plans are checked too.
    """

    def init_with_plan_check(writer, df, original_init=DataFrameWriter.__init__):
        assert_scalable(df)
        original_init(writer, df)

    session = derive_session(
        spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}
    )
    plan_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        return {
            name: pool.submit(get_plans_by_name()[name], session, data_dir)
            for name in plan_names
        }


@pytest.mark.parametrize("name", SQL)
def test_plan_matches_reference_sql(results, data_dir, name):
    result = results[name].result()
    assert_same_rows(result.toArrow(), run_reference_sql(SQL[name], data_dir))
    assert_scalable(result)


@pytest.mark.usefixtures("hot_keys")
@pytest.mark.parametrize("name", SALTED_JOIN_PLANS)
def test_plan_matches_reference_sql_with_hot_keys(spark, data_dir, name):
    assert_same_rows(
        get_plans_by_name()[name](spark, data_dir).toArrow(),
        run_reference_sql(SQL[name], data_dir),
    )
