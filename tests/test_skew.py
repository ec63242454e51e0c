"""Tests that operators give exact results and balanced partitions when a hot key skews the data."""

import pytest
from pyspark.sql import functions as F

from reelmine.operators import ranking
from reelmine.operators.skew import Salting, lookup_join
from reelmine.plans import ratings
from tests.helpers import physical_plan, rows


@pytest.fixture
def facts(spark):
    key = (
        F.when(F.col("id") < 900, 1)
        .when(F.col("id") < 950, None)
        .otherwise(F.col("id"))
    )
    return spark.range(1_000).select(key.alias("key"), "id")


@pytest.mark.usefixtures("hot_keys")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(frame, facts, how):
    lookup_df = frame(
        [(1, "hot"), (960, "cold"), (5_000, "unused")], "key bigint, name string"
    )
    assert "_salt" in physical_plan(lookup_join(facts, lookup_df, "key", how))
    name_collision_df = facts.withColumns(
        dict.fromkeys(["_salt", "_hot_key", "_N_Salts"], F.lit("own"))
    )
    assert rows(lookup_join(name_collision_df, lookup_df, "key", how)) == rows(
        name_collision_df.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("hot_keys")
def test_salting_distributes_hot_key(facts):
    salting = Salting.for_facts(facts, "key")
    max_group_size = (
        salting.scatter(facts)
        .groupBy(salting.join_keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_group_size < 900 / 8


def test_small_lookup_is_broadcast(frame, facts):
    assert "BroadcastHashJoin" in physical_plan(
        lookup_join(facts, frame([(1,)], "key bigint"), "key")
    )


def test_top_n_applies_partial_limit_before_shuffle(facts):
    top_df = ranking.top_n_per_group(facts, ["key"], [F.desc("id")], 2)
    assert "Partial" in physical_plan(top_df)
    assert rows(top_df.filter("key = 1")) == [(1, 898, 2), (1, 899, 1)]


def test_rows_are_numbered_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = ranking.number_rows(spark.range(300), [F.desc("id")], "position")
    assert rows(numbered_df) == [(value, 299 - value) for value in range(300)]


def test_best_rated_by_genre_pushes_down_filters_and_aggregates_before_join(
    spark, data_root
):
    plan = physical_plan(ratings.best_rated_by_genre(spark, data_root / "sf0.001"))
    assert "PushedFilters: [IsNotNull" in plan
    assert plan.index("Join") < plan.index("partial_avg")
