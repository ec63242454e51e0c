"""Test running totals and rating history on skewed data."""

import random
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from reelmine.operators.history import with_history
from reelmine.operators.ranking import with_running_totals
from tests.helpers import RATINGS_SCHEMA, rows


@pytest.fixture(autouse=True)
def many_ranges(setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_running_totals_spread_hot_key_across_partitions(spark):
    numbers = spark.range(4_000).withColumn(
        "key", F.when(F.col("id") < 100, F.col("id"))
    )
    totals = with_running_totals(
        numbers, ["key"], [F.desc("id")], n=F.lit(1), total=F.col("id")
    )
    hot_key_rows = [
        (n, None, 3_999 - n, sum(range(n + 1, 4_000))) for n in range(100, 4_000)
    ]
    assert rows(totals) == [(n, n, 0, 0) for n in range(100)] + hot_key_rows
    assert (
        max(
            n
            for _, n, _ in totals.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("n"))
            .collect()
        )
        < 2_600
    )


@pytest.mark.usefixtures("hot_keys")
def test_rating_history_matches_brute_force(frame):
    rng = random.Random(1)
    values = [-1.0, 0.0, 0.5, 3.0, 3.0, 4.5]
    ratings = [
        (rng.choice("aaaA b"), rng.choice([1, 1, 2, n]), rng.choice(values), n % 60)
        for n in range(300)
    ]
    ratings += ratings[:20]

    def get_prior_stats(rating, key_index):
        prior_values = [
            other[2]
            for other in ratings
            if other[key_index] == rating[key_index]
            and other[3] < rating[3]
            and other[2] > 0
        ]
        return len(prior_values), fmean(prior_values) if prior_values else None

    expected = [
        (
            *row,
            *get_prior_stats(row, 0),
            *get_prior_stats(row, 1),
            row[2] > (get_prior_stats(row, 0)[1] or 9),
        )
        for row in sorted(ratings)
    ]
    assert rows(with_history(frame(ratings, RATINGS_SCHEMA))) == expected
