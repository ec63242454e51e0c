"""Test that pair counting is exact and avoids shuffling one row per pair when every movie is frequent."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelmine.kernels.tiles import (
    MOVIE_TYPE,
    BasketSplitter,
    FrequentPairs,
    TileCounter,
)
from reelmine.operators import pairs, rules
from reelmine.operators.itemsets import count_movie_supports
from tests.helpers import BASKETS_SCHEMA, rows
from tests.test_mining import BASKET_LISTS, brute_force

N_BASKETS, N_MOVIES = 200, 1_200
N_PAIRS = N_MOVIES * (N_MOVIES - 1) // 2


@pytest.fixture
def held(monkeypatch):
    """Baskets by movies, under limits that split every tile into several parts and sum those in two steps."""
    for name, limit in {
        "COUNTER_SIDE": 512,
        "TILE_SIZE": 2_000,
        "PARTS_PER_SUM": 4,
    }.items():
        monkeypatch.setattr(pairs, name, limit)
    return np.random.default_rng(3).random((N_BASKETS, N_MOVIES)) < 0.15


def test_dense_pair_counts_are_filtered_before_materializing_rows(frame, traffic, held):
    baskets = frame([(np.flatnonzero(row).tolist(),) for row in held], BASKETS_SCHEMA)
    actual, io_metrics = traffic(
        lambda: rows(rules.mine_pairs(baskets, min_support=13).pairs)
    )
    supports = np.triu(held.T.astype(int) @ held, 1)
    assert (
        actual
        == [(*pair, supports[*pair]) for pair in np.argwhere(supports >= 13).tolist()]
        != []
    )
    assert np.count_nonzero(supports) > 0.95 * N_PAIRS
    assert io_metrics.rows_shuffled < N_PAIRS / 50
    assert io_metrics.bytes_shuffled < 3 * supports.sum()


def test_duplicate_baskets_spread_evenly_across_tile_parts(spark, monkeypatch):
    monkeypatch.setattr(pairs, "TILE_SIZE", 10_000)
    baskets = spark.range(70_000).select(F.lit([-5, 2**40, 7]).alias("movie_ids"))
    tiled = pairs.tile_baskets(baskets, count_movie_supports(baskets))
    part_sizes = [
        size
        for _, size in tiled._in_parts()[0].groupBy("part").sum("n_listed").collect()
    ]
    assert len(part_sizes) == 11 and max(part_sizes) < 3 * pairs.TILE_SIZE
    assert rows(pairs.find_frequent_pairs(tiled, 70_000)) == [
        (-5, 7, 70_000),
        (-5, 2**40, 70_000),
        (7, 2**40, 70_000),
    ]


def test_oversized_tile_with_few_movies_is_split_into_parts(spark):
    user_movies_df = spark.range(1_200_000).selectExpr(
        "id DIV 3 user_id", "id % 3 movie_id"
    )
    tiled = pairs.tile_members(
        user_movies_df,
        ["user_id"],
        user_movies_df.groupBy("movie_id").agg(F.count("*").alias("support")),
    )
    assert rows(tiled._in_parts()[0].select("n_parts").distinct()) == [(2,)]
    assert rows(pairs.find_frequent_pairs(tiled, 400_000)) == [
        (0, 1, 400_000),
        (0, 2, 400_000),
        (1, 2, 400_000),
    ]


@pytest.mark.parametrize("baskets", [[], [[], [1], [1, 1]]])
def test_baskets_without_pairs(frame, baskets):
    assert (
        rows(rules.mine_pairs(frame(zip(baskets), BASKETS_SCHEMA), min_support=1).pairs)
        == []
    )


@settings(deadline=None, max_examples=50)
@given(BASKET_LISTS, st.integers(1, 5), st.sets(st.sampled_from([3, 6, 9])))
def test_tile_split_count_and_aggregate_matches_brute_force(
    baskets, min_support, block_starts
):
    movie_lookup = pa.array(
        [(rank, (5 * rank) % 12 - 3, 1) for rank in range(12)], MOVIE_TYPE
    )
    batch = pa.record_batch({"movie_ids": pa.array(baskets, pa.list_(pa.int64()))})
    counter = TileCounter(3, FrequentPairs(min_support))
    partials_by_tile = {}
    for packets in BasketSplitter(
        np.array([0, *sorted(block_starts)]), packet_size=20
    ).of_ids([batch], movie_lookup):
        for index in range(len(packets)):
            for partial in counter.fill(
                pa.array([0, 0, 2]), [packets[index : index + 1]]
            ):
                partials_by_tile.setdefault(partial["tile"][0].as_py(), []).append(
                    partial
                )
    aggregated = (
        result
        for tile, partials in partials_by_tile.items()
        for result in counter.add_up(pa.array([tile, 0, 1]), partials)
    )
    actual = sorted(
        tuple(pair.values())
        for result in aggregated
        for pair in result["pairs"].flatten().to_pylist()
    )
    assert actual == sorted(
        (*pair, n)
        for pair, n in brute_force(baskets, min_support, 2).items()
        if len(pair) == 2
    )
