"""Tests for itemset support counting and pattern growth against brute-force results and shuffle bounds."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmine.operators import containment, growth, itemsets
from reelmine.sources.scratch import materialize
from tests.helpers import BASKETS_SCHEMA, physical_plan
from tests.test_mining import collect_supports, brute_force, make_random_baskets

PAIRS_SCHEMA = "movie_id bigint, other_movie_id bigint, support bigint"


def test_large_candidate_sets_use_bitmap_index_instead_of_baskets(
    frame, monkeypatch, traffic, on_write
):
    monkeypatch.setattr(containment, "MAX_BROADCAST_CANDIDATES", 1_000)
    monkeypatch.setattr(containment, "SHARD_WORDS", 4_000)
    incidence = np.random.default_rng(1).random((20_000, 31)) < [
        1,
        *np.linspace(0.6, 0.001, 29),
        0,
    ]
    counter = containment.SupportCounter(
        frame([(np.flatnonzero(row).tolist(),) for row in incidence], BASKETS_SCHEMA)
    )
    candidates = [(4,), (0, 99), tuple(range(6)), *itertools.combinations(range(31), 3)]
    index_builds = on_write(lambda df: "segment_bitmaps" in physical_plan(df))

    actual, metrics = traffic(
        lambda: collect_supports(
            counter.supports(frame(zip(candidates), BASKETS_SCHEMA))
        )
    )
    assert actual == {
        itemset: 0 if 99 in itemset else incidence[:, itemset].all(axis=1).sum()
        for itemset in candidates
    }
    n_shards = 3
    n_pages = 5
    n_bitmaps = counter._index[0].count()
    assert counter._index[1] == n_shards
    assert metrics.rows_shuffled <= len(candidates) * (2 * n_shards + 4) + n_bitmaps * (
        n_pages + 1
    )
    assert metrics.rows_shuffled < sum(actual.values()) / 40

    assert (
        collect_supports(
            counter.supports(frame(zip(candidates[:1_001]), BASKETS_SCHEMA))
        ).items()
        <= actual.items()
    )
    assert sum(index_builds) == 1


def test_index_counts_are_correct_with_small_segments_batches_and_tables(
    frame, monkeypatch, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr("reelmine.kernels.counting.STEP_SIZE", 600)
    monkeypatch.setattr("reelmine.kernels.vertical.STEP_SIZE", 2)
    monkeypatch.setattr(containment, "MAX_BROADCAST_CANDIDATES", 100)
    baskets = make_random_baskets(3_000, seed=7)
    candidates = list(itertools.combinations(range(-1, 25), 2))
    actual_df = containment.count_itemset_supports(
        frame(zip(baskets), BASKETS_SCHEMA), frame(zip(candidates), BASKETS_SCHEMA)
    )
    expected = brute_force(baskets, 1, 2)
    assert collect_supports(actual_df) == {
        pair: expected.get(pair, 0) for pair in candidates
    }


@pytest.mark.parametrize("baskets", [[], [[]]])
def test_empty_index_returns_zero_support(frame, monkeypatch, baskets):
    monkeypatch.setattr(containment, "MAX_BROADCAST_CANDIDATES", 1)
    actual_df = containment.count_itemset_supports(
        frame(zip(baskets), BASKETS_SCHEMA), frame(zip([[1], [1, 2]]), BASKETS_SCHEMA)
    )
    assert collect_supports(actual_df) == {(1,): 0, (1, 2): 0}


def test_itemsets_of_size_three_and_above_share_one_scan(frame, on_write):
    baskets = [*make_random_baskets(300, seed=8), *[list(range(3, 10))] * 5]
    baskets_df = materialize(frame(zip(baskets), BASKETS_SCHEMA))
    basket_scans = on_write(lambda df: baskets_df.inputFiles()[0] in df.inputFiles())
    actual = collect_supports(itemsets.frequent_itemsets(baskets_df, min_support=5))
    assert actual == brute_force(baskets, 5, 8)
    assert (max(map(len, actual)), sum(basket_scans)) == (7, 3)


def test_pattern_growth_shuffles_patterns_but_not_baskets(spark, frame, traffic):
    subsets = [[movie for movie in range(6) if mask >> movie & 1] for mask in range(64)]
    baskets_df = spark.range(64 * 2_000).select(
        F.lit(subsets)[F.col("id") % 64].cast("array<long>").alias("movie_ids")
    )
    pairs_df = frame(
        [(*pair, 32_000) for pair in itertools.combinations(range(6), 2)], PAIRS_SCHEMA
    )
    actual, metrics = traffic(
        lambda: collect_supports(
            growth.mine_by_pattern_growth(baskets_df, pairs_df, 4_000, None)
        )
    )
    assert actual == {
        itemset: 2_000 * n
        for itemset, n in brute_force(subsets, 2, 6).items()
        if len(itemset) >= 3
    }
    assert metrics.rows_shuffled < 64 * (spark.sparkContext.defaultParallelism + 2)
