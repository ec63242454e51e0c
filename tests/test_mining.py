"""Test frequent itemsets and association rules against hand-computed and brute-force results."""

import itertools
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from reelmine.kernels import counting
from reelmine.operators import itemsets, pairs, rules
from reelmine.operators.baskets import deduplicate_basket_items
from reelmine.operators.closed import mine_closed_itemsets
from reelmine.operators.incremental import refresh_supports
from tests.helpers import (
    BASKETS_SCHEMA,
    snapshot_file_mtimes,
    rows,
    run,
    write_text_file,
    read_folder_lines,
)

BASKET_LISTS = st.lists(st.lists(st.integers(-3, 8), max_size=8), max_size=80)


def make_random_baskets(n_baskets, seed):
    rng = random.Random(seed)
    return [
        [int(rng.paretovariate(0.7)) % 25 for _ in range(rng.randrange(9))]
        for _ in range(n_baskets)
    ]


def brute_force(baskets, min_support, max_size):
    supports = Counter((movie,) for basket in baskets for movie in basket)
    for basket, size in itertools.product(baskets, range(2, max_size + 1)):
        supports.update(itertools.combinations(sorted(set(basket)), size))
    return {
        itemset: support
        for itemset, support in supports.items()
        if support >= min_support
    }


def collect_supports(itemsets_df, column="support"):
    collected = itemsets_df.collect()
    supports = {tuple(row.movie_ids): row[column] for row in collected}
    assert len(supports) == len(collected)
    return supports


@pytest.fixture
def basket_file(tmp_path):
    # Synthetic data; the last line is deliberately malformed.
    return write_text_file(
        tmp_path / "baskets.txt",
        "a,1,2,10",
        "b,10,2,1",
        "c,1,2",
        "d,1,1,3",
        "e,7,7",
        "f",
        "g,x",
    )


def test_itemsets_are_written_by_size_until_first_empty_level(basket_file, output):
    metrics = run(
        "frequent-itemsets",
        baskets=basket_file,
        output=output,
        min_support=2,
        max_size=9,
    )
    assert read_folder_lines(output / 1) == ["1,5", "10,2", "2,3", "7,2"]
    assert read_folder_lines(output / 2) == ["1,10,2", "1,2,3", "2,10,2"]
    assert read_folder_lines(output / 3) == ["1,2,10,2"]
    assert read_folder_lines(output / 4) == []
    assert not (output / 5).exists()
    assert metrics == {"baskets_accepted": 6, "baskets_rejected": 1, "min_support": 2}


def test_mining_resumes_after_partially_written_level(basket_file, output):
    run(
        "frequent-itemsets",
        baskets=basket_file,
        output=output,
        min_support=2,
        max_size=2,
    )
    mtimes_before = snapshot_file_mtimes(output / 1), snapshot_file_mtimes(output / 2)
    write_text_file(Path(output.path, "3", "part-00000"), "1,2,")
    with pytest.raises(ValueError, match="cannot go on"):
        run(
            "frequent-itemsets",
            baskets=basket_file,
            output=output,
            min_support=1,
            max_size=3,
            resume=True,
        )
    run(
        "frequent-itemsets",
        baskets=basket_file,
        output=output,
        min_support=2,
        max_size=3,
        resume=True,
    )
    assert read_folder_lines(output / 3) == ["1,2,10,2"]
    assert (
        snapshot_file_mtimes(output / 1),
        snapshot_file_mtimes(output / 2),
    ) == mtimes_before


def test_rule_confidence_divides_by_occurrences(basket_file, output):
    run("association-rules", baskets=basket_file, output=output, min_support=2)
    assert read_folder_lines(output / "movies") == ["1,5", "10,2", "2,3", "7,2"]
    expected = [
        "1->10,0.4",
        "10->1,1.0",
        "1->2,0.6",
        "2->1,1.0",
        f"2->10,{2 / 3}",
        "10->2,1.0",
    ]
    assert read_folder_lines(output / "rules") == expected


def test_pipeline_mines_rules_from_generated_basket_file(tmp_path, output):
    ratings = write_text_file(
        tmp_path / "ratings.txt", ",1", ",2", ",2", "b,1,x", "b,2", "c,3"
    )
    run("ratings-to-rules", ratings=ratings, output=output, min_support=2)
    assert read_folder_lines(output / "baskets") == [",1,2,2", "b,1,2", "c,3"]
    assert read_folder_lines(output / "mined" / "rules") == [
        "1->2,1.0",
        f"2->1,{2 / 3}",
    ]


def test_pipeline_stops_at_failed_stage(tmp_path, output):
    with pytest.raises(AnalysisException):
        run(
            "ratings-to-rules",
            ratings=tmp_path / "missing.txt",
            output=output,
            min_support=2,
        )
    assert not (output / "mined").exists()


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"pairs.COUNTER_SIDE": 1, "pairs.TILE_SIZE": 100, "growth.PROJECTION_BITS": 30},
        {"pairs.TILE_SIZE": 20, "pairs.PARTS_PER_SUM": 3, "growth.PROJECTION_BITS": 0},
        {
            "pairs.MAX_LISTED_MOVIES": 3,
            "growth.MAX_PLANNED_MOVIES": 3,
            "containment.MAX_BROADCAST_CANDIDATES": 3,
        },
        {
            "pairs.MAX_LISTED_MOVIES": 3,
            "pairs.COUNTER_SIDE": 4,
            "pairs.TILE_SIZE": 40,
            "growth.MAX_PLANNED_MOVIES": 3,
        },
    ],
    ids=[
        "one tile",
        "many tiles",
        "one tile in many parts",
        "joins instead of broadcasts",
        "joins and many tiles",
    ],
)
def test_all_counting_strategies_match_brute_force(frame, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(f"reelmine.operators.{name}", limit)
    baskets = [
        *make_random_baskets(200, seed=1),
        list(range(25)),
        list(range(0, 25, 2)),
    ]
    actual = itemsets.frequent_itemsets(
        frame(zip(baskets), BASKETS_SCHEMA), min_support=4, max_size=4
    )
    assert collect_supports(actual) == brute_force(baskets, 4, 4)


def test_itemsets_of_deduplicated_baskets_match_fp_growth(frame):
    baskets = deduplicate_basket_items(
        frame(zip(make_random_baskets(200, seed=2)), BASKETS_SCHEMA)
    )
    model = FPGrowth(itemsCol="movie_ids", minSupport=19.5 / 200).fit(baskets)
    expected = {
        tuple(sorted(row["items"])): row.freq for row in model.freqItemsets.collect()
    }
    assert (
        collect_supports(itemsets.frequent_itemsets(baskets, min_support=20))
        == expected
    )


def test_closed_itemset_mining_does_not_enumerate_subsets_of_duplicated_basket(frame):
    baskets = [[*basket, 20] for basket in make_random_baskets(60, seed=5)] + [
        list(range(3, 43))
    ] * 30
    intersections = set()
    for basket in map(frozenset, baskets):
        intersections |= {basket} | {basket & earlier for earlier in intersections}
    supports = {
        itemset: sum(itemset <= set(basket) for basket in baskets)
        for itemset in intersections
    }
    frequent = {
        itemset: support for itemset, support in supports.items() if support >= 3
    }
    expected = [
        (sorted(itemset), support, not any(itemset < other for other in frequent))
        for itemset, support in frequent.items()
    ]
    assert rows(
        mine_closed_itemsets(frame(zip(baskets), BASKETS_SCHEMA), min_support=3)
    ) == sorted(expected)


@pytest.mark.parametrize("hub", [-1, 10**6])
def test_closed_itemsets_with_movie_in_every_basket(frame, hub):
    baskets = [sorted([hub, movie, movie + 1]) for movie in range(0, 4_000, 2)]
    expected = [
        ([hub], 2 * len(baskets), False),
        *((basket, 2, True) for basket in baskets),
    ]
    assert rows(
        mine_closed_itemsets(frame(zip(baskets * 2), BASKETS_SCHEMA), min_support=2)
    ) == sorted(expected)


def test_recommendations_span_multiple_rule_pages(frame, monkeypatch):
    monkeypatch.setattr(rules, "RULES_PER_PAGE", 3)
    rng = random.Random(1)
    baskets = [set(basket) for basket in make_random_baskets(40, seed=2)]
    movie_pairs = [
        pair
        for pair in itertools.combinations(range(25), 2)
        if pair[0] == 1 or rng.random() < 0.3
    ]
    rule_rows = [
        (*rule, rng.randrange(1, 5) / 4)
        for pair in movie_pairs
        for rule in (pair, pair[::-1])
    ]
    expected = []
    for user, basket in enumerate(baskets):
        candidates = [
            (-confidence, movie, antecedent)
            for antecedent, movie, confidence in rule_rows
            if antecedent in basket and movie not in basket
        ]
        best_by_movie = {}
        for neg_confidence, movie, antecedent in sorted(candidates):
            best_by_movie.setdefault(movie, (movie, -neg_confidence, antecedent))
        expected += [
            (user, rank, *candidate)
            for rank, candidate in zip(range(1, 5), best_by_movie.values())
        ]
    user_movies = [
        (user, movie) for user, basket in enumerate(baskets) for movie in basket
    ]
    user_movies_df = frame(user_movies, "user_id int, movie_id long")
    actual = rules.recommend_by_rules(
        user_movies_df,
        frame(rule_rows, "antecedent long, consequent long, confidence double"),
        n=4,
    )
    assert rows(actual) == expected


def test_recommendations_handle_null_duplicate_and_missing_rows(frame):
    user_movies = [
        ("a", 1),
        ("a", 1),
        ("a", None),
        ("b", 1),
        ("b", 2),
        ("b", 3),
        ("c", 9),
        ("d", 3),
        (None, 1),
    ]
    rule_rows = [(1, 2, 0.5), (2, 1, 0.25), (1, 3, 0.75), (3, 1, None), (1, 1, 1.0)]
    rules_df = frame(rule_rows, "antecedent long, consequent long, confidence double")
    user_movies_df = frame(user_movies, "user_id string, movie_id long")
    expected = [("a", 1, 3, 0.75, 1), ("a", 2, 2, 0.5, 1), ("d", 1, 1, None, 3)]
    assert rows(rules.recommend_by_rules(user_movies_df, rules_df, n=2)) == expected
    assert rows(rules.recommend_by_rules(user_movies_df.limit(0), rules_df, n=2)) == []


def test_full_catalog_baskets_are_not_exploded_into_all_pairs(spark):
    n_movies = 200_000
    adjacent_pairs = spark.range(0, n_movies, 2).select(
        F.array("id", F.col("id") + 1).alias("movie_ids")
    )
    full_baskets = spark.range(2).select(
        F.sequence(F.lit(0).cast("bigint"), F.lit(n_movies - 1))
    )
    actual = rules.mine_pairs(adjacent_pairs.union(full_baskets), min_support=3).pairs
    assert rows(
        actual.groupBy(F.col("other_movie_id") - F.col("movie_id"), "support").count()
    ) == [(1, 3, n_movies // 2)]


@pytest.mark.parametrize("min_support", [3, 150])
def test_pair_supports_of_long_baskets_match_dense_matrix_product(
    frame, monkeypatch, min_support
):
    monkeypatch.setattr(pairs, "TILE_SIZE", 20_000)
    monkeypatch.setattr(pairs, "COUNTER_SIDE", 16)
    incidence = (
        np.random.default_rng(1).random((3_200, 400))
        < np.repeat([0.85, 0.01], [200, 3_000])[:, None]
    )
    baskets = frame(
        [(np.flatnonzero(row).tolist(),) for row in incidence], BASKETS_SCHEMA
    )
    actual = rules.mine_pairs(baskets, min_support).pairs.toArrow()
    supports = np.triu(incidence.T.astype(float) @ incidence, 1)
    assert len(actual) == np.count_nonzero(supports >= min_support) > 0
    assert np.array_equal(
        supports[actual["movie_id"].to_numpy(), actual["other_movie_id"].to_numpy()],
        actual["support"],
    )


def test_shuffle_size_scales_with_square_root_of_tile_count(frame, monkeypatch):
    baskets = frame(
        [(list(range(start, start + 300)),) for start in range(100)], BASKETS_SCHEMA
    )
    monkeypatch.setattr(pairs, "COUNTER_SIDE", 1)
    for tile_size in (10_000, 1_000):
        monkeypatch.setattr(pairs, "TILE_SIZE", tile_size)
        packets = pairs.tile_baskets(
            baskets, itemsets.count_movie_supports(baskets)
        ).packets
        tiles = packets.groupBy("tile").agg(F.sum(F.size("ranks")))
        ids_per_tile = [n_ids for *_, n_ids in tiles.collect()]
        assert sum(ids_per_tile) <= 30_000 * (2 * len(ids_per_tile)) ** 0.5
        assert np.mean(ids_per_tile) <= tile_size


@settings(deadline=None)
@given(BASKET_LISTS, st.integers(1, 70))
def test_pair_kernel_matches_brute_force(baskets, min_support):
    sorted_baskets = pa.array(
        [sorted(set(basket)) for basket in baskets], pa.list_(pa.int64())
    )
    batches = counting.cooccurrences(
        sorted_baskets, sorted_baskets.value_lengths().to_numpy(), min_support
    )
    actual = sorted(
        tuple(row.values()) for batch in batches for row in batch.to_pylist()
    )
    expected = brute_force(baskets, min_support, 2)
    assert actual == sorted(
        (*pair, support) for pair, support in expected.items() if len(pair) == 2
    )


@settings(deadline=None)
@given(BASKET_LISTS)
def test_containment_kernel_matches_brute_force(baskets):
    movies = np.array([-2, 0, 1, 5])
    triples = np.array(list(itertools.combinations(range(4), 3)))
    counts = counting.count_support(
        pa.array(baskets, pa.list_(pa.int64())), movies, triples
    )
    assert list(counts) == [
        sum(set(movies[triple]) <= set(basket) for basket in baskets)
        for triple in triples
    ]


@pytest.mark.parametrize(("n_arrivals", "new_minimum"), [(150, 12), (6, 6)])
def test_incremental_supports_match_full_recompute(frame, n_arrivals, new_minimum):
    old_baskets = make_random_baskets(150, seed=3)
    new_baskets = [
        [(movie + 2) % 25 for movie in basket]
        for basket in make_random_baskets(n_arrivals, seed=4)
    ]
    old_itemsets = [
        (list(itemset), support)
        for itemset, support in brute_force(old_baskets, 6, 3).items()
    ]
    refreshed = refresh_supports(
        frame(old_itemsets, f"{BASKETS_SCHEMA}, support bigint"),
        frame(zip(old_baskets), BASKETS_SCHEMA),
        frame(zip(new_baskets), BASKETS_SCHEMA),
        old_minimum=6,
        new_minimum=new_minimum,
        max_size=3,
    )
    assert collect_supports(
        itemsets.filter_frequent(refreshed, new_minimum)
    ) == brute_force(old_baskets + new_baskets, new_minimum, 3)
    old_supports = brute_force(old_baskets, 1, 3)
    assert all(
        support == old_supports.get(itemset, 0)
        for itemset, support in collect_supports(refreshed, "support_before").items()
    )


def test_relative_min_support_rounds_up_and_has_lower_bound():
    support = itemsets.MinSupport(at_least=5, one_in=500)
    assert [support.of(n) for n in (0, 2_500, 2_501)] == [5, 5, 6]
    with pytest.raises(ValueError, match="at least 1"):
        itemsets.MinSupport(0)
