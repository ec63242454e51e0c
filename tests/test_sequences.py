"""Tests for frequent sequence mining, validated against brute force and a hand-computed example."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from reelmine.jobs.mining import mine_frequent_sequences
from reelmine.operators.itemsets import MinSupport
from reelmine.plans import mining
from tests.helpers import RATINGS_SCHEMA, rows, read_folder_lines


@pytest.mark.parametrize("page_candidates", [80, 100_000])
def test_sequences_match_brute_force(
    spark, frame, tmp_path, monkeypatch, setting, page_candidates
):
    monkeypatch.setattr(
        "reelmine.operators.containment.MAX_BROADCAST_CANDIDATES", page_candidates
    )
    monkeypatch.setattr("reelmine.operators.containment.SHARD_WORDS", 300)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    ratings = [
        (f"user {user}", movie - 3, 3.0, movie + rng.randrange(6))
        for user in range(150)
        for movie in rng.choices(range(10), k=rng.randrange(16))
    ]
    frame(ratings, RATINGS_SCHEMA).write.parquet(str(tmp_path / "ratings.parquet"))

    first_ts_by_user = defaultdict(dict)
    supports = Counter()
    for user, movie, _, ts in sorted(ratings, key=lambda rating: rating[3]):
        first_ts_by_user[user].setdefault(movie, ts)
    for first_ts, size in itertools.product(first_ts_by_user.values(), range(1, 5)):
        supports.update(
            seq
            for seq in itertools.combinations(first_ts, size)
            if len(set(map(first_ts.get, seq))) == size
        )
    expected = [
        (",".join(map(str, seq)), len(seq), support, support / supports[seq[:-1]])
        for seq, support in supports.items()
        if len(seq) > 1 and support >= 5
    ]
    assert rows(mining.frequent_sequences(spark, tmp_path)) == sorted(expected)
    assert {row[1] for row in expected} == {2, 3, 4}


def test_writes_folder_per_sequence_length_even_if_empty(frame, output):
    ratings = [
        ("a", 2, 1.0, 1),
        ("a", 1, 1.0, 2),
        ("a", 2, 1.0, 3),
        ("b", 1, 1.0, 7),
        ("b", 2, 1.0, 7),
    ]
    mine_frequent_sequences(
        frame(ratings, RATINGS_SCHEMA), output, MinSupport(1), max_size=3
    )
    assert (read_folder_lines(output / 2), read_folder_lines(output / 3)) == (
        ["2,1,1,0.5"],
        [],
    )
    assert (output / 3).is_finished()
