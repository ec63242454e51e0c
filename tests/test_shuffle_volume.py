"""Tests that jobs fan out rows only after the shuffle. All ratings are synthetic."""

from collections import Counter

import numpy as np
from reelmine.operators.history import with_history
from tests.helpers import RATINGS_SCHEMA


def make_random_ratings(n_movies):
    """Generate ten ratings for each of 1,000 users."""
    rng = np.random.default_rng(0)
    samples = (rng.choice(n_movies, 10, replace=False).tolist() for _ in range(1_000))
    return [
        (str(user), movie, 3.0, 10 * user + i)
        for user, movies in enumerate(samples)
        for i, movie in enumerate(movies)
    ]


def test_unskewed_histories_shuffle_once_by_movie_and_once_by_user(
    frame, setting, traffic
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    ratings = make_random_ratings(n_movies=30)
    actual, metrics = traffic(
        lambda: with_history(frame(ratings, RATINGS_SCHEMA)).collect()
    )
    assert Counter(row.user_count for row in actual) == dict.fromkeys(range(10), 1_000)
    assert metrics.rows_shuffled < 2.5 * len(ratings)
