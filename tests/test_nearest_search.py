"""Test that the pruned nearest-centroid search exactly matches a brute-force search."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmine.kernels import geometry
from reelmine.operators.centroids import Centroids, assign_clusters
from tests.helpers import POINTS_SCHEMA, rows


def brute_force(points, vectors, norm, tolerance=None):
    distances = geometry.distances(points.T, vectors, norm)
    tie_break = (
        np.square(vectors).sum(axis=1) if tolerance is None else np.zeros(len(vectors))
    )
    nearest = np.where(
        distances <= distances.min(axis=0) + (tolerance or 0),
        tie_break[:, None],
        np.inf,
    ).argmin(axis=0)
    return nearest.tolist(), distances[nearest, np.arange(len(points))].tolist()


def make_clustered_points(n_points):
    rng = np.random.default_rng(1)
    return (
        rng.normal(0, 8, (40, 16))[rng.integers(0, 40, n_points)]
        + rng.normal(size=(n_points, 16))
    ).round()


@pytest.mark.parametrize("norm", [1, 2])
def test_pruning_reduces_distance_computations_for_1000_centroids(monkeypatch, norm):
    vectors, points = np.split(make_clustered_points(6_000), [1_000])
    expected = brute_force(points, vectors, norm)
    distance_counts = []
    original_distances = geometry.distances

    def counting_distances(*args):
        distance_counts.append((distances := original_distances(*args)).size)
        return distances

    monkeypatch.setattr(geometry, "distances", counting_distances)
    assert (
        tuple(
            array.tolist()
            for array in Centroids.numbered(vectors, norm).locator()(points.T)
        )
        == expected
    )
    assert sum(distance_counts) < len(points) * len(vectors) / 6


@settings(deadline=None)
@given(
    st.integers(0, 999),
    st.integers(1, 2),
    st.sampled_from([None, 0, 3]),
    st.sampled_from([1e-162, 0.1, 1e150]),
)
def test_pruned_search_matches_brute_force_on_ties_and_duplicate_centroids(
    seed, norm, tolerance, scale
):
    rng = np.random.default_rng(seed)
    vectors, points = np.split(
        scale * rng.integers(-seed % 9, 9, (400, seed % 3 + 1)), [150]
    )
    actual = Centroids(np.arange(len(vectors)), vectors, norm, tolerance).locator()(
        points.T
    )
    assert tuple(array.tolist() for array in actual) == brute_force(
        points, vectors, norm, tolerance
    )


def test_pruned_search_runs_on_executors(frame):
    vectors, points = np.split(make_clustered_points(700), [200])
    assigned = assign_clusters(
        frame(enumerate(points.tolist()), POINTS_SCHEMA),
        Centroids.numbered(vectors),
        ["point_id"],
    )
    assert rows(assigned) == list(
        zip(range(len(points)), *brute_force(points, vectors, 2))
    )
