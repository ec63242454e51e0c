"""Tests for k-means, medians and Gaussian mixtures against hand-computed results and NumPy."""

from pathlib import Path

import numpy as np
import pytest

from reelmine.jobs import clustering
from reelmine.operators import cluster_quality, medians
from reelmine.operators.centroids import Centroids, assign_clusters
from reelmine.plans.data import DataFolder
from reelmine.sources.tables import Table
from reelmine.sources.textfiles import read_costs, read_vectors
from tests.helpers import (
    POINTS_SCHEMA,
    snapshot_file_mtimes,
    rows,
    run,
    write_text_file,
    read_folder_lines,
)

FIVE_POINTS = [[0, 0], [0, 2], [10, 0], [10, 2], [5, 1]]
INITIAL_CENTROIDS = [[10, 1], [100, 100], [0, 1], [7, 7]]


@pytest.fixture
def points(frame):
    return lambda vectors: frame(
        enumerate(np.array(vectors, float).tolist()), POINTS_SCHEMA
    )


@pytest.fixture
def files(tmp_path):
    # Synthetic data; each file starts with a deliberately malformed line.
    return {
        name: write_text_file(
            tmp_path / f"{name}.txt", "1,2,3", *(f"{x},{y}" for x, y in vectors)
        )
        for name, vectors in (("points", FIVE_POINTS), ("centroids", INITIAL_CENTROIDS))
    }


def make_blobs():
    rng = np.random.default_rng(0)
    blob_specs = [((0, 0), 1.5, 300), ((12, 0), 3.0, 100), ((0, 30), 2.0, 50)]
    return np.vstack(
        [rng.normal(centre, stddev, (size, 2)) for centre, stddev, size in blob_specs]
    )


def read_logged_costs(output):
    return [
        cost
        for _, cost in rows(
            read_costs(output.parent / "kmeans-costs").select("iteration", "cost")
        )
    ]


@pytest.mark.parametrize(("norm", "costs"), [(2, [29, 62 / 3]), (1, [9, 32 / 3])])
def test_kmeans_updates_centroids_to_means_and_drops_empty_clusters(
    files, output, norm, costs
):
    metrics = run("kmeans", **files, output=output, norm=norm, k=3, iterations=2)
    assert (
        read_folder_lines(output / 1)
        == read_folder_lines(output / 2)
        == ["10.0,1.0", f"{5 / 3},1.0"]
    )
    assert read_logged_costs(output) == pytest.approx(costs)
    assert (metrics["points_rejected"], metrics["centroids_rejected"]) == (1, 1)


def test_cost_log_is_preserved_across_runs(files, output):
    run("kmeans", **files, output=output, norm=2, k=3, iterations=1)
    run("kmeans", **files, output=output.parent / "again", norm=1, k=3, iterations=1)
    assert read_logged_costs(output) == [9, 29]


def test_clustering_resumes_and_logs_each_iteration_once(files, output):
    run("kmeans", **files, output=output, norm=2, k=3, iterations=2)
    mtimes_before = snapshot_file_mtimes(output / 1)
    Path(output.path, "2", "_SUCCESS").unlink()
    run("kmeans", **files, output=output, norm=2, k=3, iterations=3, resume=True)
    assert read_logged_costs(output) == pytest.approx([29, 62 / 3, 62 / 3])
    assert (
        read_folder_lines(output / 2)
        == read_folder_lines(output / 3)
        == ["10.0,1.0", f"{5 / 3},1.0"]
    )
    assert snapshot_file_mtimes(output / 1) == mtimes_before


def test_rejects_centroid_dimension_mismatch(files, tmp_path, output):
    centroids_path = write_text_file(tmp_path / "wide.txt", "1,2,3,4")
    with pytest.raises(ValueError, match="4 dimensions"):
        run(
            "kmeans",
            points=files["points"],
            centroids=centroids_path,
            output=output,
            norm=2,
            k=1,
            iterations=1,
        )


@pytest.mark.parametrize(
    ("vectors", "norm", "nearest"),
    [
        ([[3, 3], [5, 0]], 2, (0, 18)),
        ([[3, 3], [5, 0]], 1, (1, 5)),
        ([[1, 0], [0, 1]], 2, (0, 1)),
    ],
)
def test_assigns_origin_to_nearest_centroid(points, vectors, norm, nearest):
    assert rows(
        assign_clusters(points([[0, 0]]), Centroids.numbered(vectors, norm), keep=[])
    ) == [nearest]


def test_rejects_oversized_centroids(monkeypatch):
    monkeypatch.setattr("reelmine.operators.centroids.MAX_COORDINATES", 7)
    with pytest.raises(ValueError, match="too large"):
        Centroids.numbered(INITIAL_CENTROIDS)


def test_exact_medians_match_numpy_after_multiple_refinement_passes(frame, monkeypatch):
    monkeypatch.setattr(medians, "HISTOGRAM_BINS", 16)
    rng = np.random.default_rng(1)
    clusters = [
        rng.normal(size=(501, 2)),
        rng.standard_cauchy((400, 2)),
        rng.integers(0, 3, (100, 2)).astype(float),
        np.array([[1.7e308, 7.0], [-1.7e308, 7.0], [1e-300, 7.0]]),
    ]
    labelled = [
        (cluster_id, vector)
        for cluster_id, cluster in enumerate(clusters)
        for vector in cluster.tolist()
    ]
    actual = medians.compute_exact_medians(
        frame(labelled, "cluster_id int, features array<double>")
    )
    assert [row["coordinate"] for row in actual] == [
        x for cluster in clusters for x in np.median(cluster, axis=0)
    ]


def test_silhouette_is_zero_for_singletons_and_single_cluster(points):
    points_df = points([[0, 0], [0, 2], [50, 0]])
    silhouettes_df = cluster_quality.compute_cluster_silhouettes(
        points_df, Centroids.numbered([[0, 0], [50, 0]])
    )
    assert rows(silhouettes_df) == [
        (0, 2, pytest.approx(1 - 2 / 2500 - 2 / 2504)),
        (1, 1, 0.0),
    ]
    assert rows(
        cluster_quality.compute_cluster_silhouettes(
            points_df, Centroids.numbered([[0, 0]])
        )
    ) == [(0, 3, 0.0)]


def test_centroid_selection_stops_when_distinct_points_are_exhausted(points, output):
    result = clustering.select_initial_centroids(
        points([[1, 1], [4, 5], [4, 5], [1, 1]]), output, k=4
    )
    assert rows(result.rows) == [(0, 0, None), (1, 1, 25.0)]
    assert read_folder_lines(output) == ["1.0,1.0", "4.0,5.0"]


def test_learned_centroids_recover_blobs_and_match_or_beat_baseline(points, output):
    metrics = clustering.learn_centroids(
        points(make_blobs()), output, k=3, yardstick=make_blobs()[:3]
    ).figures
    centroids = np.array(sorted(read_vectors(output), key=sum))
    assert centroids == pytest.approx(np.array([[0, 0], [12, 0], [0, 30]]), abs=1)
    cost = np.square(make_blobs()[:, None] - centroids).sum(axis=2).min(axis=1).sum()
    assert metrics["cost"] == pytest.approx(cost)
    assert metrics["cost"] <= 1.001 * metrics["yardstick_cost"]


def test_gaussian_mixture_converges_to_em_fixed_point(points, output):
    data = make_blobs()
    result = clustering.fit_gaussian_mixture(
        points(data), [[1, 1], [6, 0], [0, 20], [900, 900]], output, 1.0
    )
    params = np.array(rows(result.rows)).reshape(3, 2, 5)
    weights = params[:, 0, 2]
    means = params[:, :, 3]
    variances = params[:, :, 4]

    def compute_joint_density(weights, means, variances):
        densities = np.exp(
            -np.square(data[:, None] - means) / (2 * variances)
        ) / np.sqrt(2 * np.pi * variances)
        return weights * densities.prod(axis=2)

    joint_density = compute_joint_density(weights, means, variances)
    posteriors = joint_density / joint_density.sum(axis=1, keepdims=True)
    next_means = posteriors.T @ data / posteriors.sum(axis=0)[:, None]
    next_variances = np.maximum(
        posteriors.T @ np.square(data) / posteriors.sum(axis=0)[:, None]
        - np.square(next_means),
        1,
    )
    log_likelihood = np.log(joint_density.sum(axis=1)).mean()

    assert weights == pytest.approx([300 / 450, 100 / 450, 50 / 450], abs=0.02)
    assert result.figures["mean_log_likelihood"] == pytest.approx(log_likelihood)
    assert (
        np.log(
            compute_joint_density(
                posteriors.mean(axis=0), next_means, next_variances
            ).sum(axis=1)
        ).mean()
        - log_likelihood
        <= 0.01
    )
    assert np.array([row[1] for row in rows(Table(output).read())]) == pytest.approx(
        posteriors
    )


@pytest.fixture(scope="module")
def stored(spark, data_root):
    """Return a data folder's path, points and initial centroids."""
    data = DataFolder(spark, data_root / "sf0.01")
    return (
        data.path,
        np.array([row.features for row in data.points().collect()]),
        data.start_centroids().vectors,
    )


def group_by_nearest_centroid(data, centroids):
    labels = np.square(data[:, None] - centroids).sum(axis=2).argmin(axis=1)
    return [data[labels == label] for label in np.unique(labels)]
