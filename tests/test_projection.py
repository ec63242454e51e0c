"""Tests for PCA, validated against a singular value decomposition (SVD)."""

import numpy as np
import pytest

from reelmine.jobs.clustering import reduce_dimensions
from reelmine.plans.clustering import principal_components
from reelmine.plans.data import DataFolder
from reelmine.sources.tables import Table
from tests.helpers import POINTS_SCHEMA, rows


def test_principal_components_match_svd(spark, data_root):
    points = np.array(
        [
            features
            for _, features in rows(DataFolder(spark, data_root / "sf0.001").points())
        ]
    )
    _, singular_values, axes = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    variance_ratios = np.square(singular_values) / np.square(singular_values).sum()
    n_components = np.searchsorted(np.cumsum(variance_ratios), 0.8) + 1
    axes = np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:n_components]]
    )
    actual = np.array(
        [row[2:] for row in rows(principal_components(spark, data_root / "sf0.001"))]
    )
    assert actual[:, 0] == pytest.approx(
        ((points - points.mean(axis=0)) @ axes.T).ravel(), abs=1e-6
    )
    assert actual[:, 1] == pytest.approx(
        np.tile(variance_ratios[:n_components], len(points))
    )


def test_exact_variance_threshold_with_large_offset(frame, output):
    offset = 1e12
    points = [
        [offset - 2, offset],
        [offset + 2, offset],
        [offset, offset - 1],
        [offset, offset + 1],
    ]
    reduce_dimensions(
        frame(enumerate(points), POINTS_SCHEMA), output, kept_variance=0.8
    )
    assert rows(Table(output / "points").read()) == [
        (0, [-2]),
        (1, [2]),
        (2, [0]),
        (3, [0]),
    ]
    axes = Table(output / "axes")
    assert (rows(axes.read()), axes.notes) == (
        [(0, [1, 0], 0.8)],
        {"mean": [offset, offset]},
    )


@pytest.mark.parametrize("n_points", [0, 3])
def test_points_without_variance_have_no_components(frame, output, n_points):
    assert (
        rows(
            reduce_dimensions(
                frame(enumerate([[0.1, 0.7]] * n_points), POINTS_SCHEMA), output
            ).rows
        )
        == []
    )
