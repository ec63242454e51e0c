"""Principal component analysis (PCA). Tasks return only partial sums no larger than the covariance matrix."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmine.kernels.geometry import as_matrix
from reelmine.operators.centroids import sum_over_points

# Explained variance ratios or axis coordinates that differ by less than this are treated as equal.
_ROUNDING_TOLERANCE = 1e-12


class Projection(NamedTuple):
    """A fitted PCA model: the ``mean``, one row of ``axes`` per component, and the explained variance ratios."""

    mean: np.ndarray
    axes: np.ndarray
    variance_shares: np.ndarray


def fit_projection(points: DataFrame, min_variance_ratio: float) -> Projection:
    """Fit the fewest leading components that together explain ``min_variance_ratio`` of the variance.

    There are no components if all points are equal. The sign of each axis is chosen so that its first coordinate of
    greatest magnitude is positive.
    """
    first_row = points.select("features").first()
    if first_row is None:
        return Projection(np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    # Sum offsets from one of the points to preserve precision for small variances far from the origin.
    reference_point = np.array(first_row.features)[:, None]

    def count_and_sum_offsets(matrix: np.ndarray) -> np.ndarray:
        return np.append(matrix.shape[1], (matrix - reference_point).sum(axis=1))

    sums = sum_over_points(points, count_and_sum_offsets, len(reference_point) + 1)
    mean = reference_point + sums[1:, None] / sums[0]
    scatter = sum_over_points(
        points, lambda matrix: (matrix - mean) @ (matrix - mean).T, len(mean) ** 2
    )

    eigenvalues, eigenvectors = np.linalg.eigh(scatter.reshape(len(mean), -1))
    ratios = eigenvalues[::-1] / (eigenvalues.sum() or 1.0)
    is_selected = (ratios > 0) & (
        np.cumsum(ratios) - ratios < min_variance_ratio - _ROUNDING_TOLERANCE
    )
    axes = eigenvectors.T[::-1][is_selected]
    max_abs_indices = np.argmax(
        np.abs(axes) >= np.abs(axes).max(axis=1, keepdims=True) - _ROUNDING_TOLERANCE,
        axis=1,
        keepdims=True,
    )
    return Projection(
        mean.ravel(),
        axes * np.sign(np.take_along_axis(axes, max_abs_indices, axis=1)),
        ratios[is_selected],
    )


def project(points: DataFrame, projection: Projection) -> DataFrame:
    """Project the points for clustering, returning ``(point_id, features)`` with one coordinate per principal axis."""
    mean, axes, _ = projection

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            coordinates = (as_matrix(batch["features"]).T - mean) @ axes.T
            features = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * len(axes), coordinates.ravel()
            )
            yield pa.record_batch({"point_id": batch["point_id"], "features": features})

    return points.select("point_id", "features").mapInArrow(
        project_batches, "point_id bigint, features array<double>"
    )
