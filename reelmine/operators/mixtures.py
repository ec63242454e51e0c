"""Soft clustering with a Gaussian mixture model with diagonal covariances.

The model is fitted by expectation-maximisation (Dempster, Laird and Rubin, 1977), with one pass per EM step.
"""

from collections.abc import Iterator
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmine.kernels.geometry import as_matrix, memberships, weighted_moments
from reelmine.operators.centroids import Centroids, sum_over_points
from reelmine.sources.scratch import cached

_MEMBERSHIP_SCHEMA = "point_id bigint, probabilities array<double>"


class Mixture(NamedTuple):
    """Gaussian mixture parameters, with one entry or row per component."""

    weights: np.ndarray
    means: np.ndarray
    variances: np.ndarray


def fit_mixture(
    points: DataFrame,
    initial_centroids: Centroids,
    min_variance: float,
    tolerance: float = 0.01,
) -> tuple[Mixture, float | None]:
    """Fit a Gaussian mixture and return it with its mean log-likelihood.

    The model is initialised by assigning each point to the nearest of ``initial_centroids``. Fitting stops when
    another EM step would improve the mean log-likelihood by at most ``tolerance``.
    """
    if not len(initial_centroids):
        return (
            Mixture(np.zeros(0), initial_centroids.vectors, initial_centroids.vectors),
            None,
        )
    with cached(points) as points:
        model = _init_mixture(points, initial_centroids, min_variance)
        if not len(model.weights):
            return model, None
        log_likelihood, candidate = _run_em_step(points, model, min_variance)
        while True:
            next_log_likelihood, next_candidate = _run_em_step(
                points, candidate, min_variance
            )
            if not next_log_likelihood - log_likelihood > tolerance:
                break
            model, log_likelihood, candidate = (
                candidate,
                next_log_likelihood,
                next_candidate,
            )
    return model, log_likelihood


def predict_membership_probabilities(points: DataFrame, model: Mixture) -> DataFrame:
    """Return ``(point_id, probabilities)`` with one membership probability per component."""
    n_components = len(model.weights)
    parameters = tuple(model)
    if not n_components:
        return points.sparkSession.createDataFrame([], _MEMBERSHIP_SCHEMA)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            responsibilities, _ = memberships(as_matrix(batch["features"]), *parameters)
            probabilities = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * n_components, responsibilities.T.ravel()
            )
            yield pa.record_batch(
                {"point_id": batch["point_id"], "probabilities": probabilities}
            )

    return points.select("point_id", "features").mapInArrow(
        predict_batches, _MEMBERSHIP_SCHEMA
    )


def _init_mixture(
    points: DataFrame, initial_centroids: Centroids, min_variance: float
) -> Mixture:
    find_nearest = replace(initial_centroids, tie_tolerance=0.0).locator()
    centres = initial_centroids.vectors

    def compute_moments(matrix: np.ndarray) -> np.ndarray:
        assignments = find_nearest(matrix)[0] == np.arange(len(centres))[:, None]
        return weighted_moments(matrix, assignments, centres)

    return _mixture_from_moments(
        sum_over_points(points, compute_moments, len(centres) + 2 * centres.size),
        centres,
        min_variance,
    )


def _run_em_step(
    points: DataFrame, model: Mixture, min_variance: float
) -> tuple[float, Mixture]:
    """Return the mean log-likelihood of ``model`` and the updated model after one EM step."""
    weights, means, variances = model

    def compute_statistics(matrix: np.ndarray) -> np.ndarray:
        responsibilities, log_likelihoods = memberships(
            matrix, weights, means, variances
        )
        return np.append(
            [len(log_likelihoods), log_likelihoods.sum()],
            weighted_moments(matrix, responsibilities, means),
        )

    totals = sum_over_points(
        points, compute_statistics, 2 + len(means) + 2 * means.size
    )
    return float(totals[1] / totals[0]), _mixture_from_moments(
        totals[2:], means, min_variance
    )


def _mixture_from_moments(
    moments: np.ndarray, centres: np.ndarray, min_variance: float
) -> Mixture:
    # Moments are taken around the previous centres to preserve precision for small variances far from the origin.
    moments = moments.reshape(len(centres), -1)
    is_nonempty = moments[:, 0] > 1e-12
    soft_counts = moments[is_nonempty, :1]
    mean_shifts, second_moments = np.split(
        moments[is_nonempty, 1:] / soft_counts, 2, axis=1
    )
    variances = np.maximum(second_moments - np.square(mean_shifts), min_variance)
    return Mixture(
        soft_counts.ravel() / soft_counts.sum(),
        centres[is_nonempty] + mean_shifts,
        variances,
    )
