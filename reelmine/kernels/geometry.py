"""Distances and cluster statistics for the points of one Arrow batch.

Points have shape ``(n_dimensions, n_points)``. Centroids have shape ``(n_centroids, n_dimensions)``.
"""

import math

import numpy as np
import pyarrow as pa

# Distances per chunk, sized to fit in the CPU cache regardless of the number of centroids.
_DISTANCES_PER_STEP = 50_000
# Grouping is only worthwhile with roughly this many centroids per group or more.
_MIN_GROUP_SIZE = 16
_MAX_GROUPS = 128
# Margins added to the pruning bounds, large enough to cover any rounding error or underflow in the distances.
_RELATIVE_SLACK, _ABSOLUTE_SLACK = 1e-9, 1e-150


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one column per list."""
    return np.ascontiguousarray(
        vectors.flatten().to_numpy().reshape(len(vectors), -1).T
    )


def distances(points: np.ndarray, centroids: np.ndarray, norm: int = 2) -> np.ndarray:
    """Compute Manhattan (norm 1) or squared Euclidean (norm 2) distances, with one row per centroid.

    Differences are accumulated one dimension at a time, so identical centroids give exactly equal distances.
    """
    total = np.zeros((len(centroids), points.shape[1]))
    for point_coords, centroid_coords in zip(points, centroids.T, strict=True):
        diffs = point_coords - centroid_coords[:, None]
        total += np.square(diffs, out=diffs) if norm == 2 else np.abs(diffs, out=diffs)
    return total


class NearestCentroidSearch:
    """Find each point's nearest centroid and its distance, breaking ties in ``preference`` order.

    Large sets of centroids are grouped around *pivots*. Each point is first compared with the pivots and with the
    nearest pivot's group. The triangle inequality then prunes groups that cannot contain a centroid as close as the
    current best, or within ``tolerance`` of it. The result is identical to a brute-force search.
    """

    def __init__(
        self, centroids: np.ndarray, norm: int, preference: np.ndarray, tolerance: float
    ) -> None:
        self._centroids = centroids[preference]
        self._norm = norm
        self._preference = preference
        self._tolerance = tolerance
        self._groups = [np.arange(len(centroids))]
        n_groups = min(
            len(centroids) // _MIN_GROUP_SIZE,
            2 * math.isqrt(len(centroids)),
            _MAX_GROUPS,
        )
        if n_groups > 1:
            self._form_groups(n_groups)

    def __call__(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n_chunks = (
            len(self._centroids)
            * points.shape[1]
            // (_DISTANCES_PER_STEP * len(self._groups))
            + 1
        )
        labels, nearest_dists = [], []
        for chunk in np.array_split(points, n_chunks, axis=1):
            dists = (
                self._pruned(chunk)
                if len(self._groups) > 1
                else distances(chunk, self._centroids, self._norm)
            )
            labels.append(
                np.argmax(dists <= dists.min(axis=0) + self._tolerance, axis=0)
            )
            nearest_dists.append(dists[labels[-1], np.arange(chunk.shape[1])])
        return self._preference[np.concatenate(labels)], np.concatenate(nearest_dists)

    def _form_groups(self, n_groups: int) -> None:
        """Sample well-separated pivots, move each to its group's mean, and assign centroids to their nearest pivot."""
        centroids_t = np.ascontiguousarray(self._centroids.T)
        rng = np.random.default_rng(0)
        min_dists, labels = np.full(len(self._centroids), np.inf), np.zeros(
            len(self._centroids), int
        )
        for group in range(n_groups):
            pivot_dists = distances(
                centroids_t,
                self._centroids[[np.argmax(min_dists * rng.random(len(min_dists)))]],
                self._norm,
            )[0]
            labels[pivot_dists < min_dists], min_dists = group, np.minimum(
                min_dists, pivot_dists
            )
        pivots = np.array(
            [
                self._centroids[labels == group].mean(axis=0)
                for group in np.unique(labels)
            ]
        )
        dists = distances(centroids_t, pivots, self._norm)
        used, labels = np.unique(dists.argmin(axis=0), return_inverse=True)
        self._pivots, self._groups = pivots[used], [
            np.flatnonzero(labels == group) for group in range(len(used))
        ]
        self._radii = np.array(
            [
                self._metric(dists[:, members].min(axis=0).max())
                for members in self._groups
            ]
        )

    def _pruned(self, points: np.ndarray) -> np.ndarray:
        """Like :func:`distances`, but return infinity for pruned centroids, which cannot be the nearest."""
        dists = np.full((len(self._centroids), points.shape[1]), np.inf)

        def fill_distances(mask: np.ndarray) -> None:
            for members, columns in zip(self._groups, map(np.flatnonzero, mask)):
                dists[np.ix_(members, columns)] = distances(
                    points[:, columns], self._centroids[members], self._norm
                )

        pivot_dists = self._metric(
            np.minimum(distances(points, self._pivots, self._norm), np.finfo(float).max)
        )
        is_nearest_pivot = np.arange(len(self._groups))[:, None] == pivot_dists.argmin(
            axis=0
        )
        fill_distances(is_nearest_pivot)
        best_dist = self._metric(dists.min(axis=0) + self._tolerance)
        # A centroid lies within its group's radius and is no closer to the point's nearest pivot than to its own.
        upper_bound = best_dist + np.minimum(
            self._radii[:, None], best_dist + pivot_dists.min(axis=0)
        )
        fill_distances(
            ~is_nearest_pivot
            & (pivot_dists <= upper_bound * (1 + _RELATIVE_SLACK) + _ABSOLUTE_SLACK)
        )
        return dists

    def _metric(self, distance: np.ndarray) -> np.ndarray:
        return np.sqrt(distance) if self._norm == 2 else distance


def sums_by_cluster(
    values: np.ndarray, labels: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Return one row per cluster: its size, followed by its sum for each row of ``values``."""
    sums = [np.bincount(labels, row, n_clusters) for row in values]
    return np.column_stack([np.bincount(labels, minlength=n_clusters), *sums])


def silhouettes(
    points: np.ndarray,
    labels: np.ndarray,
    sizes: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
) -> np.ndarray:
    """Compute each point's silhouette coefficient using squared Euclidean distance, for two or more clusters.

    The mean squared distance to a cluster's points equals the squared distance to its mean plus its total variance.
    """
    cluster_dists = distances(points, means) + variances[:, None]
    assigned = labels, np.arange(len(labels))
    n_others = sizes[labels] - 1
    intra_dist = cluster_dists[assigned] * sizes[labels] / np.maximum(n_others, 1)
    cluster_dists[assigned] = np.inf
    inter_dist = cluster_dists.min(axis=0)
    scale = np.maximum(intra_dist, inter_dist)
    return np.divide(
        inter_dist - intra_dist,
        scale,
        out=np.zeros_like(scale),
        where=(n_others > 0) & (scale > 0),
    )


def memberships(
    points: np.ndarray, weights: np.ndarray, means: np.ndarray, variances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return responsibilities (one row per component) and log-likelihoods under a diagonal Gaussian mixture."""
    sq_mahalanobis = np.array(
        [
            (1 / var) @ np.square(points - mean[:, None])
            for mean, var in zip(means, variances)
        ]
    )
    log_joint = (np.log(weights) - np.log(2 * np.pi * variances).sum(axis=1) / 2)[
        :, None
    ] - sq_mahalanobis / 2
    max_log_joint = log_joint.max(axis=0)
    joint = np.exp(log_joint - max_log_joint)
    return joint / joint.sum(axis=0), max_log_joint + np.log(joint.sum(axis=0))


def weighted_moments(
    points: np.ndarray, responsibilities: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    """Return one row per component: its total responsibility, then weighted sums of offsets and squared offsets."""
    rows = []
    for resp, center in zip(responsibilities, centers):
        offsets = points - center[:, None]
        weighted = offsets * resp
        rows.append(
            np.concatenate(
                [[resp.sum()], weighted.sum(axis=1), (weighted * offsets).sum(axis=1)]
            )
        )
    return np.array(rows)
