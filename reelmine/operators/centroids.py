"""Centroids and two operations on a DataFrame of points: cluster assignment and aggregation.

Points are rows with a ``features`` vector and are never shuffled. The centroids are size-checked and
sent to every task, and the aggregates returned are no larger than the centroids.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmine.functions.vectors import is_finite_vector
from reelmine.kernels.geometry import NearestCentroidSearch, as_matrix

# Maximum number of centroid coordinates sent to each task (80 MB).
MAX_COORDINATES = 10_000_000


@dataclass(frozen=True, eq=False)
class Centroids:
    """Cluster centres in ascending order of ``ids``, with a distance metric and tie-breaking rule.

    ``norm`` is 1 for Manhattan and 2 for squared Euclidean distance. Ties are broken by the centroid's
    smaller squared norm, then the lower id. If ``tie_tolerance`` is set, the lowest id within that
    tolerance of the minimum distance is chosen instead.
    """

    ids: np.ndarray
    vectors: np.ndarray
    norm: int = 2
    tie_tolerance: float | None = None

    def __post_init__(self) -> None:
        if self.norm not in (1, 2):
            raise ValueError(f"the norm must be 1 or 2, not {self.norm}")
        if self.vectors.size > MAX_COORDINATES:
            raise ValueError(
                f"centroids of shape {self.vectors.shape} are too large to send to every task"
            )

    @classmethod
    def numbered(cls, vectors: Sequence[Sequence[float]], norm: int = 2) -> "Centroids":
        """Create centroids with sequential ids starting at 0."""
        matrix = np.array(vectors, np.float64) if len(vectors) else np.empty((0, 0))
        return cls(np.arange(len(matrix), dtype=np.int32), matrix, norm)

    @classmethod
    def from_frame(
        cls, df: DataFrame, norm: int = 2, tie_tolerance: float | None = None
    ) -> "Centroids":
        """Create centroids from a DataFrame with one id and vector per cluster."""
        vectors = dict(sorted(df.collect()))
        ids = np.array(list(vectors), np.int32)
        return cls(
            ids, cls.numbered(list(vectors.values())).vectors, norm, tie_tolerance
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the centroids as a ``(cluster_id, centroid)`` DataFrame."""
        vectors = pa.array(self.vectors.tolist(), pa.list_(pa.float64()))
        return spark.createDataFrame(
            pa.table({"cluster_id": self.ids, "centroid": vectors})
        )

    def __len__(self) -> int:
        return len(self.ids)

    def first(self, k: int) -> "Centroids":
        """Return the first ``k`` centroids, or all of them if there are fewer."""
        return replace(self, ids=self.ids[:k], vectors=self.vectors[:k])

    def locator(self) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Return a function that tasks call to get each point's nearest centroid index and distance."""
        if self.tie_tolerance is None:
            tie_break_order = np.argsort(
                np.square(self.vectors).sum(axis=1), kind="stable"
            )
        else:
            tie_break_order = np.arange(len(self))
        return NearestCentroidSearch(
            self.vectors, self.norm, tie_break_order, self.tie_tolerance or 0.0
        )


def filter_valid_points(points: DataFrame, dimensions: int) -> DataFrame:
    """Keep points that have exactly ``dimensions`` features, all finite."""
    return points.filter(is_finite_vector(F.col("features"), dimensions))


def assign_clusters(
    points: DataFrame, centroids: Centroids, keep: Sequence[str]
) -> DataFrame:
    """Return each point's ``keep`` columns plus the ``cluster_id`` and ``distance`` of its nearest centroid."""
    keep_cols = list(keep)
    schema = StructType([points.schema[name] for name in keep_cols]).add(
        "cluster_id", "integer"
    )
    schema.add("distance", "double")
    if not len(centroids):
        return points.sparkSession.createDataFrame([], schema)
    find_nearest = centroids.locator()
    ids = centroids.ids

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            indices, distances = find_nearest(as_matrix(batch["features"]))
            columns = {name: batch[name] for name in keep_cols}
            yield pa.record_batch(
                {**columns, "cluster_id": ids[indices], "distance": distances}
            )

    return points.select(*dict.fromkeys([*keep_cols, "features"])).mapInArrow(
        assign_partition, schema
    )


def sum_over_points(
    points: DataFrame, statistic: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum a ``size``-element statistic over all batches of points, first per partition, then through a shuffle."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in filter(len, batches):
            total += statistic(as_matrix(batch["features"])).ravel()
        indices = np.flatnonzero(total)
        yield pa.record_batch({"slot": indices, "value": total[indices]})

    partial_sums = points.select("features").mapInArrow(
        sum_partition, "slot bigint, value double"
    )
    totals = np.zeros(size)
    for index, value in partial_sums.groupBy("slot").sum("value").collect():
        totals[index] = value
    return totals


def build_coordinate_rows(
    spark: SparkSession, ids: np.ndarray, **columns: np.ndarray | np.generic
) -> DataFrame:
    """Convert a model to ``(cluster_id, dim, ...)`` rows. Each column is NumPy-broadcast to one row per cluster."""
    values = np.broadcast_arrays(ids[:, None], *columns.values())
    dims = np.indices(values[0].shape, np.int32)[1]
    matrices = {"cluster_id": values[0], "dim": dims, **dict(zip(columns, values[1:]))}
    return spark.createDataFrame(
        pa.table({name: matrix.ravel() for name, matrix in matrices.items()})
    )
