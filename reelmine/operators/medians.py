"""Exact and approximate coordinate-wise medians of clusters."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Each pass of the exact search narrows a range to one of this many bins.
HISTOGRAM_BINS = 8_192
# An approximate median has a relative rank error of at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 1_000

_CELL = ["cluster_id", "dim"]


def coordinates(assignments: DataFrame) -> DataFrame:
    """Explode the assigned points to one ``(cluster_id, dim, value)`` row per feature."""
    return assignments.select(
        "cluster_id", F.posexplode("features").alias("dim", "value")
    )


def estimate_medians(assignments: DataFrame) -> DataFrame:
    """Estimate medians as ``(cluster_id, dim, n_points, coordinate)`` in one pass, using quantile sketches."""
    median = F.percentile_approx("value", 0.5, _SKETCH_ACCURACY)
    return (
        coordinates(assignments)
        .groupBy(_CELL)
        .agg(F.count("*").alias("n_points"), median.alias("coordinate"))
    )


def compute_exact_medians(assignments: DataFrame) -> list[dict]:
    """Return exact medians as ``cluster_id, dim, n_points, coordinate`` records, sorted by cluster and dimension.

    An even count averages the middle two values. No task holds all of a cluster's values: each pass builds a histogram
    of the range known to contain the median and narrows it to the middle bin, until that bin has a single value or
    the middle two values fall into different bins. The data collected to the driver is only as large as the centroids.
    """
    values = coordinates(assignments)
    ranges = values.groupBy(_CELL).agg(
        F.count("*").alias("n_points"),
        F.lit(0).cast("bigint").alias("n_below"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    pending_ranges, medians = ranges.toArrow(), []
    while len(pending_ranges):
        narrowed = (
            _narrow_median_ranges(
                values, assignments.sparkSession.createDataFrame(pending_ranges)
            )
            .toArrow()
            .to_pylist()
        )
        medians += [row for row in narrowed if row["coordinate"] is not None]
        unresolved = [row for row in narrowed if row["coordinate"] is None]
        pending_ranges = pa.Table.from_pylist(unresolved, pending_ranges.schema)
    return sorted(medians, key=lambda row: (row["cluster_id"], row["dim"]))


def _narrow_median_ranges(values: DataFrame, ranges: DataFrame) -> DataFrame:
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    # Halving avoids overflow, and a separate bin for the maximum value ensures progress.
    bin_index = F.floor(
        F.try_divide(value / 2 - low / 2, high / 2 - low / 2) * HISTOGRAM_BINS
    )
    bin_index = F.when(value == high, HISTOGRAM_BINS + 1).otherwise(bin_index)
    bins = (
        values.join(F.broadcast(ranges), _CELL)
        .filter(value.between(low, high))
        .groupBy(*_CELL, "n_points", "n_below", bin_index.alias("bin"))
        .agg(
            F.count("*").alias("n_values"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
    )
    cumulative_count = F.col("n_below") + F.sum("n_values").over(
        Window.partitionBy(_CELL).orderBy("bin")
    )
    cumulative_bins = bins.withColumn("last", cumulative_count).withColumn(
        "n_below", F.col("last") - F.col("n_values")
    )
    median_rank = F.col("n_points") / 2
    is_resolved = (F.count("*") == 2) | (F.min(low) == F.max(high))
    return (
        cumulative_bins.filter(
            (F.col("n_below") <= median_rank) & (F.col("last") >= median_rank)
        )
        .groupBy(*_CELL, "n_points")
        .agg(
            F.min("n_below").alias("n_below"),
            F.min(low).alias("low"),
            F.max(high).alias("high"),
            F.when(is_resolved, F.min(high) / 2 + F.max(low) / 2).alias("coordinate"),
        )
    )
