"""Per-row statistics on score arrays, where zero, negative and NaN entries mean "not rated"."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _filter_above(scores: Column, threshold: Column) -> Column:
    # Exclude NaN explicitly because Spark treats it as greater than any number.
    return F.filter(scores, lambda score: (score > threshold) & ~F.isnan(score))


def positive_scores(scores: Column) -> Column:
    """Return the scores greater than 0, preserving their order."""
    return _filter_above(scores, F.lit(0.0))


def sequential_mean(values: Column) -> Column:
    """Return the mean of an array, or null if it is empty. Sums left to right for deterministic rounding."""
    return F.try_divide(
        F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x), F.size(values)
    )


def count_above(scores: Column, threshold: Column) -> Column:
    """Count the scores strictly greater than ``threshold``. Return 0 if the threshold is null."""
    # Passing the threshold as a lambda argument evaluates it once per row instead of once per score.
    return F.transform(
        F.array(threshold), lambda value: F.size(_filter_above(scores, value))
    )[0]
