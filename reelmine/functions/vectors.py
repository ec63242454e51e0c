"""Arithmetic on dense vectors stored as ``array<double>``."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_sum(vector: Column) -> Column:
    """Sum the elements of a vector."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)


def squared_l2_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance, or null if the dimensions differ."""
    return vector_sum(F.zip_with(left, right, lambda x, y: (x - y) * (x - y)))


def l1_distance(left: Column, right: Column) -> Column:
    """Return the Manhattan distance, or null if the dimensions differ."""
    return vector_sum(F.zip_with(left, right, lambda x, y: F.abs(x - y)))


def squared_norm(vector: Column) -> Column:
    """Return the squared L2 norm."""
    return vector_sum(F.transform(vector, lambda x: x * x))


def divide_vector(vector: Column, divisor: Column) -> Column:
    """Divide each element by ``divisor``, which is evaluated once per row."""
    return F.zip_with(
        vector, F.array_repeat(divisor, F.size(vector)), lambda x, y: F.try_divide(x, y)
    )


def is_finite_vector(vector: Column, dimensions: int) -> Column:
    """Return true if the vector has exactly ``dimensions`` elements, all finite; otherwise false or null."""
    # array_max treats NaN as the largest value, and a null element makes the array_contains check for -inf null.
    return (
        (F.size(vector) == dimensions)
        & (F.array_max(vector) < math.inf)
        & ~F.array_contains(vector, -math.inf)
    )
