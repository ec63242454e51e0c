"""Ranking and running totals within groups and across a table, without shuffling a whole group to one task."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmine.sources.scratch import materialize

# Number of low bits in which ``monotonically_increasing_id`` stores the row index within a partition.
_ROW_BITS = 33


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based row number in ``place``.

    Spark applies the limit before and after the shuffle, so a hot group shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row by ``order`` for each key, using partial aggregation before the shuffle."""
    values = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(F.max_by(values, F.struct(*order)).alias("last"))
        .select(*keys, "last.*")
    )


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive 0-based row numbers according to ``order``.

    The rows are sorted in parallel, and each partition's numbers are offset by the total size of the preceding ones.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
        )
    )
    row_in_partition = F.col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.withColumn(
        output_col, F.lit(np.array(offsets))[partition_id] + row_in_partition
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], **values: Column
) -> DataFrame:
    """Add a column for each of ``values`` with its sum over the preceding rows with the same ``keys``, or 0 if none.

    ``order`` must have no ties, and ``df`` is read twice. Range partitioning spreads a hot key over many tasks. Only
    the first key of a partition can have rows in earlier partitions, so at most one row per partition is broadcast.
    """
    segment = F.struct(*keys, F.spark_partition_id().alias("_range"))
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_stretch", segment)
    )
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    key_window = preceding_rows.partitionBy(
        *(F.col("_stretch")[key] for key in keys)
    ).orderBy("_stretch._range")
    segment_window = preceding_rows.partitionBy("_stretch").orderBy(*order)

    segment_sums = partitioned.groupBy("_stretch").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    prefix_sums = F.struct(
        *(F.sum(name).over(key_window).alias(name) for name in values)
    )
    offsets = segment_sums.select(
        "_stretch",
        F.when(F.count("*").over(key_window) > 0, prefix_sums).alias("_before"),
    )
    totals = {
        name: F.zeroifnull(F.col("_before")[name])
        + F.zeroifnull(F.sum(value).over(segment_window))
        for name, value in values.items()
    }
    joined = partitioned.join(
        F.broadcast(offsets.filter(F.col("_before").isNotNull())), "_stretch", "left"
    )
    return joined.withColumns(totals).drop("_stretch", "_before")
