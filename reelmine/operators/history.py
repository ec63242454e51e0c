"""Point-in-time user and movie statistics for each rating."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmine.operators.ranking import with_running_totals
from reelmine.operators.skew import Salting, lookup_join
from reelmine.session import limit_rows_per_task
from reelmine.sources.scratch import materialize

# Floating-point tolerance: a rating must exceed a mean by more than this to count as above it.
_MARGIN = 1e-9


def with_history(ratings: DataFrame) -> DataFrame:
    """Add the count and mean of prior ratings for the same user and for the same movie, plus ``is_above``.

    Only positive ratings from strictly earlier seconds count, and the mean is null if there are none. Regular keys
    use a single window, so their ratings are shuffled once. Hot keys, such as a very popular movie, are split across tasks.
    """
    ratings = limit_rows_per_task(ratings)
    enriched = _with_prior_stats(
        _with_prior_stats(ratings, ratings, "movie"), ratings, "user"
    )
    stats = enriched.select(
        *(f"`{name}`" for name in ratings.columns),
        *_stat_column_names("user"),
        *_stat_column_names("movie"),
    )
    return stats.withColumn(
        "is_above",
        F.coalesce(F.col("rating") - F.col("user_mean") > _MARGIN, F.lit(False)),
    )


def _with_prior_stats(df: DataFrame, ratings: DataFrame, entity: str) -> DataFrame:
    """Add prior user or movie statistics to ``df``, which is ``ratings`` with optional extra columns."""
    key = f"{entity}_id"
    has_timestamp = F.col("ts").isNotNull()
    prior_window = (
        Window.partitionBy(key)
        .orderBy("ts")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    count, mean = (
        F.when(has_timestamp, agg_func(_positive_rating()).over(prior_window))
        for agg_func in (F.count, F.avg)
    )
    window_stats = dict(zip(_stat_column_names(entity), (F.zeroifnull(count), mean)))
    hot_keys = Salting.for_facts(ratings, key).hot_keys
    if hot_keys is None:
        return df.withColumns(window_stats)

    def join_hot_keys(table: DataFrame, how: str) -> DataFrame:
        return table.join(
            F.broadcast(hot_keys), F.col(key).eqNullSafe(hot_keys["_hot_key"]), how
        )

    hot_key_stats = _with_prior_stats_by_range(
        join_hot_keys(df, "left_semi"), join_hot_keys(ratings, "left_semi"), entity
    )
    return (
        join_hot_keys(df, "left_anti")
        .withColumns(window_stats)
        .unionByName(hot_key_stats)
    )


def _with_prior_stats_by_range(
    df: DataFrame, ratings: DataFrame, entity: str
) -> DataFrame:
    """Add prior statistics by aggregating ratings per second, then computing running totals across range partitions."""
    key = f"{entity}_id"
    join_key = F.struct(f"{entity}_id", "ts").alias("moment")
    per_second = materialize(
        ratings.groupBy(key, "ts").agg(
            F.count(_positive_rating()).alias("n"),
            F.sum(_positive_rating()).alias("total"),
        )
    )
    running_totals = with_running_totals(
        per_second, [key], ["ts"], n_before=F.col("n"), total_before=F.col("total")
    )
    prior_stats = running_totals.select(
        join_key, "n_before", F.try_divide("total_before", "n_before")
    ).toDF("moment", *_stat_column_names(entity))
    return lookup_join(
        df.select("*", join_key),
        prior_stats,
        "moment",
        "left",
        ratings.select(join_key),
    ).drop("moment")


def _stat_column_names(entity: str) -> list[str]:
    return [f"{entity}_count", f"{entity}_mean"]


def _positive_rating() -> Column:
    return F.when(F.col("rating") > 0, F.col("rating"))
