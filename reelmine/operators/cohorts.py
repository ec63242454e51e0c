"""User retention by cohort, where a user's cohort is the year of their first rating."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmine.functions.dates import epoch_year
from reelmine.sources.scratch import materialize_with_metrics


def cohort_retention(ratings: DataFrame) -> DataFrame:
    """Count active and reactivated users per cohort and UTC year, up to the last year with any rating.

    An active user is reactivated (``n_returned``) in a year after their first if they rated nothing the year before.
    """
    cohort = F.col("cohort_year")
    year = F.col("rating_year")
    n_active = F.col("n_active")
    users = ratings.groupBy("user_id").agg(
        F.collect_set(epoch_year(F.col("ts"))).alias("years")
    )
    activity = users.select(
        "years",
        F.array_min("years").alias("cohort_year"),
        F.explode("years").alias("rating_year"),
    )
    is_reactivated = (year > cohort) & ~F.array_contains("years", year - 1)
    aggregates = F.count("*").alias("n_active"), F.count_if(is_reactivated).alias(
        "n_returned"
    )
    counts, metrics = materialize_with_metrics(
        activity.groupBy(cohort, year).agg(*aggregates), last_year=F.max(year)
    )

    # Fill gaps: each active year generates zero-count rows for the inactive years that follow it.
    window = Window.partitionBy(cohort).orderBy(year)
    span_end = F.coalesce(F.lead(year).over(window) - 1, F.lit(metrics["last_year"]))
    spans = counts.withColumns(
        {
            "cohort_size": F.first(n_active).over(window),
            "span": F.sequence(year, span_end),
        }
    )
    years = spans.drop("rating_year").select(
        "*", F.posexplode("span").alias("n_idle", "rating_year")
    )
    count_cols = [
        F.when(F.col("n_idle") == 0, F.col(name)).otherwise(0).alias(name)
        for name in ("n_active", "n_returned")
    ]
    return years.select(cohort, year, "cohort_size", *count_cols).withColumn(
        "retention", n_active / F.col("cohort_size")
    )
