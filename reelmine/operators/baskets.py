"""Build baskets: rows with a ``movie_ids`` array that may contain duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_baskets(baskets: DataFrame) -> DataFrame:
    """Remove null elements from each basket and replace null arrays with empty ones."""
    return baskets.select(
        F.coalesce(F.array_compact("movie_ids"), F.array()).alias("movie_ids")
    )


def deduplicate_basket_items(baskets: DataFrame) -> DataFrame:
    """Deduplicate each basket's items, so that a movie's support is the number of baskets containing it."""
    return baskets.withColumn("movie_ids", F.array_distinct("movie_ids"))


def baskets_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one basket per key, sorted ascending, with each ``movie_id`` repeated ``count`` times."""
    movie_counts = F.sort_array(F.collect_list(F.struct("movie_id", "count")))
    repeated_ids = F.transform(
        movie_counts,
        lambda item: F.array_repeat(item["movie_id"], item["count"].cast("int")),
    )
    return counts.groupBy(*keys).agg(F.flatten(repeated_ids).alias("movie_ids"))


def build_baskets(df: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Build one basket per key, sorted ascending, containing the ``movie_id`` of each of the key's rows.

    Duplicates are pre-aggregated, so even a hot key collects at most one entry per catalog movie.
    """
    return baskets_from_counts(df.groupBy(*keys, "movie_id").count(), keys)
