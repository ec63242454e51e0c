"""Level-wise sequential pattern mining over rating histories (Srikant and Agrawal, "GSP", 1996).

A user supports a sequence if they first rated its movies at strictly increasing times, with or without other
movies in between. A history has one entry per movie that is in a frequent pair, regardless of repeat ratings. The
histories are shuffled once and reused by :class:`SupportCounter` at every level, regardless of the candidate count.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.containment import IN_ORDER, SupportCounter
from reelmine.operators.itemsets import (
    MinSupport,
    as_itemsets,
    filter_frequent,
    generate_next_candidates,
)
from reelmine.operators.pairs import explode_both_directions
from reelmine.operators.rules import mine_member_pairs
from reelmine.operators.skew import lookup_join
from reelmine.sources.scratch import materialize


def mine_sequence_levels(
    ratings: DataFrame, support: MinSupport, max_size: int
) -> Iterator[DataFrame]:
    """Yield ``(movie_ids, support, confidence)`` for the frequent sequences of each size from 2 to ``max_size``.

    Confidence is the support of a sequence divided by the support of its prefix (all but the last movie).
    """
    if max_size < 2:
        raise ValueError("a sequence has at least two movies")
    first_ratings = materialize(
        ratings.groupBy("user_id", "movie_id").agg(F.min("ts").alias("ts"))
    )
    min_support = support.of(first_ratings.select("user_id").distinct().count())
    movies, pairs = mine_member_pairs(first_ratings, ["user_id"], min_support)
    ordered_pairs = pairs.select(explode_both_directions("movie_id", "next"))
    pruned_ratings = lookup_join(
        first_ratings,
        materialize(ordered_pairs.select("movie_id").distinct()),
        "movie_id",
        "left_semi",
    )
    by_user = pruned_ratings.groupBy("user_id").agg(
        F.collect_list(F.struct("movie_id", "ts")).alias("rated")
    )
    histories = by_user.select("rated.movie_id", "rated.ts").toDF("movie_ids", "times")
    counter = SupportCounter(
        materialize(histories.filter(F.size("times") > 1)), IN_ORDER
    )

    level = as_itemsets(movies)
    candidates = ordered_pairs.select(F.array("movie_id", "next").alias("movie_ids"))
    for size in range(2, max_size + 1):
        frequent = filter_frequent(
            counter.supports(materialize(candidates)), min_support
        )
        prefixes = level.select(
            F.col("movie_ids").alias("start"), F.col("support").alias("start_support")
        )
        joined = frequent.withColumn("start", F.slice("movie_ids", 1, size - 1)).join(
            prefixes, "start"
        )
        confidence = F.col("support") / F.col("start_support")
        level = materialize(
            joined.select("movie_ids", "support", confidence.alias("confidence"))
        )
        yield level
        candidates = generate_next_candidates(level, ascending=False)
