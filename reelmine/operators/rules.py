"""Mine, evaluate and apply association rules of the form antecedent -> consequent."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.functions.dates import period_start
from reelmine.operators.catalog import with_genres
from reelmine.operators.containment import count_itemset_supports
from reelmine.operators.itemsets import (
    MinSupport,
    as_itemsets,
    as_movies,
    filter_frequent,
    count_movie_supports,
    explode_leave_one_out,
)
from reelmine.operators.pairs import (
    explode_both_directions,
    find_frequent_pairs,
    tile_baskets,
    tile_members,
)
from reelmine.operators.ranking import with_running_totals, top_n_per_group
from reelmine.operators.skew import Salting, lookup_join
from reelmine.session import derive_session, limit_rows_per_task, bind_to_session
from reelmine.sources.scratch import materialize, materialize_with_metrics

# A movie's rules are joined to its users in pages of this size, in descending order of confidence.
RULES_PER_PAGE = 64
# Target number of candidates sorted per task. A candidate (offer) is one rule applied to one user.
_OFFERS_PER_TASK = 750_000


class MinedPairs(NamedTuple):
    """The frequent ``movies (movie_id, support)`` and ``pairs (movie_id, other_movie_id, support)``."""

    movies: DataFrame
    pairs: DataFrame


def mine_pairs(baskets: DataFrame, min_support: int) -> MinedPairs:
    """Find the frequent movies and movie pairs in ``baskets``."""
    movies = materialize(filter_frequent(count_movie_supports(baskets), min_support))
    return MinedPairs(
        movies,
        materialize(find_frequent_pairs(tile_baskets(baskets, movies), min_support)),
    )


def mine_member_pairs(
    members: DataFrame,
    keys: Sequence[str],
    min_support: int,
    occurrences: str | None = None,
) -> MinedPairs:
    """Like :func:`mine_pairs`, for input with one row per basket (``keys``) and distinct ``movie_id``.

    If a basket can contain a movie more than once, ``occurrences`` names the column holding the count.
    """
    support = F.sum(occurrences) if occurrences else F.count("*")
    movies = materialize(
        filter_frequent(
            members.groupBy("movie_id").agg(support.alias("support")), min_support
        )
    )
    return MinedPairs(
        movies,
        materialize(
            find_frequent_pairs(tile_members(members, keys, movies), min_support)
        ),
    )


def generate_pair_rules(mined: MinedPairs) -> DataFrame:
    """Generate both rules for each pair, with ``pair_support``, ``antecedent_support`` and ``confidence``."""
    directed = mined.pairs.select(
        explode_both_directions("antecedent", "consequent"),
        F.col("support").alias("pair_support"),
    )
    return _with_support_of(directed, "antecedent", mined.movies).withColumn(
        "confidence", F.col("pair_support") / F.col("antecedent_support")
    )


def _with_support_of(rules: DataFrame, side: str, movies: DataFrame) -> DataFrame:
    """Add ``<side>_support``, the support of the movie in column ``side``."""
    supports = movies.select(
        F.col("movie_id").alias(side), F.col("support").alias(f"{side}_support")
    )
    return lookup_join(rules, supports, side)


def with_lift(
    rules: DataFrame, movies: DataFrame, n_baskets: int | Column
) -> DataFrame:
    """Add ``lift``: the confidence divided by the fraction of all baskets that contain the consequent."""
    lift = F.col("confidence") * n_baskets / F.col("consequent_support")
    return _with_support_of(rules, "consequent", movies).select(
        *rules.columns, lift.alias("lift")
    )


def generate_itemset_rules(
    itemsets: DataFrame, n_baskets: int, min_confidence: float
) -> DataFrame:
    """Generate the rules that meet ``min_confidence`` from frequent itemsets.

    Each rule has one movie of an itemset as its ``consequent`` and the rest as its ``antecedent``.
    """
    splits = explode_leave_one_out(itemsets.filter(F.size("movie_ids") > 1)).select(
        F.col("subset").alias("antecedent"),
        F.col("left_out").alias("consequent"),
        "support",
    )
    antecedents = itemsets.select(
        F.col("movie_ids").alias("antecedent"), F.col("support").alias("base")
    )
    rules = splits.join(antecedents, "antecedent").select(
        *splits.columns, (F.col("support") / F.col("base")).alias("confidence")
    )
    movies = as_movies(itemsets.filter(F.size("movie_ids") == 1))
    return with_lift(
        rules.filter(F.col("confidence") >= min_confidence), movies, n_baskets
    )


def evaluate_rules(mined: MinedPairs, new_baskets: DataFrame) -> DataFrame:
    """Compute each mined rule's supports and confidence on held-out baskets."""
    pair_supports = count_itemset_supports(new_baskets, as_itemsets(mined.pairs))
    antecedent_supports = count_movie_supports(new_baskets).toDF(
        "antecedent", "new_antecedent_support"
    )
    return (
        generate_pair_rules(mined)
        .withColumn("movie_ids", F.sort_array(F.array("antecedent", "consequent")))
        .join(
            pair_supports.withColumnRenamed("support", "new_pair_support"), "movie_ids"
        )
        .join(antecedent_supports, "antecedent", "left")
        .fillna(0, ["new_antecedent_support"])
        .select(
            "antecedent",
            "consequent",
            "confidence",
            "new_pair_support",
            "new_antecedent_support",
        )
        .withColumn(
            "new_confidence", F.try_divide("new_pair_support", "new_antecedent_support")
        )
    )


def recommend_by_rules(ratings: DataFrame, rules: DataFrame, n: int) -> DataFrame:
    """Return each user's top ``n`` unrated movies, ranked by the highest-confidence rule from a movie they rated.

    ``ratings`` has one row per ``user_id`` and ``movie_id``; ``rules`` has both directions of every pair.
    A user who rated m antecedents can have rated at most m - 1 consequents of any one of them. Rules beyond
    an antecedent's top m - 1 + n are thus outranked by n others and can be pruned without changing the result.
    """
    pages = _paginate_rules(rules)
    rule_counts = pages.groupBy(F.col("page.movie_id").alias("movie_id")).agg(
        F.sum(F.size("rules")).alias("n_rules")
    )
    rated_antecedents = materialize(
        lookup_join(ratings.select("user_id", "movie_id"), rule_counts, "movie_id")
    )
    rule_limit = F.col("count") - 1 + n
    user_stats, metrics = materialize_with_metrics(
        rated_antecedents.groupBy("user_id").agg(
            F.count("*").alias("count"), F.sum("n_rules").alias("n_rules")
        ),
        most_offers=F.sum(
            F.least(F.col("count") * rule_limit, "n_rules") + F.col("count")
        ),
    )
    user_counts = user_stats.select("user_id", "count")
    by_user = _repartition_by_user(rated_antecedents, metrics["most_offers"] or 0)
    with_counts = lookup_join(
        by_user, user_counts, "user_id", probe=Salting.for_counts(user_counts)
    )
    page_starts = F.sequence(
        F.lit(0),
        F.greatest(F.least(rule_limit, "n_rules") - 1, F.lit(0)),
        F.lit(RULES_PER_PAGE),
    )
    user_pages = with_counts.withColumn("start", F.explode(page_starts))

    # Each rated movie emits a sentinel that excludes it, avoiding a join that would shuffle and sort all candidates.
    sentinel = F.struct(
        F.lit(None).alias("doubt"), F.col("movie_id").alias("consequent")
    )
    page_candidates = F.concat(
        F.array(sentinel),
        F.slice("rules", 1, (rule_limit - F.col("start")).cast("int")),
    )
    candidates = lookup_join(
        user_pages.withColumn("page", F.struct("movie_id", "start")), pages, "page"
    ).select(
        "user_id",
        F.col("movie_id").alias("because_of"),
        F.inline(page_candidates).alias("doubt", "movie_id"),
    )
    is_rated = F.count_if(F.col("movie_id") == F.col("because_of")) > 0
    best_rules = (
        candidates.groupBy("user_id", "movie_id")
        .agg(
            F.min(F.struct("doubt", "because_of")).alias("best"),
            is_rated.alias("is_rated"),
        )
        .filter(~F.col("is_rated"))
        .select(
            "user_id",
            "movie_id",
            (-F.col("best.doubt")).alias("confidence"),
            "best.because_of",
        )
    )
    recommendations = top_n_per_group(
        best_rules, ["user_id"], [F.desc("confidence"), "movie_id"], n
    )
    return recommendations.select(
        "user_id", "place", "movie_id", "confidence", "because_of"
    )


def _repartition_by_user(ratings: DataFrame, n_candidates: int) -> DataFrame:
    """Repartition by user, in a Spark session with one shuffle partition per ``_OFFERS_PER_TASK`` candidates.

    AQE partition coalescing is disabled because the input size does not predict the number of candidates generated.
    """
    spark = ratings.sparkSession
    n_partitions = max(
        math.ceil(n_candidates / _OFFERS_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    conf = {
        "spark.sql.shuffle.partitions": n_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return bind_to_session(ratings, derive_session(spark, conf)).repartition("user_id")


def _paginate_rules(rules: DataFrame) -> DataFrame:
    """Group rules into ``(page, rules)`` rows, keyed by the antecedent ``movie_id`` and the page's ``start`` offset.

    Rules are numbered over range partitions, so sorting a heavily skewed antecedent is spread across many tasks.
    """
    materialized = materialize(rules.select("antecedent", "consequent", "confidence"))
    ranked = with_running_totals(
        materialized,
        ["antecedent"],
        [F.desc("confidence"), "consequent"],
        position=F.lit(1),
    )
    with_offsets = ranked.withColumn(
        "start", F.col("position") - F.col("position") % RULES_PER_PAGE
    )
    sorted_rules = F.sort_array(
        F.collect_list(F.struct((-F.col("confidence")).alias("doubt"), "consequent"))
    )
    pages = with_offsets.groupBy("antecedent", "start").agg(sorted_rules.alias("rules"))
    return materialize(
        pages.select(
            F.struct(F.col("antecedent").alias("movie_id"), "start").alias("page"),
            "rules",
        )
    )


def mine_genre_rules(
    ratings: DataFrame, catalog: DataFrame, support: MinSupport
) -> DataFrame:
    """Mine rules between genres for all periods at once, with one basket per user and period.

    Each period has its own minimum support, derived from its basket count.
    """
    period_ratings = limit_rows_per_task(ratings).select(
        "user_id", "movie_id", period_start(F.col("ts")).alias("period")
    )
    members = materialize(
        with_genres(period_ratings, catalog.select("movie_id", "genres"))
        .select("period", "user_id", "genre")
        .distinct()
    )
    basket_counts = members.groupBy("period").agg(
        F.count_distinct("user_id").alias("n_baskets")
    )
    # Give each frequent (period, genre) a surrogate movie_id so the movie pair operators can be reused.
    items = materialize(
        members.groupBy("period", "genre")
        .agg(F.count("*").alias("support"))
        .join(basket_counts, "period")
        .withColumn("minimum", support.of_column(F.col("n_baskets")))
        .filter(F.col("support") >= F.col("minimum"))
        .withColumn("movie_id", F.monotonically_increasing_id())
    )
    item_key = F.struct("period", "genre").alias("item")
    members_with_ids = lookup_join(
        members.select("period", "user_id", item_key),
        items.select(item_key, "movie_id"),
        "item",
    )
    pairs = find_frequent_pairs(
        tile_members(members_with_ids, ["period", "user_id"], items), support.at_least
    )

    antecedents = items.select(
        F.col("movie_id").alias("antecedent"), "period", "genre", "minimum", "n_baskets"
    )
    consequents = items.select(
        F.col("movie_id").alias("consequent"), F.col("genre").alias("other_genre")
    )
    rules = (
        generate_pair_rules(MinedPairs(items, pairs))
        .join(antecedents, "antecedent")
        .join(consequents, "consequent")
    )
    return with_lift(
        rules.filter(F.col("pair_support") >= F.col("minimum")),
        items,
        F.col("n_baskets"),
    ).select(
        "period",
        F.col("genre").alias("antecedent"),
        F.col("other_genre").alias("consequent"),
        "pair_support",
        "confidence",
        "lift",
    )
