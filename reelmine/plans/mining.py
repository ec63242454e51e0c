"""Plans for mining frequent itemsets and association rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.functions.text import join_with_commas
from reelmine.jobs import merging, mining
from reelmine.operators import closed, itemsets, rules
from reelmine.operators.baskets import deduplicate_basket_items
from reelmine.operators.catalog import with_titles
from reelmine.operators.itemsets import MinSupport
from reelmine.operators.preferences import filter_liked_ratings
from reelmine.operators.similarity import audiences
from reelmine.plans.data import DataFolder, log_and_get_rows, format_movie_ids
from reelmine.sources.formats import parse_baskets, filter_well_formed
from reelmine.sources.scratch import materialize, new_scratch_location

STANDARD_SUPPORT = MinSupport(at_least=5, one_in=500)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of up to three movies from the incoming baskets."""
    lines = DataFolder(spark, data_dir).table("basket_lines")
    result = mining.frequent_itemsets(
        lines, new_scratch_location(spark), STANDARD_SUPPORT, max_size=3
    )
    return format_movie_ids(log_and_get_rows(result), "size")


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate rules in both directions, with confidence, for each frequent pair in the incoming baskets."""
    lines = DataFolder(spark, data_dir).table("basket_lines")
    result = mining.mine_association_rules(
        lines, new_scratch_location(spark), STANDARD_SUPPORT
    )
    return log_and_get_rows(result).select("antecedent", "consequent", "confidence")


def ratings_to_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: convert raw ratings to a basket file, then mine pair rules from it."""
    lines = DataFolder(spark, data_dir).table("rating_lines")
    return log_and_get_rows(
        mining.ratings_to_rules(lines, new_scratch_location(spark), STANDARD_SUPPORT)
    )


def resume_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets up to size 2 from the stored baskets, then resume from the saved output up to size 5."""
    baskets = DataFolder(spark, data_dir).baskets()
    output_dir = new_scratch_location(spark)
    min_support = STANDARD_SUPPORT.of(baskets.count())
    mining.save_itemsets_by_size(baskets, output_dir, min_support, max_size=2)
    return format_movie_ids(
        mining.save_itemsets_by_size(baskets, output_dir, min_support, max_size=5),
        "size",
    )


def refresh_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the incoming baskets and report which itemsets become, remain or are no longer frequent."""
    data = DataFolder(spark, data_dir)
    table_dir = new_scratch_location(spark)
    merging.store_itemsets(data.baskets(), table_dir, STANDARD_SUPPORT, max_size=3)
    result = merging.merge_itemsets(
        data.table("basket_lines"), "basket_lines", table_dir
    )
    return format_movie_ids(log_and_get_rows(result))


def frequent_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent movies in the stored baskets, as a cheap single pass to estimate the size of a mining run."""
    baskets = DataFolder(spark, data_dir).baskets()
    return itemsets.filter_frequent(
        itemsets.count_movie_supports(baskets), STANDARD_SUPPORT.of(baskets.count())
    )


def candidate_supports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact support for the candidate pairs and triples generated from frequent itemsets.

    Infrequent candidates are included to show which fall just below the minimum support.
    """
    baskets = DataFolder(spark, data_dir).baskets()
    min_support = MinSupport(at_least=5, one_in=100).of(baskets.count())
    return format_movie_ids(
        itemsets.count_candidate_supports(baskets, min_support, max_size=3), "size"
    )


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine closed frequent itemsets of any size and flag the maximal ones."""
    baskets = DataFolder(spark, data_dir).baskets()
    return format_movie_ids(
        closed.mine_closed_itemsets(baskets, STANDARD_SUPPORT.of(baskets.count())),
        "size",
    )


def approx_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the frequent itemsets of up to three movies, using a minimum support of 0.5%.

    The higher threshold leaves few candidates of each size, so support is counted over all baskets.
    """
    baskets = deduplicate_basket_items(DataFolder(spark, data_dir).baskets())
    min_support = MinSupport(at_least=5, one_in=200).of(baskets.count())
    return format_movie_ids(
        itemsets.frequent_itemsets(baskets, min_support, max_size=3), "size"
    )


def multi_item_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules with up to three movies in the antecedent and confidence of at least 0.5, including their lift."""
    baskets = deduplicate_basket_items(DataFolder(spark, data_dir).baskets())
    n_baskets = baskets.count()
    itemsets_df = itemsets.frequent_itemsets(
        baskets, STANDARD_SUPPORT.of(n_baskets), max_size=4
    )
    rules_df = rules.generate_itemset_rules(itemsets_df, n_baskets, min_confidence=0.5)
    return rules_df.withColumn("antecedent", join_with_commas(F.col("antecedent")))


def rule_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate pair rules mined from the stored baskets, using the incoming baskets as a holdout set."""
    data = DataFolder(spark, data_dir)
    baskets = data.baskets()
    holdout_baskets = materialize(
        filter_well_formed(parse_baskets(data.table("basket_lines"))).select(
            "movie_ids"
        )
    )
    return rules.evaluate_rules(
        rules.mine_pairs(baskets, STANDARD_SUPPORT.of(baskets.count())), holdout_baskets
    )


def liked_movie_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine "users who liked X also liked Y" rules, with lift and movie titles."""
    data = DataFolder(spark, data_dir)
    likes = audiences(filter_liked_ratings(data.ratings()))
    catalog = data.catalog()
    n_baskets = likes.select("user_id").distinct().count()
    mined_pairs = rules.mine_member_pairs(
        likes, ["user_id"], STANDARD_SUPPORT.of(n_baskets)
    )
    rules_df = rules.with_lift(
        rules.generate_pair_rules(mined_pairs), mined_pairs.movies, n_baskets
    )
    for movie_col in ("antecedent", "consequent"):
        rules_df = with_titles(
            rules_df, catalog, movie=movie_col, title=f"{movie_col}_title"
        )
    title_cols = ["antecedent_title", "consequent_title"]
    return rules_df.select(
        "antecedent", "consequent", *title_cols, "pair_support", "confidence", "lift"
    )


def rule_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five unrated movies per user, using pair rules whose antecedent the user has rated."""
    rating_counts = materialize(
        DataFolder(spark, data_dir).ratings().groupBy("user_id", "movie_id").count()
    )
    min_support = STANDARD_SUPPORT.of(
        rating_counts.select("user_id").distinct().count()
    )
    mined_pairs = rules.mine_member_pairs(
        rating_counts, ["user_id"], min_support, occurrences="count"
    )
    return rules.recommend_by_rules(
        rating_counts, rules.generate_pair_rules(mined_pairs), 5
    )


def genre_rules_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between genres rated by the same users in each five-year period."""
    data = DataFolder(spark, data_dir)
    return rules.mine_genre_rules(
        data.ratings(), data.catalog(), MinSupport(at_least=5, one_in=100)
    )


def frequent_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent sequences of two to four movies, with the confidence that the last movie follows the prefix."""
    ratings = DataFolder(spark, data_dir).ratings()
    result = mining.mine_frequent_sequences(
        ratings, new_scratch_location(spark), STANDARD_SUPPORT, max_size=4
    )
    return format_movie_ids(log_and_get_rows(result), "size")
