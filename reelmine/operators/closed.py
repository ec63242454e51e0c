"""Mine closed frequent itemsets, i.e. those with no superset of equal support.

Many copies of one basket of n movies produce 2**n frequent itemsets but only one closed itemset, so closed
itemsets are enumerated directly (Uno et al., "LCM", 2004). A *seed* is a closed itemset plus one movie, its *core*.
Each pass counts the joint support of every seed with its candidate extensions. Movies that always co-occur with
the seed form its closure, and the remaining frequent extensions generate the next seeds.

Extensions are stored one per row. Only the movies of a closed itemset are ever collected into an array.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.baskets import deduplicate_basket_items
from reelmine.operators.containment import SupportCounter
from reelmine.operators.itemsets import (
    filter_frequent,
    count_movie_supports,
    union_levels,
)
from reelmine.operators.pairs import (
    explode_both_directions,
    find_frequent_pairs,
    tile_baskets,
)
from reelmine.operators.skew import lookup_join
from reelmine.sources.scratch import materialize, materialize_with_metrics


def mine_closed_itemsets(baskets: DataFrame, min_support: int) -> DataFrame:
    """Return the closed frequent itemsets as ``(movie_ids, support, is_maximal)``.

    Support is a basket count. An itemset is maximal if it has no frequent superset.
    """
    baskets = deduplicate_basket_items(baskets)
    frequent_movies = materialize(
        filter_frequent(count_movie_supports(baskets), min_support)
    )
    counter = SupportCounter(baskets)
    tiled = tile_baskets(baskets, frequent_movies)
    pairs = materialize(find_frequent_pairs(tiled, min_support)).select(
        explode_both_directions("core", "movie_id"), "support"
    )
    degrees = materialize(pairs.groupBy("core").agg(F.count("*").alias("n_partners")))

    seeds = frequent_movies.withColumnRenamed("movie_id", "core").withColumn(
        "seed", F.array("core")
    )
    joint_support = F.col("support").alias("joint_support")
    extensions = pairs.select(F.array("core").alias("seed"), "movie_id", joint_support)
    levels = []
    while True:
        closures, metrics = materialize_with_metrics(
            _compute_closures(seeds, extensions), n_growing=F.count_if("can_grow")
        )
        levels.append(
            closures.select(
                "movie_ids", "support", (F.col("n_options") == 0).alias("is_maximal")
            )
        )
        if not metrics["n_growing"]:
            return union_levels(levels)
        parents = closures.filter("can_grow").withColumnRenamed("movie_ids", "parent")
        parent_extensions = materialize(
            extensions.join(parents, "seed").filter(
                F.col("joint_support") < F.col("support")
            )
        )
        seeds = _generate_next_seeds(parent_extensions)
        candidates = materialize(
            _generate_candidate_extensions(
                lookup_join(seeds, degrees, "core"), parent_extensions, pairs
            )
        )
        supports = counter.supports(candidates.select("movie_ids").distinct())
        frequent_candidates = candidates.join(
            filter_frequent(supports, min_support), "movie_ids"
        )
        extensions = materialize(
            frequent_candidates.select("seed", "movie_id", joint_support)
        )


def _compute_closures(seeds: DataFrame, extensions: DataFrame) -> DataFrame:
    """Compute each seed's closure (``movie_ids``) and count the extensions outside it (``n_options``).

    A seed is dropped if its closure adds a movie ID smaller than its core, since another seed yields the same itemset.
    """
    is_implied = F.col("joint_support") == F.col("support")
    remaining_extension = F.when(~is_implied, F.col("movie_id"))
    return (
        seeds.join(extensions, "seed", "left")
        .groupBy("seed", "core", "support")
        .agg(
            F.collect_list(F.when(is_implied, F.col("movie_id"))).alias("implied"),
            F.count(remaining_extension).alias("n_options"),
            F.bool_or(remaining_extension > F.col("core")).alias("can_grow"),
        )
        .filter(F.forall("implied", lambda movie_id: movie_id > F.col("core")))
        .withColumn("movie_ids", F.sort_array(F.concat("seed", "implied")))
        .drop("implied")
    )


def _generate_next_seeds(parent_extensions: DataFrame) -> DataFrame:
    """Create a seed from each closed ``parent`` itemset and each extension whose ID is greater than its core."""
    return parent_extensions.filter(F.col("movie_id") > F.col("core")).select(
        F.array_append("parent", F.col("movie_id")).alias("seed"),
        F.col("movie_id").alias("core"),
        F.col("joint_support").alias("support"),
        "parent",
        "n_options",
    )


def _generate_candidate_extensions(
    seeds: DataFrame, parent_extensions: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return ``(seed, movie_id, movie_ids)`` for movies that are frequent with both a seed's parent and its core.

    Candidates come from the side with fewer such movies and are filtered by a semi join with the other. This avoids
    generating every pair of movies that co-occur with a very popular one.
    """
    siblings = parent_extensions.select("parent", "movie_id")
    partners = pairs.select("core", "movie_id")
    use_parent = F.col("n_options") <= F.col("n_partners")
    from_parent = (
        seeds.filter(use_parent)
        .join(siblings, "parent")
        .join(partners, partners.columns, "left_semi")
    )
    from_core = (
        seeds.filter(~use_parent)
        .join(partners, "core")
        .join(siblings, siblings.columns, "left_semi")
    )
    extended_itemset = F.sort_array(F.array_append("seed", F.col("movie_id")))
    return from_parent.unionByName(from_core).select(
        "seed", "movie_id", extended_itemset.alias("movie_ids")
    )
