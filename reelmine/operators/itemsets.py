"""Mine frequent itemsets of every size.

Pairs are counted in tiles, and all larger itemsets are mined by pattern growth in one more pass. If there are too many
frequent pairs for that, mining falls back to level-wise Apriori (Agrawal and Srikant, 1994), with the same result.

An itemset is a row ``(movie_ids, support)`` with ascending ids. The support of a single movie is its
number of occurrences, so a movie listed twice in a basket counts twice. The support of a larger itemset
is the number of baskets that contain all its movies. For supports that always count baskets, pass the
baskets through :func:`reelmine.operators.baskets.deduplicate_basket_items` first.
"""

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.operators.containment import SupportCounter, count_itemset_supports
from reelmine.operators.growth import mine_by_pattern_growth
from reelmine.operators.pairs import find_frequent_pairs, tile_baskets
from reelmine.operators.ranking import number_rows
from reelmine.sources.scratch import materialize, materialize_with_count


@dataclass(frozen=True)
class MinSupport:
    """A support threshold: an absolute minimum ``at_least`` and an optional relative minimum of 1 / ``one_in``."""

    at_least: int
    one_in: int | None = None

    def __post_init__(self) -> None:
        if self.at_least < 1 or (self.one_in is not None and self.one_in < 1):
            raise ValueError(f"a support threshold must be at least 1: {self}")

    def of(self, n_baskets: int) -> int:
        """Return the absolute threshold for ``n_baskets`` baskets, rounded up."""
        return max(self.at_least, math.ceil(n_baskets / (self.one_in or math.inf)))

    def of_column(self, n_baskets: Column) -> Column:
        """Return :meth:`of` as a column expression, for a per-row basket count."""
        return F.greatest(
            F.lit(self.at_least), F.ceil(n_baskets / (self.one_in or math.inf))
        )


def count_movie_supports(baskets: DataFrame) -> DataFrame:
    """Count the occurrences of each movie as ``(movie_id, support)``."""
    exploded = baskets.select(F.explode("movie_ids").alias("movie_id"))
    return exploded.groupBy("movie_id").agg(F.count("*").alias("support"))


def filter_frequent(supports: DataFrame, min_support: int) -> DataFrame:
    """Return the rows whose support is at least ``min_support``."""
    return supports.filter(F.col("support") >= min_support)


def as_itemsets(supports: DataFrame) -> DataFrame:
    """Convert movie or pair supports to the itemset schema."""
    id_columns = [
        name for name in ("movie_id", "other_movie_id") if name in supports.columns
    ]
    return supports.select(F.array(*id_columns).alias("movie_ids"), "support")


def as_movies(singletons: DataFrame) -> DataFrame:
    """Convert itemsets of size 1 to ``(movie_id, support)``."""
    return singletons.select(F.col("movie_ids")[0].alias("movie_id"), "support")


def as_pairs(pairs: DataFrame) -> DataFrame:
    """Convert itemsets of size 2 to ``(movie_id, other_movie_id, support)``."""
    movie_ids = F.col("movie_ids")
    return pairs.select(
        movie_ids[0].alias("movie_id"), movie_ids[1].alias("other_movie_id"), "support"
    )


def explode_leave_one_out(itemsets: DataFrame) -> DataFrame:
    """Explode each itemset to one row per movie, with that movie as ``left_out`` and the others as ``subset``."""
    return itemsets.withColumn("left_out", F.explode("movie_ids")).withColumn(
        "subset", F.array_remove("movie_ids", F.col("left_out"))
    )


def union_levels(levels: Iterable[DataFrame]) -> DataFrame:
    """Union itemsets of several sizes into one DataFrame."""
    return reduce(DataFrame.unionByName, levels)


def generate_next_candidates(level: DataFrame, ascending: bool = True) -> DataFrame:
    """Generate the itemsets that are one movie larger than those in ``level`` and have all their subsets in it.

    A movie extends an itemset if it also extends each leave-one-out subset. Candidates come only from the subset
    with the fewest extensions, so the movies that co-occur with a very popular one are never cross-joined.
    If ``ascending`` is false, the rows are sequences, which a movie of any id may extend.
    """
    itemsets = level.select("movie_ids")
    size = F.size("movie_ids")
    last_movie = F.element_at("movie_ids", -1)
    extensions = itemsets.select(
        F.slice("movie_ids", 1, size - 1).alias("subset"), last_movie.alias("added")
    )
    most_selective_subsets = (
        explode_leave_one_out(itemsets)
        .join(extensions.groupBy("subset").count(), "subset")
        .groupBy("movie_ids")
        .agg(
            F.min_by("subset", "count").alias("subset"), F.count("*").alias("n_subsets")
        )
        .filter(F.col("n_subsets") == size)
    )
    candidates = most_selective_subsets.join(extensions, "subset")
    if ascending:
        candidates = candidates.filter(F.col("added") > last_movie)
    matched_subsets = explode_leave_one_out(candidates).join(
        extensions, ["subset", "added"], "left_semi"
    )
    valid_candidates = (
        matched_subsets.groupBy("movie_ids", "added")
        .count()
        .filter(F.col("count") == size)
    )
    return valid_candidates.select(
        F.array_append("movie_ids", F.col("added")).alias("movie_ids")
    )


def extend_itemsets(itemsets: DataFrame, movies: DataFrame) -> DataFrame:
    """Extend each itemset by each of ``movies`` with a greater id than its last movie, which must be in ``movies``.

    The movies are indexed, and each itemset is equi-joined to the range of indexes after its last movie's,
    so the cost is proportional to the output size.
    """
    indexed_movies = number_rows(movies.select("movie_id"), ["movie_id"], "position")
    last_position = indexed_movies.count() - 1
    with_last_movie = itemsets.select(
        "movie_ids", F.element_at("movie_ids", -1).alias("movie_id")
    )
    later_positions = F.explode(F.sequence(F.col("position") + 1, F.lit(last_position)))
    return (
        with_last_movie.join(indexed_movies, "movie_id")
        .filter(F.col("position") < last_position)
        .repartition(itemsets.sparkSession.sparkContext.defaultParallelism, "movie_ids")
        .select("movie_ids", later_positions.alias("position"))
        .join(indexed_movies, "position")
        .select(F.array_append("movie_ids", F.col("movie_id")).alias("movie_ids"))
    )


def mine_itemset_levels(
    baskets: DataFrame,
    min_support: int,
    max_size: int | None = None,
    finished: Sequence[DataFrame] = (),
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of each size, up to ``max_size`` or the first empty level.

    ``finished`` holds the levels completed by an earlier run, starting at size 1; mining resumes after them.
    """
    if min_support < 1 or (max_size is not None and max_size < 1):
        raise ValueError("the minimum support and the largest size must be at least 1")
    if finished and finished[-1].isEmpty():
        return
    levels = list(finished)
    counter = SupportCounter(baskets.filter(F.size("movie_ids") >= 3))

    @cache
    def run_pattern_growth() -> DataFrame | None:
        itemsets = mine_by_pattern_growth(
            baskets, as_pairs(levels[1]), min_support, max_size
        )
        return itemsets if itemsets is None or max_size == 3 else materialize(itemsets)

    def count_level_supports(size: int) -> DataFrame:
        if size == 1:
            return as_itemsets(count_movie_supports(baskets))
        if size == 2:
            return as_itemsets(
                find_frequent_pairs(
                    tile_baskets(baskets, as_movies(levels[0])), min_support
                )
            )
        if run_pattern_growth() is None:
            return counter.supports(generate_next_candidates(levels[-1]))
        return run_pattern_growth().filter(F.size("movie_ids") == size)

    for size in itertools.islice(itertools.count(1), len(levels), max_size):
        level, n_itemsets = materialize_with_count(
            filter_frequent(count_level_supports(size), min_support)
        )
        levels.append(level)
        yield level
        if not n_itemsets:
            return


def frequent_itemsets(
    baskets: DataFrame, min_support: int, max_size: int | None = None
) -> DataFrame:
    """Return all itemsets of up to ``max_size`` movies whose support is at least ``min_support``."""
    return union_levels(mine_itemset_levels(baskets, min_support, max_size))


def count_candidate_supports(
    baskets: DataFrame, min_support: int, max_size: int
) -> DataFrame:
    """Count the exact support, even if 0, of each frequent itemset extended by each frequent movie with a greater id."""
    levels = list(mine_itemset_levels(baskets, min_support, max_size - 1))
    candidates = extend_itemsets(union_levels(levels), as_movies(levels[0]))
    return count_itemset_supports(baskets, candidates).withColumn(
        "is_frequent", F.col("support") >= min_support
    )
