"""Incrementally maintain exact frequent itemsets as new baskets arrive.

A previously infrequent itemset can only become frequent if the new baskets make up the missing support. For a
large batch, :func:`refresh_supports` mines the new baskets and rescans the history only for the few itemsets
that pass this test (Cheung et al., "FUP", 1996). In a small batch nearly every itemset would pass it, so
:func:`track_supports` defers the rescan and maintains an upper bound instead (Manku and Motwani, 2002).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.containment import count_itemset_supports
from reelmine.operators.itemsets import (
    as_itemsets,
    as_movies,
    filter_frequent,
    count_movie_supports,
    generate_next_candidates,
    union_levels,
)
from reelmine.operators.pairs import find_frequent_pairs, tile_baskets
from reelmine.sources.scratch import materialize, materialize_with_count

TRACKED_SCHEMA = "movie_ids array<bigint>, support bigint, unseen bigint"


def refresh_supports(
    known_supports: DataFrame,
    old_baskets: DataFrame,
    new_baskets: DataFrame,
    *,
    old_minimum: int,
    new_minimum: int,
    max_size: int,
) -> DataFrame:
    """Return ``(movie_ids, support_before, support)`` for every known or newly frequent itemset.

    ``known_supports`` must hold the exact supports in ``old_baskets`` of at least all itemsets that reach
    ``old_minimum``. The result also includes candidates that were counted but turned out to be infrequent.
    """
    if new_minimum < old_minimum:
        raise ValueError("a lower minimum support needs the history to be mined again")
    min_delta = new_minimum - old_minimum + 1
    levels: list[DataFrame] = []
    for size in range(1, max_size + 1):
        existing = _filter_by_size(known_supports, size)
        frequent_levels = [filter_frequent(level, new_minimum) for level in levels]
        candidates = _find_incremental_candidates(
            new_baskets, size, min_delta, frequent_levels
        )
        new_candidates, n_new_candidates = materialize_with_count(
            candidates.join(existing, "movie_ids", "left_anti")
        )

        old_supports = existing
        deltas = _supports(new_baskets, existing, size)
        if n_new_candidates:
            old_supports = old_supports.unionByName(
                _supports(old_baskets, new_candidates, size)
            )
            deltas = deltas.unionByName(new_candidates)
        partial_supports = old_supports.withColumn(
            "support_before", F.col("support")
        ).unionByName(deltas, allowMissingColumns=True)
        totals = partial_supports.groupBy("movie_ids").agg(
            F.sum("support_before").alias("support_before"),
            F.sum("support").alias("support"),
        )
        levels.append(materialize(totals))
    return union_levels(levels)


def track_supports(
    tracked: DataFrame, new_baskets: DataFrame, *, old_floor: int, new_floor: int
) -> DataFrame:
    """Update the movies and pairs whose support may exceed a floor, without rescanning earlier baskets.

    A tracked itemset's exact support lies between ``support`` and ``support + unseen``, and that of any other is
    at most the floor. If this invariant holds for ``old_floor``, the result satisfies it for ``new_floor``.
    """

    def merge_deltas(deltas: DataFrame, size: int) -> DataFrame:
        joined = _filter_by_size(tracked, size).join(
            deltas.toDF("movie_ids", "added"), "movie_ids", "full"
        )
        filled = joined.fillna({"support": 0, "added": 0, "unseen": old_floor})
        updated = filled.select(
            "movie_ids", (F.col("support") + F.col("added")).alias("support"), "unseen"
        )
        return updated.filter(F.col("support") + F.col("unseen") > new_floor)

    movies = materialize(
        merge_deltas(as_itemsets(count_movie_supports(new_baskets)), 1)
    )
    candidates = _find_incremental_candidates(
        new_baskets, 2, new_floor - old_floor + 1, [movies]
    )
    pair_deltas = candidates.unionByName(
        count_itemset_supports(new_baskets, _filter_by_size(tracked, 2))
    ).distinct()
    return movies.unionByName(merge_deltas(pair_deltas, 2))


def compute_exact_supports(tracked: DataFrame, baskets: DataFrame) -> DataFrame:
    """Return the tracked itemsets with exact supports and ``unseen`` reset to 0, given all baskets so far."""
    approximate = tracked.filter(F.col("unseen") > 0)
    recounted = union_levels(
        _supports(baskets, _filter_by_size(approximate, size), size) for size in (1, 2)
    )
    return tracked.filter(F.col("unseen") == 0).unionByName(
        recounted.withColumn("unseen", F.lit(0))
    )


def _filter_by_size(itemsets: DataFrame, size: int) -> DataFrame:
    return itemsets.filter(F.size("movie_ids") == size)


def _find_incremental_candidates(
    new_baskets: DataFrame, size: int, min_delta: int, smaller_levels: list[DataFrame]
) -> DataFrame:
    """Return the itemsets that gain at least ``min_delta`` support and whose subsets are frequent."""
    if size == 1:
        return as_itemsets(
            filter_frequent(count_movie_supports(new_baskets), min_delta)
        )
    if size == 2:
        return as_itemsets(
            find_frequent_pairs(
                tile_baskets(new_baskets, as_movies(smaller_levels[0])), min_delta
            )
        )
    return filter_frequent(
        count_itemset_supports(
            new_baskets, generate_next_candidates(smaller_levels[-1])
        ),
        min_delta,
    )


def _supports(baskets: DataFrame, itemsets: DataFrame, size: int) -> DataFrame:
    if size > 1:
        return count_itemset_supports(baskets, itemsets)
    occurrences = as_itemsets(count_movie_supports(baskets))
    return (
        itemsets.select("movie_ids")
        .join(occurrences, "movie_ids", "left")
        .fillna(0, ["support"])
    )
