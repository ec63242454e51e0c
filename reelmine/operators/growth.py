"""Mine all frequent itemsets of three or more movies in one pass over the baskets by pattern growth (Han et al., 2000).

Each itemset is assigned to its rarest movie, and its other movies form frequent pairs with that one. The baskets are
therefore *projected*: those containing a movie are reduced to its candidate extensions, the more frequent movies it
pairs with. Identical patterns are counted map-side and summed in a shuffle, then one task mines each projection.

A projection with k extensions has at most 2 ** k patterns, regardless of the number of baskets. If it could still be
too large for a task, it is split during planning into projections with longer prefixes and fewer extensions.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelmine.kernels.growth import (
    ITEMSET_SCHEMA,
    PATTERN_SCHEMA,
    SMALLEST_SIZE,
    Projections,
)

# Maximum size of a projection: its pattern count times its extension count.
PROJECTION_BITS = 1 << 23
# Projections are sent to every task, so cap the movie references in them and in the frequent pairs they are built from.
MAX_PLANNED_MOVIES = 500_000


def mine_by_pattern_growth(
    baskets: DataFrame, pairs: DataFrame, min_support: int, max_size: int | None
) -> DataFrame | None:
    """Return ``(movie_ids, support)`` for all frequent itemsets of size 3 to ``max_size``, given all frequent ``pairs``.

    Return None if there are too many projections to send to the tasks. If there are none, the baskets are not read.
    """
    collected_pairs = (
        pairs.select("movie_id", "other_movie_id", "support")
        .limit(MAX_PLANNED_MOVIES // 2 + 1)
        .toArrow()
    )
    projections = (
        _plan_projections(collected_pairs, min_support, max_size or math.inf)
        if 2 * len(collected_pairs) <= MAX_PLANNED_MOVIES
        else None
    )
    if projections is None:
        return None

    def mine_projection(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from projections.itemsets(pa.concat_batches(list(batches)))

    return (
        baskets.select("movie_ids")
        .where((F.size("movie_ids") >= SMALLEST_SIZE) & bool(projections.listed))
        .mapInArrow(projections.patterns, from_arrow_schema(PATTERN_SCHEMA))
        .groupBy("projection", "pattern")
        .agg(F.sum("n_baskets").alias("n_baskets"))
        .groupBy("projection")
        .applyInArrow(mine_projection, from_arrow_schema(ITEMSET_SCHEMA))
    )


def _plan_projections(
    pairs: pa.Table, min_support: int, max_size: float
) -> Projections | None:
    """Plan the projections, measuring a movie's frequency by the total support of its pairs."""
    *movie_columns, supports = (column.to_numpy() for column in pairs.columns)
    movies, codes = np.unique(movie_columns, return_inverse=True)
    support_totals = np.bincount(codes.ravel(), np.tile(supports, 2))
    less_frequent, more_frequent = np.where(
        support_totals[codes[0]] <= support_totals[codes[1]], codes, codes[::-1]
    ).tolist()
    pair_supports = defaultdict(dict)
    for movie, other_movie, support in zip(
        less_frequent, more_frequent, supports.tolist()
    ):
        pair_supports[movie][other_movie] = support

    planned, n_planned_movies = [], 0
    for movie, extension_supports in pair_supports.items():
        for prefix, extensions in _split_projection(
            [movie], extension_supports, pair_supports, max_size
        ):
            planned.append((prefix, extensions))
            if (
                n_planned_movies := n_planned_movies + len(prefix) + len(extensions)
            ) > MAX_PLANNED_MOVIES:
                return None
    return Projections(movies, planned, min_support, max_size)


def _split_projection(
    prefix: list[int],
    bounds: Mapping[int, int],
    pair_supports: Mapping[int, Mapping[int, int]],
    max_size: float,
) -> Iterator[tuple[list[int], list[int]]]:
    """Yield task-sized projections that together cover ``prefix`` extended by any of the movies in ``bounds``.

    ``bounds`` maps each movie to an upper bound on the number of baskets containing both it and the prefix.
    """
    if len(prefix) >= max_size:
        bounds = {}
    if len(prefix) + len(bounds) < SMALLEST_SIZE:
        return
    if min(1 << len(bounds), sum(bounds.values()) + 1) * len(bounds) <= PROJECTION_BITS:
        yield prefix, list(bounds)
        return
    yield from _split_projection(prefix, {}, pair_supports, max_size)
    for movie, bound in bounds.items():
        extension_supports = pair_supports.get(movie, {})
        child_bounds = {
            other: min(bound, bounds[other], extension_supports[other])
            for other in extension_supports.keys() & bounds.keys()
        }
        yield from _split_projection(
            [*prefix, movie], child_bounds, pair_supports, max_size
        )
