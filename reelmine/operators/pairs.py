"""Exact co-occurrence counts of movie pairs in baskets, without materialising a row per pair.

The counts form a movie-by-movie matrix, ordered by descending movie frequency. Splitting that order into *blocks*
splits the matrix into *tiles* and every basket into segments. A tile needs only the two segments of a basket that
match its blocks, so the shuffle grows at most with the square root of the number of tiles. Segments are shuffled in
*packets*: one row holds all the data that a batch of baskets contributes to one tile.

A tile is split into *parts* according to its input size. Each part fills fixed-size counter blocks, which are summed
per tile in a tree aggregation with bounded fan-in. The task that completes a count also applies the threshold and the
selection, so only the selected pairs are emitted as rows, however popular their movies are.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelmine.kernels.tiles import (
    MOVIE_TYPE,
    PACKET_SCHEMA,
    BasketSplitter,
    FrequentPairs,
    TileCounter,
)
from reelmine.operators.ranking import with_running_totals
from reelmine.operators.skew import lookup_join
from reelmine.session import get_shuffle_partitions
from reelmine.sources.scratch import materialize, materialize_with_metrics

# Side length of a counter block in movies, and the minimum size of a matrix block.
COUNTER_SIDE = 1_024
# Target number of movie occurrences per tile. A tile with more than twice as many is split into parts.
TILE_SIZE = 4_000_000
# Split threshold for tiles of a dense matrix, because an unsplit tile is held in memory and a part is not.
DENSE_TILE_SIZE = 1_000_000
# Maximum number of parts whose counters are summed by one task.
PARTS_PER_SUM = 64
# Maximum number of frequent movies to send to the tasks that read the baskets. Above this, a join is used.
MAX_LISTED_MOVIES = 100_000

_MIN_MOVIES_PER_TASK = 50_000
_PACKETS_PER_TILE = 16


@dataclass(frozen=True)
class TiledBaskets:
    """Baskets split into ``packets``.

    The baskets contain ``n_listed`` occurrences of ``n_movies`` distinct movies, which bounds the input of any tile.
    """

    packets: DataFrame
    n_listed: int
    n_movies: int

    def pairs(self, selection: FrequentPairs) -> DataFrame:
        """Count the pairs in every tile and apply ``selection`` to the final counts."""
        counter = TileCounter(COUNTER_SIDE, selection)
        parts, max_parts = self._in_parts()
        results = [_apply_per_part(parts, counter.fill, counter.schema)]
        while max_parts > 1:
            results[-1] = materialize(results[-1])
            part = F.col("part") / PARTS_PER_SUM
            n_parts = F.col("n_parts") / PARTS_PER_SUM
            partial_counts = (
                results[-1].where(F.col("counters").isNotNull()).drop("pairs")
            )
            regrouped = partial_counts.withColumns(
                {"part": F.floor(part), "n_parts": F.ceil(n_parts)}
            )
            results.append(_apply_per_part(regrouped, counter.add_up, counter.schema))
            max_parts = math.ceil(max_parts / PARTS_PER_SUM)
        return reduce(DataFrame.union, results).select(F.inline("pairs"))

    def _in_parts(self) -> tuple[DataFrame, int]:
        """Assign each packet a ``part`` out of its tile's ``n_parts``. Also return the maximum ``n_parts``."""
        # The matrix is dense if there are no more possible pairs than movie occurrences in the baskets.
        is_dense = math.comb(self.n_movies, 2) <= self.n_listed
        split_threshold = (
            min(DENSE_TILE_SIZE, 2 * TILE_SIZE) if is_dense else 2 * TILE_SIZE
        )
        if self.n_listed <= split_threshold:
            return self.packets.withColumns({"part": F.lit(0), "n_parts": F.lit(1)}), 1
        # Identical baskets produce identical packets, so salt by a row id. Materialise it to keep it stable on retries.
        packets = materialize(
            self.packets.withColumn("number", F.monotonically_increasing_id())
        )
        hot_tiles = (
            packets.groupBy("tile")
            .agg(F.sum("n_listed").alias("load"))
            .where(F.col("load") > split_threshold)
        )
        n_parts = F.greatest(F.ceil(F.col("load") / (2 * TILE_SIZE)), F.lit(2)).alias(
            "n_parts"
        )
        part_counts, metrics = materialize_with_metrics(
            hot_tiles.select("tile", n_parts), most_parts=F.max("n_parts")
        )
        joined = lookup_join(packets, part_counts, "tile", "left").fillna(
            1, ["n_parts"]
        )
        return (
            joined.withColumn("part", F.pmod(F.xxhash64("number"), "n_parts")),
            metrics["most_parts"] or 1,
        )


def tile_baskets(baskets: DataFrame, frequent_movies: DataFrame) -> TiledBaskets:
    """Tile the baskets, keeping only ``frequent_movies (movie_id, support)``. Avoid a shuffle if that table is small."""
    movie_table = _listed(frequent_movies)
    if movie_table is None:
        return _tile_by_join(explode_baskets(baskets), ["basket"], frequent_movies)
    return _tile_without_shuffle(baskets, movie_table)


def tile_members(
    basket_items: DataFrame, keys: Sequence[str], frequent_movies: DataFrame
) -> TiledBaskets:
    """Like :func:`tile_baskets`, but for input with one row per basket (``keys``) and distinct ``movie_id``.

    The list collected for each basket has at most one entry per frequent movie.
    """
    movie_table = _listed(frequent_movies)
    if movie_table is None:
        return _tile_by_join(basket_items, keys, frequent_movies)
    frequent_items = lookup_join(
        basket_items.select(*keys, "movie_id"),
        frequent_movies.select("movie_id"),
        "movie_id",
        "left_semi",
    )
    return _tile_without_shuffle(
        _group_into_baskets(frequent_items, keys, F.col("movie_id"), "movie_ids"),
        movie_table,
    )


def find_frequent_pairs(tiled: TiledBaskets, min_support: int) -> DataFrame:
    """Return ``(movie_id, other_movie_id, support)``, smaller id first, for pairs in at least ``min_support`` baskets."""
    return tiled.pairs(FrequentPairs(min_support))


def explode_baskets(baskets: DataFrame) -> DataFrame:
    """Assign each basket an id and return one ``(basket, movie_id)`` row per distinct movie in it."""
    # Materialise the ids first so that a retried task cannot generate different ones.
    baskets_with_ids = materialize(
        baskets.select("movie_ids", F.monotonically_increasing_id().alias("basket"))
    )
    return baskets_with_ids.select(
        "basket", F.explode(F.array_distinct("movie_ids")).alias("movie_id")
    )


def explode_both_directions(first: str, second: str) -> Column:
    """Return a generator expression that emits a pair twice, once with each movie in column ``first``."""
    pair = F.col("movie_id"), F.col("other_movie_id")
    return F.inline(
        F.array(
            *(F.struct(a.alias(first), b.alias(second)) for a, b in (pair, pair[::-1]))
        )
    )


def _listed(frequent_movies: DataFrame) -> pa.Table | None:
    """Collect the frequent movies in rank order, or return None if there are more than ``MAX_LISTED_MOVIES``."""
    movie_table = (
        frequent_movies.select("movie_id", "support")
        .limit(MAX_LISTED_MOVIES + 1)
        .toArrow()
    )
    if len(movie_table) > MAX_LISTED_MOVIES:
        return None
    return movie_table.sort_by([("support", "descending"), ("movie_id", "ascending")])


def _tile_without_shuffle(baskets: DataFrame, movie_table: pa.Table) -> TiledBaskets:
    movie_ids, supports = (column.to_numpy() for column in movie_table.columns)
    lookup = pa.StructArray.from_arrays(
        [np.arange(len(movie_table)), movie_ids, supports], MOVIE_TYPE.names
    ).cast(MOVIE_TYPE)
    n_listed = int(supports.sum())
    offsets = (np.cumsum(supports) - supports)[::COUNTER_SIDE]
    _, start_indices = np.unique(
        offsets // _compute_block_load(baskets, "movie_ids", n_listed),
        return_index=True,
    )
    split_baskets = partial(
        _build_cutter(start_indices * COUNTER_SIDE).of_ids, legend=lookup
    )
    packets = baskets.select("movie_ids").mapInArrow(
        split_baskets, from_arrow_schema(PACKET_SCHEMA)
    )
    return TiledBaskets(packets, n_listed, len(movie_table))


def _tile_by_join(
    basket_items: DataFrame, keys: Sequence[str], frequent_movies: DataFrame
) -> TiledBaskets:
    support = F.col("support")
    rank = F.col("rank")
    movies = frequent_movies.select("movie_id", "support")
    ranked = with_running_totals(
        movies, [], [support.desc(), "movie_id"], rank=F.lit(1), n_before=support
    )
    ranked = ranked.withColumn("rank", rank.cast("int"))
    ranked, totals = materialize_with_metrics(
        ranked, n_listed=F.sum(support), n_movies=F.count("*")
    )
    frequent_items = lookup_join(
        basket_items.select(*keys, "movie_id"), ranked.drop("n_before"), "movie_id"
    )
    baskets = _group_into_baskets(
        frequent_items, keys, F.struct(*MOVIE_TYPE.names), "movies"
    )

    block = F.floor(
        F.col("n_before") / _compute_block_load(baskets, "movies", totals["n_listed"])
    )
    starts = sorted(
        start
        for _, start in ranked.where(rank % COUNTER_SIDE == 0)
        .groupBy(block)
        .min("rank")
        .collect()
    )
    packets = baskets.mapInArrow(
        _build_cutter(np.array(starts)).of_movies, from_arrow_schema(PACKET_SCHEMA)
    )
    return TiledBaskets(packets, totals["n_listed"], totals["n_movies"])


def _group_into_baskets(
    basket_items: DataFrame, keys: Sequence[str], movie: Column, name: str
) -> DataFrame:
    baskets = basket_items.groupBy(*keys).agg(F.collect_list(movie).alias(name))
    return materialize(baskets.select(name).where(F.size(name) > 1))


def _build_cutter(block_starts: np.ndarray) -> BasketSplitter:
    return BasketSplitter(block_starts, math.ceil(TILE_SIZE / _PACKETS_PER_TILE))


def _compute_block_load(baskets: DataFrame, movies: str, n_listed: int) -> float:
    """Return the movie occurrences per block, sized to use the cluster's parallelism and keep tiles near ``TILE_SIZE``."""
    n_tasks = min(
        baskets.sparkSession.sparkContext.defaultParallelism,
        n_listed // _MIN_MOVIES_PER_TASK + 1,
    )
    n_blocks = math.isqrt(2 * n_tasks - 1)
    if n_listed > TILE_SIZE:
        size = F.size(movies)
        size_buckets = (
            baskets.where(size > 0)
            .groupBy(F.ceil(F.log2(size)))
            .agg(F.avg(size), F.sum(size))
            .collect()
        )
        _, mean_sizes, loads = np.array(size_buckets, float).reshape(-1, 3).T
        selectivity = n_listed / max(n_listed, loads.sum())
        while (
            2
            * selectivity
            * loads
            / n_blocks
            @ np.minimum(1, selectivity * mean_sizes / n_blocks)
            > TILE_SIZE
        ):
            n_blocks += n_blocks // 4 + 1
    return max(1, n_listed) / n_blocks


def _apply_per_part(rows: DataFrame, step: Callable, schema: pa.Schema) -> DataFrame:
    """Apply a :class:`TileCounter` step to every part. Packed rows are compute-heavy, so partitions are not coalesced."""

    def apply_step(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from step(key, batches)

    repartitioned = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), "tile", "part"
    )
    return repartitioned.groupBy("tile", "part", "n_parts").applyInArrow(
        apply_step, from_arrow_schema(schema)
    )
