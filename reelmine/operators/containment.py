"""Count the baskets that contain each candidate, either as a subset or as an ordered subsequence.

Small candidate sets are broadcast to the basket partitions. Large ones use a vertical index (Zaki, 2000): baskets are
split into segments of bounded size, and each index row holds one movie's bitmap for one segment. Segments are grouped
into *shards*, and sorted candidates into *pages*. A task counts one page against one shard, receiving that page and
only the bitmaps of its movies. Neither baskets nor movies are ever joined with their candidates. For ordered
candidates, the index stores timelines instead of bitmaps.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelmine.kernels.counting import encode_itemsets, counts_in_baskets
from reelmine.kernels.timelines import (
    TIMELINE_SCHEMA,
    counts_in_histories,
    counts_in_timelines,
    segment_timelines,
)
from reelmine.kernels.vertical import (
    BITMAP_SCHEMA,
    PAGE_ORDER,
    CountFn,
    count_pages,
    counts_in_bitmaps,
    segment_bitmaps,
)
from reelmine.operators.ranking import number_rows
from reelmine.session import get_shuffle_partitions
from reelmine.sources.scratch import materialize, materialize_with_metrics

# Maximum number of candidates to broadcast to every task. Also used as the page size.
MAX_BROADCAST_CANDIDATES = 100_000
# Approximate minimum number of bitmap words per shard, to amortize the cost of sending it a page.
SHARD_WORDS = 4_000_000

_SUPPORTS = "movie_ids array<bigint>, support bigint"


@dataclass(frozen=True)
class Containment:
    """A strategy for matching candidates to baskets: the required ``columns`` and how to count and index them."""

    columns: tuple[str, ...]
    count_in_baskets: CountFn
    index_schema: pa.Schema
    index_of: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
    count_in_index: CountFn


AS_SET = Containment(
    ("movie_ids",), counts_in_baskets, BITMAP_SCHEMA, segment_bitmaps, counts_in_bitmaps
)
# Each basket must list a movie only once, with its timestamp. All candidates in a table must have the same length.
IN_ORDER = Containment(
    ("movie_ids", "times"),
    counts_in_histories,
    TIMELINE_SCHEMA,
    segment_timelines,
    counts_in_timelines,
)


class SupportCounter:
    """Counts candidate supports against a fixed set of baskets. The index is built lazily and reused across calls."""

    def __init__(self, baskets: DataFrame, containment: Containment = AS_SET) -> None:
        self._baskets = baskets.select(*containment.columns)
        self._containment = containment
        self._spark = baskets.sparkSession

    def supports(self, candidates: DataFrame) -> DataFrame:
        """Return each of the distinct ``candidates`` with the number of baskets that contain it, which may be 0.

        The baskets are not scanned if there are no candidates.
        """
        candidates = candidates.select("movie_ids")
        collected = candidates.limit(MAX_BROADCAST_CANDIDATES + 1).toArrow()
        if len(collected) > MAX_BROADCAST_CANDIDATES:
            candidates = materialize(candidates)
            counts = self._by_index(candidates)
        else:
            candidates = self._spark.createDataFrame(collected, candidates.schema)
            counts = self._in_place(collected["movie_ids"].combine_chunks())
        zero_counts = candidates.withColumn("support", F.lit(0).cast("bigint"))
        return (
            zero_counts.unionByName(counts)
            .groupBy("movie_ids")
            .agg(F.sum("support").alias("support"))
        )

    def _in_place(self, candidates: pa.ListArray) -> DataFrame:
        if not len(candidates):
            return self._spark.createDataFrame([], _SUPPORTS).limit(0)
        (movies, itemsets), count_fn = (
            encode_itemsets(candidates),
            self._containment.count_in_baskets,
        )

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            support = np.zeros(len(itemsets), np.int64)
            for batch in batches:
                support += count_fn(batch, movies, itemsets)
            yield pa.record_batch({"movie_ids": candidates, "support": support}).filter(
                support > 0
            )

        return self._baskets.mapInArrow(count_partition, _SUPPORTS)

    @cached_property
    def _index(self) -> tuple[DataFrame, int]:
        """The vertical index with a ``shard`` column, and the number of shards."""
        schema = from_arrow_schema(self._containment.index_schema)
        bitmaps = self._baskets.mapInArrow(self._containment.index_of, schema)
        bitmaps, metrics = materialize_with_metrics(
            bitmaps, n_words=F.sum(F.size(schema.names[-1]))
        )
        n_shards = min(
            math.ceil((metrics["n_words"] or 1) / SHARD_WORDS),
            get_shuffle_partitions(self._spark),
        )
        return (
            bitmaps.withColumn("shard", F.pmod(F.hash("segment"), F.lit(n_shards))),
            n_shards,
        )

    def _by_index(self, candidates: DataFrame) -> DataFrame:
        """Compute partial support counts using the vertical index.

        Each candidate is replicated once per shard, and each bitmap once per page that references its movie.
        """
        (bitmaps, n_shards), n_partitions = self._index, get_shuffle_partitions(
            self._spark
        )

        def replicate_to_shards(df: DataFrame) -> DataFrame:
            repartitioned = df.repartition(n_partitions, *df.columns)
            return repartitioned.withColumn(
                "shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
            )

        page = F.floor(F.col("number") / MAX_BROADCAST_CANDIDATES).alias("page")
        pages = number_rows(candidates, ["movie_ids"], "number").select(
            page, "movie_ids"
        )
        lookup_keys = materialize(
            replicate_to_shards(
                pages.select(
                    "page", F.explode("movie_ids").alias("movie_id")
                ).distinct()
            )
        )
        page_bitmaps = bitmaps.join(lookup_keys, ["movie_id", "shard"])
        combined = (
            replicate_to_shards(pages)
            .withColumn("segment", F.lit(-1))
            .unionByName(page_bitmaps, allowMissingColumns=True)
        )
        partitioned = combined.repartition(
            n_partitions, "page", "shard"
        ).sortWithinPartitions(*PAGE_ORDER)
        return partitioned.mapInArrow(
            partial(count_pages, count=self._containment.count_in_index), _SUPPORTS
        )


def count_itemset_supports(baskets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count supports for a single table of candidates using :meth:`SupportCounter.supports`."""
    return SupportCounter(baskets).supports(candidates)
