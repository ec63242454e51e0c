"""A DataFrame-backed blocked Bloom filter, and joins that shuffle only the rows that pass it.

Each key sets one bit in each of the eight 64-bit lanes of a single block, so a probe reads one row (Putze,
Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007).
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from reelmine.llm.frames import unique_column_name
from reelmine.operators.skew import lookup_join
from reelmine.sources.scratch import materialize, materialize_with_count

# 16 bits per key gives a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32
# Filters of up to this many blocks (64 MB) are broadcast. Larger ones stay partitioned by block.
MAX_BROADCAST_BLOCKS = 1 << 20

_LANES = [f"lane_{lane}" for lane in range(8)]


def _block(value: Column, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(n_blocks))


def _bits(value: Column) -> dict[str, Column]:
    """Return the value's single-bit mask for each lane, selected by six bits of a second hash."""
    positions = (
        F.shiftright(F.xxhash64(F.lit(1), value), 6 * lane).bitwiseAND(63)
        for lane in range(len(_LANES))
    )
    one = F.lit(1).cast("bigint")
    return {
        name: F.call_function("shiftleft", one, position.cast("int"))
        for name, position in zip(_LANES, positions)
    }


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter over the ``key`` column, stored as one row per non-empty block."""

    blocks: DataFrame
    n_blocks: int
    key: StructField

    @classmethod
    def of(cls, rows: DataFrame, key: str, n_keys: int) -> "BlockedBloomFilter":
        """Build a filter sized for about ``n_keys`` values in a single aggregation."""
        n_blocks = n_keys // KEYS_PER_BLOCK + 1
        lane_aggs = (
            F.bit_or(mask).alias(name) for name, mask in _bits(F.col(key)).items()
        )
        blocks = rows.groupBy(_block(F.col(key), n_blocks).alias("block")).agg(
            *lane_aggs
        )
        return cls(materialize(blocks), n_blocks, rows.schema[key])

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those whose key may be in the filter and those whose key is definitely not.

        The rows are shuffled (by block) only if the filter is too large to broadcast.
        """
        # Cast to the filter's key type, since equal values of different types can hash differently.
        value = F.col(self.key.name).try_cast(self.key.dataType)
        block_col = unique_column_name(rows, "block")
        lane_cols = [unique_column_name(rows, name) for name in _LANES]
        keyed = rows.withColumn(block_col, _block(value, self.n_blocks))
        blocks = self.blocks.toDF(block_col, *lane_cols)
        if self.n_blocks <= MAX_BROADCAST_BLOCKS:
            probed = keyed.join(F.broadcast(blocks), block_col, "left")
        else:
            probed = lookup_join(
                keyed, blocks, block_col, "left", strategy="shuffle_hash"
            )
        bit_checks = (
            F.col(lane).bitwiseAND(mask) != 0
            for lane, mask in zip(lane_cols, _bits(value).values())
        )
        may_match = F.coalesce(reduce(operator.and_, bit_checks), F.lit(False))
        return probed.filter(may_match).drop(block_col, *lane_cols), probed.filter(
            ~may_match
        ).drop(block_col, *lane_cols)


def materialize_with_bloom_filter(
    rows: DataFrame, key: str
) -> tuple[DataFrame, BlockedBloomFilter]:
    """Materialize ``rows`` as a scratch table and return it with a Bloom filter on ``key``."""
    materialized, n_keys = materialize_with_count(rows)
    return materialized, BlockedBloomFilter.of(materialized, key, n_keys)


def bloom_left_join(
    rows: DataFrame, lookup: DataFrame, key: str, probe: DataFrame | None = None
) -> DataFrame:
    """Run an exact left :func:`lookup_join`, using a Bloom filter so that most unmatched rows skip the join."""
    lookup, key_filter = materialize_with_bloom_filter(lookup, key)
    candidates, unmatched = key_filter.split(rows)
    joined = lookup_join(
        candidates,
        lookup,
        key,
        "left",
        rows if probe is None else probe,
        strategy="shuffle_hash",
    )
    return joined.unionByName(unmatched, allowMissingColumns=True)


def bloom_semi_join(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Run an exact left semi join against ``keys``. Most rows, matched or not, avoid the shuffle.

    The Bloom filter's false positives are identified from the keys alone and stored in a second filter. A row that
    passes the first filter but not the second is a definite match, so only rows that pass both are joined.
    """
    keys, key_filter = materialize_with_bloom_filter(keys.select(key).distinct(), key)
    candidates, _ = key_filter.split(rows)
    _, fp_filter = materialize_with_bloom_filter(
        candidates.select(key).distinct().join(keys, key, "left_anti"), key
    )
    ambiguous, matched = fp_filter.split(candidates)
    return matched.unionByName(lookup_join(ambiguous, keys, key, "left_semi"))
