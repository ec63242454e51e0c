"""Multi-pattern search over words (Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching", 1994)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmine.llm.kernels.arrays import (
    GOLDEN_RATIO,
    list_column,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from reelmine.llm.kernels.words import ALPHANUMERIC_OR_NON_ASCII, Words

_BLOCK_WORDS = 3
# The vectorized scan splits the text into lanes of this many words and advances their cursors in lockstep.
_LANE_WORDS = 128


def _hash_windows(
    symbols: np.ndarray, ends: np.ndarray, width: int, bits: int
) -> np.ndarray:
    """Return a ``bits``-bit hash of the ``width`` symbols preceding each end position."""
    hashes = np.zeros(len(ends), np.uint64)
    for lag in range(width, 0, -1):
        hashes = (
            hashes ^ (hashes >> np.uint64(29)) ^ symbols[ends - lag].astype(np.uint64)
        ) * GOLDEN_RATIO
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


class PatternTables:
    """Shift table and hash buckets for the patterns of length ``width`` that end at ``ends`` in ``symbols``.

    Patterns are deduplicated, and each distinct pattern keeps the list of ``items`` it came from.
    """

    def __init__(
        self, symbols: np.ndarray, ends: np.ndarray, items: np.ndarray, width: int
    ) -> None:
        self.width = width
        self._block = min(_BLOCK_WORDS, (width + 1) // 2)
        self._bits = min((4 * width * len(ends)).bit_length(), 24)
        self._shifts = np.full(
            1 << self._bits, width - self._block + 1, np.min_scalar_type(width)
        )
        for shift in range(width - self._block, -1, -1):
            self._shifts[
                _hash_windows(symbols, ends - shift, self._block, self._bits)
            ] = shift

        sort_keys = [
            *(symbols[ends - lag] for lag in range(1, width + 1)),
            self._bucket_keys(symbols, ends),
        ]
        order = np.lexsort(sort_keys)
        self._items = items[order]
        self._item_offsets = run_offsets(*(key[order] for key in sort_keys))
        unique_idx = order[self._item_offsets[:-1]]
        self._symbols = symbols
        self._ends = ends[unique_idx].astype(np.int32)
        self._keys = sort_keys[-1][unique_idx]

    def _bucket_keys(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pack the last block's hash (the bucket ID) and the prefix hash (the order within the bucket) into a key."""
        prefix_hashes = _hash_windows(
            symbols, ends - self._block, self.width - self._block, 32
        )
        return (
            _hash_windows(symbols, ends, self._block, self._bits) << 32 | prefix_hashes
        )

    def _possible_ends(self, text: np.ndarray) -> np.ndarray:
        """Return the candidate match end positions that the shift table does not skip."""
        cursors = np.arange(self.width, len(text) + 1, _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(text) + 1)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[_hash_windows(text, cursors, self._block, self._bits)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match."""
        ends = self._possible_ends(text)
        keys = self._bucket_keys(text, ends)
        key_starts = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, "right") - key_starts
        ends = np.repeat(ends, counts)
        patterns = concat_ranges(key_starts, counts)
        for lag in range(1, self.width + 1):
            is_match = text[ends - lag] == self._symbols[self._ends[patterns] - lag]
            ends = ends[is_match]
            patterns = patterns[is_match]
        return ends - self.width, patterns

    def items_by_row(self, rows: np.ndarray, patterns: np.ndarray) -> np.ndarray:
        """Return a packed ``row << 32 | item`` key for every item with a pattern matched in that row."""
        rows, patterns = np.divmod(np.unique(rows << 32 | patterns), 1 << 32)
        item_starts = self._item_offsets[patterns]
        counts = self._item_offsets[patterns + 1] - item_starts
        return (
            np.repeat(rows, counts) << 32
            | self._items[concat_ranges(item_starts, counts)]
        )


class WindowSearch:
    """Searches texts for the word n-grams of ``(item_id, words)`` items.

    Items shorter than ``window`` get separate tables so they do not reduce the shift distance for the rest.
    """

    def __init__(self, items: pa.Table, window: int) -> None:
        word_lists = items["words"].combine_chunks()
        words = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
        self._vocabulary = words.dictionary
        self._item_ids = items["item_id"].combine_chunks()
        counts = pc.list_value_length(word_lists).to_numpy()
        widths = np.minimum(counts, window)
        offsets = lengths_to_offsets(counts)
        self._tables = []
        for width in np.unique(widths).tolist():
            rows = np.flatnonzero(widths == width).astype(np.int32)
            n_windows = counts[rows] - width + 1
            ends = concat_ranges(offsets[rows] + width, n_windows)
            self._tables.append(
                PatternTables(
                    words.indices.to_numpy(), ends, np.repeat(rows, n_windows), width
                )
            )

    def __call__(self, texts: pa.Array) -> dict:
        words = Words(pc.ascii_lower(texts), ALPHANUMERIC_OR_NON_ASCII)
        symbols = (
            pc.index_in(words.strings(), self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
        is_hit = np.zeros(len(words), bool)
        row_item_keys = [np.zeros(0, np.int64)]
        for tables in self._tables:
            starts, patterns = tables.search(symbols)
            rows = np.searchsorted(words.offsets, starts, "right") - 1
            in_bounds = starts + tables.width <= words.offsets[rows + 1]
            is_hit[starts[in_bounds, None] + np.arange(tables.width)] = True
            row_item_keys.append(
                tables.items_by_row(rows[in_bounds], patterns[in_bounds])
            )

        hits = np.flatnonzero(is_hit)
        hit_offsets = np.searchsorted(hits, words.offsets)
        rows, items = np.divmod(np.unique(np.concatenate(row_item_keys)), 1 << 32)
        return {
            "n_words": words.counts,
            "hit_words": list_column(
                hits - np.repeat(words.offsets[:-1], np.diff(hit_offsets)), hit_offsets
            ),
            "item_ids": list_column(
                self._item_ids.take(items),
                np.searchsorted(rows, np.arange(len(texts) + 1)),
            ),
        }
