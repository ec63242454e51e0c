"""An FM-index over sequences of word IDs, with search vectorized across queries.

Matching statistics follow Ohlebusch, Gog and Kügel, "Computing Matching Statistics and Maximal Exact
Matches on Compressed Full-Text Indexes" (2010).
"""

import numpy as np

from reelmine.llm.kernels.arrays import lengths_to_offsets, owners, run_offsets


class WaveletTree:
    """A wavelet tree in the pointerless wavelet matrix layout, with one packed bit vector per symbol bit."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_one = (symbols & (1 << bit)) != 0
            blocks = np.packbits(
                np.pad(is_one, (0, 32 - len(is_one) % 32)), bitorder="little"
            ).view("<u4")
            ones_before = lengths_to_offsets(np.bitwise_count(blocks)).astype(np.uint32)
            self._levels.append(
                (blocks, ones_before, np.uint32(len(symbols)) - ones_before[-1])
            )
            symbols = np.concatenate(
                [symbols.compress(~is_one), symbols.compress(is_one)]
            )

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF-mapping: the total count of smaller symbols plus the count of equal ones before a position."""
        positions = positions.astype(np.uint32)
        for bit, (blocks, ones_before, n_zeros) in enumerate(self._levels):
            block_idx = (positions >> 5).astype(np.intp)
            low_bits_mask = (np.uint32(1) << (positions & 31)) - np.uint32(1)
            ones = ones_before.take(block_idx) + np.bitwise_count(
                blocks.take(block_idx) & low_bits_mask
            )
            zeros = positions - ones
            positions = zeros + (symbols >> bit & 1) * (n_zeros + ones - zeros)
        return positions.astype(np.int64)


class MinTree:
    """A segment tree for range minimum queries."""

    def __init__(self, values: np.ndarray) -> None:
        self._n_leaves = width = 1 << len(values).bit_length()
        self._nothing = int(values.max()) + 1
        self._tree = np.full(
            2 * width, self._nothing, np.min_scalar_type(self._nothing)
        )
        self._tree[width : width + len(values)] = values
        while width := width // 2:
            children = self._tree[2 * width : 4 * width]
            self._tree[width : 2 * width] = np.minimum(children[::2], children[1::2])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._tree[positions + self._n_leaves]

    def any_below(
        self, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return whether each half-open range contains a value below its bound."""
        found = np.zeros(len(starts), bool)
        active = np.flatnonzero(starts < ends)
        left = starts[active] + self._n_leaves
        right = ends[active] + self._n_leaves
        while len(active):
            found[active] = is_below = (
                np.minimum(self._tree[left], self._tree[right - 1]) < bounds[active]
            )
            left, right = (left + 1) >> 1, right >> 1
            remaining = np.flatnonzero(~is_below & (left < right))
            active = active[remaining]
            left = left[remaining]
            right = right[remaining]
        return found

    def nearest_below(
        self, positions: np.ndarray, bounds: np.ndarray, step: int
    ) -> np.ndarray:
        """Return the index of the first value below the bound, starting at each position.

        Searches right if ``step`` is 1 and left if it is -1. Such a value must exist.
        """
        nodes = positions + self._n_leaves
        near_side = int(step < 0)
        while len(active := np.flatnonzero(self._tree[nodes] >= bounds)):
            adjacent = nodes[active] + step
            nodes[active] = adjacent >> (adjacent & 1 == near_side)
        while len(internal := np.flatnonzero(nodes < self._n_leaves)):
            near_child = 2 * nodes[internal] + near_side
            nodes[internal] = near_child ^ (self._tree[near_child] >= bounds[internal])
        return nodes - self._n_leaves


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with its longest common prefix (LCP) array.

    Zero terminators are treated as distinct symbols, so comparisons never cross a sequence boundary.
    """
    size, is_terminator = len(text), text == 0
    ranks = [
        np.where(
            is_terminator, np.cumsum(is_terminator) - 1, text + is_terminator.sum()
        ).astype(np.int32)
    ]
    while True:
        pairs = ranks[-1].astype(np.int64) << 32 | np.roll(
            ranks[-1], -(1 << len(ranks) - 1)
        )
        suffixes = np.argsort(pairs)
        runs = run_offsets(pairs[suffixes])
        if len(runs) > size:
            break
        ranks.append(np.empty(size, np.int32))
        ranks[-1][suffixes] = owners(runs)

    lcp = np.zeros(size - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffixes[:-1] + lcp] == rank[suffixes[1:] + lcp]) * (1 << level)
    return suffixes, np.pad(lcp, 1)


class FmIndex:
    """An index over sequences of positive symbols, where ``holders`` gives each sequence's document ID.

    Neither the text nor the suffix array is stored.
    """

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, holders: np.ndarray
    ) -> None:
        text = np.insert(symbols, offsets[1:], 0).astype(np.int32)
        suffixes, lcp = _build_suffix_array(text)
        self._everything = np.array([[0], [len(text)]])
        self._preceding = WaveletTree(text[suffixes - 1])
        self._common = MinTree(lcp)
        self._holders = MinTree(np.repeat(holders, np.diff(offsets) + 1)[suffixes])

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return the longest match length at each query position, among documents with IDs below the query's bound.

        Queries must be non-empty and use the index's alphabet. Backward search extends each match to the left.
        If that fails, the match is truncated on the right and the same symbol is retried.
        """
        statistics = np.zeros(len(symbols), np.int64)
        symbols = symbols.astype(np.uint32)
        starts, positions = offsets[:-1], offsets[1:] - 1
        intervals = np.repeat(self._everything, len(starts), axis=1)
        lengths = np.zeros(len(starts), np.int64)
        while len(positions):
            extended = self._preceding.sorted_rank(symbols[positions], intervals)
            found = self._holders.any_below(*extended, bounds)
            needs_retry = ~found & (lengths > 0)
            intervals = np.where(found, extended, intervals)
            lengths = lengths + found
            intervals[:, needs_retry], lengths[needs_retry] = self._shortened(
                intervals[:, needs_retry]
            )
            statistics[positions] = lengths
            positions = positions - ~needs_retry
            active = np.flatnonzero(positions >= starts)
            starts = starts[active]
            positions = positions[active]
            bounds = bounds[active]
            lengths = lengths[active]
            intervals = intervals.take(active, axis=1)
        return statistics

    def _shortened(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's parent LCP interval and length, i.e. its longest prefix with more occurrences."""
        lengths = self._common[intervals].max(axis=0)
        bounds = np.maximum(lengths, 1)
        parents = [
            self._common.nearest_below(endpoints, bounds, step)
            for endpoints, step in zip(intervals, (-1, 1))
        ]
        return np.where(lengths > 0, parents, self._everything), lengths
