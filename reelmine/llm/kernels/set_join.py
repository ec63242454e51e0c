"""Exact set similarity join within a single tile.

Index-level and answer-level skipping follow Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set
Similarity Join" (2017).
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from reelmine.llm.kernels.arrays import (
    dense_ids,
    lengths_to_offsets,
    owners,
    concat_ranges,
    row_sums,
    run_offsets,
)
from reelmine.llm.kernels.shingles import Similarity

TILE_KEY = ("group", "row_block", "column_block")


class SetFamily:
    """A collection of sets whose tokens are renumbered, and sorted within each set, by ascending frequency."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray) -> None:
        ids = dense_ids(values)
        frequencies = np.bincount(ids)
        by_frequency = np.argsort(frequencies, kind="stable")
        ranks = np.empty_like(by_frequency)
        ranks[by_frequency] = np.arange(len(ranks))
        self.offsets = offsets
        self.sizes = np.diff(offsets)
        self.owners = owners(offsets)
        self.frequencies = frequencies[by_frequency]
        self.tokens = np.sort(self.owners << 32 | ranks[ids]) & 0xFFFFFFFF

    def __getitem__(self, set_id: int) -> np.ndarray:
        return self.tokens[self.offsets[set_id] : self.offsets[set_id + 1]]

    @cached_property
    def _inverted(self) -> tuple[np.ndarray, np.ndarray]:
        return np.sort(
            self.tokens << 32 | self.owners
        ) & 0xFFFFFFFF, lengths_to_offsets(self.frequencies)

    def holdings(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of ``tokens`` each set contains using the inverted index. Intended for short token lists."""
        postings, starts = self._inverted
        return np.bincount(
            postings[concat_ranges(starts[tokens], self.frequencies[tokens])],
            minlength=len(self.sizes),
        )

    def overlaps(self, set_id: int, candidates: np.ndarray) -> np.ndarray:
        """Return the set's intersection size with each candidate by scanning the candidates in full."""
        candidate_tokens = self.tokens[
            concat_ranges(self.offsets[candidates], self.sizes[candidates])
        ]
        return row_sums(
            _isin_sorted(candidate_tokens, self[set_id]),
            lengths_to_offsets(self.sizes[candidates]),
        )


def _isin_sorted(tokens: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values[np.searchsorted(sorted_values[:-1], tokens)] == tokens


class PrefixIndex:
    """An inverted index of prefix tokens. Postings are grouped into blocks by set size, then sorted by position."""

    def __init__(self, sets: SetFamily, similarity: Similarity) -> None:
        self._sets = sets
        self._similarity = similarity
        self._lengths = similarity.prefix_lengths(sets.sizes)
        entries = concat_ranges(sets.offsets[:-1], self._lengths)
        entries = entries[sets.frequencies[sets.tokens[entries]] > 1]
        set_ids = sets.owners[entries]
        block_keys = sets.tokens[entries] << 32 | sets.sizes[set_ids]
        positions = entries - sets.offsets[set_ids]
        order = np.lexsort((positions, block_keys))
        self.members = set_ids[order]
        self._block_offsets = run_offsets(block_keys[order])
        self._blocks = block_keys[order[self._block_offsets[:-1]]]
        self._positions = owners(self._block_offsets) << 32 | positions[order]

    def prefix(self, set_id: int) -> np.ndarray:
        """Return the set's prefix tokens."""
        return self._sets[set_id][: self._lengths[set_id]]

    def listed(self, tokens: np.ndarray) -> np.ndarray:
        """Return the distinct set IDs in the posting lists of ``tokens``."""
        starts, ends = self._block_offsets[
            np.searchsorted(self._blocks, [tokens << 32, tokens + 1 << 32])
        ]
        return self._distinct_members(starts, ends)

    def probe(self, set_id: int, positions: np.ndarray) -> np.ndarray:
        """Return candidate matches for a set, assuming the first shared token is at one of its ``positions``.

        The length filter skips blocks with incompatible set sizes. The position filter stops scanning a block at
        the first entry with too few remaining tokens, since later entries cannot have more.
        """
        size = self._sets.sizes[set_id]
        token_keys = self._sets[set_id][positions] << 32
        min_size, max_size = self._similarity.partner_sizes(size)
        starts, ends = np.searchsorted(
            self._blocks, [token_keys | min_size, token_keys | max_size + 1]
        )
        blocks = concat_ranges(starts, ends - starts)
        sizes = self._blocks[blocks] & 0xFFFFFFFF
        min_overlap = self._similarity.needed(size, sizes)
        is_feasible = size - np.repeat(positions, ends - starts) >= min_overlap
        stops = np.searchsorted(
            self._positions,
            blocks[is_feasible] << 32 | (sizes - min_overlap)[is_feasible],
            "right",
        )
        return self._distinct_members(self._block_offsets[blocks[is_feasible]], stops)

    def _distinct_members(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.flatnonzero(
            np.bincount(self.members[concat_ranges(starts, ends - starts)])
        )


def iter_similar_sets(
    sets: SetFamily, similarity: Similarity
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the ID of each set that could have matches, along with the IDs of all its verified matches.

    A set that matches the one just processed reuses its overlap counts, adjusted for the few tokens that differ.
    It probes the index only with prefix tokens missing from the other set's prefix.
    """

    def filter_matches(
        set_id: int, others: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        return others[
            (overlaps >= similarity.needed(sets.sizes[set_id], sets.sizes[others]))
            & (others != set_id)
        ]

    index = PrefixIndex(sets, similarity)
    pending = np.bincount(index.members, minlength=len(sets.sizes)) > 0
    for source in np.flatnonzero(pending):
        if not pending[source]:
            continue
        candidates = index.probe(source, np.arange(len(index.prefix(source))))
        matches = filter_matches(source, candidates, sets.overlaps(source, candidates))
        yield source, matches

        pending_matches = matches[pending[matches]]
        pending[source] = pending[pending_matches] = False
        if not len(pending_matches):
            continue
        cached_ids = index.listed(index.prefix(source))
        cached_overlaps = sets.overlaps(source, cached_ids)
        for match_id in pending_matches:
            added = sets[match_id][~_isin_sorted(sets[match_id], sets[source])]
            removed = sets[source][~_isin_sorted(sets[source], sets[match_id])]
            derived = filter_matches(
                match_id,
                cached_ids,
                cached_overlaps
                + (sets.holdings(added) - sets.holdings(removed))[cached_ids],
            )
            new_ids = index.probe(
                match_id,
                np.flatnonzero(
                    ~_isin_sorted(index.prefix(match_id), index.prefix(source))
                ),
            )
            new_ids = new_ids[~_isin_sorted(new_ids, cached_ids)]
            yield match_id, np.concatenate(
                [
                    derived,
                    filter_matches(match_id, new_ids, sets.overlaps(match_id, new_ids)),
                ]
            )


def join_tiles(members: pa.RecordBatch, similarity: Similarity) -> dict:
    """Return each matched set's weighted match count and the minimum node ID in its connected component, per tile.

    Off-diagonal tiles only match sets across their two blocks. Pairs that share a tag are handled by another tile.
    """
    nodes, weights, blocks = (
        members[name].to_numpy() for name in ("node", "n_copies", "block")
    )
    tile_keys = [members[name].to_numpy() for name in TILE_KEY]
    shingles, offsets = similarity.sets(members["text"])
    tags = members["tags"].values.to_numpy()
    tag_offsets = members["tags"].offsets.to_numpy()
    n_links = np.zeros(len(members), np.int64)
    roots = nodes.copy()

    def slice_sets(values: np.ndarray, bounds: np.ndarray) -> SetFamily:
        return SetFamily(values[bounds[0] : bounds[-1]], bounds - bounds[0])

    for start, end in pairwise(run_offsets(*tile_keys).tolist()):
        is_diagonal = tile_keys[1][start] == tile_keys[2][start]
        tag_sets = None
        tile_roots = roots[start:end]
        for set_id, matches in iter_similar_sets(
            slice_sets(shingles, offsets[start : end + 1]), similarity
        ):
            matches = matches[
                is_diagonal | (blocks[start + matches] != blocks[start + set_id])
            ]
            if (
                len(matches)
                and tag_offsets[start + set_id] < tag_offsets[start + set_id + 1]
            ):
                tag_sets = tag_sets or slice_sets(tags, tag_offsets[start : end + 1])
                matches = matches[tag_sets.holdings(tag_sets[set_id])[matches] == 0]
            n_links[start + set_id] = weights[start + matches].sum()
            roots_to_merge = np.append(tile_roots[matches], tile_roots[set_id])
            if roots_to_merge.min() < roots_to_merge.max():
                tile_roots[np.isin(tile_roots, roots_to_merge)] = roots_to_merge.min()

    rows = np.flatnonzero(n_links)
    return {
        "fingerprint": members["fingerprint"].take(rows),
        "node": nodes[rows],
        "root": roots[rows],
        "n_links": n_links[rows],
    }
