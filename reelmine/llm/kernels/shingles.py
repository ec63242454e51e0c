"""Convert texts to sets of hashed word shingles and derive filter bounds from a Jaccard threshold."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelmine.llm.kernels.arrays import (
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
)
from reelmine.llm.kernels.rarity import RarestFirstOrder, buckets
from reelmine.llm.kernels.signatures import compute_signatures
from reelmine.llm.kernels.words import SequenceHashes, Words

# A set may skip one in this many of its shingles during candidate generation.
SHINGLES_PER_EXTRA_TOKEN = 64


def _sort_rows(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity over ``width``-word shingles. Two sets match if their similarity is at least ``percent``%."""

    width: int
    percent: int

    def needed(self, sizes: np.ndarray | int, other_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required for sets of these sizes to match."""
        return -(-self.percent * (sizes + other_sizes) // (100 + self.percent))

    def partner_sizes(self, sizes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum size of a matching set for each of ``sizes``."""
        return -(-self.percent * sizes // 100), 100 * sizes // self.percent

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        """Return prefix lengths within which matching sets must share a shingle, under any global ordering."""
        return sizes - self.partner_sizes(sizes)[0] + 1

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes and their offsets.

        A text with at least one word but fewer than ``width`` produces a single shingle.
        """
        words = Words(pc.ascii_lower(texts))
        widths = np.minimum(words.counts, self.width)
        counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
        offsets = lengths_to_offsets(counts)
        shingles = SequenceHashes(words)(
            concat_ranges(words.offsets[:-1], counts), np.repeat(widths, counts)
        )
        _sort_rows(shingles, offsets)
        distinct_idx = run_offsets(shingles, owners(offsets))[:-1]
        return shingles[distinct_idx], np.searchsorted(distinct_idx, offsets)

    def describe(self, texts: pa.Array) -> dict:
        """Return the size, 128-bit fingerprint and bitmap signature of each text's shingle set."""
        shingles, offsets = self.sets(texts)
        fingerprints = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        return {
            "n_shingles": np.diff(offsets),
            "fingerprint": fingerprints,
            "signature": compute_signatures(shingles, offsets),
        }

    def buckets(self, texts: pa.Array) -> np.ndarray:
        """Return the hash buckets of each text's distinct shingles."""
        return buckets(self.sets(texts)[0])

    def prefixes(self, docs: pa.RecordBatch, order: RarestFirstOrder) -> dict:
        """Return ``(shingle, doc_id)`` rows for each set's prefix under ``order``.

        Each prefix is extended by the number of shingles that the set and its largest possible match may skip, so
        matching sets still share a shingle regardless of which ones they skip.
        """
        shingles, offsets = self.sets(docs["text"])
        ranked = order(shingles)
        _sort_rows(ranked, offsets)
        sizes = np.diff(offsets)
        n_extra = (
            sizes // SHINGLES_PER_EXTRA_TOKEN
            + self.partner_sizes(sizes)[1] // SHINGLES_PER_EXTRA_TOKEN
        )
        lengths = np.minimum(self.prefix_lengths(sizes) + n_extra, sizes)
        return {
            "shingle": ranked[concat_ranges(offsets[:-1], lengths)].view(np.int64),
            "doc_id": docs["doc_id"].take(owners(lengths_to_offsets(lengths))),
        }

    def compare(self, texts: pa.Array, centres: pa.Array) -> dict:
        """Check whether each set matches its cluster centre, and whether it is so close that any two such sets match.

        Two sets' intersection is at least the centre minus the shingles either lacks, and their union is at most the
        centre plus the shingles either adds. A set is close if it uses at most half the slack the threshold allows.
        """
        (shingles, offsets), (centre_shingles, centre_offsets) = self.sets(
            texts
        ), self.sets(centres)
        pairs = zip(
            np.split(shingles, offsets[1:-1]),
            np.split(centre_shingles, centre_offsets[1:-1]),
        )
        overlaps = np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
        )
        sizes = np.diff(offsets)
        centre_sizes = np.diff(centre_offsets)
        slack_used = 100 * (centre_sizes - overlaps) + self.percent * (sizes - overlaps)
        return {
            "is_linked": overlaps >= self.needed(sizes, centre_sizes),
            "is_close": 2 * slack_used <= (100 - self.percent) * centre_sizes,
        }
