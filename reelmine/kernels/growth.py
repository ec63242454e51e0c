"""Pattern-growth mining: project baskets onto a subset of movies and mine each projection's frequent itemsets."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa

from reelmine.kernels.counting import (
    STEP_SIZE,
    WORD_BITS,
    coalesce_batches,
    movie_bitmaps,
)
from reelmine.kernels.ragged import chunk_slices

SMALLEST_SIZE = 3
PATTERN_SCHEMA = pa.schema(
    {"projection": pa.int64(), "pattern": pa.binary(), "n_baskets": pa.int64()}
)
ITEMSET_SCHEMA = pa.schema({"movie_ids": pa.list_(pa.int64()), "support": pa.int64()})

_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class Projections:
    """Projected databases, each defined by a *prefix* and its *extensions* as indices into the sorted ``movies``.

    A projection covers the itemsets made of its prefix and any subset of its extensions. Each basket that contains
    the full prefix is encoded as a *pattern* with one bit per extension.
    """

    movies: np.ndarray
    listed: list[tuple[list[int], list[int]]]
    min_support: int
    max_size: float

    def patterns(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each projection's distinct patterns and their counts for the given basket batches."""

        def estimate_size(batch: pa.RecordBatch) -> int:
            return (
                len(batch["movie_ids"].flatten())
                + len(batch) * len(self.movies) // WORD_BITS
            )

        for batch in coalesce_batches(batches, estimate_size):
            yield from coalesce_batches(
                self._project(movie_bitmaps(batch["movie_ids"], self.movies)), len
            )

    def itemsets(self, patterns: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the frequent itemsets of one projection, given all of its patterns."""
        prefix, extensions = (
            self.movies[idx].tolist()
            for idx in self.listed[patterns["projection"][0].as_py()]
        )
        packed = np.frombuffer(
            b"".join(patterns["pattern"].to_pylist()), np.uint8
        ).reshape(len(patterns), -1)
        membership = np.unpackbits(packed, axis=1, count=len(extensions)).astype(bool)
        frequent = self._grow(
            prefix,
            np.array(extensions, np.int64),
            membership,
            patterns["n_baskets"].to_numpy(),
        )
        while rows := list(islice(frequent, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, ITEMSET_SCHEMA)

    def _project(self, bitmaps: np.ndarray) -> Iterator[pa.RecordBatch]:
        bitmap_bytes = bitmaps.view(np.uint8)
        for projection_id, (prefix, extensions) in enumerate(self.listed):
            prefix_bitmap = np.bitwise_and.reduce(bitmap_bytes[prefix])
            nonzero = np.flatnonzero(prefix_bitmap)
            for positions in (
                nonzero[chunk]
                for chunk in chunk_slices(
                    np.full(len(nonzero), 8 * len(extensions)), STEP_SIZE
                )
            ):
                # A trailing sentinel bit, always set, keeps the pattern non-empty even without extensions.
                rows = np.vstack(
                    [
                        bitmap_bytes[np.ix_(np.array(extensions, int), positions)],
                        prefix_bitmap[positions],
                    ]
                )
                membership = np.unpackbits(rows, axis=1).T[
                    np.unpackbits(prefix_bitmap[positions]) > 0
                ]
                packed = np.packbits(
                    membership[membership.sum(axis=1) > SMALLEST_SIZE - len(prefix)],
                    axis=1,
                )
                patterns, counts = np.unique(
                    packed.copy("C").view(f"V{packed.shape[1]}"), return_counts=True
                )
                yield pa.record_batch(
                    [np.full(len(counts), projection_id), patterns.tolist(), counts],
                    schema=PATTERN_SCHEMA,
                )

    def _grow(
        self,
        itemset: list[int],
        extensions: np.ndarray,
        membership: np.ndarray,
        weights: np.ndarray,
    ) -> Iterator[dict]:
        """Yield ``itemset`` if it is frequent and large enough, then its frequent supersets, depth first.

        Each branch adds one extension and recurses only on the extensions that precede it.
        """
        if len(itemset) >= SMALLEST_SIZE and weights.sum() >= self.min_support:
            yield {"movie_ids": sorted(itemset), "support": weights.sum()}
        if len(itemset) < self.max_size:
            is_frequent = weights @ membership >= self.min_support
            extensions = extensions[is_frequent]
            membership = membership[:, is_frequent]
            for i, extension in enumerate(extensions.tolist()):
                mask = membership[:, i]
                yield from self._grow(
                    [*itemset, extension],
                    extensions[:i],
                    membership[mask, :i],
                    weights[mask],
                )
