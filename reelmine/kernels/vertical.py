"""Baskets in vertical format: for each movie, a sparse bitmap of the baskets containing it, with zero words omitted."""

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from reelmine.kernels.counting import (
    STEP_SIZE,
    WORD_BITS,
    encode_itemsets,
    coalesce_batches,
    bit_masks,
)
from reelmine.kernels.ragged import (
    list_column,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    run_slices,
    chunk_slices,
)

BITMAP_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "movie_id": pa.int64(),
        "words": pa.list_(pa.int32()),
        "bits": pa.list_(pa.int64()),
    }
)
# Sort keys for the input of :func:`count_pages`. A page's candidates have a negative segment so they sort first.
PAGE_ORDER = ("page", "shard", "segment")

# Takes a batch, sorted movie ids and candidates (rows of indices into those ids); returns each candidate's support.
CountFn = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]


def split_into_segments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split a partition into *segments* of bounded size, with ids that are unique across partitions."""
    return enumerate(coalesce_batches(batches), TaskContext.get().partitionId() << 32)


def segment_bitmaps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build a bitmap per segment and movie, stored as the indices of its non-zero ``words`` and their ``bits``."""
    for segment, batch in split_into_segments(batches):
        movie_ids = batch["movie_ids"].flatten().to_numpy()
        baskets = pc.list_parent_indices(batch["movie_ids"]).to_numpy()
        order = np.argsort(movie_ids, kind="stable")
        movie_ids = movie_ids[order]
        baskets = baskets[order]
        word_starts = run_offsets(movie_ids, baskets // WORD_BITS)[:-1]
        offsets = run_offsets(movie_ids[word_starts])
        bits = np.bitwise_or.reduceat(bit_masks(baskets), word_starts)
        columns = {
            "segment": np.full(len(offsets) - 1, segment),
            "movie_id": movie_ids[word_starts[offsets[:-1]]],
            "words": list_column(baskets[word_starts] // WORD_BITS, offsets),
            "bits": list_column(bits.view(np.int64), offsets),
        }
        yield pa.record_batch(columns).cast(BITMAP_SCHEMA)


def count_pages(
    batches: Iterable[pa.RecordBatch], count: CountFn
) -> Iterator[pa.RecordBatch]:
    """Count candidate support per page and shard, one segment at a time, dropping candidates with zero support."""
    for _, segments in itertools.groupby(
        _group_by_segment(batches), lambda rows: _segment_key(rows)[:2]
    ):
        candidates = next(segments)["movie_ids"]
        movies, itemsets = encode_itemsets(candidates)
        support = sum(
            (count(segment, movies, itemsets) for segment in segments),
            np.zeros(len(itemsets), np.int64),
        )
        yield pa.record_batch({"movie_ids": candidates, "support": support}).filter(
            support > 0
        )


def _segment_key(rows: pa.RecordBatch) -> list[int]:
    return [rows[name][0].as_py() for name in PAGE_ORDER]


def _group_by_segment(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slices = (
        batch[run]
        for batch in batches
        for run in run_slices(*(batch[name].to_numpy() for name in PAGE_ORDER))
    )
    return (
        pa.concat_batches(list(group))
        for _, group in itertools.groupby(slices, _segment_key)
    )


def counts_in_bitmaps(
    bitmaps: pa.RecordBatch, movies: np.ndarray, itemsets: np.ndarray
) -> np.ndarray:
    """Count each itemset's support by intersecting bitmaps, visiting only the non-zero words of its rarest movie."""
    words = bitmaps["words"].flatten().to_numpy()
    bits = bitmaps["bits"].flatten().to_numpy().view(np.uint64)
    parent_idx = pc.list_parent_indices(bitmaps["words"]).to_numpy()
    n_rows = len(bitmaps) + 1
    # Movies missing from the segment map to an empty sentinel bitmap at the end.
    itemset_rows = (
        pc.index_in(movies, bitmaps["movie_id"])
        .fill_null(n_rows - 1)
        .to_numpy()[itemsets]
    )
    counts = np.zeros(len(itemsets), np.int64)
    width = min(4 * STEP_SIZE // n_rows, words.max()) + 1

    for first_word in range(0, words.max() + 1, width):
        window_idx = np.flatnonzero(
            (words >= first_word) & (words < first_word + width)
        )
        dense = np.zeros((n_rows, width), np.uint64)
        positions = words[window_idx] - first_word
        dense[parent_idx[window_idx], positions] = bits[window_idx]
        n_nonzero = np.bincount(parent_idx[window_idx], minlength=n_rows)
        rarest = itemset_rows[
            np.arange(len(itemset_rows)), n_nonzero[itemset_rows].argmin(axis=1)
        ]
        candidates, starts = np.flatnonzero(n_nonzero[rarest]), lengths_to_offsets(
            n_nonzero
        )
        for idx in (
            candidates[chunk]
            for chunk in chunk_slices(n_nonzero[rarest[candidates]], STEP_SIZE)
        ):
            lengths = n_nonzero[rarest[idx]]
            word_idx = positions[concat_ranges(starts[rarest[idx]], lengths)]
            intersection = ~np.uint64(0)
            for item_rows in itemset_rows[idx].T:
                intersection = (
                    intersection & dense[np.repeat(item_rows, lengths), word_idx]
                )
            counts[idx] += np.add.reduceat(
                np.bitwise_count(intersection),
                lengths_to_offsets(lengths)[:-1],
                dtype=np.int64,
            )
    return counts
