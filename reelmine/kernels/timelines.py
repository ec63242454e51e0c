"""Rating histories in vertical format: for each movie, the histories containing it and the timestamps (Zaki, 2001)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmine.kernels.counting import STEP_SIZE
from reelmine.kernels.ragged import (
    list_column,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    chunk_slices,
)
from reelmine.kernels.vertical import split_into_segments

TIMELINE_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "movie_id": pa.int64(),
        "holders": pa.list_(pa.int32()),
        "times": pa.list_(pa.int64()),
    }
)


def segment_timelines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a partition of ``(movie_ids, times)`` into segments and build an inverted index for each.

    ``holders`` is a movie's posting list: the ascending indices of the segment's histories that contain it.
    """
    return (
        _build_timelines(histories, segment)
        for segment, histories in split_into_segments(batches)
    )


def counts_in_histories(
    histories: pa.RecordBatch, movies: np.ndarray, sequences: np.ndarray
) -> np.ndarray:
    """Apply :func:`counts_in_timelines` to one batch of histories. A history must not contain duplicate movies."""
    return counts_in_timelines(_build_timelines(histories, 0), movies, sequences)


def counts_in_timelines(
    timelines: pa.RecordBatch, movies: np.ndarray, sequences: np.ndarray
) -> np.ndarray:
    """Count the histories that contain each sequence with strictly increasing timestamps.

    Each sequence is a row of indices into ``movies``, and is only checked against histories with its rarest movie.
    """
    postings = timelines["holders"].flatten().to_numpy()
    times = timelines["times"].flatten().to_numpy()
    parent_idx = pc.list_parent_indices(timelines["holders"]).to_numpy()
    keys = parent_idx << 32 | postings
    supports = np.bincount(parent_idx, minlength=len(timelines) + 1)
    # Movies missing from the segment map to an empty sentinel timeline at the end.
    rows = (
        pc.index_in(movies, timelines["movie_id"])
        .fill_null(len(timelines))
        .to_numpy()
        .astype(np.int64)
    )
    sequence_rows = rows[sequences]
    starts = lengths_to_offsets(supports)
    rarest = sequence_rows[
        np.arange(len(sequence_rows)), supports[sequence_rows].argmin(axis=1)
    ]

    counts = np.zeros(len(sequences), np.int64)
    candidates = np.flatnonzero(supports[rarest])
    for chunk in chunk_slices(supports[rarest[candidates]], STEP_SIZE):
        chunk_rarest = rarest[candidates[chunk]]
        lengths = supports[rarest[candidates[chunk]]]
        seq_idx = np.repeat(candidates[chunk], lengths)
        history_idx = postings[concat_ranges(starts[chunk_rarest], lengths)]
        prev_times = np.iinfo(np.int64).min
        for item_rows in sequence_rows.T:
            lookup_keys = item_rows[seq_idx] << 32 | history_idx
            positions = np.searchsorted(keys[:-1], lookup_keys)
            is_match = (keys[positions] == lookup_keys) & (
                times[positions] > prev_times
            )
            seq_idx = seq_idx[is_match]
            history_idx = history_idx[is_match]
            prev_times = times[positions[is_match]]
        counts += np.bincount(seq_idx, minlength=len(counts))
    return counts


def _build_timelines(histories: pa.RecordBatch, segment: int) -> pa.RecordBatch:
    movie_ids = histories["movie_ids"].flatten().to_numpy()
    order = np.argsort(movie_ids, kind="stable")
    offsets = run_offsets(movie_ids[order])
    columns = {
        "segment": np.full(len(offsets) - 1, segment),
        "movie_id": movie_ids[order[offsets[:-1]]],
        "holders": list_column(
            pc.list_parent_indices(histories["movie_ids"]).take(order), offsets
        ),
        "times": list_column(histories["times"].flatten().take(order), offsets),
    }
    return pa.record_batch(columns).cast(TIMELINE_SCHEMA)
