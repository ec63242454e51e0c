"""Helpers for ragged arrays: variable-length lists stored in one flat array."""

from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def run_slices(*keys: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal keys."""
    return [slice(start, end) for start, end in pairwise(run_offsets(*keys).tolist())]


def chunk_slices(lengths: np.ndarray, size: int) -> list[slice]:
    """Group consecutive lists into chunks of fewer than ``size`` values, not counting each chunk's last list."""
    return run_slices(lengths_to_offsets(lengths)[:-1] // size)


def list_column(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_ints(values: np.ndarray) -> bytes:
    """Serialize integers using the narrowest type that fits the maximum, prefixed by a one-byte width header."""
    downcast = values.astype(np.min_scalar_type(values.max()))
    return bytes([downcast.itemsize]) + downcast.tobytes()


def unpack_ints(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"u{data[0]}", offset=1).astype(np.int64)
