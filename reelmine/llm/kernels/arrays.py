"""Helpers for ragged arrays, stored as a flat array of values plus the start offset of each row."""

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or zero for an empty row."""
    sums = np.zeros(len(offsets) - 1, values[:0].sum().dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs over which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any of the half-open intervals."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:-1]
        > 0
    )


def dense_ids(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode ``values`` as consecutive integer ids starting at 0."""
    array = values if isinstance(values, pa.Array) else pa.array(values)
    return array.dictionary_encode().indices.to_numpy().astype(np.int64)


def list_column(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed
