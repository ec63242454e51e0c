"""Re-slice Arrow batches so that a task's memory usage is independent of Spark's batch size."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmine.llm.kernels.arrays import lengths_to_offsets, run_offsets

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)

SLICE_BYTES = 1 << 20
# Fixed per-row overhead added to the text size. This also bounds the number of rows per slice.
ROW_BYTES = 512


def _estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive row ranges of at most ``slice_bytes`` each, not counting a range's last row."""
    boundaries = run_offsets(
        lengths_to_offsets(_estimate_row_bytes(texts))[:-1] // slice_bytes
    )
    return [slice(start, end) for start, end in pairwise(boundaries.tolist())]


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``slice_bytes`` of ``text`` each."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], slice_bytes):
            yield batch[row_slice]


def slice_batches_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice like :func:`slice_batches`, but never split a group. Rows must be sorted by the integer ``keys``."""
    buffer, n_bytes = [], 0
    for batch in slice_batches(batches, slice_bytes // 2):
        buffer.append(batch)
        n_bytes += _estimate_row_bytes(batch["text"]).sum()
        if n_bytes >= slice_bytes:
            combined = pa.concat_batches(buffer)
            last_group_start = run_offsets(*(combined[key].to_numpy() for key in keys))[
                -2
            ]
            if last_group_start:
                yield combined[:last_group_start]
            buffer, n_bytes = [combined[last_group_start:]], 0
    if buffer:
        yield pa.concat_batches(buffer)


def release_memory() -> None:
    """Release unused memory held by the Arrow and NumPy allocators back to the OS."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_and_release_memory(batches: Iterable[Batch]) -> Iterator[Batch]:
    """Yield a task's output batches, then release unused memory, since the worker may sit idle alongside others."""
    yield from batches
    release_memory()
