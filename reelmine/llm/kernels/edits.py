"""Find words at edit distance 1 by comparing blocks of words as padded code point matrices.

Two distinct words are one insertion, deletion or substitution apart if and only if their lengths differ by at most
one and their common prefix and suffix lengths sum to at least the longer length minus one.
"""

import math
from collections.abc import Iterator
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmine.llm.kernels.arrays import lengths_to_offsets, run_offsets
from reelmine.llm.kernels.words import text_bytes

# Words in a bucket have ``length`` or ``length - 1`` code points and match outside positions ``start`` to ``end``.
BUCKET = ("length", "start", "end", "context")
# Target number of code point comparisons per vectorized step.
TILE_CELLS = 1 << 22

_PADDING = -1


class CodePoints:
    """Builds padded code point matrices with one row per word. Index -1 refers to an empty word."""

    def __init__(self, words: pa.Array) -> None:
        self.lengths = np.append(pc.utf8_length(words).to_numpy(), 0)
        self._starts = lengths_to_offsets(self.lengths)[:-1]
        self._values = np.frombuffer(
            text_bytes(words)[0].decode().encode("utf-32-le"), "<i4"
        )

    def matrix(self, words: np.ndarray, width: int, reverse: bool) -> np.ndarray:
        """Return the code points of each word, optionally reversed, padded to ``width``."""
        char_idx = np.arange(width)
        lengths = self.lengths[words][..., None]
        positions = self._starts[words][..., None] + (
            lengths - 1 - char_idx if reverse else char_idx
        )
        return np.where(
            char_idx < lengths, self._values.take(positions, mode="clip"), _PADDING
        )

    def common_lengths(
        self, rows: np.ndarray, columns: np.ndarray, width: int, reverse: bool
    ) -> np.ndarray:
        """Return pairwise common prefix lengths (suffix lengths if ``reverse``) for a batch of block pairs."""
        left = self.matrix(rows, width, reverse)
        right = self.matrix(columns, width, reverse)
        return (left[:, :, None] != right[:, None]).argmax(axis=-1)


def _iter_block_pairs(
    offsets: np.ndarray, widths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of same-shaped tiles as (bucket start offsets, row word indices, column word indices)."""
    sizes = np.diff(offsets)
    padded_sizes = 1 << np.ceil(np.log2(sizes)).astype(np.int64)
    by_shape = np.lexsort((padded_sizes, widths))
    for start, end in pairwise(
        run_offsets(padded_sizes[by_shape], widths[by_shape]).tolist()
    ):
        buckets = by_shape[start:end]
        width = int(widths[by_shape[start]])
        max_size = int(sizes[buckets].max())
        block_size = min(max_size, math.isqrt(TILE_CELLS // width) + 1)
        blocks = np.split(np.arange(max_size), range(block_size, max_size, block_size))
        batch_size = TILE_CELLS // (block_size * block_size * width) + 1
        for batch in np.split(buckets, range(batch_size, len(buckets), batch_size)):
            word_indices = [
                np.where(block < sizes[batch, None], offsets[batch, None] + block, -1)
                for block in blocks
            ]
            for rows, columns in product(word_indices, repeat=2):
                yield offsets[batch], rows, columns


def find_similar_words(batch: pa.RecordBatch) -> dict:
    """Count each word's neighbours at edit distance 1 within its bucket and select the most frequent one.

    Ties are broken lexicographically, and words with no neighbours are omitted. A pair can appear in several
    buckets, so it is counted only in the bucket whose range contains the end of its common prefix.
    """
    words, counts = batch["text"], batch["n"]
    widths, starts, ends, contexts = (batch[name].to_numpy() for name in BUCKET)
    offsets = run_offsets(widths, starts, ends, contexts)
    code_points = CodePoints(words)
    by_frequency = pc.sort_indices(
        batch, [("n", "descending"), ("text", "ascending")]
    ).to_numpy()
    ranks = np.argsort(by_frequency)
    sentinel_rank = len(batch)
    n_near = np.zeros(len(batch), np.int64)
    best_ranks = np.full(len(batch), sentinel_rank)

    for bucket_starts, rows, columns in _iter_block_pairs(
        offsets, widths[offsets[:-1]]
    ):
        width, row, column = (
            widths[bucket_starts[0]],
            rows[:, :, None],
            columns[:, None],
        )
        prefix_len, suffix_len = (
            code_points.common_lengths(rows, columns, width, reverse)
            for reverse in (False, True)
        )
        is_pair = (row != column) & (row >= 0) & (column >= 0)
        in_bucket = (starts[bucket_starts, None, None] <= prefix_len) & (
            prefix_len < ends[bucket_starts, None, None]
        )
        in_bucket &= (
            np.maximum(code_points.lengths[row], code_points.lengths[column]) == width
        )
        is_near = is_pair & in_bucket & (prefix_len + suffix_len >= width - 1)
        np.add.at(n_near, rows, is_near.sum(axis=-1))
        np.minimum.at(
            best_ranks,
            rows,
            np.where(is_near, ranks[column], sentinel_rank).min(axis=-1),
        )

    matched = np.flatnonzero(n_near)
    best_idx = by_frequency[best_ranks[matched]]
    return {
        "word": words.take(matched),
        "n_near": n_near[matched],
        "form": words.take(best_idx),
        "form_n": counts.take(best_idx),
    }
