"""Prune candidate pairs using about one bit per shingle (Sandes, Teodoro and Melo, "Bitmap Filter", 2020).

Each shingle flips one bit of its set's *signature*. Shared shingles cancel out, so the Hamming distance between two
signatures is a lower bound on the size of the sets' symmetric difference. Signature lengths are powers of two, so a
longer signature can be XOR-folded to match a shorter one.
"""

import numpy as np
import pyarrow as pa

from reelmine.llm.kernels.arrays import (
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
)
from reelmine.llm.kernels.words import split_bytes, text_bytes

_WORDS_PER_CHUNK = 1 << 19


def compute_signatures(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute each set's bitmap signature, using one to two bits per shingle."""
    widths = 1 << np.ceil(np.log2(np.diff(offsets) // 64 + 1)).astype(np.int64)
    starts = lengths_to_offsets(widths)
    rows = owners(offsets)
    words = np.zeros(starts[-1], np.uint64)
    word_idx = (shingles >> np.uint64(6)).view(np.int64) & widths[rows] - 1
    np.bitwise_xor.at(
        words, starts[rows] + word_idx, np.uint64(1) << (shingles & np.uint64(63))
    )
    return split_bytes(words.tobytes(), 8 * starts)


def difference_lower_bounds(
    signatures: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the symmetric difference size for each pair of rows."""
    data, offsets = text_bytes(signatures)
    words = np.frombuffer(data, np.uint64)
    offsets = offsets // 8
    widths = np.diff(offsets)
    bounds = np.zeros(len(left), np.int64)
    min_widths = np.minimum(widths[left], widths[right])
    for width in np.unique(min_widths).tolist():
        foldable_rows, pairs = np.flatnonzero(widths >= width), np.flatnonzero(
            min_widths == width
        )
        segments = words[
            concat_ranges(offsets[foldable_rows], widths[foldable_rows])
        ].reshape(-1, width)
        folded = np.bitwise_xor.reduceat(
            segments, lengths_to_offsets(widths[foldable_rows] // width)[:-1]
        )
        for chunk in np.array_split(pairs, len(pairs) * width // _WORDS_PER_CHUNK + 1):
            left_bits, right_bits = (
                folded[np.searchsorted(foldable_rows, side[chunk])]
                for side in (left, right)
            )
            bounds[chunk] = np.bitwise_count(left_bits ^ right_bits).sum(axis=1)
    return bounds


def regroup(members: pa.RecordBatch, percent: int) -> dict:
    """Split each group into connected components of candidate pairs, labelled by their minimum ``doc_id``.

    Signatures are read from the ``text`` column. Members with no candidate match in their group are dropped.
    """
    ids = members["doc_id"].to_numpy()
    sizes = members["n_shingles"].to_numpy()
    group_offsets = run_offsets(members["group"].to_numpy())
    rows = np.arange(len(members))
    n_following = group_offsets[1:][owners(group_offsets)] - rows - 1
    left = np.repeat(rows, n_following)
    right = concat_ranges(rows + 1, n_following)
    min_diff = np.maximum(
        difference_lower_bounds(members["text"], left, right),
        np.abs(sizes[left] - sizes[right]),
    )
    is_candidate = min_diff * (100 + percent) <= (sizes[left] + sizes[right]) * (
        100 - percent
    )
    left = left[is_candidate]
    right = right[is_candidate]
    labels = ids.copy()
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, left, labels[right])
        np.minimum.at(labels, right, labels[left])
    candidate_rows = np.union1d(left, right)
    return {
        "fingerprint": members["fingerprint"].take(candidate_rows),
        "group": labels[candidate_rows],
    }
