"""Text metrics used by the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmine.llm.kernels.arrays import (
    GOLDEN_RATIO,
    coverage_mask,
    dense_ids,
    owners,
    row_sums,
)
from reelmine.llm.kernels.words import NON_SPACE, Words, split_bytes

_REPEAT_WORDS = 3
_IS_SYMBOL = bytes(byte in b"#*$%&|<>" for byte in range(256))
_STARTS_WORD_CHARACTER = bytes(
    NON_SPACE[byte] and byte >> 6 != 0b10 for byte in range(256)
)


def _count_bytes(words: Words, lookup_table: bytes) -> np.ndarray:
    return row_sums(
        np.frombuffer(words.data.translate(lookup_table), bool), words.text_offsets
    )


def _count_duplicate_lines(words: Words) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    line_offsets = np.append(
        0, np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n")) + 1
    )
    rows = owners(np.searchsorted(line_offsets, words.text_offsets))
    has_word = np.diff(np.searchsorted(words.starts, line_offsets)) > 0
    line_keys = np.sort(
        (rows << 32 | dense_ids(split_bytes(words.data, line_offsets)))[has_word]
    )
    return np.bincount(
        line_keys[1:][line_keys[1:] == line_keys[:-1]] >> 32,
        minlength=len(words.counts),
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by n-grams repeated within each text, pruning n-grams once their prefix is unique."""
    word_ids = dense_ids(words.strings())
    starts, offsets = words.windows(_REPEAT_WORDS)
    groups = owners(offsets)
    for position in range(_REPEAT_WORDS):
        groups = dense_ids(groups << 32 | word_ids[starts + position])
        is_repeated = np.bincount(groups)[groups] > 1
        starts = starts[is_repeated]
        groups = groups[is_repeated]
    return row_sums(
        coverage_mask(starts, starts + _REPEAT_WORDS, len(words)), words.offsets
    )


def ngram_buckets(texts: pa.Array, bits: int) -> np.ndarray:
    """Return the hash buckets of each lowercased unigram (row 0) and the bigram ending at that word (row 1)."""
    words = Words(pc.ascii_lower(texts))
    hashes = words.hashes()
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.offsets[:-1][words.counts > 0]] = 1
    return (
        np.stack([hashes, prev_hashes * GOLDEN_RATIO + hashes]) >> np.uint64(64 - bits)
    ).view(np.int64)


def measure_texts(texts: pa.Array, log_ratios: np.ndarray) -> dict:
    """Compute each text's count metrics and the mean of ``log_ratios`` over its n-grams."""
    words = Words(texts)
    word_scores = log_ratios[
        ngram_buckets(texts, len(log_ratios).bit_length() - 1)
    ].sum(axis=0, dtype=np.float64)
    return {
        "n_words": words.counts,
        "word_chars": _count_bytes(words, _STARTS_WORD_CHARACTER),
        "n_symbols": _count_bytes(words, _IS_SYMBOL),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": _count_repeated_words(words),
        "log_ratio": row_sums(word_scores, words.offsets)
        / np.maximum(2 * words.counts, 1),
    }
