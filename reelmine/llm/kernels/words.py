"""Tokenize a text column into words and compute 64-bit hashes of words and word sequences."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmine.llm.kernels.arrays import (
    GOLDEN_RATIO,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Lookup tables that flag which byte values are part of a word.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_OR_NON_ASCII = bytes(
    byte > 127 or bytes([byte]).isalnum() for byte in range(256)
)

_LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_INVERSE_RATIO = np.uint64(pow(int(GOLDEN_RATIO), -1, 1 << 64))


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the slices of ``data`` between consecutive byte offsets as an Arrow binary array."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


class Words:
    """A batch of texts tokenized into words, indexed consecutively across the batch.

    ``data`` holds the newline-terminated texts at ``text_offsets``. Word ``i`` is
    ``data[starts[i]:ends[i]]``, and ``offsets`` gives the index of each text's first word.
    """

    def __init__(self, texts: pa.Array, word_byte_table: bytes = NON_SPACE) -> None:
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()), b"", b"\n", null_handling="replace"
        )
        self.data, self.text_offsets = text_bytes(terminated)
        in_word = np.frombuffer(b"\0" + self.data.translate(word_byte_table), bool)
        self._edges = np.append(
            np.flatnonzero(in_word[1:] != in_word[:-1]), len(self.data)
        )
        self.starts, self.ends = self._edges[:-1:2].copy(), self._edges[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return split_bytes(self.data, self._edges).take(np.arange(0, 2 * len(self), 2))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each sliding window of ``width`` words within a text, and per-text offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte chunks."""
        chunks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            chunks[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)

        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) >> 3
        word_idx = np.repeat(long_words, n_tail_chunks)
        offsets = 8 * concat_ranges(1, n_tail_chunks)
        tail_chunks = (
            chunks[self.starts[word_idx] + offsets]
            & _LOW_BYTES[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(tail_chunks + offsets.view(np.uint64) * GOLDEN_RATIO),
        )
        return mix64(hashes)


class SequenceHashes:
    """Polynomial prefix hashes for hashing any contiguous word sequence in constant time."""

    def __init__(self, words: Words) -> None:
        self._prefixes = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(
            words.hashes() * np.cumprod(np.full(len(words), GOLDEN_RATIO)),
            out=self._prefixes[1:],
        )
        self._to_origin = np.cumprod(np.full(len(words), _INVERSE_RATIO))

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix64(
            (self._prefixes[starts + lengths] - self._prefixes[starts])
            * self._to_origin[starts]
        )
