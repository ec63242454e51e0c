"""Vectorized byte-level BPE. Each distinct pre-token is looked up in the vocabulary, and only misses are merged."""

import re
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reelmine.llm.kernels.arrays import (
    list_column,
    lengths_to_offsets,
    owners,
    concat_ranges,
    row_sums,
)
from reelmine.llm.kernels.words import split_bytes, text_bytes

# Vectorized merging takes one pass per merge, so longer pre-tokens fall back to the tokenizers library.
_STEPWISE_BYTES = 48
_NO_MERGE = (1 << 31) - 1
# One sample of each character class that the pre-tokenizer groups into runs: letters, digits, symbols, whitespace.
_CLASS_SAMPLES = "a1!\t"
_SPACE_CLASS = 3
# Contraction suffixes that the byte-level pre-tokenizer splits off.
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


@dataclass(frozen=True)
class Merges:
    """BPE merge table. ``pairs`` holds sorted ``left << 32 | right`` keys, and ``merged_ids`` is indexed by rank."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray

    def apply(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Encode pre-tokens as token IDs. Each pass applies the leftmost lowest-rank merge to every unfinished one."""
        data, offsets = text_bytes(pre_tokens)
        # End each pre-token with a -1 sentinel to prevent merges across boundaries.
        ids = np.insert(self.byte_ids[np.frombuffer(data, np.uint8)], offsets[1:], -1)
        ranks = self._ranks(ids, np.roll(ids, -1))
        rows = np.arange(len(pre_tokens))
        sizes = np.diff(offsets) + 1
        output_ids = np.full(len(data) + len(pre_tokens), -1, np.int32)
        output_offsets = lengths_to_offsets(sizes)
        while len(rows):
            starts = lengths_to_offsets(sizes)[:-1]
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), starts)
            done = best >> 32 == _NO_MERGE
            done_idx = concat_ranges(starts[done], sizes[done])
            merge_idx = best[~done] & 0xFFFFFFFF
            output_ids[concat_ranges(output_offsets[rows[done]], sizes[done])] = ids[
                done_idx
            ]
            ids[merge_idx] = self.merged_ids[ranks[merge_idx]]
            ranks[merge_idx - 1] = self._ranks(ids[merge_idx - 1], ids[merge_idx])
            ranks[merge_idx] = self._ranks(ids[merge_idx], ids[merge_idx + 2])
            keep = np.ones(len(ids), bool)
            keep[done_idx] = keep[merge_idx + 1] = False
            ids = ids.compress(keep)
            ranks = ranks.compress(keep)
            rows = rows[~done]
            sizes = sizes[~done] - 1
        filled = np.flatnonzero(output_ids >= 0)
        return list_column(output_ids[filled], np.searchsorted(filled, output_offsets))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()
        distinct = pairs.dictionary.to_numpy()
        idx = np.searchsorted(self.pairs[:-1], distinct)
        return np.where(self.pairs[idx] == distinct, self.pair_ranks[idx], _NO_MERGE)[
            pairs.indices.to_numpy()
        ]


@dataclass
class ByteLevelEncoder:
    """Table-based encoder for a JSON tokenizer ``definition``.

    Each entry in ``whole_strings`` encodes to a single token, the corresponding entry in ``whole_ids``.
    """

    definition: bytes
    special_strings: list[bytes]
    whole_strings: pa.Array
    whole_ids: np.ndarray
    merges: Merges
    _classes: dict[str, int] = field(default_factory=dict)

    def count(self, texts: pa.Array) -> dict:
        """Count the bytes, tokens, pre-tokens and single-token pre-tokens in each text."""
        pre_tokens, offsets = self._pre_tokens(texts)
        lengths = (
            pc.list_value_length(self._ids_of(pre_tokens.dictionary))
            .take(pre_tokens.indices)
            .to_numpy()
        )
        return {
            "n_bytes": pc.binary_length(texts).fill_null(0),
            "n_tokens": row_sums(lengths, offsets),
            "n_pre_tokens": np.diff(offsets),
            "n_whole_tokens": row_sums(lengths == 1, offsets),
        }

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs and the offsets of each text."""
        pre_tokens, offsets = self._pre_tokens(texts)
        ids = self._ids_of(pre_tokens.dictionary).take(pre_tokens.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets].astype(np.int64)

    def _class_of(self, character: str) -> int:
        """Classify a character using the tokenizers library, so the result matches its Unicode version."""
        if character not in self._classes:
            split = ByteLevel(add_prefix_space=False).pre_tokenize_str
            self._classes[character] = [
                len(split(sample + character)) for sample in _CLASS_SAMPLES
            ].index(1)
        return self._classes[character]

    def _byte_classes(self, data: bytes) -> np.ndarray:
        """Return the character class for each UTF-8 byte."""
        ascii_classes = bytes(self._class_of(chr(byte & 127)) for byte in range(256))
        classes = np.frombuffer(data.translate(ascii_classes), np.uint8).copy()
        octets = np.frombuffer(data, np.uint8)
        non_ascii = np.flatnonzero(octets > 127)
        code_points = pa.array(
            np.frombuffer(
                octets[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
            )
        ).dictionary_encode()
        class_lookup = np.array(
            [self._class_of(chr(cp)) for cp in code_points.dictionary.to_pylist()],
            np.uint8,
        )
        classes[non_ascii] = class_lookup[code_points.indices.to_numpy()][
            np.cumsum(octets[non_ascii] >= 0xC0) - 1
        ]
        return classes

    def _pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the pre-tokens (runs of one character class with an optional leading space) and per-text offsets."""
        data, offsets = text_bytes(texts)
        special_pattern = b"|".join(
            map(re.escape, sorted(self.special_strings, key=len, reverse=True))
        )
        special_spans = (
            [match.span() for match in re.finditer(special_pattern, data)]
            if special_pattern
            else []
        )
        hard_splits = np.zeros(len(data) + 1, bool)
        hard_splits[offsets] = hard_splits[np.array(special_spans, np.int64)] = True

        classes = self._byte_classes(data)
        octets = np.frombuffer(data, np.uint8)[:-1]
        splits = hard_splits.copy()
        is_space = classes == _SPACE_CLASS
        is_last_space = is_space[:-1] & ~is_space[1:] & ~hard_splits[1:-1]
        splits[1:-1] |= (classes[1:] != classes[:-1]) & ~(
            is_last_space & (octets == ord(" "))
        )
        # Split before the last character of a whitespace run, backing up to its first byte if it is multi-byte.
        while len(
            continuation_idx := np.flatnonzero(is_last_space & (octets >> 6 == 0b10))
        ):
            is_last_space[continuation_idx], is_last_space[continuation_idx - 1] = (
                False,
                True,
            )
        splits[:-2] |= is_last_space
        candidates = (match.span() for match in _CONTRACTION.finditer(data))
        contraction_spans = [
            (start, end)
            for start, end in candidates
            if splits[start] and not hard_splits[start + 1 : end].any()
        ]
        for start, end in contraction_spans + special_spans:
            splits[start + 1 : end], splits[end] = False, True

        bounds = np.flatnonzero(splits)
        return split_bytes(data, bounds).dictionary_encode(), np.searchsorted(
            bounds, offsets
        )

    def _ids_of(self, pre_tokens: pa.Array) -> pa.ListArray:
        vocab_idx = pc.index_in(pre_tokens, self.whole_strings).fill_null(-1).to_numpy()
        is_whole = vocab_idx >= 0
        is_long = pc.binary_length(pre_tokens).to_numpy() > _STEPWISE_BYTES
        whole_idx, short_idx, long_idx = map(
            np.flatnonzero, (is_whole, ~is_whole & ~is_long, ~is_whole & is_long)
        )
        long_texts = [
            pre_token.decode() for pre_token in pre_tokens.take(long_idx).to_pylist()
        ]
        fallback_ids = [
            self._library.encode(text, add_special_tokens=False).ids
            for text in long_texts
        ]
        ids = [
            list_column(
                self.whole_ids[vocab_idx[whole_idx]], np.arange(len(whole_idx) + 1)
            ),
            self.merges.apply(pre_tokens.take(short_idx)),
            pa.array(fallback_ids, pa.list_(pa.int32())),
        ]
        return pa.concat_arrays(ids).take(
            np.argsort(np.concatenate([whole_idx, short_idx, long_idx]), kind="stable")
        )

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def cut_into_pieces(
    docs: pa.RecordBatch, encoder: ByteLevelEncoder, capacity: int, end_id: int
) -> dict:
    """Tokenize each document, append ``end_id``, and split it into chunks of ``capacity`` tokens plus any remainder."""
    ids, offsets = encoder.encode(docs["text"])
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
    doc_tokens = np.diff(offsets) + 1
    n_chunks = -(-doc_tokens // capacity)
    rows = owners(lengths_to_offsets(n_chunks))
    starts = capacity * concat_ranges(0, n_chunks)
    lengths = np.minimum(doc_tokens[rows] - starts, capacity)
    return {
        "doc_id": docs["doc_id"].take(rows),
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens[rows],
        "ids": split_bytes(ids, ids.itemsize * lengths_to_offsets(lengths)),
    }
