"""Regex matching over a batch of texts, prefiltered by an inverted trigram index."""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa

from reelmine.llm.kernels.words import text_bytes


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool = True
    terms: frozenset["bytes | TrigramQuery"] = frozenset()

    def trigrams(self) -> set[bytes]:
        """Return all trigrams in the query and its subqueries."""
        return set().union(
            *(
                {term} if isinstance(term, bytes) else term.trigrams()
                for term in self.terms
            )
        )


class TrigramIndex:
    """Inverted index from each given byte trigram to the sorted rows whose ASCII-lowercased text contains it."""

    def __init__(self, texts: pa.Array, trigrams: Collection[bytes]) -> None:
        data, offsets = text_bytes(texts)
        padded = data.lower() + bytes(4)
        self._n_rows = len(texts)
        codes = np.array(
            [int.from_bytes(trigram, "little") for trigram in trigrams], np.int64
        )
        is_prefix = np.zeros(1 << 16, bool)
        is_prefix[codes & 0xFFFF] = True
        positions = np.flatnonzero(
            is_prefix[np.ndarray(len(data), "<u2", padded, strides=(1,))]
        )
        candidates = (
            np.ndarray(len(data), "<u4", padded, strides=(1,))[positions].astype(
                np.int64
            )
            & 0xFFFFFF
        )
        rows = np.searchsorted(offsets, positions, "right") - 1
        entries = np.unique(
            (candidates << 32 | rows)[positions + 3 <= offsets[rows + 1]]
        )
        bounds = zip(
            np.searchsorted(entries, codes << 32),
            np.searchsorted(entries, codes + 1 << 32),
        )
        self._postings = {
            trigram: entries[start:end] & 0xFFFFFFFF
            for trigram, (start, end) in zip(trigrams, bounds)
        }

    def rows(self, query: TrigramQuery) -> np.ndarray:
        """Return the row indices that match the query, intersecting the shortest posting lists first."""
        if not query.terms:
            return np.arange(self._n_rows)
        postings = (
            self._postings[term] if isinstance(term, bytes) else self.rows(term)
            for term in query.terms
        )
        return reduce(
            np.intersect1d if query.needs_all else np.union1d, sorted(postings, key=len)
        )


@dataclass(frozen=True)
class PrefilteredPattern:
    """A regex that can only match texts satisfying ``query``.

    A match is kept only if its capture ``group`` is at least ``min_length`` characters long.
    """

    kind: str
    pattern: re.Pattern
    query: TrigramQuery
    group: int
    min_length: int


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]


def find_spans(texts: pa.Array, rules: Sequence[PrefilteredPattern]) -> dict:
    """Return the ``(kind, start, end)`` match spans of each text, sorted by start and then by rule order."""
    index = TrigramIndex(texts, set().union(*(rule.query.trigrams() for rule in rules)))
    decoded = _decode_texts(texts)
    spans = [[] for _ in decoded]
    for rule in rules:
        for row in index.rows(rule.query).tolist():
            for match in rule.pattern.finditer(decoded[row]):
                if len(match[rule.group] or "") >= rule.min_length:
                    spans[row].append((rule.kind, *match.span()))
    return {
        "secrets": [sorted(row_spans, key=lambda span: span[1]) for row_spans in spans]
    }


def mask_spans(
    texts: pa.Array, rules: Sequence[PrefilteredPattern], mark: str, column: str
) -> dict:
    """Return the spans from :func:`find_spans` and the texts with those spans replaced by ``mark``.

    Overlapping spans are merged into one replacement. The masked text is ``None`` for rows with no matches.
    """
    spans = find_spans(texts, rules)["secrets"]
    masked = [None] * len(texts)
    rows = np.flatnonzero([len(row_spans) for row_spans in spans])
    for row, text in zip(rows.tolist(), _decode_texts(texts.take(rows))):
        unmasked_parts, last_end = [], 0
        for _, start, end in spans[row]:
            if start >= last_end:
                unmasked_parts.append(text[last_end:start])
            last_end = max(last_end, end)
        masked[row] = mark.join([*unmasked_parts, text[last_end:]])
    return {"secrets": spans, column: masked}
