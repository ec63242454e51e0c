"""Substring deduplication: split texts into excerpts, find duplicate spans within a shard, and remove them."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmine.llm.kernels.arrays import (
    coverage_mask,
    dense_ids,
    lengths_to_offsets,
    owners,
    concat_ranges,
    row_sums,
    run_offsets,
)
from reelmine.llm.kernels.fm_index import FmIndex
from reelmine.llm.kernels.rarity import RarestFirstOrder, buckets
from reelmine.llm.kernels.words import SequenceHashes, Words


def _to_global_spans(words: Words, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-text ``(start, end)`` word spans to batch-wide word indices."""
    flat_spans = spans.flatten()
    base_offsets = np.repeat(
        words.offsets[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    return (
        base_offsets + flat_spans.field("start").to_numpy(),
        base_offsets + flat_spans.field("end").to_numpy(),
    )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def phrase_buckets(texts: pa.Array, n_words: int) -> np.ndarray:
    """Return the hash bucket of each n-gram of ``n_words`` words."""
    words = Words(texts)
    return buckets(SequenceHashes(words)(words.windows(n_words)[0], n_words))


def find_excerpts(
    docs: pa.RecordBatch, window: int, anchor_words: int, order: RarestFirstOrder
) -> dict:
    """Group consecutive sliding windows that share an anchor into excerpts.

    A window's anchor is its minimizer: the n-gram of ``anchor_words`` words that ranks first in ``order``.
    If the batch has a ``spans`` column, only windows inside those spans are used.
    """
    words = Words(docs["text"])
    starts, offsets = words.windows(window)
    rows = owners(offsets)
    if "spans" in docs.schema.names:
        range_starts, range_ends = _to_global_spans(words, docs["spans"])
        in_span = coverage_mask(range_starts, range_ends - window + 1, len(words))[
            starts
        ]
        starts, rows = starts[in_span], rows[in_span]

    hashes = SequenceHashes(words)
    ngrams_per_window = window - anchor_words + 1
    ngram_keys = order(hashes(np.arange(len(words) - anchor_words + 1), anchor_words))
    anchors = _sliding_minima(ngram_keys, ngrams_per_window)[starts]
    runs = run_offsets(anchors, rows, starts - np.arange(len(starts)))
    # Periodic text can keep the same anchor indefinitely, so split long runs.
    n_chunks = -(-np.diff(runs) // ngrams_per_window)
    range_starts = np.repeat(runs[:-1], n_chunks) + ngrams_per_window * concat_ranges(
        0, n_chunks
    )
    lengths = np.diff(range_starts, append=len(starts)) + window - 1
    return {
        "doc_id": docs["doc_id"].take(rows[range_starts]),
        "_text_hash": docs["_text_hash"].take(rows[range_starts]),
        "start": starts[range_starts] - words.offsets[rows[range_starts]],
        "length": lengths,
        "anchor": anchors[range_starts].view(np.int64),
        "fingerprint": hashes(starts[range_starts], lengths).view(np.int64),
    }


def quote_excerpts(docs: pa.RecordBatch) -> dict:
    """Explode ``spans`` into one row per span, with its fields and the ``text`` it covers."""
    words = Words(docs["text"])
    spans = docs["spans"].flatten()
    starts, ends = _to_global_spans(words, docs["spans"])
    texts = [
        words.data[start:end]
        for start, end in zip(
            words.starts[starts].tolist(), words.ends[ends - 1].tolist()
        )
    ]
    return {**dict(zip(spans.type.names, spans.flatten())), "text": texts}


def search_shard(shard: pa.RecordBatch, window: int) -> dict:
    """Find the span of each excerpt covered by matches of at least ``window`` words in earlier documents.

    Each excerpt is indexed under the first document that contains it. It is queried once for that document and,
    if it also occurs in later documents, once more for all of them.
    """
    words = Words(shard["text"])
    symbols = dense_ids(words.strings()) + 1
    _, (first_doc, last_doc) = np.unique(
        [shard["first_holder"], shard["last_holder"]], return_inverse=True
    )
    index = FmIndex(symbols, words.offsets, first_doc)

    duplicate_rows = np.flatnonzero(first_doc < last_doc)
    rows = np.concatenate([np.arange(len(first_doc)), duplicate_rows])
    offsets = lengths_to_offsets(words.counts[rows])
    query_symbols = symbols[concat_ranges(words.offsets[rows], words.counts[rows])]
    match_lengths = index.matching_statistics(
        query_symbols, offsets, np.concatenate([first_doc, last_doc[duplicate_rows]])
    )

    # All windows in an excerpt overlap, so its matches of at least ``window`` words form a single span.
    match_starts = np.flatnonzero(match_lengths >= window)
    queries = owners(offsets)[match_starts]
    runs = run_offsets(queries)
    queries, leftmost, rightmost = (
        queries[runs[:-1]],
        match_starts[runs[:-1]],
        match_starts[runs[1:] - 1],
    )
    return {
        **{
            name: shard[name].take(rows[queries])
            for name in ("anchor", "fingerprint", "first_holder")
        },
        "is_first": queries < len(first_doc),
        "match_start": leftmost - offsets[queries],
        "match_end": rightmost + match_lengths[rightmost] - offsets[queries],
    }


def remove_spans(texts: pa.Array, spans: pa.Array) -> dict:
    """Remove the words in ``spans`` and their trailing whitespace, returning the texts, counts and merged spans."""
    words = Words(texts)
    is_removed = coverage_mask(*_to_global_spans(words, spans), len(words))
    n_removed = row_sums(is_removed, words.offsets)
    replacements = []
    merged_spans = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(n_removed):
        word_slice = slice(words.offsets[row], words.offsets[row + 1])
        span_bounds = np.flatnonzero(
            np.diff(is_removed[word_slice], prepend=False, append=False)
        )
        text_end = words.text_offsets[row + 1] - 1
        byte_bounds = [
            words.text_offsets[row],
            *np.append(words.starts[word_slice], text_end)[span_bounds],
            text_end,
        ]
        replacements.append(
            b"".join(
                words.data[start:end]
                for start, end in zip(byte_bounds[::2], byte_bounds[1::2])
            )
        )
        merged_spans[row] = list(
            zip(span_bounds[::2].tolist(), span_bounds[1::2].tolist())
        )
    cleaned = pc.replace_with_mask(
        texts.cast(pa.binary()),
        pa.array(n_removed > 0),
        pa.array(replacements, pa.binary()),
    )
    return {
        "text": cleaned.view(pa.string()),
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed_spans": merged_spans,
    }
