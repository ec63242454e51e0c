"""Tests for substring deduplication and the FM-index against brute-force references."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmine.llm import substring_dedup
from reelmine.llm.kernels.arrays import lengths_to_offsets
from reelmine.llm.kernels.fm_index import FmIndex, WaveletTree
from reelmine.llm.substring_dedup import remove_repeated_passages
from tests.helpers import rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    join_word_lists,
    generate_random_words,
    split_words,
)

SEQUENCES = st.lists(
    st.tuples(st.lists(st.integers(1, 3), min_size=1, max_size=14), st.integers(0, 4)),
    min_size=1,
)


def brute_force(docs, window):
    """Return the words retained in each row after substring deduplication."""

    def extract_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_id_by_ngram = {}
    for doc_id, text in sorted(
        (doc for doc in docs if doc[0] is not None), key=lambda doc: -doc[0]
    ):
        min_id_by_ngram.update(dict.fromkeys(extract_ngrams(text), doc_id))
    retained_words = []
    for doc_id, text in docs:
        duplicate_starts = [
            start
            for start, ngram in enumerate(extract_ngrams(text))
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        retained_words.append(
            [
                word
                for position, word in enumerate(split_words(text))
                if position not in removed_positions
            ]
        )
    return retained_words


def assert_equals_brute_force(frame, docs, window):
    indexed_df = frame(
        [(*doc, row, "clash") for row, doc in enumerate(docs)],
        f"{DOCS_SCHEMA}, start int, removed_spans string",
    )
    deduplicated_df = remove_repeated_passages(indexed_df, window).select(
        "start", "text", "n_words", "n_removed"
    )
    actual = [
        (split_words(text), n_words, n_words - n_removed)
        for _, text, n_words, n_removed in rows(deduplicated_df)
    ]
    assert actual == [
        (retained, len(split_words(text)), len(retained))
        for retained, (_, text) in zip(brute_force(docs, window), docs)
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 20), min_size=1, max_size=100))
def test_wavelet_tree_ranks_match_stable_sort(symbols):
    symbols = np.array(symbols, np.uint32)
    ranks = WaveletTree(symbols).sorted_rank(symbols, np.arange(len(symbols)))
    assert ranks.tolist() == np.argsort(np.argsort(symbols, kind="stable")).tolist()


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_matching_statistics_equal_brute_force(corpus, queries):
    def to_arrays(sequences):
        symbol_lists, doc_ids = zip(*sequences)
        return (
            np.concatenate(symbol_lists),
            lengths_to_offsets(list(map(len, symbol_lists))),
            np.array(doc_ids),
        )

    def get_longest_match_length(suffix, query_id):
        earlier_docs = [
            bytes(sequence) for sequence, doc_id in corpus if doc_id < query_id
        ]
        return max(
            n
            for n in range(len(suffix) + 1)
            if not n or any(bytes(suffix[:n]) in doc for doc in earlier_docs)
        )

    corpus = [*corpus, ([3], 4)]
    statistics = FmIndex(*to_arrays(corpus)).matching_statistics(*to_arrays(queries))
    assert statistics.tolist() == [
        get_longest_match_length(query[start:], query_id)
        for query, query_id in queries
        for start in range(len(query))
    ]


def test_deduplicates_fifty_word_passages_with_edge_case_rows(frame):
    passage = generate_random_words(1, 120)
    long_passage = generate_random_words(2, 30_000)
    docs = [
        (5, join_word_lists(generate_random_words(3, 20), passage)),
        (6, join_word_lists(passage[:49], generate_random_words(4, 9), passage[70:])),
        (7, join_word_lists(passage).upper()),
        (-(2**63), join_word_lists(passage[30:85])),
        (2**63 - 1, "\n\t".join(passage)),
        (8, join_word_lists(generate_random_words(5, 60) * 2)),
        (8, join_word_lists(generate_random_words(5, 60), passage[:50])),
        (8, join_word_lists(generate_random_words(5, 60), passage[:50])),
        (None, join_word_lists(passage, generate_random_words(6, 55))),
        (9, join_word_lists(generate_random_words(6, 55))),
        (10, "la " * 400),
        (11, "la " * 60 + "di " + "la " * 49),
        (12, join_word_lists(long_passage)),
        (13, join_word_lists(replace_random_words(long_passage, 1, 400))),
        *enumerate(EDGE_CASE_TEXTS * 2, 20),
    ]
    assert_equals_brute_force(frame, docs, window=50)


@pytest.mark.usefixtures("hot_keys")
def test_skewed_anchors_and_small_shards_do_not_affect_results(
    frame, monkeypatch, on_write
):
    monkeypatch.setattr(substring_dedup, "ANCHOR_EXCERPTS", 6)
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 20_000)
    rng = random.Random(0)
    boilerplate = generate_random_words(1, 30)
    texts = [
        join_word_lists(
            generate_random_words(seed, 12, 3),
            boilerplate[rng.randrange(15) :],
            generate_random_words(-seed, 25, 40),
        )
        for seed in range(2, 150)
    ]
    anchor_counts = on_write(
        lambda df: df.count() if df.columns == ["anchor"] else None
    )
    assert_equals_brute_force(frame, list(enumerate(texts + texts[:1] * 80)), window=10)
    n_shared, n_skewed = (n for n in anchor_counts if n is not None)
    assert 0 < n_skewed < n_shared


def test_preserves_whitespace_in_retained_text(frame):
    docs_df = frame(
        [(1, "a b c"), (2, " é\n\na  b c\ty\n a b\nc "), (3, None)], DOCS_SCHEMA
    )
    assert rows(remove_repeated_passages(docs_df, window=3)) == [
        (1, "a b c", [], 3, 0),
        (2, " é\n\ny\n ", [(1, 4), (5, 8)], 8, 6),
        (3, None, [], 0, 0),
    ]


def test_empty_input_returns_no_rows(frame):
    assert rows(remove_repeated_passages(frame([], DOCS_SCHEMA))) == []
