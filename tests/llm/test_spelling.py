"""Tests for spelling variants against brute-force edit enumeration. All words and misspellings are synthetic."""

import itertools
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelmine.llm import spelling
from reelmine.llm.kernels import edits
from reelmine.llm.spelling import group_spelling_variants, extract_words
from tests.helpers import rows
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS


def find_single_edit_neighbors(word, vocabulary, alphabet):
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    candidates = {
        prefix + char + suffix[skip:]
        for prefix, suffix in splits
        for char in ["", *alphabet]
        for skip in (0, 1)
    }
    return [candidate for candidate in candidates - {word} if candidate in vocabulary]


def brute_force(occurrences, min_length=6, min_count=5, dominance=5):
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    alphabet = set("".join(counts))
    preferred_forms = {}
    neighbor_counts = {}
    for word, n in counts.items():
        neighbors = sorted(
            find_single_edit_neighbors(word, counts, alphabet),
            key=lambda neighbor: (-counts[neighbor], neighbor),
        )
        preferred_forms[word], neighbor_counts[word] = (
            neighbors[0]
            if neighbors and counts[neighbors[0]] >= dominance * n
            else None
        ), len(neighbors)

    def find_root(word):
        return find_root(preferred_forms[word]) if preferred_forms[word] else word

    return [
        (
            w,
            preferred_forms[w],
            find_root(w),
            counts[w],
            neighbor_counts[w],
            counts.get(preferred_forms[w]),
        )
        for w in sorted(counts)
    ]


@pytest.mark.parametrize("min_length", [1, 6])
def test_extract_words_matches_greedily_and_lowercases_only_ascii(frame, min_length):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices("aIZAbcdÀÉ×ÿİ 1", k=200)) for _ in range(50)),
    ]
    matches = [
        (doc_id, word)
        for doc_id, text in enumerate(texts)
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]
    expected = [
        (doc_id, word.encode().lower().decode())
        for doc_id, word in matches
        if len(word) >= min_length
    ]
    assert rows(
        extract_words(frame(list(enumerate(texts)), DOCS_SCHEMA), min_length=min_length)
    ) == sorted(expected)


def test_resolves_preferred_forms_with_ties_and_chains(frame):
    counts = {
        "Letters": 125,
        "letter": 25,
        "lettor": 5,
        "latter": 25,
        "lxtter": 5,
        "lette": 99,
        "litter": 4,
    }
    counts |= {"Äpfeln": 5, "äpfeln": 24, "a×b÷cd": 5}
    texts = [" 1".join([word] * n) for word, n in counts.items()]
    docs_df = frame(
        list(enumerate([*texts, *EDGE_CASE_TEXTS])), DOCS_SCHEMA
    ).withColumns({"word": F.lit(1), "n": F.lit("old")})
    assert rows(group_spelling_variants(extract_words(docs_df))) == [
        ("a×b÷cd", None, "a×b÷cd", 5, 0, None),
        ("latter", None, "latter", 25, 2, None),
        ("letter", "letters", "letters", 25, 4, 125),
        ("letters", None, "letters", 125, 1, None),
        ("lettor", "letter", "letters", 5, 1, 25),
        ("lxtter", "latter", "latter", 5, 2, 25),
        ("Äpfeln", None, "Äpfeln", 5, 1, None),
        ("äpfeln", None, "äpfeln", 24, 1, None),
    ]


@pytest.mark.parametrize("bucket_words", [256, 2])
def test_dense_vocabulary_matches_brute_force(
    frame, monkeypatch, hot_keys, bucket_words
):
    monkeypatch.setattr(spelling, "BUCKET_WORDS", bucket_words)
    rng = random.Random(1)
    words = [
        "".join(rng.choices("aÿ\uffff😀", [9, 4, 1, 1], k=rng.randint(1, 9)))
        for _ in range(20_000)
    ]
    occurrences_df = frame(zip([*words, None]), "word string").withColumns(
        {"n": F.lit(7), "text": F.lit("old")}
    )
    variants_df = group_spelling_variants(
        occurrences_df, min_length=1, min_count=1, dominance=1.5
    )
    assert rows(variants_df) == brute_force(words, 1, 1, 1.5)


def test_common_prefix_does_not_create_oversized_buckets(frame):
    words = [
        "commonbeginning" + "".join(suffix)
        for suffix in itertools.product("abcdefgh", repeat=4)
    ]
    buckets_df = spelling._buckets(
        frame([(word, 5) for word in words], "word string, n bigint")
    )
    bucket_sizes = [
        row["count"] for row in buckets_df.groupBy("bucket").count().collect()
    ]
    assert max(bucket_sizes) <= spelling.BUCKET_WORDS
    assert sum(bucket_sizes) <= 8 * len(words)


def test_handles_very_long_words_in_duplicate_rows_with_null_ids(frame):
    long_word = "x" * 70_000
    deletion = "x" * 69_999
    substitution = "x" * 40_000 + "y" + "x" * 29_999
    docs_df = frame(
        [(None, long_word)] * 25 + [(1, f"{deletion} {substitution}")] * 5, DOCS_SCHEMA
    )
    expected = [
        (deletion, long_word, long_word, 5, 2, 25),
        (long_word, None, long_word, 25, 2, None),
        (substitution, long_word, long_word, 5, 2, 25),
    ]
    assert rows(group_spelling_variants(extract_words(docs_df))) == expected


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_returns_no_rows(frame, texts):
    assert (
        rows(
            group_spelling_variants(
                extract_words(frame(list(enumerate(texts)), DOCS_SCHEMA))
            )
        )
        == []
    )


@settings(deadline=None)
@given(
    st.sets(st.text("ab\0é", min_size=3, max_size=4), min_size=1),
    st.sampled_from([1, 50, 10_000]),
)
def test_counts_each_pair_once_regardless_of_tile_size(words, tile_cells):
    words = sorted(words)
    bucket_columns = {
        name: [value] * len(words) for name, value in zip(edits.BUCKET, (4, 0, 4, 0))
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(edits, "TILE_CELLS", tile_cells)
        actual = edits.find_similar_words(
            pa.record_batch({"text": words, "n": [1] * len(words), **bucket_columns})
        )
    neighbors_by_word = {
        w: [
            neighbor
            for neighbor in find_single_edit_neighbors(w, words, "ab\0é")
            if 4 in (len(w), len(neighbor))
        ]
        for w in words
    }
    expected = [
        (word, len(neighbors), min(neighbors))
        for word, neighbors in neighbors_by_word.items()
        if neighbors
    ]
    assert (
        list(
            zip(
                actual["word"].to_pylist(), actual["n_near"], actual["form"].to_pylist()
            )
        )
        == expected
    )
