"""Tests for benchmark contamination detection against a brute-force reference."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmine.llm import decontamination
from reelmine.llm.kernels.wu_manber import WindowSearch
from tests.helpers import physical_plan, rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    join_word_lists,
    generate_random_words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force(text, items, window):
    words = split_normalized_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, split_normalized_words(item))
        for item_id, item in items
        if split_normalized_words(item)
    ):
        ngram_size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                item_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(item_ids - {None})


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from("abcd"), max_size=300).map(" ".join),
        min_size=1,
        max_size=4,
    ),
    st.lists(
        st.lists(st.sampled_from("abc"), min_size=1, max_size=12),
        min_size=1,
        max_size=5,
    ),
    st.integers(1, 7),
)
def test_window_search_matches_brute_force(texts, items, window):
    actual = WindowSearch(
        pa.table({"item_id": range(len(items)), "words": items}), window
    )(pa.array(texts))
    expected = [
        brute_force(text, list(enumerate(map(" ".join, items))), window)
        for text in texts
    ]
    assert [tuple(row.values()) for row in pa.table(actual).to_pylist()] == expected


@pytest.mark.parametrize(
    "part_words", [1_000_000, 250], ids=["one part", "several parts"]
)
def test_finds_benchmark_passages_in_edge_case_rows(
    frame, anonymous, monkeypatch, part_words
):
    monkeypatch.setattr(decontamination, "PART_WORDS", part_words)
    question = generate_random_words(1, 14)
    essay = generate_random_words(2, 330)
    items = [
        (10, join_word_lists(question)),
        (9, join_word_lists(question[2:])),
        (9, "Déjà vu?"),
        (3, join_word_lists(essay)),
        (None, "no name"),
    ]
    items += [(10, join_word_lists(question)), (4, None), (5, "?!")]
    texts = [
        "-".join(question).upper(),
        join_word_lists(question[:9]),
        join_word_lists(question[9:], question[:10]),
        "DÉJÀ VU, déjà_vu",
        "It has no name.",
        join_word_lists(
            generate_random_words(3, 30_000),
            essay[95:215],
            generate_random_words(4, 500),
        ),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = anonymous(texts * 2, "item_ids")
    result_df = decontamination.find_benchmark_passages(
        docs_df, frame(items, ITEMS_SCHEMA)
    )
    assert "Exchange hashpartitioning" not in physical_plan(result_df)
    expected = [brute_force(text, items, 10) for text in texts] * 2
    assert rows(
        result_df.select("row", "n_words", "hit_words", "item_ids", "contaminated")
    ) == [
        (row_index, *result, bool(result[1]))
        for row_index, result in enumerate(expected)
    ]


def test_handles_empty_inputs(frame):
    docs_df = frame([(1, "a b")], DOCS_SCHEMA)
    empty_df = frame([], DOCS_SCHEMA)
    result_df = decontamination.find_benchmark_passages(
        docs_df, empty_df.toDF("item_id", "text")
    )
    assert rows(result_df.select("n_words", "contaminated")) == [(2, False)]
    assert (
        rows(
            decontamination.find_benchmark_passages(
                empty_df, docs_df.toDF("item_id", "text")
            )
        )
        == []
    )
