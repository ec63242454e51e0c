"""Tests for the Jaccard join and its two skipping optimizations against a brute-force reference."""

import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmine.llm import jaccard_join
from reelmine.llm.kernels.arrays import mix64, lengths_to_offsets
from reelmine.llm.kernels.set_join import PrefixIndex, SetFamily, iter_similar_sets
from reelmine.llm.kernels.shingles import Similarity
from reelmine.llm.kernels.signatures import difference_lower_bounds, compute_signatures
from tests.helpers import physical_plan, rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    replace_random_words,
    join_word_lists,
    generate_random_words,
    split_words,
)


def meets_jaccard_threshold(left, right, percent=75):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def make_set_family(sets):
    return SetFamily(
        np.array([token for tokens in sets for token in tokens]),
        lengths_to_offsets(list(map(len, sets))),
    )


def brute_force(docs):
    ids = [doc_id for doc_id, _ in docs]
    word_lists = [split_words(ascii_lower(text)) for _, text in docs]
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in word_lists
    ]
    n_links, component_by_id = [0] * len(docs), dict(zip(ids, ids))
    for a, b in itertools.combinations(range(len(docs)), 2):
        if None not in (ids[a], ids[b]) and meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b]
        ):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            min_label, max_label = sorted(
                (component_by_id[ids[a]], component_by_id[ids[b]])
            )
            component_by_id = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in component_by_id.items()
            }
    return [
        (doc_id, len(shingles), component_by_id[doc_id], n)
        for doc_id, shingles, n in zip(ids, shingle_sets, n_links)
    ]


def make_near_duplicate_corpus():
    """Build a large cluster of edited copies, a chain of overlapping texts, and distinct texts sharing a passage."""
    rng = random.Random(1)
    base_words = generate_random_words(1, 150)
    shared_passage = generate_random_words(2, 60)
    chain_words = generate_random_words(3, 400)
    texts = [
        join_word_lists(
            replace_random_words(base_words, seed, rng.choice([0, 1, 1, 1, 2, 4, 6]))
        )
        for seed in range(120)
    ]
    texts += [
        join_word_lists(chain_words[start : start + 100]) for start in range(0, 300, 9)
    ]
    texts += [
        join_word_lists(
            shared_passage, generate_random_words(100 + seed, rng.randrange(40))
        )
        for seed in range(60)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=25),
    st.sampled_from([30, 50, 75, 100]),
)
def test_similar_pairs_within_tile_match_brute_force(sets, percent):
    actual = sorted(
        (a, b)
        for a, matches in iter_similar_sets(
            make_set_family(sets), Similarity(1, percent)
        )
        for b in matches
    )
    pairs = itertools.permutations(range(len(sets)), 2)
    assert actual == [
        (a, b) for a, b in pairs if meets_jaccard_threshold(sets[a], sets[b], percent)
    ]


def test_prefix_index_applies_length_and_position_filters():
    common_tokens = set(range(100, 140))
    sets = [
        {0, *range(100, 119)},
        {0, *range(1, 5), *range(100, 115)},
        {0, *common_tokens},
        *[common_tokens] * 4,
    ]
    index = PrefixIndex(make_set_family(sets), Similarity(1, 75))
    assert index.listed(index.prefix(0)[:1]).tolist() == [0, 1, 2]
    assert index.probe(0, np.array([0])).tolist() == [0]


def test_near_duplicates_reuse_results_to_avoid_pairwise_comparisons(monkeypatch):
    comparison_counts = []
    original_overlaps = SetFamily.overlaps

    def overlaps_spy(sets, member, candidates):
        comparison_counts.append(len(candidates))
        return original_overlaps(sets, member, candidates)

    monkeypatch.setattr(SetFamily, "overlaps", overlaps_spy)
    sets = [set(range(100)) - {member} | {-1 - member} for member in range(80)]
    assert [
        len(matches)
        for _, matches in iter_similar_sets(make_set_family(sets), Similarity(1, 75))
    ] == [79] * 80
    assert sum(comparison_counts) <= 2 * 80


def test_handles_threshold_boundaries_duplicates_and_edge_cases(frame):
    words = generate_random_words(1, 400)
    long_doc_words = generate_random_words(2, 30_000)
    docs = [
        *enumerate(
            [
                join_word_lists(words[:8]),
                join_word_lists(words[:7]),
                join_word_lists(words[:6]),
            ],
            1,
        ),
        *enumerate(
            [
                join_word_lists(words[10:394]),
                join_word_lists(words[10:299]),
                join_word_lists(words[106:394]),
            ],
            4,
        ),
        *enumerate(["Two  words", "two\nWORDS", "two words more", "words two"], 7),
        (2**63 - 1, join_word_lists(long_doc_words)),
        (-(2**63), join_word_lists(replace_random_words(long_doc_words, 1, 300))),
        (12, "two words"),
        (12, "two words"),
        (12, "words two"),
        (None, "two words"),
        *enumerate(EDGE_CASE_TEXTS * 2, 20),
    ]
    docs_df = frame(
        [(*doc, 1, 2) for doc in docs], f"{DOCS_SCHEMA}, fingerprint int, n_links int"
    )
    assert sorted(rows(jaccard_join.jaccard_join(docs_df)), key=str) == sorted(
        brute_force(docs), key=str
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_multi_block_groups_match_brute_force(frame, monkeypatch, count_links):
    monkeypatch.setattr(jaccard_join, "BLOCK_BYTES", 20_000)
    result_df = jaccard_join.jaccard_join(
        frame(make_near_duplicate_corpus(), "doc_id int, text string"),
        count_links=count_links,
    )
    assert rows(result_df) == [
        row[: 3 + count_links] for row in brute_force(make_near_duplicate_corpus())
    ]


def test_salts_skewed_shingle_keys(frame, hot_keys, on_write):
    plans = on_write(physical_plan)
    assert rows(
        jaccard_join.jaccard_join(frame(make_near_duplicate_corpus(), DOCS_SCHEMA))
    ) == brute_force(make_near_duplicate_corpus())
    assert any(
        re.search(r"hashpartitioning\(shingle#\w+, _salt#", plan) for plan in plans
    )


def test_large_near_duplicate_group_skips_tiling(frame, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_BYTES", 20_000)
    tiled_row_counts = []
    original_tiles = jaccard_join._tiles

    def tiles_spy(members_df):
        tiles_df = original_tiles(members_df)
        tiled_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)
    docs = [
        (doc_id, join_word_lists(generate_random_words(1, 100), [f"n{doc_id}"]))
        for doc_id in range(2_000)
    ]
    assert rows(jaccard_join.jaccard_join(frame(docs, DOCS_SCHEMA))) == [
        (doc_id, 97, 0, 1_999) for doc_id in range(2_000)
    ]
    assert tiled_row_counts == [0]


def test_texts_with_shared_passages_are_not_replicated_to_every_group(
    frame, monkeypatch
):
    tiled_text_lengths = []
    original_tiles = jaccard_join._tiles

    def tiles_spy(members_df):
        tiled_text_lengths.extend(
            len(text) for (text,) in original_tiles(members_df).select("text").collect()
        )
        return original_tiles(members_df)

    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)
    rng = random.Random(1)
    passages = [generate_random_words(seed, 25) for seed in range(2_500)]
    texts = [join_word_lists(*rng.sample(passages, 100)) for _ in range(200)]
    texts += [
        join_word_lists(replace_random_words(text.split(), seed, 40))
        for seed, text in enumerate(texts[:50])
    ]
    actual = rows(
        jaccard_join.jaccard_join(frame(enumerate(texts), DOCS_SCHEMA)).drop(
            "n_shingles"
        )
    )
    assert actual == [
        (doc_id, doc_id % 200, int(doc_id % 200 < 50)) for doc_id in range(250)
    ]
    assert sum(tiled_text_lengths) < sum(map(len, texts)) / 2


@settings(deadline=None)
@given(
    st.lists(
        st.builds(range, st.integers(0, 50), st.integers(0, 600)),
        min_size=2,
        max_size=6,
    )
)
def test_signature_bounds_never_exceed_symmetric_difference(sets):
    shingles = mix64(
        np.array([token for tokens in sets for token in tokens], np.uint64)
    )
    left, right = np.triu_indices(len(sets))
    bounds = difference_lower_bounds(
        compute_signatures(shingles, lengths_to_offsets(list(map(len, sets)))),
        left,
        right,
    )
    exact_differences = np.array(
        [len(set(sets[a]) ^ set(sets[b])) for a, b in zip(left, right)]
    )
    assert (bounds <= exact_differences).all() and (
        (exact_differences - bounds) % 2 == 0
    ).all()


def test_handles_empty_input(frame):
    assert rows(jaccard_join.jaccard_join(frame([], DOCS_SCHEMA))) == []
