"""Tests for quality metrics against a brute-force reference, and for verdicts against held-out labels."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelmine.llm.kernels.quality import measure_texts
from reelmine.llm.quality import fit_log_ratios, judge_quality
from reelmine.llm.queries import read_table
from tests.helpers import rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    join_word_lists,
    generate_random_words,
    split_words,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
ZERO_WEIGHTS = np.zeros(16, np.float32)


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(["a ", "a\n", "A ", *"é#| \r\n"])).map("".join),
        min_size=1,
    )
)
def test_metrics_match_brute_force(texts):
    metrics = measure_texts(pa.array(texts, pa.string()), ZERO_WEIGHTS)
    assert list(zip(*(metrics[name] for name in METRIC_COLUMNS))) == list(
        map(brute_force, texts)
    )


def test_base_rules_at_thresholds_and_on_edge_case_rows(anonymous):
    passing = [
        join_word_lists(generate_random_words(1, 50)),
        join_word_lists(generate_random_words(2, 15) * 2, generate_random_words(3, 30)),
        join_word_lists(generate_random_words(4, 30_000)),
    ]
    texts = [
        *passing,
        join_word_lists(generate_random_words(1, 49)),
        join_word_lists(generate_random_words(2, 15) * 2, generate_random_words(3, 29)),
        *EDGE_CASE_TEXTS,
    ] * 2
    docs_df = anonymous(texts, "kept")
    verdicts_df = judge_quality(docs_df, ZERO_WEIGHTS, min_log_ratio=0.0).select(
        "row", *METRIC_COLUMNS, "base_failed", "kept"
    )
    assert rows(verdicts_df) == [
        (row, *brute_force(text), text not in passing, text in passing)
        for row, text in enumerate(texts)
    ]


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(frame):
    docs_df = frame([(1, "good"), (2, "Good"), (3, "junk"), (4, "junk")], DOCS_SCHEMA)
    scores = rows(
        judge_quality(
            docs_df, fit_log_ratios(docs_df.limit(2), docs_df, smoothing=1.0)
        ).select("log_ratio")
    )
    assert np.ravel(scores) == pytest.approx(np.log([1 / 2, 1 / 2, 3 / 2, 3 / 2]))


def test_empty_trusted_corpus_yields_zero_log_ratios(frame):
    empty_df = frame([], DOCS_SCHEMA)
    assert not fit_log_ratios(empty_df, frame([(1, "a b")], DOCS_SCHEMA)).any()
    assert rows(judge_quality(empty_df, ZERO_WEIGHTS)) == []


def test_verdicts_agree_with_held_out_labels(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, data_root / "sf0.1", name) for name in ("documents", "labels")
    )
    labelled_df = docs_df.join(labels_df, "doc_id")
    is_held_out = F.col("doc_id") % 3 == 0
    log_ratios = fit_log_ratios(
        labelled_df.filter(~is_held_out & (F.col("quality") == 1)), docs_df
    )
    verdicts_df = judge_quality(labelled_df.filter(is_held_out), log_ratios).filter(
        ~F.col("base_failed")
    )
    keep_rate_by_label = dict(
        verdicts_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] >= 0.99
    assert keep_rate_by_label[0] <= 0.05


def test_log_ratio_matches_python_reference_without_hash_collisions(frame):
    def extract_ngrams(text):
        words = split_words(text.lower())
        return [*words, *zip([None, *words], words)]

    raw = [
        join_word_lists(
            generate_random_words(seed, 60, n_kinds=5 + seed % 3 * 3)
        ).upper()
        for seed in range(30)
    ]
    trusted, raw = [text.lower() for text in raw[1::3]], [*raw, "buy now " * 30]
    trusted_counts, raw_counts = (
        Counter(ngram for text in texts for ngram in extract_ngrams(text))
        for texts in (trusted, raw)
    )
    scale = trusted_counts.total() / raw_counts.total()
    log_ratios = {
        ngram: np.log((trusted_counts[ngram] + 16) / (scale * n + 16))
        for ngram, n in raw_counts.items()
    }
    scores = [
        np.mean([log_ratios[ngram] for ngram in extract_ngrams(text)]) for text in raw
    ]

    docs_df = frame(enumerate(raw), DOCS_SCHEMA)
    verdicts_df = judge_quality(
        docs_df,
        fit_log_ratios(frame(enumerate(trusted), DOCS_SCHEMA), docs_df),
        max_repeat_percent=100,
    )
    expected = [
        (doc_id, pytest.approx(score, abs=1e-6), score >= -0.15)
        for doc_id, score in enumerate(scores)
    ]
    assert rows(verdicts_df.select("doc_id", "log_ratio", "kept")) == expected
    assert {is_kept for *_, is_kept in expected} == {True, False}
