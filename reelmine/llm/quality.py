"""Quality filters: length and repetition heuristics, plus a likelihood ratio of trusted text to the raw corpus.

The likelihood ratio follows Xie et al., "Data Selection for Language Models via Importance Resampling"
(2023), with a fixed threshold instead of resampling.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.llm.frames import annotate, bucket_counts
from reelmine.llm.kernels.quality import measure_texts, ngram_buckets

_METRICS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, log_ratio double"


def fit_log_ratios(
    trusted: DataFrame, raw: DataFrame, bits: int = 18, smoothing: float = 16.0
) -> np.ndarray:
    """Estimate ``log(p_trusted / p_raw)`` for ``2 ** bits`` word unigram and bigram hash buckets, using all texts.

    ``smoothing`` is added to each trusted count, and the raw multinomial is mixed with the same proportion of the
    uniform distribution, so sparse buckets score near 0. If either input has no words, all buckets score 0.
    """
    trusted_counts, raw_counts = (
        bucket_counts(docs, partial(ngram_buckets, bits=bits), 1 << bits)
        for docs in (trusted, raw)
    )
    if not trusted_counts.any() or not raw_counts.any():
        return np.zeros(1 << bits, np.float32)
    expected_counts = raw_counts * (trusted_counts.sum() / raw_counts.sum())
    return np.log((trusted_counts + smoothing) / (expected_counts + smoothing)).astype(
        np.float32
    )


def judge_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    min_log_ratio: float = -0.15,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add text quality metrics and the ``base_failed`` and ``kept`` flags, without a shuffle.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words in any repeated three-word window. ``log_ratio`` is the mean of
    ``log_ratios`` over the text's n-grams. A text fails the base rules if it is too short or too repetitive.
    Otherwise it is kept if ``log_ratio >= min_log_ratio``.

    Null and empty texts score 0 on every metric and therefore fail. Each row is evaluated on its text alone. Existing
    columns with an output column's name are overwritten, and all others are preserved. Empty input gives empty output.
    """
    scored = annotate(
        docs, partial(measure_texts, log_ratios=log_ratios), _METRICS_SCHEMA
    )
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    passes_filters = ~base_failed & (F.col("log_ratio") >= min_log_ratio)
    return scored.withColumns({"base_failed": base_failed, "kept": passes_filters})
