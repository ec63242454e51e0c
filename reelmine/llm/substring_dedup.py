"""Remove passages that already occur in an earlier document, using one FM-index per shard.

Searching every shard for every document would be quadratic in the corpus size, so shards are partitioned by
content. A window's *anchor* is its rarest short phrase, based on hashed counts over the corpus, and an
*excerpt* is a run of windows with the same anchor. Equal windows have equal anchors, so all excerpts that
could match are in the same shard, and an excerpt whose anchor occurs in only one document needs no search.

Boilerplate anchors only the windows entirely inside it. Duplicate excerpts, identified by anchor and a 64-bit
fingerprint, share one entry and one search. If an anchor still has too many distinct excerpts, each of their
windows becomes an excerpt with its own anchor. This keeps shard size independent of corpus size.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmine.llm.frames import (
    ROW_KEY,
    annotate,
    bucket_counts,
    flat_map,
    flat_map_groups,
    unique_column_name,
    with_row_key,
)
from reelmine.llm.kernels.excerpts import (
    find_excerpts,
    phrase_buckets,
    quote_excerpts,
    remove_spans,
    search_shard,
)
from reelmine.llm.kernels.rarity import N_BUCKETS, RarestFirstOrder
from reelmine.operators.skew import lookup_join
from reelmine.sources.scratch import Checkpoints, materialize, materialize_with_count

# Approximate bytes of excerpt text per index.
SHARD_BYTES = 4 << 20
# Anchors with more distinct excerpts than this are split.
ANCHOR_EXCERPTS = 1_000

_EXCERPT = ["anchor", "fingerprint"]
_OCCURRENCES = "doc_id bigint, _text_hash bigint, start int, length int, anchor bigint, fingerprint bigint"
_QUOTES = "anchor bigint, fingerprint bigint, first_holder bigint, last_holder bigint, text binary"
_MATCHES = "anchor bigint, fingerprint bigint, first_holder bigint, is_first boolean, match_start int, match_end int"
_RESULT = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: int, end: int>>"


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Matches are computed on the original input, and
    the remaining text keeps its layout. Adds ``n_words``, ``n_removed`` and ``removed_spans`` (zero-based,
    end-exclusive word offsets).

    Null text stays null and has no words. Duplicates within a document, or between rows with the same id,
    are kept. Rows with a null id are not deduplicated and cause no removals in other rows. Existing columns
    with an output name are overwritten; all others are preserved. Empty input returns an empty result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = with_row_key(docs.select("doc_id", "text"))
    occurrences = _find_shared_excerpts(texts, window)

    # A duplicated excerpt is a hot key in this join; adaptive query execution splits the skewed partition.
    matched = occurrences.join(
        _find_repeated_intervals(texts, occurrences, window), _EXCERPT
    )
    doc_matches = matched.filter(
        F.col("is_first") == (F.col("doc_id") == F.col("first_holder"))
    )
    duplicates = doc_matches.select(
        *ROW_KEY,
        (F.col("start") + F.col("match_start")).alias("start"),
        (F.col("match_end") - F.col("match_start")).alias("length"),
    )
    hash_col = unique_column_name(docs, "text_hash")
    spans = _spans_by_row(duplicates).withColumnsRenamed(
        {"spans": "removed_spans", ROW_KEY[1]: hash_col}
    )
    keyed = docs.drop("removed_spans").withColumn(hash_col, F.xxhash64("text"))
    with_spans = keyed.join(spans, ["doc_id", hash_col], "left")
    return annotate(
        with_spans.drop(hash_col), remove_spans, _RESULT, ("text", "removed_spans")
    )


def _spans_by_row(excerpts: DataFrame, *fields: str) -> DataFrame:
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"), *fields)
    return excerpts.groupBy(*ROW_KEY).agg(F.collect_set(span).alias("spans"))


def _texts_with_spans(texts: DataFrame, excerpts: DataFrame, *fields: str) -> DataFrame:
    """Return the texts that contain any of the excerpts, with their ``spans``.

    An inner join would add a null-id filter to its input. A left join lets all joins on the texts reuse one shuffle.
    """
    joined = texts.join(_spans_by_row(excerpts, *fields), ROW_KEY, "left")
    return joined.filter(F.coalesce(F.size("spans") > 0, F.col("text").isNull()))


def _find_shared_excerpts(texts: DataFrame, window: int) -> DataFrame:
    """Find occurrences of excerpts whose anchor appears in multiple documents, splitting hot anchors."""
    checkpoints = Checkpoints(texts.sparkSession)
    anchor_words = max(1, window // 5)
    order = RarestFirstOrder(
        bucket_counts(texts, partial(phrase_buckets, n_words=anchor_words), N_BUCKETS)
    )
    extract_excerpts = partial(
        find_excerpts, window=window, anchor_words=anchor_words, order=order
    )
    excerpts = checkpoints.save(
        flat_map(
            texts.filter(F.col("doc_id").isNotNull()), extract_excerpts, _OCCURRENCES
        )
    )
    anchors = excerpts.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    )
    anchors = materialize(anchors.filter("is_shared").select("anchor"))
    shared = checkpoints.save(lookup_join(excerpts, anchors, "anchor", "left_semi"))

    excerpt_counts = shared.select(*_EXCERPT).distinct().groupBy("anchor").count()
    hot_anchors, n_hot = materialize_with_count(
        excerpt_counts.filter(F.col("count") > ANCHOR_EXCERPTS).select("anchor")
    )
    if not n_hot:
        return shared
    source_texts = _texts_with_spans(
        texts, lookup_join(shared, hot_anchors, "anchor", "left_semi")
    )
    window_excerpts = flat_map(
        source_texts, partial(extract_excerpts, anchor_words=window), _OCCURRENCES
    )
    return lookup_join(shared, hot_anchors, "anchor", "left_anti").unionByName(
        window_excerpts
    )


def _find_repeated_intervals(
    texts: DataFrame, occurrences: DataFrame, window: int
) -> DataFrame:
    """Shard the distinct excerpts by anchor and return the repeated intervals found in each shard."""
    distinct = occurrences.groupBy(*_EXCERPT).agg(
        F.min(F.struct(*ROW_KEY, "start", "length")).alias("first"),
        F.max("doc_id").alias("last_holder"),
    )
    anchor_window = Window.partitionBy("anchor")
    is_shared = F.min("first.doc_id").over(anchor_window) < F.max("last_holder").over(
        anchor_window
    )
    candidates = distinct.select(
        "*",
        "first.*",
        F.col("first.doc_id").alias("first_holder"),
        is_shared.alias("is_shared"),
    )
    source_texts = _texts_with_spans(
        texts, candidates.filter("is_shared"), *_EXCERPT, "first_holder", "last_holder"
    )
    excerpt_texts = flat_map(
        source_texts.dropDuplicates(ROW_KEY), quote_excerpts, _QUOTES
    )
    return flat_map_groups(
        excerpt_texts,
        ["anchor"],
        partial(search_shard, window=window),
        _MATCHES,
        SHARD_BYTES,
    )
