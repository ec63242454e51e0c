"""Group spelling variants in a vocabulary under their dominant, much more frequent forms.

Words are compared block by block in dense tiles. Blocking relies on the fact that two words at edit distance 1 share
the prefix before the edit and the suffix after it. A *bucket* holds words of two adjacent lengths that match outside
a span of positions. The span starts as either half of the word and is halved again for oversized buckets. No pair is
missed, tile size is bounded by ``BUCKET_WORDS`` or the alphabet size, and the cost scales with the vocabulary size
rather than quadratically. Tiles return one row per word, never pairs.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.llm.frames import arrow_schema
from reelmine.llm.kernels.batches import slice_batches_by_group
from reelmine.llm.kernels.edits import BUCKET, find_similar_words
from reelmine.llm.text import ascii_lower
from reelmine.operators.skew import lookup_join
from reelmine.sources.scratch import Checkpoints, materialize, materialize_with_metrics

# ASCII letters and the upper quarter of Latin-1.
LETTERS = r"[A-Za-zÀ-ÿ]"
# Below this length, words at edit distance 1 are usually different words rather than variants.
MIN_LENGTH = 6
# Buckets with more words than this are split, unless their span is a single position.
BUCKET_WORDS = 256

_SLICE_BYTES = 16 << 20
_NEAR = "word string, n_near bigint, form string, form_n bigint"


def extract_words(
    docs: DataFrame, letters: str = LETTERS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return ``(doc_id, word)`` for every maximal run of at least ``min_length`` letters, with A-Z lowercased.

    Null and empty texts produce no rows, duplicate rows are not deduplicated, and other columns are ignored.
    """
    tokens = F.regexp_extract_all("text", F.lit(f"{letters}{{{min_length},}}"), 0)
    token = F.col("run")
    # For pure ASCII, Spark's built-in lower() is equivalent and many times faster.
    word = F.when(F.octet_length(token) == F.length(token), F.lower(token)).otherwise(
        ascii_lower(token)
    )
    return docs.select("doc_id", F.explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 5,
    dominance: float = 5,
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` per vocabulary word, given one row per ``word`` occurrence.

    The vocabulary contains words of at least ``min_length`` code points that occur ``n >= min_count`` times.
    ``n_near`` counts a word's neighbours: vocabulary words that differ by one inserted, deleted or substituted code
    point. The most frequent neighbour (the lexicographically smallest on ties) is the word's ``form`` if it occurs at
    least ``dominance`` times as often; otherwise ``form`` and ``form_n`` are null. ``root`` is the last word in the
    chain of forms, or the word itself if it has no form.

    Null words and all other columns, regardless of name, are ignored. There is no maximum word length. Empty input
    returns an empty result.
    """
    if min_length < 1 or dominance <= 1:
        raise ValueError(
            "words need at least one code point, and a form must be more frequent than its variant"
        )
    # The explode ensures the caller's word expression is evaluated once, not again in the filter.
    evaluated = occurrences.select(F.explode(F.array("word")).alias("word"))
    counts = (
        evaluated.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    vocabulary = materialize(counts.filter(F.col("n") >= min_count))

    best_form = F.min_by(
        F.struct("form", "form_n"), F.struct(-F.col("form_n"), "form")
    ).alias("best")
    neighbours = (
        _compare_within_buckets(_buckets(vocabulary))
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best_form)
    )
    dominant_form = F.when(
        F.col("best.form_n") >= dominance * F.col("n"), F.col("best")
    )
    with_forms = (
        vocabulary.join(neighbours, "word", "left")
        .withColumn("best", dominant_form)
        .fillna(0, ["n_near"])
    )
    words = materialize(with_forms.select("word", "n", "n_near", "best.*"))
    with_roots = words.join(_resolve_roots(words), "word", "left")
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _buckets(vocabulary: DataFrame) -> DataFrame:
    """Return ``(text, n, bucket)`` for buckets with multiple words.

    Each word is bucketed as both the longer and the shorter word of a candidate pair.
    """
    length = F.col("length")
    span = F.col("bucket.end") - F.col("bucket.start")
    with_lengths = vocabulary.withColumn(
        "length", F.explode(F.array(F.length("word"), F.length("word") + 1))
    )
    full_span = F.struct(length, F.lit(0).alias("start"), length.alias("end"))
    pending = with_lengths.select(
        F.col("word").alias("text"), "n", full_span.alias("bucket")
    )
    completed = []
    while True:
        members = _split_buckets(pending)
        buckets = members.groupBy("bucket").count().filter(F.col("count") > 1)
        is_oversized = ((F.col("count") > BUCKET_WORDS) & (span > 1)).alias(
            "is_crowded"
        )
        buckets, metrics = materialize_with_metrics(
            buckets.select("bucket", is_oversized), n_crowded=F.count_if("is_crowded")
        )
        members = lookup_join(members, buckets, "bucket")
        if not metrics["n_crowded"]:
            return reduce(DataFrame.unionByName, completed, members).drop("is_crowded")
        members = materialize(members)
        completed.append(members.filter(~F.col("is_crowded")))
        pending = members.filter("is_crowded")


def _split_buckets(members: DataFrame) -> DataFrame:
    """Assign each member to two new buckets, one for each half of its current bucket's span."""
    length, start, end = (F.col(f"bucket.{name}") for name in BUCKET[:3])
    middle = F.shiftright(start + end, 1)
    halves = members.select(
        "text",
        "n",
        length,
        F.stack(F.lit(2), start, middle, middle, end).alias("start", "end"),
    )
    context_hash = F.xxhash64(
        F.left("text", F.col("start")), F.right("text", F.col("length") - F.col("end"))
    )
    with_context = halves.filter(F.col("start") < F.col("end")).withColumn(
        "context", context_hash
    )
    return with_context.select("text", "n", F.struct(*BUCKET).alias("bucket"))


def _compare_within_buckets(members: DataFrame) -> DataFrame:
    """Compute the neighbour count and most frequent neighbour of the words within each bucket."""
    schema = arrow_schema(members, _NEAR)

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buckets in slice_batches_by_group(batches, BUCKET, _SLICE_BYTES):
            yield pa.record_batch(find_similar_words(buckets), schema)

    flattened = members.select("text", "n", "bucket.*")
    return (
        flattened.repartition(*BUCKET)
        .sortWithinPartitions(*BUCKET)
        .mapInArrow(compare_partition, _NEAR)
    )


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Return ``(word, root)`` for words that have a form, using pointer jumping.

    Counts increase along a chain, so there are no cycles. Each iteration doubles the distance covered.
    """
    checkpoints = Checkpoints(words.sparkSession)
    roots = words.filter(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    while True:
        joined = lookup_join(roots, roots.toDF("root", "further"), "root", "left")
        joined, metrics = checkpoints.save_measured(joined, n_moved=F.count("further"))
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))
        if not metrics["n_moved"]:
            return roots
