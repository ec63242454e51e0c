"""Benchmark decontamination: detect benchmark passages in a corpus to avoid training on test data."""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.llm.bloom import bloom_left_join
from reelmine.llm.frames import annotate, unique_column_name
from reelmine.llm.kernels.wu_manber import WindowSearch
from reelmine.llm.text import ascii_lower
from reelmine.sources.scratch import materialize

# Maximum number of benchmark words whose search tables (about 35 bytes per word) are sent to the executors at once.
PART_WORDS = 2_000_000

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_STRETCH_WINDOWS = 100


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Add ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated`` using a shuffle-free Wu-Manber search.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. Every run of
    ``window`` consecutive words in a benchmark item ``(item_id, text)`` is a pattern; a shorter item is one pattern.
    ``hit_words`` holds the zero-based positions of all matched words and ``item_ids`` the matched items, both
    sorted. A benchmark larger than ``PART_WORDS`` is split into parts, each requiring one scan of the documents.

    Null and empty texts have no words and never match. Items with the same id count as one, and an item with a
    null id contributes to ``hit_words`` but not ``item_ids``. Each row of ``docs`` is searched independently.
    Existing columns with an output column's name are overwritten and all others are preserved. Empty input returns
    an empty DataFrame.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    id_type = benchmark.schema["item_id"].dataType.simpleString()

    def search(df: DataFrame, part: pa.Table) -> DataFrame:
        schema = f"n_words bigint, hit_words array<int>, item_ids array<{id_type}>"
        return annotate(df, WindowSearch(part, window), schema)

    join_key = unique_column_name(docs, "digest")
    extra_col = unique_column_name(docs, "further")
    parts = _parts(benchmark, window)
    digest = F.sha2("text", 256).alias(join_key)
    first_part, hit_cols = next(parts), {
        name: F.col(name) for name in ("hit_words", "item_ids")
    }
    # For the remaining parts, materialize only the hits and join them back on a digest of the text.
    extra_hits = [
        materialize(
            search(docs, part).filter(F.size("hit_words") > 0).select(digest, *hit_cols)
        )
        for part in parts
    ]
    if extra_hits:
        hits = reduce(DataFrame.union, extra_hits).distinct().groupBy(join_key)
        hits = hits.agg(F.collect_list(F.struct(*hit_cols)).alias(extra_col))
        docs = bloom_left_join(docs.withColumn(join_key, digest), hits, join_key)
        hit_cols = {
            name: F.concat(
                name, F.coalesce(F.flatten(f"{extra_col}.{name}"), F.array())
            )
            for name in hit_cols
        }

    normalized_cols = {
        name: F.sort_array(F.array_compact(F.array_distinct(col)))
        for name, col in hit_cols.items()
    }
    annotated = (
        search(docs, first_part).withColumns(normalized_cols).drop(join_key, extra_col)
    )
    return annotated.withColumn("contaminated", F.size("hit_words") > 0)


def _parts(benchmark: DataFrame, window: int) -> Iterator[pa.Table]:
    """Split the benchmark into size-bounded ``(item_id, words)`` tables. Long items become overlapping chunks."""
    words = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(_WORD), 0)
    items = benchmark.select("item_id", words.alias("words")).filter(
        F.size("words") > 0
    )
    starts = F.sequence(
        F.lit(1),
        F.greatest(F.size("words") - window + 1, F.lit(1)),
        F.lit(_STRETCH_WINDOWS),
    )
    words_per_chunk = _STRETCH_WINDOWS + window - 1
    word_slices = F.transform(
        starts, lambda start: F.slice("words", start, words_per_chunk)
    )
    chunks = materialize(
        items.select("item_id", F.explode(word_slices).alias("words")).distinct()
    )

    n_parts, limit = 1, max(PART_WORDS, words_per_chunk)
    while True:
        part_id = F.pmod(F.xxhash64("item_id", "words"), F.lit(n_parts))
        part_sizes = chunks.groupBy(part_id).agg(
            F.sum(F.size("words")).alias("n_words")
        )
        largest_size = part_sizes.agg(F.max("n_words")).first()[0] or 0
        if largest_size <= limit:
            return (chunks.filter(part_id == i).toArrow() for i in range(n_parts))
        n_parts = n_parts * largest_size // limit + 1
