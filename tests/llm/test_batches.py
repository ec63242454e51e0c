"""Tests for Arrow batch slicing and text tokenization within tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelmine.llm.frames import annotate, bucket_counts, with_small_arrow_batches
from reelmine.llm.kernels.batches import slice_batches_by_group
from reelmine.llm.kernels.words import SequenceHashes, Words
from reelmine.llm.text import normalize_whitespace
from tests.helpers import physical_plan, rows
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, split_words

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXTS = st.lists(
    st.none() | st.text("ab\x00é \n\x0b\x1c", max_size=60), min_size=2, max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_word_and_bigram_hashes_match_iff_values_are_equal(texts):
    words = Words(pa.array(texts, pa.string())[1:])
    expected = [word.encode() for text in texts[1:] for word in split_words(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts[1:]]
    starts, _ = words.windows(2)
    bigrams = [tuple(expected[start : start + 2]) for start in starts]
    for values, hashes in (
        (expected, words.hashes()),
        (bigrams, SequenceHashes(words)(starts, 2)),
    ):
        assert len(set(values)) == len(set(hashes)) == len(set(zip(values, hashes)))


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), max_size=60), st.integers(1, 20))
def test_batch_slicing_preserves_rows_without_splitting_groups(keys, batch_size):
    table = pa.table(
        {
            "key": pa.array(sorted(keys), pa.int64()),
            "text": pa.array(["t"] * len(keys), pa.string()),
        }
    )
    batches = [
        batch["key"].to_pylist()
        for batch in slice_batches_by_group(
            table.to_batches(batch_size), ["key"], 3_000
        )
    ]
    assert [key for batch in batches for key in batch] == sorted(keys)
    assert sum(len(set(batch)) for batch in batches) == len(set(keys))


def test_kernel_runs_once_when_its_output_is_filtered(frame):
    docs_df = frame(
        [(doc_id, "x" * doc_id, "old") for doc_id in range(50)],
        f"{DOCS_SCHEMA}, size string",
    )
    annotated_df = annotate(
        docs_df,
        lambda texts: {"size": pc.utf8_length(texts)},
        "size int",
        slice_bytes=2_000,
    )
    assert rows(annotated_df.filter("size > 47")) == [
        (48, "x" * 48, 48),
        (49, "x" * 49, 49),
    ]
    assert physical_plan(annotated_df.filter("size > 47")).count("ArrowEvalPython") == 1


def test_bucket_counts_cover_all_partitions(spark):
    docs_df = spark.range(0, 30_000, 7, 5).select(
        (F.col("id") % 9_001).cast("string").alias("text")
    )
    counts = bucket_counts(
        docs_df, lambda texts: texts.cast(pa.int64()).to_numpy(), 20_000
    )
    assert np.array_equal(
        counts, np.bincount(np.arange(0, 30_000, 7) % 9_001, minlength=20_000)
    )


def test_default_batch_limit_applies_only_when_not_configured(spark):
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(MAX_BATCH_BYTES_KEY, "32m")
    limits = [
        with_small_arrow_batches(session.range(3)).sparkSession.conf.get(
            MAX_BATCH_BYTES_KEY
        )
        for session in (default_session, tuned_session)
    ]
    assert limits == ["4m", "32m"]
    assert (
        default_session.conf.get(MAX_BATCH_BYTES_KEY, None),
        tuned_session.conf.get(MAX_BATCH_BYTES_KEY),
    ) == (None, "32m")


def test_annotate_limits_batch_size_without_changing_caller_config(spark):
    docs_df = spark.range(0, 300, 1, 1).select(
        F.concat("id", F.repeat(F.lit("x"), 100_000)).alias("text")
    )
    original_conf = spark.conf.getAll
    annotated_df = annotate(
        docs_df,
        lambda texts: {"n_rows": [len(texts)] * len(texts)},
        "n_rows int",
        slice_bytes=1 << 30,
    )
    assert 30 < annotated_df.agg(F.max("n_rows")).first()[0] < 50
    assert spark.conf.getAll == original_conf


def test_operators_share_session_that_tracks_caller_config(spark, setting):
    first_session, second_session = (
        with_small_arrow_batches(spark.range(3)).sparkSession for _ in range(2)
    )
    assert first_session is second_session
    setting("spark.sql.shuffle.partitions", "3")
    assert (
        with_small_arrow_batches(spark.range(3)).sparkSession.conf.get(
            "spark.sql.shuffle.partitions"
        )
        == "3"
    )


def test_annotate_supports_streaming_input(spark, frame, tmp_path):
    frame([(1, "ab"), (2, None)], DOCS_SCHEMA).write.parquet(str(tmp_path / "docs"))
    stream_df = spark.readStream.schema(DOCS_SCHEMA).parquet(str(tmp_path / "docs"))
    annotated_df = annotate(
        stream_df, lambda texts: {"size": pc.utf8_length(texts)}, "size int"
    )
    writer = annotated_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "state")
    ).trigger(availableNow=True)
    writer.start(str(tmp_path / "sized")).awaitTermination()
    assert rows(spark.read.parquet(str(tmp_path / "sized"))) == [
        (1, "ab", 2),
        (2, None, None),
    ]


def test_normalize_whitespace_collapses_only_ascii_whitespace(frame):
    texts = [*EDGE_CASE_TEXTS, " a  b\nc \n d\t"]
    normalized_df = frame(enumerate(texts), DOCS_SCHEMA).select(
        "doc_id", normalize_whitespace(F.col("text"))
    )
    assert rows(normalized_df) == list(
        enumerate(" ".join(split_words(text)) for text in texts)
    )
