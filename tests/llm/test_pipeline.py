"""Tests for the corpus pipeline on hand-crafted cases. The languages and the password are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelmine.sources.scratch import materialize
from tests.helpers import rows
from tests.llm.corpus import generate_synthetic_text

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint, score string, row string, secrets string"
INTERNAL_COLUMNS = ["_block", "_lane_0", "_found", "_masked", "_text_hash", "_digest"]


def make_english_text(seed, n_words=150):
    return generate_synthetic_text("th ing an wh ver ly ou st", seed, n_words)


def make_spanish_text(seed):
    return generate_synthetic_text("ción os la de ña que ar il", seed, 150)


def documents(frame, docs):
    docs_df = frame(
        [(*doc, len(doc[1] or "") or None, "a", "b", None) for doc in docs],
        DOCUMENTS_SCHEMA,
    )
    return docs_df.withColumns({name: F.lit(name) for name in INTERNAL_COLUMNS})


@pytest.fixture
def data_dir(frame, tmp_path):
    frame(
        [(1, make_english_text(999, 20))], "item_id bigint, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_changes_only_targeted_rows(spark, frame, data_dir, tokenizer):
    clean = [(seed, make_english_text(seed), "en") for seed in range(10)]
    clean += [(seed, make_spanish_text(seed), "es") for seed in range(10, 20)]
    clean += [
        (20, make_spanish_text(20), None),
        (None, make_english_text(21), "en"),
        (22, make_english_text(22, 20_000), "en"),
    ]
    non_alphabetic = [(30, None, "en"), (31, "", None), (32, "12 34", "es")]
    duplicates = [
        (40, make_english_text(1), "en"),
        (41, f"{make_english_text(2)} thing", "en"),
        clean[3],
        (4, f"{make_english_text(4)} thing", "en"),
    ]
    contaminated = [(50, f"{make_english_text(50)} {make_english_text(999, 12)}", "en")]
    with_secret, masked = (
        [(60, f"{make_english_text(60)} {value} ly", "en")]
        for value in ("password = hunter22", "[REDACTED]")
    )

    docs_df = documents(
        frame, clean + non_alphabetic + duplicates + contaminated + with_secret
    )
    expected_by_stage = [
        clean + duplicates + contaminated + with_secret,
        clean + contaminated + with_secret,
        clean + with_secret,
        clean + masked,
    ]
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES[:-1], expected_by_stage, strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert (docs_df.dtypes, rows(docs_df)) == (
            documents(frame, []).dtypes,
            rows(documents(frame, expected)),
        )

    pieces = rows(corpus_pipeline.pack(spark, docs_df, data_dir))
    for doc_id, text, _ in expected_by_stage[-1]:
        ids = np.frombuffer(
            b"".join(piece[-1] for piece in pieces if piece[0] == doc_id), "<u4"
        )
        assert tokenizer.decode(ids[:-1].tolist()) == text


def test_language_filter_without_labels_drops_only_non_alphabetic_texts(
    spark, frame, data_dir
):
    docs_df = documents(frame, [(1, "words", None), (2, "12", None), (3, None, None)])
    assert rows(
        corpus_pipeline.keep_known_languages(spark, docs_df, data_dir).select("doc_id")
    ) == [(1,)]


def test_later_stages_preserve_rows_with_null_or_empty_text(spark, frame, data_dir):
    docs_df = documents(
        frame, [(1, None, None), (2, "", "en"), (3, "", "en"), (None, None, None)]
    )
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert rows(stage(spark, docs_df, data_dir)) == rows(docs_df)


def test_empty_corpus_returns_no_rows(spark, frame, data_dir):
    documents(frame, []).write.parquet(f"{data_dir}/documents.parquet")
    assert rows(corpus_pipeline.run(spark, data_dir)) == []
