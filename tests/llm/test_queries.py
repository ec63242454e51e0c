"""Tests for the built-in corpus reports on the test tables, against SQL or brute-force references."""

import base64
import hashlib
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelmine.llm import queries, queries_sql
from reelmine.llm.secret_scan import FORMAT_RULES
from tests.compare import assert_same_rows, run_reference_sql
from tests.helpers import rows
from tests.llm import test_quality, test_substring_dedup
from tests.llm.corpus import DOCS_SCHEMA
from tests.llm.test_manifest import digest

SQL = {
    name: getattr(queries_sql, name.upper())
    for name in ("substring_dedup", "near_duplicates", "benchmark_overlap")
}


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def docs(data_dir):
    return pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(
        getattr(queries, name)(spark, data_dir).toArrow(),
        run_reference_sql(SQL[name], data_dir),
    )


def test_substring_dedup_digests_match_python_reference(spark, data_dir, docs):
    retained_words = test_substring_dedup.brute_force(
        [(doc["doc_id"], doc["text"]) for doc in docs], 50
    )
    expected = [
        (doc["doc_id"], digest(" ".join(words)))
        for doc, words in zip(docs, retained_words)
    ]
    assert (
        rows(queries.substring_dedup(spark, data_dir).select("doc_id", "kept_sha256"))
        == expected
    )


def test_benchmark_overlap_digest_sorts_item_ids_lexicographically(
    spark, frame, tmp_path
):
    frame([(1, "One two, three"), (2, "four"), (3, None)], DOCS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    benchmark_df = frame(
        [(9, "one"), (10, "two three"), (11, "five")], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    expected = [
        (1, 3, 3, 2, digest("10,9"), True),
        (2, 1, 0, 0, digest(), False),
        (3, 0, 0, 0, digest(), False),
    ]
    assert rows(queries.benchmark_overlap(spark, str(tmp_path))) == expected


def test_token_counts(spark, data_dir, docs, tokenizer):
    counts = [len(tokenizer.encode(doc["text"])) for doc in docs]
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), n, n > 512)
        for doc, n in zip(docs, counts)
    ]
    assert [row[:4] for row in rows(queries.token_counts(spark, data_dir))] == expected


def test_packed_pieces(spark, data_dir, docs, tokenizer):
    ids_by_doc = {
        doc["doc_id"]: np.array([*tokenizer.encode(doc["text"]).ids, 0], "<u4")
        for doc in docs
    }
    pieces = rows(queries.packed_pieces(spark, data_dir))
    assert [piece[:5] for piece in pieces] == [
        (
            doc_id,
            start,
            len(ids[start : start + 1024]),
            zlib.crc32(ids[start : start + 1024]),
            len(ids),
        )
        for doc_id, ids in ids_by_doc.items()
        for start in range(0, len(ids), 1024)
    ]
    assert (
        len({piece[5] for piece in pieces})
        <= 1.01 * sum(map(len, ids_by_doc.values())) / 1024
    )


def test_quality_verdicts(spark, data_dir, docs):
    verdicts = sorted(queries.quality_verdicts(spark, data_dir).collect())
    assert [row[1:6] for row in verdicts] == [
        test_quality.brute_force(doc["text"]) for doc in docs
    ]
    assert 0.85 < np.mean([row.kept for row in verdicts if not row.base_failed]) < 0.97


def test_secret_findings(spark, data_dir, docs):
    base_rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }

    def find_spans(text, rules):
        matches = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in rules.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[group]) >= min_length
        ]
        return [
            f"{kind}:{start}:{end}"
            for kind, start, end in sorted(matches, key=lambda span: span[1])
        ]

    def build_expected_row(text):
        base_spans = find_spans(text, base_rules)
        all_spans = find_spans(
            text, base_rules | {rule.kind: rule[1:] for rule in FORMAT_RULES}
        )
        return (
            *(sum(span.startswith(kind) for span in base_spans) for kind in base_rules),
            digest(",".join(base_spans)),
            ",".join(all_spans),
        )

    findings = rows(queries.secret_findings(spark, data_dir))
    assert [row[1:] for row in findings] == [
        build_expected_row(doc["text"]) for doc in docs
    ]
    assert any(row[5] for row in findings)


def test_language_predictions(spark, data_dir, docs):
    predictions = rows(queries.language_predictions(spark, data_dir))
    assert [row[1] for row in predictions] == [
        zlib.crc32(b"%d" % doc["doc_id"]) % 5 == 0 for doc in docs
    ]
    assert (
        np.mean(
            [row[2] == doc["lang"] for row, doc in zip(predictions, docs) if row[1]]
        )
        >= 0.97
    )


def test_archived_pages(spark, data_dir):
    first_id_by_payload, expected = {}, []
    for page in (
        pq.read_table(f"{data_dir}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        payload = (page["html"] or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page["page_id"])
        record_fields = (
            ("response", None) if first_id == page["page_id"] else ("revisit", first_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page["page_id"], len(payload), digest, *record_fields))
    assert rows(queries.archived_pages(spark, data_dir)) == expected
