"""Tests for the corpus operator CLI. The password is a dummy test value."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from reelmine.llm.__main__ import main
from tests.helpers import rows
from tests.llm.corpus import DOCS_SCHEMA
from tests.llm.test_manifest import DOCUMENTS_SCHEMA


def test_command_writes_output_table_and_rejects_existing_output(
    spark, frame, tmp_path
):
    docs_path = str(tmp_path / "docs")
    output_path = str(tmp_path / "output")
    frame([(1, "my password=hunter22")], DOCS_SCHEMA).write.parquet(docs_path)
    main(["redact-secrets", "--docs", docs_path, "--output", output_path])
    assert rows(spark.read.parquet(output_path)) == [
        (1, "my [REDACTED]", [("assign", 3, 20)])
    ]
    with pytest.raises(FileExistsError):
        main(["count-tokens", "--docs", docs_path, "--output", output_path])


def test_missing_required_option_fails_fast():
    with pytest.raises(SystemExit):
        main(["judge-quality", "--docs", "docs", "--output", "output"])


def test_audit_and_compare_commands_read_built_manifests(spark, frame, tmp_path):
    docs_path, modified_path, manifest_path, digests_path, audit_path = (
        str(tmp_path / name) for name in "abcde"
    )
    frame(
        [(1, "web", "en", 2, "ab"), (2, "web", "en", 2, "cd")], DOCUMENTS_SCHEMA
    ).write.parquet(docs_path)
    spark.read.parquet(docs_path).replace("cd", "ce").write.parquet(modified_path)
    main(
        [
            "build-manifest",
            "--docs",
            docs_path,
            "--manifest",
            manifest_path,
            "--output",
            digests_path,
        ]
    )
    main(
        [
            "audit-documents",
            "--docs",
            modified_path,
            "--manifest",
            manifest_path,
            "--output",
            audit_path,
        ]
    )
    assert rows(spark.read.parquet(audit_path).select("doc_id")) == [(2,)]

    later_manifest_path, later_digests_path, changes_path = (
        str(tmp_path / name) for name in "fgh"
    )
    main(
        [
            "build-manifest",
            "--docs",
            modified_path,
            "--manifest",
            later_manifest_path,
            "--output",
            later_digests_path,
        ]
    )
    main(
        [
            "compare-manifests",
            "--earlier",
            manifest_path,
            "--later",
            later_manifest_path,
            "--output",
            changes_path,
        ]
    )
    assert rows(spark.read.parquet(changes_path)) == [(2, "changed", 1, 1)]


def test_mixed_shards_are_written_in_block_order(frame, tmp_path):
    docs_path, weights_path, shards_path = (str(tmp_path / name) for name in "abc")
    frame(
        [(1, "web", "en", 0, "a " * 15_360), (2, "books", "en", 0, "b " * 5_120)],
        DOCUMENTS_SCHEMA,
    ).write.parquet(docs_path)
    frame([("web", 1), ("books", 1)], "source string, weight int").write.parquet(
        weights_path
    )
    main(
        [
            "mix-shards",
            "--docs",
            docs_path,
            "--weights",
            weights_path,
            "--output",
            shards_path,
        ]
    )
    blocks = pq.read_table(shards_path).to_pydict()
    assert blocks["slot"] == [0, 1, 2, 3, 4] * 8
    assert Counter(" ".join(blocks["text"]).split()) == {"a": 10_240, "b": 10_240}
