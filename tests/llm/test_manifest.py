"""Tests for Merkle manifests against a pure-Python reference. All documents are synthetic."""

import hashlib
import itertools
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from reelmine.llm.bitmap_rank import with_positions
from reelmine.llm.manifest import (
    Manifest,
    compute_root_from_proof,
    proof_digest,
    write_manifest,
)
from reelmine.llm.queries import audited_copy
from tests.helpers import physical_plan, rows
from tests.llm.corpus import EDGE_CASE_TEXTS

DOCUMENTS_SCHEMA = (
    "doc_id bigint, source string, lang string, n_chars bigint, text string"
)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(doc):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in doc
        )
    )


def nulls_first(value):
    return (value is not None, value.encode() if isinstance(value, str) else value)


def build_merkle_tree(nodes, fan_out):
    """Return the root hash and each leaf's inclusion proof (its left and right siblings at every level)."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for position, proof in enumerate(proofs):
            group_index, offset = divmod(position // leaves_per_node, fan_out)
            proof.append(
                (
                    sibling_groups[group_index][:offset],
                    sibling_groups[group_index][offset + 1 :],
                )
            )
        nodes, leaves_per_node = [
            digest(*group) for group in sibling_groups
        ], leaves_per_node * fan_out
    return nodes[0], proofs


def brute_force(docs, transform=lambda doc: doc, fan_out=8):
    """Return each document's ID, leaf, subroot, root, proof digest, root after ``transform`` and verified flag."""
    sorted_docs = sorted(
        docs,
        key=lambda doc: (
            nulls_first(doc[2]),
            nulls_first(doc[0]),
            compute_leaf_hash(doc),
        ),
    )
    groups = [
        list(members)
        for _, members in itertools.groupby(sorted_docs, lambda doc: doc[2])
    ]
    trees = [
        build_merkle_tree([compute_leaf_hash(doc) for doc in members], fan_out)
        for members in groups
    ]
    (root, subroot_proofs), expected = (
        build_merkle_tree([subroot for subroot, _ in trees], fan_out),
        [],
    )
    for members, (subroot, leaf_proofs), subroot_proof in zip(
        groups, trees, subroot_proofs
    ):
        for doc, leaf_proof in zip(members, leaf_proofs):
            computed_hash = compute_leaf_hash(transform(doc))
            for left, right in leaf_proof + subroot_proof:
                computed_hash = digest(*left, computed_hash, *right)
            proof_hash = digest(
                *(
                    sibling
                    for left, right in leaf_proof + subroot_proof
                    for sibling in left + right
                )
            )
            expected.append(
                (
                    doc[0],
                    compute_leaf_hash(doc),
                    subroot,
                    root,
                    proof_hash,
                    computed_hash,
                    computed_hash == root,
                )
            )
    return sorted(expected, key=lambda row: (nulls_first(row[0]), row[1:]))


def shouted(doc):
    return (
        (*doc[:4], doc[4].upper())
        if doc[4] and doc[0] is not None and doc[0] % 3 == 0
        else doc
    )


@pytest.mark.parametrize("has_repeats", [False, True])
def test_positions_match_sort_order(frame, hot_keys, has_repeats):
    rng = random.Random(1)
    ids = {
        *range(-70, 9_000),
        *(rng.randrange(-(2**63), 2**63) for _ in range(300)),
        2**63 - 1,
    }
    input_rows = [
        (rng.choice(["a", "a", "b", None]), doc_id) for doc_id in [*ids, None]
    ]
    if has_repeats:
        input_rows += (
            [("a", 63)] * 40 + [(None, None)] * 3 + [(None, -(2**63)), *input_rows[:50]]
        )
    labelled_rows = [(*row, label) for label, row in enumerate(input_rows)]
    sorted_rows = sorted(labelled_rows, key=lambda row: tuple(map(nulls_first, row)))
    groups = itertools.groupby(sorted_rows, lambda row: row[0])
    expected = [
        (*row, position)
        for _, members in groups
        for position, row in enumerate(members)
    ]
    assert (
        rows(
            with_positions(
                frame(labelled_rows, "kind string, id long, label int"),
                "kind",
                "id",
                ["label"],
            )
        )
        == expected
    )


def test_distinct_ids_are_ranked_without_a_sort(spark):
    ranked_df = with_positions(
        spark.range(0, 30_000, 3).withColumn("kind", F.lit("a")), "kind", "id"
    )
    assert "Sort" not in physical_plan(ranked_df)
    assert ranked_df.filter(F.col("position") * 3 != F.col("id")).isEmpty()


def test_audit_of_modified_copy_matches_brute_force(frame):
    doc_counts = {
        None: 2,
        "": 1,
        "Z": 8,
        "a": 9,
        "de": 64,
        "en": 65,
        "é": 7,
        "\uffff": 1,
        "😀": 130,
    }
    langs = [lang for lang, count in doc_counts.items() for _ in range(count)]
    random.Random(2).shuffle(langs)
    texts = itertools.cycle([*EDGE_CASE_TEXTS, "-", "1:a", "plain words"])
    docs = [
        (7 * n - 99, f"s{n % 3}" if n % 5 else None, lang, n or None, next(texts))
        for n, lang in enumerate(langs)
    ]
    docs += [docs[3], docs[3], docs[9], (docs[6][0], "twin", *docs[6][2:4], "SAME ID")]
    docs += [(None,) * 5, (None, *docs[4][1:])]
    conflicting_cols = dict.fromkeys(
        ["leaf", "tree", "position", "root", "proof", "id", "_container"], F.lit("old")
    )
    result_df = audited_copy(
        frame(docs, DOCUMENTS_SCHEMA).withColumns(conflicting_cols),
        frame(map(shouted, docs), DOCUMENTS_SCHEMA),
    )
    expected = brute_force(docs, shouted)
    assert rows(result_df) == expected
    assert {row[-1] for row in expected} == {True, False}


def test_reopened_manifest_has_valid_proofs_and_detects_changed_missing_and_added_rows(
    frame, output, hot_keys
):
    docs = [
        (doc_id, "web", "en" if doc_id % 4 else "fr", 4, f"t{doc_id:03}")
        for doc_id in range(14)
    ]
    written_manifest = write_manifest(frame(docs, DOCUMENTS_SCHEMA), output, fan_out=3)
    manifest = Manifest.open(output)
    proof_col = F.col("proof")
    digest_cols = (
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest(proof_col),
        compute_root_from_proof(F.col("leaf"), proof_col),
    )
    assert rows(manifest.proofs().select(*digest_cols)) == [
        row[:-1] for row in brute_force(docs, fan_out=3)
    ]
    assert manifest == written_manifest

    changed_doc = (1, "web", "fr", 4, "t001")
    added_doc = (99, "web", "en", 3, "new")
    audit_df = manifest.audit(
        frame([docs[0], changed_doc, *docs[3:], added_doc], DOCUMENTS_SCHEMA)
    )
    assert rows(
        audit_df.filter("NOT verified").select("doc_id", "leaf", "found_leaf")
    ) == [
        (1, compute_leaf_hash(docs[1]), compute_leaf_hash(changed_doc)),
        (2, compute_leaf_hash(docs[2]), None),
        (99, None, compute_leaf_hash(added_doc)),
    ]
    with pytest.raises(FileExistsError):
        write_manifest(frame(docs, DOCUMENTS_SCHEMA), output)


def test_manifest_diff_reports_changes_and_skips_unchanged_groups(
    frame, output, traffic
):
    unchanged_docs = [(doc_id, "web", "en", 1, "same") for doc_id in range(100, 600)]
    old_docs = [(doc_id, "web", None, 1, "old") for doc_id in (None, 1, 2, 3, 4, 5)]
    new_docs = [
        (None, "web", None, 1, None),
        (1, "web", None, 1, ""),
        (3, "web", "fr", 1, "old"),
        old_docs[4],
        *old_docs[4:],
    ]
    earlier_manifest = write_manifest(
        frame([*unchanged_docs, *old_docs], DOCUMENTS_SCHEMA),
        output / "earlier",
        fan_out=32,
    )
    later_manifest = write_manifest(
        frame([*new_docs, (6, *old_docs[1][1:]), *unchanged_docs], DOCUMENTS_SCHEMA),
        output / "later",
        fan_out=32,
    )
    changes, metrics = traffic(
        lambda: rows(later_manifest.changes_since(earlier_manifest))
    )
    assert changes == [
        (None, "changed", 1, 1),
        (1, "changed", 1, 1),
        (2, "removed", 1, 0),
        (3, "changed", 1, 1),
        (4, "added", 0, 1),
        (6, "added", 0, 1),
    ]
    assert metrics.rows_shuffled < 50
    changes, metrics = traffic(
        lambda: rows(later_manifest.changes_since(later_manifest))
    )
    assert (changes, metrics.rows_read) == ([], 0)
    with pytest.raises(ValueError, match="same fields"):
        later_manifest.changes_since(replace(earlier_manifest, fields=["text"]))


def test_single_row_root_equals_leaf_hash(frame):
    docs_df = frame([(5, "é", None, -1, "")], DOCUMENTS_SCHEMA)
    leaf_hash = digest("1:52:é-2:-10:")
    assert rows(audited_copy(docs_df, docs_df)) == [
        (5, leaf_hash, leaf_hash, leaf_hash, digest(), leaf_hash, True)
    ]


def test_empty_table_has_no_root(frame, output):
    manifest = write_manifest(frame([], DOCUMENTS_SCHEMA), output)
    assert (manifest.root, rows(manifest.audit(frame([], DOCUMENTS_SCHEMA)))) == (
        None,
        [],
    )
    assert rows(manifest.changes_since(manifest)) == []
