"""A Merkle manifest: a single root hash for a whole table, plus a short inclusion proof for each row.

Each row is a leaf, sorted by ``doc_id`` within its group. Each *run* of ``fan_out`` consecutive nodes is hashed into
a parent node until only one node remains: the group's subroot. The subroots, sorted by group, are the leaves of a
top-level tree (stored as ``crown``) that produces the root. Digests are SHA-256 in lowercase hex, and parent digests
are computed over those hex strings (Merkle, 1987).

Texts are read once and never shuffled. A leaf's position comes from a bitmap rank and determines its run and its slot
in that run, so no key at any level has more than ``fan_out`` rows, regardless of group size.
"""

import itertools
import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.llm.bitmap_rank import with_positions
from reelmine.operators.ranking import with_running_totals
from reelmine.operators.skew import lookup_join
from reelmine.sources.files import Location
from reelmine.sources.scratch import materialize, save_measured, scratch_scope

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_MANIFEST_FILE = "manifest.json"
# Wrap the group name in a struct to make the join key null-safe.
_TREE_FIELD = "tree struct<name: string>"
_LEAF_SCHEMA = f"{_TREE_FIELD}, doc_id bigint, leaf string, position bigint"
_RUN_SCHEMA = f"{_TREE_FIELD}, run bigint, slots array<string>"
_SUBROOT_SCHEMA = f"{_TREE_FIELD}, level int, digest string, position bigint"
_PROOF_TYPE = "array<struct<left: array<string>, right: array<string>>>"


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Hash a row's fields, encoding each as ``byte count:value``, or as ``-`` if it is null."""
    values = (F.col(name).cast("string") for name in fields)
    encoded = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return _digest(*(F.coalesce(field, F.lit("-")) for field in encoded))


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from a leaf and each proof step's ``left`` and ``right`` siblings; null if the leaf is null."""
    return F.when(
        leaf.isNotNull(),
        F.aggregate(
            proof, leaf, lambda node, step: _digest(step.left, node, step.right)
        ),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all siblings in a proof, ordered from leaf to root and from left to right."""
    return _digest(
        F.flatten(F.transform(proof, lambda step: F.concat(step.left, step.right)))
    )


@dataclass(frozen=True)
class Manifest:
    """A completed manifest stored in ``folder``. ``root`` is None for an empty table."""

    folder: Location
    root: str | None
    fields: list[str]
    group_by: str
    fan_out: int
    n_levels: int
    n_crown_levels: int

    @classmethod
    def open(cls, folder: Location) -> "Manifest":
        """Load a manifest written by :func:`write_manifest`."""
        return cls(folder, **json.loads((folder / _MANIFEST_FILE).read_text()))

    def proofs(self) -> DataFrame:
        """Return ``(doc_id, group, position, leaf, subroot, root, proof)`` for each leaf.

        Use :func:`compute_root_from_proof` to verify a proof.
        """
        return self._with_proofs(_read_parquet(self.folder / "leaves", _LEAF_SCHEMA))

    def audit(self, docs: DataFrame) -> DataFrame:
        """Verify a table against the manifest.

        Returns :meth:`proofs` plus ``found_leaf``, ``folded_root`` and ``verified``. ``found_leaf`` is the row's
        current digest, and ``folded_root`` is the root computed from it and the leaf's proof. Deleted rows have a null
        ``found_leaf``, and inserted rows have only ``doc_id`` and ``found_leaf``. Both fail verification.

        Among rows with duplicate or null ids, unchanged rows match their own leaves, and the remaining leaves get
        the smallest new digest. A single copy of a duplicated row verifies all of its leaves.
        """
        leaves = _read_parquet(self.folder / "leaves", _LEAF_SCHEMA).withColumn(
            "id", F.struct("doc_id")
        )
        current = _build_leaves(docs, self.fields, self.group_by).select(
            F.struct("doc_id").alias("id"), "leaf"
        )
        current = materialize(current.distinct()).withColumn(
            "found_leaf", F.col("leaf")
        )
        joined = materialize(lookup_join(leaves, current.drop("id"), "leaf", "left"))
        missing = joined.filter(F.col("found_leaf").isNull()).drop("found_leaf")

        unmatched = current.join(leaves.select("leaf").distinct(), "leaf", "left_anti")
        unmatched = materialize(
            unmatched.groupBy("id").agg(F.min("found_leaf").alias("found_leaf"))
        )
        paired = joined.filter(F.col("found_leaf").isNotNull()).unionByName(
            lookup_join(missing, unmatched, "id", "left")
        )
        added = unmatched.join(
            missing.select("id").distinct(), "id", "left_anti"
        ).select("id.doc_id", "found_leaf")
        return (
            self._with_proofs(paired, "found_leaf")
            .withColumn(
                "folded_root",
                compute_root_from_proof(F.col("found_leaf"), F.col("proof")),
            )
            .unionByName(added, allowMissingColumns=True)
            .withColumn(
                "verified",
                F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)),
            )
        )

    def changes_since(self, previous: "Manifest") -> DataFrame:
        """Return ``(doc_id, change, n_removed, n_added)`` for ids whose rows differ between two table versions.

        No text is read. The comparison short-circuits on equal roots and skips groups with unchanged subroots.
        Counts are row counts, so an extra copy of a duplicated row is also a change. ``change`` is ``added``,
        ``removed``, or ``changed`` if rows were both removed and added. All null ids are treated as one id.
        """
        if (self.fields, self.group_by) != (previous.fields, previous.group_by):
            raise ValueError(
                "only manifests with the same fields and groups can be compared"
            )

        def union_versions(name: str, schema: str) -> DataFrame:
            new_df, old_df = (
                _read_parquet(manifest.folder / name, schema)
                for manifest in (self, previous)
            )
            return new_df.withColumn("sign", F.lit(1)).union(
                old_df.withColumn("sign", F.lit(-1))
            )

        def compute_deltas(df: DataFrame, *keys: str) -> DataFrame:
            return (
                df.groupBy(*keys)
                .agg(F.sum("sign").alias("gain"))
                .filter(F.col("gain") != 0)
            )

        leaves = union_versions("leaves", _LEAF_SCHEMA)
        if self.root == previous.root:
            leaves = leaves.limit(0)
        else:
            trees = (
                compute_deltas(
                    union_versions("subroots", _SUBROOT_SCHEMA), "tree", "digest"
                )
                .select("tree")
                .distinct()
            )
            leaves = lookup_join(leaves, materialize(trees), "tree", "left_semi")
        delta, zero = F.col("gain"), F.lit(0)
        counts = F.sum(F.greatest(-delta, zero)).alias("n_removed"), F.sum(
            F.greatest(delta, zero)
        ).alias("n_added")
        change = (
            F.when(F.col("n_removed") == 0, "added")
            .when(F.col("n_added") == 0, "removed")
            .otherwise("changed")
        )
        changed_docs = (
            compute_deltas(leaves, "doc_id", "leaf").groupBy("doc_id").agg(*counts)
        )
        return changed_docs.select(
            "doc_id", change.alias("change"), "n_removed", "n_added"
        )

    def _with_proofs(self, leaves: DataFrame, *extra_cols: str) -> DataFrame:
        """Build proofs top-down from the root, expanding to one per leaf only after the last shuffle."""
        top_levels = _levels(self.folder / "crown", self.n_crown_levels)
        root = _get_tree_roots(top_levels).withColumn(
            "proof", F.array().cast(_PROOF_TYPE)
        )
        subroots = _assign_to_top_tree(
            _read_parquet(self.folder / "subroots", _SUBROOT_SCHEMA).withColumn(
                "own_tree", F.col("tree")
            )
        )
        subroots = self._descend(subroots, top_levels, root).withColumn(
            "tree", F.col("own_tree")
        )
        return self._descend(
            leaves, _levels(self.folder / "groups", self.n_levels), subroots
        ).select(
            "doc_id",
            F.col("tree.name").alias("group"),
            "position",
            "leaf",
            F.col("top").alias("subroot"),
            F.lit(self.root).cast("string").alias("root"),
            "proof",
            *extra_cols,
        )

    def _descend(
        self, nodes: DataFrame, levels: Sequence[DataFrame], roots: DataFrame
    ) -> DataFrame:
        """Annotate bottom-level nodes with their tree's root (``top``) and a ``proof`` ending in that root's proof."""

        def extend_proof(slot: Column) -> Column:
            left = F.slice("slots", 1, slot)
            right = F.slice("slots", slot + 2, self.fan_out)
            step = F.array(F.struct(left.alias("left"), right.alias("right")))
            return F.when(_is_root(), F.col("proof")).otherwise(F.concat(step, "proof"))

        runs = None
        for level in reversed(range(len(levels))):
            parents = roots.filter(F.col("level") == level).select(
                "tree", F.lit(0).cast("bigint"), "digest", "proof"
            )
            if runs is not None:
                slot, children = F.col("slot"), runs.select(
                    "*", F.posexplode("slots").alias("slot", "digest")
                )
                position = F.col("run") * self.fan_out + slot
                parents = parents.union(
                    children.select("tree", position, "top", extend_proof(slot))
                )
            # Force a sort-merge join: adjacent proofs compress so well that Spark would underestimate their size
            # and broadcast them.
            runs = levels[level].join(
                parents.toDF("tree", "run", "top", "proof").hint("merge"),
                ["tree", "run"],
            )
        joined = nodes.withColumn("run", _run_index(self.fan_out)).join(
            runs.hint("merge"), ["tree", "run"]
        )
        return joined.withColumn(
            "proof", extend_proof((F.col("position") % self.fan_out).cast("int"))
        )


def write_manifest(
    docs: DataFrame,
    folder: Location,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    group_by: str = "lang",
    fan_out: int = 8,
) -> Manifest:
    """Write a table's manifest to a new folder. The metadata file is written last, so an interrupted job leaves none.

    Groups are sorted by the UTF-8 bytes of their names, nulls first. A run may contain a single node, but a group's
    only leaf is its subroot, and a table's only subroot is its root. Null ids sort first within a group. Rows that
    share an id, including exact duplicates, each get a leaf, sorted by digest. Null and empty texts hash differently.
    Columns other than ``doc_id``, ``fields`` and ``group_by`` are ignored, regardless of name. An empty table has
    no leaves and no root.
    """
    if fan_out < 2 or not fields:
        raise ValueError(
            "a manifest needs a fan-out of at least 2 and at least one field"
        )
    folder.require_absent()
    with scratch_scope(docs.sparkSession):
        digests = materialize(_build_leaves(docs, fields, group_by))
        with_positions(digests, "tree", "doc_id", ties=["leaf"]).write.parquet(
            (folder / "leaves").path
        )
        leaves = _read_parquet(folder / "leaves", _LEAF_SCHEMA).withColumnRenamed(
            "leaf", "digest"
        )
        levels = _write_tree_levels(leaves, folder / "groups", fan_out)
        subroots = with_running_totals(
            _get_tree_roots(levels), [], ["tree.name"], position=F.lit(1)
        )
        subroots.write.parquet((folder / "subroots").path)
    top_levels = _write_tree_levels(
        _assign_to_top_tree(_read_parquet(folder / "subroots", _SUBROOT_SCHEMA)),
        folder / "crown",
        fan_out,
    )
    root_row = top_levels[-1].first()
    shape = {
        "fan_out": fan_out,
        "n_levels": len(levels),
        "n_crown_levels": len(top_levels),
    }
    metadata = {
        "root": root_row.slots[0] if root_row else None,
        "fields": list(fields),
        "group_by": group_by,
        **shape,
    }
    (folder / _MANIFEST_FILE).create_text(json.dumps(metadata))
    return Manifest(folder, **metadata)


def _digest(*parts: Column) -> Column:
    return F.sha2(F.concat_ws("", *parts), 256)


def _build_leaves(docs: DataFrame, fields: Sequence[str], group_by: str) -> DataFrame:
    tree = F.struct(F.col(group_by).cast("string").alias("name"))
    return docs.select(
        tree.alias("tree"),
        F.col("doc_id").cast("bigint"),
        leaf_digest(fields).alias("leaf"),
    )


def _assign_to_top_tree(subroots: DataFrame) -> DataFrame:
    return subroots.withColumn("tree", F.struct(F.lit("crown").alias("name")))


def _run_index(fan_out: int) -> Column:
    return F.expr(f"position DIV {fan_out}")


def _is_root() -> Column:
    """Check whether a run holds its tree's root, i.e. it is the level's first run and has a single node."""
    return (F.col("run") == 0) & (F.size("slots") == 1)


def _write_tree_levels(
    nodes: DataFrame, folder: Location, fan_out: int
) -> list[DataFrame]:
    """Build trees bottom-up from ``(tree, position, digest)`` nodes, writing each level as ``(tree, run, slots)``."""
    by_slot = F.map_from_entries(
        F.collect_list(F.struct(F.col("position") % fan_out, "digest"))
    )
    slots = F.transform(
        F.sequence(F.lit(0), F.size("by_slot") - 1), lambda slot: F.col("by_slot")[slot]
    )
    for level in itertools.count():
        grouped = nodes.groupBy("tree", _run_index(fan_out).alias("run")).agg(
            by_slot.alias("by_slot")
        )
        runs, metrics = save_measured(
            grouped.select("tree", "run", slots.alias("slots")),
            folder / level,
            n_open=F.count_if(~_is_root()),
        )
        if not metrics["n_open"]:
            return _levels(folder, level + 1)
        nodes = (
            runs.filter(~_is_root())
            .select("tree", "run", _digest(F.col("slots")))
            .toDF("tree", "position", "digest")
        )


def _get_tree_roots(levels: Sequence[DataFrame]) -> DataFrame:
    """Return ``(tree, level, digest)`` for the root of each tree."""
    roots = (
        runs.filter(_is_root()).select(
            "tree", F.lit(level).alias("level"), F.col("slots")[0].alias("digest")
        )
        for level, runs in enumerate(levels)
    )
    return reduce(DataFrame.union, roots)


def _levels(folder: Location, n_levels: int) -> list[DataFrame]:
    return [_read_parquet(folder / level, _RUN_SCHEMA) for level in range(n_levels)]


def _read_parquet(folder: Location, schema: str) -> DataFrame:
    return folder.spark.read.schema(schema).parquet(folder.path)
