"""Versioned Parquet tables with atomic commits.

Each change is a regular Spark write to a new ``version=N`` directory, followed by a small commit file.
Readers use the latest commit, so an interrupted write leaves either the old or the new snapshot readable.
Concurrent writers are not supported.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmine.sources.files import Location

# Above this many live versions, the most recent ones are compacted to limit read amplification.
MAX_LIVE_VERSIONS = 16


@dataclass(frozen=True)
class _Commit:
    version: int
    live_versions: list[int]
    keys: list[str]
    schema: dict[str, Any]
    notes: dict[str, Any]


class Table:
    """A versioned table that supports overwrite, append (without ``keys``) and upsert (with ``keys``).

    Each write can set ``notes``, small metadata values such as the last batch ID. They are committed
    atomically with the data and persist until overwritten. Readers only need the table directory.
    """

    def __init__(
        self,
        folder: Location,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        self.folder = folder
        self._keys = list(keys)
        self._partition_by = list(partition_by)
        self._commits = folder / "_commits"
        self._known: _Commit | None = None
        self._own_versions: set[int] = set()

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if there are no commits."""
        commit = self._latest()
        return commit.version if commit else 0

    @property
    def notes(self) -> dict[str, Any]:
        """The metadata as of the latest commit."""
        commit = self._latest()
        return commit.notes if commit else {}

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self.read_with_version().drop("version")

    def read_with_version(self) -> DataFrame:
        """Read the current snapshot, including the ``version`` that wrote each row."""
        commit = self._latest()
        if commit is None:
            raise FileNotFoundError(f"no table at {self.folder}")
        return _filter_deleted(self._merged(commit, commit.live_versions))

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, rows.schema.jsonValue(), notes, n_kept=0)

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append ``rows`` to a table without keys."""
        if self._keys:
            raise ValueError("a table with keys is changed by upsert, not by append")
        self._compact()
        self._write(rows, rows.schema.jsonValue(), notes)

    def upsert(
        self, rows: DataFrame, deleted: DataFrame | None = None, **notes: Any
    ) -> None:
        """Delete the keys in ``deleted``, then upsert ``rows``, writing only the changes."""
        if not self._keys:
            raise ValueError("a table without keys is changed by append, not by upsert")
        if not self.version:
            self.replace(rows, **notes)
            return
        self._compact()
        changes_df = rows.withColumn("_deleted", F.lit(False))
        if deleted is not None:
            tombstones_df = deleted.select(*self._keys, F.lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(changes_df, rows.schema.jsonValue(), notes)

    def _merged(self, commit: _Commit, versions: Sequence[int]) -> DataFrame:
        """Read ``versions`` with ``version`` and ``_deleted`` columns, keeping the latest row per key if keyed."""
        schema = (
            StructType.fromJson(commit.schema)
            .add("version", "long")
            .add("_deleted", "boolean")
        )

        def read_versions(version_ids: Sequence[int]) -> DataFrame:
            reader = self.folder.spark.read.schema(schema).option(
                "basePath", self.folder.path
            )
            return reader.parquet(
                *(self._version_folder(version).path for version in version_ids)
            ).select(schema.names)

        if not commit.keys or len(versions) == 1:
            return read_versions(versions)
        changes_df = read_versions(versions[1:])
        recency = F.struct("version", ~F.col("_deleted"))
        latest_df = (
            changes_df.groupBy(commit.keys)
            .agg(F.max_by(F.struct("*"), recency).alias("row"))
            .select("row.*")
        )
        return latest_df.unionByName(
            read_versions(versions[:1]).join(changes_df, commit.keys, "left_anti")
        )

    def _compact(self) -> None:
        """Compact versions, starting at the first one that is no larger than all later versions combined.

        A large version is only rewritten once as much data follows it, so small writes stay cheap at any table size.
        """
        commit = self._latest()
        if commit is None or len(commit.live_versions) <= MAX_LIVE_VERSIONS:
            return
        sizes = [
            self._version_folder(version).n_bytes() for version in commit.live_versions
        ]
        n_kept = next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            None,
        )
        if n_kept is not None:
            compacted_df = self._merged(commit, commit.live_versions[n_kept:]).drop(
                "version"
            )
            self._write(
                compacted_df if n_kept else _filter_deleted(compacted_df),
                commit.schema,
                {},
                n_kept,
            )

    def _version_folder(self, version: int) -> Location:
        return self.folder / f"version={version}"

    def _latest(self) -> _Commit | None:
        if self._known is None or (self._commits / (self._known.version + 1)).exists():
            versions = [int(name) for name in self._commits.names() if name.isdigit()]
            if versions:
                self._known = _Commit(
                    **json.loads((self._commits / max(versions)).read_text())
                )
        return self._known

    def _write(
        self,
        rows: DataFrame,
        schema: dict[str, Any],
        notes: dict[str, Any],
        n_kept: int | None = None,
    ) -> None:
        """Commit ``rows`` as a new version, retaining the first ``n_kept`` live versions (all by default)."""
        previous_commit = self._latest() or _Commit(0, [], keys=[], schema={}, notes={})
        version = previous_commit.version + 1
        folder = self._version_folder(version)
        folder.set_aside()
        rows.write.partitionBy(*self._partition_by).parquet(folder.path)
        live_versions = [*previous_commit.live_versions[:n_kept], version]
        commit = _Commit(
            version,
            live_versions,
            self._keys,
            schema,
            {**previous_commit.notes, **notes},
        )
        (self._commits / version).create_text(json.dumps(asdict(commit)))
        self._known = commit
        if n_kept is not None:
            self._remove_own_versions(keep=previous_commit.live_versions)
        self._own_versions.add(version)

    def _remove_own_versions(self, keep: Sequence[int]) -> None:
        """Vacuum old versions to limit disk usage, skipping those that readers may still use or other runs wrote."""
        for version in self._own_versions.difference(keep):
            self._version_folder(version).remove()
            self._own_versions.remove(version)


def _filter_deleted(rows: DataFrame) -> DataFrame:
    return rows.filter(~F.col("_deleted").eqNullSafe(True)).drop("_deleted")
