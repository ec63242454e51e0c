"""Intermediate tables in the cluster's shared checkpoint directory.

Writing a table truncates the plan's lineage, survives executor loss, and gives the optimizer accurate
size statistics for choosing join strategies. Each application uses its own subdirectory of
``spark.checkpoint.dir`` and deletes it on exit.
"""

import atexit
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelmine.sources.files import Location

_application_folders: dict[str, str] = {}
_local_folder: str | None = None
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def use_local_folder(path: str) -> None:
    """Set the scratch directory for local-mode sessions that have no checkpoint directory."""
    global _local_folder
    _local_folder = path


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, required on a cluster. Local mode falls back to scratch or the warehouse."""
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return _local_folder or spark.conf.get("spark.sql.warehouse.dir")
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def _remove_at_exit(folder: Location) -> None:
    # The JVM may already have shut down, for example after an interrupt.
    with suppress(Py4JError, ConnectionError):
        folder.remove()


def new_scratch_location(spark: SparkSession) -> Location:
    """Return a unique path in this application's scratch directory."""
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _application_folders:
        folder = Location(spark, checkpoint_dir) / f"reelmine-{uuid.uuid4().hex}"
        atexit.register(_remove_at_exit, folder)
        _application_folders[checkpoint_dir] = folder.path
    return (
        Location(spark, _scope_folder.get() or _application_folders[checkpoint_dir])
        / uuid.uuid4().hex
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so they do not accumulate in long-running jobs."""
    folder = new_scratch_location(spark)
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def _observe_aggregates(
    rows: DataFrame, aggregates: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        rows.observe(
            observation,
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        ),
        observation,
    )


def _write_and_reload(rows: DataFrame, folder: Location) -> DataFrame:
    # Scratch tables are never reused across runs, so no _SUCCESS marker is needed.
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def save_measured(
    rows: DataFrame, folder: Location, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write ``rows`` to a new directory. Return the reloaded DataFrame and the metrics observed during the write."""
    observed_df, observation = _observe_aggregates(rows, aggregates)
    return _write_and_reload(observed_df, folder), observation.get


class Checkpoints:
    """Checkpoints for an iterative algorithm. Saving a checkpoint deletes the previous one."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._latest: Location | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` and return the reloaded DataFrame."""
        folder = new_scratch_location(self._spark)
        checkpoint_df = _write_and_reload(rows, folder)
        self.discard()
        self._latest = folder
        return checkpoint_df

    def save_measured(
        self, rows: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :meth:`save`, but also return the metrics observed during the write."""
        observed_df, observation = _observe_aggregates(rows, aggregates)
        return self.save(observed_df), observation.get

    def save_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Like :meth:`save`, but also return the row count."""
        checkpoint_df, metrics = self.save_measured(rows, n_rows=F.count("*"))
        return checkpoint_df, metrics["n_rows"]

    def discard(self) -> None:
        """Delete the latest checkpoint."""
        if self._latest is not None:
            self._latest.remove()
            self._latest = None


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in a scratch table that lasts until the application or scratch scope exits."""
    return Checkpoints(rows.sparkSession).save(rows)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    return Checkpoints(rows.sparkSession).save_counted(rows)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the metrics observed during the write."""
    return Checkpoints(rows.sparkSession).save_measured(rows, **aggregates)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
