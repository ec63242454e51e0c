"""Spark session setup, with helpers for task sizing and concurrent execution."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Target input row count for a task that explodes or widens rows before sorting or grouping them.
ROWS_PER_TASK = 250_000

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Spark regenerates the plan description at each stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    # Iterative and streaming jobs rerun the same plans, including in derived sessions. Their generated code is
    # compiled only once if the codegen cache is large enough and all sessions share a class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "reelmine",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return the active session or create one. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return SparkSession.getActiveSession() or builder.getOrCreate()


def derive_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session on the same cluster with config overrides, leaving ``spark`` unchanged."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if initial_conf.get(key) != value:
            # Cluster-level configs cannot be set at runtime, and already apply to the new session.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    return session


def bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Bind ``df`` to a session from :func:`derive_session`. A union runs in the session of its left side."""
    return session.createDataFrame([], df.schema).limit(0).union(df)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_rows_per_task(df: DataFrame) -> DataFrame:
    """Bind ``df`` to a session whose scans and shuffles use at least one task per ``ROWS_PER_TASK`` rows.

    Spark sizes tasks by compressed bytes, up to a fixed task count. Neither reflects the memory needed
    once a task explodes its rows. Counting the rows costs an extra pass over the data.
    """
    spark = df.sparkSession
    n_tasks = math.ceil(df.count() / ROWS_PER_TASK)
    if n_tasks <= 1:
        return df
    min_partitions = max(n_tasks, spark.sparkContext.defaultParallelism)
    settings = {
        "spark.sql.shuffle.partitions": max(n_tasks, get_shuffle_partitions(spark)),
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": min_partitions,
        "spark.sql.files.minPartitionNum": min_partitions,
    }
    return bind_to_session(df, derive_session(spark, settings))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``: exact for a written table, an overestimate after a join."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the size of ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


@contextmanager
def in_background(
    spark: SparkSession, n_threads: int = 1
) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits ``step(*args)`` to a thread pool. Wait for all steps on exit."""
    futures: list[Future] = []
    with ThreadPoolExecutor(n_threads) as pool:

        def submit(step: Callable, *args: Any) -> Future:
            futures.append(
                pool.submit(
                    copy_context().run, inheritable_thread_target(spark)(step), *args
                )
            )
            return futures[-1]

        yield submit
        for future in futures:
            future.result()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to use executors that would otherwise be idle."""
    with in_background(spark, max(1, len(steps))) as submit:
        futures = [submit(step) for step in steps]
    return [future.result() for future in futures]
