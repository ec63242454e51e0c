"""Helpers that corpus operators use to apply a kernel to the ``text`` column of a DataFrame."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmine.llm.kernels.batches import (
    SLICE_BYTES,
    slice_batches,
    text_slices,
    iter_and_release_memory,
    slice_batches_by_group,
)
from reelmine.session import derive_session, bind_to_session

Columns = Mapping[str, Any]

# Rows with the same id may have different texts, so results are joined back on both the id and the text hash.
ROW_KEY = ["doc_id", "_text_hash"]

_COUNTS_PER_CHUNK = 256
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    name = f"_{base_name}"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add the ``_text_hash`` column required by ``ROW_KEY``."""
    return docs.withColumn("_text_hash", F.xxhash64("text"))


def arrow_schema(df: DataFrame, ddl: str) -> pa.Schema:
    """Convert a DDL string to the Arrow schema that the session of ``df`` expects."""
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    return to_arrow_schema(StructType.fromDDL(ddl), prefers_large_types=use_large_types)


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Bind ``df`` to a derived session that caps Arrow batches at 4 MB, leaving the caller's session unchanged.

    Text data fills the default 64 MB batches, and each task holds several copies of a batch off-heap.
    ``df`` is returned as is if its session already sets a limit, or if it is a stream, which cannot change sessions.
    """
    spark = df.sparkSession
    if df.isStreaming or spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is not None:
        return df
    return bind_to_session(
        df, _get_small_batch_session(spark, frozenset(spark.conf.getAll.items()))
    )


@lru_cache(maxsize=1)
def _get_small_batch_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    """Return a cached session with the 4 MB Arrow batch limit.

    Executors may keep Python workers per session, so all operators share one until the caller's settings change.
    """
    return derive_session(spark, {**dict(settings), _MAX_BATCH_BYTES_CONF: "4m"})


def annotate(
    df: DataFrame,
    kernel: Callable[..., Columns],
    schema: str,
    input_cols: Sequence[str] = ("text",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``kernel`` computes from ``input_cols``. Other columns never leave the JVM."""
    df = with_small_arrow_batches(df)
    pa_schema = arrow_schema(df, schema)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parts = (
            batch[part]
            for batch in batches
            for part in text_slices(batch.field("text"), slice_bytes)
        )
        return iter_and_release_memory(
            pa.record_batch(kernel(*part.flatten()), pa_schema).to_struct_array()
            for part in parts
        )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    kernel_udf = F.arrow_udf(apply, schema).asNondeterministic()
    result_col = unique_column_name(df, "found")
    annotated = df.withColumn(result_col, kernel_udf(F.struct(*input_cols)))
    return annotated.withColumns(
        {name: F.col(result_col)[name] for name in pa_schema.names}
    ).drop(result_col)


def flat_map(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to small batches without a shuffle and return its output rows."""
    df = with_small_arrow_batches(df)
    pa_schema = arrow_schema(df, schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return iter_and_release_memory(
            pa.record_batch(kernel(part), pa_schema)
            for part in slice_batches(batches, slice_bytes)
        )

    return df.mapInArrow(apply, schema)


def flat_map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to batches of complete groups, sorted by ``keys``. The caller must bound the group size."""
    df = with_small_arrow_batches(df)
    pa_schema = arrow_schema(df, schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return iter_and_release_memory(
            pa.record_batch(kernel(part), pa_schema)
            for part in slice_batches_by_group(batches, keys, slice_bytes)
        )

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(apply, schema)


def bucket_counts(
    docs: DataFrame, bucket_fn: Callable[[pa.Array], np.ndarray], n_buckets: int
) -> np.ndarray:
    """Count the occurrences of each bucket returned by ``bucket_fn`` across all texts.

    Each task builds a fixed-size histogram. The histograms are summed chunk by chunk in a shuffle, so
    only the totals are collected to the driver.
    """
    docs = with_small_arrow_batches(docs)
    schema = "stretch int, counts array<bigint>"
    pa_schema = arrow_schema(docs, schema)
    shape = (-(-n_buckets // _COUNTS_PER_CHUNK), _COUNTS_PER_CHUNK)

    def to_record_batch(counts: np.ndarray) -> pa.RecordBatch:
        nonzero_chunks = np.flatnonzero(counts.any(axis=1))
        values = pa.FixedSizeListArray.from_arrays(
            counts[nonzero_chunks].ravel(), _COUNTS_PER_CHUNK
        )
        return pa.record_batch({"stretch": nonzero_chunks, "counts": values}, pa_schema)

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            values = batch["counts"].flatten().to_numpy().reshape(-1, _COUNTS_PER_CHUNK)
            np.add.at(counts, batch["stretch"].to_numpy(), values)
        return counts

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in slice_batches(batches):
            np.add.at(counts.ravel(), bucket_fn(batch["text"]), 1)
        yield to_record_batch(counts)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield to_record_batch(sum_counts(batches))

    totals = (
        docs.select("text")
        .mapInArrow(count_buckets, schema)
        .repartition("stretch")
        .mapInArrow(merge_counts, schema)
    )
    return sum_counts(totals.toArrow().to_batches()).ravel()[:n_buckets]
