"""Streaming sources for ingesting text files from a directory and replaying a stored table."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from reelmine.session import derive_session
from reelmine.sources.scratch import new_scratch_location

_MAX_FILES_PER_BATCH = 1_000
_MAX_ROWS_PER_FILE = 250_000

# State never expires in this library, so store it in RocksDB instead of on the heap unless the session overrides this.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_stream_session(spark: SparkSession) -> SparkSession:
    """Create an isolated streaming session that defaults to the RocksDB state store."""
    return derive_session(
        spark,
        {
            key: spark.conf.get(key, None) or value
            for key, value in _STATE_STORE_CONFIG.items()
        },
    )


def _create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    # By default, Spark skips files more than a week older than the newest file seen.
    return create_stream_session(spark).readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def watch_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream text files from a directory as ``(file_name, split_start, line)`` rows."""
    text_df = _create_file_stream_reader(spark, _MAX_FILES_PER_BATCH).text(str(path))
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def get_rejected_with_line_numbers(batch_df: DataFrame) -> DataFrame:
    """Return the malformed lines in a parsed :func:`watch_lines` batch, with a per-file ``line_no``.

    As in :func:`reelmine.sources.lines.read_lines`, each split is numbered from its byte offset. Valid
    lines are aggregated into one row per split, which is only used to find the split's first position.
    """
    split_keys = ["file_name", "split_start"]
    is_rejected = F.col("reason").isNotNull()
    rejected_cols = (
        F.when(is_rejected, F.col(name)).alias(name) for name in ("position", "line")
    )
    lines_df = batch_df.withColumn("position", F.monotonically_increasing_id())
    grouped_df = lines_df.groupBy(*split_keys, "reason", *rejected_cols).agg(
        F.min("position").alias("first")
    )
    line_no = (
        F.col("split_start")
        + F.col("position")
        - F.min("first").over(Window.partitionBy(split_keys))
        + 1
    )
    return grouped_df.withColumn("line_no", line_no).filter(is_rejected)


def replay_table(spark: SparkSession, path: str, n_batches: int = 3) -> DataFrame:
    """Replay a Parquet table, unchanged, as a stream of about ``n_batches`` micro-batches.

    The file source reads whole files, so a table with too few files is first rewritten as smaller ones.
    """
    source_df = spark.read.parquet(path)
    n_files = len(source_df.inputFiles())
    if n_files < max(2, n_batches):
        rows_per_file = min(_MAX_ROWS_PER_FILE, source_df.count() // n_batches + 1)
        staging_dir = new_scratch_location(spark)
        source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            staging_dir.path
        )
        path = staging_dir.path
        n_files = sum(name.endswith(".parquet") for name in staging_dir.names())
    return (
        _create_file_stream_reader(spark, math.ceil(n_files / n_batches))
        .schema(source_df.schema)
        .parquet(path)
    )
