"""Read text files into DataFrames of numbered lines, the input format for all parsers."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The lower 33 bits of ``monotonically_increasing_id`` hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read a text file, directory or glob as ``(line_no, file_name, line)`` in one splittable scan.

    ``line_no`` is unique and increases within each file and across files in name order. For a single
    file with one split it is the actual line number. Otherwise it has gaps, because each split is
    numbered from its byte offset to avoid depending on the line counts of earlier splits.
    """
    text_df = spark.read.text(str(path), lineSep=line_sep)
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    lines = text_df.select(
        (F.col("_metadata.file_block_start") + row_index + 1).alias("line_no"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line"),
    )
    # Normalize the URIs: inputFiles() includes an empty authority, but the metadata column omits it.
    files = sorted(name.replace(":///", ":/", 1) for name in text_df.inputFiles())
    if len(files) <= 1:
        return lines

    stride = 10 ** (18 - len(str(len(files))))
    file_offsets = pa.table(
        {"file_name": files, "start": [index * stride for index in range(len(files))]}
    )
    offset = F.coalesce(
        "start", F.raise_error(F.concat(F.lit("unlisted input file "), "file_name"))
    )
    # Safe to broadcast: one row per file is no larger than the listing Spark already holds to plan the scan.
    return lines.join(
        F.broadcast(spark.createDataFrame(file_offsets)), "file_name", "left"
    ).select((offset + F.col("line_no")).alias("line_no"), "file_name", "line")
