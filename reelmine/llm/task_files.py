"""Write files from within Spark tasks to a folder on any Hadoop file system."""

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.llm.frames import arrow_schema
from reelmine.llm.kernels.files import TaskFileWriter
from reelmine.sources.files import SUCCESS_MARKER, Location
from reelmine.sources.scratch import materialize_with_metrics

_CHUNK_SCHEMA = "piece struct<file: string, ending: int, start: bigint, data: binary>"


def write_from_tasks(
    df: DataFrame,
    write_fn: Callable[[Iterable[pa.RecordBatch], TaskFileWriter], Iterator[dict]],
    folder: Location,
    ddl: str,
) -> DataFrame:
    """Run ``write_fn`` on every partition, write the folder's success marker, and return the yielded reports.

    On file systems accessible only through Hadoop, tasks emit the bytes as rows for Spark to write.
    """
    schema = arrow_schema(df, f"{ddl}, {_CHUNK_SCHEMA}")
    folder_uri = folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = TaskFileWriter(folder_uri)
        for report in write_fn(batches, writer):
            yield pa.RecordBatch.from_pylist([report], schema)
            yield from (
                pa.RecordBatch.from_pylist([{"piece": chunk}], schema)
                for chunk in writer.take_pieces()
            )

    output, metrics = materialize_with_metrics(
        df.mapInArrow(write_partition, f"{ddl}, {_CHUNK_SCHEMA}"),
        endings=F.collect_set("piece.ending"),
    )
    for terminator in metrics["endings"]:
        _concat_chunks(
            output.select("piece.*").filter(F.col("ending") == terminator),
            bytes([terminator]).decode(),
            folder,
        )
    (folder / SUCCESS_MARKER).create_text("")
    return output.filter(F.col("piece.file").isNull()).drop("piece")


def _concat_chunks(chunks: DataFrame, terminator: str, folder: Location) -> None:
    """Concatenate chunks into files with Spark's text writer, which passes bytes through unchanged.

    Spark chooses its own file names, so the files are staged and then renamed.
    """
    staging_dir = folder / f"_drafts-{uuid.uuid4().hex}"
    sorted_chunks = (
        chunks.withColumn("file", F.hex("file"))
        .repartition("file")
        .sortWithinPartitions("file", "start")
    )
    writer = (
        sorted_chunks.select("file", F.col("data").cast("string"))
        .write.partitionBy("file")
        .option("maxRecordsPerFile", 0)
    )
    writer.text(staging_dir.path, compression="none", lineSep=terminator)
    for partition_dir in (
        staging_dir / name for name in staging_dir.names() if name.startswith("file=")
    ):
        (part_file,) = (
            name for name in partition_dir.names() if name.startswith("part-")
        )
        (partition_dir / part_file).rename(
            folder / bytes.fromhex(partition_dir.path.rpartition("=")[2]).decode()
        )
    staging_dir.remove()
