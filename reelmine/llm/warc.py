"""Write WARC archives, make whole-file gzip archives splittable, and read records by index.

A single-stream gzip archive can only be read sequentially. :func:`normalise_archives` decompresses it once and
writes each record as a separate gzip member with an entry in a sidecar index, giving tasks random access to
records. Files get their final names only once complete, and retried tasks write the same names.

Paths are resolved as in Spark. On a shared mount, S3 or GCS, tasks stream the files directly. On other file systems,
I/O goes through Spark's readers and writers, so a task holds a whole archive in memory and it must be under 2 GB.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.llm.bloom import bloom_left_join
from reelmine.llm.frames import arrow_schema
from reelmine.llm.kernels.files import supports_direct_access
from reelmine.llm.kernels.warc import (
    INDEX_SUFFIX,
    normalise_streams,
    read_members,
    write_streams,
)
from reelmine.llm.task_files import write_from_tasks
from reelmine.sources.files import Location
from reelmine.sources.scratch import materialize_with_count

_INDEX_SCHEMA = (
    "archive string, offset bigint, length bigint, record_type string, url string"
)
_RECORD_SCHEMA = f"{_INDEX_SCHEMA}, fields map<string, string>, payload binary, payload_bytes bigint, payload_digest string"
_REPORT_SCHEMA = (
    "source string, archive string, n_records bigint, n_bytes bigint, damage string"
)


def write_archives(
    pages: DataFrame,
    folder: Location,
    date: datetime | None = None,
    archive_bytes: int = 1 << 30,
    level: int = 1,
) -> int:
    """Write one record per ``(page_id, url, html)`` row to single-stream gzip archives in a new folder.

    For duplicate payloads, the page with the smallest id is a ``response`` and the others are ``revisit`` records
    that refer to it. Page ids are stored in the ``Page-ID`` and ``Refers-To-Page-ID`` fields. An archive is closed
    once its uncompressed size reaches ``archive_bytes``. Returns the number of pages.

    Null html becomes an empty payload and a null URL becomes ``about:blank``. Rows tied for the smallest id are all
    responses. Null ids sort last. Other columns are ignored, and empty input produces no archives.
    """
    folder.require_absent()
    payload = F.coalesce("html", F.lit("")).cast("binary")
    url = F.make_valid_utf8("url").alias("url")
    hashed_pages = pages.select(
        "page_id",
        url,
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("hash"),
    )
    hashes, n_pages = materialize_with_count(hashed_pages.drop("payload"))
    first_page = F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url")))
    duplicates = (
        hashes.groupBy("hash")
        .agg(first_page.alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    # Only pages whose payload may be a duplicate are shuffled.
    joined = bloom_left_join(hashed_pages, duplicates, "hash", probe=hashes)
    original = F.when(
        ~F.col("page_id").eqNullSafe(F.col("original.page_id")), F.col("original")
    )
    # Sort deterministically so that every task attempt writes the same files.
    sorted_pages = joined.sortWithinPartitions("page_id", "hash", "url")
    records = sorted_pages.select(
        "page_id", "url", "payload", original.alias("original")
    )

    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_fn = partial(
        write_streams, date=timestamp, archive_bytes=archive_bytes, level=level
    )
    write_from_tasks(records, write_fn, folder, "archive string")
    return n_pages


def normalise_archives(source: Location, folder: Location, level: int = 4) -> DataFrame:
    """Rewrite the archives at ``source`` to a new folder, with one gzip member per record and one index per archive.

    Headers and blocks are preserved byte for byte, and multi-member input archives are supported.
    Returns ``(source, archive, n_records, n_bytes, damage)`` per archive. For a corrupt archive, records before
    the corruption are kept and ``damage`` describes the error; otherwise ``damage`` is null.
    """
    folder.require_absent()
    files = (
        source.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(source.path)
    )
    sources = (
        files.select("path")
        if supports_direct_access(source.uri)
        else files.select("path", "content")
    )
    return write_from_tasks(
        sources, partial(normalise_streams, level=level), folder, _REPORT_SCHEMA
    )


def validate_completeness(report: DataFrame, folder: Location, n_records: int) -> None:
    """Raise if :func:`normalise_archives` reported corruption, or the report or index count is not ``n_records``."""
    error_message = F.concat("source", F.lit(": "), "damage")
    n_reported, first_error = report.agg(
        F.zeroifnull(F.sum("n_records")), F.min(error_message)
    ).first()
    n_indexed = read_index(folder).count()
    if first_error or not n_records == n_reported == n_indexed:
        raise OSError(
            first_error
            or f"of {n_records} records, {n_reported} were normalised and {n_indexed} indexed"
        )


def read_index(folder: Location) -> DataFrame:
    """Read ``(archive, offset, length, record_type, url)`` for every record in a normalised folder."""
    return (
        folder.spark.read.schema(_INDEX_SCHEMA)
        .option("pathGlobFilter", f"*{INDEX_SUFFIX}")
        .json(folder.path)
    )


def read_records(folder: Location, entries: DataFrame | None = None) -> DataFrame:
    """Read all records in a normalised folder, or only those for the given index ``entries``.

    Returns the index columns plus the header ``fields`` (keyed by lowercase name), ``payload``, ``payload_bytes``
    and ``payload_digest``. The last two are computed from the payload. Revisit records have no payload, so their
    values come from the headers and describe the full payload. Raises if an entry's archive is missing.
    """
    entries = (read_index(folder) if entries is None else entries).select(
        "archive", "offset", "length", "url"
    )
    if not supports_direct_access(folder.uri):
        files = (
            folder.spark.read.format("binaryFile")
            .load(folder.path)
            .filter(~F.col("path").endswith(INDEX_SUFFIX))
        )
        contents = files.select(
            F.substring_index("path", "/", -1).alias("archive"), "content"
        )
        combined = entries.unionByName(contents, allowMissingColumns=True)
        entries = combined.repartition("archive").sortWithinPartitions(
            "archive", "offset"
        )
    read_fn = partial(
        read_members, folder=folder.uri, schema=arrow_schema(entries, _RECORD_SCHEMA)
    )
    return entries.mapInArrow(read_fn, _RECORD_SCHEMA)
