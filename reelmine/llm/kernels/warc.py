"""Writing, regzipping and reading WARC 1.1 files inside tasks, one record in memory at a time."""

import base64
import gzip
import hashlib
import io
import itertools
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext

from reelmine.llm.kernels.files import TaskFileWriter, open_file

INDEX_SUFFIX = ".index.json"

_BATCH_BYTES = 4 << 20
_GZIP_FRAMING = 16 + zlib.MAX_WBITS
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


class Record(NamedTuple):
    """A record's header as written, its fields by lower-case name, and its block."""

    header: bytes
    fields: dict[str, str]
    block: bytes


def _fields(lines: Iterable[bytes]) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines)
    return {
        name.lower().decode("latin-1"): value.strip().decode(errors="replace")
        for name, _, value in pairs
    }


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """The records of an inflated stream. Blocks are taken by their length, so they may hold anything."""
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        lines = [line]
        while lines[-1].strip():
            lines.append(stream.readline())
        fields = _fields(lines[1:-1])
        length = fields.get("content-length", "")
        if (
            not lines[-1]
            or not length.isdecimal()
            or len(block := stream.read(int(length))) < int(length)
        ):
            raise ValueError("a WARC record is cut short or has no length")
        yield Record(b"".join(lines), fields, block)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {url}')}>"


def _serialize_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = payload_digest(payload)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_HEADER.sub(
            lambda unsafe: quote(unsafe[0]), page["url"] or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(
            original["page_id"], original["url"], digest
        )
        fields["Refers-To-Page-ID"] = original["page_id"]
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def write_streams(
    batches: Iterable[pa.RecordBatch],
    files: TaskFileWriter,
    date: str,
    archive_bytes: int,
    level: int,
) -> Iterator[dict]:
    """Write a partition's pages into files that are each one gzip stream, and yield their names."""
    parts = (
        batch[first : first + 256]
        for batch in batches
        for first in range(0, len(batch), 256)
    )
    records = (
        _serialize_page_record(page, date)
        for part in parts
        for page in part.to_pylist()
    )
    for number, first in enumerate(records):
        name = f"pages-{TaskContext.get().partitionId():06}-{number:04}.warc.gz"
        deflater = zlib.compressobj(level, wbits=_GZIP_FRAMING)
        n_bytes = 0
        with files.create(name) as archive:
            for record in itertools.chain([first], records):
                archive.write(deflater.compress(record))
                if (n_bytes := n_bytes + len(record)) >= archive_bytes:
                    break
            archive.write(deflater.flush())
        yield {"archive": name}


def normalise_streams(
    batches: Iterable[pa.RecordBatch], files: TaskFileWriter, level: int
) -> Iterator[dict]:
    """Inflate each ``path`` once, write its records as separate gzip members with an index, and yield a report."""
    sources = (
        batch[row : row + 1].to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )
    return (
        _normalise_archive(source["path"], source.get("content"), files, level)
        for source in sources
    )


def _normalise_archive(
    source: str, content: bytes | None, files: TaskFileWriter, level: int
) -> dict:
    # Archives of different folders may have the same name.
    name = (
        f"{hashlib.sha1(source.encode()).hexdigest()[:12]}-{source.rpartition('/')[2]}"
    )
    n_records, offset, damage = 0, 0, None
    with (
        open_file(source, content) as deflated,
        files.create(f"{name}{INDEX_SUFFIX}") as index,
        files.create(name) as archive,
    ):
        try:
            for header, fields, block in parse_records(
                gzip.GzipFile(fileobj=deflated, mode="rb")
            ):
                member = zlib.compress(
                    b"%b%b\r\n\r\n" % (header, block), level, _GZIP_FRAMING
                )
                entry = {"archive": name, "offset": offset, "length": len(member)}
                entry |= {
                    "record_type": fields.get("warc-type"),
                    "url": fields.get("warc-target-uri"),
                }
                archive.write(member)
                index.write(f"{json.dumps(entry)}\n".encode())
                n_records, offset = n_records + 1, offset + len(member)
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            damage = str(error)
    return {
        "source": source,
        "archive": name,
        "n_records": n_records,
        "n_bytes": offset,
        "damage": damage,
    }


def _parse_record_row(member: bytes) -> dict:
    (record,) = parse_records(io.BytesIO(zlib.decompress(member, _GZIP_FRAMING)))
    http_header, payload = b"", record.block
    if record.fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = record.block.partition(b"\r\n\r\n")
    row = {
        "record_type": record.fields.get("warc-type"),
        "fields": list(record.fields.items()),
    }
    if row["record_type"] != "revisit":
        return row | {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": payload_digest(payload),
        }
    length = _fields(http_header.splitlines()[1:]).get("content-length", "")
    digest = record.fields.get("warc-payload-digest", "").rpartition(":")[2]
    return row | {
        "payload_bytes": int(length) if length.isdecimal() else None,
        "payload_digest": digest or None,
    }


def read_members(
    batches: Iterable[pa.RecordBatch], folder: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """The records at the given entries of an index. Neighbouring members are fetched in one read.

    The entries of an archive may follow a row that has no ``offset`` but the ``content`` of that archive.
    """
    entries = (entry for batch in batches for entry in batch.to_pylist())
    rows, n_bytes = [], 0
    for name, own in itertools.groupby(entries, lambda entry: entry["archive"]):
        first = next(own)
        with open_file(f"{folder}/{name}", first.get("content")) as archive:
            for entry in (
                own if first["offset"] is None else itertools.chain([first], own)
            ):
                archive.seek(entry["offset"])
                rows.append(entry | _parse_record_row(archive.read(entry["length"])))
                if (
                    n_bytes := n_bytes
                    + entry["length"]
                    + len(rows[-1].get("payload", b""))
                ) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
