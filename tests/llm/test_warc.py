"""Exact round-trip tests for WARC archives. All pages and archives, including corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import uuid
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from reelmine.llm import queries, warc
from reelmine.sources import scratch
from reelmine.sources.files import Location
from tests.helpers import rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(record_id, payload):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: urn:{record_id}\r\ncontent-length: {len(payload)}\r\n\r\n"
    return header.encode() + payload + b"\r\n\r\n"


def write_archives(folder, **contents):
    Path(folder.path).mkdir(parents=True)
    for name, content in contents.items():
        Path(folder.path, f"{name}.warc.gz").write_bytes(content)
    return folder


def test_round_trip_stores_duplicate_pages_as_revisits(frame, output):
    tricky_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"
    large_html = "<p>long</p>" * 500_000
    cases = [
        (7, "http://example.net/7", tricky_html, "revisit", "-3"),
        (
            -3,
            "http://example.net/a b\r\nWARC-Type: revisit",
            tricky_html,
            "response",
            None,
        ),
        (None, "http://example.net/", tricky_html, "revisit", "-3"),
        (None, "http://example.net/", "unnamed", "response", None),
        (None, "http://example.net/", "unnamed", "response", None),
        (1, None, None, "response", None),
        (2, "", "", "revisit", "1"),
        (4, "http://example.net/4", large_html, "response", None),
        (4, "http://example.net/4", large_html, "response", None),
        *(
            (page_id, "http://example.net/hot", "hot", "revisit", "10")
            for page_id in range(11, 200)
        ),
        (10, "http://example.net/hot", "hot", "response", None),
    ]
    pages_df = frame(
        [(*case[:3], "clash") for case in cases], f"{PAGES_SCHEMA}, hash string"
    )
    warc.write_archives(pages_df, output / "whole files", archive_bytes=5_000)
    report = warc.normalise_archives(
        output / "whole files", output / "by record"
    ).collect()
    assert (sum(row.n_records for row in report), {row.damage for row in report}) == (
        len(cases),
        {None},
    )

    def build_expected_record(page_id, url, html, record_type, refers_to):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            str(page_id),
            record_type,
            refers_to,
            len(payload),
            digest,
            payload if record_type == "response" else None,
        )

    records = warc.read_records(output / "by record").collect()
    actual = [
        (
            str(row.fields.get("page-id")),
            row.record_type,
            row.fields.get("refers-to-page-id"),
            *row[-2:],
            row.payload,
        )
        for row in records
    ]
    assert sorted(actual, key=str) == sorted(
        (build_expected_record(*case) for case in cases), key=str
    )
    response_ids = {
        row.fields["warc-record-id"] for row in records if row.record_type == "response"
    }
    assert {
        row.fields["warc-refers-to"] for row in records if row.record_type == "revisit"
    } <= response_ids


def test_each_record_is_one_gzip_member_at_its_indexed_offset(output):
    records = [make_warc_record(i, bytes(range(256)) * i) for i in range(40)]
    archive_bytes = gzip.compress(b"".join(records[:25])) + gzip.compress(
        b"".join(records[25:])
    )
    (report,) = warc.normalise_archives(
        write_archives(output / "in", mixed=archive_bytes), output / "out"
    ).collect()
    output_bytes = Path(output.path, "out", report.archive).read_bytes()
    index_df = warc.read_index(output / "out")
    entries = rows(index_df.select("offset", "length"))
    assert [
        gzip.decompress(output_bytes[offset : offset + length])
        for offset, length in entries
    ] == records
    assert sum(entries[-1]) == len(output_bytes) == report.n_bytes
    assert (
        warc.read_records(output / "out", index_df.filter("url = 'urn:3'"))
        .first()
        .payload
        == bytes(range(256)) * 3
    )
    with pytest.raises(FileExistsError):
        warc.normalise_archives(output / "in", output / "out")


def test_corrupt_archive_is_reported_and_keeps_valid_records(output):
    valid_record = make_warc_record(1, b"sound")
    source = write_archives(
        output / "in",
        cut_block=gzip.compress(valid_record + make_warc_record(2, b"x" * 100)[:-20]),
        cut_stream=gzip.compress(valid_record) + gzip.compress(valid_record)[:-30],
        no_gzip=valid_record,
        no_record=gzip.compress(valid_record + b"something else\r\n"),
    )
    report = rows(warc.normalise_archives(source, output / "out"))
    assert [n_records for _, _, n_records, _, error in report if error] == [1, 1, 0, 1]
    assert (
        rows(warc.read_records(output / "out").select("payload")) == [(b"sound",)] * 3
    )


def test_empty_table_produces_no_records(frame, output):
    warc.write_archives(frame([], PAGES_SCHEMA), output / "in")
    assert rows(warc.normalise_archives(output / "in", output / "out")) == []
    assert rows(warc.read_records(output / "out")) == []


@pytest.fixture
def mount(spark, tmp_path, monkeypatch):
    """Yield a schemeless path that exists only on a default file system (ViewFS) accessible solely through Hadoop."""
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    mount_name = uuid.uuid4().hex
    original_fs = hadoop_conf.get("fs.defaultFS")
    hadoop_conf.set(
        f"fs.viewfs.mounttable.{mount_name}.link./{mount_name}", tmp_path.as_uri()
    )
    hadoop_conf.set("fs.defaultFS", f"viewfs://{mount_name}/")
    monkeypatch.setattr("reelmine.llm.kernels.files.PIECE_BYTES", 100)
    monkeypatch.setattr(
        scratch,
        "_application_folders",
        {scratch.get_checkpoint_dir(spark): f"/{mount_name}/scratch"},
    )
    yield Location(spark, f"/{mount_name}")
    hadoop_conf.set("fs.defaultFS", original_fs)


def test_round_trip_on_default_file_system_inaccessible_to_tasks(spark, frame, mount):
    pages = [
        (page_id, f"http://example.net/{page_id}", f"é\0\n{page_id % 30}")
        for page_id in range(50)
    ]
    frame(pages, PAGES_SCHEMA).write.parquet((mount / "pages.parquet").path)
    actual_df = queries.archived_pages(spark, mount.path).select(
        "page_id", "payload_bytes", "refers_to"
    )
    assert rows(actual_df) == [
        (n, len(html.encode()), n - 30 if n >= 30 else None) for n, _, html in pages
    ]
    assert not Path(mount.path).exists()


def test_spark_and_direct_writes_match_and_missing_archive_raises(
    spark, mount, tmp_path
):
    local_dir = Location(spark, tmp_path.as_uri())
    content = gzip.compress(
        b"".join(make_warc_record(i, bytes(range(256)) * i) for i in range(20))
    )
    write_archives(Location(spark, tmp_path / "in"), **{"é 1": content})
    report_df = warc.normalise_archives(local_dir / "in", mount / "carried")
    warc.normalise_archives(local_dir / "in", local_dir / "direct")
    output_paths = (tmp_path.glob(f"{name}/[!._]*") for name in ("carried", "direct"))
    spark_files, direct_files = (
        {path.name: path.read_bytes() for path in paths} for paths in output_paths
    )
    assert spark_files == direct_files and len(spark_files) == 2

    with pytest.raises(OSError, match="of 21 records, 20"):
        warc.validate_completeness(report_df, mount / "carried", 21)
    (tmp_path / "carried" / report_df.first().archive).unlink()
    for folder in (mount, local_dir):
        with pytest.raises(PythonException, match="FileNotFoundError"):
            warc.read_records(folder / "carried").collect()
