"""Tests for WARC archives: lossless round trips, third-party files, and bounded memory usage."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import tracemalloc
from collections import defaultdict
from datetime import datetime, timezone
from random import Random

import pytest

from loadwright.llm.warc import describe_records, read_chunk_table, write_archive
from loadwright.llm.warc_format import read_chunks
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, setting

PAGES_SCHEMA = "page_id bigint, url string, html string"
LONG_TEXT = generate_text(Random(8), 5000, "cc")
# Synthetic page whose content mimics a WARC record boundary.
HTML_WITH_WARC_HEADER = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_external_warc_record(
    record_type: str, content_type: str, block: bytes
) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID:\r\n <{record_type}>\r\n"
    header += f"Content-Type: {content_type}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_duplicate_payloads_become_revisits_of_lowest_page_id(
    table, tmp_path, either_size
):
    pages = [
        (9, "http://example.org/9", LONG_TEXT, 4),
        (4, "http://example.org/a b\r\nWARC-Type: revisit", LONG_TEXT, None),
        (None, None, LONG_TEXT, 4),
        (2, "", None, None),
        (3, None, "", 2),
        (5, "http://example.org/é", HTML_WITH_WARC_HEADER, None),
        (5, "http://example.org/é", "another page with that id", None),
    ]
    rows = [page[:3] for page in pages + pages[:2]]
    files_df = write_archive(table(rows, PAGES_SCHEMA), str(tmp_path / "it's 5%"))
    payloads = [
        (i, (html or "").encode(), refers_to) for i, _, html, refers_to in pages
    ]
    assert_same_rows(
        describe_records(read_chunk_table(files_df, 1000, with_data=False)).drop("url"),
        [
            (
                i,
                len(payload),
                digest(payload),
                "revisit" if refers_to else "response",
                refers_to,
                True,
            )
            for i, payload, refers_to in payloads
        ],
    )


def test_chunks_reassemble_payloads_with_running_digests(spark, table, tmp_path):
    pages = {
        1: LONG_TEXT,
        2: HTML_WITH_WARC_HEADER,
        3: "",
        4: "x" * 1400,
        5: "tiny",
        6: "tiny",
    }
    rows = [(page_id, "http://example.org/", html) for page_id, html in pages.items()]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        size_options = {"min_revisit_bytes": 5, "chunk_bytes": 99, "file_bytes": 1}
        files_df = write_archive(
            table(rows, PAGES_SCHEMA), str(tmp_path / "a"), **size_options
        )
    assert [row.records for row in files_df.collect()] == [1] * len(pages)

    payloads = defaultdict(bytes)
    for chunk in (
        read_chunk_table(files_df, 700).orderBy("record_id", "chunk_no").collect()
    ):
        assert len(payloads[chunk.page_id]) == 700 * chunk.chunk_no
        prefix = payloads[chunk.page_id] = payloads[chunk.page_id] + chunk.data
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(prefix),
            digest(prefix),
        )
        assert chunk.is_last == (prefix == pages[chunk.page_id].encode())
    assert payloads == {page_id: html.encode() for page_id, html in pages.items()}


def test_record_follows_standard_warc_layout(table, tmp_path):
    captured_at = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)
    pages_df = table([(1, "http://example.org/a b", "é")], PAGES_SCHEMA)
    write_archive(pages_df, str(tmp_path / "a"), captured_at=captured_at)
    (file,) = tmp_path.glob("a/data/*")
    header, _, body = gzip.decompress(file.read_bytes()).partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ") for line in lines)
    assert (version, fields["WARC-Type"]) == ("WARC/1.1", "response")
    assert fields["WARC-Date"] == "2024-05-01T12:00:00Z"
    assert fields["WARC-Target-URI"] == "http://example.org/a%20b"
    assert fields["WARC-Payload-Digest"] == "sha1:" + digest("é".encode())
    assert len(body) == int(fields["Content-Length"]) + 4
    assert body.startswith(b"HTTP/1.1 200") and body.endswith(
        "\r\n\r\né\r\n\r\n".encode()
    )


def test_reads_uncompressed_third_party_files(spark, tmp_path):
    (tmp_path / "other.warc").write_bytes(
        make_external_warc_record(
            "warcinfo", "application/warc-fields", b"software: made up\r\n"
        )
        + make_external_warc_record(
            "response", "application/http", b"HTTP/1.0 200 OK\nA: b\n\nbody"
        )
        + make_external_warc_record("revisit", "application/http", b"")
    )
    records_df = describe_records(
        read_chunk_table(spark.read.load(str(tmp_path), "binaryFile"))
    )
    assert_same_rows(
        records_df.select("record_type", "payload_bytes"),
        [("warcinfo", 19), ("response", 4), ("revisit", None)],
    )


def test_non_bigint_page_ids_are_read_as_null(spark, tmp_path):
    record = make_external_warc_record("resource", "text/plain", b"")
    ids = {b"-7": -7, b"0a1b-2c3d": None, b"9" * 19: None, b"": None}
    records = (
        record.replace(b"\r\n", b"\r\nWARC-Page-ID: %b\r\n" % raw_id, 1)
        for raw_id in ids
    )
    (tmp_path / "other.warc").write_bytes(b"".join(records))
    chunks_df = read_chunk_table(spark.read.load(str(tmp_path), "binaryFile"))
    assert [row.page_id for row in chunks_df.collect()] == list(ids.values())


@pytest.mark.parametrize("cut", [2, 6, 30, 70])
def test_rejects_truncated_file(cut):
    record = make_external_warc_record("resource", "text/plain", b"some payload")
    with pytest.raises(ValueError):
        list(read_chunks(io.BytesIO(record[:-cut]), 5))


def test_reads_large_record_with_bounded_memory():
    size = 64 << 20
    file = io.BytesIO(
        gzip.compress(
            make_external_warc_record("resource", "text/plain", bytes(size)), 1
        )
    )
    tracemalloc.start()
    try:
        assert sum(len(chunk.data) for chunk in read_chunks(file, 1 << 16)) == size
        assert tracemalloc.get_traced_memory()[1] < size / 16
    finally:
        tracemalloc.stop()


def test_empty_table(table, tmp_path):
    files_df = write_archive(table([], PAGES_SCHEMA), str(tmp_path / "a"))
    assert (
        describe_records(read_chunk_table(files_df)).collect()
        == files_df.collect()
        == []
    )
