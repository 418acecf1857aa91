"""Streaming serialisation and parsing of WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import string
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_END = b"\r\n\r\n"
# Extension field that links a record to its source row.
PAGE_ID_FIELD = "WARC-Page-ID"
GZIP_MAGIC = b"\x1f\x8b"
MAX_HEADER_BYTES = 16 << 20


class Chunk(NamedTuple):
    """A chunk of a record's payload, with the running length and digest including this chunk."""

    fields: Mapping[str, str]
    """The record's header fields, keyed by lowercase name."""
    number: int
    is_last: bool
    data: bytes
    bytes_so_far: int
    digest_so_far: str


def base32(digest: bytes) -> str:
    """Encode a digest in Base32, following the WARC convention."""
    return base64.b32encode(digest).decode()


def target_uri(url: str | None) -> str:
    """Make a URL header-safe by percent-encoding whitespace, control and non-ASCII characters."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def format_record_header(
    fields: Mapping[str, object], payload_bytes: int, stored: bool
) -> bytes:
    """Build the WARC and HTTP headers for an HTML payload, which follows only if ``stored``."""
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": payload_bytes,
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    block_fields = {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http_header) + (payload_bytes if stored else 0),
    }
    return _format_header(VERSION, {**fields, **block_fields}) + http_header


def read_chunks(file: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Stream payload chunks from a plain or gzipped archive.

    The payload is the message body for HTTP records, and the whole content block otherwise. An
    empty payload yields a single empty chunk.
    """
    stream = io.BufferedReader(file, 1 << 20)
    if stream.peek(len(GZIP_MAGIC)).startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    while version := stream.readline(MAX_HEADER_BYTES):
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a record but found {version[:40]!r}")
        fields, _ = _read_header(stream, MAX_HEADER_BYTES)
        if not fields.get("content-length", "").isdigit():
            raise ValueError("a record has no Content-Length")
        remaining = int(fields["content-length"])
        if fields.get("content-type", "").lower().startswith("application/http"):
            remaining -= _read_header(stream, min(remaining, MAX_HEADER_BYTES))[1]
        yield from _read_payload_chunks(stream, fields, remaining, chunk_bytes)
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                f"record {fields.get('warc-record-id')} does not end where it says"
            )


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _read_header(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse header fields up to a blank line or ``max_bytes``; return ``(fields, bytes_read)``."""
    fields, name, bytes_read = {}, "", 0
    while line := stream.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        text = line.decode(errors="replace")
        if not text.strip("\r\n"):
            break
        if text[0] in " \t" and name:
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields, bytes_read


def _read_payload_chunks(
    stream: BinaryIO, fields: Mapping[str, str], length: int, chunk_bytes: int
) -> Iterator[Chunk]:
    digest = hashlib.sha1(usedforsecurity=False)
    for chunk_no, start in enumerate(range(0, max(length, 1), chunk_bytes)):
        stop = min(start + chunk_bytes, length)
        data = stream.read(stop - start)
        if len(data) < stop - start:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        digest.update(data)
        yield Chunk(
            fields, chunk_no, stop == length, data, stop, base32(digest.digest())
        )
