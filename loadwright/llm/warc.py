"""Web archives as tables of payload chunks, keyed by record id and chunk number.

Payloads are streamed as chunk rows, so neither the writer nor the reader ever buffers a whole
record. An archive is a folder with gzipped WARC files in ``data`` and a Parquet manifest
``files``, which is written last.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from loadwright.folders import OwnedFolder
from loadwright.frames import as_schema
from loadwright.functions.columns import column
from loadwright.llm import warc_format
from loadwright.llm.files import PartFile, open_file
from loadwright.llm.rows import select_one_per_key, row_key, exclude_keys
from loadwright.llm.texts import MIN_TEXT_BYTES, SLICE_BYTES
from loadwright.operators.joins import join_tables, lookup_point
from loadwright.operators.skew import repartition_if_small
from loadwright.scratch import stage

CHUNK_BYTES = 64 << 10
CHUNK_SCHEMA = (
    "path string, record_id string, chunk_no bigint, is_last boolean, record_type string, "
    "page_id bigint, url string, refers_to_record string, declared_digest string, "
    "bytes_so_far bigint, digest_so_far string, data binary"
)
_GZIP_FRAMING = 16 + zlib.MAX_WBITS


def write_archive(
    pages: DataFrame,
    folder: str,
    page_columns: tuple[str, str, str] = ("page_id", "url", "html"),
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    file_bytes: int = 1 << 30,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per page into a new folder, and return its :func:`archive_files` manifest.

    ``page_columns`` names the integer id, the URL and the payload, which is binary or text to be
    stored in UTF-8. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the
    page with the lowest id is written as a response and the others as revisit records. Only ids
    and digests are shuffled to find them. A null payload is treated as empty, a null or empty URL
    becomes ``about:blank``, and null ids sort last. Duplicate rows are written once, while
    distinct rows that share an id are all kept. Empty input produces no files, and other columns
    are ignored.
    """
    output_dir = OwnedFolder(pages.sparkSession, folder)
    (output_dir / "data").create()
    page_id, url, payload = map(column, page_columns)
    pages = pages.select(
        page_id.cast("bigint").alias("page_id"),
        F.make_valid_utf8(url.cast("string")).alias("url"),
        F.coalesce(payload.cast("binary"), F.lit(b"")).alias("payload"),
    )
    key = row_key("page_id", "url", "payload")
    digests = pages.groupBy(
        key.alias("key"), "url", *_payload_digest_and_size()
    ).count()
    with stage(digests, repeated=F.count_if(F.col("count") > 1)) as staged_digests:
        if staged_digests.metrics["repeated"]:
            duplicates = staged_digests.frame.where("count > 1")
            pages = exclude_keys(pages, key, duplicates).union(
                select_one_per_key(pages, key, duplicates)
            )
        with stage(_find_revisits(staged_digests.frame, min_revisit_bytes)) as revisits:
            keyed_pages = repartition_if_small(pages).withColumn("key", key)
            records = keyed_pages.join(revisits.frame, "key", "left")
            date = (captured_at or datetime.now()).astimezone(timezone.utc)
            write_partition = partial(
                _write_files,
                f"{output_dir.path}/data",
                date,
                file_bytes,
                compression_level,
            )
            files = _split_into_chunks(records, chunk_bytes).mapInArrow(
                write_partition, "name string, records bigint"
            )
            files.write.parquet(f"{output_dir.path}/files")
    return archive_files(pages.sparkSession, output_dir.path)


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(path, records)`` for each file in an archive written by :func:`write_archive`."""
    manifest = spark.read.schema("name string, records bigint").parquet(
        f"{folder}/files"
    )
    return manifest.select(
        F.concat(F.lit(f"{folder}/data/"), "name").alias("path"), "records"
    )


def read_chunk_table(
    files: DataFrame, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True
) -> DataFrame:
    """Read the WARC files in the ``path`` column as payload chunks with :data:`CHUNK_SCHEMA`.

    Accepts any file listing, such as one from Spark's ``binaryFile`` source. Each row has the
    running length and SHA-1 of its payload, so the last chunk describes the full payload without
    an aggregation. If ``with_data`` is false, the bytes are hashed but not returned. A corrupt
    file fails the job.
    """
    schema = as_schema(CHUNK_SCHEMA)
    paths = files.select("path").where("path IS NOT NULL")
    read_partition = partial(
        _read_files, to_arrow_schema(schema), chunk_bytes, with_data
    )
    return paths.repartitionByRange(max(1, paths.count()), "path").mapInArrow(
        read_partition, schema
    )


def describe_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record in a chunk table, resolving each revisit to its response.

    The columns are ``(page_id, payload_bytes, payload_digest, record_type, refers_to, url,
    intact)``. Length and digest are computed from the bytes read, and are null for a revisit whose
    response is missing. ``intact`` indicates whether the computed and declared digests match.
    """
    records = stage(chunks.where("is_last").drop("data")).frame
    originals = records.where("record_type <> 'revisit'").selectExpr(
        "record_id", "struct(page_id, bytes_so_far, digest_so_far) AS original"
    )
    revisits = lookup_point(
        records.where("record_type = 'revisit'"),
        originals.dropDuplicates(["record_id"]),
        {"refers_to_record": "record_id"},
        unique_right=True,
    )
    non_revisits = records.where("NOT record_type <=> 'revisit'").selectExpr(
        "*", "struct(bigint(NULL) AS page_id, bytes_so_far, digest_so_far) AS original"
    )
    return non_revisits.unionByName(revisits).selectExpr(
        "page_id",
        "original.bytes_so_far AS payload_bytes",
        "original.digest_so_far AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
        "url",
        "upper(declared_digest) = 'SHA1:' || coalesce(original.digest_so_far, '') AS intact",
    )


def _payload_digest_and_size() -> tuple[Column, Column]:
    return F.sha1("payload").alias("digest"), F.length("payload").alias("size")


def _record_id(key: str) -> Column:
    """Build a name-based UUID, so a revisit can reference a response written by any task."""
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(
        F.md5(F.to_json(key)), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _find_revisits(digests: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``(key, first)`` for each page that duplicates an earlier page's payload."""
    originals = (
        digests.where(F.col("size") >= min_bytes)
        .groupBy("digest")
        .agg(F.min(F.struct("key", "url")).alias("first"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    duplicates = join_tables(digests, originals, ["digest"], unique_right=True)
    return duplicates.where("key <> first.key").select("key", "first")


def _split_into_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split each record into consecutive chunk rows. Only the first holds the record metadata."""
    payloads = records.select(
        F.when(F.isnull("first"), F.col("payload")).otherwise(b"").alias("stored"),
        F.expr(f"greatest(1, int(ceil(length(stored) / {chunk_bytes}))) AS n_chunks"),
        F.struct(
            "n_chunks",
            "page_id",
            "url",
            *_payload_digest_and_size(),
            _record_id("key").alias("record_id"),
            _record_id("first.key").alias("first_id"),
            F.col("first.url").alias("first_url"),
        ).alias("record"),
    )
    chunks = payloads.selectExpr("*", "explode(sequence(0, n_chunks - 1)) AS chunk_no")
    return chunks.selectExpr(
        "if(chunk_no = 0, record, NULL) AS record",
        f"substring(stored, chunk_no * {chunk_bytes} + 1, {chunk_bytes}) AS data",
    )


def _write_files(
    folder: str,
    date: datetime,
    file_bytes: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    timestamp = date.strftime("%Y-%m-%dT%H:%M:%SZ")
    chunks = (
        (record, data.as_py())
        for batch in batches
        for record, data in zip(batch["record"].to_pylist(), batch["data"])
    )
    for file_no, first_chunk in enumerate(chunks):
        file = PartFile(folder, file_no, ".warc.gz")
        for n_records, (record, data) in enumerate(chain([first_chunk], chunks), 1):
            compressor = zlib.compressobj(level, wbits=_GZIP_FRAMING)
            file.write(
                compressor.compress(_build_record_header(record, timestamp) + data)
            )
            for _, chunk_data in islice(chunks, record["n_chunks"] - 1):
                file.write(compressor.compress(chunk_data))
            file.write(compressor.compress(warc_format.RECORD_END) + compressor.flush())
            if file.size >= file_bytes:
                break
        yield pa.record_batch({"name": [file.publish()], "records": [n_records]})


def _build_record_header(record: dict, timestamp: str) -> bytes:
    is_revisit = record["first_id"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": timestamp,
        "WARC-Target-URI": warc_format.target_uri(record["url"]),
        "WARC-Payload-Digest": "sha1:"
        + warc_format.base32(bytes.fromhex(record["digest"])),
        warc_format.PAGE_ID_FIELD: record["page_id"],
    }
    if is_revisit:
        fields["WARC-Profile"] = warc_format.REVISIT_PROFILE
        fields["WARC-Refers-To"] = record["first_id"]
        fields["WARC-Refers-To-Target-URI"] = warc_format.target_uri(
            record["first_url"]
        )
        fields["WARC-Refers-To-Date"] = timestamp
    return warc_format.format_record_header(
        fields, record["size"], stored=not is_revisit
    )


def _read_files(
    schema: pa.Schema,
    chunk_bytes: int,
    with_data: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with open_file(path) as file:
            for chunk in warc_format.read_chunks(file, chunk_bytes):
                rows.append(_chunk_row(path, chunk, with_data))
                buffered_bytes += max(len(chunk.data), MIN_TEXT_BYTES)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _as_bigint(text: str) -> int | None:
    """Parse a bigint or return None, since other writers may use the field for other id formats."""
    is_bigint = re.fullmatch("-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    return int(text) if is_bigint else None


def _chunk_row(path: str, chunk: warc_format.Chunk, with_data: bool) -> dict:
    page_id = chunk.fields.get(warc_format.PAGE_ID_FIELD.lower(), "")
    return {
        "path": path,
        "record_id": chunk.fields.get("warc-record-id"),
        "chunk_no": chunk.number,
        "is_last": chunk.is_last,
        "record_type": chunk.fields.get("warc-type"),
        "page_id": _as_bigint(page_id),
        "url": chunk.fields.get("warc-target-uri"),
        "refers_to_record": chunk.fields.get("warc-refers-to"),
        "declared_digest": chunk.fields.get("warc-payload-digest"),
        "bytes_so_far": chunk.bytes_so_far,
        "digest_so_far": chunk.digest_so_far,
        "data": chunk.data if with_data else None,
    }
