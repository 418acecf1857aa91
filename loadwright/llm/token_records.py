"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

Records use TFRecord framing, and all numbers are little-endian::

    uint64 length | uint32 masked CRC-32C of length | payload | uint32 masked CRC-32C of payload
    payload: int64 document id | uint8 1 unless that id is null | uint8 bytes per token | tokens

Tokens take two bytes each if every id in the record fits, and four otherwise. A dataset is a
folder with the record files in ``data`` and a Parquet table ``index``, which is written last.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.folders import OwnedFolder
from loadwright.functions.columns import column
from loadwright.llm.crc32c import Crc32c
from loadwright.llm.files import PartFile, open_file
from loadwright.llm.ragged import (
    RaggedArray,
    bounded_slices,
    lengths_to_offsets,
    mark_run_starts,
)
from loadwright.llm.tasks import CachedBroadcast
from loadwright.llm.texts import iter_text_slices, sanitise_text
from loadwright.llm.tokenizing import TextEncoder
from loadwright.scratch import stage
from loadwright.sizes import shuffle_partitions

LENGTH_BYTES = 8
CHECKSUM_BYTES = 4
PAYLOAD_HEADER_FORMAT = "<q?B"
SLICE_BYTES = 2 << 20

INDEX_SCHEMA = (
    "record_no bigint, doc_id bigint, start bigint, n_tokens bigint, "
    "file string, offset bigint, length bigint"
)


@dataclass(frozen=True)
class TokenRecords:
    """Reader for a stored dataset of token records."""

    spark: SparkSession
    folder: str

    @property
    def index(self) -> DataFrame:
        """One row per record, with its record number, global token offset and file location."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def in_order(self) -> DataFrame:
        """Return all records in storage order, with the same schema as :meth:`read`."""
        return self.read(self._dealt(F.col("record_no")))

    def shuffled(self, seed: int) -> DataFrame:
        """Return all records in a seeded pseudorandom order. Only the index is shuffled."""
        return self.read(self._dealt(F.xxhash64(F.lit(seed), "record_no")))

    def read(self, index_df: DataFrame) -> DataFrame:
        """Read ``(record_no, doc_id, start, n_tokens, ids)`` for each index entry, in input order.

        ``ids`` holds unsigned little-endian 32-bit integers. A truncated record or a checksum
        mismatch fails the job.
        """
        data_dir = f"{self.folder}/data"

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            checksum = Crc32c()
            for batch in batches:
                for row_slice in bounded_slices(
                    batch["length"].to_numpy(), SLICE_BYTES
                ):
                    yield _read_entries(data_dir, batch[row_slice], checksum)

        schema = (
            "record_no bigint, doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )
        locations = index_df.select("record_no", "start", "file", "offset", "length")
        return locations.mapInArrow(read_partition, schema)

    def _dealt(self, sort_key: Column) -> DataFrame:
        """Range-partition and sort the index, sizing parallelism for the records it points to."""
        n_partitions = shuffle_partitions(self.spark)
        return self.index.repartitionByRange(
            n_partitions, sort_key
        ).sortWithinPartitions(sort_key)


def write_token_records(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    id_column: str = "doc_id",
    text_column: str = "text",
    file_bytes: int = 512 << 20,
) -> TokenRecords:
    """Write one record per row into a new folder, in ascending order of the integer id.

    Null or empty text produces a record containing only the end id, and long text is never
    truncated. Rows with duplicate ids each get a record, ordered by text hash; null ids sort last.
    Empty input produces an empty index, and other columns are ignored. The writer rolls over to a
    new file once the current one reaches ``file_bytes``.
    """
    spark = docs.sparkSession
    output_dir = OwnedFolder(spark, folder)
    (output_dir / "data").create()
    data_dir = f"{output_dir.path}/data"
    encoder_bc = CachedBroadcast(spark, encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"], SLICE_BYTES)
        )
        checksum = Crc32c()
        for file_no, first_slice in enumerate(slices):
            file = PartFile(data_dir, file_no, ".tfrecord")
            yield _write_record_file(
                file,
                chain([first_slice], slices),
                encoder_bc.value,
                checksum,
                file_bytes,
            )

    input_df = docs.select(
        column(id_column).cast("bigint").alias("doc_id"),
        sanitise_text(text_column).alias("text"),
        F.xxhash64(column(text_column)).alias("content"),
        F.spark_partition_id().alias("origin"),
    )
    # "origin" is only a salt: it lets a heavily duplicated row span several range partitions.
    sorted_df = input_df.orderBy(
        F.asc_nulls_last("doc_id"), "content", "origin"
    ).select("doc_id", "text")
    with stage(sorted_df.mapInArrow(write_partition, INDEX_SCHEMA)) as per_file_index:
        _add_global_offsets(per_file_index.frame).write.parquet(
            f"{output_dir.path}/index"
        )
    return TokenRecords(spark, output_dir.path)


def frame_records(payloads: Sequence[bytes], checksum: Crc32c) -> list[bytes]:
    """Wrap each payload in a TFRecord frame with a length prefix and checksums."""

    def compute_crcs(messages: Sequence[bytes]) -> list[bytes]:
        return [
            x.to_bytes(CHECKSUM_BYTES, "little")
            for x in checksum.masked(messages).tolist()
        ]

    lengths = [len(payload).to_bytes(LENGTH_BYTES, "little") for payload in payloads]
    return list(
        map(
            b"".join,
            zip(lengths, compute_crcs(lengths), payloads, compute_crcs(payloads)),
        )
    )


def _serialise(doc_id: int | None, ids: np.ndarray) -> bytes:
    width = 2 if ids.max() < 1 << 16 else 4
    header = struct.pack(PAYLOAD_HEADER_FORMAT, doc_id or 0, doc_id is not None, width)
    return header + ids.astype(f"<u{width}").tobytes()


def _deserialise(payload: bytes) -> tuple[int | None, np.ndarray]:
    doc_id, has_id, width = struct.unpack_from(PAYLOAD_HEADER_FORMAT, payload)
    ids = np.frombuffer(
        payload, f"<u{width}", offset=struct.calcsize(PAYLOAD_HEADER_FORMAT)
    )
    return doc_id if has_id else None, ids


def _write_record_file(
    file: PartFile,
    slices: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    checksum: Crc32c,
    file_bytes: int,
) -> pa.RecordBatch:
    """Write document slices until the file is full, and return file-relative index entries."""
    doc_ids, n_tokens, lengths = [], [], []
    for batch in slices:
        tokens = encoder.encode(batch["text"])
        frames = frame_records(
            list(map(_serialise, batch["doc_id"].to_pylist(), tokens)), checksum
        )
        file.write(b"".join(frames))
        doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
        n_tokens.append(tokens.lengths)
        lengths.append(np.fromiter(map(len, frames), np.int64))
        if file.size >= file_bytes:
            break
    n_tokens = np.concatenate(n_tokens)
    lengths = np.concatenate(lengths)
    entries = {
        "record_no": np.arange(len(lengths)),
        "doc_id": pa.concat_arrays(doc_ids),
        "start": lengths_to_offsets(n_tokens)[:-1],
        "n_tokens": n_tokens,
        "file": pa.repeat(file.publish(), len(lengths)),
        "offset": lengths_to_offsets(lengths)[:-1],
        "length": lengths,
    }
    return pa.record_batch(entries)


def _add_global_offsets(index_df: DataFrame) -> DataFrame:
    """Make record numbers and token offsets global. The window only processes one row per file."""
    preceding_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    file_totals = index_df.groupBy("file").agg(
        F.count("*").alias("n"), F.sum("n_tokens").alias("tokens")
    )
    base_offsets = file_totals.select(
        "file",
        F.zeroifnull(F.sum("n").over(preceding_files)).alias("records_before"),
        F.zeroifnull(F.sum("tokens").over(preceding_files)).alias("tokens_before"),
    )
    global_offsets = {
        "record_no": F.expr("record_no + records_before"),
        "start": F.expr("start + tokens_before"),
    }
    return (
        index_df.join(base_offsets, "file")
        .withColumns(global_offsets)
        .select(index_df.columns)
    )


def _read_entries(
    folder: str, entries: pa.RecordBatch, checksum: Crc32c
) -> pa.RecordBatch:
    frames = _fetch_frames(folder, entries)
    payloads = [
        frame[LENGTH_BYTES + CHECKSUM_BYTES : -CHECKSUM_BYTES] for frame in frames
    ]
    for row, (actual, expected) in enumerate(
        zip(frames, frame_records(payloads, checksum))
    ):
        if actual != expected:
            file = entries["file"][row]
            offset = entries["offset"][row]
            raise ValueError(f"corrupt record at byte {offset} of {folder}/{file}")
    doc_ids, ids = zip(*map(_deserialise, payloads))
    tokens = RaggedArray(
        lengths_to_offsets([len(row) for row in ids]), np.concatenate(ids, dtype="<u4")
    )
    records = {
        "record_no": entries["record_no"].to_numpy(),
        "doc_id": pa.array(doc_ids, pa.int64()),
        "start": entries["start"].to_numpy(),
        "n_tokens": tokens.lengths,
        "ids": tokens.to_binary(),
    }
    return pa.record_batch(records)


def _fetch_frames(folder: str, entries: pa.RecordBatch) -> list[bytes]:
    """Read each entry's frame, opening each file once and coalescing adjacent reads."""
    file_names = entries["file"].dictionary_encode()
    offsets = entries["offset"].to_numpy()
    lengths = entries["length"].to_numpy()
    frames = [b""] * len(entries)
    for code, file_name in enumerate(file_names.dictionary.to_pylist()):
        rows = np.flatnonzero(file_names.indices.to_numpy() == code)
        rows = rows[np.argsort(offsets[rows])]
        skipped_bytes = offsets[rows] - lengths_to_offsets(lengths[rows])[:-1]
        with open_file(f"{folder}/{file_name}") as file:
            for run in np.split(
                rows, np.flatnonzero(mark_run_starts(skipped_bytes))[1:]
            ):
                bounds = lengths_to_offsets(lengths[run]).tolist()
                data = file.read_at(bounds[-1], offsets[run[0]])
                for row, start, stop in zip(run, bounds, bounds[1:]):
                    frames[row] = data[start:stop]
    return frames
