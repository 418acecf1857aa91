"""Test token records against the underlying tokenizer and an independent byte-level reference."""

from __future__ import annotations

import os
import struct
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from loadwright.llm import tokenizing
from loadwright.llm.crc32c import Crc32c
from loadwright.llm.token_records import write_token_records
from loadwright.llm.tokenizing import TextEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, make_edge_case_documents, generate_text
from tests.support import assert_same_rows, setting

WORD_BPE, BYTE_BPE = (
    Path(os.environ["TOKENIZER_DIR"], name)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
)
CHECKSUM = Crc32c()


def reference_crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def masked(data: bytes) -> int:
    checksum = reference_crc32c(data)
    return ((checksum >> 15 | checksum << 17) + 0xA282EAD8) & 0xFFFFFFFF


def encode_texts(path, texts, end_id=2):
    tokenizer = Tokenizer.from_file(str(path))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def test_checksum_matches_published_test_vectors():
    assert CHECKSUM([b"123456789", b"", bytes(32)]).tolist() == [
        0xE3069283,
        0,
        0x8A9136AA,
    ]


@settings(deadline=None)
@given(st.lists(st.binary(max_size=300), max_size=5), st.integers(0, 3000))
def test_checksums_match_bitwise_reference(messages, length):
    messages.append(Random(length).randbytes(length))
    assert CHECKSUM.masked(messages).tolist() == list(map(masked, messages))


@pytest.mark.parametrize("path", [WORD_BPE, BYTE_BPE], ids=lambda path: path.stem)
def test_encoder_matches_tokenizer_regardless_of_cache_state(path, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 2000)
    encoder, rng = TextEncoder(path, 2), Random(0)
    fragments = [*"aB \n\t'.1é́  Σ語", "'s", "<|endoftext|>"]
    for marker_text in ("", "a~", "~ ~~"):
        texts = [text or "" for text in EDGE_CASE_TEXTS] + [
            generate_text(rng, 200),
            marker_text,
        ]
        texts += ["".join(rng.choices(fragments, k=12)) for _ in range(300)]
        assert [
            row.tolist() for row in encoder.encode(pa.array(texts))
        ] == encode_texts(path, texts)


def test_records_round_trip_in_id_order_across_files(spark, table, tmp_path):
    rng = Random(2)
    rows = make_edge_case_documents() + [
        (doc_id, generate_text(rng, 20)) for doc_id in range(90, 0, -1)
    ]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "10"):
        records = write_token_records(
            table(rows),
            str(tmp_path / "it's 5%"),
            TextEncoder(WORD_BPE, 2),
            file_bytes=2000,
        )
        actual = records.in_order().collect()
    doc_ids, texts = zip(*rows)
    assert_same_rows(
        [(r.doc_id, unpack_token_ids(r)) for r in actual],
        zip(doc_ids, encode_texts(WORD_BPE, texts)),
    )
    assert [r.doc_id for r in actual] == [
        *sorted(set(doc_ids) - {None}),
        2**40,
        2**40,
        None,
        None,
    ]
    assert [r.record_no for r in actual] == list(range(len(rows)))
    assert [r.start for r in actual] == list(
        accumulate((r.n_tokens for r in actual[:-1]), initial=0)
    )
    assert records.index.select("file").distinct().count() > 3

    shuffled = records.shuffled(seed=1).collect()
    assert shuffled == records.shuffled(seed=1).collect() != actual == sorted(shuffled)


@pytest.mark.parametrize("end_id, width", [(2, 2), (70_000, 4)])
def test_files_match_documented_binary_format(table, tmp_path, end_id, width):
    write_token_records(
        table([(7, "a cat")]), str(tmp_path / "out"), TextEncoder(WORD_BPE, end_id)
    )
    (token_ids,) = encode_texts(WORD_BPE, ["a cat"], end_id)
    payload = struct.pack("<qBB", 7, 1, width) + b"".join(
        x.to_bytes(width, "little") for x in token_ids
    )
    length = struct.pack("<Q", len(payload))
    (file,) = tmp_path.glob("out/data/*")
    parts = (
        length,
        struct.pack("<I", masked(length)),
        payload,
        struct.pack("<I", masked(payload)),
    )
    assert file.read_bytes() == b"".join(parts)


def test_reader_detects_corruption_and_ignores_orphan_files(table, tmp_path):
    encoder = TextEncoder(WORD_BPE, 2)
    records = write_token_records(table([(1, "a cat")]), str(tmp_path / "out"), encoder)
    (file,) = tmp_path.glob("out/data/*")
    original = file.read_bytes()
    file.with_name("part-0000000-00000-of-a-lost-task.tfrecord").write_bytes(original)
    assert records.in_order().count() == 1
    # Simulate corruption with a flipped payload bit and a truncated file.
    for corrupted in (
        original[:22] + bytes([original[22] ^ 1]) + original[23:],
        original[:-1],
    ):
        file.write_bytes(corrupted)
        with pytest.raises(PythonException, match="corrupt record at byte 0"):
            records.in_order().collect()


def test_empty_input_writes_no_records_and_existing_directory_is_rejected(
    table, tmp_path
):
    args = table([]), str(tmp_path / "out"), TextEncoder(WORD_BPE, 2)
    assert write_token_records(*args).in_order().collect() == []
    with pytest.raises(FileExistsError):
        write_token_records(*args)
