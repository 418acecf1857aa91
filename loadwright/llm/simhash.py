"""Near-duplicate document detection by Hamming distance between SimHash fingerprints."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.hamming import find_spanning_edges
from loadwright.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from loadwright.llm.rows import select_one_per_key, row_key, exclude_keys
from loadwright.llm.texts import map_texts, split_words
from loadwright.operators.graphs import connected_components
from loadwright.operators.joins import lookup_point
from loadwright.operators.skew import repartition_if_small
from loadwright.scratch import stage

HASH_SEED = 42
SLICE_BYTES = 1 << 20
SHINGLES_PER_BATCH = 1 << 18


def simhash(text_column: str = "text", shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text, as a signed integer.

    Text is split on ASCII whitespace and ASCII letters are lowercased. Every shingle counts,
    including duplicates, and a text shorter than ``shingle_words`` is a single shingle. A bit is
    set if it is set in more than half of the shingles' XXH64 hashes. Null texts and texts with no
    words hash to zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_texts(
        partial(_compute_fingerprints, shingle_words),
        "bigint",
        text_column,
        SLICE_BYTES,
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Group near-duplicates and return ``(doc_id, fingerprint, component_id)`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are connected, with no false negatives.
    ``component_id`` is the minimum id in the connected component, and is null only if all its ids
    are null. Texts with no words form one group, duplicate rows are preserved, empty input produces
    empty output, and other columns are ignored.
    """
    grouped_df = _with_representative_keys(
        docs, id_column, text_column, shingle_words, max_distance
    )
    return grouped_df.selectExpr(
        "key.id AS doc_id", "fingerprint", "leader.id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_near_duplicate_groups` group.

    The row with the minimum id is kept. Ties are broken deterministically by row values.
    """
    grouped_df = _with_representative_keys(
        docs, id_column, text_column, shingle_words, max_distance
    )
    key_counts_df = grouped_df.groupBy("key", F.expr("key = leader AS leads")).count()
    duplicates = stage(
        key_counts_df.where("NOT leads OR count > 1"),
        repeated_leaders=F.count_if("leads"),
    )
    key = row_key(id_column, text_column)
    deduplicated_df = exclude_keys(docs, key, duplicates.frame)
    if duplicates.metrics["repeated_leaders"]:
        return deduplicated_df.union(
            select_one_per_key(docs, key, duplicates.frame.where("leads"))
        )
    return deduplicated_df


def _with_representative_keys(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    """Return each row's key and fingerprint, along with the minimum key in its group.

    Rows with identical fingerprints share one graph node.
    """
    fingerprints_df = repartition_if_small(docs).select(
        row_key(id_column, text_column).alias("key"),
        simhash(text_column, shingle_words).alias("fingerprint"),
    )
    fingerprints_df = stage(fingerprints_df).frame
    nodes_df = stage(
        fingerprints_df.groupBy("fingerprint").agg(F.min("key").alias("least"))
    ).frame

    # Materialise the edges first: two Python steps in one task would use two workers' memory.
    with stage(
        find_spanning_edges(nodes_df.select("fingerprint"), max_distance)
    ) as edges:
        components_df = connected_components(edges.frame).withColumnRenamed(
            "node", "fingerprint"
        )
    members_df = nodes_df.join(components_df, "fingerprint")
    min_keys_df = members_df.groupBy("component").agg(F.min("least").alias("first"))
    connected_df = lookup_point(
        components_df, min_keys_df, ["component"], unique_right=True
    )
    representatives_df = nodes_df.join(connected_df, "fingerprint", "left").select(
        "fingerprint", F.coalesce("first", "least").alias("leader")
    )
    return lookup_point(
        fingerprints_df, representatives_df, ["fingerprint"], unique_right=True
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    word_offsets, words = split_words(pc.ascii_lower(texts))
    # Append a space to every word so each shingle is a contiguous slice of one byte buffer.
    delimited = pc.binary_join_element_wise(words.cast(pa.binary()), b"", b" ")
    delimited = RaggedArray.from_binary(delimited)
    data = delimited.values.tobytes()
    digest = xxhash.xxh64_intdigest

    n_words = np.diff(word_offsets)
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    shingles = RaggedArray(
        lengths_to_offsets(n_shingles), concat_ranges(word_offsets[:-1], n_shingles)
    )
    shingle_rows = shingles.owners()

    byte_to_bits = np.arange(256)[:, None] >> np.arange(8) & 1
    bit_counts = np.zeros((len(texts), 8, 8))
    for offset in range(0, len(shingle_rows), SHINGLES_PER_BATCH):
        first_words, rows = (
            x[offset : offset + SHINGLES_PER_BATCH]
            for x in (shingles.values, shingle_rows)
        )
        starts, stops = (
            delimited.offsets[first_words],
            delimited.offsets[first_words + widths[rows]] - 1,
        )
        hashes = [
            digest(data[start:stop], HASH_SEED)
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        for byte_index, byte_values in enumerate(
            np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8).T
        ):
            byte_counts = np.bincount(
                rows * 256 + byte_values, minlength=len(texts) * 256
            )
            bit_counts[:, byte_index] += byte_counts.reshape(
                -1, 256
            ) @ byte_to_bits.astype(float)
    majority = 2 * bit_counts.reshape(-1, 64) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )
