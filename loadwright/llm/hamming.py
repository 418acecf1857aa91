"""Link 64-bit fingerprints within a Hamming distance using deletion-variant signatures.

If two fingerprints differ in at most ``d`` bits, one of ``d // 2 + 1`` segments differs in at most
one bit. Each segment is therefore indexed once per single-bit wildcard position, and near-duplicate
fingerprints share at least one of these 64 signatures. The segments are almost twice as long as
exact matching would allow, which produces far fewer false-positive candidates.

Equal signatures also share a stem: the segment with the wildcard's whole block of bits masked out.
Each fingerprint is thus shuffled once per stem, and signatures are generated after the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.ragged import mark_run_starts
from loadwright.scratch import stage

FINGERPRINT_BITS = 64
BLOCK_BITS = 8
# ``wildcards`` is a bitmask: a whole block for a stem, or one bit for a single signature.
SIGNATURE_COLUMNS = ("wildcards", "signature")
BUCKET_COLUMNS = (*SIGNATURE_COLUMNS, "piece", "tile")
ROWS_PER_BATCH = 200_000
# Each stem expands to several signatures, so it needs more memory to process.
STEMS_PER_BATCH = 80_000


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int = 256
) -> DataFrame:
    """Return edges ``(a, b)`` spanning the near-duplicate clusters of distinct ``fingerprint`` values.

    The edges form the same connected components as all pairs within ``max_distance`` would.
    Candidates are found by sorting on signature, then verified by exact Hamming distance. Edges
    between already connected fingerprints are skipped, so a dense cluster yields about one edge
    per member. Buckets are limited to roughly twice ``bucket_rows`` without losing any pair:
    skewed signatures are extended, and buckets that remain oversized are tiled. A stem with a
    skewed signature is shuffled by signature instead. Every other stem has at most ``bucket_rows``
    rows per value of its block, regardless of the number of fingerprints.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"the distance must lie between 0 and {FINGERPRINT_BITS - 1}")
    segments = fingerprints.select(
        "fingerprint", F.inline(_build_segments(max_distance // 2 + 1))
    )
    segments = segments.withColumn("value", F.expr("fingerprint & mask"))
    stems = _explode_stems(segments)

    # A signature matches two segment values, so only a frequent value can cause skew.
    value_counts = segments.groupBy("low", "high", "value").count()
    hot_values = stage(value_counts.where(F.col("count") > bucket_rows), n=F.count("*"))
    if not hot_values.metrics["n"]:
        return _find_edges_by_key(
            stems, SIGNATURE_COLUMNS, max_distance, STEMS_PER_BATCH
        )

    skewed_stems = stage(
        _explode_stems(hot_values.frame).select(*SIGNATURE_COLUMNS).distinct()
    ).frame
    skewed_keys = stage(
        _explode_signatures(_explode_stems(hot_values.frame))
        .select(*SIGNATURE_COLUMNS)
        .distinct()
    ).frame
    entries = _explode_signatures(
        stems.join(skewed_stems, list(SIGNATURE_COLUMNS), "semi")
    )
    entries = _extend_skewed_signatures(entries, skewed_keys, max_distance + 1)
    bucket_sizes = (
        entries.where("piece > 0").groupBy(*SIGNATURE_COLUMNS, "piece").count()
    )
    oversized_buckets = stage(
        bucket_sizes.where(F.col("count") > 2 * bucket_rows)
    ).frame
    entries = _tile_buckets(
        entries.join(oversized_buckets, [*SIGNATURE_COLUMNS, "piece"], "left"),
        bucket_rows,
    )
    unskewed_stems = stems.join(skewed_stems, list(SIGNATURE_COLUMNS), "anti")
    unskewed_edges = _find_edges_by_key(
        unskewed_stems, SIGNATURE_COLUMNS, max_distance, STEMS_PER_BATCH
    )
    return unskewed_edges.union(
        _find_edges_by_key(entries, BUCKET_COLUMNS, max_distance, ROWS_PER_BATCH)
    )


def _find_edges_by_key(
    entries: DataFrame, keys: Sequence[str], max_distance: int, at_once: int
) -> DataFrame:
    """Repartition and sort entries by ``keys``, then link the near duplicates in each group."""
    groups = entries.select(*keys, "fingerprint").repartition(*keys)
    groups = groups.sortWithinPartitions(F.xxhash64(*keys), *keys)
    return groups.mapInArrow(
        partial(_link_sorted_groups, max_distance, at_once), "a bigint, b bigint"
    )


def _build_mask_literal(bits: range) -> str:
    """Return a SQL bigint literal with the given bits set."""
    return f"{np.uint64(sum(1 << bit for bit in bits)).astype(np.int64)}L"


def _build_segments(n_segments: int) -> Column:
    """Build an array of ``(low, high, mask)`` structs for segments of roughly equal length."""

    def format_segment(low: int, end: int) -> str:
        return f"struct({low} AS low, {end - 1} AS high, {_build_mask_literal(range(low, end))} AS mask)"

    bounds = [FINGERPRINT_BITS * i // n_segments for i in range(n_segments + 1)]
    return F.expr(f"array({', '.join(map(format_segment, bounds, bounds[1:]))})")


def _explode_stems(segments: DataFrame) -> DataFrame:
    """Explode each segment into one row per block, masking bits ``first`` through ``last``."""
    blocks = segments.withColumn(
        "first", F.expr(f"explode(sequence(low, high, {BLOCK_BITS}))")
    )
    blocks = blocks.withColumn("last", F.expr(f"least(first + {BLOCK_BITS - 1}, high)"))
    return _mask_wildcards(
        blocks, "shiftleft(shiftleft(1L, last - first + 1) - 1, first)"
    )


def _explode_signatures(stems: DataFrame) -> DataFrame:
    """Explode each stem into one row per signature."""
    positions = stems.withColumn("position", F.expr("explode(sequence(first, last))"))
    return _mask_wildcards(positions, "shiftleft(1L, position)")


def _mask_wildcards(segments: DataFrame, wildcards_expr: str) -> DataFrame:
    masked = segments.withColumn("wildcards", F.expr(wildcards_expr))
    return masked.withColumn("signature", F.expr("value & ~wildcards"))


def _extend_skewed_signatures(
    entries: DataFrame, skewed_keys: DataFrame, n_pieces: int
) -> DataFrame:
    """Index each entry of a skewed signature once per piece of the bits outside its segment.

    There are more pieces than differing bits, so near duplicates match on at least one piece. This
    separates random collisions, which affect every signature at billions of documents.
    """
    piece_masks = ", ".join(
        _build_mask_literal(range(first, FINGERPRINT_BITS, n_pieces))
        for first in range(n_pieces)
    )
    return (
        entries.join(
            skewed_keys.withColumn("is_crowded", F.lit(True)),
            list(SIGNATURE_COLUMNS),
            "left",
        )
        .withColumn(
            "piece",
            F.expr(f"explode(if(is_crowded, sequence(1, {n_pieces}), array(0)))"),
        )
        .withColumn(
            "further", F.expr(f"fingerprint & ~mask & array(0L, {piece_masks})[piece]")
        )
        .withColumn("signature", F.expr("signature | further"))
    )


def _tile_buckets(entries: DataFrame, rows_per_salt: int) -> DataFrame:
    """Salt each bucket of ``count`` entries and replicate rows so every pair of salts shares a tile."""
    n_salts = F.coalesce(F.ceil(F.col("count") / rows_per_salt), F.lit(1))
    salted = entries.withColumn("lanes", n_salts).selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), lanes) AS own",
        "explode(sequence(0L, lanes - 1)) AS other",
    )
    return salted.withColumn(
        "tile", F.expr("least(own, other) * lanes + greatest(own, other)")
    )


def _link_sorted_groups(
    max_distance: int, at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges from sorted batches, buffering the last group until it is known to be complete."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= at_once:
            entries = pa.concat_batches(pending)
            last_group_start = np.flatnonzero(_find_group_starts(entries))[-1]
            yield _build_spanning_forest(entries[:last_group_start], max_distance)
            pending = [entries[last_group_start:]]
    if pending:
        yield _build_spanning_forest(pa.concat_batches(pending), max_distance)


def _find_group_starts(entries: pa.RecordBatch) -> np.ndarray:
    return mark_run_starts(
        *(key.to_numpy() for key in entries.drop_columns("fingerprint").columns)
    )


def _build_spanning_forest(
    entries: pa.RecordBatch, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs within each bucket and link every non-root node to its component's root."""
    group_ids = np.cumsum(_find_group_starts(entries), dtype=np.int32)
    has_candidates = np.bincount(group_ids)[group_ids] > 1
    fingerprints, wildcards = (
        entries[name].to_numpy()[has_candidates]
        for name in ("fingerprint", "wildcards")
    )
    unique_fingerprints, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(unique_fingerprints))
    for members, bucket_ids in _iter_buckets(
        group_ids[has_candidates], wildcards, fingerprints
    ):
        bucket_ids = np.append(bucket_ids, np.int32(-1))
        values = fingerprints[members]
        left = np.arange(len(members))
        for offset in count(1):
            left = left[bucket_ids[left] == bucket_ids[left + offset]]
            if not len(left):
                break
            distances = np.bitwise_count(
                (values[left] ^ values[left + offset]).view(np.uint64)
            )
            matches = left[distances <= max_distance]
            roots = _union_components(
                roots, nodes[members[matches]], nodes[members[matches + offset]]
            )
    leaves = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"a": unique_fingerprints[leaves], "b": unique_fingerprints[roots[leaves]]}
    )


def _iter_buckets(
    group_ids: np.ndarray, wildcards: np.ndarray, fingerprints: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each wildcard bit, yield the entry indices in signature order and their bucket IDs."""

    def bucket_by_signature(wildcard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        members = np.flatnonzero(wildcard)
        rest_of_block = fingerprints & wildcards & ~wildcard
        members = members[np.lexsort((rest_of_block[members], group_ids[members]))]
        starts = mark_run_starts(group_ids[members], rest_of_block[members])
        return members, np.cumsum(starts, dtype=np.int32)

    remaining_bits = wildcards
    while remaining_bits.any():
        # Isolate the lowest set bit, then clear it.
        yield bucket_by_signature(remaining_bits & -remaining_bits)
        remaining_bits = remaining_bits & (remaining_bits - 1)


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the components of each ``(a, b)`` pair with union-find and return every node's root."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a, b = a[is_disjoint], b[is_disjoint]
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
