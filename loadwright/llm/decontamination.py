"""Detect training documents that contain passages from test items, allowing word substitutions.

Both datasets are hashed with the same spaced seeds. A size-bounded Bloom filter drops nearly all
training seeds map-side, and the rest are joined to the test seeds. Each candidate alignment is
then verified word by word. Only candidate documents are shuffled.

Text is split on ASCII whitespace; words are lowercased and stripped of non-alphanumeric characters.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.ragged import RaggedArray, lengths_to_offsets
from loadwright.llm.rows import row_key, exclude_keys
from loadwright.llm.spaced_seeds import OverlapRule, BloomFilter
from loadwright.llm.tasks import CachedBroadcast
from loadwright.llm.texts import (
    dictionary_encode_words,
    map_texts,
    to_struct_array,
    make_arrow_udf,
    hash_words,
)
from loadwright.operators.joins import join_tables
from loadwright.operators.skew import repartition_if_small
from loadwright.scratch import stage

HASH_BYTES = 8
MIN_BLOOM_FILTER_CELLS = 1 << 17
MAX_BLOOM_FILTER_CELLS = 1 << 23
SLICE_BYTES = 2 << 20
_OVERLAP_FIELDS = ("start", "n_words", "n_substitutions")


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    rule: OverlapRule = OverlapRule(),
    doc_columns: tuple[str, str] = ("doc_id", "text"),
    item_columns: tuple[str, str] = ("item_id", "text"),
) -> DataFrame:
    """Return ``(doc_id, item_id, doc_start, item_start, n_words, n_substitutions)`` per overlap.

    ``doc_columns`` and ``item_columns`` name the ID and text columns; other columns are ignored.
    Positions are 0-based word offsets. Texts are searched in full, and null or empty texts never
    match. Duplicate rows count once, but distinct rows with the same ID or a null ID are treated
    separately. The result is empty if either input is empty.
    """
    overlaps = _compute_overlaps(docs, items, rule, doc_columns, item_columns)
    return overlaps.selectExpr("key.id AS doc_id", "item.id AS item_id", "*").drop(
        "key", "item"
    )


def build_contamination_report(
    docs: DataFrame,
    items: DataFrame,
    rule: OverlapRule = OverlapRule(),
    doc_columns: tuple[str, str] = ("doc_id", "text"),
    item_columns: tuple[str, str] = ("item_id", "text"),
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, longest_overlap)`` for each row of ``docs``.

    Aggregates the results of :func:`find_overlaps`. Both metrics are 0 for clean documents.
    """
    overlap_stats = (
        _compute_overlaps(docs, items, rule, doc_columns, item_columns)
        .groupBy("key")
        .agg(
            F.count_distinct("item").alias("n_items"), F.max("n_words").alias("longest")
        )
    )
    return (
        docs.select(row_key(*doc_columns).alias("key"))
        .join(overlap_stats, "key", "left")
        .selectExpr(
            "key.id AS doc_id",
            "n_items IS NOT NULL AS contaminated",
            "zeroifnull(n_items) AS n_items",
            "zeroifnull(longest) AS longest_overlap",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: OverlapRule = OverlapRule(),
    doc_columns: tuple[str, str] = ("doc_id", "text"),
    item_columns: tuple[str, str] = ("item_id", "text"),
) -> DataFrame:
    """Drop the documents matched by :func:`find_overlaps`, preserving all columns."""
    contaminated_keys = (
        _compute_overlaps(docs, items, rule, doc_columns, item_columns)
        .select("key")
        .distinct()
    )
    return exclude_keys(docs, row_key(*doc_columns), stage(contaminated_keys).frame)


def _compute_overlaps(
    docs: DataFrame,
    items: DataFrame,
    rule: OverlapRule,
    doc_columns: tuple[str, str],
    item_columns: tuple[str, str],
) -> DataFrame:
    staged_items = stage(
        _extract_seeds(items, item_columns, rule, None), seeds=F.sum(F.size("seeds"))
    )
    test_seeds = staged_items.frame.selectExpr(
        "key AS item", "n_words AS item_words", "inline(seeds) AS (seed, item_position)"
    )
    bloom_filter = CachedBroadcast(
        docs.sparkSession,
        _build_bloom_filter(test_seeds, staged_items.metrics["seeds"] or 0),
    )
    candidate_docs = stage(
        _extract_seeds(repartition_if_small(docs), doc_columns, rule, bloom_filter)
    ).frame

    candidate_seeds = candidate_docs.selectExpr("key", "n_words", "inline(seeds)")
    alignments = (
        join_tables(candidate_seeds, test_seeds, ["seed"])
        .selectExpr(
            "key", "item", "n_words", "item_words", "position - item_position AS shift"
        )
        .distinct()
        .selectExpr(
            "key",
            "item",
            "item_words",
            "greatest(shift, 0) AS doc_start",
            "greatest(-shift, 0) AS item_start",
            "least(n_words - doc_start, item_words - item_start) AS length",
        )
    )
    test_words = staged_items.frame.selectExpr("key AS item", "words")
    # The join key can be skewed: one test item may have leaked into much of the corpus.
    aligned = (
        join_tables(alignments, test_words, ["item"], unique_right=True)
        .withColumn("item_side", _slice_aligned_words("item_start"))
        .drop("words")
        .join(candidate_docs.select("key", "words"), "key")
        .withColumn("doc_side", _slice_aligned_words("doc_start"))
        .drop("words")
    )
    fields = ", ".join(f"{name}: bigint" for name in _OVERLAP_FIELDS)
    verify_udf = make_arrow_udf(
        partial(_verify_overlaps, rule), f"array<struct<{fields}>>"
    )
    verified = aligned.withColumn(
        "found", verify_udf("doc_side", "item_side", "item_words")
    )
    return verified.selectExpr("*", "inline(found)").selectExpr(
        "key",
        "item",
        "doc_start + start AS doc_start",
        "item_start + start AS item_start",
        "n_words",
        "n_substitutions",
    )


def _extract_seeds(
    texts: DataFrame,
    column_names: tuple[str, str],
    rule: OverlapRule,
    sieve: CachedBroadcast[BloomFilter] | None,
) -> DataFrame:
    """Return ``(key, n_words, words, seeds)`` for each distinct row with at least one seed."""
    hashed = map_texts(
        partial(_hash_texts, rule, sieve),
        "n_words bigint, words binary, seeds array<struct<seed: bigint, position: bigint>>",
        column_names[1],
        SLICE_BYTES,
    )
    hashed_df = texts.select(
        row_key(*column_names).alias("key"), hashed.alias("hashed")
    )
    return (
        hashed_df.select("key", "hashed.*")
        .where("size(seeds) > 0")
        .dropDuplicates(["key"])
    )


def _hash_texts(
    rule: OverlapRule, sieve: CachedBroadcast[BloomFilter] | None, texts: pa.Array
) -> pa.Array:
    word_ids, vocabulary = dictionary_encode_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary), r"[^\pL\pN]+", ""
    )
    is_word = pc.binary_length(normalized).to_numpy() > 0
    words = word_ids.where(is_word[word_ids.values]).mapped(hash_words(normalized))

    rows, positions, hashes = rule.seeds(words, sieve and sieve.value)
    seeds = RaggedArray(
        lengths_to_offsets(np.bincount(rows, minlength=len(words))), hashes
    )
    return to_struct_array(
        n_words=words.lengths,
        words=words.where(np.repeat(seeds.lengths > 0, words.lengths)).to_binary(),
        seeds=seeds.to_lists(to_struct_array(seed=hashes, position=positions)),
    )


def _build_bloom_filter(seeds: DataFrame, n_seeds: int) -> BloomFilter:
    n_cells = min(
        max(4 << n_seeds.bit_length(), MIN_BLOOM_FILTER_CELLS), MAX_BLOOM_FILTER_CELLS
    )
    cell_expr, *bit_exprs = (
        f"shiftrightunsigned(seed, {shift})" for shift in BloomFilter.shifts(n_cells)
    )
    mask_expr = " | ".join(f"shiftleft(1L, int({bit} & 63))" for bit in bit_exprs)
    cell_masks = (
        seeds.groupBy(F.expr(cell_expr)).agg(F.expr(f"bit_or({mask_expr})")).toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return BloomFilter(cells.view(np.uint64))


def _slice_aligned_words(start_column: str) -> Column:
    """Slice a row's word hashes to the aligned range."""
    return F.expr(
        f"substring(words, int({start_column} * {HASH_BYTES} + 1), int(length * {HASH_BYTES}))"
    )


def _verify_overlaps(
    rule: OverlapRule, doc_side: pa.Array, item_side: pa.Array, item_words: pa.Array
) -> pa.Array:
    doc_hashes, item_hashes = (
        RaggedArray.from_binary(side, "<u8") for side in (doc_side, item_side)
    )
    match_masks = RaggedArray(
        doc_hashes.offsets, doc_hashes.values == item_hashes.values
    )
    overlaps = list(map(rule.verify, match_masks, item_words.to_pylist()))
    return pa.array(
        overlaps, pa.list_(pa.struct(dict.fromkeys(_OVERLAP_FIELDS, pa.int64())))
    )
