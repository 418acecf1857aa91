"""Test spaced-seed search against a brute-force comparison of all alignments."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import pytest

from loadwright.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_overlaps,
)
from loadwright.llm.spaced_seeds import OverlapRule
from tests.llm.corpus import make_edge_case_documents, generate_text
from tests.support import assert_same_rows, physical_plan

BENCHMARK_SCHEMA = "item_id bigint, text string"
PASSAGE = [f"q{i}" for i in range(30)]


def replace_words(words, positions):
    return " ".join("other" if i in positions else word for i, word in enumerate(words))


def overlaps(doc: list[str], item: list[str]) -> bool:
    return any(
        sum(a != b for a, b in zip(doc[i : i + 13], item[j : j + 13])) <= 3
        for i in range(len(doc) - 12)
        for j in range(len(item) - 12)
    )


def test_detects_overlap_with_allowed_substitutions_at_any_position(table):
    position_sets = [*combinations(range(13), 3), *combinations(range(13), 4)]
    docs = [
        (i, f"a b {replace_words(PASSAGE[5:18], positions)} c")
        for i, positions in enumerate(position_sets)
    ]
    report_df = build_contamination_report(
        table(docs), table([(1, " ".join(PASSAGE))], BENCHMARK_SCHEMA)
    )
    expected = [(i, len(positions) == 3) for i, positions in enumerate(position_sets)]
    assert_same_rows(report_df.select("doc_id", "contaminated"), expected)


def test_pairs_match_brute_force_with_frequent_seed_collisions(table, either_size):
    rng = Random(6)
    docs, items = (
        [rng.choices("abc", k=n) for _ in range(k)] for n, k in ((40, 60), (20, 8))
    )
    overlaps_df = find_overlaps(
        table(list(enumerate(map(" ".join, docs)))),
        table(list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA),
    )
    expected = [
        (i, j)
        for i, doc in enumerate(docs)
        for j, item in enumerate(items)
        if overlaps(doc, item)
    ]
    assert 20 < len(expected) < 400
    assert_same_rows(overlaps_df.select("doc_id", "item_id").distinct(), expected)


def test_locates_overlaps_in_edge_case_inputs(table):
    noisy_passage = " | ".join(f"{word.upper()}!!" for word in PASSAGE)
    contaminated_rows = [
        (1, f"{generate_text(Random(7), 20_000)} {replace_words(PASSAGE, {10, 20})}"),
        (2, noisy_passage),
        (2, noisy_passage),
        (None, "so " + " ".join(PASSAGE[15:])),
        (2**40, "it is s1 s2 s3 s4 s5 s6 s7 s8."),
    ]
    clean_rows = [
        (3, " ".join(PASSAGE[:9]) + " and then four more"),
        (4, "s1 s2 s3 s4 s5 s6 s7 other, t1 t2 t3 t4 t5 t6 t7"),
        *make_edge_case_documents(),
    ]
    items = [(1, " ".join(PASSAGE))] * 2 + [(None, "s1 s2 s3 s4 s5 s6 s7 s8")]
    items = table(
        [*items, (3, "t1 t2 t3 t4 t5 t6 t7"), (4, None), (5, "")], BENCHMARK_SCHEMA
    )
    docs_df = table(contaminated_rows + clean_rows)
    assert_same_rows(
        find_overlaps(docs_df, items),
        [
            (1, 1, 20_000, 0, 30, 2),
            (2, 1, 0, 0, 30, 0),
            (None, 1, 1, 15, 15, 0),
            (2**40, None, 2, 0, 8, 0),
        ],
    )
    clean_df = drop_contaminated(docs_df, items)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_skewed_benchmark_item_is_split_across_tasks(table, no_broadcast):
    docs = [(i, f"{'so ' * (i % 7)}{' '.join(PASSAGE[:14])}") for i in range(3000)]
    overlaps_df = find_overlaps(
        table(docs), table([(1, " ".join(PASSAGE))], BENCHMARK_SCHEMA)
    )
    assert re.search(
        r"hashpartitioning\(item#\d+, [^\n]*_left_lane", physical_plan(overlaps_df)
    )
    assert_same_rows(overlaps_df, [(i, 1, i % 7, 0, 14, 0) for i in range(3000)])


def test_empty_tables(table):
    rows = [(1, " ".join(PASSAGE))]
    assert_same_rows(
        build_contamination_report(table(rows), table([], BENCHMARK_SCHEMA)),
        [(1, False, 0, 0)],
    )
    assert drop_contaminated(table([]), table(rows, BENCHMARK_SCHEMA)).collect() == []


def test_rejects_lossy_or_malformed_masks():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapRule(masks=("11111",))
    with pytest.raises(ValueError, match="zeros"):
        OverlapRule(masks=("1x1",))
