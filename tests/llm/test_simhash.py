"""Test SimHash grouping against reference fingerprints and brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F

from loadwright.llm.hamming import find_spanning_edges
from loadwright.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import make_edge_case_documents, reference_tokenize, generate_text
from tests.support import assert_same_rows


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = reference_tokenize(text)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    set_bits = (
        i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << i for i in set_bits))


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def groups(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def group_near_duplicates(fingerprints, max_distance=4):
    return groups(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*pair) <= max_distance
        ),
    )


def flip_random_bits(rng: Random, value: int, n_bits: int) -> int:
    return to_signed_int64(
        value % 2**64 ^ sum(1 << i for i in rng.sample(range(64), n_bits))
    )


@pytest.fixture(scope="module")
def corpus():
    """Return fingerprinted edge cases, duplicates and a chain of edits with dissimilar endpoints."""
    rng = Random(5)
    words = generate_text(rng, 900).split()
    texts = [generate_text(rng, 30).upper()] * 40
    for position in range(0, 900, 30):
        words[position] = "edited"
        texts.append(" ".join(words))
    rows = make_edge_case_documents() + list(enumerate([*texts, texts[0].lower()]))
    return [(doc_id, text, reference_simhash(text)) for doc_id, text in rows]


def expected_groups(corpus):
    components = group_near_duplicates({fingerprint for *_, fingerprint in corpus})
    rows_with_id = sorted(
        ((i, fingerprint) for i, _, fingerprint in corpus if i is not None),
        reverse=True,
    )
    min_ids = {components[fingerprint]: i for i, fingerprint in rows_with_id}
    return [
        (i, fingerprint, min_ids.get(components[fingerprint]))
        for i, _, fingerprint in corpus
    ]


def test_groups_match_brute_force(table, corpus, either_size):
    expected = expected_groups(corpus)
    assert_same_rows(
        find_near_duplicate_groups(table([row[:2] for row in corpus])), expected
    )
    assert any(
        a[2] == b[2] and hamming_distance(a[1], b[1]) > 4
        for a, b in combinations(expected, 2)
    )


def test_deduplication_keeps_one_row_per_group(table, corpus):
    docs = table([row[:2] for row in corpus])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = {
        (i, fingerprint)
        for i, fingerprint, min_id in expected_groups(corpus)
        if i == min_id
    }
    assert_same_rows(
        [
            (row.doc_id, reference_simhash(row.text))
            for row in deduplicated_df.collect()
        ],
        expected,
    )


@pytest.mark.parametrize(
    "limit, bucket_rows", [(1, 256), (3, 9), (4, 256), (4, 8), (4, 1), (7, 9)]
)
def test_spanning_edges_preserve_connected_components(frame, limit, bucket_rows):
    rng = Random(limit)
    centres = [to_signed_int64(rng.getrandbits(64)) for _ in range(150)] + [0, -1]
    fingerprints = {
        *centres,
        *(flip_random_bits(rng, c, limit + i % 2) for i, c in enumerate(centres)),
    }
    fingerprints |= {
        flip_random_bits(rng, centres[0], rng.randint(1, 6)) for _ in range(200)
    }
    nodes = frame("fingerprint bigint", *zip(fingerprints))
    edges = find_spanning_edges(nodes, limit, bucket_rows).collect()
    assert groups(fingerprints, edges) == group_near_duplicates(fingerprints, limit)


def test_dense_cluster_is_not_expanded_into_all_pairs(frame):
    fingerprints = [
        to_signed_int64(1 << a | 1 << b) for a, b in combinations(range(64), 2)
    ]
    n_edges = find_spanning_edges(
        frame("fingerprint bigint", *zip(fingerprints)), 4
    ).count()
    assert len(fingerprints) - 1 <= n_edges < 10 * len(fingerprints)


@pytest.fixture
def linked_entries(spark, monkeypatch):
    """Capture the DataFrames passed to the edge-building tasks through mapInArrow."""
    df_class = type(spark.range(0))
    captured_dfs = []
    original_map_in_arrow = df_class.mapInArrow

    def spy_map_in_arrow(df, *args):
        captured_dfs.append(df)
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    return captured_dfs


def test_fingerprints_are_not_shuffled_once_per_signature(spark, linked_entries):
    find_spanning_edges(
        spark.range(500).select(F.xxhash64("id").alias("fingerprint")), 4
    )
    assert sum(df.count() for df in linked_entries) == 9 * 500


def test_skewed_bucket_is_split_without_replicating_other_buckets(
    frame, linked_entries, either_size
):
    rng = Random(8)
    fingerprints = {to_signed_int64(rng.getrandbits(64)) for _ in range(1000)}
    fingerprints |= {to_signed_int64(rng.getrandbits(20) << 44) for _ in range(30)}
    edges = find_spanning_edges(
        frame("fingerprint bigint", *zip(fingerprints)), 4, bucket_rows=8
    ).collect()
    assert groups(fingerprints, edges) == group_near_duplicates(fingerprints)
    assert sum(df.count() for df in linked_entries) < 20 * len(fingerprints)
    for df in linked_entries:
        assert df.groupBy(df.columns[:-1]).count().where("count >= 30").isEmpty()


def test_pair_with_single_shared_signature_is_connected(frame):
    rng, pairs = Random(3), []
    segments = [range(21), range(21, 42), range(42, 64)]
    for bit in range(64):
        other_bits = [
            i
            for segment in segments
            if bit not in segment
            for i in rng.sample(segment, 2)
        ]
        value = rng.getrandbits(64)
        pairs.append(
            (
                to_signed_int64(value),
                to_signed_int64(value ^ sum(1 << i for i in [bit, *other_bits])),
            )
        )
    fingerprints = {value for pair in pairs for value in pair}
    edges = find_spanning_edges(
        frame("fingerprint bigint", *zip(fingerprints)), 5
    ).collect()
    assert groups(fingerprints, edges) == groups(fingerprints, pairs)


def test_empty_table(table):
    assert find_near_duplicate_groups(table([])).collect() == []
    assert drop_near_duplicates(table([])).collect() == []
