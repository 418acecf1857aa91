"""Test sharded HNSW search against brute-force nearest-neighbour search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from loadwright.llm.hnsw import NO_LINK, HnswGraph
from loadwright.llm.neighbours import (
    BEAM_WIDTH,
    GraphSettings,
    build_index,
    tune_beam_width,
    measure_recall,
    search_index,
)
from loadwright.scratch import stage
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(queries, rows, k=10):
    for query_id, query in queries:
        candidates = [
            (i, vector)
            for i, vector in rows
            if i != query_id and len(vector) == len(query)
        ]
        nearest = sorted((math.dist(query, vector), i) for i, vector in candidates)[:k]
        yield from (
            (query_id, rank, i, score) for rank, (score, i) in enumerate(nearest, 1)
        )


def test_upper_layers_are_sparser_and_links_stay_within_layer():
    graph = HnswGraph.build(
        np.random.default_rng(0).normal(size=(1500, 8)), 4, 32, seed=0
    )
    levels = graph.levels
    assert 300 < (levels >= 1).sum() < 450 and levels.max() >= 3
    for node, row in enumerate(graph.links):
        for layer, slots in enumerate(np.split(row, range(9, len(row), 4))):
            neighbours = slots[slots != NO_LINK]
            assert node not in neighbours and (levels[neighbours] >= layer).all()


@pytest.mark.parametrize("spread", [0, 20], ids=["uniform", "clustered"])
def test_recall_is_high_when_shard_size_far_exceeds_beam_width(table, spread):
    rng = np.random.default_rng(1)
    centres = spread * rng.normal(size=(30, 32))
    rows = list(
        enumerate((rng.choice(centres, 4000) + rng.normal(size=(4000, 32))).tolist())
    )
    index = stage(
        build_index(table(rows, VECTORS_SCHEMA), settings=GraphSettings(min_shards=2))
    ).frame
    assert index.selectExpr("explode(ids)").distinct().count() == len(rows)

    queries = table(rows[::100], VECTORS_SCHEMA)
    neighbours_df = stage(search_index(index, queries, block_rows=15)).frame
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(rows[::100], rows)
    }
    recall = len(
        expected & {(row.query_id, row.vec_id) for row in neighbours_df.collect()}
    ) / len(expected)
    assert measure_recall(index, queries, neighbours_df) == pytest.approx(recall)
    assert recall >= 0.97


def test_beam_width_tuning_reaches_target_recall_on_sparse_graph(table):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(2000, 64)).tolist()))
    sparse_settings = GraphSettings(degree=4, min_shards=1)
    index = stage(
        build_index(table(rows, VECTORS_SCHEMA), settings=sparse_settings)
    ).frame
    queries = table(rows[::20], VECTORS_SCHEMA)
    assert (
        measure_recall(index, queries, search_index(index, queries, beam_width=60))
        < 0.9
    )

    beam = tune_beam_width(index, queries, min_width=60, max_probes=40)
    assert 60 < beam.width < len(rows) and beam.recall >= 0.95
    assert (
        measure_recall(index, queries, search_index(index, queries, 10, beam.width))
        >= 0.9
    )


def test_search_handles_ties_duplicates_and_invalid_vectors(table):
    grid = [(10 * x + y, [float(x), float(y)]) for x in range(1, 6) for y in range(5)]
    duplicates = [(i, [3.0, 3.0]) for i in range(1000, 1600)]
    valid_rows = [
        *grid,
        *duplicates,
        (-1, [1e30, 1.0]),
        (2**40, [1.0, 2.0, 3.0]),
        (7, [1.0, 2.0, 4.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    invalid_rows = [*enumerate(invalid_vectors, 2000), (None, [1.0, 1.0])]
    index = stage(
        build_index(table(valid_rows + invalid_rows + grid, VECTORS_SCHEMA))
    ).frame
    queries = [*grid, *duplicates[::200], *valid_rows[-3:]]
    neighbours_df = search_index(
        index, table(queries + invalid_rows + grid, VECTORS_SCHEMA)
    )
    assert_same_rows(neighbours_df, brute_force_knn(queries, valid_rows))


def test_empty_tables(table):
    one_row_df = table([(1, [1.0])], VECTORS_SCHEMA)
    empty_df = table([], VECTORS_SCHEMA)
    for vectors, queries in (
        (empty_df, one_row_df),
        (one_row_df, empty_df),
        (one_row_df, one_row_df),
    ):
        index = stage(build_index(vectors)).frame
        assert tune_beam_width(index, queries) == (BEAM_WIDTH, 1)
        assert search_index(index, queries).collect() == []
