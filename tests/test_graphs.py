"""Tests for graph algorithms on chains, cycles, hubs and random graphs."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loadwright.mappings.dependencies import find_migration_groups, assign_run_waves
from loadwright.mappings.lineage import trace_fields
from loadwright.operators import graphs
from loadwright.operators.graphs import connected_components, shortest_hops
from loadwright.scratch import stage
from tests.brute_force.mappings import shortest_path_lengths
from tests.support import assert_same_rows

USAGE_SCHEMA = "doc_id long, reads array<string>, writes array<string>"
RNG = random.Random(2)
GRAPHS = {
    "chain": [(i, i + 1) for i in range(70)],
    "cycle and hub": [(0, 1), (1, 2), (2, 0), (2, 2), *((9, i) for i in range(10, 90))],
    "sparse": [(RNG.randrange(150), RNG.randrange(150)) for _ in range(130)],
    "dense": [(RNG.randrange(550), RNG.randrange(550)) for _ in range(2500)],
}


@pytest.mark.parametrize("shape", GRAPHS)
def test_shortest_hops(frame, shape):
    expected = [
        (a, b, hops)
        for (a, b), hops in shortest_path_lengths(GRAPHS[shape]).items()
        if a != b
    ]
    assert_same_rows(shortest_hops(frame("src int, dst int", *GRAPHS[shape])), expected)


def test_shortest_hops_stages_each_pair_once(frame, monkeypatch, either_size):
    stages = []
    monkeypatch.setattr(
        graphs, "stage", lambda *a, **k: stages.append(stage(*a, **k)) or stages[-1]
    )
    edges = [(i, (i + 1) % 12) for i in range(12)] + [(0, 5), (20, 21)]
    expected = [
        (a, b, hops) for (a, b), hops in shortest_path_lengths(edges).items() if a != b
    ]
    assert_same_rows(shortest_hops(frame("src int, dst int", *edges)), expected)
    assert len(stages) > 3 and sum(staged.metrics["paths"] for staged in stages) == len(
        expected
    )


@pytest.mark.parametrize("shape", GRAPHS)
@pytest.mark.parametrize("partitions", [1, 16])
def test_connected_components(frame, shape, partitions):
    edges = [(a, b) for a, b in GRAPHS[shape] if a != b]
    reachable = defaultdict(set)
    components = defaultdict(list)
    for a, b in shortest_path_lengths([*edges, *(edge[::-1] for edge in edges)]):
        reachable[a].add(b)
    edges_df = frame("a long, b long", *GRAPHS[shape]).repartition(partitions)
    for node, component in connected_components(edges_df).collect():
        components[component].append(node)
    assert sum(map(len, components.values())) == len(reachable)
    assert all(
        set(nodes) == reachable[component] for component, nodes in components.items()
    )


def test_shared_tables_avoid_reader_writer_cross_product(spark):
    """Joining every reader to every writer would produce 400 million rows."""
    n = 20_000
    ids_df = spark.range(n)
    tables = F.array(F.lit("busy"), F.lit("busy too"), F.concat(F.lit("own "), "id"))
    empty_array = F.array().cast("array<string>")
    writers_df = ids_df.select(
        F.col("id").alias("doc_id"), empty_array.alias("reads"), tables.alias("writes")
    )
    usage_df = writers_df.union(ids_df.select(F.col("id") + n, tables, empty_array))

    waves_df = (
        assign_run_waves(usage_df).groupBy("n_predecessors", "wave", "blocked").count()
    )
    assert_same_rows(waves_df, [(0, 1, False, n), (n, 2, False, n)])
    assert_same_rows(
        find_migration_groups(usage_df).drop("doc_id").distinct(), [(0, 2 * n)]
    )


def test_long_dependency_chain_needs_few_staging_steps(frame, monkeypatch):
    calls = []
    monkeypatch.setattr(
        graphs, "stage", lambda *a, **k: calls.append(1) or stage(*a, **k)
    )
    chain = [
        (i, [f"t{i - 1}", f"t{i}", "t0", "calendar"], [f"t{i}"]) for i in range(2, 202)
    ]
    cycle = [(1000 + i, [f"r{i}"], [f"r{(i + 1) % 7}"]) for i in range(7)]
    waves_df = assign_run_waves(
        frame(USAGE_SCHEMA, *chain, *cycle, (2000, ["t201", "r3"], []))
    )
    expected = [(i, i - 1) for i in range(2, 202)] + [
        (i, None) for i in (*range(1000, 1007), 2000)
    ]
    assert_same_rows(waves_df.select("doc_id", "wave"), expected)
    assert len(calls) < 20


@pytest.mark.parametrize("backward_share", [0, 0.08])
def test_run_waves_match_naive_topological_levels(frame, backward_share):
    rng = random.Random(3)

    def sample_reads(i):
        limit = 60 if rng.random() < backward_share else i // 2 + (rng.random() < 0.3)
        return sorted(
            {str(rng.randint(-9, limit - 1)) for _ in range(rng.randrange(4))}
        )

    usage = [(i, sample_reads(i), [str(i // 2)]) for i in range(120)]
    upstream = {
        i: {j for j, _, w in usage if j != i and w[0] in reads} for i, reads, _ in usage
    }
    waves = {}
    for wave in range(1, len(usage)):
        waves |= {
            i: wave
            for i in upstream.keys() - waves.keys()
            if upstream[i] <= waves.keys()
        }
    expected = [(i, len(upstream[i]), waves.get(i), i not in waves) for i in upstream]
    assert_same_rows(assign_run_waves(frame(USAGE_SCHEMA, *usage)), expected)


def test_lineage_traverses_long_cycle(frame):
    template = (
        '<CONNECTOR FROMINSTANCE="n{}" FROMFIELD="f" TOINSTANCE="N{}" TOFIELD="F"/>'
    )
    cycle = "".join(template.format(i, (i + 1) % 1024) for i in range(1024))
    export = f'<M><SOURCE NAME="n0"/><TARGET NAME="n0"/><TARGET NAME="n700"/><TARGET/>{cycle}</M>'
    paths_df = trace_fields(frame("doc_id long, xml_text string", (1, export)))
    assert_same_rows(
        paths_df, [(1, "n0", "f", "n700", "f", 700), (1, "n0", "f", "n0", "f", 1024)]
    )
