"""Iterative graph algorithms on edge tables.

Each iteration is staged in shared scratch storage, which truncates lineage and lets the result be
reread after executor loss. None of the algorithms has a depth limit.
"""

from __future__ import annotations

from contextlib import ExitStack
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.operators.joins import join_tables, lookup_point
from loadwright.operators.skew import repartition_if_small
from loadwright.operators.stars import to_stars
from loadwright.scratch import StagedFrame, stage
from loadwright.sizes import fits_broadcast

# Budget per iteration: this many candidate paths per known path, plus a fixed allowance.
CANDIDATES_PER_PATH = 4
EXTRA_CANDIDATE_BUDGET = 20_000_000
# Lengths double indefinitely on a cycle, so they wrap at this value, which no real path reaches.
INFINITE_LENGTH = 2**61


def shortest_hops(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest hop counts over directed ``(src, dst)`` edges.

    Returns ``(src, dst, hops)`` for every reachable pair of distinct nodes.

    Once all distances up to d are known, longer paths are found by extending the frontier (paths
    of exactly d hops) with a known path. In a sparse graph, this doubles the search depth in each
    iteration. In a dense graph it would generate many duplicate pairs, so the stride is reduced,
    to a single hop if necessary. Each iteration stages only new pairs, so each is written once.
    """

    def stage_paths(paths: DataFrame, depth: int) -> StagedFrame:
        return stage(
            paths, paths=F.count("*"), longest=F.count_if(F.col("hops") == depth)
        )

    one_hop = (
        edges.where("src <> dst")
        .select("src", "dst")
        .distinct()
        .withColumn("hops", F.lit(1))
    )
    steps, depth = [stage_paths(one_hop, 1)], 1
    known_paths = steps[0].frame
    while n_frontier := steps[-1].metrics["longest"]:
        frontier = (
            steps[-1]
            .frame.where(F.col("hops") == depth)
            .selectExpr("src", "dst AS via")
        )
        suffixes = known_paths.selectExpr("src AS via", "dst", "hops")
        n_known = sum(step.metrics["paths"] for step in steps)
        budget = CANDIDATES_PER_PATH * n_known + EXTRA_CANDIDATE_BUDGET
        worst_case_fits = n_frontier * n_known <= budget
        stride = (
            depth
            if worst_case_fits
            else _max_stride_within_budget(frontier, suffixes, depth, budget)
        )
        extended_paths = (
            join_tables(
                repartition_if_small(suffixes.where(F.col("hops") <= stride)),
                frontier,
                ["via"],
            )
            .where("src <> dst")
            .groupBy("src", "dst")
            .agg((F.min("hops") + depth).alias("hops"))
        )
        depth += stride
        steps.append(
            stage_paths(
                extended_paths.join(
                    _prune_known_pairs(known_paths, frontier), ["src", "dst"], "anti"
                ),
                depth,
            )
        )
        reader = edges.sparkSession.read.schema(known_paths.schema)
        known_paths = reader.parquet(*(step.folder.path for step in steps))
    return known_paths


def _prune_known_pairs(known_paths: DataFrame, frontier: DataFrame) -> DataFrame:
    """Filter known pairs to the frontier's sources, if broadcastable, to reduce the shuffle."""
    sources = frontier.select("src")
    return (
        known_paths.join(F.broadcast(sources), "src", "semi")
        if fits_broadcast(sources)
        else known_paths
    )


def _max_stride_within_budget(
    frontier: DataFrame, suffixes: DataFrame, depth: int, budget: int
) -> int:
    """Return the largest suffix length that keeps the join size within budget (at least 1)."""
    in_counts = frontier.groupBy("via").agg(F.count("*").alias("arriving"))
    out_counts = suffixes.groupBy("via", "hops").agg(F.count("*").alias("leaving"))
    costs = (
        out_counts.join(in_counts, "via")
        .groupBy("hops")
        .agg(F.expr("sum(arriving * leaving)"))
    )
    for hops, cost in sorted(costs.collect()):
        budget -= cost
        if budget < 0:
            return max(1, hops - 1)
    return depth


def longest_paths(edges: DataFrame) -> DataFrame:
    """Compute the longest path to each ``dst`` over ``(src, dst, length)`` edges.

    Returns ``(node, length)``, with a null length for nodes on or downstream of a cycle. Edge
    lengths must be non-negative.

    Each edge is a lower bound: the distance to ``dst`` is at least ``floor``, and at least the
    distance to ``src`` plus ``length``. In each iteration, an edge with a resolved source becomes
    a constant bound, and an edge whose source depends on a single node is redirected to that node.
    This pointer jumping halves the length of each chain.
    """

    def stage_bounds(bounds: DataFrame) -> StagedFrame:
        max_bounds = bounds.groupBy("dst", "src").agg(F.max("length"), F.max("floor"))
        return stage(
            max_bounds.toDF("dst", "src", "length", "floor"), waiting=F.count("src")
        )

    current = stage_bounds(
        edges.selectExpr("dst", "src", "bigint(length)", "0L AS floor")
    )
    prev_unresolved = None
    while current.metrics["waiting"] not in (0, prev_unresolved):
        with current:
            prev_unresolved, current = current.metrics["waiting"], stage_bounds(
                _compress_paths(current.frame)
            )
    length = F.when(F.count("src") == 0, F.max("floor")).alias("length")
    return current.frame.groupBy(F.col("dst").alias("node")).agg(length)


def _compress_paths(bounds: DataFrame) -> DataFrame:
    """Replace each source that has at most one unresolved predecessor with its own bounds."""
    source_bounds = bounds.groupBy("dst").agg(
        F.expr("min(src) <=> max(src) AS is_simple"),
        F.min("src").alias("via"),
        F.max("length").alias("via_length"),
        F.max("floor").alias("via_floor"),
    )
    root_defaults = {"is_simple": True, "via_floor": 0}
    joined = lookup_point(
        bounds, source_bounds, {"src": "dst"}, defaults=root_defaults, unique_right=True
    )
    return joined.selectExpr(
        "dst",
        "if(is_simple, via, src) AS src",
        f"if(is_simple, (length + via_length) % {INFINITE_LENGTH}, length) AS length",
        f"greatest(floor, (length + via_floor) % {INFINITE_LENGTH}) AS floor",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for undirected ``(a, b)`` edges, ignoring self-loops.

    Each component is identified by one of its nodes. The algorithm uses randomised contraction:
    in each iteration, every node gets a hash priority and merges into the node with the lowest
    hash among itself and its neighbours. The graph shrinks by a constant factor on average, even
    along chains, so the number of iterations is logarithmic.
    """
    graph = edges.where("a <> b").select("a", "b")
    mappings: list[DataFrame] = []
    with ExitStack() as cleanup:
        for step in count():
            hashed_edges = graph.selectExpr(
                "a",
                f"xxhash64({step}, a) AS a_lot",
                "b",
                f"xxhash64({step}, b) AS b_lot",
            )
            star_edges = cleanup.enter_context(
                stage(
                    hashed_edges.mapInArrow(to_stars, hashed_edges.schema),
                    edges=F.count("*"),
                )
            )
            if mappings and not star_edges.metrics["edges"]:
                break
            mappings.append(stage(_find_min_neighbours(star_edges.frame)).frame)
            graph = _contract_edges(star_edges.frame, mappings[-1])

    # Later iterations have fewer nodes, so resolve in reverse order, joining each mapping once.
    resolved = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup_point(
            mapping,
            resolved,
            {"component": "node"},
            {"component": "final"},
            unique_right=True,
        )
        resolved = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return resolved


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    min_endpoint = F.expr(
        "least(struct(a_lot AS lot, a AS node), struct(b_lot AS lot, b AS node))"
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("winner")
    )
    return candidates.groupBy("node").agg(F.min("winner")["node"].alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel endpoints with their components, dropping self-loops and duplicate edges."""
    relabelled = edges
    for endpoint in "ab":
        keys = {endpoint: "node"}
        values = {"component": f"new_{endpoint}"}
        relabelled = lookup_point(
            relabelled, mapping, keys, values, sample_from=edges, unique_right=True
        )
    endpoints = F.least("new_a", "new_b").alias("a"), F.greatest(
        "new_a", "new_b"
    ).alias("b")
    return relabelled.where("new_a <> new_b").select(*endpoints).distinct()
