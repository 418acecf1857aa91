"""Field lineage: which source fields reach which target fields, and over how many connectors.

Connectors never leave their document, and a document is one row. Searching each one with array
expressions takes no shuffle at all, where a join per hop would shuffle all connectors each time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.arrays import (
    bind_once,
    index_in_sorted,
    unnest,
    with_opaque_column,
)
from loadwright.mappings.exports import parse_well_formed_exports

# Joins an instance and a field into the name of a node. XML cannot hold this character.
SEPARATOR = "\0"


def trace_fields(exports: DataFrame) -> DataFrame:
    """One row per source field and target field that it reaches, with the fewest hops."""

    def paths_from(start: Column) -> Column:
        def path(visit: Column) -> Column:
            ends = F.get("nodes", start).alias("source"), F.get(
                "nodes", visit.node
            ).alias("target")
            return F.struct(*ends, visit.hops.alias("hops"))

        visits = _breadth_first_search(F.col("successors"), start)
        return F.transform(
            F.filter(visits, lambda visit: F.get("is_target", visit.node)), path
        )

    starts = F.array_compact(
        F.transform(_belongs_to("sources"), lambda holds, i: F.when(holds, i))
    )
    graphs = _build_indexed_graphs(
        parse_well_formed_exports(exports, ["sources", "targets", "connectors"])
    )
    paths = unnest(
        graphs, F.flatten(F.transform(starts, paths_from)), "path", "path_pos"
    )
    names = [
        F.substring_index(f"path.{end}", SEPARATOR, side).alias(f"{end}_{part}")
        for end in ("source", "target")
        for part, side in (("table", 1), ("field", -1))
    ]
    return paths.select("doc_id", *names, "path.hops")


def _build_indexed_graphs(documents: DataFrame) -> DataFrame:
    """Add the sorted ``nodes``, and for each of them ``is_target`` and its ``successors``."""

    def node(edge: Column, end: str) -> Column:
        name = F.concat(edge[f"{end}_instance"], F.lit(SEPARATOR), edge[f"{end}_field"])
        return F.lower(name).alias(end)

    def successors(first: Column) -> Column:
        following = F.get("bounds", index_in_sorted(F.col("bounds"), first) + 1)
        return F.coalesce(F.slice("arrivals", first + 1, following - first), F.array())

    links = F.transform(
        "connectors", lambda edge: F.struct(node(edge, "from"), node(edge, "to"))
    )
    complete = F.filter(
        links, lambda link: link["from"].isNotNull() & link["to"].isNotNull()
    )
    steps = {
        "links": F.sort_array(complete),
        "departures": F.col("links.from"),
        "nodes": F.sort_array(F.array_union("departures", "links.to")),
        "arrivals": F.transform(
            "links.to", lambda name: index_in_sorted(F.col("nodes"), name)
        ),
        "firsts": F.transform(
            "nodes", lambda name: index_in_sorted(F.col("departures"), name)
        ),
        "bounds": F.array_append(F.array_compact("firsts"), F.size("links")),
        "successors": F.transform("firsts", successors),
        "is_target": _belongs_to("targets"),
    }
    for name, value in steps.items():
        documents = with_opaque_column(documents, name, value)
    return documents


def _belongs_to(tables: str) -> Column:
    """For each node, whether its instance is one of the tables."""

    def among(names: Column) -> Column:
        instances = F.transform(
            "nodes", lambda name: F.substring_index(name, SEPARATOR, 1)
        )
        return F.transform(
            instances, lambda instance: F.array_contains(names, instance)
        )

    return bind_once(F.transform(f"{tables}.name", lambda name: F.lower(name)), among)


def _breadth_first_search(successors: Column, start: Column) -> Column:
    """``(node, hops)`` for all nodes that are one or more steps from the start.

    Expressions have no open-ended loop. The steps are therefore taken in runs of 1, 2, 4 and so
    on, which are skipped once the frontier is empty and together outnumber the nodes.
    """

    def state(frontier: Column, hops: Column, visits: Column) -> Column:
        return F.struct(
            frontier.alias("frontier"), hops.alias("hops"), visits.alias("visits")
        )

    def step(before: Column, _: Column) -> Column:
        def reach(new: Column) -> Column:
            hops = before.hops + 1
            visits = F.transform(
                new, lambda node: F.struct(node.alias("node"), hops.alias("hops"))
            )
            return state(new, hops, F.concat(before.visits, visits))

        onward = F.flatten(
            F.transform(before.frontier, lambda node: F.get(successors, node))
        )
        return bind_once(F.array_except(onward, before.visits.node), reach)

    def run(before: Column, power: Column) -> Column:
        steps = F.sequence(F.lit(1), F.call_function("shiftleft", F.lit(1), power))
        is_over = F.size(before.frontier) == 0
        return F.when(is_over, before).otherwise(F.aggregate(steps, before, step))

    nothing = F.array().cast("array<struct<node: int, hops: int>>")
    powers = F.sequence(F.lit(0), F.floor(F.log2(F.size(successors))).cast("int"))
    return F.aggregate(powers, state(F.array(start), F.lit(0), nothing), run).visits
