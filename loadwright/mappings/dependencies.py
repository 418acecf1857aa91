"""Dependencies between mappings, based on the tables that they read and write.

A table may have many readers and many writers. To avoid a many-to-many join between them,
mappings are always linked through the table rather than directly to each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.arrays import unnest
from loadwright.mappings.exports import non_empty_names, parse_well_formed_exports
from loadwright.operators import join_tables, union_by_name
from loadwright.operators.graphs import (
    connected_components,
    longest_paths,
    shortest_hops,
)
from loadwright.scratch import stage


def extract_table_usage(exports: DataFrame) -> DataFrame:
    """Return ``(doc_id, reads, writes)`` with each well-formed document's sorted, distinct tables."""

    def table_names(col_name: str) -> Column:
        return F.sort_array(F.array_distinct(non_empty_names(F.col(col_name))))

    return parse_well_formed_exports(exports, ["sources", "targets"]).select(
        "doc_id",
        table_names("sources").alias("reads"),
        table_names("targets").alias("writes"),
    )


def find_downstream_tables(usage: DataFrame) -> DataFrame:
    """Return every upstream/downstream table pair with its minimum hop count."""
    edges = usage.select(F.explode("reads").alias("src"), "writes").select(
        "src", F.explode("writes").alias("dst")
    )
    return shortest_hops(edges).toDF("upstream_table", "downstream_table", "hops")


def find_migration_groups(usage: DataFrame) -> DataFrame:
    """Group documents into connected components, linked by shared tables that have a writer."""
    documents = stage(usage).frame
    anchors = (
        _explode_tables(documents, "writes")
        .groupBy("table")
        .agg(F.min("doc_id").alias("anchor"))
    )
    table_refs = _explode_tables(
        documents.withColumn("uses", F.array_union("reads", "writes")), "uses"
    )
    refs_with_anchor = join_tables(table_refs, anchors, ["table"], unique_right=True)
    edges = refs_with_anchor.selectExpr("doc_id AS a", "anchor AS b")

    components = connected_components(edges).withColumnRenamed("node", "doc_id")
    members = documents.join(components, "doc_id", "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    members = stage(members).frame
    groups = members.groupBy("component").agg(
        F.min("doc_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_tables(members, groups, ["component"], unique_right=True).drop(
        "component"
    )


def assign_run_waves(usage: DataFrame) -> DataFrame:
    """Assign each document an execution wave after all other documents that write its sources."""
    documents = stage(usage).frame
    waves = longest_paths(_build_dependency_edges(documents)).where(
        "node.kind = 'document'"
    )
    waves_and_counts = waves.selectExpr(
        "bigint(node.name) AS doc_id", "int(length) AS wave"
    ).unionByName(_partial_predecessor_counts(documents), allowMissingColumns=True)
    return waves_and_counts.groupBy("doc_id").agg(
        F.zeroifnull(F.sum("share")).alias("n_predecessors"),
        F.max("wave").alias("wave"),
        F.max("wave").isNull().alias("blocked"),
    )


def _explode_tables(
    documents: DataFrame, tables_col: str, *passthrough_cols: str
) -> DataFrame:
    return documents.select(
        "doc_id", *passthrough_cols, F.explode(tables_col).alias("table")
    )


def _count_writers(documents: DataFrame) -> DataFrame:
    return (
        _explode_tables(documents, "writes")
        .groupBy("table")
        .agg(F.count("*").alias("writers"))
    )


def _build_dependency_edges(documents: DataFrame) -> DataFrame:
    """Build ``(src, dst, length)`` edges where a document's wave is the longest path to it.

    Each table has two nodes to avoid self-dependencies: ``filled`` for documents that only write
    it, followed by ``updated`` for those that also read it. Multiple documents that update the
    same table depend on each other; a back edge to ``filled`` represents this cycle.
    """

    def node_expr(kind: str, name_col: str) -> str:
        return f"named_struct('kind', '{kind}', 'name', string({name_col}))"

    def build_edges(df: DataFrame, src: str, dst: str, length: int) -> DataFrame:
        return df.selectExpr(f"{src} AS src", f"{dst} AS dst", f"{length} AS length")

    document = node_expr("document", "doc_id")
    start = node_expr("start", "doc_id")
    filled = node_expr("filled", "table")
    updated = node_expr("updated", "table")
    reads = _explode_tables(documents, "reads", "writes")
    writes = _explode_tables(documents, "writes", "reads")
    updater_count = F.expr("count_if(array_contains(reads, table)) AS updaters")
    tables = writes.groupBy("table").agg(updater_count)
    return union_by_name(
        [
            build_edges(documents, start, document, 1),
            build_edges(
                reads,
                f"if(array_contains(writes, table), {filled}, {updated})",
                document,
                1,
            ),
            build_edges(
                writes,
                document,
                f"if(array_contains(reads, table), {updated}, {filled})",
                0,
            ),
            build_edges(tables, filled, updated, 0),
            build_edges(tables.where("updaters > 1"), updated, filled, 0),
        ]
    )


def _partial_predecessor_counts(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, share)`` rows that sum to each document's predecessor count.

    A predecessor is another document that writes one of its sources. Sources are sorted by
    descending writer count, and each contributes the writers not counted for an earlier source.
    That count depends only on the list prefix, so it is computed once per distinct prefix. Tables
    with the most writers come first, where there are few distinct prefixes, so their writers are
    processed a few times instead of once per reader.
    """
    reads = _explode_tables(documents, "reads")
    reads_with_counts = join_tables(
        reads, _count_writers(documents), ["table"], unique_right=True
    )
    sorted_sources = F.sort_array(
        F.collect_list(F.struct("writers", "table")), asc=False
    )
    sources_by_doc = reads_with_counts.groupBy("doc_id").agg(
        sorted_sources.alias("sources")
    )
    prefixes = unnest(sources_by_doc, "sources", "source", "place").select(
        "doc_id",
        "source.*",
        F.slice("sources.table", 1, F.col("place") - 1).alias("earlier"),
    )
    prefixes = stage(prefixes).frame
    first_counts = prefixes.where(F.size("earlier") == 0).select(
        "doc_id", F.col("writers").alias("share")
    )
    later_sources = prefixes.where(F.size("earlier") > 0).select(
        "doc_id", "table", "earlier"
    )

    writers = _explode_tables(documents, "writes", "writes").select("table", "writes")
    new_writer_counts = (
        join_tables(
            writers, later_sources.select("table", "earlier").distinct(), ["table"]
        )
        .where(~F.arrays_overlap("writes", "earlier"))
        .groupBy("table", "earlier")
        .agg(F.count("*").alias("share"))
    )
    later_counts = join_tables(
        later_sources, new_writer_counts, ["table", "earlier"], unique_right=True
    )
    self_corrections = documents.where(F.arrays_overlap("reads", "writes")).select(
        "doc_id", F.lit(-1)
    )
    return first_counts.union(later_counts.select("doc_id", "share")).union(
        self_corrections
    )
