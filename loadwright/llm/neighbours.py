"""Approximate nearest neighbour search by Euclidean distance, with one HNSW graph per shard.

Vectors are hash-partitioned, so shards are balanced however the vectors cluster. Each query block
is cogrouped with each shard in a group of bounded size, and the per-shard top results are merged
for each query.

Rows are dropped if the id is null, or if the vector is null, empty, all zeros or has a null or
non-finite component. Only vectors of the same dimension are compared. Rows are deduplicated, and
other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.functions.columns import column
from loadwright.llm.hnsw import HnswGraph, brute_force_search
from loadwright.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from loadwright.llm.rows import bounded_sample
from loadwright.scratch import stage
from loadwright.sizes import shuffle_partitions

INDEX_SCHEMA = (
    "dimension int, shard int, node bigint, degree bigint, "
    "ids array<bigint>, vector array<double>, links array<int>"
)
BEAM_WIDTH = 160
SEARCH_BLOCK_ROWS = 8192
SCAN_BLOCK_ROWS = 1024
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_COGROUP_KEYS = ("dimension", "shard", "block")

SearchFunction = Callable[[HnswGraph, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class GraphSettings:
    """HNSW graph construction and sharding parameters."""

    degree: int = 16
    n_candidates: int = 96
    shard_rows: int = 8192
    min_shards: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.degree < 2
            or min(self.n_candidates, self.shard_rows, self.min_shards) < 1
        ):
            raise ValueError(
                "the degree must be at least 2 and the other sizes at least 1"
            )


class BeamTuningResult(NamedTuple):
    """A beam width and the recall it achieved on a sample of the queries."""

    width: int
    recall: float


def build_index(
    vectors: DataFrame,
    vector_columns: tuple[str, str] = ("vec_id", "embedding"),
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Index all valid rows. The result has :data:`INDEX_SCHEMA`; materialise it before searching.

    ``links`` is each node's flattened adjacency list. Identical vectors in a shard share one node
    with multiple ``ids``, so duplicates cannot degrade the graph. Empty input gives an empty index.
    """
    valid_vectors = _filter_valid_vectors(vectors, vector_columns)
    n_shards = max(
        settings.min_shards, math.ceil(vectors.count() / settings.shard_rows)
    )

    def build_graph(shard: pa.Table) -> pa.Table:
        return _build_shard(shard, settings)

    sharded = valid_vectors.distinct().withColumn("shard", _hash_bucket(n_shards))
    n_partitions = min(n_shards, shuffle_partitions(vectors.sparkSession))
    by_shard = sharded.repartitionById(n_partitions, "shard").groupBy(
        "dimension", "shard"
    )
    return by_shard.applyInArrow(build_graph, INDEX_SCHEMA)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = BEAM_WIDTH,
    query_columns: tuple[str, str] = ("vec_id", "embedding"),
    block_rows: int = SEARCH_BLOCK_ROWS,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` approximate neighbours per query.

    The score is the exact distance in double precision. Ranks start at 1 and ties are broken by
    ascending id. Rows with the query's own id are excluded, and different queries with the same id
    are ranked together. Block size decreases as beam width increases to keep task memory constant.
    """
    width = max(beam_width, k + 1)
    block_rows = min(block_rows, math.ceil(SEARCH_BLOCK_ROWS * BEAM_WIDTH / width))
    search = partial(HnswGraph.search, width=width)
    return _find_neighbours(
        index, _filter_valid_vectors(queries, query_columns), k, block_rows, search
    )


def tune_beam_width(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    min_recall: float = 0.95,
    min_width: int = BEAM_WIDTH,
    query_columns: tuple[str, str] = ("vec_id", "embedding"),
    max_probes: int = 200,
    seed: int = 0,
) -> BeamTuningResult:
    """Double the beam width, starting at ``min_width``, until recall@k reaches ``min_recall``.

    The required width depends on the data, so ground truth is computed by brute force for at most
    ``max_probes`` sampled queries. Tuning also stops once the beam is as wide as the largest
    shard, since it then visits every node. Recall is 1 if there are no queries or indexed rows.
    """
    probes = bounded_sample(
        _filter_valid_vectors(queries, query_columns), max_probes, seed
    )
    max_node_id = index.agg(F.max("node")).first()[0] or 0
    width = max(min_width, k + 1)
    with stage(probes) as sample, stage(
        _find_exact_neighbours(index, sample.frame, k)
    ) as ground_truth:
        while True:
            neighbours = search_index(index, sample.frame, k, width, ("id", "vector"))
            recall = _compute_recall(ground_truth.frame, neighbours)
            if recall >= min_recall or width > max_node_id:
                return BeamTuningResult(width, recall)
            width *= 2


def measure_recall(
    index: DataFrame,
    queries: DataFrame,
    neighbours: DataFrame,
    k: int = 10,
    query_columns: tuple[str, str] = ("vec_id", "embedding"),
    block_rows: int = SCAN_BLOCK_ROWS,
) -> float:
    """Return recall@k of ``neighbours`` against brute-force search, or 1 if that finds nothing."""
    return _compute_recall(
        _find_exact_neighbours(
            index, _filter_valid_vectors(queries, query_columns), k, block_rows
        ),
        neighbours,
    )


def _find_exact_neighbours(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int = SCAN_BLOCK_ROWS
) -> DataFrame:
    def search(graph: HnswGraph, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return brute_force_search(graph.vectors, block, k + 1)

    return _find_neighbours(index, queries, k, block_rows, search)


def _compute_recall(ground_truth: DataFrame, neighbours: DataFrame) -> float:
    hits = neighbours.select("query_id", "vec_id", F.lit(1).alias("hit")).distinct()
    recall = ground_truth.join(hits, ["query_id", "vec_id"], "left").agg(
        F.avg(F.zeroifnull("hit"))
    )
    return recall.fillna(1.0).first()[0]


def _filter_valid_vectors(df: DataFrame, vector_columns: tuple[str, str]) -> DataFrame:
    vectors = df.select(
        column(vector_columns[0]).cast("bigint").alias("id"),
        column(vector_columns[1]).cast("array<double>").alias("vector"),
    )
    is_finite = "forall(vector, x -> abs(x) < double('infinity'))"
    vectors = vectors.where(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )
    return vectors.withColumn("dimension", F.size("vector"))


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("id", "vector"), F.lit(n_buckets)).cast("int")


def _find_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_rows: int,
    search: SearchFunction,
) -> DataFrame:
    max_shard_id = index.agg(F.max("shard")).first()[0] or 0
    n_blocks = max(1, math.ceil(queries.count() / block_rows))
    nodes = index.withColumn("block", F.expr(f"explode(sequence(0, {n_blocks - 1}))"))
    query_blocks = queries.distinct().withColumn("block", _hash_bucket(n_blocks))
    query_blocks = query_blocks.withColumn(
        "shard", F.expr(f"explode(sequence(0, {max_shard_id}))")
    )

    def search_cogroup(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, search)

    # Fix the partition count, because each cogroup costs far more than its size in bytes suggests.
    n_partitions = shuffle_partitions(index.sparkSession)
    grouped = (
        df.repartition(n_partitions, *_COGROUP_KEYS).groupBy(*_COGROUP_KEYS)
        for df in (nodes, query_blocks)
    )
    candidates = next(grouped).cogroup(next(grouped))
    candidates = candidates.applyInArrow(
        search_cogroup, "query_id bigint, vec_id bigint, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _to_vector_matrix(table: pa.Table) -> np.ndarray:
    return RaggedArray.from_lists(table["vector"]).values.reshape(len(table), -1)


def _build_shard(shard: pa.Table, settings: GraphSettings) -> pa.Table:
    """Build one shard's graph, numbering nodes by their smallest id regardless of row order."""
    ids = shard["id"].to_numpy()
    vectors = _to_vector_matrix(shard)
    unique_vectors, inverse = np.unique(vectors, axis=0, return_inverse=True)
    ids_by_vector = RaggedArray(
        lengths_to_offsets(np.bincount(inverse)), ids[np.lexsort((ids, inverse))]
    )
    order = np.argsort(ids_by_vector.values[ids_by_vector.offsets[:-1]], kind="stable")
    graph = HnswGraph.build(
        unique_vectors[order], settings.degree, settings.n_candidates, settings.seed
    )
    n_nodes = len(unique_vectors)
    nodes = {
        "dimension": shard["dimension"][:n_nodes],
        "shard": shard["shard"][:n_nodes],
        "node": np.arange(n_nodes),
        "degree": np.full(n_nodes, settings.degree),
        "ids": ids_by_vector.take(order).to_lists(),
        "vector": RaggedArray.from_matrix(graph.vectors).to_lists(),
        "links": graph.links.to_lists(),
    }
    return pa.table(nodes)


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, search: SearchFunction
) -> pa.Table:
    if not (len(shard) and len(block)):
        return _RESULT_SCHEMA.empty_table()
    shard = shard.sort_by("node")
    graph = HnswGraph(
        _to_vector_matrix(shard),
        RaggedArray.from_lists(shard["links"]),
        shard["degree"][0].as_py(),
    )
    nodes, distances = search(graph, _to_vector_matrix(block))

    # One result may be the query itself, so keep k + 1 nodes (plus ties) and k + 1 ids per node.
    is_nearest = distances <= distances[:, : k + 1][:, -1:]
    ids_by_node = RaggedArray.from_lists(shard["ids"])
    ids = ids_by_node.where(concat_ranges(0, ids_by_node.lengths) <= k).take(
        nodes[is_nearest]
    )
    query_indices, scores = (
        np.repeat(x, ids.lengths)
        for x in (is_nearest.nonzero()[0], distances[is_nearest])
    )
    query_ids = block["id"].to_numpy()[query_indices]
    order = np.lexsort((ids.values, scores, query_indices))
    order = order[(ids.values != query_ids)[order]]
    top_k = order[concat_ranges(0, np.bincount(query_indices[order])) < k]
    return pa.table(
        [query_ids[top_k], ids.values[top_k], scores[top_k]], schema=_RESULT_SCHEMA
    )
