"""Partition-local step of connected components: path compression before the shuffle."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_BATCH = 1_000_000


def to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``(a, a_lot, b, b_lot)`` edges with star graphs that connect the same nodes.

    ``a_lot`` and ``b_lot`` are node priorities. In the result, ``b`` is the node with the lowest
    priority value reachable from ``a`` within a bounded chunk of edges. The edge count never grows.
    """
    chunk, num_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        num_edges += batch.num_rows
        if num_edges >= EDGES_PER_BATCH:
            yield _build_star_edges(pa.Table.from_batches(chunk))
            chunk, num_edges = [], 0
    if num_edges:
        yield _build_star_edges(pa.Table.from_batches(chunk))


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    a, a_priority, b, b_priority = (values.to_numpy() for values in edges.columns)
    nodes, first_seen, endpoints = np.unique(
        np.r_[a, b], return_index=True, return_inverse=True
    )
    priorities = np.r_[a_priority, b_priority][first_seen]
    priority_order = np.argsort(priorities, kind="stable")
    nodes = nodes[priority_order]
    priorities = priorities[priority_order]
    left, right = np.split(np.argsort(priority_order)[endpoints], 2)

    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]

    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    leaf_roots = root[leaves]
    columns = [
        nodes[leaves],
        priorities[leaves],
        nodes[leaf_roots],
        priorities[leaf_roots],
    ]
    return pa.record_batch(columns, schema=edges.schema)
