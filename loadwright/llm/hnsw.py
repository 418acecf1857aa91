"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) in flat arrays.

Construction and search are vectorised over batches of nodes or queries. Shards are small enough
to find a new node's candidates (its nearest previously inserted nodes) exactly by matrix
multiplication, which is cheaper here than searching the partially built graph.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from loadwright.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges

NO_LINK = -1
# Target number of elements in the largest array of a vectorised batch.
CELLS_PER_BATCH = 2_000_000


@dataclass(frozen=True)
class HnswGraph:
    """Distinct vectors and their per-layer adjacency lists."""

    vectors: np.ndarray
    links: RaggedArray
    """A node's row has ``2 * degree + 1`` slots for layer 0, then ``degree`` per upper layer."""
    degree: int

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, n_candidates: int, seed: int
    ) -> HnswGraph:
        """Insert the vectors in random order, each up to a geometrically distributed layer.

        The extra slot in layer 0 links all nodes in a ring, so pruning never disconnects a node.
        """
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(vectors))
        levels = rng.geometric(1 - 1 / degree, len(vectors)) - 1
        offsets = lengths_to_offsets(2 * degree + 1 + degree * levels)
        graph = cls(
            vectors,
            RaggedArray(offsets, np.full(offsets[-1], NO_LINK, np.int32)),
            degree,
        )

        points = vectors - np.median(vectors, axis=0)
        points /= np.abs(points).max() or 1
        for layer in range(levels.max() + 1):
            layer_nodes = order[levels[order] >= layer]
            max_degree = degree if layer else 2 * degree
            adjacency = _build_layer(
                points[layer_nodes], degree, max_degree, n_candidates
            )
            slots = graph._slots(layer_nodes, layer)[:, :max_degree]
            graph.links.values[slots] = np.append(layer_nodes, NO_LINK)[adjacency]
        graph.links.values[offsets[order] + 2 * degree] = np.roll(order, -1)
        return graph

    @property
    def levels(self) -> np.ndarray:
        """The highest layer of each node."""
        return (self.links.lengths - 1) // self.degree - 2

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search of the given ``width`` and return nodes and distances, nearest first."""
        width = min(width, len(self.vectors))
        levels = self.levels
        nodes = np.empty((len(queries), width), np.int64)
        sq_dists = np.empty((len(queries), width))
        cells_per_query = max(
            len(self.vectors) // 8, (2 * self.degree + 1) * queries.shape[1]
        )
        for batch in _make_batch_slices(len(queries), cells_per_query):
            entry_points = np.full(len(queries[batch]), levels.argmax())
            for layer in range(levels.max(), 0, -1):
                entry_points = self._search_layer(
                    queries[batch], entry_points, layer, 1
                )[0][:, 0]
            nodes[batch], sq_dists[batch] = self._search_layer(
                queries[batch], entry_points, 0, width
            )
        return nodes, np.sqrt(sq_dists)

    def _slots(self, nodes: np.ndarray, layer: int) -> np.ndarray:
        n_base_slots = 2 * self.degree + 1
        start, n_slots = (
            (n_base_slots + (layer - 1) * self.degree, self.degree)
            if layer
            else (0, n_base_slots)
        )
        return self.links.offsets[nodes, None] + np.arange(start, start + n_slots)

    def _search_layer(
        self, queries: np.ndarray, entry_points: np.ndarray, layer: int, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand the nearest open (unexpanded) node in each query's beam until none remain."""
        rows = np.arange(len(queries))
        beam = np.full((len(queries), width), NO_LINK)
        sq_dists = np.full(beam.shape, np.nan)
        is_open = np.zeros(beam.shape, bool)
        beam[:, 0], is_open[:, 0] = entry_points, True
        sq_dists[:, 0] = _squared_norms(self.vectors[entry_points] - queries)
        visited = np.zeros((len(queries), len(self.vectors) + 1), bool)
        visited[:, NO_LINK] = visited[rows, entry_points] = True

        while len(rows := rows[is_open[rows].any(axis=1)]):
            nearest = is_open[rows].argmax(axis=1)
            is_open[rows, nearest] = False
            neighbours = self.links.values[self._slots(beam[rows, nearest], layer)]
            is_new = ~visited[rows[:, None], neighbours]
            is_new[:, -1] &= (neighbours[:, :-1] != neighbours[:, -1:]).all(axis=1)
            visited[rows[:, None], neighbours] = True
            new_sq_dists = np.full(neighbours.shape, np.nan)
            new_sq_dists[is_new] = _squared_norms(
                self.vectors[neighbours[is_new]] - queries[rows[is_new.nonzero()[0]]]
            )

            best = np.argsort(np.hstack([sq_dists[rows], new_sq_dists]), kind="stable")[
                :, :width
            ]
            for current, added in (
                (beam, neighbours),
                (sq_dists, new_sq_dists),
                (is_open, is_new),
            ):
                current[rows] = np.take_along_axis(
                    np.hstack([current[rows], added]), best, axis=1
                )
        return beam, sq_dists


def brute_force_search(
    vectors: np.ndarray, queries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute all distances to find the exact neighbours that :meth:`HnswGraph.search` approximates."""
    width = min(width, len(vectors))
    nodes = np.empty((len(queries), width), np.int64)
    distances = np.empty((len(queries), width))
    for batch in _make_batch_slices(len(queries), vectors.size):
        all_distances = np.sqrt(_squared_norms(vectors - queries[batch, None]))
        nodes[batch] = np.argsort(all_distances, kind="stable")[:, :width]
        distances[batch] = np.take_along_axis(all_distances, nodes[batch], axis=1)
    return nodes, distances


def _build_layer(
    points: np.ndarray, degree: int, max_degree: int, n_candidates: int
) -> np.ndarray:
    """Link each point bidirectionally to earlier ones, then prune adjacency lists to ``max_degree``."""
    n, sq_norms = len(points), _squared_norms(points)
    selected = np.full((n, degree), NO_LINK)
    for batch in _make_batch_slices(n, max(n, n_candidates * points.shape[1])):
        nodes = np.arange(n)[batch]
        sort_keys = sq_norms[: batch.stop] - 2 * points[batch] @ points[: batch.stop].T
        sort_keys[:, batch][np.triu_indices(len(nodes))] = np.inf
        k = min(n_candidates, sort_keys.shape[1])
        nearest = np.argpartition(sort_keys, k - 1)[:, :k]
        earlier = np.where(nearest < nodes[:, None], nearest, NO_LINK)
        selected[batch] = _select_diverse_neighbours(points, nodes, earlier, degree)

    later = np.nonzero(selected != NO_LINK)[0]
    earlier = selected[selected != NO_LINK]
    sq_dists = np.empty(len(later))
    for batch in _make_batch_slices(len(later), points.shape[1]):
        sq_dists[batch] = _squared_norms(points[later[batch]] - points[earlier[batch]])
    sources = np.r_[later, earlier]
    targets = np.r_[earlier, later]
    edge_order = np.lexsort((np.r_[sq_dists, sq_dists], sources))
    degrees = np.bincount(sources, minlength=n)
    ranks = concat_ranges(0, degrees)
    adjacency = np.full((n, max(n_candidates, max_degree)), NO_LINK)
    in_bounds = ranks < adjacency.shape[1]
    adjacency[sources[edge_order][in_bounds], ranks[in_bounds]] = targets[edge_order][
        in_bounds
    ]

    nodes_to_prune = np.flatnonzero(degrees > max_degree)
    for batch in _make_batch_slices(
        len(nodes_to_prune), adjacency.shape[1] * points.shape[1]
    ):
        nodes = nodes_to_prune[batch]
        adjacency[nodes, :max_degree] = _select_diverse_neighbours(
            points, nodes, adjacency[nodes], max_degree
        )
    return adjacency[:, :max_degree]


def _select_diverse_neighbours(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, n: int
) -> np.ndarray:
    """Select up to ``n`` neighbours per node, nearest first.

    A candidate is skipped if it is closer to an already selected neighbour than to the node.
    """
    rows = np.arange(len(nodes))
    deltas = points[candidates] - points[nodes, None]
    sq_dists = np.where(candidates == NO_LINK, np.inf, _squared_norms(deltas))
    selected = np.full((len(nodes), n), NO_LINK)
    for slot in range(min(n, candidates.shape[1])):
        best = sq_dists.argmin(axis=1)
        best_sq_dists = sq_dists[rows, best]
        selected[:, slot] = np.where(
            np.isfinite(best_sq_dists), candidates[rows, best], NO_LINK
        )
        dot_products = (deltas @ deltas[rows, best, :, None])[..., 0]
        sq_dists[2 * dot_products > best_sq_dists[:, None]] = sq_dists[rows, best] = (
            np.inf
        )
    return selected


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


def _make_batch_slices(n_rows: int, cells_per_row: int) -> list[slice]:
    batch_size = max(1, CELLS_PER_BATCH // max(1, cells_per_row))
    return [
        slice(start, min(n_rows, start + batch_size))
        for start in range(0, n_rows, batch_size)
    ]
