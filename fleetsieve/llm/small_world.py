"""A hierarchical navigable small world (HNSW) index over the unit vectors of one shard.

See Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using
Hierarchical Navigable Small World graphs", TPAMI 2018. This implementation batches both searches
and insertions so that they can be vectorised with NumPy.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from fleetsieve.llm.arrays import (
    enumerate_ranges,
    flatten_lists,
    list_array,
    lengths_to_offsets,
)
from fleetsieve.session import register_module_by_value

register_module_by_value(__name__)

_NO_NODE = -1
_MAX_SEARCHES = 512
_MAX_VISITED_BYTES = 64 << 20
_UPPER_LAYER_BEAM_WIDTH = 2
# Each beam entry is packed into a sortable int64: distance bits, node id and an "expanded" flag.
_EMPTY_SLOT = np.iinfo(np.int64).max


@dataclass
class HnswIndex:
    """HNSW index over randomly ordered points, so each layer can be a prefix of the layer below.

    Attributes:
        points: Unit vectors in single precision.
        degree: Number of neighbours assigned on insertion. Reverse edges can grow this up to 2x.
        layers: One matrix of neighbour ids per layer, top layer first, padded with -1.
    """

    points: np.ndarray
    degree: int
    layers: list[np.ndarray]

    @classmethod
    def build(cls, points: np.ndarray, degree: int, beam: int) -> Self:
        index, n_inserted = cls(points, degree, []), 1
        for size in _layer_sizes(len(points), degree):
            links = np.full((size, 2 * degree), _NO_NODE, np.int32)
            if index.layers:
                links[:n_inserted] = index.layers[-1]
            index.layers.append(links)
            while n_inserted < size:
                stop = min(size, n_inserted + min(1 + n_inserted // 8, _MAX_SEARCHES))
                index._insert(np.arange(n_inserted, stop), beam)
                n_inserted = stop
        return index

    @classmethod
    def from_link_lists(
        cls, points: np.ndarray, degree: int, adjacency_lists: pa.Array
    ) -> Self:
        values, offsets = flatten_lists(adjacency_lists)
        rows = values.reshape(-1, 2 * degree)
        row_offsets = offsets // (2 * degree)
        sizes = reversed(_layer_sizes(len(points), degree))
        layers = [rows[row_offsets[:size] + level] for level, size in enumerate(sizes)]
        return cls(points, degree, layers[::-1])

    def link_lists(self) -> pa.Array:
        """Return each point's adjacency lists, concatenated from the bottom layer up."""
        bottom_up_layers = self.layers[::-1]
        node_ids = np.concatenate([np.arange(len(links)) for links in bottom_up_layers])
        rows = np.concatenate(bottom_up_layers)[np.argsort(node_ids, kind="stable")]
        return list_array(
            rows.ravel(), lengths_to_offsets(2 * self.degree * np.bincount(node_ids))
        )

    def search(self, queries: np.ndarray, beam: int, k: int) -> np.ndarray:
        """Return each query's `k` approximate nearest neighbours, nearest first, padded with -1.

        If the beam width covers all points, an exact brute-force scan is used instead.
        """
        batch_size = max(1, min(_MAX_SEARCHES, _MAX_VISITED_BYTES // len(self.points)))
        search_fn = self._descend
        if beam >= len(self.points):
            batch_size, search_fn, beam = (
                1 + batch_size // 16,
                self._scan,
                min(k, len(self.points)),
            )
        batches = (
            queries[i : i + batch_size] for i in range(0, len(queries), batch_size)
        )
        return np.concatenate(
            [search_fn(batch, beam)[:, :k].copy() for batch in batches]
        )

    def _scan(self, queries: np.ndarray, beam: int) -> np.ndarray:
        return np.argpartition(-queries @ self.points.T, range(beam), axis=1)[:, :beam]

    def _descend(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Search top-down from node 0, using each layer's results as entry points for the next."""
        nearest = np.zeros((len(queries), 1), np.int32)
        for links in self.layers[:-1]:
            nearest = self._walk(links, queries, nearest, _UPPER_LAYER_BEAM_WIDTH)
        return self._walk(self.layers[-1], queries, nearest, beam)

    def _walk(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run best-first search on one layer until every node in each query's beam is expanded."""
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[:, _NO_NODE] = True
        results = np.full((len(queries), beam), _EMPTY_SLOT)
        active = np.arange(len(queries))
        beams = results.copy()
        nodes = entry_points
        while len(active):
            visited_idx = active[:, None] * visited.shape[1] + nodes
            distances = 2 - self._similarities(nodes, queries[active])
            candidates = distances.view(np.int32).astype(np.int64) << 32 | nodes << 1
            candidates[visited.take(visited_idx)] = _EMPTY_SLOT
            visited.put(visited_idx, True)
            beams = np.sort(np.hstack([beams, candidates]), axis=1)[:, :beam]

            rows = np.arange(len(active))
            best_idx = (beams & 1).argmin(axis=1)
            selected = beams[rows, best_idx]
            beams[rows, best_idx] |= 1
            if (is_done := selected & 1 == 1).any():
                results[active[is_done]] = beams[is_done]
                active = active[~is_done]
                beams = beams[~is_done]
                selected = selected[~is_done]
            nodes = links[selected.astype(np.int32) >> 1]
        return results.astype(np.int32) >> 1

    def _similarities(self, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
        return (self.points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]

    def _insert(self, nodes: np.ndarray, beam: int) -> None:
        """Insert nodes into the current bottom layer and add reverse edges from their neighbours."""
        links = self.layers[-1]
        neighbours = self._diverse(
            nodes, self._descend(self.points[nodes], beam), self.degree
        )
        links[nodes, : neighbours.shape[1]] = neighbours

        rows, columns = np.nonzero(neighbours != _NO_NODE)
        order = np.lexsort((columns, neighbours[rows, columns]))
        targets, counts = np.unique(neighbours[rows, columns], return_counts=True)
        target_idx, slots = enumerate_ranges(counts)
        reverse_links = np.full(
            (len(targets), min(counts.max(), self.degree)), _NO_NODE, np.int32
        )
        in_bounds = slots < self.degree
        reverse_links[target_idx[in_bounds], slots[in_bounds]] = nodes[
            rows[order][in_bounds]
        ]

        merged = -np.sort(-np.hstack([links[targets], reverse_links]), axis=1)
        links[targets] = merged[:, : links.shape[1]]
        overflow_idx = np.flatnonzero(merged[:, links.shape[1]] != _NO_NODE)
        for start in range(0, len(overflow_idx), _MAX_SEARCHES):
            batch = overflow_idx[start : start + _MAX_SEARCHES]
            links[targets[batch]] = self._diverse(
                targets[batch], merged[batch], links.shape[1]
            )

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
        """Select up to `k` neighbours per node with the HNSW diversity heuristic.

        Candidates closer to the node than to any already selected neighbour are preferred. This
        keeps clusters connected, whereas selecting only the nearest would isolate them.
        """
        similarities = self._similarities(candidates, self.points[nodes])
        similarities[candidates == _NO_NODE] = -np.inf
        order = np.argsort(-similarities, axis=1)
        candidates = np.take_along_axis(candidates, order, axis=1)
        similarities = np.take_along_axis(similarities, order, axis=1)

        vectors = self.points.take(candidates, axis=0)
        dominates = np.triu(
            vectors @ vectors.transpose(0, 2, 1) > similarities[:, None, :], 1
        )
        is_pruned = candidates == _NO_NODE
        for rank in range(candidates.shape[1]):
            is_pruned |= dominates[:, rank] & ~is_pruned[:, rank, None]
        selected_idx = np.argsort(is_pruned, axis=1, kind="stable")[:, :k]
        return np.take_along_axis(candidates, selected_idx, axis=1)


def _layer_sizes(n_points: int, degree: int) -> list[int]:
    sizes = [n_points]
    while sizes[0] > 2 * degree:
        sizes.insert(0, sizes[0] // degree)
    return sizes
