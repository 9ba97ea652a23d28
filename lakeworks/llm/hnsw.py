"""A Hierarchical Navigable Small World (HNSW) index over the unit vectors of one shard.

See Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using Hierarchical Navigable
Small World graphs" (2018). Insertions and queries are batched so that every step is a vectorized numpy operation.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from lakeworks.llm.arrow import lengths_to_offsets, positions_in_runs, concat_ranges

BATCH_SIZE = 256
NO_NODE = -1
_SENTINEL_SIMILARITY = np.float32(-2)


@dataclass
class HnswGraph:
    """An HNSW graph where ``layers[level][node]`` is a node's adjacency list, padded with ``NO_NODE``.

    The vectors must be in random order, since each upper layer holds a prefix of the nodes in the layer below.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> Self:
        """Build the graph, connecting each vector to up to ``degree`` of the ``beam`` nearest nodes found by search."""
        layers = [np.full((len(vectors), 2 * degree), NO_NODE, np.int32)]
        while len(layers[-1]) > degree:
            layers.append(
                np.full((len(layers[-1]) // degree, degree), NO_NODE, np.int32)
            )
        graph, num_inserted = cls(vectors, layers), 1
        while num_inserted < len(vectors):
            new_nodes = np.arange(
                num_inserted,
                min(num_inserted + min(num_inserted, BATCH_SIZE), len(vectors)),
            )
            nearest = np.zeros((len(new_nodes), 1), np.int32)
            for layer in reversed(layers):
                layer_nodes = new_nodes[new_nodes < len(layer)]
                nearest, _ = graph._walk(
                    layer, vectors[new_nodes], nearest, beam if len(layer_nodes) else 1
                )
                if len(layer_nodes):
                    graph._connect(
                        layer, layer_nodes, nearest[: len(layer_nodes)], degree
                    )
            num_inserted += len(new_nodes)
        return graph

    def within(self, queries: np.ndarray, min_cosine: float, beam: int) -> np.ndarray:
        """Run a range search and return a per-query mask of the nodes found with similarity at least ``min_cosine``.

        Pass at most ``BATCH_SIZE`` queries. The base layer uses ``beam`` random nodes as extra entry points, which
        lets the search escape dense clusters and makes it exact when the beam is as wide as the shard.
        """
        nearest = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:0:-1]:
            nearest, _ = self._walk(layer, queries, nearest, 1)
        entry_points = np.hstack(
            [
                nearest,
                np.tile(np.arange(min(beam, len(self.vectors))), (len(queries), 1)),
            ]
        )
        nodes, cosines = self._walk(self.layers[0], queries, entry_points, beam)
        is_match = cosines >= min_cosine
        match_mask = np.zeros((len(queries), len(self.vectors)), bool)
        match_mask[np.nonzero(is_match)[0], nodes[is_match]] = True
        # A cluster comparable in size to an adjacency list may have members that no node in the beam points to.
        needs_expansion = is_match.sum(axis=1) >= min(
            beam, self.layers[0].shape[1] // 4
        )
        match_mask[needs_expansion] = self._spread(
            queries[needs_expansion], match_mask[needs_expansion], min_cosine
        )
        return match_mask

    def _walk(
        self, layer: np.ndarray, queries: np.ndarray, candidates: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search on one layer and return each query's ``beam`` nearest visited nodes and their cosines."""
        rows = np.arange(len(queries))[:, None]
        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        cosines = np.full(nodes.shape, _SENTINEL_SIMILARITY)
        is_unexpanded = np.zeros(nodes.shape, bool)
        # NO_NODE indexes the extra last column, which is marked as visited so that padding is skipped.
        visited_slot = np.zeros((len(queries), len(layer) + 1), np.int32)
        visited_slot[:, NO_NODE] = 1
        while True:
            query, slot = np.nonzero(visited_slot[rows, candidates] == 0)
            node = candidates[query, slot]
            # Deduplicate candidates: when several slots hold the same node, keep only the last one written.
            visited_slot[query, node] = slot + 1
            keep_mask = visited_slot[query, node] == slot + 1
            query = query[keep_mask]
            slot = slot[keep_mask]
            node = node[keep_mask]
            new_cosines = np.full(candidates.shape, _SENTINEL_SIMILARITY)
            new_cosines[query, slot] = np.einsum(
                "ij,ij->i", queries.take(query, 0), self.vectors.take(node, 0)
            )
            is_new = new_cosines > _SENTINEL_SIMILARITY

            cosines = np.hstack([cosines, new_cosines])
            top_k = np.argpartition(-cosines, beam - 1, axis=1)[:, :beam]
            cosines = cosines[rows, top_k]
            nodes = np.hstack([nodes, np.where(is_new, candidates, NO_NODE)])[
                rows, top_k
            ]
            is_unexpanded = np.hstack([is_unexpanded, is_new])[rows, top_k]
            if not is_unexpanded.any():
                return nodes, cosines

            n_expand = min(max(beam // 8, 1), 32)
            to_expand = np.argpartition(
                np.where(is_unexpanded, -cosines, np.inf), n_expand - 1, axis=1
            )[:, :n_expand]
            neighbours = np.where(
                is_unexpanded[rows, to_expand, None],
                layer[nodes[rows, to_expand]],
                NO_NODE,
            )
            candidates = neighbours.reshape(len(queries), -1)
            is_unexpanded[rows, to_expand] = False

    def _connect(
        self, layer: np.ndarray, new_nodes: np.ndarray, nearest: np.ndarray, degree: int
    ) -> None:
        """Add bidirectional edges between new nodes and neighbours selected from ``nearest`` and the same batch."""
        batch_cosines = self.vectors[new_nodes] @ self.vectors[new_nodes].T
        np.fill_diagonal(batch_cosines, _SENTINEL_SIMILARITY)
        batch_neighbours = new_nodes[
            np.argsort(-batch_cosines, axis=1)[:, : min(degree, len(new_nodes) - 1)]
        ]
        neighbours = self._diverse(
            new_nodes, np.hstack([nearest, batch_neighbours]), degree
        )
        layer[new_nodes, :degree] = neighbours

        source = np.repeat(new_nodes, degree)
        target = neighbours.ravel()
        needs_reverse_edge = (target != NO_NODE) & ~(
            layer[target] == source[:, None]
        ).any(axis=1)
        order = np.flatnonzero(needs_reverse_edge)[
            np.argsort(target[needs_reverse_edge], kind="stable")
        ]
        source, target = source[order], target[order]
        max_degree = layer.shape[1]
        targets, row = np.unique(target, return_inverse=True)
        slot = (layer[target] != NO_NODE).sum(axis=1) + positions_in_runs(target)
        candidates = np.hstack(
            [layer[targets], np.full((len(targets), degree), NO_NODE, np.int32)]
        )
        in_bounds = slot < candidates.shape[1]
        candidates[row[in_bounds], slot[in_bounds]] = source[in_bounds]
        to_prune = candidates[:, max_degree] != NO_NODE
        candidates[to_prune, :max_degree] = self._diverse(
            targets[to_prune], candidates[to_prune], max_degree
        )
        layer[targets] = candidates[:, :max_degree]

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select up to ``max_neighbours`` candidates per node, nearest first, using the HNSW selection heuristic.

        A candidate is pruned if it is closer to an already selected neighbour than to the node.
        """
        rows = np.arange(len(nodes))[:, None]
        cosines = np.einsum("nd,ncd->nc", self.vectors[nodes], self.vectors[candidates])
        order = np.argsort(-cosines, axis=1)
        candidates = candidates[rows, order]
        cosines = cosines[rows, order]
        candidate_vectors = self.vectors[candidates]
        occludes = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            > cosines[:, None, :]
        )
        is_selected = candidates != NO_NODE
        for rank in range(candidates.shape[1] - 1):
            is_selected[:, rank + 1 :] &= ~(
                is_selected[:, rank, None] & occludes[:, rank, rank + 1 :]
            )
        slots = is_selected.cumsum(axis=1) - 1
        is_selected &= slots < max_neighbours
        neighbours = np.full((len(nodes), max_neighbours), NO_NODE, np.int32)
        neighbours[np.nonzero(is_selected)[0], slots[is_selected]] = candidates[
            is_selected
        ]
        return neighbours

    def _spread(
        self, queries: np.ndarray, match_mask: np.ndarray, min_cosine: float
    ) -> np.ndarray:
        """Expand the matches by breadth-first search over undirected edges until no new matches are found."""
        offsets, neighbours = self._undirected_links
        is_scored = np.zeros(len(self.vectors), bool)
        frontier = np.flatnonzero(match_mask.any(axis=0))
        while len(frontier):
            is_scored[frontier] = True
            match_mask[:, frontier] = is_match = (
                queries @ self.vectors[frontier].T >= min_cosine
            )
            hits = frontier[is_match.any(axis=0)]
            candidates = neighbours[
                concat_ranges(offsets[hits], offsets[hits + 1] - offsets[hits])
            ]
            frontier = np.unique(candidates[~is_scored[candidates]])
        return match_mask

    @cached_property
    def _undirected_links(self) -> tuple[np.ndarray, np.ndarray]:
        """The base layer's undirected adjacency lists in CSR format, as ``(offsets, neighbours)``."""
        source, slot = np.nonzero(self.layers[0] != NO_NODE)
        target = self.layers[0][source, slot]
        nodes = np.concatenate([source, target])
        neighbours = np.concatenate([target, source])
        return (
            lengths_to_offsets(np.bincount(nodes, minlength=len(self.vectors))),
            neighbours[np.argsort(nodes)],
        )
