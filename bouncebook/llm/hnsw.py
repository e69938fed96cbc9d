"""A hierarchical navigable small-world graph over unit vectors (Malkov and Yashunin, 2018).

Adjacency lists are stored in one flat array. Each node has ``2 * degree`` slots for the bottom
layer and ``degree`` for each higher layer it belongs to, with -1 in unused slots. For
vectorization, many searches traverse the graph in lockstep and nodes are inserted in small batches.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from bouncebook.llm import arrays

_INSERT_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 4
_UPPER_LAYER_BEAM_WIDTH = 4


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW index with nodes ordered by descending height, so node 0 is the entry point."""

    vectors: np.ndarray
    degree: int
    offsets: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> Self:
        """Index vectors given in random order. Each layer keeps ``1 / degree`` of the one below."""
        num_nodes = len(vectors)
        heights = (
            np.log(num_nodes / np.arange(1, num_nodes + 1)) / np.log(degree)
        ).astype(np.int64)
        offsets = arrays.lengths_to_offsets((heights + 2) * degree)
        graph = cls(vectors, degree, offsets, np.full(offsets[-1], -1, np.int32))
        nodes = np.arange(1, num_nodes)
        batch_offsets = arrays.find_run_offsets(
            heights[nodes], nodes // _INSERT_BATCH_SIZE
        )
        for start, stop in zip(batch_offsets, batch_offsets[1:]):
            graph._insert(nodes[start:stop], beam)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the ``beam`` nearest nodes found per query, nearest first and padded with -1."""
        candidates = np.zeros((len(queries), 1), np.int32)
        for layer in range(self._height(0), -1, -1):
            candidates = self._search_layer(
                queries, candidates, layer, _UPPER_LAYER_BEAM_WIDTH if layer else beam
            )
        return candidates

    def _height(self, node: int) -> int:
        return (self.offsets[node + 1] - self.offsets[node]) // self.degree - 2

    def _slots(self, nodes: np.ndarray, layer: int) -> np.ndarray:
        start = (layer + 1) * self.degree if layer else 0
        return self.offsets[nodes][:, None] + np.arange(
            start, (layer + 2) * self.degree
        )

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the dot product of each query with its row of nodes, or ``-inf`` for padding."""
        rows, columns = np.nonzero(nodes >= 0)
        scores = np.full(nodes.shape, -np.inf, np.float32)
        scores[rows, columns] = np.einsum(
            "ij,ij->i", queries[rows], self.vectors[nodes[rows, columns]]
        )
        return scores

    def _search_layer(
        self, queries: np.ndarray, entry_points: np.ndarray, layer: int, beam: int
    ) -> np.ndarray:
        """Run a best-first search on one layer until every node in the beam has been expanded."""
        nodes = np.full((len(queries), beam), -1, np.int32)
        nodes[:, : entry_points.shape[1]] = entry_points[:, :beam]
        scores = self._similarities(queries, nodes)
        is_open = nodes >= 0
        visited = np.zeros((len(queries), len(self.vectors) + 1), bool)
        np.put_along_axis(visited, nodes, True, axis=1)

        while len(active := np.flatnonzero(is_open.any(1))):
            expansions = []
            for _ in range(_EXPANSIONS_PER_STEP):
                best = is_open[active].argmax(1)
                can_expand = is_open[active, best]
                is_open[active, best] = False
                neighbours = self.neighbours[
                    self._slots(nodes[active, best] * can_expand, layer)
                ]
                neighbours[
                    visited[active[:, None], neighbours] | ~can_expand[:, None]
                ] = -1
                visited[active[:, None], neighbours] = True
                expansions.append(neighbours)
            new_nodes = np.hstack(expansions)
            merged = np.hstack(
                [scores[active], self._similarities(queries[active], new_nodes)]
            )
            top_k = (
                np.arange(len(active))[:, None],
                np.argsort(-merged, axis=1)[:, :beam],
            )
            scores[active], nodes[active] = (
                merged[top_k],
                np.hstack([nodes[active], new_nodes])[top_k],
            )
            is_open[active] = np.hstack([is_open[active], new_nodes >= 0])[top_k]
        return nodes

    def _insert(self, batch: np.ndarray, beam: int) -> None:
        """Link nodes of equal height to neighbours found in the graph or earlier in the batch."""
        vectors = self.vectors[batch]
        height = self._height(batch[0])
        is_earlier = np.tri(len(batch), k=-1, dtype=bool)
        nearest = np.argsort(np.where(is_earlier, -vectors @ vectors.T, np.inf))[
            :, : self.degree
        ]
        batch_neighbours = np.where(
            np.take_along_axis(is_earlier, nearest, 1), batch[nearest], -1
        )

        candidates = np.zeros((len(batch), 1), np.int32)
        for layer in range(self._height(0), -1, -1):
            candidates = self._search_layer(
                vectors,
                candidates,
                layer,
                beam if layer <= height else _UPPER_LAYER_BEAM_WIDTH,
            )
            if layer <= height:
                selected = self._select(
                    batch, np.hstack([candidates, batch_neighbours]), self.degree
                )
                self.neighbours[self._slots(batch, layer)[:, : selected.shape[1]]] = (
                    selected
                )
                self._link_back(batch, selected, layer)

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select neighbours, preferring those closer to the node than to any already selected.

        Other candidates fill the remaining slots. This heuristic keeps link directions diverse,
        which lets a search leave a dense cluster.
        """
        scores = self._similarities(self.vectors[nodes], candidates)
        order = np.argsort(-scores, axis=1)[
            :, : max((candidates >= 0).sum(1).max(), count)
        ]
        candidates, scores = (
            np.take_along_axis(values, order, 1) for values in (candidates, scores)
        )
        vectors = self.vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        preferred = candidates >= 0
        for rank in range(candidates.shape[1] - 1):
            preferred[:, rank + 1 :] &= ~(
                preferred[:, rank, None] & dominates[:, rank, rank + 1 :]
            )
        return np.take_along_axis(
            candidates, np.argsort(~preferred, kind="stable")[:, :count], 1
        )

    def _link_back(self, batch: np.ndarray, selected: np.ndarray, layer: int) -> None:
        """Add reverse links and prune the neighbours of nodes that exceed the maximum degree."""
        rows, columns = np.nonzero(selected >= 0)
        order = np.argsort(selected[rows, columns], kind="stable")
        sources = batch[rows[order]]
        targets = selected[rows, columns][order]
        offsets = arrays.find_run_offsets(targets)
        targets = targets[offsets[:-1]]
        counts = np.diff(offsets)
        slots = self._slots(targets, layer)
        max_degree = slots.shape[1]
        degrees = (self.neighbours[slots] >= 0).sum(1)

        links = np.full((len(targets), max_degree + counts.max()), -1, np.int32)
        links[:, :max_degree] = self.neighbours[slots]
        links[
            arrays.offsets_to_parent_indices(offsets),
            arrays.concat_ranges(degrees, counts),
        ] = sources
        degree_order = np.argsort(degrees + counts)
        to_prune = degree_order[(degrees + counts)[degree_order] > max_degree]
        for start in range(0, len(to_prune), _INSERT_BATCH_SIZE):
            chunk = to_prune[start : start + _INSERT_BATCH_SIZE]
            links[chunk, :max_degree] = self._select(
                targets[chunk], links[chunk], max_degree
            )
        self.neighbours[slots] = links[:, :max_degree]
