"""A hierarchical navigable small-world (HNSW) graph for inner-product search (Malkov and Yashunin, TPAMI 2020).

Nodes are numbered in random order, and each layer contains the first `1 / DEGREE` of the layer below.
The adjacency lists of all layers are concatenated into one array, with unused slots padded with the
node's own ID. Queries are searched in batches.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

# Neighbours per node in the upper layers. The bottom layer has twice as many.
DEGREE = 16
EF_CONSTRUCTION = 64
_NODES_PER_BATCH = 512
# Fraction of the beam expanded per search step, so a wide beam takes no more steps than a narrow one.
_EXPANSION_FRACTION = 1 / 16


def _layer_shapes(num_nodes: int) -> list[tuple[int, int]]:
    shapes = [(num_nodes, 2 * DEGREE)]
    while (num_nodes := num_nodes // DEGREE) > 1:
        shapes.append((num_nodes, DEGREE))
    return shapes


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's top `k` scores, in descending order of score."""
    indices = np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k]
    return np.take_along_axis(
        indices, np.argsort(-np.take_along_axis(scores, indices, 1), axis=1), 1
    )


def _select_diverse_neighbours(
    vectors: np.ndarray, candidates: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Return a mask of candidates closer to the node than to any already selected one (the HNSW heuristic)."""
    pairwise_scores = vectors[candidates] @ vectors[candidates].transpose(0, 2, 1)
    selected = np.isfinite(scores)
    for rank in range(candidates.shape[1] - 1):
        later = slice(rank + 1, None)
        selected[:, later] &= ~(
            selected[:, rank, None]
            & (pairwise_scores[:, rank, later] > scores[:, later])
        )
    return selected


def _build_layer(vectors: np.ndarray, degree: int) -> np.ndarray:
    """Build one layer by inserting nodes in order, with bidirectional edges to some of their nearest predecessors.

    A layer is small enough that one matrix product per batch finds those faster than a graph search would.
    """
    num_nodes, edges = len(vectors), []
    for start in range(0, num_nodes, _NODES_PER_BATCH):
        nodes = np.arange(start, min(start + _NODES_PER_BATCH, num_nodes))
        products = vectors[nodes] @ vectors[: nodes[-1] + 1].T
        products[:, start:][nodes[:, None] <= nodes] = -np.inf
        candidates = _top_k_indices(products, EF_CONSTRUCTION)
        scores = np.take_along_axis(products, candidates, 1)
        selected = np.argsort(
            ~_select_diverse_neighbours(vectors, candidates, scores),
            axis=1,
            kind="stable",
        )[:, : degree * 3 // 4]
        targets = np.take_along_axis(candidates, selected, 1)
        scores = np.take_along_axis(scores, selected, 1)
        sources = np.broadcast_to(nodes[:, None], targets.shape)
        valid = np.isfinite(scores)
        # When pruning to `degree`, prioritize each node's top forward edges and the reverse of its nearest edge.
        forward = np.where(np.arange(selected.shape[1]) < degree // 4, np.inf, scores)
        reverse = np.where(
            np.arange(selected.shape[1]) < 1, np.finfo(np.float32).max, scores
        )
        edges += [
            (sources[valid], targets[valid], forward[valid]),
            (targets[valid], sources[valid], reverse[valid]),
        ]

    sources, targets, priorities = map(np.concatenate, zip(*edges, strict=True))
    order = np.lexsort((-priorities, sources))
    sources, targets = sources[order], targets[order]
    slots = np.arange(len(sources)) - np.searchsorted(sources, sources)
    layer = np.repeat(np.arange(num_nodes, dtype=np.int32)[:, None], degree, axis=1)
    layer[sources[slots < degree], slots[slots < degree]] = targets[slots < degree]
    return layer


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW index: float32 `vectors`, one row per node, and the flattened adjacency lists in `neighbours`."""

    vectors: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray) -> Self:
        """Build the graph from one or more distinct vectors, which must be in random order."""
        layers = [
            _build_layer(vectors[:size], degree).ravel()
            for size, degree in _layer_shapes(len(vectors))
        ]
        return cls(vectors, np.concatenate(layers))

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the top `beam_width` nodes found for each query, best first and padded with -1."""
        shapes = _layer_shapes(len(self.vectors))
        layers = np.split(
            self.neighbours, np.cumsum([size * degree for size, degree in shapes])[:-1]
        )
        nearest = np.zeros((len(queries), 1), np.int32)
        for level in reversed(range(len(shapes))):
            nearest = self._walk(
                layers[level].reshape(shapes[level]),
                queries,
                nearest,
                1 if level else beam_width,
            )
        return nearest

    def sufficient_beam(
        self, queries: np.ndarray, k: int, beam_width: int, target_recall: float
    ) -> int:
        """Return `beam_width`, doubled until recall@k on `queries` reaches `target_recall` or it covers every node."""
        k = min(k, len(self.vectors))
        products = np.pad(
            queries @ self.vectors.T, ((0, 0), (0, 1)), constant_values=-np.inf
        )
        kth_scores = -np.partition(-products, k - 1, axis=1)[:, k - 1 : k]
        while beam_width < len(self.vectors):
            scores = np.take_along_axis(products, self.search(queries, beam_width), 1)
            if (
                np.minimum((scores >= kth_scores).sum(axis=1), k).mean()
                >= target_recall * k
            ):
                break
            beam_width *= 2
        return beam_width

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run a best-first search of one layer, expanding the best unexpanded nodes in the beam until none remain."""
        nodes = np.full((len(queries), beam_width), -1, np.int32)
        scores = np.full(nodes.shape, -np.inf, np.float32)
        unexpanded = np.zeros(nodes.shape, bool)
        visited = np.zeros((len(queries), len(layer)), bool)
        active = np.arange(len(queries))
        candidates = entry_points
        while len(active):
            is_new = ~visited[active[:, None], candidates]
            is_new[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
            visited[active[:, None], candidates] = True
            products = np.full(candidates.shape, -np.inf, np.float32)
            for row, query in enumerate(queries[active]):
                products[row, is_new[row]] = (
                    self.vectors.take(candidates[row, is_new[row]], axis=0) @ query
                )
            top_indices = np.argsort(
                -np.hstack([scores[active], products]), axis=1, kind="stable"
            )[:, :beam_width]
            for state, updates in (
                (nodes, np.where(is_new, candidates, -1)),
                (scores, products),
                (unexpanded, is_new),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], updates]), top_indices, 1
                )
            active = active[unexpanded[active].any(axis=1)]
            best = np.argsort(~unexpanded[active], axis=1, kind="stable")[
                :, : math.ceil(beam_width * _EXPANSION_FRACTION)
            ]
            unexpanded[active[:, None], best] = False
            candidates = np.sort(
                np.hstack(layer[nodes[active[:, None], best].T]), axis=1
            )
        return nodes
