"""Cluster vectors into cells with spherical k-means and rank the cells to probe for a query."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

ITERATIONS = 10
_ROW_BATCH_SIZE = 1024


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale nonzero vectors of any magnitude to unit length."""
    scaled = (vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(np.float32)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class Cells:
    """K-means cells, with ascending cell ids in `numbers` and unit-length centroids in `centres`."""

    numbers: np.ndarray
    centres: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_cells: int) -> Self:
        """Fit up to `max_cells` cells to a non-empty sample, deduplicated so hot vectors do not skew the centroids."""
        sample = np.random.default_rng(0).permutation(
            np.unique(_normalize_vectors(sample), axis=0)
        )
        cells = cls._around(sample[:max_cells])
        for _ in range(ITERATIONS):
            sums = np.zeros_like(cells.centres)
            np.add.at(sums, cells.nearest(sample, 1)[:, 0], sample)
            cells = cls._around(
                np.where(sums.any(axis=1, keepdims=True), sums, cells.centres)
            )
        return cells

    @classmethod
    def _around(cls, centroids: np.ndarray) -> Self:
        return cls(
            np.arange(len(centroids), dtype=np.int32), _normalize_vectors(centroids)
        )

    @property
    def dimensions(self) -> int:
        """The dimensionality of the vectors in these cells."""
        return self.centres.shape[1]

    def nearest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the ids of each vector's `k` nearest cells by cosine similarity, nearest first."""
        indices = np.zeros((len(vectors), k), np.int32)
        for start in range(0, len(vectors), _ROW_BATCH_SIZE):
            batch = slice(start, start + _ROW_BATCH_SIZE)
            dists = -_normalize_vectors(vectors[batch]) @ self.centres.T
            indices[batch] = (
                dists.argmin(axis=1, keepdims=True)
                if k == 1
                else dists.argsort(kind="stable")[:, :k]
            )
        return self.numbers[indices]

    def sufficient_visits(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        cell_ids: np.ndarray,
        recall: float,
    ) -> int:
        """Return the number of cells to probe per query to reach the target `recall` across all queries.

        For each true neighbour, `query_idx` holds the index of its query and `cell_ids` the id of its cell.
        """
        probe_ranks = np.argsort(self.nearest(queries, len(self.numbers)), axis=1)
        required_probes = (
            np.sort(probe_ranks[query_idx, np.searchsorted(self.numbers, cell_ids)]) + 1
        )
        return int(required_probes[math.ceil(recall * len(required_probes)) - 1])
