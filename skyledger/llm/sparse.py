"""Sparse block matrix multiplication and connected components of a bipartite graph."""

from typing import NamedTuple

import numpy as np

from skyledger.llm.batches import lengths_to_offsets, positions_within_runs

_PANEL_COLUMNS = 1024
# Dense multiplication is cheaper for a column that contributes to more than this fraction of the output cells.
_DENSITY_THRESHOLD = 1 / 512


class Block(NamedTuple):
    """A sparse block of `height` rows in unsorted COO format. All entries in a column have the same weight."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    def restricted(self, columns: np.ndarray) -> "Block":
        """Select the given sorted columns, reindexed from 0, with entries ordered by column."""
        indices = np.flatnonzero(np.isin(self.columns, columns))
        indices = indices[np.argsort(self.columns[indices])]
        return Block(
            self.height,
            self.rows[indices],
            np.searchsorted(columns, self.columns[indices]),
            self.weights[indices],
        )

    def panel(self, start: int, end: int) -> np.ndarray:
        """Return columns `[start, end)` as a dense matrix. The block must come from `restricted`."""
        entries = slice(*np.searchsorted(self.columns, [start, end]))
        dense = np.zeros((self.height, end - start))
        dense[self.rows[entries], self.columns[entries] - start] = self.weights[entries]
        return dense


def weighted_overlaps(left: Block, right: Block) -> np.ndarray:
    """Compute the total weight of the shared columns for each pair of left and right rows."""
    (left_columns, left_counts), (right_columns, right_counts) = np.unique_counts(
        left.columns
    ), np.unique_counts(right.columns)
    common, left_indices, right_indices = np.intersect1d(
        left_columns, right_columns, assume_unique=True, return_indices=True
    )
    is_dense = (
        left_counts[left_indices] * right_counts[right_indices]
        > _DENSITY_THRESHOLD * left.height * right.height
    )
    product = np.zeros((left.height, right.height))

    if len(dense_columns := common[is_dense]):
        left_block = left.restricted(dense_columns)
        right_block = right.restricted(dense_columns)
        for start in range(0, len(dense_columns), _PANEL_COLUMNS):
            end = min(start + _PANEL_COLUMNS, len(dense_columns))
            product += (
                left_block.panel(start, end) @ np.sign(right_block.panel(start, end)).T
            )

    if len(sparse_columns := common[~is_dense]):
        left_block = left.restricted(sparse_columns)
        right_block = right.restricted(sparse_columns)
        match_counts = np.bincount(right_block.columns)
        left_entries = np.repeat(
            np.arange(len(left_block.rows)), match_counts[left_block.columns]
        )
        right_entries = lengths_to_offsets(match_counts)[
            left_block.columns[left_entries]
        ] + positions_within_runs(match_counts[left_block.columns])
        np.add.at(
            product,
            (left_block.rows[left_entries], right_block.rows[right_entries]),
            left_block.weights[left_entries],
        )
    return product.astype(np.int64)


def label_components(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of a bipartite adjacency matrix with the lowest row index in its connected component.

    A column with no edges gets the row count as a sentinel label.
    """
    height = len(adjacency)
    row_labels = np.arange(height)
    while True:
        column_labels = np.where(adjacency, row_labels[:, None], height).min(
            axis=0, initial=height
        )
        new_labels = np.minimum(
            row_labels,
            np.where(adjacency, column_labels, height).min(axis=1, initial=height),
        )
        if np.array_equal(new_labels, row_labels):
            return row_labels, column_labels
        row_labels = new_labels[new_labels]
