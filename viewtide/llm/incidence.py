"""Compute one tile of the product of a sparse binary matrix and its transpose within a task."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from viewtide.llm.ragged import lengths_to_offsets, split_by_size, concat_ranges

# Dense matrix multiplication performs about this many operations in the time of one scatter-add.
_DENSE_SPEEDUP = 128
_PANEL_COLUMNS = 4096
_SCATTER_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class Incidence:
    """A binary matrix with ``height`` rows in COO format: the row index and column label of each 1."""

    height: int
    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, label_sets: pa.ChunkedArray) -> "Incidence":
        """Build a matrix with one row per list of distinct labels."""
        lists = label_sets.combine_chunks()
        rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        return cls(len(lists), rows, lists.flatten().to_numpy())

    def where(self, mask: np.ndarray) -> "Incidence":
        return Incidence(self.height, self.rows[mask], self.columns[mask])

    def relabelled(self, columns: np.ndarray) -> "Incidence":
        return Incidence(self.height, self.rows, columns)

    def panel(self, start: int, end: int) -> np.ndarray:
        """Return the columns from ``start`` (inclusive) to ``end`` (exclusive) as a dense matrix."""
        in_range = self.where((start <= self.columns) & (self.columns < end))
        dense = np.zeros((self.height, end - start), np.float32)
        dense[in_range.rows, in_range.columns - start] = 1
        return dense


def count_overlaps(left: Incidence, right: Incidence) -> np.ndarray:
    """Compute ``left @ right.T``, the number of columns shared by each pair of rows.

    Sparse columns contribute their few pairs by scatter-add. Dense columns, which are common among
    near-duplicates, are gathered into dense panels and multiplied.
    """
    labels, distinct = pd.factorize(np.concatenate([left.columns, right.columns]))
    left = left.relabelled(labels[: len(left.rows)])
    right = right.relabelled(labels[len(left.rows) :])
    left_nnz, right_nnz = (
        np.bincount(x.columns, minlength=len(distinct)) for x in (left, right)
    )
    is_dense = left_nnz * right_nnz * _DENSE_SPEEDUP > left.height * right.height

    counts = np.zeros((left.height, right.height), np.int64)
    _add_sparse_overlaps(counts, left.where(~is_dense[left.columns]), right, right_nnz)
    dense_idx = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    n_dense = int(is_dense.sum())
    left, right = (side.relabelled(dense_idx[side.columns]) for side in (left, right))
    for start in range(0, n_dense, _PANEL_COLUMNS):
        end = min(start + _PANEL_COLUMNS, n_dense)
        counts += (left.panel(start, end) @ right.panel(start, end).T).astype(np.int64)
    return counts


def _add_sparse_overlaps(
    counts: np.ndarray, left: Incidence, right: Incidence, right_nnz: np.ndarray
) -> None:
    n_matches = right_nnz[left.columns]
    if not n_matches.any():
        return
    rows_by_column = right.rows[np.argsort(right.columns)]
    column_offsets = lengths_to_offsets(right_nnz)
    for batch in split_by_size(n_matches, _SCATTER_BATCH_SIZE):
        right_rows = rows_by_column[
            concat_ranges(column_offsets[left.columns[batch]], n_matches[batch])
        ]
        flat_idx = (
            np.repeat(left.rows[batch], n_matches[batch]) * right.height + right_rows
        )
        counts += np.bincount(flat_idx, minlength=counts.size).reshape(counts.shape)


def connected_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the minimum node in its component, given edges from ``src`` to ``dst``."""
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent
