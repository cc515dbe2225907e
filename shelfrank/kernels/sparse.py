"""Compressed sparse row (CSR) representation of a tile's entries."""

from __future__ import annotations

from functools import cached_property

import numpy as np


def expand_ranges(
    lengths: np.ndarray, starts: np.ndarray | int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ranges with the given lengths and starts, returning (range index, value) arrays."""
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    return range_indices, (starts + lengths - np.cumsum(lengths))[
        range_indices
    ] + np.arange(len(range_indices))


class SparseRows:
    """A CSR matrix that preserves input order within each row. Entries whose row or column is -1 are dropped."""

    def __init__(
        self,
        n_rows: int,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray | None = None,
    ):
        valid_indices = np.flatnonzero((rows >= 0) & (columns >= 0))
        order = valid_indices[np.argsort(rows[valid_indices], kind="stable")]
        self.lengths = np.bincount(rows[valid_indices], minlength=n_rows)
        self.columns = columns[order]
        self.values = np.ones(len(order)) if values is None else values[order]
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])

    @classmethod
    def in_order(
        cls, lengths: np.ndarray, columns: np.ndarray, values: np.ndarray
    ) -> SparseRows:
        """Build a matrix from row lengths and entries already in row order, without sorting or copying."""
        matrix = cls.__new__(cls)
        matrix.lengths, matrix.columns, matrix.values = lengths, columns, values
        matrix.starts = np.concatenate([[0], np.cumsum(lengths)])
        return matrix

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each entry."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def gather(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all entries of the given rows as (position in ``rows``, column, value) arrays."""
        local_rows, entry_indices = expand_ranges(self.lengths[rows], self.starts[rows])
        return local_rows, self.columns[entry_indices], self.values[entry_indices]

    def dense(self, rows: np.ndarray, width: int) -> np.ndarray:
        """Return the given rows as a dense matrix."""
        local_rows, columns, values = self.gather(rows)
        matrix = np.zeros((len(rows), width))
        matrix[local_rows, columns] = values
        return matrix

    def narrowed(self, rows: np.ndarray) -> tuple[np.ndarray, SparseRows]:
        """Return the columns used by the given rows, and the submatrix of those rows and columns."""
        local_rows, columns, values = self.gather(rows)
        used_columns, local_columns = np.unique(columns, return_inverse=True)
        return used_columns, SparseRows(len(rows), local_rows, local_columns, values)

    def row_sums(self, column_weights: np.ndarray) -> np.ndarray:
        """Sum ``column_weights`` over the columns present in each row."""
        return np.bincount(self.rows, column_weights[self.columns], len(self.lengths))

    @cached_property
    def _by_length(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        batches = []
        for length in np.unique(self.lengths[self.lengths > 0]):
            rows = np.flatnonzero(self.lengths == length)
            entry_indices = self.starts[rows, None] + np.arange(length)
            batches.append(
                (
                    rows,
                    self.columns[entry_indices],
                    self.values[entry_indices][:, None, :],
                )
            )
        return batches

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, using that matrix's dtype. Rows of equal length are multiplied as one batch."""
        matrix = np.ascontiguousarray(matrix)
        product = np.zeros((len(self.lengths), matrix.shape[1]), matrix.dtype)
        for rows, columns, values in self._by_length:
            product[rows] = (values.astype(matrix.dtype) @ matrix[columns])[:, 0]
        return product
