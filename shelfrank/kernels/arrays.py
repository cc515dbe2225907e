"""Helpers for converting between Arrow columns and NumPy arrays within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

# Minimum table bytes per contiguous run of rows to justify slicing each run into its own chunk.
_BYTES_PER_RUN = 2**18


def to_numpy(values: ArrowColumn) -> np.ndarray:
    """Convert a numeric column to a NumPy array, mapping nulls to NaN."""
    return values.to_numpy(zero_copy_only=False)


def filter_rows(table: pa.Table, mask: np.ndarray) -> pa.Table:
    """Filter rows by a boolean mask, using zero-copy slices when the selected rows form long contiguous runs."""
    runs = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
    if not 0 < len(runs) <= 1 + table.nbytes // _BYTES_PER_RUN:
        return table.filter(mask)
    return pa.concat_tables([table[start:end] for start, end in runs])


def sorted_ids(*columns: pa.ChunkedArray) -> pa.Array:
    """Return the columns' distinct ids in Spark sort order, so indices can replace ids as tie-breakers."""
    ids = pc.unique(
        pa.chunked_array(
            [chunk for column in columns for chunk in column.chunks], columns[0].type
        )
    )
    return ids.take(pc.sort_indices(ids))


def index_of(values: ArrowColumn, ids: ArrowColumn) -> np.ndarray:
    """Return the index of each value in ``ids``, or -1 if it is not found."""
    return to_numpy(pc.index_in(values, value_set=ids).fill_null(-1)).astype(np.int64)


def explode_structs(lists: pa.ChunkedArray) -> tuple[np.ndarray, pa.Table]:
    """Explode an array-of-struct column, returning the parent row indices and a table of the elements."""
    lists = lists.combine_chunks()
    parent_indices = np.repeat(
        np.arange(len(lists)), to_numpy(pc.list_value_length(lists).fill_null(0))
    )
    return parent_indices, pa.Table.from_struct_array(lists.flatten())


def lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix."""
    return to_numpy(lists.combine_chunks().flatten()).reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def from_bytes(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Deserialize a matrix serialized by ``to_bytes``."""
    packed = pa.concat_arrays(vectors.chunks)
    return np.frombuffer(packed.buffers()[2], np.float64, len(packed) * width).reshape(
        len(packed), width
    )


def to_bytes(matrix: np.ndarray) -> pa.Array:
    """Serialize each row to a binary value so Spark shuffles it as one unit instead of element by element."""
    matrix = np.ascontiguousarray(matrix, np.float64)
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (
        matrix.itemsize * matrix.shape[1]
    )
    return pa.Array.from_buffers(
        pa.binary(), len(matrix), [None, pa.py_buffer(offsets), pa.py_buffer(matrix)]
    )


def batch_indices(n_rows: int, batch_size: int) -> list[np.ndarray]:
    """Split the indices 0 to ``n_rows - 1`` into consecutive batches of at most ``batch_size``."""
    return np.split(np.arange(n_rows), range(batch_size, n_rows, batch_size))
