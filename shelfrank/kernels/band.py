"""Kernels for processing a band (a group of shards), routing vector blocks to it and aggregating its partial sums.

A band sorts each side's ids by block, then by id. Concatenating the blocks it receives therefore yields its vector
matrix, so ids do not need to be shuffled with the vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.kernels.arrays import (
    index_of,
    to_numpy,
    sorted_ids,
    to_bytes,
    matrix_to_lists,
)
from shelfrank.kernels.shard import (
    PRODUCT,
    SUMMARY,
    USER,
    Finalizer,
    Shard,
    Step,
    gram_matrix,
)


def _to_binary_array(
    values: np.ndarray, lengths: Sequence[int] | None = None
) -> pa.Array:
    """Serialize consecutive row slices of the given lengths, one binary value each. Defaults to a single slice."""
    values = np.ascontiguousarray(values)
    offsets = (
        np.cumsum([0, *([len(values)] if lengths is None else lengths)])
        * values[:1].nbytes
    )
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _buffer_views(values: Iterable[pa.BinaryScalar], dtype: type) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), dtype) for value in values]


def _decode_matrices(table: pa.Table, lengths: Iterable[int]) -> list[np.ndarray]:
    shapes = zip(lengths, table["width"].to_pylist())
    return [
        flat.reshape(shape)
        for flat, shape in zip(_buffer_views(table["vector"], np.float64), shapes)
    ]


def _filter_and_sort(
    table: pa.Table, keys: np.ndarray, mask: np.ndarray | None = None
) -> pa.Table:
    """Filter rows by ``mask`` and sort by ascending key. Rows are few and large, so use zero-copy slices."""
    order = [
        row for row in np.argsort(keys, kind="stable") if mask is None or mask[row]
    ]
    return pa.concat_tables([table.slice(row, 1) for row in order])


def _source_shards(table: pa.Table) -> np.ndarray:
    return to_numpy(pc.list_element(table["shards"], 0))


def _constant_columns(n_rows: int, **values) -> dict:
    return {name: [value] * n_rows for name, value in values.items()}


def _matrix_columns(matrix: np.ndarray) -> dict:
    return {"vector": _to_binary_array(matrix), "width": [matrix.shape[1]]}


def _summary_row(number: int, summary: np.ndarray) -> dict:
    metadata = _constant_columns(
        1,
        id=None,
        number=number,
        shards=[number],
        ids=[],
        places=[],
        n_shards=None,
        panel=0,
    )
    return metadata | _matrix_columns(summary.reshape(1, -1))


def pack_band(shards: pa.Table) -> Iterator[dict]:
    """Yield one row per block with the band's ids in that block, and one row per shard with index-encoded ratings."""
    band, positions = shards["band"][0].as_py(), {}
    n_ratings = to_numpy(pc.list_value_length(shards["rating"]))
    for side in (USER, PRODUCT):
        all_ids = pc.list_flatten(shards[f"{side}_ids"])
        ids = sorted_ids(all_ids)
        indices = index_of(all_ids, ids)
        blocks = np.empty(len(ids), np.int32)
        blocks[indices] = to_numpy(pc.list_flatten(shards[f"{side}_blocks"]))
        order = np.argsort(blocks, kind="stable")
        ends = np.cumsum(to_numpy(pc.list_value_length(shards[f"{side}_ids"])))
        index_maps = np.split(np.argsort(order).astype(np.int32)[indices], ends)
        positions[side] = np.concatenate(
            [
                index_map[to_numpy(local.values)]
                for index_map, local in zip(index_maps, shards[side])
            ]
        )
        block_numbers, starts = np.unique(blocks[order], return_index=True)
        yield _constant_columns(
            len(block_numbers), band=band, user=None, product=None, rating=None
        ) | {
            "id": [f"{side} {block}" for block in block_numbers],
            "number": block_numbers,
            "ids": pa.ListArray.from_arrays(
                np.append(starts, len(ids)), ids.take(order)
            ),
            "n_shards": _to_binary_array(
                np.bincount(indices).astype(np.int32)[order],
                np.diff(starts, append=len(ids)),
            ),
        }
    columns = positions | {"rating": to_numpy(pc.list_flatten(shards["rating"]))}
    packed = {
        name: _to_binary_array(values, n_ratings) for name, values in columns.items()
    }
    yield _constant_columns(
        len(shards), band=band, id=None, ids=[], n_shards=None
    ) | packed | {"number": shards["number"]}


def route_block(holdings: pa.Table) -> Iterator[dict]:
    """Yield a block's routing row, without vectors: its ids, the shard count per id and the id indices per band."""
    holdings = holdings.sort_by("band")
    all_ids = pc.list_flatten(holdings["ids"])
    ids = sorted_ids(all_ids)
    indices = index_of(all_ids, ids).astype(np.int32)
    indices_by_band = _to_binary_array(
        indices, to_numpy(pc.list_value_length(holdings["ids"]))
    )
    n_shards = np.bincount(
        indices, np.concatenate(_buffer_views(holdings["n_shards"], np.int32))
    ).astype(np.int32)
    list_columns = {
        "shards": holdings["band"].combine_chunks(),
        "ids": ids,
        "places": indices_by_band,
    }
    route = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in list_columns.items()
    }
    route |= {
        "id": holdings["id"][:1],
        "number": holdings["number"][:1],
        "n_shards": _to_binary_array(n_shards),
    }
    yield route | _matrix_columns(np.zeros((0, 0)))


def _finished(finish: Finalizer | None, block: pa.Table) -> tuple[pa.Array, np.ndarray]:
    ids = block["ids"][0].values
    (vectors,) = _decode_matrices(block, [len(ids)])
    return ids, finish(vectors, ids) if finish else vectors


def _block_with_vectors(block: pa.Table, vectors: np.ndarray) -> dict:
    return dict(zip(block.column_names, block.columns)) | _matrix_columns(vectors)


def _with_gram(block: pa.Table, vectors: np.ndarray) -> list[dict]:
    return [
        _block_with_vectors(block, vectors),
        _summary_row(block["number"][0].as_py(), gram_matrix(vectors)),
    ]


def map_block(finish: Finalizer, block: pa.Table) -> list[dict]:
    """Apply ``finish`` to a block and return the result with its partial Gram matrix."""
    return _with_gram(block, _finished(finish, block)[1])


def list_block(finish: Finalizer | None, block: pa.Table) -> Iterator[dict]:
    """Explode a block into one row per id with its finalized vector, both serialized and as a ``factors`` array."""
    ids, vectors = _finished(finish, block)
    widths = np.full(len(ids), vectors.shape[1])
    yield {
        "id": ids,
        "vector": to_bytes(vectors),
        "width": widths,
        "factors": matrix_to_lists(vectors),
    }


def send_block(
    finish: Finalizer | None, n_panels: int, block: pa.Table
) -> Iterator[dict]:
    """Yield the finalized vectors that each band needs, split by column into one row per (band, panel)."""
    _, vectors = _finished(finish, block)
    indices_by_band = _buffer_views(block["places"][0].values, np.int32)
    indices = np.concatenate(indices_by_band)
    lengths = list(map(len, indices_by_band))
    metadata = _constant_columns(
        len(lengths), id=block["id"][0].as_py(), number=block["number"][0].as_py()
    ) | {
        "band": block["shards"][0].values,
        "n_bands": _to_binary_array(
            np.bincount(indices).astype(np.int32)[indices], lengths
        ),
        "n_shards": _to_binary_array(
            _buffer_views(block["n_shards"], np.int32)[0][indices], lengths
        ),
    }
    for panel, columns in enumerate(np.array_split(vectors, n_panels, axis=1)):
        payload = {"vector": _to_binary_array(columns[indices], lengths)}
        yield metadata | payload | _constant_columns(
            len(lengths), panel=panel, width=columns.shape[1]
        )


class Band:
    """A band's shards, sorted by shard number, and the vectors routed to it."""

    def __init__(self, shards: pa.Table, holdings: pa.Table, vectors: pa.Table):
        shards = _filter_and_sort(shards, to_numpy(shards["number"]))
        self.number = shards["band"][0].as_py()
        self.shard_numbers = shards["number"].to_pylist()
        self.positions = {
            side: _buffer_views(shards[side], np.int32) for side in (USER, PRODUCT)
        }
        self.ratings = _buffer_views(shards["rating"], np.float64)
        self._holdings = {
            side: self._of_side(holdings, side) for side in (USER, PRODUCT)
        }
        self.lengths = {
            side: to_numpy(blocks["n_ids"]) for side, blocks in self._holdings.items()
        }
        self._vectors = vectors

    @staticmethod
    def _of_side(table: pa.Table, side: str) -> pa.Table:
        return _filter_and_sort(
            table,
            to_numpy(table["number"]),
            to_numpy(pc.starts_with(table["id"], side)),
        )

    def vectors(self, side: str) -> list[np.ndarray]:
        """Return the vectors for ``side`` as one matrix per block."""
        return _decode_matrices(self._of_side(self._vectors, side), self.lengths[side])

    def n_holders(self, side: str, count_col: str) -> np.ndarray:
        """Return how many bands or shards use each vector of ``side``; ``count_col`` is ``n_bands`` or ``n_shards``."""
        return np.concatenate(
            _buffer_views(self._of_side(self._vectors, side)[count_col], np.int32)
        )

    def onto(
        self, source_side: str, target_side: str, column: np.ndarray
    ) -> np.ndarray:
        """Multiply the rating matrix by a ``source_side`` column vector, returning one sum per ``target_side`` id."""
        sums = np.zeros(self.lengths[target_side].sum())
        for targets, sources, ratings in zip(
            self.positions[target_side], self.positions[source_side], self.ratings
        ):
            np.add.at(sums, targets, ratings * column.take(sources))
        return sums

    def parts(self, side: str, sums: np.ndarray) -> dict:
        """Serialize the partial sums for ``side`` as one row per block."""
        blocks = self._holdings[side]
        panel = self._vectors["panel"][0].as_py()
        metadata = _constant_columns(
            len(blocks), shards=[self.number], panel=panel, width=sums.shape[1]
        )
        return metadata | {
            "id": blocks["id"],
            "number": blocks["number"],
            "vector": _to_binary_array(sums, self.lengths[side]),
        }


def multiply_panel(
    path: Sequence[str], shift: float, **tables: pa.Table
) -> Iterator[dict]:
    """Multiply a panel by the rating matrix along ``path`` and subtract ``shift`` times the last side's vectors."""
    band, output_side = Band(**tables), path[-1]
    input_blocks = band.vectors(path[0])
    sums = np.zeros((band.lengths[output_side].sum(), input_blocks[0].shape[1]))
    if shift:
        np.concatenate(band.vectors(output_side), out=sums)
        sums *= (-shift / band.n_holders(output_side, "n_bands"))[:, None]
    for col_index in range(sums.shape[1]):
        column = np.concatenate([block[:, col_index] for block in input_blocks])
        for source_side, target_side in pairwise(path):
            column = band.onto(source_side, target_side, column)
        sums[:, col_index] += column
    yield band.parts(output_side, sums)


class _BandShard(Shard):
    """A shard within a band. Its ``ids`` are indices into the band's ids."""

    def __init__(self, band: Band, shard_index: int):
        self._band = band
        self.number = band.shard_numbers[shard_index]
        self.ratings = band.ratings[shard_index]
        self.ids, self.positions = {}, {}
        for side, by_shard in band.positions.items():
            self.ids[side], self.positions[side] = np.unique(
                by_shard[shard_index], return_inverse=True
            )

    def vectors(self, side: str) -> np.ndarray:
        starts = np.cumsum(self._band.lengths[side]) - self._band.lengths[side]
        indices_by_block = np.split(
            self.ids[side], np.searchsorted(self.ids[side], starts[1:])
        )
        blocks = zip(self._band.vectors(side), indices_by_block, starts)
        return np.concatenate(
            [block[indices - start] for block, indices, start in blocks]
        )

    def n_holders(self, side: str) -> np.ndarray:
        return self._band.n_holders(side, "n_shards")[self.ids[side]]


def step_band(step: Step, **tables: pa.Table) -> Iterator[dict]:
    """Run ``step`` on each shard in a band and sum the results. Every shard starts from the same input vectors."""
    band, sums, summaries = Band(**tables), {}, []
    for shard_index in range(len(band.shard_numbers)):
        shard = _BandShard(band, shard_index)
        for side, matrix in step(shard).items():
            if side == SUMMARY:
                summaries.append(matrix)
                continue
            if side not in sums:
                sums[side] = np.zeros((band.lengths[side].sum(), matrix.shape[1]))
            sums[side][shard.ids[side]] += matrix
    yield from (band.parts(side, matrix) for side, matrix in sums.items())
    if summaries:
        yield _summary_row(band.number, np.sum(summaries, axis=0))


def _sum_partials(block: pa.Table, parts: pa.Table) -> np.ndarray:
    """Sum a block's partials in band order, since floating-point sums are bitwise reproducible only in a fixed order."""
    parts = _filter_and_sort(parts, _source_shards(parts))
    indices_by_band = dict(
        zip(
            block["shards"][0].as_py(),
            _buffer_views(block["places"][0].values, np.int32),
        )
    )
    part_indices = [indices_by_band[band] for band in _source_shards(parts)]
    panels = {}
    for indices, panel, part in zip(
        part_indices,
        parts["panel"].to_pylist(),
        _decode_matrices(parts, map(len, part_indices)),
    ):
        if panel not in panels:
            panels[panel] = np.zeros((len(block["ids"][0]), part.shape[1]))
        panels[panel][indices] += part
    return np.hstack([panels[panel] for panel in sorted(panels)])


def add_block(finish: Finalizer | None, block: pa.Table, parts: pa.Table) -> list[dict]:
    """Sum and finalize a block's partials, returning the block with its partial Gram matrix."""
    sums = _sum_partials(block, parts)
    return _with_gram(block, finish(sums, block["ids"][0].values) if finish else sums)


def add_block_keeping_summaries(block: pa.Table, parts: pa.Table) -> Iterator[dict]:
    """Sum a block's partials, passing through any band summary rows in the same tile."""
    summaries = parts.filter(parts["id"].is_null())
    if len(block):
        yield _block_with_vectors(
            block, _sum_partials(block, parts.filter(parts["id"].is_valid()))
        )
    yield from map(
        _summary_row,
        summaries["number"].to_pylist(),
        _buffer_views(summaries["vector"], np.float64),
    )
