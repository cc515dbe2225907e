"""Task-level kernels that process one training shard and aggregate partial results across shards."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.kernels.arrays import (
    from_bytes,
    index_of,
    to_numpy,
    sorted_ids,
    to_bytes,
)
from shelfrank.kernels.sparse import SparseRows

USER = "user"
PRODUCT = "product"
SUMMARY = "summary"


def _decode_matrix(rows: pa.Table) -> np.ndarray:
    return from_bytes(rows["vector"], rows["width"][0].as_py())


def _vector_rows(
    ids: pa.Array | list, shards: pa.Array | list, matrix: np.ndarray
) -> dict:
    return {
        "id": ids,
        "shards": shards,
        "vector": to_bytes(matrix),
        "width": np.full(len(matrix), matrix.shape[1]),
    }


def _summary_row(number: int, summary: np.ndarray) -> dict:
    return _vector_rows([None], [[number]], summary.reshape(1, -1))


def gram_matrix(vectors: np.ndarray) -> np.ndarray:
    """Return the Gram matrix X^T X."""
    return vectors.T @ vectors


def normal_by_id(ids: pa.Array, width: int, seed: int, salt: str) -> np.ndarray:
    """Draw a standard normal vector per id, determined by the salt, seed and id so it is the same in every shard."""
    digests = (
        hashlib.shake_128(f"{salt}:{seed}:{id}".encode()).digest(8 * width)
        for id in ids.to_pylist()
    )
    uniforms = (
        np.frombuffer(b"".join(digests), "<u4").reshape(len(ids), width, 2) + 0.5
    ) / 2**32
    return np.sqrt(-2 * np.log(uniforms[..., 0])) * np.cos(2 * np.pi * uniforms[..., 1])


def pack_shard(ratings: pa.Table) -> Iterator[dict]:
    """Pack a shard's ratings into one row of arrays, sorted so the result is independent of input order."""
    ids = {side: sorted_ids(ratings[side]) for side in (USER, PRODUCT)}
    columns = {side: index_of(ratings[side], ids[side]) for side in ids} | {
        "rating": to_numpy(ratings["rating"])
    }
    order = np.lexsort((columns["rating"], columns[PRODUCT], columns[USER]))
    arrays = {name: values[order] for name, values in columns.items()} | {
        f"{side}_ids": ids[side] for side in ids
    }
    packed = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    yield packed | {"number": ratings["number"][:1]}


class Shard:
    """A shard's ratings, with the current vectors of its users and products."""

    def __init__(self, packed: pa.Table, vectors: pa.Table | None):
        self.number = packed["number"][0].as_py()
        self.ids = {
            side: pc.list_flatten(packed[f"{side}_ids"]) for side in (USER, PRODUCT)
        }
        self.positions = {
            side: to_numpy(pc.list_flatten(packed[side])) for side in (USER, PRODUCT)
        }
        self.ratings = to_numpy(pc.list_flatten(packed["rating"]))
        self._vectors, self._by_side = vectors, {}

    def _rows_of(self, side: str) -> pa.Table:
        if side not in self._by_side:
            self._by_side[side] = self._vectors.take(
                index_of(self.ids[side], self._vectors["id"])
            )
        return self._by_side[side]

    def vectors(self, side: str) -> np.ndarray:
        return _decode_matrix(self._rows_of(side))

    def n_holders(self, side: str) -> np.ndarray:
        """Return the number of shards that use each vector of ``side``."""
        return to_numpy(self._rows_of(side)["n_holders"])

    def onto(self, side: str, other_vectors: np.ndarray) -> np.ndarray:
        """Return the rating-weighted sum of the other side's vectors for each id of ``side``."""
        other = PRODUCT if side == USER else USER
        return SparseRows(
            len(self.ids[side]),
            self.positions[side],
            self.positions[other],
            self.ratings,
        ).times(other_vectors)


# Returns a matrix for USER, PRODUCT or both, and optionally a fixed-size SUMMARY array.
Step = Callable[[Shard], dict[str, np.ndarray]]

# Maps a block of summed vectors to new vectors. Also receives their ids, for seeding random draws.
Finalizer = Callable[[np.ndarray, pa.Array], np.ndarray]

# Maps a block's current vectors and their sums to new vectors.
Update = Callable[[np.ndarray, np.ndarray], np.ndarray]


def run_step(
    step: Step, packed: pa.Table, vectors: pa.Table | None = None
) -> Iterator[dict]:
    """Run a step on one shard and yield its results, tagged with the shard number."""
    shard = Shard(packed, vectors)
    for side, matrix in step(shard).items():
        if side == SUMMARY:
            yield _summary_row(shard.number, matrix)
        else:
            source_shards = pa.ListArray.from_arrays(
                np.arange(len(matrix) + 1), np.full(len(matrix), shard.number)
            )
            yield _vector_rows(shard.ids[side], source_shards, matrix)


def _shard_order(rows: pa.Table) -> np.ndarray:
    """Return the indices that sort rows by shard. Float sums are bitwise reproducible only in a fixed order."""
    return np.argsort(to_numpy(pc.list_element(rows["shards"], 0)), kind="stable")


def _sum_vectors_by_id(rows: pa.Table) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Return the distinct ids, the shards that contributed to each id, and the summed vectors."""
    ids = sorted_ids(rows["id"])
    order = _shard_order(rows)
    id_indices = index_of(rows["id"], ids)
    exploded_id_indices = np.repeat(
        id_indices, to_numpy(pc.list_value_length(rows["shards"]))
    )
    source_shards = SparseRows(
        len(ids), exploded_id_indices, to_numpy(pc.list_flatten(rows["shards"]))
    )
    sums = SparseRows(len(ids), id_indices[order], order).times(_decode_matrix(rows))
    return (
        ids,
        pa.ListArray.from_arrays(source_shards.starts, source_shards.columns),
        sums,
    )


def add_by_id(finish: Finalizer | None, rows: pa.Table) -> Iterator[dict]:
    """Sum a block's vectors by id, apply ``finish`` if given, and yield the results and their partial Gram matrix."""
    block_number, (ids, source_shards, sums) = rows["number"][
        0
    ].as_py(), _sum_vectors_by_id(rows)
    vectors = finish(sums, ids) if finish else sums
    yield _vector_rows(ids, source_shards, vectors)
    yield _summary_row(block_number, gram_matrix(vectors))


def revise_by_id(update: Update, rows: pa.Table, current: pa.Table) -> Iterator[dict]:
    """Update a block's vectors from their sums S, and yield the new vectors X and the partial X^T X and X^T S."""
    block_number, (ids, source_shards, sums) = rows["number"][
        0
    ].as_py(), _sum_vectors_by_id(rows)
    vectors = update(_decode_matrix(current)[index_of(ids, current["id"])], sums)
    yield _vector_rows(ids, source_shards, vectors)
    yield _summary_row(block_number, np.stack([gram_matrix(vectors), vectors.T @ sums]))


def add_by_id_keeping_summaries(rows: pa.Table) -> Iterator[dict]:
    """Sum a block's vectors by id, passing any shard summary rows through unchanged."""
    summaries = rows.filter(rows["id"].is_null())
    partials = rows.filter(rows["id"].is_valid())
    yield {column: summaries[column] for column in ("id", "shards", "vector", "width")}
    if len(partials):
        yield _vector_rows(*_sum_vectors_by_id(partials))


def add_summaries(rows: pa.Table) -> Iterator[dict]:
    yield _summary_row(
        rows["number"][0].as_py(), _decode_matrix(rows)[_shard_order(rows)].sum(axis=0)
    )
