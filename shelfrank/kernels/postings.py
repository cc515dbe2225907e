"""Scoring of a tile's sparse queries against the posting lists that Spark routed to it."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.kernels.arrays import index_of, to_numpy, sorted_ids, explode_structs
from shelfrank.kernels.selection import (
    ROUNDING_MARGIN,
    top_k_per_row,
    get_min_scores,
    round_scores,
)
from shelfrank.kernels.sparse import SparseRows, expand_ranges

# A weighted mean with a total weight below this value has no support and scores 0.
MIN_MASS = 1e-13

# Queries are scored in chunks that fit the CPU cache, limited by term count and by (row, column) cell count.
_TERM_BATCH_SIZE = 30_000
_CELLS_PER_BATCH = 2_000_000


class _Terms(NamedTuple):
    """A chunk's weighted sums (``total``) and support (``mass``) by query (sorted rows) and key or target (columns)."""

    rows: np.ndarray
    columns: np.ndarray
    total: np.ndarray
    mass: np.ndarray

    def take(self, indices: np.ndarray) -> _Terms:
        return _Terms(*(values[indices] for values in self))


def _to_sparse_matrix(
    entries: pa.Table,
    row_field: str,
    row_ids: pa.Array,
    column_field: str,
    column_ids: pa.Array,
) -> SparseRows:
    weights = to_numpy(entries["weight"]) if "weight" in entries.column_names else None
    return SparseRows(
        len(row_ids),
        index_of(entries[row_field], row_ids),
        index_of(entries[column_field], column_ids),
        weights,
    )


def _flatten_field(postings: pa.Table, field: str) -> pa.ChunkedArray:
    """Extract one field from all posting list entries without copying."""
    return pc.struct_field(pc.list_flatten(postings["entries"]), field)


def _lists_to_sparse_matrix(
    postings: pa.Table, n_rows: int, column_ids: pa.Array
) -> SparseRows:
    """Build a sparse matrix with the posting lists as its first rows. ``column_ids`` must include every entry's id."""
    lengths = np.zeros(n_rows, np.int64)
    lengths[: len(postings)] = to_numpy(pc.list_value_length(postings["entries"]))
    columns = to_numpy(
        pc.index_in(_flatten_field(postings, "id"), value_set=column_ids)
    )
    return SparseRows.in_order(
        lengths, columns, to_numpy(_flatten_field(postings, "weight"))
    )


class _PostingTile:
    """One tile's tables as sparse matrices, with target ids encoded as indices in sorted id order."""

    def __init__(
        self,
        averaged: bool,
        asks: pa.Table,
        queries: pa.Table,
        postings: pa.Table,
        hidden: pa.Table | None = None,
        fillers: pa.Table | None = None,
        tails: pa.Table | None = None,
        links: pa.Table | None = None,
    ):
        self._averaged = averaged
        self.query_ids = asks["query_id"].combine_chunks()
        self.k = to_numpy(asks["k"]).astype(np.int64)
        keys = postings["key"]
        posting_ids = _flatten_field(postings, "id")
        if tails:
            # A stripe may contain tail entries of a posting list without any of its head entries.
            keys = pa.chunked_array([*keys.chunks, *tails["key"].chunks]).unique()
        fallback_ids = posting_ids[:0] if fillers is None else fillers["target_id"]
        self.target_ids = sorted_ids(posting_ids, fallback_ids)
        self._fillers = np.sort(index_of(fallback_ids, self.target_ids))
        self._lists = _lists_to_sparse_matrix(postings, len(keys), self.target_ids)
        self._hidden = (
            _to_sparse_matrix(
                hidden, "query_id", self.query_ids, "target_id", self.target_ids
            )
            if hidden
            else None
        )
        self._tails = None
        self._links = None
        query_keys = keys
        if tails:
            parent_idx, tail_entries = explode_structs(tails["entries"])
            coords = (
                index_of(tail_entries["id"], self.target_ids),
                index_of(tails["key"], keys)[parent_idx],
            )
            self._tails = SparseRows(
                len(self.target_ids), *coords, to_numpy(tail_entries["weight"])
            )
        if links is not None:
            query_keys, (parent_idx, link_entries) = links["key"], explode_structs(
                links["entries"]
            )
            self._links = SparseRows(
                len(links),
                parent_idx,
                index_of(link_entries["id"], keys),
                to_numpy(link_entries["weight"]),
            )
        self._queries = _to_sparse_matrix(
            queries, "query_id", self.query_ids, "key", query_keys
        )
        self._has_tail = np.isin(
            np.arange(len(keys)), self._tails.columns if tails else []
        )
        self._meets_tail = self._per_query(self._has_tail) > 0
        self._bars = np.maximum(get_min_scores(asks) - ROUNDING_MARGIN, 0) * averaged
        self._width = max(len(self.target_ids), len(keys), 1)
        self._places = np.empty(_CELLS_PER_BATCH + 2 * self._width, dtype=np.int32)

    def _per_query(self, values_per_list: np.ndarray) -> np.ndarray:
        """Sum the values of the posting lists that each query matches, directly or through links."""
        return self._queries.row_sums(
            self._links.row_sums(values_per_list) if self._links else values_per_list
        )

    def chunks(self) -> list[np.ndarray]:
        n_terms = self._per_query(1 + self._lists.lengths)
        if self._tails:
            n_terms += self._meets_tail * self._per_query(
                self._lists.row_sums(self._tails.lengths)
            )
        query_costs = np.maximum(
            n_terms / _TERM_BATCH_SIZE, self._width / _CELLS_PER_BATCH
        )
        return np.split(
            np.arange(len(query_costs)),
            np.flatnonzero(np.diff(np.floor(np.cumsum(query_costs)))) + 1,
        )

    def _find(self, terms: _Terms, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the index of each (row, column) pair in ``terms``, or -1 if it is missing."""
        flat_idx = rows * self._width + columns
        self._places[flat_idx] = -1
        self._places[terms.rows * self._width + terms.columns] = np.arange(
            len(terms.rows)
        )
        return self._places[flat_idx]

    def _carried(
        self, terms: _Terms, term_idx: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Scale the selected terms' totals and support by ``weights``.

        When not averaging, support is None, which counts each term as 1.
        """
        return terms.total[term_idx] * weights, (
            terms.mass[term_idx] * weights if self._averaged else None
        )

    def _times(self, terms: _Terms, matrix: SparseRows) -> _Terms:
        """Multiply by a sparse matrix. Terms with the same (row, column) are summed into the last one written."""
        term_idx, columns, weights = matrix.gather(terms.columns)
        rows = terms.rows[term_idx]
        positions = np.arange(len(term_idx), dtype=np.int32)
        flat_idx = rows * self._width + columns
        self._places[flat_idx] = positions
        group_idx = self._places[flat_idx].astype(np.int64)
        unique_idx = np.flatnonzero(group_idx == positions)
        total, support = (
            np.bincount(group_idx, values, len(term_idx))[unique_idx]
            for values in self._carried(terms, term_idx, weights)
        )
        return _Terms(rows[unique_idx], columns[unique_idx], total, support)

    def _below_floor(
        self, chunk: np.ndarray, candidates: _Terms, key_terms: _Terms
    ) -> np.ndarray:
        """Flag the weighted means that are below their query's threshold and cannot be raised to it by tail entries."""
        thresholds = self._bars[chunk]
        can_raise_score = self._has_tail[key_terms.columns] & (
            key_terms.total >= thresholds[key_terms.rows] * key_terms.mass
        )
        thresholds[key_terms.rows[can_raise_score]] = 0
        thresholds = thresholds[candidates.rows]
        return (thresholds > 0) & (candidates.total < thresholds * candidates.mass)

    def _scored(
        self, chunk: np.ndarray, candidates: _Terms, key_terms: _Terms
    ) -> _Terms:
        """Add tail contributions and replace the totals with rounded scores. Pruned and hidden pairs score -inf."""
        total, support, is_pruned = candidates.total, candidates.mass, []
        if self._meets_tail[chunk].any():
            is_pruned = self._below_floor(chunk, candidates, key_terms)
            incomplete_idx = np.flatnonzero(
                self._meets_tail[chunk][candidates.rows] & ~is_pruned
            )
            candidate_idx, keys, weights = self._tails.gather(
                candidates.columns[incomplete_idx]
            )
            candidate_idx = incomplete_idx[candidate_idx]
            match_idx = self._find(key_terms, candidates.rows[candidate_idx], keys)
            tail_contributions = self._carried(
                key_terms, match_idx[match_idx >= 0], weights[match_idx >= 0]
            )
            tail_total, tail_support = (
                np.bincount(candidate_idx[match_idx >= 0], values, len(total))
                for values in tail_contributions
            )
            total, support = total + tail_total, support + tail_support
        scores = round_scores(
            total / np.where(support > MIN_MASS, support, np.inf)
            if self._averaged
            else total
        )
        scores[is_pruned] = -np.inf
        if self._hidden:
            match_idx = self._find(candidates, *self._hidden.gather(chunk)[:2])
            scores[match_idx[match_idx >= 0]] = -np.inf
        return candidates._replace(total=scores, mass=support)

    def _unreached_fillers(
        self, chunk: np.ndarray, candidates: _Terms, top_k: _Terms
    ) -> _Terms:
        """Return unmatched fallback targets, lowest ids first, to pad results with fewer than k positive scores.

        Queries that match a list with a tail get all unmatched fallbacks, since tail entries can score any of them.
        """
        n_excluded = np.diff(
            np.searchsorted(candidates.rows, np.arange(len(chunk) + 1))
        )
        n_excluded += self._hidden.lengths[chunk] if self._hidden else 0
        needs_padding = (
            np.bincount(top_k.rows[top_k.total > 0], minlength=len(chunk))
            < self.k[chunk]
        )
        n_fallbacks = (
            np.minimum(len(self._fillers), self.k[chunk] + n_excluded) * needs_padding
        )
        rows, positions = expand_ranges(
            np.where(self._meets_tail[chunk], len(self._fillers), n_fallbacks)
        )
        fallbacks = _Terms(
            rows, self._fillers[positions], np.zeros(len(rows)), np.zeros(len(rows))
        )
        return (
            fallbacks.take(
                self._find(candidates, fallbacks.rows, fallbacks.columns) < 0
            )
            if len(rows)
            else fallbacks
        )

    def best(self, chunk: np.ndarray) -> tuple[_Terms, np.ndarray]:
        """Return the chunk's top-k results, with scores stored in ``total``, and their ranks."""
        rows, keys, weights = self._queries.gather(chunk)
        key_terms = _Terms(rows, keys, weights, np.ones(len(rows)))
        if self._links:
            key_terms = self._times(key_terms, self._links)
        scored = self._scored(chunk, self._times(key_terms, self._lists), key_terms)
        top_idx, ranks = top_k_per_row(
            scored.rows, scored.columns, scored.total, self.k[chunk]
        )
        fallbacks = self._unreached_fillers(chunk, scored, scored.take(top_idx))
        if len(fallbacks.rows):
            merged = _Terms(
                *map(
                    np.concatenate,
                    zip(
                        scored.take(top_idx), self._scored(chunk, fallbacks, key_terms)
                    ),
                )
            )
            scored = merged.take(np.argsort(merged.rows, kind="stable"))
            top_idx, ranks = top_k_per_row(
                scored.rows, scored.columns, scored.total, self.k[chunk]
            )
        is_valid = scored.total[top_idx] > -np.inf
        return scored.take(top_idx[is_valid]), ranks[is_valid]


def rank_posting_tile(
    averaged: bool, asks: pa.Table, **tables: pa.Table
) -> Iterator[dict]:
    """Yield the top ``k`` targets for each query in ``asks`` by dot product or, if ``averaged``, by weighted mean."""
    if not len(asks):
        return
    tile = _PostingTile(averaged, asks, **tables)
    chunk_results = []
    for chunk in tile.chunks():
        top_k, ranks = tile.best(chunk)
        chunk_results.append(
            (chunk[top_k.rows], top_k.columns, top_k.total, top_k.mass, ranks)
        )
    query_idx, target_idx, scores, support, ranks = map(
        np.concatenate, zip(*chunk_results)
    )
    yield {
        "query_id": tile.query_ids.take(query_idx),
        "k": tile.k[query_idx],
        "target_id": tile.target_ids.take(target_idx),
        "score": scores,
        "support": support.astype(float),
        "rank": ranks,
    }
