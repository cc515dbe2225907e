"""Cell search kernels: select the cells each query must probe and find its top-k matches within one stripe."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.kernels.arrays import batch_indices, index_of, to_numpy, sorted_ids
from shelfrank.kernels.selection import (
    Scorer,
    top_k_per_row,
    get_min_scores,
    round_scores,
)
from shelfrank.kernels.sparse import SparseRows

_QUERY_BATCH_SIZE = 512


def cells_in_doubt(
    ceiling: Scorer,
    queries: pa.Table,
    targets: pa.Table,
    entries: pa.Table | None = None,
) -> Iterator[dict]:
    """Yield unvisited (query_id, cell) pairs whose upper bound could beat ``floor``, breaking ties on ``last_id``."""
    if not len(queries) or not len(targets):
        return
    scoring = ceiling(queries, targets, entries)
    min_scores = get_min_scores(queries)
    cells = targets if scoring.order is None else targets.take(scoring.order)
    query_ids = queries["query_id"].combine_chunks()
    ids = sorted_ids(cells["target_id"], queries["last_id"])
    first_id_ranks = index_of(cells["target_id"], ids)
    last_id_ranks = index_of(queries["last_id"], ids)
    visited_lists = queries["visited"].combine_chunks()
    visited = SparseRows(
        len(queries),
        to_numpy(pc.list_parent_indices(visited_lists)),
        index_of(visited_lists.flatten(), cells["cell"]),
    )
    for batch in batch_indices(len(queries), _QUERY_BATCH_SIZE):
        bounds = round_scores(scoring.block(batch))
        threshold = min_scores[batch, None]
        is_candidate = (bounds > threshold) | (
            (bounds == threshold) & (first_id_ranks <= last_id_ranks[batch, None])
        )
        is_candidate[visited.gather(batch)[:2]] = False
        rows, columns = np.nonzero(is_candidate)
        yield {
            "query_id": query_ids.take(batch[rows]),
            "cell": to_numpy(cells["cell"])[columns],
        }


def rank_visited_cells(
    rank_cell: Callable[..., Iterable[dict]],
    queries: pa.Table,
    targets: pa.Table,
    **others: pa.Table,
) -> Iterator[dict]:
    """Yield each query's top ``k`` targets for one measure, from cells whose ``bit`` is set in its ``visits`` mask."""
    if not len(queries) or not len(targets):
        return
    query_ids = queries["query_id"].combine_chunks()
    target_ids = sorted_ids(targets["target_id"])
    probe_masks = to_numpy(queries["visits"])
    cell_bits = to_numpy(targets["bit"])
    k = to_numpy(queries["k"]).astype(np.int64)
    min_scores = get_min_scores(queries)
    queries = queries.select([name for name in queries.column_names if name != "floor"])
    rows = target_indices = ranks = np.empty(0, np.int64)
    scores, measure = np.empty(0), None
    for bit in np.unique(cell_bits):
        probes_cell = probe_masks & bit != 0
        cell_queries = queries.append_column(
            "floor", pa.array(min_scores.copy())
        ).filter(probes_cell)
        batches = rank_cell(
            queries=cell_queries, targets=targets.filter(cell_bits == bit), **others
        )
        if not (
            match_tables := [
                pa.table(batch) for batch in batches if len(batch["score"])
            ]
        ):
            continue
        matches = pa.concat_tables(match_tables)
        candidates = (
            index_of(matches["query_id"], query_ids),
            index_of(matches["target_id"], target_ids),
            to_numpy(matches["score"]),
        )
        merged, measure = (
            list(map(np.append, (rows, target_indices, scores), candidates)),
            matches["measure"][0],
        )
        order = np.argsort(merged[0], kind="stable")
        top_k, ranks = top_k_per_row(*(column[order] for column in merged), k)
        rows, target_indices, scores = (column[order[top_k]] for column in merged)
        min_scores[rows[ranks == k[rows]]] = scores[ranks == k[rows]]
    if len(rows):
        yield {
            "measure": pa.repeat(measure, len(rows)),
            "query_id": query_ids.take(rows),
            "k": k[rows],
            "target_id": target_ids.take(target_indices),
            "score": scores,
            "rank": ranks,
        }
