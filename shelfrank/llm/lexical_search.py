"""Top-k BM25 search with integer scoring and bitmask-based pruning.

A single pass splits the corpus into segments and builds an inverted index for each, keeping only the postings of query
terms. Segments and queries (``items``) are then processed in tiles of bounded size. Within a tile, each query term sets
one bit in the mask of every document that contains it. A document's score is bounded by the sum of the maximum scores
of the terms in its mask, so distinct masks are scored in descending order of that upper bound until it drops below the
k-th best score.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    array_remove,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    ln,
    octet_length,
    regexp_extract_all,
    size,
    struct,
    translate,
    when,
)

from shelfrank.kernels.arrays import index_of, to_numpy, explode_structs
from shelfrank.kernels.sparse import SparseRows
from shelfrank.llm.corpus import decodable_text, iter_chunks
from shelfrank.operators.ordering import top_k
from shelfrank.operators.relational import skew_safe_join, small_table
from shelfrank.operators.tiles import Grid, apply_per_tile, count_chunks, type_of
from shelfrank.session import TaskSizes, materialize_and_measure

# A term is a run of digits, ASCII letters and non-ASCII characters. Only A-Z are lowercased.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

# Sentinel term for the row that stores a segment's document ids and lengths. It never occurs in a text.
_DOC_LIST_TERM = ""

# Above this size, the query terms are joined with a shuffle instead of a broadcast.
_BROADCAST_BYTES = 16 * 2**20

_ITEMS_PER_TILE = 1_024
_MASK_BITS = 64


class Bm25(NamedTuple):
    """BM25 parameters: term frequency saturation (k1) and document length normalization (b)."""

    k1_tenths: int = 8
    b_percent: int = 90

    def dampers(self, doc_lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return k1 times each document's length norm, in thousandths. Uses Python ints to avoid overflow."""
        scaled_lengths = [
            self.b_percent * length * n_docs // n_terms
            for length in doc_lengths.tolist()
        ]
        return self.k1_tenths * (
            100 - self.b_percent + np.array(scaled_lengths, np.int64)
        )


def _build_inverted_index(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per segment: its document list, then each term's document indices and term frequencies."""
    for chunk_no, chunk in enumerate(iter_chunks(batches)):
        normalized = pa.array(
            [
                text.translate(_NORMALIZATION_TABLE)
                for text in chunk["text"].to_pylist()
            ],
            pa.string(),
        )
        words = pc.ascii_split_whitespace(normalized)
        valid = pc.not_equal(words.flatten(), "")
        terms = words.flatten().filter(valid).dictionary_encode()
        doc_idx = pc.list_parent_indices(words).filter(valid)
        keys = to_numpy(terms.indices).astype(np.int64) * len(chunk) + to_numpy(doc_idx)
        keys, counts = np.unique(keys, return_counts=True)
        starts = np.searchsorted(
            keys, np.arange(len(terms.dictionary) + 1) * len(chunk)
        )
        counts = np.append(
            np.bincount(to_numpy(doc_idx), minlength=len(chunk)), counts
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "segment": np.full(
                    len(starts), TaskContext.get().partitionId() << 32 | chunk_no
                ),
                "term": pa.concat_arrays(
                    [pa.array([_DOC_LIST_TERM]), terms.dictionary]
                ),
                "doc_ids": pa.ListArray.from_arrays(
                    np.append(0, np.full(len(starts), len(chunk))), chunk["doc_id"]
                ),
                "places": pa.ListArray.from_arrays(
                    np.append(0, starts), (keys % len(chunk)).astype(np.int32)
                ),
                "counts": pa.ListArray.from_arrays(
                    np.append(0, starts + len(chunk)), counts
                ),
            }
        )


class MaskIndex:
    """Inverted index for one tile, storing an impact score for each (term, document) posting."""

    def __init__(self, impacts: SparseRows, n_docs: int):
        self._impacts, self._n_docs = impacts, n_docs
        self._peaks = np.maximum.reduceat(impacts.values, impacts.starts[:-1])

    def scores(self, terms: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
        """Return each document's score for one query. Documents pruned from the top ``k`` by their mask get 0."""
        term_bounds = weights * self._peaks[terms]
        # The lowest-scoring terms of a very long query share the last bit, which only loosens that bit's upper bound.
        bits = np.minimum(np.argsort(np.argsort(-term_bounds)), _MASK_BITS - 1)
        masks = np.zeros(self._n_docs, "<u8")
        starts = self._impacts.starts
        for term, bit in zip(terms.tolist(), bits.tolist()):
            masks[self._impacts.columns[starts[term] : starts[term + 1]]] |= np.uint64(
                1 << bit
            )
        unique_masks, mask_idx = np.unique(masks, return_inverse=True)
        bit_bounds = np.zeros(_MASK_BITS, np.int64)
        np.add.at(bit_bounds, bits, term_bounds)
        mask_bounds = (
            np.unpackbits(unique_masks.view(np.uint8), bitorder="little").reshape(
                -1, _MASK_BITS
            )
            @ bit_bounds
        )

        term_idx, doc_idx, impacts = self._impacts.gather(terms)
        mask_ranks = np.argsort(np.argsort(-mask_bounds))[mask_idx][doc_idx]
        scores = np.zeros(self._n_docs, np.int64)
        threshold = 1
        n_scored = 0
        # A mask that can only tie the k-th score is still a candidate, since a lower doc_id wins the tie.
        while n_scored < (n_candidates := np.count_nonzero(mask_bounds >= threshold)):
            batch_end = min(n_candidates, 4 * n_scored + k)
            batch = np.flatnonzero((mask_ranks >= n_scored) & (mask_ranks < batch_end))
            np.add.at(scores, doc_idx[batch], weights[term_idx[batch]] * impacts[batch])
            top_scores = np.sort(scores[scores >= threshold])
            threshold = top_scores[-k] if len(top_scores) >= k else threshold
            n_scored = batch_end
        return scores


def _rank_tile(
    bm25: Bm25,
    n_docs: int,
    n_terms: int,
    k: int,
    rosters: pa.Table,
    postings: pa.Table,
    items: pa.Table,
) -> Iterator[dict]:
    """Yield each query's top ``k`` documents within a tile. ``rosters`` holds the document list of each segment."""
    if not len(postings) or not len(items):
        return
    doc_ids = pc.list_flatten(rosters["doc_ids"])
    sizes = to_numpy(pc.list_value_length(rosters["doc_ids"]))
    norms = bm25.dampers(to_numpy(pc.list_flatten(rosters["counts"])), n_docs, n_terms)
    vocabulary = postings["term"].unique()
    doc_freqs = to_numpy(pc.list_value_length(postings["places"]))
    segment_offsets = (np.cumsum(sizes) - sizes)[
        index_of(postings["target_id"], rosters["target_id"])
    ]
    doc_idx = np.repeat(segment_offsets, doc_freqs) + to_numpy(
        pc.list_flatten(postings["places"])
    )
    tf = to_numpy(pc.list_flatten(postings["counts"])).astype(np.int64)
    term_idx = np.repeat(index_of(postings["term"], vocabulary), doc_freqs)
    impacts = SparseRows(
        len(vocabulary), term_idx, doc_idx, 10**9 * tf // (1_000 * tf + norms[doc_idx])
    )
    index = MaskIndex(impacts, len(doc_ids))
    id_ranks = np.argsort(to_numpy(pc.sort_indices(doc_ids)))

    query_idx, terms = explode_structs(items["terms"])
    query_weights = SparseRows(
        len(items),
        query_idx,
        index_of(terms["term"], vocabulary),
        to_numpy(terms["weight"]),
    )
    for query in np.flatnonzero(query_weights.lengths):
        scores = index.scores(*query_weights.gather(query[None])[1:], k)
        hits = np.flatnonzero(scores)
        top_hits = hits[np.lexsort((id_ranks[hits], -scores[hits]))[:k]]
        item_id = pa.repeat(items["query_id"][query], len(top_hits))
        yield {
            "item_id": item_id,
            "doc_id": doc_ids.take(top_hits),
            "score": scores[top_hits],
        }


def _build_segments(docs: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Index the corpus and return each segment's document list and its postings for ``query_terms``."""
    terms = (
        query_terms.select("term")
        .union(small_table(docs.sparkSession, [(_DOC_LIST_TERM,)], "term string"))
        .distinct()
    )
    terms, stats = materialize_and_measure(
        terms, n_bytes=F.sum(octet_length("term") + 64)
    )
    id_type = type_of(docs, "doc_id")
    schema = f"segment long, term string, doc_ids array<{id_type}>, places array<int>, counts array<int>"
    index = docs.select(
        "doc_id", decodable_text().cast("binary").alias("text")
    ).mapInArrow(_build_inverted_index, schema)
    return skew_safe_join(
        index,
        broadcast(terms) if stats.n_bytes <= _BROADCAST_BYTES else terms,
        "term",
        "left_semi",
    )


def search_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Return the top ``k`` documents with a positive BM25 score for each (item_id, text) query in ``items``.

    The output columns are (item_id, rank, doc_id, score).

    Let N be the number of documents with at least one term, L their total length in terms, and df a term's document
    frequency. The term's IDF weight is w = floor(1000 ln((2N + 2) / (2 df + 1))). A query term that occurs tf times in
    a document of length n contributes
    w * (10^9 tf div (1000 tf + k1_tenths * (100 - b_percent + b_percent * n * N div L))) to its score.

    Ties are broken by ascending doc_id, nulls last. ``docs`` is not deduplicated, so duplicates may appear in the
    results. Rows of ``items`` with the same id, including null, are merged into one query with the union of their
    terms. Null and empty texts have no terms, so such queries return no rows. An empty corpus gives an empty result.
    """
    if k < 1 or bm25.k1_tenths < 0 or not 0 <= bm25.b_percent <= 100:
        raise ValueError(
            "k must be positive, k1_tenths not negative, and b_percent from 0 to 100."
        )
    normalized = translate(
        decodable_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    term = explode(array_distinct(regexp_extract_all(normalized, lit(TERM_PATTERN), 0)))
    terms = items.select(
        col("item_id").alias("query_id"), term.alias("term")
    ).distinct()
    terms, query_stats = materialize_and_measure(
        terms, n_items=approx_count_distinct("query_id"), n_terms=count("*")
    )

    is_doc_list = col("term") == _DOC_LIST_TERM
    segments, stats = materialize_and_measure(
        _build_segments(docs, terms).withColumnRenamed("segment", "target_id"),
        n_docs=F.sum(when(is_doc_list, size(array_remove("counts", 0)))),
        n_terms=F.sum(
            when(is_doc_list, expr("aggregate(counts, 0L, (total, n) -> total + n)"))
        ),
        n_entries=F.sum(size("counts")),
    )
    doc_lists = segments.filter(is_doc_list).select("target_id", "doc_ids", "counts")
    postings = segments.filter(~is_doc_list).drop("doc_ids")
    idf = floor(
        1_000 * ln(lit(2.0 * stats.n_docs + 2) / (2 * F.sum(size("places")) + 1))
    ).alias("weight")
    weighted_terms = skew_safe_join(
        terms, postings.groupBy("term").agg(idf).filter("weight > 0"), "term"
    )
    queries = weighted_terms.groupBy("query_id").agg(
        collect_list(struct("term", "weight")).alias("terms")
    )

    max_entries = count_chunks(TaskSizes.of(docs.sparkSession).tile_entries, 4)
    n_blocks = max(
        count_chunks(query_stats.n_items, _ITEMS_PER_TILE),
        count_chunks(query_stats.n_terms, max_entries),
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    grid = Grid(n_blocks, count_chunks(stats.n_entries, max_entries)).filling(
        parallelism, by_stripes=True
    )
    if n_blocks > 1:
        postings = skew_safe_join(
            postings, grid.in_blocks(terms).select("block", "term").distinct(), "term"
        )
    inputs = {
        "rosters": grid.in_tiles(doc_lists),
        "postings": grid.in_tiles(postings),
        "items": grid.in_tiles(queries),
    }
    schema = f"item_id {type_of(items, 'item_id')}, doc_id {type_of(docs, 'doc_id')}, score long"
    hits = apply_per_tile(
        partial(_rank_tile, bm25, stats.n_docs, stats.n_terms, k),
        schema,
        grid.n_tiles,
        **inputs,
    )
    top_hits = top_k(hits, ["item_id"], [desc("score"), asc_nulls_last("doc_id")], k)
    return top_hits.select("item_id", "rank", "doc_id", "score")
