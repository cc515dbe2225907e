"""Pack tokenized documents into as few fixed-length sequences as possible, splitting only those that do not fit."""

from __future__ import annotations

import math
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    inline,
    sort_array,
    struct,
)

from shelfrank.functions.hashing import DEFAULT_SEED, seeded_hash
from shelfrank.kernels.arrays import index_of, to_numpy
from shelfrank.llm.corpus import (
    decodable_text,
    iter_chunks,
    with_memory_release,
    add_row_numbers,
)
from shelfrank.llm.packing_plan import Configuration, plan_sequences
from shelfrank.llm.tokenizer import BroadcastTokenizer, broadcast_tokenizer
from shelfrank.operators.ordering import Order, with_position
from shelfrank.operators.relational import number_duplicates
from shelfrank.operators.tiles import type_of

# Each task clears its cache of encoded pre-tokens when the cache exceeds this size.
_MEMO_BYTES = 32 * 2**20


class _TextEncoder:
    """Batch text encoder that caches pre-token encodings and only encodes cache misses."""

    def __init__(self, tokenizer: BroadcastTokenizer):
        self.cut = tokenizer.cut
        self.encode = tokenizer.load_encoder()
        self.memo = pa.record_batch(
            {
                "pre_token": pa.array([], pa.string()),
                "ids": pa.array([], pa.large_binary()),
            }
        )

    def __call__(self, texts: pa.Array) -> list[memoryview]:
        """Return each text's token ids as a buffer of unsigned 32-bit integers."""
        if self.memo.nbytes > _MEMO_BYTES:
            self.memo = self.memo.slice(0, 0)
        pre_tokens, bounds = self.cut(texts)
        dict_encoded = pre_tokens.dictionary_encode()
        cache_idx = index_of(dict_encoded.dictionary, self.memo["pre_token"])
        misses = dict_encoded.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self.memo) + np.arange(len(misses))
        new_ids = [
            array("I", self.encode(pre_token)).tobytes()
            for pre_token in misses.to_pylist()
        ]
        self.memo = pa.concat_batches(
            [self.memo, pa.record_batch([misses, new_ids], schema=self.memo.schema)]
        )

        _, offsets, ids = (
            self.memo["ids"].take(cache_idx[to_numpy(dict_encoded.indices)]).buffers()
        )
        text_starts = np.frombuffer(offsets, np.int64)[bounds].tolist()
        return [memoryview(ids)[start:end] for start, end in pairwise(text_starts)]


def _tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    end_id: int,
    with_ids: bool,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``max_tokens`` tokens.

    Returns (doc_id, piece, start, length, ids_crc32), then ``ids`` if ``with_ids`` is set, then ``extra_cols``.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive.")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    fields = {
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids_crc32": pa.int64(),
    }
    arrow_type = pa.list_(pa.struct({**fields, "ids": pa.list_(pa.int32())}))

    def split_into_pieces(text_ids: memoryview) -> list[tuple]:
        ids = np.frombuffer(b"".join([text_ids, end_id.to_bytes(4, "little")]), "<i4")
        bounds = pairwise(
            [0, *range((len(ids) - 1) % max_tokens + 1, len(ids) + 1, max_tokens)]
        )
        return [
            (
                piece_no,
                start,
                end - start,
                zlib.crc32(ids[start:end]),
                ids[start:end] if with_ids else None,
            )
            for piece_no, (start, end) in enumerate(bounds)
        ]

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in iter_chunks(batches):
            encoder = encoder or _TextEncoder(tokenizer)
            pieces = pa.array(
                [split_into_pieces(ids) for ids in encoder(chunk["text"])], arrow_type
            )
            yield pa.record_batch({"doc": chunk["doc"], "pieces": pieces})

    texts = docs.select(struct("doc_id", *extra_cols).alias("doc"), decodable_text())
    piece_type = "struct<piece: int, start: long, length: long, ids_crc32: long, ids: array<int>>"
    pieces = texts.mapInArrow(
        with_memory_release(tokenize),
        f"doc {type_of(texts, 'doc')}, pieces array<{piece_type}>",
    )
    return pieces.select("doc.*", inline("pieces")).select(
        "doc_id", *fields, *["ids"] * with_ids, *extra_cols
    )


def golden_stride(n_positions: int) -> int:
    """Return a stride near ``n_positions / phi`` that visits every position exactly once with low discrepancy.

    A stride's discrepancy is bounded by the sum of its continued fraction terms, so the smallest sum is chosen.
    """

    def sum_partial_quotients(step: int) -> int:
        total, dividend = 0, n_positions
        while step:
            total, dividend, step = total + dividend // step, step, dividend % step
        return total

    ideal = round(n_positions * (math.sqrt(5) - 1) / 2)
    coprime_steps = [
        step
        for step in range(max(1, ideal - 50), ideal + 51)
        if math.gcd(step, n_positions) == 1
    ]
    return min(
        coprime_steps, key=lambda step: (sum_partial_quotients(step), abs(step - ideal))
    )


def _slot_runs(plan: Counter[Configuration]) -> np.ndarray:
    """Run-length encode the slots, sorted by length, as (first slot, first sequence, slots per sequence, offset)."""
    runs, first_sequence = [], 0
    for lengths, n_sequences in sorted(plan.items()):
        offset = 0
        for length, n_slots in Counter(lengths).items():
            runs.append(
                (length, n_sequences * n_slots, first_sequence, n_slots, offset)
            )
            offset += length * n_slots
        first_sequence += n_sequences
    _, run_sizes, *other_fields = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    return np.stack([run_sizes.cumsum() - run_sizes, *other_fields])


def place_pieces(pieces: DataFrame, max_tokens: int, order: Order) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``max_tokens``.

    Only the length histogram is collected to the driver, and only the plan, whose size depends on ``max_tokens`` alone,
    is sent to executors. Pieces are range-partitioned and sorted by length, so one length may span many tasks, and the
    n-th piece is assigned the n-th slot. Sequence ids are permuted with a golden-ratio stride, so any contiguous id
    range is a roughly proportional sample of each length and of each range of ``order`` within a length.
    """
    numbered = add_row_numbers(pieces)
    histogram = np.zeros(max_tokens + 1, np.int64)
    for length, n_pieces in numbered.groupBy("length").count().collect():
        histogram[length] = n_pieces
    plan = plan_sequences(histogram)
    runs = _slot_runs(plan)
    n_sequences = max(plan.total(), 1)

    @arrow_udf("sequence_id long, offset long")
    def find_slot(positions: pa.Array, lengths: pa.Array) -> pa.Array:
        first_slot, first_sequence, n_slots, offset = runs[
            :, np.searchsorted(runs[0], positions, side="right") - 1
        ]
        sequence_idx, slot_idx = np.divmod(to_numpy(positions) - first_slot, n_slots)
        columns = [first_sequence + sequence_idx, offset + slot_idx * to_numpy(lengths)]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    assigned = with_position(numbered, ["length", *order, "row_no"]).withColumn(
        "slot", find_slot("position", "length")
    )
    permuted_id = (
        col("slot.sequence_id").cast("decimal(19)")
        * golden_stride(n_sequences)
        % n_sequences
    )
    return assigned.select(
        *pieces.columns, permuted_id.cast("long").alias("sequence_id"), "slot.offset"
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2_048,
    end_id: int = 0,
    with_ids: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``max_tokens`` tokens.

    Returns (doc_id, piece, start, length, ids_crc32, sequence_id, offset) per piece, plus ``ids`` if ``with_ids``.

    ``end_id`` is appended to every document, so a null or empty text yields one token. Only documents longer than a
    sequence are split: the first piece holds the remainder and the rest are full length. ``start`` is the piece's token
    offset in the document, and ``ids_crc32`` is the checksum of its ids as little-endian 32-bit integers. Sequences are
    numbered from 0 and filled contiguously. Rows are not deduplicated. The seed breaks ties among equal-length pieces.
    """
    pieces = _tokenize_into_pieces(docs, tokenizer_path, max_tokens, end_id, with_ids)
    return place_pieces(
        pieces,
        max_tokens,
        [seeded_hash(seed, "packing", "doc_id", "piece", "ids_crc32")],
    )


def pack_mix(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2_048,
    end_id: int = 0,
    with_ids: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Pack like ``pack_documents``, keeping sources interleaved when sequences are read in id order.

    Each piece also has its ``source`` and a zero-based ``copy_no`` that distinguishes duplicate rows. Any long range of
    sequences roughly preserves the source proportions, and copies of a document are placed independently.
    """
    pieces = number_duplicates(
        _tokenize_into_pieces(
            docs, tokenizer_path, max_tokens, end_id, with_ids, ["source"]
        )
    )
    shuffle_key = seeded_hash(
        seed, "packing", "doc_id", "piece", "ids_crc32", "copy_no"
    )
    return place_pieces(pieces, max_tokens, ["source", shuffle_key])


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """Assemble (sequence_id, ids, doc_ids, offsets) training rows from ``pack_documents(..., with_ids=True)``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.selectExpr(
        "sequence_id",
        "flatten(pieces.ids) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )
