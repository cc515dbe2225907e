"""Document fingerprinting with content-defined chunking.

A chunk ends where a gear hash of the last 16 bytes falls below a threshold, so an edit moves only nearby boundaries.
A strict threshold applies until a chunk reaches its target size and a looser one after that, which keeps chunk sizes
similar (FastCDC; Xia et al., 2016). A fingerprint is the set of a text's chunks, each encoded as a 64-bit code: 48
bits of its digest, then its length. Texts are compared by containment: the fraction of bytes in shared chunks.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    lower,
    lpad,
    posexplode,
    size,
    substr,
    transform,
    try_divide,
)

from shelfrank.functions.numeric import as_column
from shelfrank.operators.relational import skew_safe_join

# Target chunk size, about ten words: short enough for a sentence to get its own chunk, too long to recur by chance.
NORMAL_BYTES = 64

# A random 16-bit number for each byte value. It is shifted once per byte, so it drops out of the hash after 16 bytes.
GEAR = np.frombuffer(hashlib.shake_128(b"gear").digest(512), "<u2")
WINDOW = 16

# Chunk sizes range from target / SPREAD to about target * SPREAD. The per-byte boundary probability is
# 1 / (target * SPREAD) before the target size and SPREAD / target after it.
SPREAD = 4

_LENGTH_MASK = 2**16 - 1
_SCAN_BATCH_BYTES = 2**20


def _boundary_marks(text: bytes, normal_bytes: int) -> tuple[bytes, bytes, bytes]:
    """Return per-byte masks of character starts, and of starts whose preceding hash passes the strict or loose test."""
    byte_values = np.frombuffer(text, np.uint8)
    strict = []
    loose = []
    char_starts = byte_values & 0xC0 != 0x80
    for offset in range(0, len(text) - WINDOW, _SCAN_BATCH_BYTES):
        hashes = GEAR.take(
            byte_values[
                offset : min(offset + _SCAN_BATCH_BYTES + WINDOW, len(text)) - 1
            ]
        )
        for width in (1, 2, 4, 8):
            hashes = hashes[width:] + (hashes[:-width] << width)
        can_split = char_starts[offset + WINDOW : offset + WINDOW + len(hashes)]
        strict.append(can_split & (hashes < 2**WINDOW // (normal_bytes * SPREAD)))
        loose.append(can_split & (hashes < 2**WINDOW * SPREAD // normal_bytes))
    return (
        char_starts.tobytes(),
        b"".join([bytes(WINDOW), *strict]),
        b"".join([bytes(WINDOW), *loose]),
    )


def chunk_bounds(text: bytes, normal_bytes: int = NORMAL_BYTES) -> array:
    """Return the byte offset of each chunk, followed by the text length. Boundaries never split a character."""
    char_starts, strict, loose = _boundary_marks(text, normal_bytes)
    min_bytes = max(normal_bytes // SPREAD, WINDOW)
    max_bytes = normal_bytes * SPREAD
    bounds, start = array("q", [0]), 0
    while start < len(text):
        end = strict.find(1, start + min_bytes, start + normal_bytes)
        if end < 0:
            end = loose.find(1, start + normal_bytes, start + max_bytes)
        if end < 0:
            end = char_starts.find(1, start + max_bytes, start + max_bytes + 3)
        start = end if end > 0 else min(start + max_bytes + 3, len(text))
        bounds.append(start)
    return bounds


def chunk_codes(text: bytes, bounds: array) -> np.ndarray:
    """Return the 64-bit code of each chunk, in text order."""
    digests = np.fromiter(
        (xxhash.xxh3_64_intdigest(text[start:end]) for start, end in pairwise(bounds)),
        np.uint64,
    )
    return digests.view(np.int64) & ~_LENGTH_MASK | np.diff(bounds)


def _apply_chunking_udf(
    text: Column | str,
    normal_bytes: int,
    postprocess: Callable[[np.ndarray], np.ndarray],
) -> Column:
    if not 2 * WINDOW <= normal_bytes <= 8_192:
        raise ValueError(f"normal_bytes must be from {2 * WINDOW} to 8192.")

    @arrow_udf("array<long>")
    def chunk_texts(texts: pa.Array) -> pa.Array:
        contents = (text.as_py() or b"" for text in texts)
        codes = [
            postprocess(chunk_codes(content, chunk_bounds(content, normal_bytes)))
            for content in contents
        ]
        return pa.array(codes, pa.list_(pa.int64()))

    return chunk_texts(as_column(text).cast("binary"))


def fingerprint(text: Column | str, normal_bytes: int = NORMAL_BYTES) -> Column:
    """Return the sorted, distinct chunk codes of the full text, or an empty array for a null or empty text."""
    return _apply_chunking_udf(
        text, normal_bytes, lambda codes: np.unique_counts(codes).values
    )


def fingerprint_to_hex(codes: Column | str) -> Column:
    """Format a fingerprint as 16 hex digits per chunk."""
    return lower(
        array_join(transform(codes, lambda code: lpad(F.hex(code), 16, "0")), "")
    )


def containment(query: Column | str, reference: Column | str) -> Column:
    """Return the fraction of ``query`` bytes in ``reference``. An empty query scores 1 if both are empty, else 0."""

    def sum_chunk_bytes(codes: Column | str) -> Column:
        return aggregate(
            codes,
            lit(0).cast("long"),
            lambda total, code: total + code.bitwiseAND(_LENGTH_MASK),
        )

    ratio = try_divide(
        sum_chunk_bytes(array_intersect(query, reference)), sum_chunk_bytes(query)
    )
    return coalesce(ratio, (size(reference) == 0).cast("double"))


def chunk_documents(docs: DataFrame, normal_bytes: int = NORMAL_BYTES) -> DataFrame:
    """Return (doc_id, chunk, n_bytes, code) per chunk. A row's chunks are numbered from 0 and cover its UTF-8 bytes."""
    chunks = docs.select(
        "doc_id",
        posexplode(_apply_chunking_udf("text", normal_bytes, np.asarray)).alias(
            "chunk", "code"
        ),
    )
    return chunks.select(
        "doc_id", "chunk", col("code").bitwiseAND(_LENGTH_MASK).alias("n_bytes"), "code"
    )


def fingerprint_documents(
    docs: DataFrame, normal_bytes: int = NORMAL_BYTES
) -> DataFrame:
    """Return (doc_id, fingerprint) per input row, without a shuffle.

    Equal texts, including duplicate rows, have equal fingerprints. A chunk repeated within a text counts once, and a
    null or empty text has no chunks. Texts are never truncated; memory use is a few times the size of the text.
    """
    return docs.select("doc_id", fingerprint("text", normal_bytes).alias("fingerprint"))


def compare_documents(fingerprints: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return (doc_id, other_id, contained, contains) for (doc_id, other_id) ``pairs``.

    ``fingerprints`` is the output of ``fingerprint_documents``. ``contained`` is the fraction of the first document
    found in the other, and ``contains`` is the reverse. Pairs with a null or unknown id are dropped, and a duplicate id
    produces one row for each of its fingerprints.
    """
    doc_codes = fingerprints.select("doc_id", "fingerprint")
    joined = skew_safe_join(
        skew_safe_join(pairs.select("doc_id", "other_id"), doc_codes, "doc_id"),
        doc_codes.toDF("other_id", "other"),
        "other_id",
    )
    contained = containment("fingerprint", "other")
    contains = containment("other", "fingerprint")
    return joined.select(
        "doc_id", "other_id", contained.alias("contained"), contains.alias("contains")
    )


def shared_spans(codes: np.ndarray, other_codes: np.ndarray) -> list[tuple[int, int]]:
    """Return the byte offset and length of each maximal run of chunk ``codes`` that all appear in ``other_codes``."""
    bounds = np.append(0, np.cumsum(codes & _LENGTH_MASK))
    edges = bounds[np.diff(np.isin(codes, other_codes), prepend=False, append=False)]
    return list(zip(edges[::2].tolist(), (edges[1::2] - edges[::2]).tolist()))


def shared_passages(
    docs: DataFrame, pairs: DataFrame, normal_bytes: int = NORMAL_BYTES
) -> DataFrame:
    """Return (doc_id, other_id, start, n_bytes, passage) for passages of a pair's first document found in the other.

    A passage is a maximal run of chunks that also appear in the other document, in any order. ``start`` is a zero-based
    UTF-8 byte offset. A copied span loses about one chunk at each end, where the two texts' chunk boundaries are not
    aligned. A passage repeated in the first document is reported at each occurrence.

    Only documents in the (doc_id, other_id) ``pairs`` are chunked, in full and once per side regardless of how many
    pairs they are in. Pairs are deduplicated, and a duplicate id matches each of its rows. Null or unknown ids and null
    or empty texts produce no rows. Other columns are not read.
    """

    @arrow_udf("array<struct<start: int, n_bytes: int>>")
    def find_spans(left_codes: pa.Array, right_codes: pa.Array) -> pa.Array:
        spans = [
            shared_spans(left.values.to_numpy(), right.values.to_numpy())
            for left, right in zip(left_codes, right_codes)
        ]
        return pa.array(
            spans, pa.list_(pa.struct({"start": pa.int32(), "n_bytes": pa.int32()}))
        )

    def select_paired_docs(id_col: str) -> DataFrame:
        ids = distinct_pairs.select(col(id_col).alias("doc_id")).distinct()
        return skew_safe_join(
            docs.select("doc_id", col("text").cast("binary")),
            ids,
            "doc_id",
            "left_semi",
        )

    def with_passage(span: Column) -> Column:
        return span.withField(
            "passage", substr("text", span.start + 1, span.n_bytes).cast("string")
        )

    distinct_pairs = pairs.select("doc_id", "other_id").distinct()
    chunked_docs = select_paired_docs("doc_id").withColumn(
        "codes", _apply_chunking_udf("text", normal_bytes, np.asarray)
    )
    other_fingerprints = fingerprint_documents(
        select_paired_docs("other_id"), normal_bytes
    ).toDF("other_id", "other")
    joined = skew_safe_join(
        skew_safe_join(distinct_pairs, other_fingerprints, "other_id"),
        chunked_docs,
        "doc_id",
    ).withColumn("spans", find_spans("codes", "other"))
    passages = joined.select(
        "doc_id", "other_id", transform("spans", with_passage).alias("passages")
    )
    return passages.select("doc_id", "other_id", inline("passages"))
