"""Exact deduplication by progressive refinement: compare lengths, then prefix hashes, then full hashes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from shelfrank.functions.hashing import hash_bucket
from shelfrank.llm.corpus import (
    WHITESPACE_CHARS,
    add_row_numbers,
    row_key,
    resample_rows,
    text_or_empty,
)
from shelfrank.operators.relational import skew_safe_join
from shelfrank.session import materialize

# Maximum number of 64-bit words in the candidate id bitmap, which bounds its broadcast size.
_BITMAP_WORDS = 2**21


def normalised_text() -> Column:
    """Return the text with all ``WHITESPACE_CHARS`` removed. Documents are duplicates when this value is equal."""
    return regexp_replace(text_or_empty(), f"[{WHITESPACE_CHARS}]+", "")


def content_hash() -> Column:
    """Return the hex SHA-256 digest of the normalised text."""
    return sha2(normalised_text(), 256)


def _duplicate_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the values of ``keys`` that occur in more than one row."""
    return rows.groupBy(*keys).count().filter("count > 1").select(*keys)


def _possibly_among(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Prefilter documents to the ids in ``wanted`` without shuffling any text. May return false positives.

    The ids are hashed into a fixed-size bitmap (a single-hash Bloom filter), so false positives increase as it fills.
    """
    word_index = hash_bucket(_BITMAP_WORDS, "doc_id").alias("_word")
    bit_mask = expr("shiftleft(1L, int(shiftrightunsigned(xxhash64(doc_id), 58)))")
    bitmap = wanted.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    return (
        docs.select("*", word_index)
        .join(broadcast(bitmap), "_word")
        .filter(col("_bits").bitwiseAND(bit_mask) != 0)
    )


def find_exact_duplicates(
    docs: DataFrame,
    prefix_chars: int = 256,
    carry: Mapping[str, Column] | None = None,
    with_hashes: bool = False,
) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept) per input row, followed by the named ``carry`` expressions.

    The first scan keeps only each text's length and the hash of its first ``prefix_chars`` characters. A document with
    a unique length, or a unique prefix for its length, has no duplicates. A second scan fully hashes only the rest.
    ``with_hashes`` adds ``text_sha256`` to every row; it is computed in the first scan, so the second is skipped.

    Each group keeps the text with the most code points before normalisation, then the smallest id, nulls last.
    If rows tie on both, exactly one is ``kept``. Null, empty and whitespace-only texts are all equal. Groups use
    map-side aggregation and are joined back with a skew-safe join, so they can be arbitrarily large.
    """
    carry = {
        **(carry or {}),
        **({"text_sha256": content_hash()} if with_hashes else {}),
    }
    rows = docs.select(
        "doc_id",
        "text",
        struct(*(value.alias(name) for name, value in carry.items())).alias("carry"),
    )
    signature_cols = {
        "length": octet_length(normalised_text()),
        "prefix": xxhash64(substring(normalised_text(), 1, prefix_chars)),
    }
    keys = list(signature_cols)
    detail_cols = {**signature_cols, "n_chars": length(text_or_empty())}
    signatures = materialize(
        rows.withColumns(detail_cols if with_hashes else signature_cols).drop("text")
    )
    same_length = skew_safe_join(
        signatures, _duplicate_keys(signatures, ["length"]), "length", "left_semi"
    )
    candidate_keys = materialize(_duplicate_keys(same_length, keys))

    if with_hashes:
        hashed = signatures.withColumn("hash", unhex("carry.text_sha256"))
    else:
        prefiltered = _possibly_among(
            rows, skew_safe_join(signatures, candidate_keys, keys, "left_semi")
        )
        hashed = prefiltered.withColumns(detail_cols).select(
            "doc_id", "carry", *detail_cols, unhex(content_hash()).alias("hash")
        )
    candidates = add_row_numbers(
        skew_safe_join(hashed, candidate_keys, keys, "left_semi")
    )

    sort_key = struct(
        -col("n_chars"), col("doc_id").isNull(), "doc_id", "carry", "row_no"
    )
    groups = candidates.groupBy("hash").agg(
        F.min(sort_key).alias("best"), count("*").alias("group_size")
    )
    candidate_results = skew_safe_join(candidates, groups, "hash").select(
        "doc_id",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        (col("row_no") == col("best.row_no")).alias("kept"),
        "carry.*",
    )
    unique_docs = skew_safe_join(signatures, candidate_keys, keys, "left_anti")
    return candidate_results.union(
        unique_docs.select("doc_id", "doc_id", lit(1), lit(True), "carry.*")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` using ``find_exact_duplicates``, preserving all columns."""
    return resample_rows(
        docs,
        find_exact_duplicates(docs, carry={"row_key": row_key()}),
        row_key(),
        col("kept"),
    )
