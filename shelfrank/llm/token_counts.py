"""Count tokens per document without materializing token ids.

Each distinct pre-token in the corpus is encoded once. A document's token count is the sum of frequency times piece
count over its pre-tokens. Pre-token frequencies are heavily skewed, so the join is split in two: the most common
pre-tokens are broadcast and joined map-side, and only the long tail is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, inline, log2, octet_length

from shelfrank.kernels.arrays import index_of, to_numpy
from shelfrank.llm.corpus import decodable_text, iter_chunks, add_row_numbers
from shelfrank.llm.tokenizer import BroadcastTokenizer, broadcast_tokenizer
from shelfrank.session import materialize


def pre_token_vocabulary(docs: DataFrame, tokenizer: BroadcastTokenizer) -> DataFrame:
    """Return (pre_token, n_uses, n_pieces) for each distinct pre-token, as it appears in the texts."""

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            pre_tokens, _ = tokenizer.cut(chunk["text"])
            yield pa.record_batch(
                pc.value_counts(pre_tokens).flatten(), names=["pre_token", "n_uses"]
            )

    @arrow_udf("long")
    def count_pieces_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = None
        for pre_tokens in batches:
            encode = encode or tokenizer.load_encoder()
            yield pa.array(
                [len(encode(pre_token)) for pre_token in pre_tokens.to_pylist()],
                pa.int64(),
            )

    partial_counts = docs.select(decodable_text()).mapInArrow(
        count_pre_tokens, "pre_token string, n_uses long"
    )
    total_counts = partial_counts.groupBy("pre_token").agg(
        F.sum("n_uses").alias("n_uses")
    )
    return total_counts.withColumn("n_pieces", count_pieces_udf("pre_token"))


def _most_common(vocabulary: DataFrame, max_bytes: int) -> pa.Table:
    """Select the most frequent pre-tokens that fit in ``max_bytes``, using a histogram to avoid a global sort."""
    entry_bytes = octet_length("pre_token") + 12
    binned = vocabulary.withColumn(
        "band", floor(4 * log2(col("n_uses") / entry_bytes))
    ).filter("n_uses > 1")
    selected_bands, remaining_bytes = [], max_bytes
    for band, n_bytes in sorted(
        binned.groupBy("band").agg(F.sum(entry_bytes)).collect(), reverse=True
    ):
        remaining_bytes -= n_bytes
        if remaining_bytes >= 0:
            selected_bands.append(band)
    return (
        binned.filter(col("band").isin(selected_bands))
        .select("pre_token", "n_pieces")
        .toArrow()
        .combine_chunks()
    )


def _frequencies(
    chunk: pa.RecordBatch, tokenizer: BroadcastTokenizer, common_vocab: pa.Table
) -> pa.RecordBatch:
    """Compute each document's token count from common pre-tokens, and the frequencies of its rare pre-tokens."""
    pre_tokens, doc_offsets = tokenizer.cut(chunk["text"])
    encoded = pre_tokens.dictionary_encode()
    doc_indices = np.repeat(np.arange(len(chunk)), np.diff(doc_offsets))
    packed_keys, frequencies = np.unique(
        doc_indices << 32 | to_numpy(encoded.indices), return_counts=True
    )
    doc_indices = packed_keys >> 32
    codes = packed_keys & (2**32 - 1)

    vocab_indices = index_of(encoded.dictionary, common_vocab["pre_token"])[codes]
    is_rare = vocab_indices < 0
    token_counts = (
        frequencies[~is_rare]
        * to_numpy(common_vocab["n_pieces"])[vocab_indices[~is_rare]]
    )
    entries = pa.record_batch(
        {
            "pre_token": encoded.dictionary.take(codes[is_rare]),
            "frequency": frequencies[is_rare],
        }
    )
    entry_offsets = np.searchsorted(
        doc_indices[is_rare], np.arange(len(chunk) + 1)
    ).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
            "n_common": np.bincount(
                doc_indices[~is_rare], token_counts, len(chunk)
            ).astype(np.int64),
            "rare": pa.ListArray.from_arrays(entry_offsets, entries.to_struct_array()),
        }
    )


def count_tokens(
    docs: DataFrame, tokenizer_path: str, broadcast_bytes: int = 8 * 2**20
) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) per input row. Counts are identical to tokenizing the full text.

    No special tokens are added, and nothing is truncated. Null and empty texts have 0 bytes and 0 tokens, and
    duplicate rows are counted independently. ``broadcast_bytes`` limits the size of the broadcast table of common
    pre-tokens and does not affect the counts.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    vocabulary = materialize(pre_token_vocabulary(docs, tokenizer))
    common_vocab = docs.sparkSession.sparkContext.broadcast(
        _most_common(vocabulary, broadcast_bytes)
    )

    def compute_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _frequencies(chunk, tokenizer, common_vocab.value)
            for chunk in iter_chunks(batches)
        )

    texts = docs.select("doc_id", decodable_text())
    counts_schema = "n_bytes long, n_common long, rare array<struct<pre_token: string, frequency: long>>"
    rows = add_row_numbers(
        texts.mapInArrow(
            compute_frequencies, f"doc_id {texts.dtypes[0][1]}, {counts_schema}"
        )
    )
    rare_pre_tokens = rows.select("row_no", inline("rare")).join(
        vocabulary, "pre_token"
    )
    totals = rare_pre_tokens.groupBy("row_no").agg(
        F.sum(col("frequency") * col("n_pieces")).alias("n_rare")
    )
    return rows.join(totals, "row_no", "left").selectExpr(
        "doc_id", "n_bytes", "n_common + nvl(n_rare, 0) AS n_tokens"
    )
