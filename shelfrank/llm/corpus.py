"""Shared helpers for the corpus operators: word splitting, row keys, and document resampling."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from shelfrank.kernels.memory import borrowed_memory
from shelfrank.operators.relational import skew_safe_join
from shelfrank.session import materialize, materialize_and_measure

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

# A Python task processes about this much text at a time, regardless of the session's Arrow batch size.
_CHUNK_BYTES = 4 * 2**20

# Spark closes a batch after the row that exceeds this size, so leave headroom for that row within one chunk.
_BATCH_BYTES = 7 * _CHUNK_BYTES // 8
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_COPIES_PER_PAGE = 10_000

# A long text is split into words about this many bytes at a time.
_PART_BYTES = 2**20
_WHITESPACE_PATTERN = re.compile(f"[{WHITESPACE_CHARS}]".encode())

BatchTask = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def decodable_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD, so Python tasks can decode it."""
    return make_valid_utf8(text_or_empty()).alias("text")


def word_count(text: Column) -> Column:
    """Count words, defined as runs of characters not in ``WHITESPACE_CHARS``."""
    return regexp_count(text, lit(f"[^{WHITESPACE_CHARS}]+")).cast("long")


def add_row_numbers(df: DataFrame) -> DataFrame:
    """Add a unique ``row_no`` and materialize to shared storage, so the numbers stay stable after executor loss."""
    return materialize(df.withColumn("row_no", monotonically_increasing_id()))


def row_key(*extra_cols: str) -> Column:
    """Build a join key that identifies a document across scans: its id plus a hash of its text and ``extra_cols``.

    The key is a struct, so it matches even when the id is null.
    """
    return struct(
        "doc_id", xxhash64(text_or_empty(), *extra_cols).alias("content")
    ).alias("row_key")


def resample_rows(
    docs: DataFrame, decisions: DataFrame, key: Column, n_copies: Column
) -> DataFrame:
    """Return ``n_copies`` of each row of ``docs``, with all its columns. A null count is treated as 0.

    ``decisions`` has one row per document, with a ``row_key`` computed by ``key``. Texts go through one skew-safe join
    and are not aggregated. Only rows with the same key but different counts need extra work: each is repeated the
    minimum count for that key, and one representative row supplies the remaining copies.
    """
    row_counts = decisions.select(
        "row_key", coalesce(n_copies.cast("long"), lit(0)).alias("times")
    )
    min_copies = F.min("times").alias("each")
    extra_copies = expr("sum(times) - min(times) * count(*) AS further")
    key_counts = (
        row_counts.groupBy("row_key")
        .agg(min_copies, extra_copies)
        .filter("each + further > 0")
    )
    key_counts, metrics = materialize_and_measure(
        key_counts, n_further=F.sum("further")
    )

    keyed = docs.select(key, struct("*").alias("row"))
    resampled = _repeat_rows(
        skew_safe_join(keyed, key_counts.filter("each > 0"), "row_key"), col("each")
    )
    if not metrics.n_further:
        return resampled
    return resampled.union(
        _replicate_representatives(
            skew_safe_join(keyed, key_counts.filter("further > 0"), "row_key")
        )
    )


def _repeat_rows(df: DataFrame, n_copies: Column) -> DataFrame:
    return df.select("row", explode(sequence(lit(1), n_copies))).select("row.*")


def _replicate_representatives(df: DataFrame) -> DataFrame:
    """Repeat one row per key ``further`` times, selecting it by map-side aggregation and generating copies in pages."""
    metadata_hash = xxhash64(to_json(col("row").dropFields("text")))
    representatives = df.groupBy("row_key", "further").agg(
        min_by("row", metadata_hash).alias("row")
    )
    pages = representatives.withColumn(
        "left", explode(sequence("further", lit(1), lit(-_COPIES_PER_PAGE)))
    )
    repartitioned = pages.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "row_key", "left"
    )
    return _repeat_rows(repartitioned, least("left", lit(_COPIES_PER_PAGE)))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already configures a size.

    Spark's default suits short rows. A batch of texts is held off-heap several times: while it is built, while it is
    transferred, and in the Python worker. The batch size does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)


def with_memory_release(task: BatchTask) -> BatchTask:
    """Wrap a task to release unused memory to the OS after each batch and on completion."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with borrowed_memory() as pool:
            for batch in task(batches):
                yield batch
                pool.release_unused()

    return wrapper


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks with a few megabytes of ``text``, or a single longer text, to bound task memory."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        start = 0
        while start < len(end_offsets):
            limit = (end_offsets[start - 1] if start else 0) + _CHUNK_BYTES
            stop = max(
                int(np.searchsorted(end_offsets, limit, side="right")), start + 1
            )
            yield batch.slice(start, stop - start)
            start = stop


def iter_text_parts(text: bytes) -> Iterator[bytes]:
    """Yield consecutive parts of a text, split at whitespace, to avoid holding all its words in memory at once."""
    start = 0
    while separator := _WHITESPACE_PATTERN.search(text, start + _PART_BYTES):
        yield text[start : separator.end()]
        start = separator.end()
    yield text[start:]
