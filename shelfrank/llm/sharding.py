"""Size-bounded sharding using extendible hashing (Fagin et al. 1979).

A bucket holds the documents whose hash starts with its prefix. It splits on the next bit only if it exceeds the size
limit, so growing the corpus only reshards the buckets that overflow. A bucket id is a leading 1 bit followed by the
prefix: the root is bucket 1, and bucket ``b`` splits into ``2b`` and ``2b + 1``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

from shelfrank.llm.corpus import text_or_empty
from shelfrank.operators.ordering import with_group_position, with_position
from shelfrank.operators.relational import skew_safe_join, union_tables
from shelfrank.operators.tiles import count_chunks
from shelfrank.session import materialize

# The high bits of the hash depend only on the id, so a document stays in its bucket when its text is edited.
# The low bits also depend on the text, to separate rows with the same id.
_ID_BITS, _HASH_BITS = 32, 62

# Number of tree levels resolved in each pass over the hashes.
_LEVELS_PER_PASS = 8
_BUCKETS_PER_TASK = 1_000_000

# Directories with more buckets than this use a shuffle join instead of a broadcast join.
_BROADCAST_BUCKETS = 1_000_000


def shard_hash() -> Column:
    """Return the document hash used for sharding, ``_HASH_BITS`` bits wide."""
    text_bits = _HASH_BITS - _ID_BITS
    id_hash = shiftrightunsigned(xxhash64("doc_id"), 64 - _ID_BITS)
    return shiftleft(id_hash, text_bits) + shiftrightunsigned(
        xxhash64("doc_id", text_or_empty()), 64 - text_bits
    )


def text_bytes() -> Column:
    """Return the text size in UTF-8 bytes, which is what counts towards the shard size limit."""
    return octet_length(text_or_empty()).cast("long")


def _bucket(hash_col: str) -> Column:
    """Return the bucket id for a hash at the row's ``depth``."""
    return expr(
        f"shiftright({hash_col} + {2**_HASH_BITS}L, {_HASH_BITS} - depth)"
    ).alias("bucket")


def _aggregate_buckets(rows: DataFrame, depths: range) -> DataFrame:
    """Aggregate ``rows`` by bucket at each depth in ``depths``."""
    return (
        rows.withColumn("depth", explode(lit(list(depths))))
        .groupBy(_bucket("low"), "depth")
        .agg(
            F.sum("n_docs").alias("n_docs"),
            F.sum("n_bytes").alias("n_bytes"),
            F.max("largest").alias("largest"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )


def _restore_document_columns(sharded: DataFrame, shard_col: str) -> DataFrame:
    """Unpack the original columns and append the shard as ``shard_col``, renaming any column that collides with it."""
    input_cols, unique_name = sharded.select("row.*").columns, shard_col
    while unique_name.lower() in map(str.lower, input_cols):
        unique_name += "_"
    output_cols = (
        unique_name if name.lower() == shard_col.lower() else name
        for name in input_cols
    )
    return sharded.select("row.*", "shard").toDF(*output_cols, shard_col)


@dataclass(frozen=True)
class ShardDirectory:
    """Bucket directory for a corpus, with one (bucket, depth, n_docs, n_bytes, largest) row per non-empty bucket."""

    buckets: DataFrame
    max_bytes: int

    @classmethod
    def build(cls, docs: DataFrame, max_bytes: int) -> ShardDirectory:
        """Split buckets until each holds at most ``max_bytes`` of text or all its rows have the same hash.

        The texts are scanned once. Later passes read only the hashes in buckets that are still oversized.
        """
        if max_bytes < 1:
            raise ValueError("max_bytes must be positive.")
        hashes = materialize(
            docs.select(shard_hash().alias("low"), text_bytes().alias("n_bytes"))
        )
        rows = hashes.withColumns(
            {"high": col("low"), "largest": col("n_bytes"), "n_docs": lit(1)}
        )
        needs_split = (col("n_bytes") > max_bytes) & (col("low") < col("high"))
        leaves, n_pending = [], 1
        for start_depth in range(0, _HASH_BITS + 1, _LEVELS_PER_PASS):
            depths = range(
                start_depth, min(start_depth + _LEVELS_PER_PASS, _HASH_BITS + 1)
            )
            n_tasks = count_chunks(
                n_pending * 2 ** (_LEVELS_PER_PASS + 1), _BUCKETS_PER_TASK
            )
            tree = materialize(
                _aggregate_buckets(
                    _aggregate_buckets(rows, depths[-1:]), depths
                ).coalesce(n_tasks)
            )
            children = tree.filter(needs_split).select(
                explode(expr("array(2 * bucket, 2 * bucket + 1)")).alias("bucket")
            )
            reachable = tree.filter(col("depth") == start_depth).union(
                tree.join(children, "bucket", "left_semi")
            )
            leaves.append(reachable.filter(~needs_split).coalesce(n_tasks))
            pending = tree.filter(needs_split & (col("depth") == depths[-1])).select(
                "bucket"
            )
            n_pending = pending.count()
            if not n_pending:
                break
            rows = rows.withColumn("depth", lit(depths[-1])).withColumn(
                "bucket", _bucket("low")
            )
            rows = materialize(skew_safe_join(rows, pending, "bucket", "left_semi"))
        return cls(materialize(union_tables(leaves).drop("low", "high")), max_bytes)

    def assign(self, docs: DataFrame, shard_col: str = "shard") -> DataFrame:
        """Add each row's shard name as ``shard_col``. ``docs`` must be the data the directory was built from.

        An existing column with that name is kept and suffixed with underscores until its name is unique.
        Shard names are ``b`` plus the hash prefix, e.g. ``b0110``. Rows with the same id and text share a hash; if they
        exceed the limit they overflow into ``b0110-1``, ``b0110-2`` and so on. A shard exceeds the limit only when it
        consists of a single oversized text. Null ids are hashed like any other id, and null texts count as 0 bytes.
        """
        return _restore_document_columns(self._placed(docs)[0], shard_col)

    def _placed(self, docs: DataFrame) -> tuple[DataFrame, int]:
        """Return the (row, shard, shard_no) assignments and the shard count. ``shard_no`` is zero-based."""
        overflows = (col("n_bytes") > self.max_bytes) & (col("n_docs") > 1)
        rows_per_page = when(
            overflows, greatest(floor(self.max_bytes / col("largest")), lit(1))
        )
        n_pages = coalesce(ceil(col("n_docs") / rows_per_page), lit(1))
        summary = self.buckets.agg(
            collect_set("depth"), count("*"), count_if(overflows), F.sum(n_pages)
        )
        depths, n_buckets, n_overflows, n_shards = summary.first()
        bucket_pages = self.buckets.select(
            "bucket", rows_per_page.alias("page_rows"), n_pages.alias("n_pages")
        )
        directory = with_position(
            bucket_pages, ["bucket"], "n_pages"
        ).withColumnRenamed("position", "shard_no")

        def lookup_buckets(hashed: DataFrame, lookup: DataFrame) -> DataFrame:
            exploded = hashed.withColumn("depth", explode(lit(sorted(depths) or [0])))
            return skew_safe_join(
                exploded.withColumn("bucket", _bucket("hash")), lookup, "bucket"
            ).drop("depth")

        rows = docs.select(struct("*").alias("row"), shard_hash().alias("hash"))
        if n_buckets <= _BROADCAST_BUCKETS:
            bucketed = lookup_buckets(rows, broadcast(directory))
        else:
            bucketed = skew_safe_join(
                rows, lookup_buckets(rows.select("hash").distinct(), directory), "hash"
            )

        shard_name = concat(lit("b"), substring(F.bin("bucket"), 2, _HASH_BITS))
        sharded = bucketed.filter("page_rows IS NULL").select(
            "row", shard_name.alias("shard"), "shard_no"
        )
        if n_overflows:
            overflow_rows = bucketed.filter("page_rows IS NOT NULL").withColumn(
                "row_no", monotonically_increasing_id()
            )
            page = expr("position div page_rows")
            paged = with_group_position(
                materialize(overflow_rows), ["bucket"], ["row_no"]
            )
            page_name = concat_ws("-", shard_name, nullif(page, lit(0)))
            sharded = sharded.union(
                paged.select("row", page_name, col("shard_no") + page)
            )
        return sharded, n_shards or 0

    def write(
        self, docs: DataFrame, output_dir: str, shard_col: str = "shard"
    ) -> DataFrame:
        """Write one Parquet file per shard under ``<output_dir>/<shard_col>=<name>`` and return the data read back.

        Each shard is written by a separate task. ``output_dir`` must not already exist.
        """
        sharded, n_shards = self._placed(docs)
        assigned = _restore_document_columns(
            sharded.repartitionById(max(n_shards, 1), col("shard_no").cast("int")),
            shard_col,
        )
        assigned.write.partitionBy(shard_col).parquet(output_dir, compression="zstd")
        return docs.sparkSession.read.schema(assigned.schema).parquet(output_dir)
