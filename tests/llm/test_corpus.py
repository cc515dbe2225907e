"""Test document resampling and Arrow batch sizing for Python UDFs."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, repeat, spark_partition_id

from shelfrank.llm.corpus import (
    BATCH_BYTES_SETTING,
    row_key,
    resample_rows,
    use_small_batches,
)
from tests.llm.corpora import collect_multiset, corpus


def taken(docs):
    """Resample the documents, using ``lang`` as each row's copy count."""
    return resample_rows(docs, docs.select(row_key(), "lang"), row_key(), col("lang"))


def test_resampling_preserves_columns_of_rows_with_same_key_and_count(
    spark, unmerged_shuffles, no_python_tasks
):
    rows = [
        (1, "a", "2", "web"),
        (1, "a", "2", "books"),
        (None, None, "1", None),
        (2, "b", "0"),
        (3, "c", None),
    ]
    docs = corpus(spark, rows).withColumns(
        {name: lit(0) for name in ("each", "further", "left", "a.b")}
    )
    resampled = taken(docs)
    assert resampled.dtypes == docs.dtypes
    assert collect_multiset(resampled, "doc_id", "source") == Counter(
        {(1, "web"): 2, (1, "books"): 2, (None, None): 1}
    )


def test_resampling_spreads_hot_key_across_partitions(
    spark, unmerged_shuffles, monkeypatch
):
    monkeypatch.setattr("shelfrank.llm.corpus._COPIES_PER_PAGE", 7)
    docs = corpus(
        spark, [*[(1, "a", "2")] * 150, (1, "a", "0"), (2, "b", "1"), (2, "b", "2")]
    )
    resampled = (
        taken(docs).select("doc_id", spark_partition_id().alias("task")).collect()
    )
    assert Counter(row.doc_id for row in resampled) == {1: 300, 2: 3}
    assert max(Counter(row.task for row in resampled).values()) < 150


def test_uses_small_arrow_batches_unless_size_is_configured(spark):
    @arrow_udf("long")
    def count_batch_rows(texts: pa.Array) -> pa.Array:
        return pa.repeat(len(texts), len(texts))

    def measure_max_batch_size():
        use_small_batches(spark)
        large_docs = spark.range(0, 10, 1, 1).select(
            repeat(col("id").cast("string"), 2**20).alias("text")
        )
        return (
            large_docs.select(count_batch_rows("text").alias("n"))
            .agg(F.max("n"))
            .first()[0]
        )

    spark.conf.set(BATCH_BYTES_SETTING, "64m")
    assert measure_max_batch_size() == 10
    spark.conf.unset(BATCH_BYTES_SETTING)
    assert measure_max_batch_size() == 4
