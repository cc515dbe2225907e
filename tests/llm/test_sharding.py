from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from shelfrank import TableStore
from shelfrank.llm import ShardDirectory, jobs, sharding
from tests.llm.corpora import edge_case_rows, collect_multiset, corpus, generate_text

pytestmark = pytest.mark.usefixtures("no_python_tasks")

ROWS = [(doc_id, generate_text(doc_id, 3 + doc_id % 40)) for doc_id in range(300)]


def reference_shard_split(rows, max_bytes, prefix="") -> dict:
    """Map each document ID to its shard, given (hash bits, size in bytes, doc_id) rows."""
    if sum(size for _, size, _ in rows) <= max_bytes or len(rows) == 1:
        return {doc_id: f"b{prefix}" for *_, doc_id in rows}
    child_buckets = (
        [row for row in rows if row[0].startswith(prefix + bit)] for bit in "01"
    )
    return reference_shard_split(
        next(child_buckets), max_bytes, prefix + "0"
    ) | reference_shard_split(next(child_buckets), max_bytes, prefix + "1")


def test_only_oversized_buckets_split(spark, monkeypatch):
    docs = corpus(spark, ROWS).withColumn("shard", lit(7))
    hashed = docs.select(
        sharding.shard_hash(), sharding.text_bytes(), "doc_id"
    ).collect()
    expected = reference_shard_split(
        [(f"{hash_value:062b}", size, doc_id) for hash_value, size, doc_id in hashed],
        400,
    )
    assert max(map(len, expected.values())) > 10
    directory = ShardDirectory.build(docs, 400)
    assert collect_multiset(directory.assign(docs), "doc_id", "shard") == Counter(
        expected.items()
    )
    assert (
        set(collect_multiset(directory.assign(docs), "shard_"))
        == set(collect_multiset(directory.assign(docs, "part"), "shard"))
        == {(7,)}
    )
    assert directory.buckets.count() == len(set(expected.values()))
    monkeypatch.setattr(sharding, "_BROADCAST_BUCKETS", 0)
    assert collect_multiset(directory.assign(docs), "doc_id", "shard") == Counter(
        expected.items()
    )


def test_written_shards_preserve_rows_and_respect_size_limit_with_skewed_ids(
    spark, stored, tmp_path, unmerged_shuffles
):
    rows = (
        ROWS[:60]
        + edge_case_rows()
        + [(7_000, "x" * 300)] * 30
        + [(None, text) for _, text in ROWS[:40]]
    )
    docs = corpus(spark, rows)
    output_dir = str(tmp_path / "output")
    assignments = jobs.document_shards(
        spark, stored(documents=docs), output_dir, max_bytes=2_000
    )
    sizes_by_shard = defaultdict(list)
    for row in assignments.collect():
        sizes_by_shard[row.shard].append(row.n_bytes)
    assert all(
        sum(sizes) <= 2_000 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )
    assert assignments.dtypes == [
        ("doc_id", "bigint"),
        ("n_bytes", "bigint"),
        ("shard", "string"),
    ]

    store = TableStore(spark, output_dir)
    assert collect_multiset(
        store.read("shards").drop("shard", "notes")
    ) == collect_multiset(docs.drop("notes"))
    files = list(
        Path(store.location("shards").removeprefix("file:")).glob("shard=*/*.parquet")
    )
    assert len({file.name.split("-")[1] for file in files}) == len(sizes_by_shard)
    assert sorted(file.parent.name for file in files) == sorted(
        f"shard={name}" for name in sizes_by_shard
    )


def test_empty_input_returns_no_shards(spark, stored):
    assert (
        jobs.document_shards(spark, stored(documents=corpus(spark, []))).collect() == []
    )
