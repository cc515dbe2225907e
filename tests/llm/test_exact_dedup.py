from collections import Counter

import duckdb
import pytest

from shelfrank.llm import (
    drop_exact_duplicates,
    exact_dedup,
    find_exact_duplicates,
    jobs,
)
from shelfrank.llm.jobs_sql import EXACT_DUPLICATES
from tests.llm.corpora import edge_case_rows, collect_multiset, corpus, generate_text

pytestmark = pytest.mark.usefixtures("no_python_tasks")

COMMON_PREFIX = generate_text("opening", 200)
ROWS = [
    (3, "a b"),
    (2, "a\tb"),
    (1, "ab"),
    (None, "a\nb"),
    (4, "a\u00a0b"),
    (5, "A b"),
    (6, COMMON_PREFIX + " same"),
    (7, COMMON_PREFIX + " some"),
    (8, COMMON_PREFIX + "\n\nsame"),
    *((100 + i, "a popular text") for i in range(40)),
    *edge_case_rows(),
]


def test_report_matches_sql(spark, stored, unmerged_shuffles):
    data_dir = stored(documents=corpus(spark, ROWS))
    report = jobs.exact_duplicates(spark, data_dir)
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet/*.parquet'"
        )
        assert collect_multiset(report) == Counter(
            connection.sql(EXACT_DUPLICATES).fetchall()
        )
    expected_schema = (
        "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string"
    )
    assert report.schema.simpleString() == f"struct<{expected_schema}>"


def test_rescans_only_texts_with_same_length_and_prefix(spark, monkeypatch):
    rescanned = []
    original_filter = exact_dedup._possibly_among

    def filter_spy(*args):
        rescanned.append(original_filter(*args))
        return rescanned[-1]

    monkeypatch.setattr(exact_dedup, "_possibly_among", filter_spy)
    rows = [(1, "abcdef"), (2, "abcxyz"), (3, "uvwxyz"), (4, "abc")]
    groups = find_exact_duplicates(corpus(spark, rows), prefix_chars=3)
    assert set(collect_multiset(rescanned[0], "doc_id")) == {(1,), (2,)}
    assert set(collect_multiset(groups)) == {
        (doc_id, doc_id, 1, True) for doc_id, _ in rows
    }


def test_dedup_keeps_one_complete_row_per_text_with_saturated_bitmap(
    spark, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "_BITMAP_WORDS", 1)
    docs = corpus(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    rows = list(collect_multiset(deduplicated, "doc_id", "text").elements())
    assert {
        (2, "a\tb"),
        (8, COMMON_PREFIX + "\n\nsame"),
        (100, "a popular text"),
        (903, " \t\r\n\x0b\x0c"),
    } <= set(rows)
    assert len(rows) == len({b"".join((row[1] or "").encode().split()) for row in ROWS})
