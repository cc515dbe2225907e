import math
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import lit

from shelfrank.kernels.sparse import SparseRows
from shelfrank.llm import Bm25, jobs, lexical_search, search_documents
from shelfrank.llm.jobs_sql import BEST_DOCUMENTS_PER_ITEM
from shelfrank.operators.relational import small_table
from tests.llm.corpora import edge_case_rows, collect_multiset, corpus, generate_text
from tests.support import settings

ITEM_SCHEMA = "item_id long, text string"
ROWS = [
    *((i, generate_text(i, 3 + i * 7 % 90)) for i in range(120)),
    *((300 - i, "The same TEXT, again and again") for i in range(30)),
    (None, "the same text again and again"),
    *edge_case_rows(),
]
ITEMS = [
    *((i, generate_text(-i, 2 + i)) for i in range(1, 25)),
    (30, "same text"),
    (31, generate_text("thrice", 25)),
    (32, generate_text("wide", 3_000)),
    (33, "İ K ÀÉ àé 😀 a b don 12"),
    (33, "56"),
    (34, None),
    (35, "?!"),
    (36, "unheard"),
    (None, generate_text("no id", 30)),
    (30, "same text"),
]


def reference_search(rows, items, k, bm25) -> Counter:
    def tokenize(text):
        return re.findall(
            "[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
        )

    docs = [(row[0], Counter(tokenize(row[1]))) for row in rows if tokenize(row[1])]
    doc_freq = Counter(term for _, counts in docs for term in counts)
    n_terms = sum(counts.total() for _, counts in docs)
    terms_by_item = defaultdict(set)
    results = Counter()
    for item_id, text in items:
        terms_by_item[item_id].update(tokenize(text))

    def score(query_terms, counts):
        length_norm = (
            100
            - bm25.b_percent
            + bm25.b_percent * counts.total() * len(docs) // n_terms
        )
        return sum(
            math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq[term] + 1)))
            * (
                10**9
                * counts[term]
                // (1000 * counts[term] + bm25.k1_tenths * length_norm)
            )
            for term in query_terms & counts.keys()
        )

    for item_id, query_terms in terms_by_item.items():
        ranked = sorted(
            (-score(query_terms, counts), doc_id is None, doc_id or 0)
            for doc_id, counts in docs
        )
        for rank, (neg_score, id_is_null, doc_id) in enumerate(ranked[:k], start=1):
            results[item_id, rank, None if id_is_null else doc_id, -neg_score] += (
                neg_score < 0
            )
    return +results


def item_table(spark, rows):
    extras = dict.fromkeys(
        ["term", "terms", "query_id", "weight", "block", "doc_id"], lit("extra")
    )
    return small_table(spark, rows, ITEM_SCHEMA).withColumns(extras)


def test_job_matches_sql_and_brute_force_reference(spark, stored):
    data_dir = stored(documents=corpus(spark, ROWS), benchmark=item_table(spark, ITEMS))
    report = jobs.benchmark_search(spark, data_dir)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet/*.parquet'"
            )
        sql_results = Counter(connection.sql(BEST_DOCUMENTS_PER_ITEM).fetchall())
    assert (
        collect_multiset(report)
        == sql_results
        == reference_search(ROWS, ITEMS, 10, Bm25())
    )
    assert report.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]


def test_tiled_search_without_broadcast_matches_reference(
    spark, unmerged_shuffles, monkeypatch
):
    monkeypatch.setattr("shelfrank.llm.corpus._CHUNK_BYTES", 2_000)
    monkeypatch.setattr(lexical_search, "_BROADCAST_BYTES", 0)
    monkeypatch.setattr(lexical_search, "_ITEMS_PER_TILE", 12)
    with settings(spark, {"spark.shelfrank.tile_entries": 4_000}):
        results = search_documents(
            corpus(spark, ROWS), item_table(spark, ITEMS), 40, Bm25(12, 75)
        )
    assert collect_multiset(results) == reference_search(ROWS, ITEMS, 40, Bm25(12, 75))


@pytest.mark.parametrize("n_terms", [12, 200])
def test_mask_index_prunes_documents_but_preserves_top_k_with_ties(n_terms):
    rng, n_docs = np.random.default_rng(0), 5_000
    term_probs = 0.5 / np.arange(1, n_terms + 1)
    impacts = (rng.random((n_terms, n_docs)) < term_probs[:, None]) * rng.integers(
        7, 10, (n_terms, n_docs)
    )
    weights = (0.5 / term_probs**2).astype(np.int64)
    index = lexical_search.MaskIndex(
        SparseRows(n_terms, *np.nonzero(impacts), impacts[impacts > 0]), n_docs
    )
    scores = index.scores(np.arange(n_terms), weights, 10)
    expected = weights @ impacts
    must_match = (expected >= np.sort(expected)[-10]) | (scores > 0)
    assert np.array_equal(scores[must_match], expected[must_match])
    assert np.count_nonzero(scores) < (0.02 if n_terms < 64 else 1) * np.count_nonzero(
        expected
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], ITEMS), (ROWS[:5], []), ([(1, ""), (2, None)], ITEMS)]
)
def test_empty_corpus_or_query_set_returns_no_rows(spark, rows, items):
    assert (
        search_documents(corpus(spark, rows), item_table(spark, items)).collect() == []
    )
