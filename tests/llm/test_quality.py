import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import QualityRules, jobs, text_statistics
from shelfrank.llm.boosted_trees import BoostedTrees
from shelfrank.llm.quality import measure
from shelfrank.operators.relational import small_table
from tests.llm.corpora import edge_case_rows, collect_multiset, corpus, generate_text

LABEL_SCHEMA = "doc_id long, quality int"

# Deliberate corruptions applied to synthetic text; the first two are no-ops.
TEXT_CORRUPTIONS = [
    str,
    str,
    lambda text: text.replace(" ", "$$$ "),
    lambda text: text.upper().replace(" ", "!! "),
]


def reference_counts(text) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = text.split("\n")
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_dup_lines = sum(
        bool(re.search(r"[^ \t-\r]", line)) and line in lines[:i]
        for i, line in enumerate(lines)
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        n_dup_lines,
        len(repeated),
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([*"aé😀#< \n\r\x0b\x1c\xa0", "a a a ", "b c d e f\n"]),
        max_size=40,
    ).map("".join)
)
def test_counts_match_reference(text):
    unchunked_stats = measure(text)
    assert unchunked_stats[:5] == reference_counts(text)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("shelfrank.llm.corpus._PART_BYTES", 3)
        assert measure(text) == unchunked_stats


def test_trained_model_classifies_unlabelled_documents(spark, stored):
    rows = [(i, TEXT_CORRUPTIONS[i % 4](generate_text(i, 20 + i))) for i in range(240)]
    boundary_rows = [
        (300, generate_text(1, 9)),
        (301, "a b c d e " * 2 + generate_text(2, 40)),
        (302, "a b c d e " * 2 + generate_text(2, 39)),
    ]
    labels = [
        *((i, int(i % 4 < 2)) for i in range(240) if i % 3),
        (1, 1),
        (2, None),
        (None, 1),
        (4, 7),
        (5_000, 0),
    ]
    all_rows = rows + boundary_rows + edge_case_rows()
    input_dir = stored(
        documents=corpus(spark, all_rows),
        labels=small_table(spark, labels, LABEL_SCHEMA),
    )
    report = jobs.quality_report(spark, input_dir, sample_size=120)
    actual = report.collect()
    assert Counter(row[:6] for row in actual) == Counter(
        (row[0], *reference_counts(row[1])) for row in all_rows
    )
    rows_by_id = {row.doc_id: row for row in actual}
    assert [rows_by_id[doc_id].kept for doc_id in range(0, 240, 3)] == [
        doc_id % 4 < 2 for doc_id in range(0, 240, 3)
    ]
    assert [rows_by_id[doc_id].base_failed for doc_id in (300, 301, 302, 901, 902)] == [
        True,
        False,
        True,
        True,
        True,
    ]
    assert not any(row.kept and row.base_failed for row in actual)
    assert [dtype for _, dtype in report.dtypes] == ["bigint"] * 6 + [
        "boolean",
        "boolean",
        "double",
    ]


@pytest.mark.parametrize("rows", [[], [(1, generate_text(1, 30)), (2, "too short")]])
def test_falls_back_to_base_rules_without_labels(spark, rows):
    statistics = text_statistics(corpus(spark, rows))
    classified = QualityRules.fit(
        statistics, small_table(spark, [], LABEL_SCHEMA)
    ).judge(statistics)
    assert set(collect_multiset(classified, "doc_id", "kept")) == {
        (doc_id, doc_id == 1) for doc_id, _ in rows
    }


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4_000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    trees = BoostedTrees.fit(features[:3_000], labels[:3_000].astype(float), [0, 0, 0])
    assert np.mean((trees.chances(features[3_000:]) > 0.5) == labels[3_000:]) > 0.97


def test_vectorized_scoring_matches_recursive_traversal():
    features = np.random.default_rng(2).random((300, 4)).round(1)
    trees = BoostedTrees.fit(
        features,
        (features[:, 0] * features[:, 1] > features[:, 2]).astype(float),
        [1, 0, -1, 0],
    )

    def get_leaf_value(node, row):
        if trees.left[node] == node:
            return trees.value[node]
        return get_leaf_value(
            (
                trees.left
                if row[trees.feature[node]] <= trees.threshold[node]
                else trees.right
            )[node],
            row,
        )

    log_odds = np.array(
        [
            trees.prior + sum(get_leaf_value(root, row) for root in trees.roots)
            for row in features
        ]
    )
    np.testing.assert_allclose(
        trees.chances(features), 1 / (1 + np.exp(-log_odds)), atol=1e-12
    )


@pytest.mark.parametrize("direction", [1, -1])
def test_monotonic_constraints_hold_on_non_monotonic_data(direction):
    rng = np.random.default_rng(1)
    features = rng.random((2_000, 2))
    trend = (
        direction * (features[:, 0] - 0.5)
        + 0.4 * np.sin(15 * features[:, 0])
        + features[:, 1]
        - 0.5
    )
    labels = (trend + rng.normal(0, 0.1, 2_000) > 0).astype(float)
    grid = np.stack(
        np.meshgrid(np.linspace(0, 1, 200), np.linspace(0, 1, 20)), axis=-1
    ).reshape(-1, 2)

    def compute_signed_deltas(constraints):
        return direction * np.diff(
            BoostedTrees.fit(features, labels, constraints)
            .chances(grid)
            .reshape(20, 200)
        )

    assert compute_signed_deltas([0, 0]).min() < -0.05
    constrained_deltas = compute_signed_deltas([direction, 0])
    assert constrained_deltas.min() >= -1e-12 and constrained_deltas.max() > 0.05
