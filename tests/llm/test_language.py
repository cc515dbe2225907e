import math
import zlib
from collections import Counter
from functools import reduce

import numpy as np
import pytest

from shelfrank.kernels.measures import unit
from shelfrank.llm import LanguageIdentifier, jobs, language
from tests.llm.corpora import edge_case_rows, collect_multiset, corpus, generate_text

LANGUAGES = ["north", "south", "east"]
ROWS = [
    (i, generate_text(i, 4 + i * 7 % 300, LANGUAGES[i % 3]), LANGUAGES[i % 3])
    for i in range(240)
]


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_classifies_held_out_texts_without_label_leakage(spark, stored):
    masked_rows = [
        (doc_id, text, "leaked" if is_held_out(doc_id) else lang)
        for doc_id, text, lang in ROWS
    ]
    rows = masked_rows + edge_case_rows()
    report = jobs.language_report(spark, stored(documents=corpus(spark, rows)))
    predictions = report.collect()
    assert Counter(row[:2] for row in predictions) == Counter(
        (row[0], is_held_out(row[0])) for row in rows
    )
    by_id = {row.doc_id: row for row in predictions}
    assert all(
        (by_id[doc_id].lang_pred, by_id[doc_id].rejected) == (lang, False)
        for doc_id, _, lang in ROWS
    )
    assert {by_id[doc_id][2:] for doc_id in (901, 902, 903, 908)} == {
        ("und", 0.0, True)
    }
    assert by_id[906].lang_pred == "north" and by_id[907].lang_pred in LANGUAGES
    assert all(0 <= row.score <= 1 for row in predictions)
    assert [dtype for _, dtype in report.dtypes] == [
        "bigint",
        "boolean",
        "string",
        "double",
        "boolean",
    ]


def test_centroids_handle_two_scripts_and_label_noise_and_reject_unknown_languages(
    spark,
):
    merged = [
        (doc_id, text, lang.replace("east", "north")) for doc_id, text, lang in ROWS
    ]
    # Deliberately mislabelled rows.
    rows = merged + [
        (500 + i, generate_text(-i, 150, "north"), "south") for i in range(1, 20)
    ]
    model = LanguageIdentifier.fit(corpus(spark, rows), sample_size=90)
    for seed in range(1_000, 1_030):
        predicted_langs, _, rejected, *_ = zip(
            *(model.classify(generate_text(seed, 80, lang)) for lang in LANGUAGES)
        )
        assert predicted_langs == ("north", "south", "north") and not any(rejected)
    assert (
        model.classify(generate_text(1, 80, "island"))[2]
        and model.classify("zzxq " * 200)[2]
    )
    assert (
        model.classify(
            generate_text(1, 30, "south") + " " + generate_text(2, 250_000, "east")
        )[0]
        == "north"
    )

    refit_model = LanguageIdentifier.fit(corpus(spark, rows[::-1]), sample_size=90)
    assert sorted(refit_model.centroids.collect()) == sorted(model.centroids.collect())


def test_drops_only_texts_without_letters_when_no_labels_are_usable(spark):
    docs = corpus(spark, [(1, "some words"), (2, "42", "north"), (3, None)])
    accepted = LanguageIdentifier.fit(docs).drop_rejected(docs)
    assert accepted.dtypes == docs.dtypes and collect_multiset(accepted, "doc_id") == {
        (1,): 1
    }


def reference_ngrams(text: str) -> Counter:
    normalized = " ".join(
        [
            "",
            *"".join(char if char.isalpha() else " " for char in text.lower()).split(),
            "",
        ]
    )
    ngrams = (
        normalized[start : start + n]
        for n in range(1, 5)
        for start in range(len(normalized) - n + 1)
    )
    return Counter(
        reduce(lambda acc, c: (acc ^ ord(c)) * 0x9E3779B1 % 2**32, ngram, 0) >> 17
        for ngram in ngrams
    )


@pytest.mark.parametrize("at_once", [256, 20], ids=["one group", "three groups"])
def test_score_is_max_tf_idf_cosine_similarity_across_centroids(
    spark, monkeypatch, at_once
):
    monkeypatch.setattr(language, "_CENTROIDS_AT_ONCE", at_once)
    # Deliberately junk labels, one per text.
    rows = ROWS[:45] + [
        (500 + i, generate_text(-i, 20), f"junk {i}") for i in range(40)
    ]
    ngrams = [reference_ngrams(text) for _, text, _ in rows]
    doc_freq = Counter(feature for counts in ngrams for feature in counts)
    vectors = np.zeros((len(rows), language.N_FEATURES))
    for vector, counts in zip(vectors, ngrams):
        for feature, n in counts.items():
            vector[feature] = (1 + math.log(n)) * (
                1 + math.log((1 + len(rows)) / (1 + doc_freq[feature]))
            )
    labels = sorted({label for *_, label in rows})
    similarities = (
        unit(vectors)
        @ unit(np.equal.outer(labels, [label for *_, label in rows]) @ unit(vectors)).T
    )

    docs = corpus(spark, rows)
    predictions = sorted(
        LanguageIdentifier.fit(docs, centroids_per_language=1).predict(docs).collect()
    )
    assert [row.lang_pred for row in predictions] == [
        labels[index] for index in similarities.argmax(axis=1)
    ]
    np.testing.assert_allclose(
        [row.score for row in predictions], similarities.max(axis=1), atol=1e-5
    )


def test_ngrams_normalize_case_and_word_separators():
    features, counts, n_letters = language.count_ngrams("Ab, 12\nÄB ab")
    normalized = " ab äb ab "
    ngrams = Counter(
        normalized[start : start + n]
        for n in range(1, 5)
        for start in range(len(normalized) - n + 1)
    )
    assert (sorted(counts), len(features), n_letters) == (
        sorted(ngrams.values()),
        len(ngrams),
        6,
    )


@pytest.mark.parametrize("chars_at_once", [1, 2, 3, 7, 64])
def test_ngrams_are_independent_of_chunk_size(monkeypatch, chars_at_once):
    texts = [
        "",
        "a",
        "  1 ",
        "Ab,,,,,,,,, 12\nÄB ab.",
        generate_text(1, 60, "north"),
        generate_text(2, 60, "east"),
    ]
    expected = [language.count_ngrams(text) for text in texts]
    monkeypatch.setattr(language, "_CHARS_AT_ONCE", chars_at_once)
    np.testing.assert_equal([language.count_ngrams(text) for text in texts], expected)
