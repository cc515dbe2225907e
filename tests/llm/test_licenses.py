import random
import re
from collections import Counter

import pytest

from shelfrank.llm import jobs, scan_licenses
from shelfrank.llm.license_texts import PHRASES
from shelfrank.llm.licenses import BLOCK_BREAK_PATTERN
from tests.llm.corpora import edge_case_rows, collect_multiset, corpus, generate_text

pytestmark = pytest.mark.usefixtures("no_python_tasks")

WRAPPED_NOTICE = """ * Permission is hereby given, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal
 * in the Software without restriction."""


def tokenize_words(text):
    return re.findall(
        "[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def test_report_includes_phrase_positions_and_template_labels(spark, stored):
    labels_by_text = {
        f"{generate_text(1, 50)}\nReleased under the MIT License.\n{generate_text(2, 50)}": "mit",
        "Licensed under the Apache License, Version 2.0.": "apache",
        "This work is licensed under the GNU General Public License, version 3.": "gpl",
        "Licensed under CC BY-NC 4.0. cc_by CC\nBY": "cc-by,cc-by-nc",
        "😀 ALL RIGHTS.\n\nreserved; all rights": "reserved",
        "all rightsé reserved, cc\u00a0by, general public licenses": "",
        "Not under the sea.\nMIT has no license.": "",
        WRAPPED_NOTICE: "mit",
        generate_text("long", 30_000) + " cc by": "cc-by",
        "She studied at MIT. Years later the clerk found her driving license under a bench.": "",
        "Sent by Ann from Raleigh, NC. Please cc the team.": "",
        "It is licensed under a Creative\nCommons Attribution 4.0 International License.": "cc-by",
    }
    rows = [
        *enumerate(labels_by_text),
        (3, list(labels_by_text)[3]),
        (None, "cc by"),
        *edge_case_rows(),
    ]
    report = jobs.license_report(spark, stored(documents=corpus(spark, rows)))

    expected = Counter()
    for doc_id, text, *_ in rows:
        words = tokenize_words(text)
        matches = [
            (start, label)
            for label, phrase in PHRASES
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        phrase_labels = ",".join(sorted({label for _, label in matches}))
        start_range = min(starts, default=None), max(starts, default=None)
        expected[
            doc_id,
            len(words),
            len(matches),
            *start_range,
            phrase_labels,
            labels_by_text.get(text, phrase_labels),
        ] += 1
    assert collect_multiset(report.drop("score")) == expected
    scores = dict(collect_multiset(report, "doc_id", "score").keys())
    assert (scores[0], scores[4], scores[5], scores[901]) == (
        1,
        1,
        0,
        0,
    ) and 0.9 <= scores[7] < 1
    assert [dtype for _, dtype in report.dtypes] == ["bigint"] * 5 + [
        "string",
        "string",
        "double",
    ]


@pytest.mark.parametrize(
    ("percent", "width", "n_words"), [(55, 1, 30), (80, 1, 30), (60, 2, 6)]
)
def test_candidate_filters_have_no_false_negatives(spark, percent, width, n_words):
    rng = random.Random(percent)
    vocabulary = [f"w{i}" for i in range(n_words)]

    def generate_line(max_words):
        return " ".join(
            rng.choices(vocabulary, range(1, n_words + 1), k=rng.randint(3, max_words))
        )

    def extract_shingles(text):
        return set(zip(*(tokenize_words(text)[start:] for start in range(width))))

    templates = [(f"label {i % 5}", generate_line(25)) for i in range(12)]
    rows = [(i, ".\n".join(generate_line(30) for _ in range(4))) for i in range(80)]
    expected = []
    for doc_id, text in rows:
        for block_no, block in enumerate(re.split(BLOCK_BREAK_PATTERN, text)):
            for template_no, (label, template) in enumerate(templates):
                shingles = extract_shingles(template)
                if 100 * (
                    overlap := len(shingles & extract_shingles(block))
                ) >= percent * len(shingles):
                    expected.append(
                        (doc_id, block_no, label, template_no, overlap / len(shingles))
                    )
    results = scan_licenses(
        corpus(spark, rows), templates, (), percent / 100, width
    ).collect()
    assert [
        (row.doc_id, *match) for row in sorted(results) for match in row.matches
    ] == sorted(expected)
    assert 20 < len(expected) < 2_000


def test_empty_input_returns_no_rows(spark, stored):
    assert (
        jobs.license_report(spark, stored(documents=corpus(spark, []))).collect() == []
    )


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="has no word"):
        scan_licenses(corpus(spark, []), [("odd", "(!)")])
