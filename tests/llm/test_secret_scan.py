import hashlib
import random
import re
from collections import Counter

import pytest

from shelfrank.llm import jobs, scan_secrets
from tests.llm.corpora import edge_case_rows, collect_multiset, corpus

pytestmark = pytest.mark.usefixtures("no_python_tasks")

# All credentials in this file are fake test values.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "Q7W2E9R4T1Y6U3I8"
PARTS = [
    HEX,
    HEX[:23],
    ACCESS,
    ACCESS[:-1],
    "token",
    "PassWord",
    "api_key",
    "ſecret",
    "abcde",
    *"=: \"'\n😀é",
    " = ",
]

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def vendor_key(name: str) -> str:
    return "ghp_" + hashlib.sha1(name.encode()).hexdigest().upper()


def test_spans_match_reference_regex_search(spark, stored, unmerged_shuffles):
    rng = random.Random(1)
    rows = [(i, "".join(rng.choices(PARTS, k=40))) for i in range(150)]
    rows += [
        rows[0],
        (None, rows[1][1]),
        (200, "token:token:abcdefgh"),
        (201, "f" * 200_000),
        *edge_case_rows(),
    ]
    expected = Counter()
    for doc_id, text, *_ in rows:
        matches = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
                PATTERNS.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        spans = ",".join(span for *_, span in matches)
        counts = Counter(pattern_index for _, pattern_index, _ in matches)
        expected[
            doc_id,
            counts[0],
            counts[1],
            counts[2],
            hashlib.sha256(spans.encode()).hexdigest(),
            spans,
        ] += 1
    report = jobs.secret_report(spark, stored(documents=corpus(spark, rows)))
    assert (
        collect_multiset(
            report, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"
        )
        == expected
    )
    assert all(
        sum(row[column_index] for row in expected) > 20 for column_index in (1, 2, 3)
    )
    assert [dtype for _, dtype in report.dtypes[:6]] == ["bigint"] * 4 + ["string"] * 2


def test_ownership_distinguishes_examples_from_live_credentials(spark):
    locations_by_secret = {
        vendor_key("own"): [
            ("a", "ann"),
            ("a", "ann"),
            ("b", "ann"),
            ("c", "ann"),
            ("d", "ann"),
        ],
        vendor_key("manual"): [("a", "ann"), ("a", "bob"), (None, None)],
        vendor_key("fork"): [("a", "ann"), ("a", "bob")],
        vendor_key("template"): [
            ("a", "ann"),
            ("b", "ann"),
            ("c", "ann"),
            ("a", "bob"),
        ],
        vendor_key("orphan"): [(None, None), (None, None)],
        "ghp_" + "x" * 36: [("a", "ann")],
        "://admin:q8Zr1-vT4n@": [("a", "ann")],
        ACCESS: [("a", "ann"), ("a", "bob"), ("a", "cyd")],
    }
    rows = [
        (i, f"é {value} ", *location)
        for i, (value, locations) in enumerate(locations_by_secret.items())
        for location in locations
    ]
    actual = scan_secrets(
        corpus(spark, rows), "lang", "source", example_repositories=4
    ).collect()
    assert len(actual) == len(rows) and not any(
        value in repr(actual) for value in locations_by_secret
    )
    assert {(doc_id, span.kind, *span[3:7]) for doc_id, (span,) in actual} == {
        (0, "vendor", True, "live", 1, 4),
        (1, "vendor", False, "example", 3, 3),
        (2, "vendor", True, "shared", 2, 2),
        (3, "vendor", False, "example", 2, 4),
        (4, "vendor", True, "live", 1, 1),
        (5, "vendor", False, "placeholder", 1, 1),
        (6, "url", True, "live", 1, 1),
        (7, "access", True, "example", 3, 3),
    }
    assert all(
        (span.start, span.end) == (2, 2 + len(list(locations_by_secret)[doc_id]))
        for doc_id, (span,) in actual
    )


def test_report_includes_single_owner_key_and_excludes_widely_shared_key(spark, stored):
    single_owner_key = vendor_key("own")
    shared_key = vendor_key("manual")
    rows = [
        (0, f"use {single_owner_key} or {shared_key}", None, "ann"),
        (1, shared_key, None, "bob"),
        (2, shared_key, None, "cyd"),
    ]
    report = jobs.secret_report(spark, stored(documents=corpus(spark, rows)))
    assert set(collect_multiset(report, "doc_id", "spans")) == {
        (0, f"vendor:4:{4 + len(single_owner_key)}"),
        (1, ""),
        (2, ""),
    }


def test_empty_input_returns_no_rows(spark, stored):
    assert (
        jobs.secret_report(spark, stored(documents=corpus(spark, []))).collect() == []
    )
