import math
from collections import Counter, defaultdict
from itertools import count, groupby

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit

from shelfrank.functions.hashing import DEFAULT_SEED, seeded_hash
from shelfrank.llm import jobs, mix_sources, mixing
from shelfrank.llm.corpus import row_key
from shelfrank.operators.relational import small_table
from tests.llm.corpora import edge_case_rows, collect_multiset, corpus, generate_text

pytestmark = pytest.mark.usefixtures("no_python_tasks")

SOURCES = ["web"] * 5 + ["books", "code", "news", "wiki", None]
ROWS = [
    (doc_id, generate_text(doc_id, 5 + doc_id % 37), "north", SOURCES[doc_id % 10])
    for doc_id in range(200)
]


def reference_targets(sizes: dict, weights: dict, budget: float) -> dict:
    targets = {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    capped = {
        source: 2.0 * sizes[source]
        for source in weights
        if targets[source] > 2 * sizes[source]
    }
    remaining_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return (
        capped
        | reference_targets(sizes, remaining_weights, budget - sum(capped.values()))
        if capped
        else targets
    )


def test_every_source_meets_its_capped_target(spark, stored):
    rows = ROWS + edge_case_rows() + [(999, " ", None, "blank")]
    report = jobs.source_mix(spark, stored(documents=corpus(spark, rows)))
    actual = report.collect()
    expected = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, _, source in rows
    ]
    assert Counter((row.doc_id, row.size, row.source) for row in actual) == Counter(
        expected
    )
    assert [dtype for _, dtype in report.dtypes] == ["bigint"] * 3 + [
        "double",
        "bigint",
        "string",
        "bigint",
    ]

    sources = sorted(
        {row.source for row in actual}, key=lambda source: (source is None, source)
    )
    sizes = {
        source: sum(row.size for row in actual if row.source == source)
        for source in sources
    }
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    for source, target in reference_targets(
        sizes, weights, 1.5 * sum(sizes.values())
    ).items():
        source_rows = [row for row in actual if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=0.5)
        epochs = [row.taken / row.size for row in source_rows if row.size] or [0]
        assert max(epochs) <= min(2, min(epochs) // 1 + 1)


def test_schedule_is_balanced_contiguous_and_deterministic(spark, unmerged_shuffles):
    weight_rows = [
        ("web", 2.0),
        ("web", 1.0),
        ("books", 1.0),
        (None, 1.0),
        ("code", 0.0),
        ("news", None),
        ("gone", 9.0),
    ]
    weights = small_table(spark, weight_rows, "source string, weight double")
    docs = corpus(spark, ROWS)
    mix = mix_sources(docs, weights, volume=0.8, block_size=4, size=lit(30))
    spans = sorted(mix.schedule.collect())

    slot_sources, consumed = [], defaultdict(int)
    for slot, slot_spans in groupby(spans, lambda span: span.slot):
        slot_spans = list(slot_spans)
        assert (
            slot == len(slot_sources) and len({span.source for span in slot_spans}) == 1
        )
        assert [span.offset for span in slot_spans] + [4] == [
            0,
            *np.cumsum([span.length for span in slot_spans]),
        ]
        slot_sources.append(slot_spans[0].source)
    for span in spans:
        assert span.start == consumed[span.doc_id, span.epoch]
        consumed[span.doc_id, span.epoch] += span.length
    assert Counter(slot_sources) == {"web": 720, "books": 240, None: 240}
    for source, share in (("web", 0.6), ("books", 0.2), (None, 0.2)):
        assert (
            np.abs(
                np.cumsum(
                    [(slot_source == source) - share for slot_source in slot_sources]
                )
            ).max()
            < 4
        )

    assert collect_multiset(mix.select_from(docs), "doc_id") == Counter(
        (doc_id,) for doc_id, _ in consumed
    )
    reordered_mix = mix_sources(
        corpus(spark, ROWS[::-1]), weights, volume=0.8, block_size=4, size=lit(30)
    )
    assert sorted(reordered_mix.schedule.collect()) == spans


def reference_schedule(streams: dict, quotas: dict, block_size: int) -> list[list[int]]:
    """Return one list per slot, containing the document ID of each word in that slot."""
    block_sources = [
        source
        for source in streams
        for _ in range(math.ceil(quotas[source] / block_size))
    ]
    slots, offsets = [], Counter()
    for step in count():
        source = block_sources[
            int(step * (math.sqrt(5) - 1) / 2 % 1 * len(block_sources))
        ]
        if block := streams[source][
            offsets[source] : min(offsets[source] + block_size, quotas[source])
        ]:
            slots.append(block)
            offsets[source] += len(block)
        if len(slots) == len(block_sources):
            return slots


def test_usage_is_derived_from_slots_and_matches_reference_schedule(spark, monkeypatch):
    docs = corpus(spark, ROWS)
    source_weights = {None: 1.0, "books": 2.0, "code": 0.001, "web": 7.0}
    weights = small_table(spark, source_weights.items(), "source string, weight double")
    usage = mix_sources(docs, weights, volume=0.9, block_size=16).usage.collect()

    doc_epochs = docs.withColumn("epoch", explode(lit([0, 1])))
    hashed = doc_epochs.select(
        "epoch",
        seeded_hash(DEFAULT_SEED, "mix", "epoch", row_key("source")),
        "source",
        "doc_id",
    )
    streams = {source: [] for source in source_weights}
    for *_, source, doc_id in sorted(hashed.collect()):
        streams.get(source, []).extend([doc_id] * len(ROWS[doc_id][1].split()))
    slots = reference_schedule(
        streams, {row.source: round(row.target) for row in usage}, 16
    )
    words_taken = Counter(doc_id for block in slots for doc_id in block)
    first_slots = {
        doc_id: slot
        for slot, block in reversed(list(enumerate(slots)))
        for doc_id in block
    }
    assert {row.doc_id: (row.taken, row.first_slot) for row in usage} == {
        doc_id: (words_taken[doc_id], first_slots.get(doc_id)) for doc_id, *_ in ROWS
    }

    monkeypatch.setattr(mixing, "GOLDEN_STEP", 1)
    skewed_usage = mix_sources(docs, weights, volume=0.9, block_size=16).usage
    assert set(collect_multiset(skewed_usage.filter("taken > 0"), "source")) == {
        (None,)
    }
