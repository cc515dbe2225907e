import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
import xxhash

from shelfrank.llm import find_near_duplicates, jobs
from shelfrank.llm.components import connected_components
from shelfrank.llm.simhash import fingerprint, fingerprint_edges
from shelfrank.operators.relational import small_table
from tests.llm.corpora import edge_case_rows, corpus, generate_text


def reference_fingerprint(text) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def groups_of(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return components


def test_report_matches_brute_force(spark, stored):
    variants = [
        generate_text(seed, 400) + " edit" * n_edits
        for seed in range(6)
        for n_edits in range(9)
    ]
    rows = [
        *enumerate([*variants, variants[0].upper(), "One", "one two", "ÉA b", "éa B"]),
        *edge_case_rows(),
    ]
    doc_fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    distinct_fingerprints = {value for _, value in doc_fingerprints}
    components = groups_of(
        distinct_fingerprints, pairs_within_radius(distinct_fingerprints, 2)
    )
    assert max(map(len, components.values())) > 2

    def get_component_id(value):
        return min(
            (
                doc_id
                for doc_id, other in doc_fingerprints
                if other in components[value] and doc_id is not None
            ),
            default=None,
        )

    report = jobs.near_duplicates(spark, stored(documents=corpus(spark, rows)))
    actual = report.collect()
    expected = Counter(
        (doc_id, f"{value:016x}", get_component_id(value))
        for doc_id, value in doc_fingerprints
    )
    assert Counter(row[:3] for row in actual) == expected
    canonical_ids = Counter(
        get_component_id(min(component)) for component in set(components.values())
    )
    assert Counter(row.doc_id for row in actual if row.kept) == canonical_ids
    assert report.dtypes[:3] == [
        ("doc_id", "bigint"),
        ("fingerprint", "string"),
        ("component_id", "bigint"),
    ]


@pytest.mark.parametrize("part_bytes", [1, 4, 50])
def test_fingerprint_is_independent_of_chunk_boundaries(monkeypatch, part_bytes):
    monkeypatch.setattr("shelfrank.llm.corpus._PART_BYTES", part_bytes)
    for text in (
        "",
        "   ",
        "One",
        "one      two   ",
        "a b c",
        "a b c d" + " " * 60,
        generate_text(1, 200),
    ):
        assert fingerprint(text.encode(), 3) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_edges_yield_same_components_as_all_pairs_within_radius(spark, radius):
    rng = random.Random(radius)
    bit_masks = [1 << bit for bit in (0, 1, 2, 9, 17, 30, 31, 32, 33, 47, 62, 63)]
    centres = [0, *(rng.getrandbits(64) for _ in range(12))]
    fingerprints = {
        (centre ^ sum(rng.sample(bit_masks, n % 7))) - 2**63
        for centre in centres
        for n in range(14)
    }
    fingerprints_df = small_table(
        spark, [(value,) for value in fingerprints] * 2, "fingerprint long"
    )
    edges = fingerprint_edges(fingerprints_df, radius).collect()
    assert all(pairs_within_radius(edge, radius) for edge in edges)
    assert groups_of(fingerprints, edges) == groups_of(
        fingerprints, pairs_within_radius(fingerprints, radius)
    )


def test_connected_components_handles_chains_stars_and_cycles(spark):
    shuffled_nodes = random.Random(0).sample(range(100, 130), 30)
    edges = [
        *pairwise(range(-10, 10)),
        *pairwise(shuffled_nodes),
        *((250, leaf) for leaf in range(200, 300, 7)),
    ]
    edges += [(50, 51), (51, 52), (52, 50), (51, 50), (50, 50)]
    components = groups_of({node for edge in edges for node in edge}, edges)
    actual = connected_components(small_table(spark, edges, "a long, b long")).collect()
    assert sorted(actual) == sorted(
        (node, min(component)) for node, component in components.items()
    )


def test_rejects_radius_above_maximum(spark):
    with pytest.raises(ValueError, match="radius"):
        find_near_duplicates(corpus(spark, []), radius=5)
