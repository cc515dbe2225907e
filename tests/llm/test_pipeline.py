from collections import Counter

import pytest

import corpus_pipeline
from shelfrank import TableStore
from shelfrank.llm import stages
from shelfrank.llm.corpus import BATCH_BYTES_SETTING
from tests.llm.corpora import edge_case_rows, collect_multiset, corpus, generate_text
from tests.llm.test_tokens import get_reference_token_ids
from tests.support import stop_before_writing

SOURCES = ["a", "b", "c", "c", "c", None]
CLEAN_ROWS = [
    (i, generate_text(i, 100 + 9 * i, lang), lang, SOURCES[i % 6])
    for i, lang in enumerate(["north", "south"] * 30)
]


def test_each_stage_reads_previous_output_after_resume(
    spark, stored, tmp_path, monkeypatch
):
    unknown_language = (100, generate_text(1, 200, "island"), None, "a")
    whitespace_variant = (101, CLEAN_ROWS[3][1].replace(". ", "."), "south", "a")
    case_variant = (102, CLEAN_ROWS[8][1].upper(), "north", "b")
    edge_cases = [row for row in edge_case_rows() if row[0] not in (906, 907)]
    docs = corpus(
        spark,
        [*CLEAN_ROWS, unknown_language, whitespace_variant, case_variant, *edge_cases],
    )
    output_dir = str(tmp_path / "output")
    input_dir = stored(documents=docs)
    with stop_before_writing(monkeypatch, "exact_dedup", 1):
        corpus_pipeline.run(spark, input_dir, output_dir)
    pieces = corpus_pipeline.run(spark, input_dir, output_dir).collect()

    store = TableStore(spark, output_dir)
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    assert all(list(store.versions(name)) == [1] for name in stage_names)
    assert all(store.read(name).dtypes == docs.dtypes for name in stage_names[:-1])
    filtered, exact_deduped, near_deduped, mixed = (
        collect_multiset(store.read(name), "doc_id", "text", "source")
        for name in stage_names[:-1]
    )

    def count_by_doc_id(rows):
        return Counter(doc_id for doc_id, *_ in rows.elements())

    assert count_by_doc_id(
        collect_multiset(docs, "doc_id", "text", "source") - filtered
    ) == Counter([100, 901, 902, 903, 908, None])
    assert count_by_doc_id(filtered - exact_deduped) == {101: 1, 904: 2}
    assert count_by_doc_id(exact_deduped - near_deduped) == {102: 1}
    assert set(mixed) <= set(near_deduped) and set(mixed.values()) == {1, 2}

    def count_words(rows):
        return sum(len(text.split()) for _, text, _ in rows.elements())

    assert count_words(mixed) == pytest.approx(
        1.5 * count_words(near_deduped), rel=0.03
    )
    n_tokens = sum(
        len(get_reference_token_ids("byte_bpe_50k.json", text)) + 1
        for _, text, _ in mixed.elements()
    )
    assert sum(piece.length for piece in pieces) == n_tokens
    assert Counter(
        piece.doc_id for piece in pieces if piece.piece == 0
    ) == count_by_doc_id(mixed)


def test_pipeline_handles_long_document_and_high_cardinality_labels(spark, stored):
    long_row = (906, generate_text("long", 70_000), "north", "a")
    unique_label_rows = [
        (1_000 + i, generate_text(-i, 30, "east"), f"label {i}", "c")
        for i in range(1_000)
    ]
    spark.conf.unset(BATCH_BYTES_SETTING)
    pieces = corpus_pipeline.run(
        spark,
        stored(
            documents=corpus(
                spark, [*CLEAN_ROWS, long_row, long_row, *unique_label_rows]
            )
        ),
    )
    tokens_per_copy = (
        pieces.filter("doc_id = 906").groupBy("copy_no").sum("length").collect()
    )
    assert sorted(tokens_per_copy) == [
        (copy_no, len(get_reference_token_ids("byte_bpe_50k.json", long_row[1])) + 1)
        for copy_no in (0, 1)
    ]
    assert pieces.filter("doc_id >= 1000").count() > 100
    assert spark.conf.get(BATCH_BYTES_SETTING, None) is None


def test_pipeline_handles_empty_input(spark, stored):
    assert (
        corpus_pipeline.run(spark, stored(documents=corpus(spark, []))).collect() == []
    )


def test_near_dedup_stage_deduplicates_blank_texts_and_repeated_rows(spark):
    deduped = stages.near_dedup(spark, corpus(spark, edge_case_rows()), "unused")
    assert collect_multiset(deduped, "doc_id") == Counter(
        zip([901, None, None, 904, 905, 905, 906, 907, 908])
    )


def test_mix_stage_drops_blank_texts_and_samples_rows_at_most_twice(spark):
    docs = corpus(spark, edge_case_rows())
    mixed = stages.mix(spark, docs, "unused")
    input_rows, output_rows = (
        collect_multiset(df, "doc_id", "text", "source") for df in (docs, mixed)
    )
    assert output_rows <= input_rows + input_rows and {
        row[0] for row in output_rows
    } == {None, 904, 905, 906, 907, 908}
