import json
import os
from collections import Counter
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import count_tokens, jobs, pack_documents
from shelfrank.llm.corpus import iter_chunks
from shelfrank.llm.token_counts import pre_token_vocabulary
from shelfrank.llm.tokenizer import (
    PreTokenEncoder,
    SentencePieceEncoder,
    cut,
    cut_at_spaces,
    broadcast_tokenizer,
)
from tests.llm.corpora import edge_case_rows, collect_multiset, corpus, generate_text

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", SENTENCEPIECE_MODEL]
EDGE_CASE_CHARS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u2003\u3000\u180e'.,!<|>=-_aZé1½İΣſß\u0301\u0338\u0958漢😀\x00"
]
SPECIAL_STRINGS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    "  ",
    "<s>",
    "<0x0A>",
    "\u2581",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_CHARS + SPECIAL_STRINGS) | st.text(max_size=2),
    max_size=25,
).map("".join)
ROWS = [
    *(
        (i, generate_text(i, 60, lang))
        for i, lang in enumerate(["north", "south", "east"] * 8)
    ),
    *edge_case_rows(),
]


def read_tokenizer_definition(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@cache
def encoder(name: str) -> PreTokenEncoder | SentencePieceEncoder:
    if name == SENTENCEPIECE_MODEL:
        return SentencePieceEncoder(
            Path(os.environ["TOKENIZER_DIR"], name).read_bytes()
        )
    return PreTokenEncoder(read_tokenizer_definition(name))


def get_reference_token_ids(name: str, text: str | None) -> list[int]:
    if name == SENTENCEPIECE_MODEL:
        return encoder(name).processor.encode(text or "")
    return encoder(name).tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_pre_tokenization_preserves_ids(name, texts):
    pre_tokens, offsets = (cut_at_spaces if name == SENTENCEPIECE_MODEL else cut)(
        pa.array(["skipped", *texts])[1:]
    )
    for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
        parts = pre_tokens[start:end].to_pylist()
        assert "".join(parts) == (
            f" {text}".replace("\u2581", " ")
            if text and name == SENTENCEPIECE_MODEL
            else text
        )
        assert [
            token_id for part in parts for token_id in encoder(name)(part)
        ] == get_reference_token_ids(name, text)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None, derandomize=True)
@given(st.lists(TEXTS, max_size=4))
def test_pre_tokenization_preserves_ids(name, texts):
    assert_pre_tokenization_preserves_ids(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_pre_tokenization_preserves_ids_for_all_low_code_points(name):
    assert_pre_tokenization_preserves_ids(
        name,
        [
            "{0}. a{0}, {0}{0} \n{0}'s".format(chr(code_point))
            for code_point in range(0x3100)
        ],
    )


def test_report_matches_reference_tokenizer(spark, stored):
    report = jobs.token_report(spark, stored(documents=corpus(spark, ROWS)))
    sizes = [
        (
            row[0],
            len((row[1] or "").encode()),
            len(get_reference_token_ids(TOKENIZER_FILES[0], row[1])),
        )
        for row in ROWS
    ]
    assert collect_multiset(report) == Counter(
        (*size, size[2] > 2_048) for size in sizes
    )
    assert (
        report.schema.simpleString()
        == "struct<doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean>"
    )


def test_counts_match_reference_without_broadcast(spark, unmerged_shuffles):
    counts = count_tokens(corpus(spark, ROWS), TOKENIZER_FILES[1], broadcast_bytes=0)
    expected = Counter(
        (row[0], len(get_reference_token_ids(TOKENIZER_FILES[1], row[1])))
        for row in ROWS
    )
    assert collect_multiset(counts, "doc_id", "n_tokens") == expected


def test_sentencepiece_counts_and_packed_ids_match_reference(spark):
    counts = count_tokens(corpus(spark, ROWS), SENTENCEPIECE_MODEL)
    assert collect_multiset(counts, "doc_id", "n_tokens") == Counter(
        (doc_id, len(get_reference_token_ids(SENTENCEPIECE_MODEL, text)))
        for doc_id, text, *_ in ROWS
    )
    pieces = pack_documents(
        corpus(spark, ROWS[:6]), SENTENCEPIECE_MODEL, end_id=2, with_ids=True
    ).collect()
    assert {row.doc_id: row.ids for row in pieces} == {
        doc_id: [*get_reference_token_ids(SENTENCEPIECE_MODEL, text), 2]
        for doc_id, text in ROWS[:6]
    }


def test_vocabulary_has_one_row_per_pre_token(spark):
    docs = corpus(spark, [(1, "a cat, a cat."), (2, "a cat.")])
    vocabulary = pre_token_vocabulary(
        docs, broadcast_tokenizer(spark, TOKENIZER_FILES[0])
    )
    assert sorted(collect_multiset(vocabulary).elements()) == [
        (" a", 1, 1),
        (" cat", 3, 1),
        (",", 1, 1),
        (".", 2, 1),
        ("a", 2, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(corpus(spark, []), TOKENIZER_FILES[0]).collect() == []


def test_rejects_tokenizer_that_merges_across_words(spark, tmp_path):
    definition = json.loads(read_tokenizer_definition(TOKENIZER_FILES[1]))
    definition["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "unsplit.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="may merge across words"):
        count_tokens(corpus(spark, []), str(tmp_path / "unsplit.json"))


def test_chunks_are_bounded_and_preserve_all_rows():
    sizes = [0, 3, 2, 9, 1, 1, 0]
    batch = pa.record_batch({"text": ["x" * (size * 2**20) for size in sizes]})
    assert [len(chunk) for chunk in iter_chunks([batch, batch.slice(0, 0)])] == [
        2,
        1,
        1,
        3,
    ]
