"""License notice detection using an exact set-similarity join between text blocks and templates.

Tokens are word shingles, so a template's words only count when they are adjacent. A block matches a template if it
contains at least a given fraction of the template's distinct tokens. With tokens sorted by ascending corpus frequency,
a matching pair must share a token in the template's prefix, so only prefix tokens are used as join keys. Length and
position filters prune the candidate pairs further (PPJoin; Xiao et al. 2008), and the remaining pairs are verified.
None of the filters produce false negatives.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    expr,
    flatten,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from shelfrank.llm.corpus import add_row_numbers, text_or_empty
from shelfrank.llm.license_texts import PHRASES, TEMPLATES
from shelfrank.operators.relational import small_table

LabelledTexts = Sequence[tuple[str, str]]

# A word is a run of digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Split blocks at a blank line or a line that ends a sentence, so line-wrapped sentences stay in one block.
BLOCK_BREAK_PATTERN = r"[.!?\n][ \t\r]*\n"


def _words(text: str) -> list[str]:
    words = re.findall(WORD_PATTERN, text.encode().lower().decode())
    if not words:
        raise ValueError(f"The license wording {text!r} has no word.")
    return words


def _shingles(text: str, width: int) -> set[str]:
    words = _words(text)
    if len(words) < width:
        raise ValueError(
            f"The license template {text!r} is shorter than a shingle; give it as a phrase."
        )
    return {
        " ".join(words[start : start + width])
        for start in range(len(words) - width + 1)
    }


def _find_phrase_positions(words: Column, phrases: LabelledTexts) -> Column:
    """Return a sorted array with a (start, label) struct for every exact phrase match in ``words``."""

    def find_matches(label: str, phrase: list[str]) -> Column:
        def match_at(word: Column, start: Column) -> Column:
            is_match = (word == phrase[0]) & (
                F.slice(words, start + 1, len(phrase)) == lit(phrase)
            )
            return when(
                is_match,
                struct(start.cast("long").alias("start"), lit(label).alias("label")),
            )

        has_all_words = reduce(and_, (array_contains(words, word) for word in phrase))
        return when(has_all_words, array_compact(transform(words, match_at))).otherwise(
            empty_array
        )

    empty_array = array().cast("array<struct<start: long, label: string>>")
    return sort_array(
        concat(
            empty_array, *(find_matches(label, _words(text)) for label, text in phrases)
        )
    )


def _parse(
    docs: DataFrame,
    phrases: LabelledTexts,
    vocabulary: list[str],
    width: int,
    min_overlap: int,
) -> DataFrame:
    """Extract word counts, phrase matches and candidate blocks in a single pass.

    Blocks keep only tokens in the template vocabulary, since other tokens cannot contribute to an overlap.
    """
    first_words = sorted({token.split(" ")[0] for token in vocabulary})

    def tokenize_block(words: Column, block_no: Column) -> Column:
        def shingle(word: Column, start: Column) -> Column:
            return when(
                word.isin(first_words),
                array_join(F.slice(words, start + 1, width), " "),
            )

        tokens = array_distinct(
            F.filter(transform(words, shingle), lambda token: token.isin(vocabulary))
        )
        return struct(block_no.alias("block"), tokens.alias("tokens"))

    blocks = split(
        translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase),
        BLOCK_BREAK_PATTERN,
    )
    parsed = docs.select(
        "doc_id",
        transform(blocks, lambda text: regexp_extract_all(text, lit(WORD_PATTERN), 0)),
    )
    parsed = parsed.toDF("doc_id", "blocks").withColumn("words", flatten("blocks"))
    candidates = F.filter(
        transform("blocks", tokenize_block),
        lambda block: size(block.tokens) >= min_overlap,
    )
    return parsed.select(
        "doc_id",
        size("words").cast("long").alias("n_words"),
        _find_phrase_positions(col("words"), phrases).alias("phrases"),
        candidates.alias("blocks"),
    )


def _match_templates(
    blocks: DataFrame, templates: list[tuple[str, set[str], int]], vocabulary: list[str]
) -> DataFrame:
    """Match blocks against (label, tokens, required overlap) templates.

    Returns (row_no, block, label, template, containment). Collected and broadcast data is limited to one row per
    template token.
    """
    token_counts = dict(
        blocks.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    token_order = sorted(
        vocabulary, key=lambda token: (token_counts.get(token, 0), token)
    )
    index_rows = []
    for template_id, (label, tokens, required) in enumerate(templates):
        sorted_tokens = [token for token in token_order if token in tokens]
        prefix = sorted_tokens[: len(sorted_tokens) - required + 1]
        index_rows += [
            (token, pos, template_id, label, sorted_tokens, required)
            for pos, token in enumerate(prefix)
        ]
    schema = "token string, template_place int, template int, label string, wanted array<string>, needed int"
    prefix_index = small_table(blocks.sparkSession, index_rows, schema)

    prefix_tokens = sorted({row[0] for row in index_rows})
    min_overlap = min(required for *_, required in templates)
    probes = (
        blocks.filter(exists("tokens", lambda token: token.isin(prefix_tokens)))
        .withColumn("tokens", array_intersect(lit(token_order), "tokens"))
        .select(
            "*",
            posexplode(F.slice("tokens", 1, size("tokens") - min_overlap + 1)).alias(
                "place", "token"
            ),
        )
    )
    length_filter = size("tokens") >= col("needed")
    position_filter = size("tokens") - col("place") >= col("needed")
    # The join emits a pair once per shared prefix token; deduplicate by verifying only the first.
    is_first_shared_token = ~expr(
        "arrays_overlap(slice(tokens, 1, place), slice(wanted, 1, template_place))"
    )
    overlap = size(array_intersect("tokens", "wanted"))
    return (
        probes.join(broadcast(prefix_index), "token")
        .filter(
            length_filter
            & position_filter
            & is_first_shared_token
            & (overlap >= col("needed"))
        )
        .select(
            "row_no",
            "block",
            "label",
            "template",
            (overlap / size("wanted")).alias("containment"),
        )
    )


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    threshold: float = 0.9,
    shingle_words: int = 2,
) -> DataFrame:
    """Scan documents for license notices and return (doc_id, n_words, phrases, matches) for each input row.

    ``phrases`` lists (start, label), where ``start`` is a zero-based word offset. ``matches`` lists (block, label,
    template, containment) for every block that contains at least ``threshold`` of a template's shingles. ``block`` is
    the zero-based index after splitting on ``BLOCK_BREAK_PATTERN``, and ``template`` is an index into ``templates``.
    Templates that tie on a block are all included, and both arrays are sorted.

    Matching is case-insensitive for ASCII letters only. Null and empty texts have no words, and duplicate rows get
    identical results.
    """
    if not templates or not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "A license scan needs a template, a threshold above 0 and at most 1, and a shingle length."
        )
    token_sets = [(label, _shingles(text, shingle_words)) for label, text in templates]
    specs = [
        (label, tokens, math.ceil(Fraction(str(threshold)) * len(tokens)))
        for label, tokens in token_sets
    ]
    vocabulary = sorted({token for _, tokens in token_sets for token in tokens})

    parsed = add_row_numbers(
        _parse(
            docs,
            phrases,
            vocabulary,
            shingle_words,
            min(required for *_, required in specs),
        )
    )
    matches = _match_templates(
        parsed.select("row_no", inline("blocks")), specs, vocabulary
    )
    match = struct("block", "label", "template", "containment")
    matches_by_row = matches.groupBy("row_no").agg(
        sort_array(collect_list(match)).alias("matches")
    )
    return parsed.join(matches_by_row, "row_no", "left").select(
        "doc_id", "n_words", "phrases", coalesce("matches", array()).alias("matches")
    )
