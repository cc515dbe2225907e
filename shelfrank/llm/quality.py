"""Quality filtering with two heuristic rules and a gradient-boosted tree classifier trained on text statistics."""

from __future__ import annotations

import string
from collections import Counter
from dataclasses import dataclass
from io import BytesIO
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, avg, col, expr

from shelfrank.functions.hashing import DEFAULT_SEED, uniform
from shelfrank.kernels.arrays import to_numpy
from shelfrank.llm.boosted_trees import BoostedTrees, BoostingParams
from shelfrank.llm.corpus import decodable_text, iter_text_parts
from shelfrank.operators.relational import skew_safe_join
from shelfrank.session import materialize

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

# Feature SQL expressions and their monotonic constraints: 1 increasing, -1 decreasing, 0 unconstrained.
FEATURES = {
    "n_words": 0,
    "word_chars / greatest(n_words, 1)": 0,
    "n_distinct_words / greatest(n_words, 1)": 0,
    "n_words / greatest(n_lines, 1)": 0,
    "n_sentence_lines / greatest(n_lines, 1)": 1,
    "n_letters / greatest(word_chars, 1)": 1,
    "n_capitals / greatest(n_letters, 1)": -1,
    "n_digits / greatest(word_chars, 1)": -1,
    "n_punctuation / greatest(word_chars, 1)": -1,
    "n_symbols / greatest(n_words, 1)": -1,
    "n_dup_lines / greatest(n_lines, 1)": -1,
    "n_repeat_words / greatest(n_words, 1)": -1,
}


class TextStatistics(NamedTuple):
    """Word, line and character counts for a full text. Words are delimited by ASCII whitespace."""

    n_words: int
    word_chars: int  # code points in words
    n_symbols: int  # occurrences of characters in SYMBOLS
    n_dup_lines: int  # non-blank lines that duplicate an earlier line
    n_repeat_words: int  # words covered by a repeated n-gram of REPEAT_WINDOW words
    n_distinct_words: int
    n_lines: int  # non-blank lines
    n_sentence_lines: int  # lines ending in terminal punctuation
    n_letters: int
    n_capitals: int
    n_digits: int
    n_punctuation: int


def _count_repeated_words(word_ids: np.ndarray) -> int:
    """Count the words covered by repeated n-grams, sorting the n-grams so that duplicates are adjacent."""
    if len(word_ids) <= REPEAT_WINDOW:
        return 0
    columns = [
        word_ids[start : len(word_ids) - REPEAT_WINDOW + 1 + start]
        for start in range(REPEAT_WINDOW)
    ]
    order = np.lexsort(columns)
    equals_next = np.ones(len(order) - 1, bool)
    for column in columns:
        equals_next &= np.diff(column[order]) == 0
    is_repeated = np.zeros(len(order), bool)
    is_repeated[order[:-1]] = equals_next
    is_repeated[order[1:]] |= equals_next
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW, bool))))


def measure(text: str) -> TextStatistics:
    """Compute statistics for one text. Words are dictionary-encoded in Arrow, never all held as Python objects."""
    encoded, words = text.encode(), []
    byte_counts = np.zeros(256, np.int64)
    n_letters = 0
    n_capitals = 0
    for part in iter_text_parts(encoded):
        words.append(pa.array(part.split(), pa.binary()))
        byte_counts += np.bincount(np.frombuffer(part, np.uint8), minlength=256)
        characters = np.frombuffer(part.decode().encode("utf-32-le"), "<U1")
        n_letters += np.count_nonzero(np.strings.isalpha(characters))
        n_capitals += np.count_nonzero(np.strings.isupper(characters))
    words = pa.concat_arrays(words).dictionary_encode()
    lines = Counter(
        line.removesuffix(b"\n") for line in BytesIO(encoded) if line.strip()
    )
    counts = byte_counts.tolist()

    def count_chars(ascii_characters: str) -> int:
        return sum(map(counts.__getitem__, ascii_characters.encode()))

    return TextStatistics(
        n_words=len(words),
        word_chars=len(text) - count_chars(string.whitespace),
        n_symbols=count_chars(SYMBOLS),
        n_dup_lines=lines.total() - len(lines),
        n_repeat_words=_count_repeated_words(to_numpy(words.indices)),
        n_distinct_words=len(words.dictionary),
        n_lines=lines.total(),
        n_sentence_lines=sum(
            n for line, n in lines.items() if line.rstrip()[-1] in b'.!?"'
        ),
        n_letters=n_letters,
        n_capitals=n_capitals,
        n_digits=count_chars(string.digits),
        n_punctuation=count_chars(string.punctuation),
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``TextStatistics`` fields for each row. All counts are 0 for null or empty text.

    The result is materialized to shared storage, so training and scoring share a single scan of the texts.
    """
    stats_type = pa.struct({name: pa.int64() for name in TextStatistics._fields})

    @arrow_udf(", ".join(f"{name} long" for name in TextStatistics._fields))
    def stats_udf(texts: pa.Array) -> pa.Array:
        return pa.array([measure(text.as_py()) for text in texts], stats_type)

    return materialize(
        docs.select("doc_id", stats_udf(decodable_text()).alias("counts")).select(
            "doc_id", "counts.*"
        )
    )


def _features() -> Column:
    return array(*(expr(expression).cast("double") for expression in FEATURES))


def _feature_matrix(features: pa.Array) -> np.ndarray:
    return to_numpy(features.flatten()).reshape(-1, len(FEATURES))


@dataclass(frozen=True)
class QualityRules:
    """Gradient-boosted tree classifier that predicts the probability that a document is high quality."""

    trees: BoostedTrees

    @classmethod
    def fit(
        cls,
        statistics: DataFrame,
        labels: DataFrame,
        sample_size: int = 50_000,
        settings: BoostingParams = BoostingParams(),
        seed: int = DEFAULT_SEED,
    ) -> QualityRules:
        """Train on ``text_statistics`` output and (doc_id, quality) labels, where 1 is good and 0 is bad.

        The trees are fitted on a seeded sample of at most ``sample_size`` labelled documents. Null ids and other
        label values are ignored, multiple labels for an id are averaged, and duplicate rows count once.
        """
        targets = (
            labels.filter("quality IN (0, 1)")
            .groupBy("doc_id")
            .agg(avg("quality").alias("label"))
        )
        joined = skew_safe_join(
            statistics.select("doc_id", _features().alias("features")),
            targets,
            "doc_id",
        ).distinct()
        examples = materialize(
            joined.withColumn(
                "draw", uniform(seed, "quality sample", "doc_id", "features")
            )
        )
        # Pre-filter so the input to the final sort stays close to the sample size, regardless of the task count.
        candidates = examples.filter(
            col("draw") * examples.count() < 1.2 * sample_size + 20
        )
        sample = candidates.orderBy("draw").limit(sample_size).toArrow()
        features = _feature_matrix(sample["features"].combine_chunks())
        return cls(
            BoostedTrees.fit(
                features, to_numpy(sample["label"]), list(FEATURES.values()), settings
            )
        )

    def judge(
        self,
        statistics: DataFrame,
        min_words: int = 10,
        max_repeat_percent: int = 20,
        min_score: float = 0.5,
    ) -> DataFrame:
        """Add ``base_failed``, ``score`` and ``kept`` columns to the output of ``text_statistics``.

        A text fails the heuristic rules if it has fewer than ``min_words`` words (including null or empty text) or
        more than ``max_repeat_percent`` percent of its words are in repeated n-grams. Other texts are kept if they
        score at least ``min_score``. A model fitted without labels always scores 0.5, so only the heuristics apply.
        """
        trees = self.trees

        @arrow_udf("double")
        def score_udf(features: pa.Array) -> pa.Array:
            return pa.array(trees.chances(_feature_matrix(features)))

        is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col(
            "n_words"
        )
        base_failed = (col("n_words") < min_words) | is_repetitive
        scored = statistics.withColumns(
            {"base_failed": base_failed, "score": score_udf(_features())}
        )
        return scored.withColumn(
            "kept", ~col("base_failed") & (col("score") >= min_score)
        )
