"""Nearest-centroid language identification with multiple centroids per language.

Each text is an L2-normalised TF-IDF vector of hashed character n-grams. Spherical k-means fits several centroids per
language to cover different scripts or styles. A text is assigned the language of the centroid with the highest cosine
similarity, and is rejected if that similarity is far below that of labelled texts of similar length.

Centroids are stored in a table to support any number of languages. Texts are scored against a bounded group at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    octet_length,
    struct,
    xxhash64,
)

from shelfrank.functions.hashing import DEFAULT_SEED, uniform
from shelfrank.kernels.arrays import to_numpy, explode_structs
from shelfrank.llm.corpus import decodable_text
from shelfrank.operators.ordering import with_position
from shelfrank.operators.relational import skew_safe_join
from shelfrank.session import materialize, materialize_and_measure

UNDETERMINED = "und"

# These bound how much data is collected and broadcast at once: 128 KB per centroid.
_CENTROIDS_AT_ONCE = 256
_FEATURE_BITS = 15
N_FEATURES = 2**_FEATURE_BITS

_MAX_NGRAM_SIZE = 4
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARS_AT_ONCE = 2**20
_K_MEANS_ITERATIONS = 10

# Binary layout of a sparse vector entry, as serialized between tasks.
_ENTRY_DTYPE = np.dtype([("feature", np.int32), ("weight", np.float32)])

# Maximum misclassification rate for a centroid whose cluster is under half the size of its language's largest.
_MAX_ERROR_SHARE = 0.2

# Texts are compared within length bands. A text's band is the bit length of its letter count.
_N_BANDS = 33

# Above this size, the per-language sampling rates use a shuffle join instead of a broadcast join.
_BROADCAST_BYTES = 8 * 2**20

# ``least_cosines`` holds one threshold per length band; a centroid rejects texts that score below it.
_CENTROID_SCHEMA = "lang string, vector binary, least_cosines array<double>"


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Return a text's hashed 1- to 4-grams, their counts, and its letter count.

    The text is lowercased, and each run of non-letters is collapsed to one space. A long text is processed in chunks,
    carrying over trailing characters so that n-grams spanning a chunk boundary are counted.
    """
    lowered, overlap = f" {text.lower()} ", np.empty(0, np.uint32)
    counts = np.zeros(N_FEATURES, np.int64)
    n_letters = 0
    for offset in range(0, len(lowered), _CHARS_AT_ONCE):
        code_points = np.frombuffer(
            lowered[offset : offset + _CHARS_AT_ONCE].encode("utf-32-le"), "<u4"
        )
        is_letter = np.strings.isalpha(code_points.view("<U1"))
        n_letters += np.count_nonzero(is_letter)
        follows_letter = np.append(
            not offset or lowered[offset - 1].isalpha(), is_letter[:-1]
        )
        code_points = np.append(
            overlap,
            np.where(is_letter, code_points, ord(" "))[is_letter | follows_letter],
        )
        ngrams = [code_points * _NGRAM_HASH_MULTIPLIER]
        for prefix_len in range(1, _MAX_NGRAM_SIZE):
            ngrams.append(
                (ngrams[-1][:-1] ^ code_points[prefix_len:]) * _NGRAM_HASH_MULTIPLIER
            )
        new_ngrams = [
            hashes[max(len(overlap) - prefix_len, 0) :]
            for prefix_len, hashes in enumerate(ngrams)
        ]
        counts += np.bincount(
            np.concatenate(new_ngrams) >> (32 - _FEATURE_BITS), minlength=N_FEATURES
        )
        overlap = code_points[1 - _MAX_NGRAM_SIZE :]
    features = np.flatnonzero(counts > 0) if n_letters else np.empty(0, np.int64)
    return features, counts[features], int(n_letters)


def _normalized_tf_idf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return weights / np.linalg.norm(weights)


def _inverse_document_frequencies(labelled: DataFrame, n_docs: int) -> np.ndarray:
    """Compute smoothed IDF over all labelled texts, pre-aggregating document frequencies in each task."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(N_FEATURES, np.int64)
        for batch in batches:
            for text in batch["text"]:
                doc_freqs[count_ngrams(text.as_py())[0]] += 1
        features = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": features, "n": doc_freqs[features]})

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_freqs, "feature long, n long"
    )
    doc_freqs = np.zeros(N_FEATURES)
    for feature, doc_freq in partial_counts.groupBy("feature").sum("n").collect():
        doc_freqs[feature] = doc_freq
    return (1 + np.log((1 + n_docs) / (1 + doc_freqs))).astype(np.float32)


def _spherical_k_means(
    vectors: list[tuple[np.ndarray, np.ndarray]], k: int
) -> np.ndarray:
    """Fit at most ``k`` unit centroids to sparse (features, weights) vectors, which must be in random order."""
    assignments = np.arange(len(vectors)) % k
    for _ in range(_K_MEANS_ITERATIONS):
        sums = np.zeros((k, N_FEATURES), np.float32)
        for cluster_id, (features, weights) in zip(assignments, vectors):
            sums[cluster_id, features] += weights
        sums = sums[np.unique(assignments)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        assignments = np.array(
            [
                np.argmax(centroids[:, features] @ weights)
                for features, weights in vectors
            ]
        )
    return centroids


def _fit_centroids(
    sample: DataFrame, idf: np.ndarray, k: int, sample_size: int
) -> DataFrame:
    """Cluster each language's sample within a single task. Rejection thresholds start at zero.

    The task receives vectors of at most ``N_FEATURES`` entries, so its memory use does not depend on text length.
    """

    def encode_vector(text: str) -> bytes:
        features, counts, _ = count_ngrams(text)
        return np.rec.fromarrays(
            [features, _normalized_tf_idf(features, counts, idf)], _ENTRY_DTYPE
        ).tobytes()

    @arrow_udf("binary")
    def vectorize(texts: pa.Array) -> pa.Array:
        return pa.array([encode_vector(text.as_py()) for text in texts], pa.binary())

    def cluster_language(group: pa.Table) -> pa.Table:
        unpacked = (
            np.frombuffer(row.as_py(), _ENTRY_DTYPE)
            for row in group.sort_by("draw")["vector"][:sample_size]
        )
        vectors = [(row["feature"], row["weight"]) for row in unpacked if len(row)]
        packed = (
            [centroid.tobytes() for centroid in _spherical_k_means(vectors, k)]
            if vectors
            else []
        )
        lang, thresholds = (
            pa.repeat(value, len(packed))
            for value in (group["lang"][0], [0.0] * _N_BANDS)
        )
        return pa.table(
            {
                "lang": lang,
                "vector": pa.array(packed, pa.binary()),
                "least_cosines": thresholds,
            }
        )

    by_language = sample.select(
        "lang", "draw", vectorize("text").alias("vector")
    ).groupBy("lang")
    return by_language.applyInArrow(cluster_language, _CENTROID_SCHEMA)


def _expected_cosines(n_texts: np.ndarray, cosine_sums: np.ndarray) -> np.ndarray:
    """Return a language's mean cosine per length band, with gaps interpolated and values lowered to be non-decreasing."""
    observed_bands = np.flatnonzero(n_texts)
    if not len(observed_bands):
        return np.zeros(_N_BANDS)
    bands = np.arange(_N_BANDS)
    expected = np.interp(
        bands, observed_bands, cosine_sums[observed_bands] / n_texts[observed_bands]
    )
    # Below the shortest labelled texts, cosine similarity scales roughly with the square root of the length.
    expected *= np.sqrt(2.0) ** np.minimum(bands - observed_bands[0], 0)
    return np.minimum.accumulate(expected[::-1])[::-1]


class _CentroidGroup:
    """A group of consecutive centroids, stored as the columns of one matrix."""

    def __init__(self, idf: np.ndarray, rows: pa.Table):
        self._idf = idf
        self._numbers = rows["position"].to_pylist()
        self._languages = rows["lang"].to_pylist()
        self._least_cosines = rows["least_cosines"].to_pylist()
        vectors = np.frombuffer(
            b"".join(rows["vector"].to_pylist()), np.float32
        ).reshape(-1, N_FEATURES)
        self._vectors = np.ascontiguousarray(vectors.T)

    def classify(self, text: str) -> tuple[str, float, bool, int | None, int]:
        features, counts, n_letters = count_ngrams(text)
        band = n_letters.bit_length()
        if not n_letters or not self._languages:
            return UNDETERMINED, 0.0, not n_letters, None, band
        cosines = _normalized_tf_idf(features, counts, self._idf) @ self._vectors.take(
            features, axis=0
        )
        best = int(cosines.argmax())
        cosine = min(float(cosines[best]), 1.0)
        return (
            self._languages[best],
            cosine,
            cosine < self._least_cosines[best][band],
            self._numbers[best],
            band,
        )

    def nearest(self) -> Column:
        prediction_fields = {
            "lang": pa.string(),
            "score": pa.float64(),
            "rejected": pa.bool_(),
        }
        result_type = pa.struct(
            {**prediction_fields, "position": pa.int64(), "band": pa.int32()}
        )

        @arrow_udf(
            "lang string, score double, rejected boolean, position long, band int"
        )
        def find_nearest(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.classify(text.as_py()) for text in texts], result_type
            )

        return find_nearest(decodable_text())


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier. Its ``centroids`` have a zero-based ``position``, ordered by language."""

    idf: np.ndarray
    centroids: DataFrame
    n_centroids: int

    @classmethod
    def _of(cls, idf: np.ndarray, centroids: DataFrame) -> LanguageIdentifier:
        materialized, metrics = materialize_and_measure(
            centroids, n_centroids=count("*")
        )
        return cls(
            idf,
            with_position(materialized, ["lang", xxhash64("vector")]),
            metrics.n_centroids,
        )

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        centroids_per_language: int = 4,
        sample_size: int = 1_000,
        tolerance: float = 0.5,
        seed: int = DEFAULT_SEED,
    ) -> LanguageIdentifier:
        """Fit a model on the rows that have a non-null ``lang`` and at least one letter in ``text``.

        Only the clustering uses a sample: at most ``sample_size`` distinct texts per language. The IDF weights and
        rejection thresholds use all labelled rows. A text is rejected if it scores below ``tolerance`` times the mean
        cosine for its language and length. A small cluster that matches many texts of other languages, such as one
        formed from mislabelled texts, is discarded.
        """
        labelled = (
            docs.select("lang", decodable_text())
            .dropna()
            .filter(col("text").rlike(r"\p{L}"))
        )
        candidates = labelled.withColumn(
            "draw", uniform(seed, "language sample", "text")
        )
        counts = count("*").alias("n_rows"), count_distinct("draw").alias("n_texts")
        lang_counts, metrics = materialize_and_measure(
            candidates.groupBy("lang").agg(*counts),
            n_rows=F.sum("n_rows"),
            n_bytes=F.sum(octet_length("lang") + 64),
        )
        idf = _inverse_document_frequencies(labelled, metrics.n_rows)

        with_counts = skew_safe_join(
            candidates,
            (
                broadcast(lang_counts)
                if metrics.n_bytes <= _BROADCAST_BYTES
                else lang_counts
            ),
            "lang",
        )
        sample = with_counts.filter(
            col("draw") < (sample_size + 20) / col("n_texts")
        ).dropDuplicates(["lang", "draw"])
        model = cls._of(
            idf, _fit_centroids(sample, idf, centroids_per_language, sample_size)
        )
        return model._calibrated(labelled, tolerance) if model.n_centroids else model

    def _calibrated(self, labelled: DataFrame, tolerance: float) -> LanguageIdentifier:
        def calibrate(group: pa.Table) -> pa.Table:
            centroid_indices, stats = explode_structs(group["tallies"])
            indices = (
                to_numpy(stats["right"]),
                centroid_indices,
                to_numpy(stats["band"]),
            )
            n_texts, cosine_sums = np.zeros((2, 2, len(group), _N_BANDS))
            n_texts[indices], cosine_sums[indices] = to_numpy(stats["n"]), to_numpy(
                stats["total"]
            )
            expected = _expected_cosines(
                n_texts[1].sum(axis=0), cosine_sums[1].sum(axis=0).round(9)
            )
            n_errors, n_correct = n_texts.sum(axis=2)
            is_reliable = (2 * n_correct >= n_correct.max()) | (
                n_errors <= _MAX_ERROR_SHARE * (n_correct + n_errors)
            )
            thresholds = pa.repeat((tolerance * expected).tolist(), len(group))
            return (
                group.select(["lang", "vector"])
                .append_column("least_cosines", thresholds)
                .filter(is_reliable)
            )

        predictions = self._with_nearest(labelled).selectExpr(
            "found.*", "int(found.lang = lang) AS right"
        )
        score_sum = F.sum(col("score").cast("decimal(18, 9)")).cast("double")
        band_stats = predictions.groupBy("position", "band", "right").agg(
            count("*").alias("n"), score_sum.alias("total")
        )
        centroid_stats = band_stats.groupBy("position").agg(
            collect_list(struct(*band_stats.columns)).alias("tallies")
        )
        with_stats = self.centroids.join(centroid_stats, "position", "left")
        return self._of(
            self.idf,
            with_stats.groupBy("lang").applyInArrow(calibrate, _CENTROID_SCHEMA),
        )

    def _group(self, start: int) -> _CentroidGroup:
        rows = self.centroids.filter(
            col("position").between(start, start + _CENTROIDS_AT_ONCE - 1)
        )
        return _CentroidGroup(self.idf, rows.toArrow().sort_by("position"))

    @cached_property
    def _first_group(self) -> _CentroidGroup:
        return self._group(0)

    def _later_groups(self) -> Iterator[_CentroidGroup]:
        return map(
            self._group, range(_CENTROIDS_AT_ONCE, self.n_centroids, _CENTROIDS_AT_ONCE)
        )

    def classify(self, text: str) -> tuple[str, float, bool, int | None, int]:
        """Return (language, cosine, rejected, centroid position, length band) for a single text."""
        predictions = [
            self._first_group.classify(text),
            *(group.classify(text) for group in self._later_groups()),
        ]
        return max(predictions, key=lambda prediction: prediction[1])

    def _with_nearest(self, rows: DataFrame) -> DataFrame:
        """Add the nearest centroid as ``found``, materializing between centroid groups so no task holds more than one."""
        rows = rows.withColumn("found", self._first_group.nearest())
        for group in self._later_groups():
            scored = materialize(rows).withColumn("rival", group.nearest())
            rows = scored.withColumn(
                "found", expr("if(rival.score > found.score, rival, found)")
            ).drop("rival")
        return rows

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, lang_pred, score, rejected) per input row, based only on its full text.

        ``score`` is the cosine similarity to the nearest centroid; ties go to the language that sorts first. Rejected
        texts still report their nearest language. Null texts and texts without letters are rejected as ``und`` with
        score 0. A model fitted on no labelled text always predicts ``und`` and rejects only texts without letters.
        """
        predictions = self._with_nearest(docs.select("doc_id", "text"))
        return predictions.select(
            "doc_id",
            col("found.lang").alias("lang_pred"),
            "found.score",
            "found.rejected",
        )

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Filter out the rows that ``predict`` rejects, preserving all columns. Requires no shuffle."""
        predictions = self._with_nearest(docs.select(struct("*").alias("row"), "text"))
        return predictions.filter("NOT found.rejected").select("row.*")
