"""Jobs that run the corpus operators on ``<data_dir>/documents.parquet``, each returning a flat report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    greatest,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from shelfrank.llm.conversations import repair_conversations
from shelfrank.llm.exact_dedup import find_exact_duplicates
from shelfrank.llm.fingerprints import NORMAL_BYTES, fingerprint_documents
from shelfrank.llm.language import LanguageIdentifier
from shelfrank.llm.lexical_search import search_documents
from shelfrank.llm.licenses import scan_licenses
from shelfrank.llm.mixing import cycled_weights, mix_sources
from shelfrank.llm.packing import pack_documents
from shelfrank.llm.quality import QualityRules, text_statistics
from shelfrank.llm.secret_scan import KINDS, scan_secrets
from shelfrank.llm.sharding import ShardDirectory, text_bytes
from shelfrank.llm.simhash import find_near_duplicates
from shelfrank.llm.token_counts import count_tokens
from shelfrank.sources.store import TableStore

# Default settings: source weights (assigned round-robin), mix size relative to the corpus, maximum epochs per
# source, and the tokenizer and length of the training sequences.
WEIGHT_CYCLE = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2.0
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2_048


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def source_mix(
    spark: SparkSession,
    data_dir: str,
    volume: float = MIX_VOLUME,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """Report each document's sampled word count and starting slot in a mix with source weights cycling 5, 2, 1."""
    docs = _read_documents(spark, data_dir)
    return mix_sources(
        docs, cycled_weights(docs, WEIGHT_CYCLE), volume, max_epochs
    ).usage.drop("row_key")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its group of exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(_read_documents(spark, data_dir), with_hashes=True)


def license_report(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Report the licenses in each document. The score is its highest containment, or 1 if a license phrase matches."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(_read_documents(spark, data_dir), threshold=threshold).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.start").alias("first_word"),
        array_max("phrases.start").alias("last_word"),
        format_labels(col("phrases.label")).alias("base_labels"),
        format_labels(concat("phrases.label", "matches.label")).alias("labels"),
        greatest(
            array_max("matches.containment"), (size("phrases") > 0).cast("double")
        ).alias("score"),
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the ``lang`` of 75% of the documents and holding out the rest."""
    docs = _read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def token_report(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "word_bpe_49k.json",
    max_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds ``max_tokens``."""
    return count_tokens(_read_documents(spark, data_dir), tokenizer).withColumn(
        "over_limit", col("n_tokens") > max_tokens
    )


def secret_report(
    spark: SparkSession,
    data_dir: str,
    repository: str = "doc_id",
    owner: str = "source",
) -> DataFrame:
    """Report each document's flagged credentials as kind:start:end, and count likely live ones and copied examples.

    By default each source is treated as an owner and each of its documents as a repository. ``base_sha256`` hashes the
    spans of the kinds that are always flagged, which do not depend on the rest of the corpus.
    """

    def filter_spans(condition: str) -> Column:
        return expr(f"filter(spans, span -> span.{condition})")

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = tuple(kind.name for kind in KINDS if kind.always_flagged)
    return scan_secrets(_read_documents(spark, data_dir), repository, owner).select(
        "doc_id",
        *(
            size(filter_spans(f"kind = '{kind}'")).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(f"kind IN {base_kinds}")), 256).alias(
            "base_sha256"
        ),
        format_spans(filter_spans("flagged")).alias("spans"),
        *(
            size(filter_spans(f"verdict = '{verdict}'"))
            .cast("long")
            .alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Report each document's SimHash and the smallest id in its near-duplicate cluster."""
    groups = find_near_duplicates(
        _read_documents(spark, data_dir), shingle_words, radius
    ).drop("row_key")
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def quality_report(
    spark: SparkSession, data_dir: str, sample_size: int = 50_000
) -> DataFrame:
    """Report whether each document passes the quality filter: fixed rules and trees trained on the ``labels`` table."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    statistics = text_statistics(_read_documents(spark, data_dir))
    scored = QualityRules.fit(statistics, labels, sample_size).judge(statistics)
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "score")


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = PACKING_TOKENIZER,
    max_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack documents into training sequences and report the sequence and offset of each piece."""
    return pack_documents(_read_documents(spark, data_dir), tokenizer, max_tokens)


def document_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Write the documents as shards of at most ``max_bytes`` of text, and report each document's shard.

    The ``shards`` and ``shard_directory`` tables are written to the output directory.
    """
    docs = _read_documents(spark, data_dir)
    store = TableStore(spark, output_dir)
    directory = ShardDirectory.build(docs, max_bytes)
    sharded_docs = directory.write(docs, store.new_folder("shards"))
    store.write("shard_directory", directory.buckets)
    return sharded_docs.select("doc_id", text_bytes().alias("n_bytes"), "shard")


def repaired_conversations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``conversations`` table with its structure repaired, and report errors and edits per conversation."""
    repair = repair_conversations(
        spark.read.parquet(f"{data_dir}/conversations.parquet")
    )
    TableStore(spark, output_dir).write("conversations", repair.turns())
    return repair.report()


def benchmark_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` lexical matches for each item in the ``benchmark`` table, to find possible contamination."""
    return search_documents(
        _read_documents(spark, data_dir),
        spark.read.parquet(f"{data_dir}/benchmark.parquet"),
        k,
    )


def document_fingerprints(
    spark: SparkSession, data_dir: str, normal_bytes: int = NORMAL_BYTES
) -> DataFrame:
    """Fingerprint each document as a set of content-defined chunks, for detecting edited copies and excerpts."""
    return fingerprint_documents(_read_documents(spark, data_dir), normal_bytes)
