"""Pipeline stages that turn raw documents into packed training sequences, and a runner that chains them.

Each stage takes (spark, docs, data_dir) and processes the full output of the previous stage. All stages except
``pack`` preserve the input columns, including any extra ones. Null ids, sources and languages are treated like any
other value, null text is treated as empty, and long texts are not truncated. Empty input produces empty output. See
each operator for its tie-breaking rules. Stages that process text in Python lower the session's Arrow batch size
unless it is already set. They leave it lowered because results are evaluated lazily; ``run_stages`` restores it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfrank.llm.corpus import BATCH_BYTES_SETTING, use_small_batches
from shelfrank.llm.exact_dedup import drop_exact_duplicates
from shelfrank.llm.jobs import (
    MAX_EPOCHS,
    MIX_VOLUME,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    WEIGHT_CYCLE,
)
from shelfrank.llm.language import LanguageIdentifier
from shelfrank.llm.mixing import cycled_weights, mix_sources
from shelfrank.llm.packing import pack_mix
from shelfrank.llm.simhash import drop_near_duplicates
from shelfrank.sources.store import TableStore

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit a language identifier on ``lang`` and drop texts that contain no letters or match no known language."""
    use_small_batches(spark)
    return LanguageIdentifier.fit(docs).drop_rejected(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences. Fully identical rows are also reduced to one."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near duplicates."""
    use_small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample whole documents according to the mixing schedule. Copies keep the original id.

    If rows with the same id, text and source are sampled a different number of times, the extra copies all come
    from one of those rows and carry its values for the remaining columns.
    """
    return mix_sources(
        docs, cycled_weights(docs, WEIGHT_CYCLE), MIX_VOLUME, MAX_EPOCHS
    ).select_from(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack every chunk of every row into a training sequence. Sources stay interleaved when read in sequence order."""
    use_small_batches(spark)
    return pack_mix(docs, PACKING_TOKENIZER, SEQUENCE_TOKENS)


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the named stages in order on ``<data_dir>/documents.parquet`` and return the final result.

    Each result is checkpointed as Parquet under the stage name and read back by the next stage. A rerun with the same
    ``output_dir`` resumes after the last completed stage, and fails if the input documents have changed.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    store = TableStore(spark, output_dir)
    if output_dir:
        store.claim([docs])
    had_batch_size = spark.conf.get(BATCH_BYTES_SETTING, None) is not None
    try:
        for name, stage in stages:
            docs = store.once(name, partial(stage, spark, docs, data_dir))
        return docs
    finally:
        if not had_batch_size:
            spark.conf.unset(BATCH_BYTES_SETTING)
