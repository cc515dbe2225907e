"""Build training sequences from raw documents: filter by language, deduplicate, mix sources and pack.

See ``shelfrank.llm.stages`` for how each stage handles nulls, long texts, ties, duplicate rows and extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.llm import stages

STAGES = [
    ("language_id", stages.language_id),
    ("exact_dedup", stages.exact_dedup),
    ("near_dedup", stages.near_dedup),
    ("mix", stages.mix),
    ("pack", stages.pack),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on the documents, checkpointing each result to Parquet so that a rerun can resume."""
    return stages.run_stages(spark, STAGES, data_dir, output_dir)
