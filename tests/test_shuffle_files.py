"""An iterative fit needs disk space for the shuffle files of only one pass at a time."""

import time
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from shelfrank import SVD, NeuralCF


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


@pytest.mark.parametrize(
    ("model", "options"), [(NeuralCF, {"epochs": 2}), (SVD, {"n_factors": 2})]
)
def test_checkpointed_pass_leaves_no_shuffle_files(spark, monkeypatch, model, options):
    passes = []
    original_checkpoint = DataFrame.checkpoint

    def spy_checkpoint(df):
        files_before = list_shuffle_files(spark)
        checkpointed_df = original_checkpoint(df)
        if "shards" in df.columns:
            # Keep a reference to the DataFrame so garbage collection cannot clean up its shuffle files.
            passes.append((df, list_shuffle_files(spark) - files_before))
        return checkpointed_df

    monkeypatch.setattr(DataFrame, "checkpoint", spy_checkpoint)
    ratings = spark.range(60).selectExpr(
        "id % 11 AS user_id", "id % 7 AS product_id", "1D + id % 5 AS rating"
    )
    model.fit(ratings, **options)
    written_files = set().union(*(files for _, files in passes))
    deadline = time.monotonic() + 20
    while written_files & list_shuffle_files(spark) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert len(passes) >= 2 and not written_files & list_shuffle_files(spark)
