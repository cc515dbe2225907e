import csv
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from shelfrank import read_table
from shelfrank.cli import main
from shelfrank.operators.relational import small_table
from shelfrank.plans import purchase_log, purchase_log_sql
from shelfrank.sources.keyed_table import KeyedTable
from shelfrank.sources.tables import SchemaError, enforce_schema
from tests.odd_shop import EXPORT_LINES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    settings,
    stop_before_writing,
)


def test_all_schema_errors_are_reported_at_once(spark, tmp_path):
    with pytest.raises(
        SchemaError, match="product_id is missing; column rating is string, not double"
    ):
        enforce_schema(
            spark.sql("SELECT 'U' AS user_id, 'five' AS rating, 1 AS rated_at"),
            "interactions",
        )
    with pytest.raises(AnalysisException, match="invoice_lines"):
        purchase_log.log_to_dataset(spark, str(tmp_path))


def test_enforce_schema_widens_numeric_types_and_converts_timestamps_to_utc(spark):
    query = """SELECT 1 AS feedback_id, 'U' AS user_id, 'P' AS product_id, 4 AS rating, 1 AS rated_at,
        timestamp_seconds(86400) AS received_at, 'kept' AS extra"""
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        df = enforce_schema(spark.sql(query), "rating_feedback")
        assert df.collect() == [(1, "U", "P", 4.0, 1, datetime(1970, 1, 2), "kept")]
    assert dict(df.dtypes)["feedback_id"] == "bigint"


def test_csv_round_trip_is_lossless(spark, store):
    # Synthetic strings that exercise CSV quoting, escaping and encoding edge cases.
    rng, alphabet = random.Random(1), [
        *"\",\\\r\n\t #a'|",
        "\0",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "\N{HERB}",
        "NULL",
    ]
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(4_000)
    ]
    texts = [None, "", "x" * 50_000, *alphabet, *random_texts]
    numbers = [
        None,
        0.1 + 0.2,
        -0.0,
        5e-324,
        1.7976931348623157e308,
        float("nan"),
        float("inf"),
        -float("inf"),
    ]
    rows = [
        (text, index, numbers[index % len(numbers)], texts[-index])
        for index, text in enumerate(texts)
    ]
    df = small_table(
        spark,
        [*rows, (None,) * 4],
        "first string, number bigint, value double, last string",
    )
    assert repr(collect_sorted_rows(store.write_csv("awkward", df))) == repr(
        collect_sorted_rows(df)
    )


def test_csv_ingest_matches_table_ingest_and_quarantines_malformed_lines(
    spark, odd_dir, tmp_path, store
):
    export_dir = tmp_path / "tills"
    export_dir.mkdir()
    (export_dir / "till 1+2.csv").write_text(
        "\r\n".join(EXPORT_LINES), encoding="utf-8", newline=""
    )
    from_table = purchase_log.invoice_file_ingest(spark, odd_dir, store.root)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 9_000}):
        from_files = purchase_log.invoice_file_ingest(
            spark, str(export_dir), store.root, from_csv=True
        )
    assert_same_rows(
        from_files, from_table.withColumn("file_name", lit("till 1+2.csv"))
    )
    assert store.read("invoice_lines").count() == 7
    quarantine = store.read("quarantine").collect()
    assert len(quarantine) == len(EXPORT_LINES) - 9
    assert all(row.raw_line == EXPORT_LINES[row.line_id - 1] for row in quarantine)


def test_rerun_after_interruption_writes_consistent_tables(
    spark, odd_dir, store, monkeypatch
):
    with stop_before_writing(monkeypatch, "users", 1):
        purchase_log.log_to_dataset(spark, odd_dir, store.root)
    purchase_log.log_to_dataset(spark, odd_dir, store.root)
    assert_matches_sql(
        store.read("interactions"), odd_dir, purchase_log_sql.LOG_TO_DATASET
    )
    assert_matches_sql(
        store.read("products"), odd_dir, purchase_log_sql.PRODUCT_DIMENSION
    )
    assert_matches_sql(store.read("users"), odd_dir, purchase_log_sql.USER_DIMENSION)


def test_failed_write_preserves_previous_version(spark, store):
    with pytest.raises(FileNotFoundError):
        store.read("numbers")
    store.write("numbers", spark.range(3))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        store.write(
            "numbers", spark.range(0, 100, 1, 4).selectExpr("1 div (id - 90) AS id")
        )
    store.write("numbers", store.read("numbers").selectExpr("id + 1 AS id"))
    assert collect_sorted_rows(spark.read.parquet(store.location("numbers"))) == [
        (1,),
        (2,),
        (3,),
    ]


def test_report_is_written_as_single_csv_with_header(spark, store):
    report = small_table(
        spark, [("b", 0.5), ("a", None)], "model string, figure double"
    )
    store.write_report("report", report.repartition(2))
    (file,) = Path(store.root).glob("report/*/*.csv")
    assert list(csv.reader(file.open())) == [
        ["model", "figure"],
        ["a", ""],
        ["b", "0.5"],
    ]


def test_store_rejects_resume_with_different_inputs_or_settings(spark, store):
    df, changed_df = (
        spark.range(5).selectExpr("id", f"map('key', id + {offset}) AS extras")
        for offset in (0, 1)
    )
    store.claim([df], seed=1)
    store.claim([df.repartition(3)], seed=1)
    for inputs, seed in (
        ([df], 2),
        ([changed_df], 1),
        ([df.withColumn("id", df.id + 1)], 1),
    ):
        with pytest.raises(ValueError, match="other inputs or settings"):
            store.claim(inputs, seed=seed)


def test_upserts_are_incremental_idempotent_and_compacted(spark, store):
    table = KeyedTable(store, "counts", ["id"], compact_every=2)
    for version, ids in (
        (1, range(5)),
        (2, range(4, 6)),
        (2, range(4, 6)),
        (3, range(1)),
        (4, range(5, 7)),
    ):
        table.upsert(
            spark.range(ids.start, ids.stop).withColumn("n", lit(version)), version
        )
        assert table.read().groupBy("id").count().filter("count > 1").isEmpty()
    assert collect_sorted_rows(table.read()) == [
        (0, 3),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 2),
        (5, 4),
        (6, 4),
    ]
    assert (
        list(store.versions("counts")) == [1, 3]
        and store.read("counts_changes").count() == 2
    )


def test_cli_requires_output_dir_for_jobs_that_write_tables(odd_dir, capsys):
    with pytest.raises(SystemExit):
        main(["svd_fit", odd_dir])
    assert "required: --output-dir" in capsys.readouterr().err


def test_interrupted_multi_table_write_preserves_previous_versions(
    spark, store, monkeypatch
):
    store.write_all({"train": spark.range(1), "test": spark.range(1)})
    with stop_before_writing(monkeypatch, "test", 2):
        store.write_all({"train": spark.range(2), "test": spark.range(2)})
    assert store.read("train").count() == store.read("test").count() == 1
    store.write_all({"train": spark.range(3), "test": spark.range(3)})
    assert store.read("train").count() == store.read("test").count() == 3


def test_version_lookup_does_not_probe_all_earlier_versions(store, monkeypatch):
    for version in range(1, 301):
        version_dir = Path(store.new_folder("log", version))
        version_dir.mkdir(parents=True)
        (version_dir / "_SUCCESS").touch()
    probed_paths, original_exists = [], store.exists
    monkeypatch.setattr(
        store, "exists", lambda path: probed_paths.append(path) or original_exists(path)
    )
    assert store.latest_version("log") == 300 and "/v000007-" in store.location(
        "log", 7
    )
    assert (
        list(store.versions("log", after=298)) == [299, 300] and len(probed_paths) < 10
    )
