"""Jobs that ingest and transform invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from shelfrank.functions import text
from shelfrank.models import UserCF
from shelfrank.operators import profiling, transactions
from shelfrank.operators.relational import skew_safe_join, union_tables
from shelfrank.session import materialize
from shelfrank.sources.invoice_files import parse_invoice_lines, read_export_folder
from shelfrank.sources.store import TableStore
from shelfrank.sources.tables import read_table, repartition_to_cores


def invoice_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    from_csv: bool = False,
) -> DataFrame:
    """Load raw point-of-sale exports into the typed table ``invoice_lines`` and write invalid lines to ``quarantine``.

    The lines come from the ``invoice_exports`` table or, with ``from_csv``, from the CSV files in ``data_dir``.
    Returns every line with its status.
    """
    if from_csv:
        exports = read_export_folder(spark, data_dir)
    else:
        exports = repartition_to_cores(read_table(spark, data_dir, "invoice_exports"))
    parsed = parse_invoice_lines(exports)
    store = TableStore(spark, output_dir)
    is_valid = col("status") == "ok"
    parsed = materialize(
        parsed.withColumn("raw_line", when(~is_valid, col("raw_line")))
    )
    tables = {
        "invoice_lines": parsed.filter(is_valid).drop("raw_line", "status"),
        "quarantine": parsed.filter(~is_valid).select(
            "file_name", "line_id", "raw_line", "status"
        ),
    }
    stored = store.write_all(tables)
    return (
        union_tables(stored.values())
        .fillna({"status": "ok"})
        .select(parsed.drop("raw_line").columns)
    )


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid purchase lines, keyed by user and product."""
    return transactions.clean_transactions(read_table(spark, data_dir, "invoice_lines"))


def purchase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases by customer and product."""
    return transactions.purchase_totals(clean_transactions(spark, data_dir))


def active_core(
    spark: SparkSession, data_dir: str, max_users: int = 500, max_products: int = 500
) -> DataFrame:
    """Return implicit ratings for the most active customers and most widely bought products, scaled to that subset."""
    totals = materialize(
        purchase_totals(spark, data_dir).select("user_id", "product_id", "quantity")
    )
    return transactions.implicit_ratings(
        transactions.active_core(totals, max_users, max_products)
    )


def keyword_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize each distinct product description using the keyword rules."""
    counts = (
        clean_transactions(spark, data_dir)
        .groupBy("description")
        .agg(count("*").alias("n_lines"))
    )
    return counts.select(
        "description", text.keyword_category("description").alias("category"), "n_lines"
    )


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension table from the purchase log."""
    return transactions.dataset_from_transactions(
        read_table(spark, data_dir, "invoice_lines")
    ).products


def user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension table with each customer's product count and per-category mean ratings."""
    return transactions.dataset_from_transactions(
        read_table(spark, data_dir, "invoice_lines")
    ).users


def log_to_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_users: int | None = None,
    max_products: int | None = None,
) -> DataFrame:
    """Write the purchase log as ``interactions``, ``products`` and ``users`` tables, and return the interactions."""
    invoice_lines = read_table(spark, data_dir, "invoice_lines")
    dataset = transactions.dataset_from_transactions(
        invoice_lines, max_users, max_products
    )
    return TableStore(spark, output_dir).write_all(vars(dataset))["interactions"]


def log_to_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Write each customer's top ``k`` unpurchased products, ranked by user-based collaborative filtering."""
    dataset = transactions.dataset_from_transactions(
        read_table(spark, data_dir, "invoice_lines")
    )
    model = UserCF.fit(dataset.interactions)
    recommendations = skew_safe_join(
        model.recommend(model.known_users, k), dataset.products, "product_id"
    )
    columns = ["user_id", "rank", "product_id", "product_name", "category", "score"]
    return TableStore(spark, output_dir).write(
        "log_recommendations", recommendations.select(columns)
    )


def approx_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rating matrix size, density and price statistics from the purchase log without building the matrix."""
    return profiling.approx_log_profile(clean_transactions(spark, data_dir))
