"""Input table schemas and readers that validate them before any processing is planned."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_add, unix_micros
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from shelfrank.session import run_concurrently
from shelfrank.sources.store import TableStore

SCHEMAS = {
    "invoice_lines": (
        "invoice_no string, stock_code string, description string, quantity double, invoice_ts timestamp_ntz, "
        "unit_price double, customer_id bigint, country string"
    ),
    "invoice_exports": "line_id bigint, file_name string, raw_line string",
    "products": (
        "product_id string, product_name string, category string, brand string, price double, avg_rating double, "
        "popularity double, tags string"
    ),
    "shoppers": "user_id string",
    "interactions": "user_id string, product_id string, rating double, rated_at bigint",
    "rating_feedback": (
        "feedback_id bigint, user_id string, product_id string, rating double, rated_at bigint, "
        "received_at timestamp_ntz"
    ),
    "rec_requests": (
        "request_id bigint, requested_at timestamp_ntz, user_id string, model_key string, categories array<string>, "
        "min_price double, max_price double, preferred_brands array<string>, top_k int"
    ),
    "onboarding_forms": (
        "form_id bigint, submitted_at timestamp_ntz, declared_categories array<string>, brand_pref string, "
        "max_price double, top_k int"
    ),
    "blocked_products": "user_id string, product_id string",
    "candidate_scores": "user_id string, ranker string, product_id string, raw_score double, star_guess double",
    "shown_lists": (
        "list_id bigint, user_id string, ranker string, round_no int, shown_at timestamp_ntz, "
        "product_ids array<string>"
    ),
    "embeddings": "vec_id bigint, embedding array<double>",
}

# Shopper interest columns are named with this prefix followed by the category.
INTEREST_PREFIX = "pref_"

# The users table derived from a purchase log can be read as the shoppers table.
_TABLE_ALIASES = {"shoppers": "users"}

_INTEGER_WIDTHS = (ByteType(), ShortType(), IntegerType(), LongType())


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


@dataclass(frozen=True)
class Dataset:
    """The three input tables used to build recommenders."""

    products: DataFrame
    users: DataFrame
    interactions: DataFrame


def _can_upcast(source: DataType, target: DataType) -> bool:
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return _can_upcast(source.elementType, target.elementType)
    if source in _INTEGER_WIDTHS and target in _INTEGER_WIDTHS:
        return _INTEGER_WIDTHS.index(source) <= _INTEGER_WIDTHS.index(target)
    return source == target or (
        isinstance(source, NumericType) and target == DoubleType()
    )


def enforce_schema(df: DataFrame, name: str) -> DataFrame:
    """Validate ``df`` against ``SCHEMAS[name]``, reporting all mismatches in a single ``SchemaError``.

    Narrower numeric types are upcast, zoned timestamps become ``timestamp_ntz`` in UTC, and extra columns pass through.
    """
    actual = {field.name: field.dataType for field in df.schema}
    expected = {
        field.name: field.dataType for field in StructType.fromDDL(SCHEMAS[name])
    }
    if name == "shoppers":
        expected |= {
            column: DoubleType()
            for column in actual
            if column.startswith(INTEREST_PREFIX)
        }
    errors: list[str] = []
    casts: dict[str, Column] = {}
    for column, dtype in expected.items():
        if column not in actual:
            errors.append(f"column {column} is missing")
        elif actual[column].simpleString() == dtype.simpleString():
            continue
        elif (actual[column], dtype) == (TimestampType(), TimestampNTZType()):
            casts[column] = timestamp_add(
                "MICROSECOND", unix_micros(column), lit("1970-01-01").cast(dtype)
            )
        elif _can_upcast(actual[column], dtype):
            casts[column] = df[column].cast(dtype)
        else:
            errors.append(
                f"column {column} is {actual[column].simpleString()}, not {dtype.simpleString()}"
            )
    if errors:
        raise SchemaError(f"Table {name} cannot be used: {'; '.join(errors)}.")
    return df.withColumns(casts) if casts else df


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve a table's path, by default the file or directory ``<data_dir>/<name>.parquet``.

    ``data_dir`` may also be the output directory of a job that wrote the table, so that jobs can be chained.
    """
    path = f"{data_dir}/{name}.parquet"
    store = TableStore(spark, data_dir)
    stored_name = _TABLE_ALIASES.get(name, name)
    return (
        store.location(stored_name)
        if not store.exists(path) and store.latest_version(stored_name)
        else path
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table and enforce its schema."""
    return enforce_schema(spark.read.parquet(table_path(spark, data_dir, name)), name)


def read_block_list(
    spark: SparkSession, data_dir: str, name: str | None
) -> DataFrame | None:
    """Read the named (user_id, product_id) block list, or return None if no name is given."""
    return (
        enforce_schema(
            spark.read.parquet(table_path(spark, data_dir, name)), "blocked_products"
        )
        if name
        else None
    )


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, for use before expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables concurrently, validating every schema before returning."""
    return list(
        run_concurrently(
            spark, {name: partial(read_table, spark, data_dir, name) for name in names}
        ).values()
    )


def read_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    """Read the product catalog, the shoppers and their rating history."""
    return Dataset(
        *read_tables(spark, data_dir, "products", "shoppers", "interactions")
    )
