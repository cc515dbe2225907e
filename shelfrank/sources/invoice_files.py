"""Parsing and validation of raw point-of-sale invoice exports, with one CSV record per line.

Spark's CSV reader tolerates malformed quoting and loosely formatted numbers, which would let corrupt records
into the log undetected. Lines are therefore read as text and validated against a strict format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    get,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import StructField, StructType

from shelfrank.session import materialize
from shelfrank.sources.tables import SCHEMAS

HEADER_PREFIX = "InvoiceNo,"

# One RFC 4180 field: quoted with inner quotes doubled, or unquoted with no quotes or commas.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# Required format for each data type. The first capture group is the value to cast.
_TYPE_PATTERNS = {
    "double": r"\A(-?[0-9]+(?:\.[0-9]+)?)\z",
    "bigint": r"\A([0-9]+)(?:\.0)?\z",
    "timestamp_ntz": r"\A(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\z",
}


def read_export_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read all files in a directory as (line_id, file_name, raw_line) rows; line_id starts at 1 in each file.

    Large files are read in splits, so each split's line numbers are offset by the line count of the preceding splits.
    """
    lines = materialize(
        spark.read.text(path).select(
            url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
                "file_name"
            ),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("read_no"),
            col("value").alias("raw_line"),
        )
    )
    splits = lines.groupBy("file_name", "split").agg(
        count("*").alias("n"), F.max("read_no").alias("last_read_no")
    )
    last_line_id = F.sum("n").over(Window.partitionBy("file_name").orderBy("split"))
    offsets = splits.select(
        "file_name", "split", (last_line_id - col("last_read_no")).alias("shift")
    )
    return lines.join(offsets, ["file_name", "split"]).select(
        (col("read_no") + col("shift")).alias("line_id"), "file_name", "raw_line"
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _split_fields(line: Column) -> Column:
    """Split a line into strings, or return null on malformed quoting. Most lines have no quotes and skip the regex."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    has_valid_quoting = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting, transform(raw_fields, _unquote)
    )


def _cast_field(raw_value: Column, field: StructField) -> Column:
    pattern = _TYPE_PATTERNS.get(field.dataType.simpleString())
    return (
        regexp_extract(raw_value, pattern, 1).try_cast(field.dataType)
        if pattern
        else raw_value
    )


def parse_invoice_lines(exports: DataFrame) -> DataFrame:
    """Parse each line into a status and eight typed fields, dropping empty lines and headers.

    The status is 'bad_shape' for malformed quoting or a wrong field count, 'bad_value' for an invalid number or
    timestamp, and otherwise 'ok'. All parsed fields of an invalid line are null.
    """
    fields = StructType.fromDDL(SCHEMAS["invoice_lines"]).fields
    line = col("raw_line")
    raw_values = [nullif(get("texts", index), lit("")) for index in range(len(fields))]
    is_malformed = ~array_size("texts").eqNullSafe(len(fields))
    has_invalid_value = greatest(
        *(
            value.isNotNull() & col(field.name).isNull()
            for value, field in zip(raw_values, fields)
        )
    )
    return (
        exports.filter((line != "") & ~line.startswith(HEADER_PREFIX))
        .withColumn("texts", _split_fields(line))
        .withColumns(
            {
                field.name: _cast_field(value, field)
                for value, field in zip(raw_values, fields)
            }
        )
        .withColumn(
            "status",
            when(is_malformed, "bad_shape")
            .when(has_invalid_value, "bad_value")
            .otherwise("ok"),
        )
        .select(
            "line_id",
            "file_name",
            "raw_line",
            "status",
            *(
                when(col("status") == "ok", col(field.name)).alias(field.name)
                for field in fields
            ),
        )
    )
