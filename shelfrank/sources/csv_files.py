"""CSV reading and writing with lossless round trips."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 quoting, preserving whitespace and line breaks inside values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so keep them small.
_ROWS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory. Nulls are written as empty fields, empty strings as ``""``."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files as strings or with an explicit schema, failing on a mismatched header or malformed value."""
    # With the default nullValue, Spark also reads "" as null. A unique sentinel keeps nulls and empty strings distinct.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        nullValue=null_sentinel,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return reader.csv(path, schema)
