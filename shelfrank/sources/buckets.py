"""Tables stored in one directory per hash bucket of a key, so that key lookups scan only the matching buckets."""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, when
from pyspark.sql.types import StructType

from shelfrank.functions.hashing import hash_bucket
from shelfrank.functions.numeric import as_column
from shelfrank.operators.relational import skew_safe_join, small_table
from shelfrank.session import TaskSizes
from shelfrank.sources.store import BUCKET_COLUMN, TableStore

# Bucket for rows with a null key, which every reader needs.
SHARED_BUCKET = -1


def bucket_count(spark: SparkSession, n_rows: int) -> int:
    """Return a bucket count that grows with the square root of ``n_rows``, balancing bucket size and count."""
    return 1 + math.isqrt(n_rows // TaskSizes.of(spark).bucket_rows)


def bucket_of(key: Column | str, n_buckets: int) -> Column:
    """Return the bucket ID for a key. The key is cast to string so its numeric and string forms hash identically."""
    key = as_column(key).cast("string")
    return (
        when(key.isNull(), SHARED_BUCKET)
        .otherwise(hash_bucket(n_buckets, lit(BUCKET_COLUMN), key).cast("int"))
        .alias(BUCKET_COLUMN)
    )


def collect_bucket_ids(keys: DataFrame, n_buckets: int) -> list[int]:
    """Return the bucket IDs for a single-column DataFrame of keys. Only distinct IDs are collected to the driver."""
    if n_buckets == 1:
        return [0]
    return sorted(
        bucket_id
        for (bucket_id,) in keys.select(bucket_of(keys.columns[0], n_buckets))
        .distinct()
        .collect()
    )


class BucketedTables:
    """A group of bucketed tables with atomic, bucket-level updates.

    An update writes new directories only for the affected buckets. The manifest table ``name`` maps each bucket to its
    current directory. All changes become visible at once when ``commit`` writes it; an interrupted run discards them.
    """

    def __init__(self, store: TableStore, name: str):
        self._store = store
        self._name = name
        self.version = store.latest_version(name)
        manifest = store.read(name).first() if self.version else ("{}", "{}")
        self._layouts, self.figures = map(json.loads, manifest)

    def create(self, table: str, rows: DataFrame, key: str, n_buckets: int) -> None:
        """Create or overwrite a table, bucketed by ``key``."""
        self._layouts[table] = {
            "key": key,
            "n_buckets": n_buckets,
            "schema": rows.schema.jsonValue(),
            "folders": {},
        }
        self._write(table, rows, list(range(n_buckets)))

    def read(self, table: str, keys: DataFrame | None = None) -> DataFrame:
        """Read a table. If ``keys`` is given, scan only their buckets and return the matching rows."""
        if keys is None:
            return self._scan(table, list(range(self._layouts[table]["n_buckets"])))
        key = self._layouts[table]["key"]
        return skew_safe_join(
            self._scan(table, self._reached(table, keys)),
            keys.select(key).distinct(),
            key,
            "left_semi",
        )

    def replace(self, table: str, delete_keys: DataFrame, rows: DataFrame) -> None:
        """Replace existing rows that match ``delete_keys`` with ``rows``, whose keys must all be in ``delete_keys``."""
        affected_buckets = self._reached(table, delete_keys)
        existing_df = self._scan(table, affected_buckets)
        unchanged_df = skew_safe_join(
            existing_df, delete_keys.distinct(), delete_keys.columns, "left_anti"
        )
        self._write(
            table,
            unchanged_df.unionByName(rows.select(existing_df.columns)),
            affected_buckets,
        )

    def commit(self) -> None:
        """Atomically commit all pending changes and ``figures`` by writing a new manifest."""
        manifest = [(json.dumps(self._layouts), json.dumps(self.figures))]
        self.version += 1
        self._store.write(
            self._name,
            small_table(self._store.spark, manifest, "layouts string, figures string"),
        )

    def _reached(self, table: str, keys: DataFrame) -> list[int]:
        return collect_bucket_ids(
            keys.select(self._layouts[table]["key"]), self._layouts[table]["n_buckets"]
        )

    def _scan(self, table: str, buckets: list[int]) -> DataFrame:
        paths = filter(
            None,
            (
                self._layouts[table]["folders"].get(str(bucket_id))
                for bucket_id in buckets
            ),
        )
        reader = self._store.spark.read.schema(
            StructType.fromJson(self._layouts[table]["schema"])
        )
        return reader.parquet(*(f"{self._store.root}{path}" for path in paths))

    def _write(self, table: str, rows: DataFrame, buckets: list[int]) -> None:
        layout = self._layouts[table]
        path = self._store.new_folder(table, self.version + 1)
        self._store.write_to(
            path, rows.select("*", bucket_of(layout["key"], layout["n_buckets"]))
        )
        for bucket_id in buckets:
            bucket_path = f"{path}/{BUCKET_COLUMN}={bucket_id}"
            layout["folders"][str(bucket_id)] = (
                bucket_path.removeprefix(self._store.root)
                if self._store.exists(bucket_path)
                else None
            )
