"""An output directory of named, versioned tables that reruns can safely overwrite.

Every write goes to a new version directory, ``<root>/<table>/v000007-<attempt>``, and is committed once
Spark writes its ``_SUCCESS`` marker. Readers use the highest committed version. As a result, an interrupted run leaves
either the old table or the new one but never a mix, a table can be rebuilt from itself, and nothing is deleted.
Tables written as a group are committed only once the group's marker exists in ``<root>/_groups``.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property, partial, reduce

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_json, xxhash64
from pyspark.sql.types import StructType

from shelfrank.session import run_concurrently, get_checkpoint_dir
from shelfrank.sources.csv_files import read_csv, write_csv

# Extracts (directory name, version, group ID) from a stringified array of paths.
_VERSION_FOLDER_PATTERN = re.compile(
    r"/(v([0-9]+)-[0-9a-f]+(?:-with-([0-9a-f]+))?)(?=,|\}$)"
)
_GROUPS = "_groups"

# Tables that have this column are partitioned by it on write.
BUCKET_COLUMN = "stored_bucket"


def _checksum(df: DataFrame) -> Column:
    """Build an order-independent checksum of the rows. Maps are converted to JSON because Spark cannot hash them."""
    columns = (
        to_json(f"`{name}`") if "map<" in dtype else col(f"`{name}`")
        for name, dtype in df.dtypes
    )
    return F.sum(xxhash64(*columns).cast("decimal(38)"))


class TableStore:
    """A single-writer store of versioned tables under ``root``, on any Hadoop file system.

    If ``root`` is omitted, a new directory under the session's checkpoint directory is used.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root)
            if root
            else f"{get_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"
        )

    def _path(self, path: str) -> JavaObject:
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._path(self.root).getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path`` on the store's file system."""
        return self._files.exists(self._path(path))

    def folder_bytes(self, path: str) -> int | None:
        """Return the total size in bytes of all files under ``path``, or None if it is not a directory."""
        hadoop_path = self._path(path)
        return (
            self._files.getContentSummary(hadoop_path).getLength()
            if self._files.isDirectory(hadoop_path)
            else None
        )

    def _finished(
        self, name: str, min_version: int = 1, max_version: float = math.inf
    ) -> Iterator[tuple[int, str]]:
        """Yield (version, path) for each committed version in the inclusive range, newest first.

        The directory is listed once, and commit markers are checked lazily during iteration.
        """
        table_path = f"{self.root}/{name}"
        jvm = self.spark._jvm
        if not self.exists(table_path):
            return
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._path(table_path))
        )
        attempts = _VERSION_FOLDER_PATTERN.findall(
            jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        )
        for version, dirname, group_id in sorted(
            ((int(v), dirname, group_id) for dirname, v, group_id in attempts),
            reverse=True,
        ):
            marker = (
                f"{self.root}/{_GROUPS}/{group_id}"
                if group_id
                else f"{table_path}/{dirname}/_SUCCESS"
            )
            if min_version <= version <= max_version and self.exists(marker):
                yield version, f"{table_path}/{dirname}"

    def versions(self, name: str, after: int = 0) -> dict[int, str]:
        """Map each committed version greater than ``after`` to its path, in ascending order."""
        return dict(sorted(self._finished(name, after + 1)))

    def latest_version(self, name: str) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return next((version for version, _ in self._finished(name)), 0)

    def location(self, name: str, version: int | None = None) -> str:
        """Return the path of the latest or specified version of a table, for use by other readers."""
        for _, path in self._finished(name, version or 1, version or math.inf):
            return path
        raise FileNotFoundError(f"There is no finished table {name} in {self.root}.")

    def new_folder(self, name: str, version: int | None = None) -> str:
        """Return a unique output path for the next or specified version of a table."""
        return f"{self.root}/{name}/v{version or self.latest_version(name) + 1:06d}-{uuid.uuid4().hex[:8]}"

    def write(self, name: str, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write the next or specified version of a table as Parquet and read it back."""
        return self.write_to(self.new_folder(name, version), df)

    def write_to(self, path: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to a path returned by ``new_folder`` and read it back."""
        writer = (
            df.hint("rebalance", BUCKET_COLUMN).write.partitionBy(BUCKET_COLUMN)
            if BUCKET_COLUMN in df.columns
            else df.write
        )
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write a group of tables under one version number and commit them atomically with a single marker."""
        version = max(map(self.latest_version, tables)) + 1
        group_id = uuid.uuid4().hex[:12]

        def write_table(name: str) -> DataFrame:
            return self.write_to(
                f"{self.new_folder(name, version)}-with-{group_id}", tables[name]
            )

        written = run_concurrently(
            self.spark, {name: partial(write_table, name) for name in tables}
        )
        self._files.create(self._path(f"{self.root}/{_GROUPS}/{group_id}")).close()
        return written

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read the latest or specified version of a Parquet table."""
        return self.spark.read.parquet(self.location(name, version))

    def read_all(self, name: str) -> DataFrame:
        """Read the union of all versions, for append-only logs in which each version holds one batch of rows."""
        return self.spark.read.parquet(*self.versions(name).values())

    def once(
        self, name: str, build: Callable[[], DataFrame], version: int = 1
    ) -> DataFrame:
        """Return the specified version of a table, building and writing it only if it is not already committed."""
        path = dict(self._finished(name, version, version)).get(version)
        return (
            self.spark.read.parquet(path)
            if path
            else self.write(name, build(), version)
        )

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write the next version of a table as CSV and read it back."""
        path = self.new_folder(name)
        write_csv(df, path)
        return read_csv(self.spark, path, df.schema)

    def write_report(self, name: str, report: DataFrame) -> DataFrame:
        """Write a report with one row per model as a single CSV file, sorted by all columns from left to right."""
        return self.write_csv(
            name, report.repartition(1).sortWithinPartitions(report.columns)
        )

    def report_once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return a report as string columns, building and writing it only if it is not already committed."""
        if not self.versions(name):
            self.write_report(name, build())
        return self.read_csv(name)

    def read_csv(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the latest version of a CSV table, as strings or with an explicit schema."""
        return read_csv(self.spark, self.location(name), schema)

    def claim(self, inputs: Sequence[DataFrame], **settings: object) -> None:
        """Record or verify a fingerprint of the inputs and settings, so that a restart never resumes a different run."""
        fingerprints = [
            df.agg(
                lit(index).alias("input_no"),
                count("*").alias("n_rows"),
                _checksum(df).alias("checksum"),
                lit(repr(sorted(settings.items()))).alias("settings"),
            )
            for index, df in enumerate(inputs or [self.spark.range(0)])
        ]
        run_fingerprint = reduce(DataFrame.union, fingerprints)
        if not self.versions("run_inputs"):
            self.write("run_inputs", run_fingerprint)
        elif sorted(self.read("run_inputs").collect()) != sorted(
            run_fingerprint.collect()
        ):
            raise ValueError(
                f"{self.root} holds a run with other inputs or settings; choose a new output folder."
            )
