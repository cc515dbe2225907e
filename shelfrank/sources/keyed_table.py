"""Upserts into a stored table without rewriting it for every batch."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from shelfrank.operators.ordering import top_k
from shelfrank.operators.relational import union_tables
from shelfrank.sources.store import TableStore


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key.

    An upsert writes only the changed rows, as a versioned change set, and reads merge the change sets
    into the latest snapshot. The table is compacted into a new snapshot every ``compact_every`` upserts.
    """

    store: TableStore
    name: str
    keys: Sequence[str]
    compact_every: int = 8

    @property
    def _changes(self) -> str:
        return f"{self.name}_changes"

    def version(self) -> int:
        """Return the version of the last committed upsert, or 0 if there is none."""
        return max(
            self.store.latest_version(self.name),
            self.store.latest_version(self._changes),
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed upsert."""
        snapshot_df = self.store.read(self.name)
        snapshot_version = self.store.latest_version(self.name)
        change_sets = [
            self.store.spark.read.schema(snapshot_df.schema)
            .parquet(path)
            .withColumn("_version", lit(version))
            for version, path in self.store.versions(
                self._changes, after=snapshot_version
            ).items()
        ]
        if not change_sets:
            return snapshot_df
        changes_df = union_tables(change_sets)
        latest_df = top_k(changes_df, self.keys, [desc("_version")], 1).select(
            snapshot_df.columns
        )
        return snapshot_df.join(changes_df, list(self.keys), "left_anti").unionByName(
            latest_df
        )

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert ``df`` as ``version`` (starting at 1). Replaying the same upsert is idempotent."""
        self.store.write(self.name if version == 1 else self._changes, df, version)
        if version - self.store.latest_version(self.name) >= self.compact_every:
            self.store.write(self.name, self.read(), version)
