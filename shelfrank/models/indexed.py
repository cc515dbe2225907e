"""Base class for models that support approximate top-k search over an ``AuditedIndex`` of their products."""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from shelfrank.functions.hashing import DEFAULT_SEED
from shelfrank.models.base import ReadTable, SingleModel
from shelfrank.operators.asks import AUDIT_SAMPLE_SIZE, Approximation, TopKRequests
from shelfrank.operators.audited_index import AuditedIndex
from shelfrank.operators.tile_search import TileSearch

# A stored index includes a recall audit for this k, so searches with the same k can skip their own audit.
_AUDIT_K = 10


@dataclass(frozen=True, eq=False, kw_only=True)
class IndexedModel(SingleModel):
    """Uses exact search unless ``approximation`` is set. The index is built on demand or loaded from storage."""

    approximation: Approximation | None = None
    index: AuditedIndex | None = None

    @abstractmethod
    def _tile_search(
        self, requests: TopKRequests, excluded: DataFrame | None
    ) -> TileSearch:
        """Build a search over all products for the given requests."""

    @abstractmethod
    def _encoded(self) -> dict[str, DataFrame]:
        """Build the tables for a new index."""

    @abstractmethod
    def _index_from(self, read_table: ReadTable) -> AuditedIndex | None:
        """Load the index from the ``_encoded`` tables, or return None if the scoring metric does not support one."""

    @property
    def _audit_table(self) -> str:
        return f"{self.name.lower().partition('-')[0]}_index_audit"

    def approximate(
        self,
        recall: float = 0.97,
        seed: int = DEFAULT_SEED,
        sample_size: int = AUDIT_SAMPLE_SIZE,
    ) -> Self:
        """Return a copy of the model that searches only enough product groups to reach the target ``recall``."""
        index = self.index or self._index_from(self._encoded().get)
        return replace(
            self, approximation=Approximation(recall, seed, sample_size), index=index
        )

    def index_tables(self) -> dict[str, DataFrame]:
        tables = self._encoded()
        approximation = Approximation(1.0)
        if index := self._index_from(tables.get):
            requests = TopKRequests.of(
                self.known_users.selectExpr("user_id AS query_id", f"{_AUDIT_K} AS k")
            )
            sample = requests.audit_sample(approximation)
            seen = self.ratings.cells.selectExpr(
                "user_id AS query_id", "product_id AS target_id"
            )
            tables[self._audit_table] = index.audit_of(
                self._tile_search(sample, seen), approximation
            )
        return tables

    def with_index(self, read_table: ReadTable) -> Self:
        index = self._index_from(read_table)
        return replace(
            self, index=index and replace(index, audit=read_table(self._audit_table))
        )

    def _search(
        self, requests: TopKRequests, excluded: DataFrame | None, exclude_seen: bool
    ) -> DataFrame:
        search = self._tile_search(requests, excluded)
        if not self.approximation:
            return search.exact()
        return (
            self.index.search(search, self.approximation)
            if self.index
            else search.approximate(self.approximation)
        )
