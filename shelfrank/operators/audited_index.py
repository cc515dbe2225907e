"""Indexes that choose their search depth by measuring recall against exact results for a sample of queries."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from shelfrank.operators.asks import Approximation, TopKRequests
from shelfrank.operators.tile_search import TileSearch


@dataclass(frozen=True, kw_only=True)
class AuditedIndex(ABC):
    """An index tuned by a recall audit. Searches reuse a stored ``audit`` with the same k, seed and sample size."""

    audit: DataFrame | None = None

    @abstractmethod
    def _recalls(self, sample: TileSearch) -> DataFrame:
        """Return (depth, recall) for several search depths, measured against the sample's exact results."""

    @abstractmethod
    def _to_depth(self, search: TileSearch, depth: int) -> DataFrame:
        """Return the top-k results at the given search depth."""

    def audit_of(self, search: TileSearch, approx: Approximation) -> DataFrame:
        """Measure recall at each depth on a seeded query sample, as (k, seed, audited, depth, recall)."""
        sample = search.asks.audit_sample(approx)
        key_exprs = (
            f"{search.asks.longest}L AS k",
            f"{approx.seed}L AS seed",
            f"{approx.audited}L AS audited",
        )
        return self._recalls(
            replace(search, asks=sample, hidden=sample.own(search.hidden))
        ).selectExpr(*key_exprs, "*")

    def search(self, search: TileSearch, approx: Approximation) -> DataFrame:
        """Return full top-k lists with exact scores, using the smallest depth that met the target recall in the audit.

        Falls back to exact search if no depth met the target.
        """
        audit_filter = f"k = {search.asks.longest} AND seed = {approx.seed} AND audited = {approx.audited}"
        recalls = (
            [] if self.audit is None else self.audit.filter(audit_filter).collect()
        )
        if not recalls:
            search = replace(search, asks=TopKRequests.of(search.asks.rows))
            recalls = self.audit_of(search, approx).collect()
        sufficient_depths = [
            row.depth for row in recalls if row.recall >= approx.recall
        ]
        return (
            self._to_depth(search, min(sufficient_depths))
            if sufficient_depths
            else search.exact()
        )
