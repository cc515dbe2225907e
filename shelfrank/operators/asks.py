"""Top-k search requests and approximate search settings."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shelfrank.functions.hashing import DEFAULT_SEED, seeded_hash
from shelfrank.operators.ordering import top_k_each
from shelfrank.operators.ranking import ranking_order
from shelfrank.operators.relational import broadcast_if_small, skew_safe_join
from shelfrank.session import materialize_and_measure

AUDIT_SAMPLE_SIZE = 256


@dataclass(frozen=True)
class Approximation:
    """Approximate search settings: do the least work that reaches ``recall`` on ``audited`` randomly sampled queries.

    Recall is measured against exact results. A larger sample needs more exact searches, but brings the recall over all
    queries closer to the target.
    """

    recall: float
    seed: int = DEFAULT_SEED
    audited: int = AUDIT_SAMPLE_SIZE


@dataclass(frozen=True)
class TopKRequests:
    """One row per query_id with a positive ``k``, plus the query count and maximum ``k`` used to plan a search."""

    rows: DataFrame
    n_queries: int
    longest: int

    @classmethod
    def of(cls, df: DataFrame) -> TopKRequests:
        materialized_df, stats = materialize_and_measure(
            df, n_queries=count("*"), longest=F.max("k")
        )
        return cls(materialized_df, stats.n_queries, stats.longest)

    def with_details(self, details_df: DataFrame) -> TopKRequests:
        """Join the requests with ``details_df``, which must have one row for each requested query_id."""
        return replace(self, rows=self.rows.join(details_df, "query_id"))

    def own(self, df: DataFrame | None) -> DataFrame | None:
        """Filter ``df`` to the rows whose query_id appears in these requests."""
        query_ids_df = broadcast_if_small(self.rows.select("query_id"), self.n_queries)
        return (
            None
            if df is None
            else skew_safe_join(df, query_ids_df, "query_id", "left_semi")
        )

    def audit_sample(self, approx: Approximation) -> TopKRequests:
        return TopKRequests.of(
            self.rows.orderBy(
                seeded_hash(approx.seed, "audit", "query_id"), "query_id"
            ).limit(approx.audited)
        )

    def best_of(self, candidates_df: DataFrame, *group_cols: str) -> DataFrame:
        """Rank (query_id, k, target_id, score) rows from any number of tasks and keep the top k per query."""
        return top_k_each(
            candidates_df.drop("rank"),
            [*group_cols, "query_id"],
            ranking_order("target_id"),
            self.longest,
        )
