"""Generate recommendations for new users from a stream of onboarding forms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfrank.operators.onboarding import Onboarding
from shelfrank.operators.serving import PRODUCT_DETAILS, with_product_details
from shelfrank.sources.store import TableStore
from shelfrank.sources.tables import enforce_schema
from shelfrank.streaming.runner import for_each_batch

_WELCOME_LISTS_TABLE = "welcome_lists"


def start_onboarding_stream(
    forms: DataFrame,
    products: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch's recommendations with product details, using the batch ID for idempotent writes."""
    forms = enforce_schema(forms, "onboarding_forms")
    onboarding = Onboarding(products)

    def build_recommendations(batch_df: DataFrame) -> DataFrame:
        enriched = with_product_details(onboarding.recommend(batch_df), products)
        return enriched.select("form_id", "rank", "route", *PRODUCT_DETAILS, "score")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.once(
            _WELCOME_LISTS_TABLE, lambda: build_recommendations(batch_df), batch_id
        )

    return for_each_batch(forms, store, append_batch, interval)


def welcome_lists(store: TableStore) -> DataFrame:
    """Read all onboarding recommendations written so far."""
    return store.read_all(_WELCOME_LISTS_TABLE)
