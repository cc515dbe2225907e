"""Incrementally update purchase totals and implicit ratings from a stream of invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from shelfrank.functions.times import epoch_seconds
from shelfrank.operators.ratings import PAIR_KEYS
from shelfrank.operators.transactions import clean_transactions, implicit_ratings
from shelfrank.sources.keyed_table import KeyedTable
from shelfrank.sources.store import TableStore
from shelfrank.sources.tables import enforce_schema
from shelfrank.streaming.runner import for_each_batch


def _totals_table(store: TableStore) -> KeyedTable:
    return KeyedTable(store, "purchase_totals", PAIR_KEYS)


def start_purchase_totals_stream(
    invoices: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Aggregate totals per user-product pair in streaming state and upsert changed rows, versioned by batch ID.

    No watermark is set because late data must always be counted.
    """
    lines = clean_transactions(enforce_schema(invoices, "invoice_lines"))
    totals = lines.groupBy(*PAIR_KEYS).agg(
        count("*").alias("n_lines"),
        F.sum("quantity").alias("quantity"),
        epoch_seconds(F.min("invoice_ts")).alias("rated_at"),
    )
    return for_each_batch(
        totals, store, _totals_table(store).upsert, interval, output_mode="update"
    )


def current_ratings(store: TableStore) -> DataFrame:
    """Return purchase totals and implicit ratings as of the last completed micro-batch.

    A new maximum quantity rescales every rating, so ratings are computed on read to avoid rewriting them.
    """
    return implicit_ratings(_totals_table(store).read()).select(
        *PAIR_KEYS, "n_lines", "quantity", "rating", "rated_at"
    )
