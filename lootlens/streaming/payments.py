"""Streaming ingestion of payments into the ledger."""

from pyspark.sql import DataFrame

from lootlens.plans.ledger import merge_payments
from lootlens.sources.store import Store
from lootlens.sources.tables import LEDGER, PURCHASES
from lootlens.streaming.landing import Landing


def ingest_payments(landing: Landing, store: Store) -> None:
    """Merge new payments into each player's payment sequence, recomputing the rows after a late arrival."""
    landing.run(
        landing.stream(PURCHASES),
        store,
        "payments",
        lambda payments, _: merge_payments(store, payments),
    )


def read_live_ledger(store: Store) -> DataFrame:
    """Return every payment with its per-player sequence number and the cumulative amount as of its date."""
    return store.read(LEDGER).select(
        "purchase_id",
        "user_id",
        "purchase_date",
        "purchase_amount",
        "payment_count",
        "is_first_purchase",
        "cumulative_amount",
    )
