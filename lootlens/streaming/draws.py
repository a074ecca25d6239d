"""Streaming ingestion of gacha draws into the draw log and unit inventory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lootlens.operators.gacha import INVENTORY_KEY, unit_holdings, unit_inventory
from lootlens.sources.store import Store
from lootlens.sources.tables import DRAWS, INVENTORY, Table
from lootlens.streaming.landing import ZONE, Landing, merge_batch_once

# The inventory has no draw counts, so the stream tracks them in a separate table.
HOLDINGS = Table(
    "unit_holdings",
    ZONE,
    "user_id STRING, unit_id BIGINT, acquired_date DATE, draw_count BIGINT",
    fold=lambda df: df.groupBy(*INVENTORY_KEY).agg(
        F.min("acquired_date").alias("acquired_date"),
        F.sum("draw_count").alias("draw_count"),
    ),
)


def ingest_draws(landing: Landing, store: Store) -> None:
    """Append new draws to their date partitions and merge them into the inventory.

    Draws written by other jobs, before or between batches, are backfilled first.
    """

    def process_batch(draws: DataFrame, batch_id: int) -> None:
        draw_log = store[DRAWS]
        holdings = store[HOLDINGS]
        inventory = store[INVENTORY]
        draw_log.recover()
        if not draw_log.has_batch(batch_id):
            if draw_log.exists() and not holdings.summarises(draw_log):
                inventory.append(unit_inventory(draw_log.read()))
                holdings.replace(
                    unit_holdings(draw_log.read()), source_version=draw_log.version()
                )
            draw_log.append(draws, batch_id)
        merge_batch_once(inventory, unit_inventory(draws), batch_id)
        merge_batch_once(
            holdings, unit_holdings(draws), batch_id, source_version=draw_log.version()
        )

    landing.run(landing.stream(DRAWS), store, "draws", process_batch)


def read_live_inventory(store: Store) -> DataFrame:
    """Return the earliest draw date and draw count per player and unit, including late-arriving draws."""
    return (
        store.read(HOLDINGS)
        if store[HOLDINGS].summarises(store[DRAWS])
        else unit_holdings(store.read(DRAWS))
    )
