"""Queries for gacha draws, unit inventories and pickups."""

from pyspark.sql import DataFrame, SparkSession

from lootlens.operators import gacha
from lootlens.period import DEFAULT_PERIOD, Period
from lootlens.plans.maintenance import build_inventory
from lootlens.sources.exports import Exports, read_exports
from lootlens.sources.store import Store
from lootlens.sources.tables import (
    DRAWS,
    EVENTS,
    INVENTORY,
    PICKUP_TOTALS,
    PICKUPS,
    PURCHASES,
    UNITS,
)


def unit_inventory_build(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build each player's unit inventory from the full draw history."""
    store = Store(spark, store_dir)
    build_inventory(Exports(spark, data_dir), store)
    return store.read(INVENTORY)


def daily_new_acquisitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the draws per day that gave a player a unit they did not already own."""
    return gacha.daily_new_acquisitions(*read_exports(spark, data_dir, DRAWS))


def gacha_drop_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed drop rate and expected cost per result, by gacha type and grade."""
    return gacha.gacha_drop_rates(*read_exports(spark, data_dir, DRAWS))


def pickup_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the units eligible for a pickup, with the number of players who have already drawn each."""
    return gacha.pickup_candidates(*read_exports(spark, data_dir, UNITS, DRAWS))


def pickup_draw_attribution(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each day's featured units and the share of event draws that yielded one."""
    pickups_df, draws_df = read_exports(spark, data_dir, PICKUPS, DRAWS)
    return gacha.pickup_draw_attribution(
        pickups_df, draws_df, period.launch, period.last_day
    )


def pickup_totals(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store the pickup calendar with draw and distinct player counts for each pickup."""
    totals_df = gacha.pickup_totals(*read_exports(spark, data_dir, PICKUPS, DRAWS))
    return Store(spark, store_dir).write(PICKUP_TOTALS, totals_df)


def pickup_revenue_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pickup's lift in revenue per daily active user (ARPDAU) over the overall baseline."""
    return gacha.pickup_revenue_lift(
        *read_exports(spark, data_dir, PICKUPS, EVENTS, PURCHASES)
    )
