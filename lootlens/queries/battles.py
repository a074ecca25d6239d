"""Queries for stages, line-ups, unit usage and pilot synergies."""

from pyspark.sql import DataFrame, SparkSession

from lootlens.operators import battles
from lootlens.sources.exports import read_exports
from lootlens.sources.store import Store
from lootlens.sources.tables import (
    BATTLE_PARTIES,
    BATTLES,
    DISTINCT_SYNERGIES,
    LINEUPS,
    SLOTS,
    SYNERGIES,
    UNITS,
)


def distinct_synergies(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate synergies by pilot and unit to prevent join fan-out, and store the result."""
    synergies_df = battles.deduplicate_synergies(
        *read_exports(spark, data_dir, SYNERGIES)
    )
    return Store(spark, store_dir).write(DISTINCT_SYNERGIES, synergies_df)


def party_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each saved line-up into one row per slot."""
    return battles.explode_party_slots(*read_exports(spark, data_dir, LINEUPS))


def party_composition(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Aggregate the slot log to one row per battle with units in slot order, and store it partitioned by day."""
    parties_df = battles.party_composition(*read_exports(spark, data_dir, SLOTS))
    return Store(spark, store_dir).write(BATTLE_PARTIES, parties_df)


def party_pair_clear_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the battle count and clear rate for each pair of units used in the same line-up."""
    return battles.party_pair_clear_rates(*read_exports(spark, data_dir, LINEUPS))


def stage_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stage's clear rate, median clear time and number of players who never cleared it."""
    return battles.stage_difficulty(*read_exports(spark, data_dir, BATTLES))


def unit_usage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unit's monthly pick rate, distinct player count and clear rate."""
    return battles.unit_usage_rates(*read_exports(spark, data_dir, SLOTS, UNITS))


def synergy_clear_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare clear rates with and without pilot-unit synergy, by unit grade and synergy grade."""
    return battles.synergy_clear_rates(
        *read_exports(spark, data_dir, SLOTS, SYNERGIES, UNITS)
    )


def pilot_usage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pilot's usage count, clear rate, synergy rate and most used unit."""
    return battles.pilot_usage_rates(*read_exports(spark, data_dir, SLOTS, SYNERGIES))
