"""Churn risk queries over the latest daily snapshot and the full player base."""

from pyspark.sql import DataFrame, SparkSession

from lootlens.operators import risk, snapshots
from lootlens.period import DEFAULT_PERIOD, Period
from lootlens.sources.exports import read_exports
from lootlens.sources.tables import EVENTS, PURCHASES


def risk_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the latest daily snapshot: total and high-risk player counts, mean churn score and mean spend."""
    return risk.risk_overview(_read_latest_snapshot(spark, data_dir))


def risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare spend, level and playtime across risk segments in the latest daily snapshot."""
    return risk.risk_segments(_read_latest_snapshot(spark, data_dir))


def risk_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40-bin histogram of churn scores in the latest daily snapshot."""
    return risk.risk_histogram(_read_latest_snapshot(spark, data_dir))


def top_risk_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 players by churn score in the latest daily snapshot."""
    return risk.top_risk_users(_read_latest_snapshot(spark, data_dir))


def risk_spend_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a deterministic sample of 3,000 players in the latest daily snapshot for plotting spend against risk."""
    return risk.risk_spend_sample(_read_latest_snapshot(spark, data_dir))


def latest_player_state(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the latest snapshot row and risk level for each player, including inactive players."""
    snapshot = snapshots.user_daily_snapshot(
        *read_exports(spark, data_dir, EVENTS, PURCHASES)
    )
    return risk.latest_player_state(snapshot, period.as_of)


def _read_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.latest_day_snapshot(
        *read_exports(spark, data_dir, EVENTS, PURCHASES)
    )
