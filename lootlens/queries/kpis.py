"""Daily and monthly KPIs, revenue and active players."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from lootlens.operators import audience, kpis, payments, retention, sketches
from lootlens.period import DEFAULT_PERIOD, Period
from lootlens.sources.exports import read_exports
from lootlens.sources.store import Store
from lootlens.sources.tables import (
    EVENTS,
    MARKETING,
    METRICS,
    PURCHASES,
    USER_SKETCHES,
    USERS,
)


def daily_game_metrics(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    store_dir: str | None = None,
) -> DataFrame:
    """Build the KPI mart with daily user counts, revenue and paying rate since launch."""
    tables = read_exports(spark, data_dir, EVENTS, PURCHASES, USERS)
    mart = Store(spark, store_dir)[METRICS]
    mart.replace_unless_empty(
        kpis.daily_game_metrics(*tables, period.launch, period.last_day)
    )
    return mart.read()


def kpi_cards(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the overview KPIs: averages over the last seven days and the latest MAU."""
    events, purchases = read_exports(spark, data_dir, EVENTS, PURCHASES)
    first_day = period.as_of - timedelta(days=kpis.CARD_DAYS)
    metrics = kpis.daily_game_metrics(
        events, purchases, None, first_day, period.last_day
    )
    return kpis.kpi_cards(metrics, period.as_of, kpis.CARD_DAYS)


def kpi_trend(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return daily revenue, user counts, ARPU and ARPPU for the reporting window."""
    tables = read_exports(spark, data_dir, EVENTS, PURCHASES, USERS)
    metrics = kpis.daily_game_metrics(*tables, period.range_start, period.last_day)
    return kpis.kpi_trend(metrics, period.as_of, period.range_days)


def best_periods(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Find the cohort with the highest day-1 retention and the day with the highest ARPU."""
    events, purchases = read_exports(spark, data_dir, EVENTS, PURCHASES)
    metrics = kpis.daily_game_metrics(
        events, purchases, None, period.launch, period.last_day
    )
    return kpis.best_periods(retention.cohort_retention(events), metrics)


def user_funnel(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count all players, recently active players and recent payers."""
    return kpis.user_funnel(
        *read_exports(spark, data_dir, EVENTS, PURCHASES),
        period.as_of,
        period.range_days
    )


def category_revenue(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute purchase count, revenue and revenue share by item category for the reporting window."""
    return payments.category_revenue(
        *read_exports(spark, data_dir, PURCHASES), period.as_of, period.range_days
    )


def daily_paying_rate(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the share of DAU with a same-day purchase for each day in the reporting window."""
    events, purchases = read_exports(spark, data_dir, EVENTS, PURCHASES)
    return kpis.daily_paying_rate(events, purchases, period.as_of, period.range_days)


def monthly_segment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly active players, payers and revenue per player by country and device type."""
    return kpis.monthly_segment_kpis(
        *read_exports(spark, data_dir, EVENTS, PURCHASES, USERS)
    )


def rolling_active_users(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute exact daily, rolling 7-day and rolling 30-day active player counts, plus stickiness."""
    return audience.rolling_active_users(
        *read_exports(spark, data_dir, EVENTS), period.launch, period.last_day
    )


def approx_active_users(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    store_dir: str | None = None,
) -> DataFrame:
    """Write daily distinct-count sketches and use them to estimate active players over date ranges."""
    (events,) = read_exports(spark, data_dir, EVENTS)
    daily_sketches = Store(spark, store_dir).write(
        USER_SKETCHES, sketches.daily_user_sketches(events)
    )
    return sketches.approx_active_users(daily_sketches, period.launch, period.last_day)


def daily_eligible_reach(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute daily activity and campaign reach among players eligible from signup through last login."""
    tables = read_exports(spark, data_dir, USERS, EVENTS, MARKETING)
    return audience.daily_eligible_reach(*tables, period.launch, period.last_day)
