"""Player snapshots, payments and cohorts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from lootlens.operators import audience, payments, retention, sketches, snapshots
from lootlens.period import DEFAULT_PERIOD, Period
from lootlens.rules import CHURN_DAYS
from lootlens.sources.exports import read_exports
from lootlens.sources.store import Store
from lootlens.sources.tables import EVENTS, LEDGER, PURCHASES, SNAPSHOT, USERS


def user_daily_snapshot(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the player mart: level and cumulative playtime, gacha draws and spend per player and active day."""
    mart = Store(spark, store_dir)[SNAPSHOT]
    mart.replace_unless_empty(
        snapshots.user_daily_snapshot(*read_exports(spark, data_dir, EVENTS, PURCHASES))
    )
    return mart.read()


def snapshot_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the player snapshot with lifetime spend forward-filled to every active day."""
    return snapshots.snapshot_carry_forward(
        *read_exports(spark, data_dir, EVENTS, PURCHASES)
    )


def purchase_ledger(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the purchase ledger with per-player sequence numbers and running totals, partitioned by date."""
    ledger = payments.purchase_ledger(*read_exports(spark, data_dir, PURCHASES))
    return Store(spark, store_dir).write(LEDGER, ledger).drop("load_date")


def cumulative_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative spend per payer and purchase date."""
    return payments.cumulative_spend(*read_exports(spark, data_dir, PURCHASES))


def eligible_payers(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    day: date | None = None,
) -> DataFrame:
    """Return the payers eligible for an offer on ``day``, which defaults to the churn cutoff date."""
    day = day or period.as_of - timedelta(days=CHURN_DAYS)
    return audience.filter_eligible_payers(
        *read_exports(spark, data_dir, USERS, PURCHASES), day
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-1, day-7 and day-30 retention for each monthly cohort."""
    return retention.cohort_retention(*read_exports(spark, data_dir, EVENTS))


def signup_retention_curve(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute day-N retention up to 30 days after signup, among players with at least N days of tenure."""
    return retention.signup_retention_curve(
        *read_exports(spark, data_dir, USERS, EVENTS), period.last_day
    )


def weekly_player_flow(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Break down the weekly change in active players into new, retained, returned and lapsed players."""
    return retention.weekly_player_flow(
        *read_exports(spark, data_dir, EVENTS), period.last_day
    )


def cohort_survival(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate Kaplan-Meier survival for each monthly cohort, treating non-churned players as censored."""
    return retention.cohort_survival(
        *read_exports(spark, data_dir, EVENTS), period.as_of
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue share of the top 1, 5, 10, 25 and 50 percent of payers."""
    return payments.revenue_concentration(*read_exports(spark, data_dir, PURCHASES))


def cohort_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute acquisition cost, first-30-day revenue and total revenue by signup month and channel."""
    return retention.cohort_payback(*read_exports(spark, data_dir, USERS, PURCHASES))


def first_purchase_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-time payers, repeat payers and time to first purchase by signup month."""
    return retention.first_purchase_conversion(
        *read_exports(spark, data_dir, USERS, PURCHASES)
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of per-player playtime, gacha draws, active days and spend."""
    return sketches.approx_feature_quantiles(
        *read_exports(spark, data_dir, EVENTS, PURCHASES)
    )
