"""Streaming daily metrics for each arm of the reward experiment."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import try_divide

from lootlens.functions.numbers import from_minor_units, to_minor_units, total
from lootlens.operators.experiments import funnel_counts, shown_arm
from lootlens.runtime import clone_session
from lootlens.sources.store import Store
from lootlens.sources.tables import MARKETING, Table
from lootlens.streaming.landing import ZONE, Landing

ARM_DAYS = Table(
    "arm_days",
    ZONE,
    "campaign_date DATE, ab_group STRING, impressions BIGINT, clicks BIGINT, conversions BIGINT, "
    "total_cost DOUBLE, total_revenue DOUBLE, ctr DOUBLE, cvr DOUBLE",
)

# Impression costs have four decimal places.
_COST_UNITS = 10_000
# Every shuffle partition writes state files in every batch, and four are enough for this small state.
_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


def monitor_experiment(landing: Landing, store: Store) -> None:
    """Update the experiment metrics with new impressions.

    State grows by only two rows per day regardless of log size, so this uses a native streaming aggregation.
    """
    impressions = replace(
        landing, spark=clone_session(landing.spark, _STATE_SETTINGS)
    ).stream(MARKETING)
    metrics = (
        impressions.groupBy("campaign_date", shown_arm())
        .agg(
            *funnel_counts(),
            from_minor_units(
                total(to_minor_units("ad_cost", _COST_UNITS)), _COST_UNITS
            ).alias("total_cost"),
            from_minor_units(total(to_minor_units("ad_revenue"))).alias(
                "total_revenue"
            ),
        )
        .withColumns(
            {
                "ctr": try_divide("clicks", "impressions"),
                "cvr": try_divide("conversions", "clicks"),
            }
        )
    )
    landing.run(
        metrics,
        store,
        "experiment",
        lambda batch_df, _: store[ARM_DAYS].replace(batch_df),
        mode="complete",
    )


def read_live_arm_days(store: Store) -> DataFrame:
    """Return the current metrics, one row per campaign date and arm."""
    return store.read(ARM_DAYS)
