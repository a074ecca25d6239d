"""The reports behind the dashboard, computed from the served tables in one run."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from lootlens.models import explain
from lootlens.models.registry import Registry
from lootlens.models.tasks import CHURN
from lootlens.operators import causal, experiments, kpis, payments, retention, risk
from lootlens.operators.frames import union_by_name
from lootlens.period import Period
from lootlens.runtime import checkpointed, run_concurrently
from lootlens.sources.store import Store
from lootlens.sources.tables import (
    CHURN_FEATURES,
    EVENTS,
    LEDGER,
    MARKETING,
    METRICS,
    SNAPSHOT,
    Table,
)
from lootlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def report_table(name: str) -> Table:
    """Return the table definition for a report."""
    return Table(name, "reports")


def build_reports(warehouse: Warehouse, period: Period) -> dict[str, DataFrame]:
    """Build the overview, experiment, risk, funnel and retention reports, keyed by name."""
    events, purchases, marketing, metrics = map(
        warehouse.read, (EVENTS, LEDGER, MARKETING, METRICS)
    )
    lookback = period.as_of, period.range_days
    # Each of these DataFrames feeds four reports, so checkpoint them to avoid recomputation.
    arm_summary, players = run_concurrently(
        warehouse.spark,
        checkpointed,
        [
            experiments.ab_summary(marketing, *lookback),
            warehouse.read_latest_day(SNAPSHOT),
        ],
    )
    return {
        "kpi_cards": kpis.kpi_cards(metrics, *lookback),
        "kpi_trend": kpis.kpi_trend(metrics, *lookback),
        "ab_summary": arm_summary,
        "ab_rates_lift": experiments.ab_rates_lift(arm_summary),
        "ab_chi_square": experiments.ab_chi_square(arm_summary),
        "ab_revenue_impact": experiments.ab_revenue_impact(
            arm_summary, period.range_days
        ),
        "risk_overview": risk.risk_overview(players),
        "risk_segments": risk.risk_segments(players),
        "risk_histogram": risk.risk_histogram(players),
        "top_risk_users": risk.top_risk_users(players),
        "user_funnel": kpis.user_funnel(events, purchases, *lookback),
        "category_revenue": payments.category_revenue(purchases, *lookback),
        "daily_paying_rate": kpis.daily_paying_rate(events, purchases, *lookback),
        "cohort_retention": retention.cohort_retention(events),
    }


def store_reports(warehouse: Warehouse, store: Store, period: Period) -> DataFrame:
    """Overwrite every report table, even if the report is empty, and return the row count of each."""
    reports = build_reports(warehouse, period)

    def write_report(name: str) -> DataFrame:
        stored = store.write(report_table(name), reports[name])
        return stored.agg(lit(name).alias("report"), count("*").alias("row_count"))

    return union_by_name(*run_concurrently(store.spark, write_report, reports))


def store_model_panels(warehouse: Warehouse, store: Store, period: Period) -> DataFrame:
    """Overwrite the reward treatment effect, placebo test, churn feature importance and risk-versus-spend reports.

    SHAP values use the saved champion model and stored features; no model is trained. Returns the four reports as
    read back from the store, with one row per ``report`` and ``item``.
    """
    marketing = warehouse.read(MARKETING)
    registry = Registry(store, CHURN.name)
    lookback = (period.as_of, period.range_days)
    model_path = registry.model_path()
    if model_path is None:
        log.warning(
            "Leaving the SHAP report empty: %s holds no churn model", store.root
        )
    shap_values = explain.shap_values(CHURN, model_path, store.read(CHURN_FEATURES))
    panels = {
        "ab_treatment_effect": causal.average_treatment_effect(marketing, *lookback),
        "ab_placebo_refutation": causal.placebo_refutation(marketing, *lookback),
        "churn_shap_importance": explain.shap_importance(shap_values),
        "risk_spend_sample": risk.risk_spend_sample(
            warehouse.read_latest_day(SNAPSHOT)
        ),
    }
    effect, placebo, importance, scatter = run_concurrently(
        store.spark, lambda name: store.write(report_table(name), panels[name]), panels
    )
    model_date = lit(registry.model_date()).cast("date").alias("model_date")
    panel_items = [
        effect.unpivot([], ["ate", "std_error", "p_value"], "item", "value"),
        placebo.select(
            col("simulation").cast("string").alias("item"),
            col("placebo_effect").alias("value"),
        ),
        importance.select(
            col("feature").alias("item"), col("importance").alias("value"), model_date
        ),
        scatter.select(
            col("user_id").alias("item"),
            col(risk.SCORE).alias("value"),
            "total_spent",
            "sampled",
        ),
    ]
    combined = union_by_name(
        *(df.withColumn("report", lit(name)) for name, df in zip(panels, panel_items))
    )
    return combined.select(
        "report", "item", "value", "total_spent", "sampled", "model_date"
    )
