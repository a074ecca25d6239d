"""Every query that has a statement in SQL gives that statement's columns, types and rows.

None of them may use a cross join or leave the JVM to get there.
"""

import re

import pytest
from pyspark.sql import DataFrame

from lootlens.queries import (
    battles,
    battles_sql,
    experiments,
    experiments_sql,
    gacha,
    gacha_sql,
    jobs,
    jobs_sql,
    kpis,
    kpis_sql,
    models,
    models_sql,
    players,
    players_sql,
    risk,
    risk_sql,
    sessions,
    sessions_sql,
)
from lootlens.runtime import run_concurrently
from tests.compare import assert_matches_sql, get_query_plan

SQL_BY_QUERY = {
    kpis.daily_game_metrics: kpis_sql.DAILY_GAME_METRICS,
    kpis.kpi_cards: kpis_sql.KPI_CARDS,
    kpis.kpi_trend: kpis_sql.KPI_TREND,
    kpis.best_periods: kpis_sql.BEST_PERIODS,
    kpis.user_funnel: kpis_sql.USER_FUNNEL,
    kpis.category_revenue: kpis_sql.CATEGORY_REVENUE,
    kpis.daily_paying_rate: kpis_sql.DAILY_PAYING_RATE,
    kpis.monthly_segment_kpis: kpis_sql.MONTHLY_SEGMENT_KPIS,
    kpis.rolling_active_users: kpis_sql.ROLLING_ACTIVE_USERS,
    kpis.daily_eligible_reach: kpis_sql.DAILY_ELIGIBLE_REACH,
    players.user_daily_snapshot: players_sql.USER_DAILY_SNAPSHOT,
    players.snapshot_carry_forward: players_sql.SNAPSHOT_CARRY_FORWARD,
    players.purchase_ledger: players_sql.PURCHASE_LEDGER,
    players.cumulative_spend: players_sql.CUMULATIVE_SPEND,
    players.eligible_payers: players_sql.ELIGIBLE_PAYERS,
    players.cohort_retention: players_sql.COHORT_RETENTION,
    players.signup_retention_curve: players_sql.SIGNUP_RETENTION_CURVE,
    players.weekly_player_flow: players_sql.WEEKLY_PLAYER_FLOW,
    players.cohort_survival: players_sql.COHORT_SURVIVAL,
    players.revenue_concentration: players_sql.REVENUE_CONCENTRATION,
    players.cohort_payback: players_sql.COHORT_PAYBACK,
    players.first_purchase_conversion: players_sql.FIRST_PURCHASE_CONVERSION,
    risk.risk_overview: risk_sql.RISK_OVERVIEW,
    risk.risk_segments: risk_sql.RISK_SEGMENTS,
    risk.risk_histogram: risk_sql.RISK_HISTOGRAM,
    risk.top_risk_users: risk_sql.TOP_RISK_USERS,
    risk.latest_player_state: risk_sql.LATEST_PLAYER_STATE,
    experiments.ab_summary: experiments_sql.AB_SUMMARY,
    experiments.ab_rates_lift: experiments_sql.AB_RATES_LIFT,
    experiments.ab_chi_square: experiments_sql.AB_CHI_SQUARE,
    experiments.ab_revenue_impact: experiments_sql.AB_REVENUE_IMPACT,
    experiments.ab_treatment_effect: experiments_sql.AB_TREATMENT_EFFECT,
    experiments.ab_adjusted_effect: experiments_sql.AB_ADJUSTED_EFFECT,
    experiments.ab_player_level_effect: experiments_sql.AB_PLAYER_LEVEL_EFFECT,
    experiments.ab_effect_by_segment: experiments_sql.AB_EFFECT_BY_SEGMENT,
    experiments.ab_daily_significance: experiments_sql.AB_DAILY_SIGNIFICANCE,
    experiments.ab_sequential_test: experiments_sql.AB_SEQUENTIAL_TEST,
    experiments.ab_assignment_audit: experiments_sql.AB_ASSIGNMENT_AUDIT,
    experiments.ab_player_outcomes: experiments_sql.AB_PLAYER_OUTCOMES,
    sessions.conform_sessions: sessions_sql.CONFORMED_SESSIONS,
    sessions.merged_play_periods: sessions_sql.PLAY_PERIODS,
    sessions.session_concurrency: sessions_sql.SESSION_CONCURRENCY,
    sessions.login_streaks: sessions_sql.LOGIN_STREAKS,
    sessions.refresh_last_login: sessions_sql.REFRESHED_LAST_LOGINS,
    sessions.activity_rollup: sessions_sql.ACTIVITY_ROLLUP,
    sessions.activity_reconciliation: sessions_sql.ACTIVITY_RECONCILIATION,
    gacha.unit_inventory_build: gacha_sql.UNIT_INVENTORY,
    gacha.daily_new_acquisitions: gacha_sql.DAILY_NEW_ACQUISITIONS,
    gacha.gacha_drop_rates: gacha_sql.GACHA_DROP_RATES,
    gacha.pickup_candidates: gacha_sql.PICKUP_CANDIDATES,
    gacha.pickup_draw_attribution: gacha_sql.PICKUP_DRAW_ATTRIBUTION,
    gacha.pickup_totals: gacha_sql.PICKUP_TOTALS,
    gacha.pickup_revenue_lift: gacha_sql.PICKUP_REVENUE_LIFT,
    battles.distinct_synergies: battles_sql.DISTINCT_SYNERGIES,
    battles.party_slots: battles_sql.PARTY_SLOTS,
    battles.party_composition: battles_sql.PARTY_COMPOSITION,
    battles.party_pair_clear_rates: battles_sql.PARTY_PAIR_CLEAR_RATES,
    battles.stage_difficulty: battles_sql.STAGE_DIFFICULTY,
    battles.unit_usage_rates: battles_sql.UNIT_USAGE_RATES,
    battles.synergy_clear_rates: battles_sql.SYNERGY_CLEAR_RATES,
    battles.pilot_usage_rates: battles_sql.PILOT_USAGE_RATES,
    jobs.backfill_refresh: jobs_sql.STORE_CONTENTS,
    jobs.dashboard_reports: jobs_sql.REPORT_SIZES,
    jobs.validate_logs: jobs_sql.RULE_FAILURES,
    jobs.delivery_lateness: jobs_sql.DELIVERY_LATENESS,
    jobs.adhoc_sql: jobs_sql.TOP_SPENDERS,
    models.churn_features: models_sql.CHURN_FEATURES,
    models.ltv_features: models_sql.LTV_FEATURES,
    models.player_features_at_cutoff: models_sql.PLAYER_FEATURES_AT_CUTOFF,
    models.churn_score_metrics: models_sql.CHURN_SCORE_METRICS,
    models.churn_score_calibration: models_sql.CHURN_SCORE_CALIBRATION,
    models.ltv_baseline_champion: models_sql.LTV_BASELINES,
}


@pytest.fixture
def hidden_plans(spark, monkeypatch) -> list[str]:
    """The plans of all rows that get written or checkpointed, which a result's own plan shows only as a scan."""
    plans, kind = [], type(spark.range(0))
    write = kind.write.fget
    checkpoint = kind.checkpoint

    def noted(rows: DataFrame) -> DataFrame:
        plans.append(get_query_plan(rows))
        return rows

    monkeypatch.setattr(kind, "write", property(lambda rows: write(noted(rows))))
    monkeypatch.setattr(kind, "checkpoint", lambda rows: checkpoint(noted(rows)))
    return plans


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_its_statement(
    spark, query, usual_dir, awkward_dir, empty_dir, hidden_plans
):
    def check(data_dir):
        result = query(spark, data_dir)
        assert_matches_sql(result, data_dir, SQL_BY_QUERY[query])
        return get_query_plan(result)

    for plan in [
        *run_concurrently(spark, check, [usual_dir, awkward_dir, empty_dir]),
        *hidden_plans,
    ]:
        assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
