"""Test player flow, survival, revenue concentration and other analyses against hand-computed results."""

import math
from datetime import timedelta

from lootlens.operators import (
    battles,
    causal,
    gacha,
    payments,
    retention,
    risk,
    validation,
)
from lootlens.sources.tables import (
    DRAWS,
    EVENTS,
    MARKETING,
    PICKUPS,
    PURCHASES,
    SLOTS,
    SYNERGIES,
)
from tests.compare import assert_rows_equal
from tests.rows import day, make_table_df, make_df_from_ddl


def days_after_monday(days: int):
    """Return the date the given number of days after Monday, 2025-09-01."""
    return day("2025-09-01") + timedelta(days=days)


def create_activity_events(spark, day_offsets_by_user):
    rows = [
        (user_id, days_after_monday(offset))
        for user_id, offsets in day_offsets_by_user.items()
        for offset in offsets
    ]
    return make_table_df(spark, EVENTS, "user_id event_date", rows)


def test_player_inactive_for_one_week_counts_as_lapsed_then_returned(spark):
    flow_df = retention.weekly_player_flow(
        create_activity_events(spark, {"A": [0, 6, 7], "B": [1, 14], "C": [13, 15]}),
        days_after_monday(20),
    )
    columns = (
        "week_start",
        "active_users",
        "new_users",
        "retained_users",
        "returned_users",
        "lapsed_users",
    )
    expected = [
        (days_after_monday(0), 2, 2, 0, 0, 0),
        (days_after_monday(7), 2, 1, 1, 0, 1),
        (days_after_monday(14), 2, 0, 1, 1, 1),
    ]
    assert_rows_equal(flow_df.select(*columns), expected)


def test_cohort_survival_censors_active_players(spark):
    events_df = create_activity_events(
        spark, {"A": [0], "B": [25, 27], "C": [0, 5], "D": [0, 29]}
    )
    survival_df = retention.cohort_survival(events_df, days_after_monday(30)).select(
        "lifetime_days", "users_at_risk", "survival_rate"
    )
    assert_rows_equal(
        survival_df, [(0, 4, 0.75), (2, 3, 0.75), (5, 2, 0.375), (29, 1, 0.375)]
    )


def test_revenue_concentration_splits_ties_at_tier_boundary(spark):
    purchase_rows = [("A", 40.0), ("A", 20.0), ("B", 15.0), ("C", 15.0), ("D", 10.0)]
    tiers_df = payments.revenue_concentration(
        make_table_df(spark, PURCHASES, "user_id purchase_amount", purchase_rows),
        [1, 50, 100],
    )
    assert_rows_equal(
        tiers_df,
        [
            (1, 1, 60.0, 60.0, 0.6),
            (50, 2, 15.0, 75.0, 0.75),
            (100, 4, 10.0, 100.0, 1.0),
        ],
    )


def test_repeated_conversions_are_clustered_by_player(spark):
    impressions = [
        *[("A", 1500.0, True)] * 2,
        *[("B", 1500.0, False)] * 2,
        ("C", 1000.0, False),
        ("U000000", 1000.0, True),
    ]
    rows = [
        (*impression, days_after_monday(0))
        for impression in [*impressions, (None, 1000.0, True)]
    ]
    marketing_df = make_table_df(
        spark, MARKETING, "user_id reward_amount conversion_yn campaign_date", rows
    )
    effect_df = causal.player_level_effect(
        marketing_df, days_after_monday(1), 7
    ).select("players", "ate", "std_error")
    assert_rows_equal(effect_df, [(3, 0.5, math.sqrt(2 * (1 / 4) ** 2))])


def test_pilot_usage_deduplicates_slots_and_breaks_ties_by_lowest_unit_id(spark):
    slot_rows = [(1, 9, True), (1, 9, True), (2, 9, False), (3, 4, True), (4, 4, None)]
    slots_df = make_table_df(
        spark,
        SLOTS,
        "battle_id unit_id clear_yn pilot_id slot_position",
        [(*row, 7, 1) for row in slot_rows],
    )
    synergies_df = make_table_df(
        spark, SYNERGIES, "pilot_id unit_id", [(7, 9), (7, 9), (8, 4)]
    )
    assert_rows_equal(
        battles.pilot_usage_rates(slots_df, synergies_df),
        [(7, "Pilot_007", 4, 2 / 3, 0.5, 4)],
    )


def test_pickup_lift_compares_revenue_per_player_day_to_overall_baseline(spark):
    pickup_rows = [
        (1, 5, days_after_monday(1), days_after_monday(2)),
        (2, 6, days_after_monday(50), days_after_monday(63)),
    ]
    pickups_df = make_table_df(
        spark, PICKUPS, "event_id unit_id event_start_date event_end_date", pickup_rows
    )
    purchases_df = make_table_df(
        spark,
        PURCHASES,
        "purchase_date purchase_amount",
        [(days_after_monday(0), 10.0), (days_after_monday(2), 30.0)],
    )
    lift_df = gacha.pickup_revenue_lift(
        pickups_df,
        create_activity_events(spark, {"A": [0, 1, 1], "B": [0, 2]}),
        purchases_df,
    )
    assert_rows_equal(
        lift_df, [(1, 5, 2, 30.0, 15.0, 50.0), (2, 6, 0, 0.0, None, None)]
    )


def test_calibration_reports_mean_score_and_churn_rate_per_bin(spark):
    score_rows = [(0.02, 0), (0.08, 1), (0.9, 1), (1.0, 1), (None, 0)]
    bins_df = risk.score_calibration(
        make_df_from_ddl(
            spark, "churn_risk_score DOUBLE, is_churned BIGINT", score_rows
        )
    )
    assert_rows_equal(
        bins_df.select("user_count", "avg_score", "churn_rate"),
        [(2, 0.05, 0.5), (2, 0.95, 1.0)],
    )


def test_delivery_lateness_reports_cumulative_share_by_ascending_delay(spark):
    draws_df = make_table_df(
        spark,
        DRAWS,
        "gacha_date load_date",
        [(days_after_monday(5), days_after_monday(offset)) for offset in (4, 5, 5, 8)],
    )
    lateness_df = validation.delivery_lateness({DRAWS: draws_df}).drop("table_name")
    assert_rows_equal(lateness_df, [(-1, 1, 0.25), (0, 2, 0.75), (3, 1, 1.0)])
