"""Test operators on small datasets against hand-computed results."""

import pytest

from lootlens.operators import (
    activity,
    battles,
    causal,
    experiments,
    features,
    gacha,
    kpis,
    retention,
    risk,
    sessions,
)
from lootlens.operators.calendar import date_spine
from lootlens.operators.snapshots import (
    apply_scores,
    latest_day_snapshot,
    latest_snapshot,
    user_daily_snapshot,
)
from lootlens.sources.tables import (
    DRAWS,
    EVENTS,
    MARKETING,
    PURCHASES,
    SESSIONS,
    SLOTS,
    SNAPSHOT,
    UNITS,
    USERS,
)
from tests.compare import assert_rows_equal, assert_dataframes_equal
from tests.rows import day, make_table_df, instant

JUL_30, JUL_31, AUG_1, AUG_2, AUG_3 = (
    day(f"2025-{month_day}")
    for month_day in ("07-30", "07-31", "08-01", "08-02", "08-03")
)


@pytest.fixture(scope="module")
def events(spark):
    return make_table_df(
        spark,
        EVENTS,
        "user_id event_date login_yn playtime_minutes level gacha_try_count",
        [
            ("U1", JUL_30, True, 10, 5, 1),
            ("U1", JUL_31, True, 20, 3, 0),
            ("U1", AUG_2, True, 30, 7, 2),
            ("U2", JUL_31, True, 40, 2, 0),
            ("U3", AUG_1, True, 50, 9, 3),
        ],
    )


@pytest.fixture(scope="module")
def purchases(spark):
    return make_table_df(
        spark,
        PURCHASES,
        "purchase_id user_id purchase_date purchase_amount",
        [
            (1, "U1", JUL_30, 990.0),
            (2, "U1", JUL_30, 1900.0),
            (3, "U2", JUL_31, 9900.0),
            (4, "U1", AUG_1, 4900.0),
        ],
    )


@pytest.fixture(scope="module")
def marketing(spark):
    rows = [
        (
            AUG_1,
            reward,
            n < clicks,
            n < conversions,
            revenue if n < conversions else 0.0,
        )
        for reward, clicks, conversions, revenue in [
            (1000.0, 30, 3, 1000.0),
            (1500.0, 50, 10, 1200.0),
        ]
        for n in range(200)
    ]
    return make_table_df(
        spark,
        MARKETING,
        "campaign_date reward_amount click_yn conversion_yn ad_revenue",
        rows,
    )


@pytest.mark.parametrize(
    "carry_forward, spent", [(False, [2890, 0, 0]), (True, [2890, 2890, 7790])]
)
def test_snapshot_reports_spend_only_on_purchase_dates_unless_carried_forward(
    events, purchases, carry_forward, spent
):
    snapshot_df = user_daily_snapshot(events, purchases, carry_forward)
    assert_rows_equal(
        snapshot_df.select(
            "user_id",
            "snapshot_date",
            "level",
            "total_playtime",
            "total_gacha",
            "total_spent",
        ),
        [
            ("U1", JUL_30, 5, 10, 1, spent[0]),
            ("U1", JUL_31, 3, 30, 1, spent[1]),
            ("U1", AUG_2, 7, 60, 3, spent[2]),
            ("U2", JUL_31, 2, 40, 0, 9900),
            ("U3", AUG_1, 9, 50, 3, 0),
        ],
    )


def test_latest_day_snapshot_matches_latest_day_of_full_snapshot(events, purchases):
    july_events_df = events.filter(f"event_date <= '{JUL_31}'")
    assert_dataframes_equal(
        latest_day_snapshot(july_events_df, purchases),
        latest_snapshot(user_daily_snapshot(july_events_df, purchases)),
    )


def test_mau_resets_monthly_and_inactive_days_are_zero_filled(spark, events, purchases):
    users_df = make_table_df(
        spark, USERS, "signup_date", [(JUL_30,), (JUL_30,), (AUG_1,), (AUG_3,)]
    )
    metrics_df = kpis.daily_game_metrics(events, purchases, users_df, JUL_30, AUG_3)
    assert_rows_equal(
        metrics_df.select(
            "metric_date", "dau", "dnu", "mau", "total_revenue", "arpu", "arppu", "pur"
        ),
        [
            (JUL_30, 1, 2, 1, 2890, 2890, 2890, 1),
            (JUL_31, 2, 0, 2, 9900, 4950, 9900, 0.5),
            (AUG_1, 1, 1, 1, 4900, 4900, 4900, 1),
            (AUG_2, 1, 0, 2, 0, 0, 0, 0),
            (AUG_3, 0, 1, 2, 0, 0, 0, 0),
        ],
    )


def test_paying_rate_counts_only_payers_active_on_same_day(events, purchases):
    rates_df = kpis.daily_paying_rate(events, purchases, AUG_3, 3).select(
        "event_date", "pur"
    )
    assert_rows_equal(rates_df, [(JUL_31, 0.5), (AUG_1, 0), (AUG_2, 0)])


def test_date_spine_is_empty_when_end_precedes_start(spark):
    assert date_spine(spark, AUG_2, AUG_1).count() == 0


@pytest.mark.parametrize("fanout, count", [(True, 9), (False, 3)])
def test_feature_values_and_churn_boundary(events, purchases, fanout, count):
    churn_df = features.churn_features(
        events, purchases, day("2025-08-16"), fanout=fanout
    )
    assert_rows_equal(
        churn_df.select("user_id", "active_days", "avg_daily_playtime", "is_churned"),
        [("U1", count, 20, 0), ("U2", 1, 40, 1), ("U3", 1, 50, 1)],
    )
    ltv_df = features.ltv_features(events, purchases, fanout)
    assert_rows_equal(
        ltv_df.select("user_id", "purchase_count", "avg_purchase_amount", "ltv_30d"),
        [("U1", count, 7790 / 3, 4900), ("U2", 1, 9900, 9900), ("U3", 0, None, 0)],
    )


def test_cohort_retention_accepts_custom_bands(events):
    bands = {"next_day": (1, 1), "much_later": (4, 400)}
    assert_rows_equal(
        retention.cohort_retention(events, bands),
        [("2025-07", 2, 50, 0), ("2025-08", 1, 0, 0)],
    )


def test_experiment_statistics(marketing):
    summary_df = experiments.ab_summary(marketing, AUG_3, 7)
    assert_rows_equal(
        experiments.ab_rates_lift(summary_df),
        [
            ("A", "CTR", 0.15, None),
            ("B", "CTR", 0.25, 200 / 3),
            ("A", "CVR", 0.1, None),
            ("B", "CVR", 0.2, 100),
        ],
    )
    assert_rows_equal(
        experiments.ab_chi_square(summary_df),
        [("CTR", 5.6406, 0.0175, True), ("CVR", 0.7409, 0.3894, False)],
    )
    assert_rows_equal(
        experiments.ab_revenue_impact(summary_df, 7), [(57, 855, 3420, 76950, 300)]
    )
    assert causal.average_treatment_effect(
        marketing, AUG_3, 7
    ).first().ate == pytest.approx(0.035)


def test_single_arm_produces_empty_comparisons(marketing):
    single_arm_df = marketing.filter("reward_amount = 1500")
    summary_df = experiments.ab_summary(single_arm_df, AUG_3, 7)
    for comparison_df in (
        experiments.ab_rates_lift(summary_df),
        experiments.ab_chi_square(summary_df),
        experiments.ab_revenue_impact(summary_df, 7),
        causal.average_treatment_effect(single_arm_df, AUG_3, 7),
        causal.placebo_refutation(single_arm_df, AUG_3, 7),
    ):
        assert comparison_df.collect() == []


@pytest.mark.parametrize("per_group, std_error", [(1, None), (3, 0.0)])
def test_ate_significance_is_null_when_variance_is_zero_or_undefined(
    spark, per_group, std_error
):
    rows = [(AUG_1, 1500.0, True), (AUG_1, None, False)] * per_group
    marketing_df = make_table_df(
        spark, MARKETING, "campaign_date reward_amount conversion_yn", rows
    )
    effect_df = causal.average_treatment_effect(marketing_df, AUG_3, 7)
    assert_rows_equal(effect_df, [(per_group, per_group, 1, std_error, None, None)])


def test_risk_bin_boundaries_and_rank_ties(spark):
    scores = [
        ("U9", 0.3999),
        ("U8", 0.4),
        ("U7", 0.7),
        ("U10", 0.7),
        ("U5", 1.0),
        ("U4", None),
    ]
    players_df = make_table_df(spark, SNAPSHOT, "user_id churn_risk_score", scores)
    assert_rows_equal(
        risk.risk_histogram(players_df),
        [(16, "Low", 1), (17, "Medium", 1), (29, "High", 2), (40, "High", 1)],
    )
    assert_rows_equal(
        risk.top_risk_users(players_df, 2).select("user_id", "risk_rank"),
        [("U5", 1), ("U10", 2)],
    )


def test_apply_scores_updates_all_rows_of_scored_players_only(spark):
    columns = "user_id churn_risk_score"
    snapshot_df = make_table_df(
        spark, SNAPSHOT, columns, [("U1", 0.1), ("U1", None), ("U2", 0.2), ("U3", None)]
    )
    scores_df = make_table_df(
        spark, SNAPSHOT, columns, [("U1", 0.9), ("U2", None), ("U4", 0.5)]
    )
    assert_rows_equal(
        apply_scores(snapshot_df, scores_df).select(
            "user_id", "churn_risk_score", "rescored"
        ),
        [("U1", 0.9, True), ("U1", 0.9, True), ("U2", 0.2, False), ("U3", None, False)],
    )


def test_overlapping_adjacent_and_cross_midnight_sessions(spark):
    intervals = [
        ("U1", "07-30 22:00", "07-31 01:00"),
        ("U1", "07-30 23:00", "07-30 23:10"),
        ("U1", "07-31 01:00", "07-31 02:00"),
        ("U2", "07-31 02:00", "08-01 00:00"),
        ("U3", "07-30 23:30", "07-30 23:42"),
    ]
    rows = [
        (f"S{n}", user_id, instant(f"2025-{login}"), instant(f"2025-{logout}"), AUG_1)
        for n, (user_id, login, logout) in enumerate(intervals)
    ]
    sessions_df = make_table_df(
        spark, SESSIONS, "session_id user_id login_time logout_time load_date", rows
    )
    periods_df = sessions.play_periods(sessions_df).select(
        "user_id", "session_count", "period_minutes"
    )
    assert_rows_equal(periods_df, [("U1", 3, 240), ("U2", 1, 1320), ("U3", 1, 12)])
    assert_rows_equal(
        sessions.session_concurrency(sessions_df, JUL_30, AUG_1),
        [
            (JUL_30, 2, instant("2025-07-30 23:30"), 132 / 1440),
            (JUL_31, 1, instant("2025-07-31 00:00"), 1),
            (AUG_1, 0, None, 0),
        ],
    )


@pytest.mark.parametrize(
    "recent_days, updated", [(3, {"recent"}), (None, {"recent", "lapsed", "never"})]
)
def test_last_login_only_moves_forward(spark, recent_days, updated):
    last_logins = {
        "recent": JUL_30,
        "lapsed": day("2025-07-29"),
        "never": None,
        "ahead": AUG_3,
    }
    users_df = make_table_df(
        spark,
        USERS,
        "user_id last_login_date",
        [*last_logins.items(), ("absent", AUG_1)],
    )
    sessions_df = make_table_df(
        spark,
        SESSIONS,
        "user_id login_time",
        [(user_id, instant("2025-08-02 23:59")) for user_id in last_logins] * 2,
    )
    refreshed_df = activity.refresh_last_login(
        users_df, sessions_df, AUG_2, recent_days
    )
    expected = [
        (user_id, AUG_2 if user_id in updated else last_login)
        for user_id, last_login in last_logins.items()
    ]
    assert_rows_equal(
        refreshed_df.select("user_id", "last_login_date"),
        [*expected, ("absent", AUG_1)],
    )


@pytest.mark.parametrize(
    "minimum, unit_ids", [(2, [(2,), (3,)]), (3, [(1,), (2,), (3,)])]
)
def test_pickup_candidates_fall_back_to_all_units_when_too_few_are_rare(
    spark, minimum, unit_ids
):
    units_df = make_table_df(
        spark, UNITS, "unit_id unit_grade", [(1, "N"), (2, "SR"), (3, "SSR")]
    )
    assert_rows_equal(
        gacha.pickup_candidates(units_df, make_table_df(spark, DRAWS), minimum).select(
            "unit_id"
        ),
        unit_ids,
    )


def test_party_composition_round_trips_to_deduplicated_slots(spark):
    columns = "battle_id slot_position unit_id user_id stage_id clear_yn event_date"
    rows = [
        (battle_id, slot, 100 - slot % 3, "U1", 4, None, AUG_1)
        for battle_id in (1, 2)
        for slot in range(1, 12)
    ]
    assert_rows_equal(
        battles.explode_party_slots(
            battles.party_composition(make_table_df(spark, SLOTS, columns, rows * 2))
        ),
        rows,
    )
