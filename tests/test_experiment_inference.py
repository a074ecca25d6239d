"""Check the adjusted effect against NumPy OLS, and the sequential test against manual calculation and simulation."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import lit

from lootlens.operators.causal import adjusted_effect, average_treatment_effect
from lootlens.operators.regression import fit_least_squares
from lootlens.operators.sequential import COUNTS, ab_sequential_test, always_valid
from lootlens.period import DEFAULT_PERIOD
from lootlens.sources.tables import EVENTS, MARKETING, PURCHASES
from tests.compare import assert_rows_equal
from tests.rows import make_table_df, make_df_from_ddl

RANGE = (DEFAULT_PERIOD.as_of, DEFAULT_PERIOD.range_days)
START = DEFAULT_PERIOD.range_start
DAYS = [START + timedelta(days=offset) for offset in range(4)]
TERMS = ["intercept", "treatment", "active_days", "playtime", "spend"]


def fit_ols_with_numpy(terms, design, outcomes):
    design = np.array(design, float)
    coefficients, (rss,), *_ = np.linalg.lstsq(design, np.array(outcomes, float))
    std_errors = np.sqrt(
        rss / (len(design) - len(terms)) * np.diag(np.linalg.inv(design.T @ design))
    )
    return [
        (term, len(design), coef, se, coef / se)
        for term, coef, se in zip(terms, coefficients, std_errors)
    ]


def fitted(spark, rows):
    return fit_least_squares(
        make_df_from_ddl(
            spark, "a DOUBLE, b DOUBLE, c DOUBLE, y DOUBLE, n BIGINT", rows
        ),
        "abc",
        "y",
        "n",
    )


def test_adjusted_effect_matches_ols_and_controls_for_confounding(spark):
    rng = np.random.default_rng(3)
    events = []
    purchases = []
    impressions = []
    design = []
    for i in range(400):
        user, active_days = f"U{i}" if i else None, int(rng.integers(0, 80)) * bool(i)
        minutes = rng.integers(1, 300, active_days).tolist()
        amounts = rng.choice([-990.0, 4900.5], i % 3).tolist()
        events += [
            (user, START - timedelta(days=offset + 1), playtime)
            for offset, playtime in enumerate(minutes)
        ]
        events += [(user, START - timedelta(days=1), None)] * bool(active_days) + [
            (user, START, 999)
        ]
        purchases += [
            (user, START - timedelta(days=2), amount) for amount in amounts
        ] + [(user, START, 99900.0)]
        # The reward has no effect, but more active players are more likely both to be treated and to convert.
        for treated, converted in (
            rng.random((8, 2)) < math.log1p(active_days) ** 3 / 90
        ):
            impressions.append(
                (user, START, 1500.0 if treated else None, bool(converted))
            )
            design.append(
                [
                    1,
                    treated,
                    *np.log1p([active_days, sum(minutes), max(sum(amounts), 0)]),
                ]
            )
    excluded_rows = [
        ("U1", START, 1500.0, None),
        ("U1", START - timedelta(days=1), 1500.0, True),
    ]
    marketing_df = make_table_df(
        spark,
        MARKETING,
        "user_id campaign_date reward_amount conversion_yn",
        impressions + excluded_rows,
    )
    log_dfs = (
        make_table_df(spark, EVENTS, "user_id event_date playtime_minutes", events),
        make_table_df(
            spark, PURCHASES, "user_id purchase_date purchase_amount", purchases
        ),
    )

    result_df = adjusted_effect(marketing_df, *log_dfs, *RANGE)
    assert_rows_equal(
        result_df, fit_ols_with_numpy(TERMS, design, [row[-1] for row in impressions])
    )
    assert abs(result_df.collect()[1].t_statistic) < 2
    assert average_treatment_effect(marketing_df, *RANGE).first().t_statistic > 9
    assert (
        adjusted_effect(marketing_df.repartition(7), *log_dfs, *RANGE).collect()
        == result_df.collect()
    )
    assert (
        adjusted_effect(
            marketing_df.filter("reward_amount = 1500"), *log_dfs, *RANGE
        ).collect()
        == []
    )


def test_collinear_term_is_dropped(spark):
    points = [
        (0.1, 1.0, 0.0, 3),
        (0.7, 2.5, 1.0, 1),
        (1.3, 0.2, 1.0, 10**9),
        (2.9, 0.4, 0.0, 2),
        (0.3, 3.0, 1.0, 1),
    ]
    rows = [(a, math.log(7) - a / 3, c, y, n) for a, c, y, n in points]
    assert [estimate.term for estimate in fitted(spark, rows)] == [
        "intercept",
        "a",
        "c",
    ]
    design = [(1, a, c) for a, c, *_ in points]
    expected = fit_ols_with_numpy(
        ["intercept", "a", "c"], design * 2, [y for *_, y, _ in points] * 2
    )
    assert fitted(spark, [(*row[:-1], 2) for row in rows]) == [
        pytest.approx(row) for row in expected
    ]


def test_perfect_fit_has_no_t_statistic_and_saturated_fit_has_no_standard_error(spark):
    rows = [(a, 0.0, 0.0, 0.3 + a / 7, 1) for a in (0.1, 0.2, 0.6)]
    expected = [("intercept", 3, 0.3, 0, None), ("a", 3, 1 / 7, 0, None)]
    assert fitted(spark, rows) == [pytest.approx(row) for row in expected]
    assert [estimate[3:] for estimate in fitted(spark, rows[:2])] == [(None, None)] * 2
    assert fitted(spark, []) == []


def test_sequential_test_matches_manual_calculation(spark):
    # Each day's impressions and clicks in arms A and B.
    daily_counts = [((20, 4), (20, 9)), ((980, 96), (980, 191)), ((0, 0), (1000, 20))]
    rows = [
        (day, reward, i < clicks or None)
        for day, arms in zip(DAYS, daily_counts)
        for reward, (impressions, clicks) in zip((None, 1500.0), arms)
        for i in range(impressions)
    ]
    result_df = ab_sequential_test(
        make_table_df(spark, MARKETING, "campaign_date reward_amount click_yn", rows)
    )
    # Day 2: d = 0.1 and V = (0.09 + 0.16) / 1000. Day 3: d = 0.01 and V = 0.09 / 1000 + 0.0979 / 2000.
    day2_log_ratio = math.log(25 / 65) / 2 + 0.01 * 0.0004 / (2 * 0.00025 * 0.00065)
    day3_log_ratio = math.log(13.895 / 53.895) / 2 + 0.0001 * 0.0004 / (
        2 * 0.00013895 * 0.00053895
    )
    assert (round(day2_log_ratio, 3), round(day3_log_ratio, 3)) == (11.83, -0.411)
    assert_rows_equal(
        result_df.drop("metric"),
        [
            (DAYS[0], 20, 4, 20, 9, None, 1.0, False),
            (DAYS[1], 1000, 100, 1000, 200, day2_log_ratio, 0.0, True),
            (DAYS[2], 1000, 100, 2000, 220, day3_log_ratio, 0.0, True),
            *(
                (day, a, 0, b, 0, None, 1.0, False)
                for day, (a, b) in zip(DAYS, [(4, 9), (100, 200), (100, 220)])
            ),
        ],
    )


def test_sequential_test_controls_false_positive_rate_under_daily_peeking(spark):
    runs, days, trials = 300, 120, 500
    rates = np.array([[0.15, 0.15]] * runs + [[0.15, 0.17]] * 50)
    successes = np.random.default_rng(11).binomial(
        trials, rates[:, None], (len(rates), days, 2)
    )
    rows = [
        (run, n, trials, a, trials, b)
        for run, daily in enumerate(successes.tolist())
        for n, (a, b) in enumerate(daily)
    ]
    looks_df = make_df_from_ddl(
        spark, ", ".join(f"{name} BIGINT" for name in ("run", "look", *COUNTS)), rows
    )
    result_df = always_valid(looks_df, ["run"], "look", lit(0.02))
    significant_runs = [
        run
        for (run,) in result_df.filter("significant").select("run").distinct().collect()
    ]

    sample_sizes = trials * np.arange(1, days + 1)
    a, b = successes[:runs].cumsum(axis=1).transpose(2, 0, 1) / sample_sizes
    fixed_horizon_rejections = (
        np.abs(b - a) > 1.96 * np.sqrt((a * (1 - a) + b * (1 - b)) / sample_sizes)
    ).any(axis=1)
    assert (
        sum(run < runs for run in significant_runs) / runs
        <= 0.05
        < 0.3
        < fixed_horizon_rejections.mean()
    )
    assert sum(run >= runs for run in significant_runs) == 50
