"""Check that samples, splits, permutations and sketches stay within their expected statistical bounds."""

import math
from collections import Counter
from fractions import Fraction
from itertools import combinations
from statistics import mean, stdev

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    desc,
    format_string,
    length,
    lit,
    pmod,
    xxhash64,
)

from lootlens.models.dataset import training_split
from lootlens.models.tasks import CHURN
from lootlens.operators.audience import rolling_active_users
from lootlens.operators.causal import placebo_refutation
from lootlens.operators.sampling import mark_sample, train_test_split
from lootlens.operators.sketches import approx_active_users, daily_user_sketches
from lootlens.queries import (
    experiments,
    experiments_sql,
    kpis,
    kpis_sql,
    models,
    models_sql,
    players,
    risk,
    risk_sql,
)
from lootlens.sources.tables import MARKETING
from tests.compare import assert_matches_sql, assert_dataframes_equal, fetch_sql_rows
from tests.rows import day, make_table_df

ALL_TABLES = pytest.mark.parametrize(
    "tables", ["usual_dir", "awkward_dir", "empty_dir"]
)
TODAY = day("2026-04-28")


def generate_sequential_players(spark, count):
    return spark.range(count).withColumn("user_id", format_string("U%06d", "id"))


@pytest.mark.parametrize("count, expected", [(10_000, 3000), (40, 40)])
def test_sample_has_exact_size_and_is_independent_of_partitioning(
    spark, count, expected
):
    players_df = generate_sequential_players(spark, count)
    marked_df = mark_sample(players_df, "user_id", 3000)
    sampled_ids = [row.id for row in marked_df.collect() if row.sampled]
    assert len(sampled_ids) == expected
    assert mean(sampled_ids) == pytest.approx(count / 2, rel=0.05)
    assert_dataframes_equal(
        mark_sample(players_df.orderBy(desc("id")).repartition(3), "user_id", 3000),
        marked_df,
    )


@pytest.mark.parametrize(
    "count, positives, share", [(1003, 11, Fraction(1, 5)), (7, 1, Fraction(3, 10))]
)
def test_split_is_stratified_by_label(spark, count, positives, share):
    labelled_df = generate_sequential_players(spark, count).withColumn(
        "label", col("id") < positives
    )
    split_df = train_test_split(labelled_df, "user_id", "label", share)
    holdout_counts = Counter(
        row.label for row in split_df.collect() if row.split == "test"
    )
    assert holdout_counts.total() == math.ceil(count * share)
    assert abs(holdout_counts[True] - positives * share) < 1
    assert abs(holdout_counts[False] - (count - positives) * share) < 1
    assert_dataframes_equal(
        train_test_split(labelled_df.repartition(5), "user_id", "label", share),
        split_df,
    )


def test_split_is_random_and_depends_on_seed(spark):
    def get_holdout_ids(seed):
        split_df = train_test_split(
            generate_sequential_players(spark, 5000), "user_id", seed=seed
        )
        return {row.id for row in split_df.filter("split = 'test'").collect()}

    first_ids = get_holdout_ids(1)
    second_ids = get_holdout_ids(2)
    assert mean(first_ids) == pytest.approx(2500, rel=0.06)
    assert len(first_ids & second_ids) == pytest.approx(200, abs=50)


@ALL_TABLES
def test_training_split_drops_null_features_and_balances_class_weights(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    split_df = models.churn_training_split(spark, data_dir)
    expected_sql = f"""
        SELECT user_id, is_churned,
            if(is_churned = 1, sum(1 - is_churned) OVER () / sum(is_churned) OVER (), 1) AS weight
        FROM ({models_sql.CHURN_FEATURES})
        WHERE max_level + avg_daily_playtime + avg_sessions + max_consec_login IS NOT NULL
    """
    assert_matches_sql(split_df.drop("split"), data_dir, expected_sql)
    assert split_df.filter("split = 'test'").count() == math.ceil(split_df.count() / 5)
    assert_dataframes_equal(
        training_split(CHURN, models.churn_features(spark, data_dir)).select(
            split_df.columns
        ),
        split_df,
    )


@ALL_TABLES
def test_spend_sample_includes_all_players_from_latest_date(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    columns = "user_id, churn_risk_score, risk_level, total_spent, true AS sampled"
    expected_sql = f"SELECT {columns} FROM ({risk_sql.LATEST_PLAYERS})"
    assert_matches_sql(risk.risk_spend_sample(spark, data_dir), data_dir, expected_sql)


def test_placebo_simulations_match_exact_permutation_distribution(spark):
    converted = [True] * 7 + [False] * 3
    rows = [
        (TODAY, 1500.0 if n < 6 else 1000.0, outcome)
        for n, outcome in enumerate(converted)
    ]
    marketing = make_table_df(
        spark, MARKETING, "campaign_date reward_amount conversion_yn", rows
    )
    simulated_counts = Counter(
        row.treated_conversions
        for row in placebo_refutation(marketing, TODAY, 7, 400).collect()
    )
    exact_counts = Counter(map(sum, combinations(converted, 6)))
    assert set(simulated_counts) == set(exact_counts)
    for conversions, num_combinations in exact_counts.items():
        assert simulated_counts[conversions] / 400 == pytest.approx(
            num_combinations / exact_counts.total(), abs=0.06
        )


def test_placebo_effects_are_distributed_around_zero(spark, usual_dir):
    result = experiments.ab_placebo_refutation(spark, usual_dir)
    rows = result.collect()
    ((treated_count, control_count, ate, std_error, *_),) = fetch_sql_rows(
        usual_dir, experiments_sql.AB_TREATMENT_EFFECT
    )
    effects = [row.placebo_effect for row in rows]
    assert sorted(row.simulation for row in rows) == list(range(1, 21))
    assert (
        max(map(abs, effects)) < 4 * std_error
        and 0.5 * std_error < stdev(effects) < 1.5 * std_error
    )
    for row in rows:
        assert (row.treated_rows, row.control_rows, row.ate) == (
            treated_count,
            control_count,
            pytest.approx(ate),
        )
        assert row.mean_placebo_effect == pytest.approx(mean(effects))
        assert row.robust == (abs(mean(effects)) < 0.2 * abs(ate))
    assert_dataframes_equal(experiments.ab_placebo_refutation(spark, usual_dir), result)


@pytest.mark.parametrize("tables", ["usual_dir", "awkward_dir"])
def test_low_cardinality_sketches_are_exact(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected_sql = f"""
        SELECT metric_date, (SELECT count(*) FROM game_events WHERE event_date = metric_date) AS event_rows,
            active_1d AS approx_dau, mau AS approx_mau, active_30d AS approx_active_30d
        FROM ({kpis_sql.ROLLING_ACTIVE_USERS}) JOIN ({kpis_sql.DAILY_GAME_METRICS}) USING (metric_date)
    """
    assert_matches_sql(
        kpis.approx_active_users(spark, data_dir), data_dir, expected_sql
    )


def test_high_cardinality_sketches_are_accurate_compact_and_ignore_duplicates(spark):
    start, end = day("2025-07-30"), day("2025-08-03")
    events = spark.range(400_000).select(
        format_string("U%06d", pmod(xxhash64("id"), 200_000)).alias("user_id"),
        date_add(lit(start), (col("id") % 4).cast("int")).alias("event_date"),
    )
    sketches = daily_user_sketches(events)
    estimates = approx_active_users(sketches, start, end).drop("event_rows")
    for row in estimates.join(
        rolling_active_users(events, start, end), "metric_date"
    ).collect():
        assert row.approx_dau == pytest.approx(row.active_1d, rel=0.03)
        assert row.approx_active_30d == pytest.approx(row.active_30d, rel=0.03)
    assert sketches.agg(F.max(length("users"))).first()[0] < 140_000
    sketches_with_duplicates = daily_user_sketches(events.union(events).repartition(3))
    assert_dataframes_equal(
        approx_active_users(sketches_with_duplicates, start, end).drop("event_rows"),
        estimates,
    )


@ALL_TABLES
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    sql_by_metric = {
        "playtime": "coalesce(sum(playtime_minutes), 0) FROM game_events",
        "draws": "coalesce(sum(gacha_try_count), 0) FROM game_events",
        "active_days": "count(DISTINCT event_date) FROM game_events",
        "spend": "round(coalesce(sum(purchase_amount), 0), 2) FROM purchases",
    }
    values_by_metric = {
        metric: [
            value
            for (value,) in fetch_sql_rows(data_dir, f"SELECT {sql} GROUP BY user_id")
        ]
        for metric, sql in sql_by_metric.items()
    }
    rows = players.approx_feature_quantiles(spark, data_dir).collect()
    assert len(rows) == 5 * sum(map(bool, values_by_metric.values()))
    for metric, percentile, user_count, estimate in rows:
        assert (
            user_count == len(values_by_metric[metric])
            and estimate in values_by_metric[metric]
        )
        assert (
            mean(value < estimate for value in values_by_metric[metric])
            <= percentile / 100 + 0.005
        )
        assert (
            mean(value <= estimate for value in values_by_metric[metric])
            >= percentile / 100 - 0.005
        )
