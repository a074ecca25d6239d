"""Tests for model versioning: champion/challenger promotion, backfills and per-version artifacts."""

from dataclasses import replace
from datetime import timedelta
from threading import Barrier

import numpy as np
import pytest
from pyspark.sql.functions import col, format_string, lit, when

from lootlens.models import drift, training
from lootlens.models.challenge import challenge_champion, challenge_weeks
from lootlens.models.dataset import is_held_out
from lootlens.models.metrics import paired_auc
from lootlens.models.registry import Registry, run_history
from lootlens.models.tasks import CHURN, LTV
from lootlens.period import DEFAULT_PERIOD
from lootlens.plans.model_refresh import (
    catch_up_training,
    refresh_models,
    rescore_snapshot,
    run_champion_challenger,
    get_scores_table,
)
from lootlens.runtime import run_concurrently
from lootlens.sources.exports import Exports
from lootlens.sources.tables import CHURN_FEATURES, CHURN_SCORES
from lootlens.sources.warehouse import Warehouse
from tests.compare import assert_rows_equal, assert_dataframes_equal
from tests.faults import record_calls, stopping_at
from tests.rows import day, make_df_from_ddl

TODAY = DEFAULT_PERIOD.as_of
WEEKS = [TODAY + timedelta(weeks=offset) for offset in range(4)]
TINY_CHURN, TINY_LTV = (
    replace(task, trees=2, depth=2, learning_rate=0.3) for task in (CHURN, LTV)
)
TOY_CHURN = replace(TINY_CHURN, features=("signal", "hint"))


def compute_brute_force_paired_auc(rows):
    """Return the row count, both AUCs and DeLong's standard error by comparing all positive-negative pairs."""
    scores = np.array([row[:2] for row in rows], float)
    labels = np.array([row[2] for row in rows])
    concordance = (
        np.sign(scores[labels == 1, None] - scores[None, labels == 0]) + 1
    ) / 2
    covariance = sum(
        np.cov(concordance.mean(axis).T) / concordance.shape[1 - axis]
        for axis in (0, 1)
    )
    return (
        len(rows),
        *concordance.mean((0, 1)),
        np.sqrt(np.array([1, -1]) @ covariance @ [1, -1]),
    )


def compute_paired_auc(spark, rows):
    return paired_auc(
        make_df_from_ddl(spark, "old DOUBLE, new DOUBLE, y BIGINT", rows).repartition(
            3
        ),
        "old",
        "new",
        "y",
    )


def generate_toy_players(spark, num_players):
    """Generate players whose churn label is determined by ``signal`` and correlated with ``hint``."""
    row_id = col("id")
    return spark.range(num_players).select(
        format_string("U%06d", row_id).alias("user_id"),
        (row_id % 10).alias("signal"),
        (row_id % 10 + row_id % 7).alias("hint"),
        (row_id % 10 >= 5).cast("long").alias("is_churned"),
    )


def corrupt_training_features(players, **overrides):
    """Override feature values outside the holdout set to degrade the trained model."""
    corrupted_columns = {
        name: when(is_held_out(), col(name)).otherwise(value)
        for name, value in overrides.items()
    }
    return players.withColumns(corrupted_columns)


def require_concurrent_fits(monkeypatch, num_fits):
    """Patch ``training.fit`` to fail unless ``num_fits`` models are fitted concurrently."""
    original_fit = training.fit
    barrier = Barrier(num_fits, timeout=180)

    def fit_after_barrier(*args):
        barrier.wait()
        return original_fit(*args)

    monkeypatch.setattr(training, "fit", fit_after_barrier)


def test_paired_auc_and_standard_error_match_brute_force(spark):
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 2, 600)
    noise = rng.normal(size=(2, 600))
    old_scores = np.where(np.arange(600) % 3, (noise[0] + labels).round(1), 0.5)
    rows = list(
        zip(
            old_scores.tolist(),
            (old_scores + noise[1] + labels).round(2).tolist(),
            labels.tolist(),
        )
    )
    assert_rows_equal(
        compute_paired_auc(spark, rows), [compute_brute_force_paired_auc(rows)]
    )


def test_undefined_metrics_are_null(spark):
    cases = [
        ([], (0, None, None, None)),
        ([(0.1, 0.2, 1), (0.3, 0.4, 1)], (2, None, None, None)),
        ([(0.5, 0.9, 1), (0.5, 0.1, 0), (0.7, 0.2, 0)], (3, 0.25, 1.0, None)),
        ([(None, 0.9, 1), (None, 0.1, 0)] * 2, (4, None, 1.0, None)),
        ([(0.9, 0.9, 1), (0.1, 0.1, 0)] * 2, (4, 1.0, 1.0, 0.0)),
    ]
    run_concurrently(
        spark,
        lambda case: assert_rows_equal(compute_paired_auc(spark, case[0]), [case[1]]),
        cases,
    )


def test_challenger_is_promoted_only_if_it_beats_champion_on_holdout(
    spark, store, monkeypatch
):
    registry = Registry(store, TOY_CHURN.name)
    fit_calls = record_calls(monkeypatch, training, "fit")
    no_signal_df = corrupt_training_features(
        generate_toy_players(spark, 500), signal=lit(0)
    )
    inverted_signal_df = corrupt_training_features(
        generate_toy_players(spark, 600), signal=9 - col("signal")
    )

    first = challenge_champion(TOY_CHURN, no_signal_df, store, WEEKS[0]).collect()
    assert all(
        row.promoted and {row.champion_score, row.champion_auc, row.std_error} == {None}
        for row in first
    )
    second = challenge_champion(
        TOY_CHURN, inverted_signal_df, store, WEEKS[1]
    ).collect()
    assert not any(row.promoted for row in second) and registry.model_date() == WEEKS[0]
    assert (
        drift.compute_feature_drift({TOY_CHURN: inverted_signal_df}, store)
        .first()
        .baseline_users
        == 500
    )
    assert [
        row.run_date
        for row in run_history(store, [TOY_CHURN]).filter("is_current").collect()
    ] == WEEKS[:1]
    with stopping_at(Registry, "record_trial"):
        challenge_champion(TOY_CHURN, generate_toy_players(spark, 700), store, WEEKS[2])
    assert registry.current_version() == "v000001"
    third = challenge_champion(
        TOY_CHURN, generate_toy_players(spark, 700), store, WEEKS[2]
    ).collect()
    assert (
        all(row.promoted for row in third) and registry.current_version() == "v000004"
    )

    holdout_ids = {row.user_id for row in third if row.held_out}
    assert 100 < len(holdout_ids) < 180 and all(
        row.held_out == (row.user_id in holdout_ids) for row in first + second
    )
    assert len(fit_calls) == 8 and all(
        holdout_ids.isdisjoint(row.user_id for row in call[2].collect())
        for call in fit_calls
    )
    expected_trials = []
    for week, version, rows, promoted in (
        (WEEKS[1], "v000002", second, False),
        (WEEKS[2], "v000004", third, True),
    ):
        metrics = compute_brute_force_paired_auc(
            [
                (r.champion_score, r.challenger_score, r.is_churned)
                for r in rows
                if r.held_out
            ]
        )
        assert all(row[5:8] == pytest.approx(metrics[1:]) for row in rows)
        expected_trials.append((week, version, "v000001", *metrics, promoted))
    assert_rows_equal(registry.trials().dropna(), expected_trials)


def test_champion_is_replaced_on_holdout_leakage_and_retained_on_tie(
    spark, store, caplog
):
    players = generate_toy_players(spark, 200)
    training.train_candidates(TOY_CHURN, players, store, WEEKS[0])
    assert challenge_champion(TOY_CHURN, players, store, WEEKS[1]).first()[5:] == (
        None,
        1.0,
        None,
        True,
    )
    assert "it has learned from the held-out players" in caplog.text
    assert challenge_champion(TOY_CHURN, players, store, WEEKS[2]).first()[5:] == (
        1.0,
        1.0,
        0.0,
        False,
    )


def test_empty_input_records_no_trial(spark, empty_dir, store):
    result = run_champion_challenger(Exports(spark, empty_dir), store, DEFAULT_PERIOD)
    assert result.collect() == [] and Registry(store, CHURN.name).trials().isEmpty()
    assert [dtype for _, dtype in result.dtypes] == [
        "string",
        "bigint",
        "boolean",
        *["double"] * 5,
        "boolean",
    ]


def test_backfill_preserves_current_scores_baselines_and_features(
    spark, usual_dir, store
):
    backfill_date = day("2026-02-01")
    warehouse = Warehouse.scratch(spark)
    exports = Exports(spark, usual_dir)

    class HistoricalExports(Exports):
        def read(self, table):
            return super().read(table).filter(col("load_date") < backfill_date)

    def refresh_and_collect_state(source, as_of):
        period = replace(DEFAULT_PERIOD, as_of=as_of)
        snapshot = refresh_models(
            source,
            store,
            warehouse,
            period,
            churn=TINY_CHURN,
            ltv=TINY_LTV,
            guarded=True,
        )
        baselines = (drift.load_current_baseline(task, store) for task in (CHURN, LTV))
        state = (
            snapshot,
            rescore_snapshot(exports, store),
            store.read(CHURN_FEATURES),
            *baselines,
        )
        return run_concurrently(
            spark, lambda df: set(df.collect()), [store.read(CHURN_SCORES), *state]
        )

    current = refresh_and_collect_state(exports, TODAY)
    assert (
        all(current)
        and refresh_and_collect_state(
            HistoricalExports(spark, usual_dir), backfill_date
        )
        == current
    )
    registry = Registry(store, CHURN.name)
    assert (registry.current_version(), registry.current_version(backfill_date)) == (
        "v000001",
        "v000002",
    )
    num_players = store.read(get_scores_table(CHURN, "v000002", backfill_date)).count()
    baseline = (
        store.read(drift.baseline_table(CHURN, "v000002"))
        .groupBy("feature")
        .sum("players")
    )
    assert 0 < num_players < len(current[0]) and {
        count for _, count in baseline.collect()
    } == {num_players}


def test_concurrently_trained_challengers_match_sequential_runs(
    spark, store, archive, monkeypatch
):
    no_signal_df = corrupt_training_features(
        generate_toy_players(spark, 300), signal=lit(0)
    )
    players_by_week = {
        WEEKS[1]: generate_toy_players(spark, 400),
        WEEKS[0]: no_signal_df,
        WEEKS[2]: generate_toy_players(spark, 3),
    }
    sequential = {
        week: challenge_champion(TOY_CHURN, players_by_week[week], archive, week)
        for week in sorted(players_by_week)
    }
    require_concurrent_fits(monkeypatch, 4)
    concurrent = challenge_weeks(TOY_CHURN, players_by_week, store)
    for week in players_by_week:
        assert_dataframes_equal(concurrent[week], sequential[week])
    assert_dataframes_equal(
        Registry(store, TOY_CHURN.name).trials(),
        Registry(archive, TOY_CHURN.name).trials(),
    )
    assert Registry(store, TOY_CHURN.name).current_version() == "v000002"


def test_catch_up_trains_concurrently_and_matches_sequential_history(
    spark, usual_dir, store, archive, monkeypatch
):
    class HistoricalExports(Exports):
        def read(self, table):
            return super().read(table).filter(col("load_date") < last_week.as_of)

    last_week = replace(DEFAULT_PERIOD, as_of=TODAY - timedelta(weeks=1))
    sources_by_period = {
        last_week: HistoricalExports(spark, usual_dir),
        DEFAULT_PERIOD: Exports(spark, usual_dir),
    }
    for period, source in sources_by_period.items():
        refresh_models(
            source,
            archive,
            Warehouse.scratch(spark),
            period,
            ["features", "train"],
            TINY_CHURN,
            TINY_LTV,
        )
    require_concurrent_fits(monkeypatch, 8)
    catch_up_training(sources_by_period, store, TINY_CHURN, TINY_LTV)
    assert run_history(store, [CHURN, LTV]).count() == 8
    assert_dataframes_equal(
        run_history(store, [CHURN, LTV]), run_history(archive, [CHURN, LTV])
    )
    assert_dataframes_equal(store.read(CHURN_FEATURES), archive.read(CHURN_FEATURES))
