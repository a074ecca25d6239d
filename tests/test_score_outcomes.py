"""Tests for evaluating saved churn scores against observed outcomes, and for model rollback."""

from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from lootlens.models import drift, training
from lootlens.models.outcomes import outcome_report, label_scores_with_outcomes
from lootlens.models.registry import Registry, run_history
from lootlens.models.tasks import CHURN
from lootlens.period import DEFAULT_PERIOD
from lootlens.plans import model_refresh
from lootlens.plans.model_refresh import (
    evaluate_saved_scores,
    roll_back,
    save_scores,
    read_saved_scores,
    get_scores_table,
)
from lootlens.sources.exports import Exports
from lootlens.sources.tables import CHURN_FEATURES, CHURN_SCORES, EVENTS, SNAPSHOT
from lootlens.sources.warehouse import Warehouse
from tests.compare import assert_rows_equal
from tests.faults import stopping_at
from tests.rows import make_table_df, make_df_from_ddl

TODAY = DEFAULT_PERIOD.as_of
SCORES_SCHEMA = f"{CHURN_SCORES.ddl}, version STRING"
TINY_CHURN = replace(CHURN, trees=2, depth=2, learning_rate=0.3)


def days_ago(days):
    return TODAY - timedelta(int(days))


def test_14_day_window_boundaries_determine_eligibility_and_churn_label(spark):
    active_days = {
        "gone": [29, 5],
        "left": [28, 28],
        "back": [15, 14],
        "just": [20, 1],
        "late": [20, 0],
        "new": [14],
    }
    events = make_table_df(
        spark,
        EVENTS,
        "user_id event_date",
        [(user, days_ago(n)) for user in active_days for n in active_days[user]],
    )
    scores = [
        (user, 0.5, days_ago(days), "v1")
        for user in [*active_days, "never", None]
        for days in (13, 14)
    ]
    scores = make_df_from_ddl(
        spark, SCORES_SCHEMA, [*scores, ("left", None, days_ago(14), "v2")]
    )
    outcomes = label_scores_with_outcomes(scores, events, TODAY).select(
        "user_id", "churned"
    )
    assert_rows_equal(outcomes, [("left", 1), ("back", 0), ("just", 0), ("late", 1)])


def test_outcome_report_matches_brute_force_metrics(spark):
    rng = np.random.default_rng(3)
    active_days = {
        f"U{user}": rng.integers(0, 60, 3 if user else 2000) for user in range(400)
    }
    scoring_runs = [("v1", 35), ("v1", 28), ("v2", 28), ("v2", 21)]
    scores_by_run = {
        run: dict(zip(active_days, rng.random(400).round(1).tolist()))
        for run in scoring_runs
    }
    expected = []
    for (version, days), user_scores in scores_by_run.items():
        eligible_users = [
            user
            for user in active_days
            if any(days < n <= days + 14 for n in active_days[user])
        ]
        churned = np.array(
            [
                not any(days - 14 < n <= days for n in active_days[user])
                for user in eligible_users
            ]
        )
        scores = np.array([user_scores[user] for user in eligible_users])
        brier = np.mean((scores - churned) ** 2)
        high_risk = scores >= 0.7
        auc = np.mean((np.sign(scores[churned, None] - scores[~churned]) + 1) / 2)
        metrics = (
            churned.mean(),
            scores.mean(),
            brier,
            1 - brier / churned.var(),
            high_risk.sum(),
            churned[high_risk].mean(),
        )
        expected.append(
            (
                version,
                days_ago(days),
                len(eligible_users),
                *map(float, (churned.sum(), *metrics, high_risk[churned].mean(), auc)),
            )
        )

    rows = [
        (*entry, days_ago(days), version)
        for (version, days), user_scores in scores_by_run.items()
        for entry in user_scores.items()
    ]
    events = make_table_df(
        spark,
        EVENTS,
        "user_id event_date",
        [(user, days_ago(n)) for user in active_days for n in active_days[user]],
    )
    assert_rows_equal(
        outcome_report(
            label_scores_with_outcomes(
                make_df_from_ddl(spark, SCORES_SCHEMA, rows), events, TODAY
            )
        ),
        expected,
    )


def test_undefined_metrics_are_null_for_single_class(spark):
    outcomes = make_df_from_ddl(
        spark, f"{SCORES_SCHEMA}, churned BIGINT", [("U1", 0.2, TODAY, "v1", 0)]
    )
    assert_rows_equal(
        outcome_report(outcomes),
        [("v1", TODAY, 1, 0, 0.0, 0.2, 0.04, None, 0, None, None, None)],
    )


def test_evaluation_includes_only_runs_in_range_with_mature_labels(
    spark, usual_dir, store
):
    exports = Exports(spark, usual_dir)
    assert evaluate_saved_scores(exports, store, DEFAULT_PERIOD).collect() == []
    for version, days in (
        ("v000001", 91),
        ("v000001", 90),
        ("v000002", 14),
        ("v000002", 7),
    ):
        scores = make_table_df(
            spark,
            CHURN_SCORES,
            "user_id churn_risk_score scored_on",
            [("U000000", 0.1, days_ago(days))],
        )
        store.write(get_scores_table(CHURN, version, days_ago(days)), scores)
    report = evaluate_saved_scores(exports, store, DEFAULT_PERIOD).select(
        "version", "scored_on", "players", "churned"
    )
    assert_rows_equal(
        report, [("v000001", days_ago(90), 1, 0), ("v000002", days_ago(14), 1, 0)]
    )


def test_rollback_restores_previous_model_scores_and_drift_baseline(
    spark, usual_dir, store
):
    exports = Exports(spark, usual_dir)
    warehouse = Warehouse.scratch(spark)
    registry = Registry(store, CHURN.name)

    def collect_scores(df, column="churn_risk_score"):
        return set(df.select("user_id", column).collect())

    def roll_back_version(version, period=DEFAULT_PERIOD):
        return roll_back(exports, store, warehouse, period, version, TINY_CHURN)

    (features,) = model_refresh.write_features(exports, store, TODAY, [CHURN_FEATURES])
    training.train_candidates(
        TINY_CHURN, features.filter("max_level > 3"), store, days_ago(7)
    )
    good_scores = collect_scores(save_scores(store, DEFAULT_PERIOD))
    baseline = set(drift.load_current_baseline(CHURN, store).collect())
    training.train_candidates(
        TINY_CHURN,
        features.withColumn("is_churned", 1 - col("is_churned")),
        store,
        TODAY,
    )
    model_refresh.refresh_models(exports, store, warehouse, DEFAULT_PERIOD, ["score"])
    bad_scores = collect_scores(store.read(CHURN_SCORES))

    with pytest.raises(ValueError, match="no version"):
        roll_back_version("v000009")
    with pytest.raises(ValueError, match="later model"):
        roll_back_version("v000002", replace(DEFAULT_PERIOD, as_of=days_ago(1)))
    with stopping_at(model_refresh, "rescore_snapshot"):
        roll_back_version("v000002")
    score_changes = roll_back_version("v000002")
    assert (
        collect_scores(score_changes)
        == good_scores
        != bad_scores
        == collect_scores(score_changes, "withdrawn_score")
    )
    assert (
        good_scores
        == collect_scores(store.read(CHURN_SCORES))
        <= collect_scores(warehouse.read(SNAPSHOT))
    )
    assert collect_scores(warehouse.read(SNAPSHOT)).isdisjoint(bad_scores - good_scores)
    assert set(drift.load_current_baseline(CHURN, store).collect()) == baseline
    assert [
        row.run_date
        for row in run_history(store, [CHURN]).filter("is_current").collect()
    ] == [days_ago(7)]
    assert (
        collect_scores(read_saved_scores(store).filter("version = 'v000002'"))
        == bad_scores
    )
    with pytest.raises(ValueError, match="No other churn model"):
        roll_back_version("v000001")
    assert registry.current_version() == "v000001"
