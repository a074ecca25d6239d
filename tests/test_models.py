"""Tests for model training, persistence, scoring and explainability.

Uses the production tasks with fewer trees and a higher learning rate.
"""

import json
import math
import shutil
from dataclasses import replace
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    explode,
    get_json_object,
    lit,
    sequence,
    transform,
)

from lootlens.models import drift, explain, scoring, trees
from lootlens.models.backtest import FORWARD_CHURN, backtest_churn
from lootlens.models.dataset import training_split, with_vectors
from lootlens.models.forecast import future_spend_forecast
from lootlens.models.registry import RECORD, Registry, Run, run_history, select_champion
from lootlens.models.tasks import CHURN, LTV
from lootlens.models.training import train_candidates
from lootlens.period import DEFAULT_PERIOD
from lootlens.plans import dashboard, publish
from lootlens.plans.model_refresh import refresh_models, rescore_snapshot
from lootlens.queries import experiments, models, players_sql
from lootlens.runtime import run_concurrently
from lootlens.sources.exports import Exports, read_exports
from lootlens.sources.store import Store
from lootlens.sources.tables import (
    CHURN_FEATURES,
    CHURN_SCORES,
    EVENTS,
    PURCHASES,
    SNAPSHOT,
)
from lootlens.sources.warehouse import Warehouse
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    assert_dataframes_equal,
    get_query_plan,
)
from tests.rows import day, make_table_df, make_df_from_ddl

QUICK_CHURN = replace(CHURN, trees=8, learning_rate=0.2)
QUICK_LTV = replace(LTV, trees=8, learning_rate=0.2)
CUTOFF = day("2026-04-13")
LAST_WEEK = day("2026-04-21")
TODAY = DEFAULT_PERIOD.as_of


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def features(spark, large_dir):
    return models.churn_features(spark, large_dir)


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    return Store(spark, str(tmp_path_factory.mktemp("trained")))


@pytest.fixture(scope="module")
def runs(spark, large_dir, trained):
    result = models.train_churn_models(
        spark, large_dir, store_dir=trained.root.uri, task=QUICK_CHURN
    )
    return {row.candidate: row for row in result.collect()}


@pytest.fixture(scope="module")
def registry(trained, runs):
    return Registry(trained, CHURN.name)


def auc(scored_df, score_col):
    return BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol="is_churned", numBins=0
    ).evaluate(scored_df)


def test_weekly_training_hyperparameters():
    for task, depth in ((CHURN, 6), (LTV, 5)):
        first = task.parameters(1)
        second = task.parameters(2)
        shared = {
            "maxIter": 300,
            "maxDepth": depth,
            "stepSize": 0.05,
            "featureSubsetStrategy": "0.8",
            "seed": 42,
        }
        assert shared.items() <= first.items() & second.items()
        assert (first["subsamplingRate"], second["subsamplingRate"]) == (0.8, 1.0)


def test_candidates_share_split_and_champion_has_highest_auc(runs, features):
    labels = [
        row.is_churned for row in features.dropna(subset=list(CHURN.features)).collect()
    ]
    for run in runs.values():
        assert (run.test_size, run.train_size + run.test_size) == (
            math.ceil(len(labels) / 5),
            len(labels),
        )
        assert run.positive_weight == pytest.approx(labels.count(0) / labels.count(1))
    (champion,) = (run for run in runs.values() if run.is_champion)
    assert champion.auc == max(run.auc for run in runs.values()) >= 0.75
    assert runs[1].auc != runs[2].auc


def test_runs_and_champion_are_recorded(runs, registry):
    record = json.loads(Path(f"{registry.folder}/v000001/{RECORD}").read_text())
    assert runs[record["champion"]].is_champion
    assert [run["metrics"]["auc"] for run in record["runs"]] == [
        runs[1].auc,
        runs[2].auc,
    ]
    history = registry.runs().select(
        "candidate", "train_size", get_json_object("parameters", "$.maxDepth")
    )
    assert sorted(history.collect()) == [
        (1, runs[1].train_size, "6"),
        (2, runs[1].train_size, "6"),
    ]


def test_select_champion_prefers_first_candidate_on_tie():
    def get_champion(metric, first_value, second_value):
        return select_champion(
            [
                Run(2, 1, 1, {}, {metric: second_value}),
                Run(1, 1, 1, {}, {metric: first_value}),
            ]
        )

    assert [get_champion("auc", 0.8, 0.8), get_champion("auc", 0.8, 0.9)] == [1, 2]
    assert [get_champion("rmse", 5.0, 5.0), get_champion("rmse", 5.0, 4.0)] == [1, 2]


def test_training_is_independent_of_partitioning_and_parallelism(
    features, runs, registry, store, monkeypatch
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    reruns = train_candidates(
        QUICK_CHURN, features.orderBy(desc("max_level")).repartition(5), store, TODAY
    )
    assert [run.metrics["auc"] for run in reruns] == pytest.approx(
        [runs[1].auc, runs[2].auc], abs=1e-12
    )
    assert [run.parameters["partitions"] for run in reruns] == [1, 1]
    for candidate in runs:
        fitted_models = (
            CHURN.load(reg.model_path(candidate))
            for reg in (registry, Registry(store, CHURN.name))
        )
        assert_dataframes_equal(
            *(
                scoring.predict(CHURN, model, features.dropna())
                for model in fitted_models
            )
        )


def test_scoring_falls_back_to_first_candidate_then_empty_result(
    registry, features, store, caplog
):
    assert scoring.score_churn(features, store).collect() == []
    assert "Not scoring" in caplog.text
    registry_copy = Registry(store, CHURN.name)
    version_dir = (
        Path(shutil.copytree(registry.folder.uri, registry_copy.folder.uri)) / "v000001"
    )
    (version_dir / f".{RECORD}.crc").unlink()
    (version_dir / RECORD).write_text('{"champion": 2}')
    assert registry_copy.model_path().endswith("candidate_2")
    (version_dir / RECORD).write_text('{"champion": 3}')
    assert registry_copy.model_path().endswith("candidate_1")
    (version_dir / RECORD).unlink()
    registry_copy.new_version()
    assert registry_copy.model_path().endswith("v000001/candidate_1")


def test_loaded_champion_reproduces_recorded_auc(
    spark, large_dir, trained, runs, features
):
    scores = models.score_churn(
        spark, large_dir, store_dir=trained.root.uri, task=QUICK_CHURN
    )
    holdout_ids = (
        training_split(CHURN, features).where("split = 'test'").select("user_id")
    )
    best_auc = max(run.auc for run in runs.values())
    assert auc(
        scores.join(holdout_ids, "user_id"), "churn_risk_score"
    ) == pytest.approx(best_auc, abs=1e-3)
    assert scores.count() == runs[1].train_size + runs[1].test_size
    assert Registry(trained, CHURN.name).runs().count() == 2


def test_insufficient_training_data_returns_empty_results(
    spark, features, store, empty_dir
):
    imbalanced_df = features.where("is_churned = 1").union(
        features.dropna().where("is_churned = 0").limit(4)
    )
    assert train_candidates(QUICK_CHURN, imbalanced_df, store, TODAY) == []
    queries = (
        models.train_churn_models,
        models.train_ltv_models,
        models.score_churn,
        models.score_ltv,
        models.churn_shap_importance,
        models.churn_boosting_curve,
        models.churn_backtest,
        models.revenue_at_risk,
        models.future_spend_forecast,
    )
    assert run_concurrently(
        spark, lambda query: query(spark, empty_dir).collect(), queries
    ) == [[]] * len(queries)


def test_shap_values_equal_shapley_values_over_all_coalitions(
    spark, registry, features
):
    forest = explain.read_trees(spark, registry.model_path(1))
    num_features = len(CHURN.features)
    x = np.array(
        features.select(*CHURN.features).dropna().orderBy("user_id").take(2),
        dtype=float,
    ).T
    x[forest[0][0].feature, 0] = forest[0][0].threshold

    def evaluate_tree(tree, node, sample, coalition):
        if node.left < 0:
            return node.value
        left, right = tree[node.left], tree[node.right]
        if node.feature in coalition:
            return evaluate_tree(
                tree,
                left if sample[node.feature] <= node.threshold else right,
                sample,
                coalition,
            )
        return sum(
            child.cover / node.cover * evaluate_tree(tree, child, sample, coalition)
            for child in (left, right)
        )

    for sample, values in zip(x.T, trees.shap_values(forest, x).T):
        coalitions = [
            frozenset(members)
            for n in range(num_features + 1)
            for members in combinations(range(num_features), n)
        ]
        payoffs = {
            coalition: sum(
                evaluate_tree(tree, tree[0], sample, coalition) for tree in forest
            )
            for coalition in coalitions
        }
        expected = [
            sum(
                (payoffs[s | {f}] - payoffs[s])
                / (num_features * math.comb(num_features - 1, len(s)))
                for s in coalitions
                if f not in s
            )
            for f in range(num_features)
        ]
        assert values == pytest.approx(expected, abs=1e-9)
        assert trees.expected_output(forest) == pytest.approx(payoffs[frozenset()])


def test_unused_feature_has_zero_shap_value():
    def make_leaf(value, cover):
        return trees.Node(-1, None, -1, -1, value, cover)

    forest = [
        [trees.Node(1, 0.5, 1, 2, 0.0, 4.0), make_leaf(2.0, 1.0), make_leaf(6.0, 3.0)],
        [make_leaf(1.0, 4.0)],
    ]
    assert trees.shap_values(
        forest, np.array([[9.0, -9.0], [0.5, 1.0]])
    ) == pytest.approx(np.array([[0, 0], [-3, 1]]))


def test_adjacent_leaves_share_shap_lookup_table():
    rng, num_splits = np.random.default_rng(3), 63
    tree = [
        trees.Node(n % 8, float(rng.integers(5)), 2 * n + 1, 2 * n + 2, 0.0, n + 1.0)
        for n in range(num_splits)
    ]
    tree += [
        trees.Node(-1, None, -1, -1, rng.normal(), n + 1.0)
        for n in range(num_splits + 1)
    ]
    x = rng.choice([-np.inf, 0, 1, 2, 2.5, 3, 4, np.inf], (8, 5000))
    tables = trees.build_shap_tables([tree], len(x))
    assert len(tables) <= 16 and max(len(table) for _, table in tables) <= 256
    reconstructed = trees.lookup_shap_values(tables, x).sum(
        axis=0
    ) + trees.expected_output([tree])
    assert reconstructed == pytest.approx(trees.tree_outputs(tree, x), abs=1e-12)


def test_shap_values_reconstruct_probabilities_and_rank_features(
    spark, large_dir, trained, runs
):
    kwargs = {"store_dir": trained.root.uri, "task": QUICK_CHURN}
    values = models.churn_shap_values(spark, large_dir, **kwargs).toPandas()
    players = values.groupby("user_id").agg(
        {"shap_value": "sum", "base_value": "max", "probability": "max"}
    )
    assert (
        len(values) == 8 * len(players) == 8 * (runs[1].train_size + runs[1].test_size)
    )
    reconstructed = 1 / (1 + np.exp(-players.base_value - players.shap_value))
    assert (reconstructed - players.probability).abs().max() < 1e-9

    ranked = (
        models.churn_shap_importance(spark, large_dir, **kwargs)
        .orderBy("importance_rank")
        .collect()
    )
    expected = (
        values.shap_value.abs()
        .groupby(values.feature)
        .mean()
        .sort_values(ascending=False)
    )
    assert [row.feature for row in ranked] == list(expected.index)
    assert [row.importance for row in ranked] == pytest.approx(list(expected))


def test_boosting_curve_matches_spark_ml_and_final_model_auc(
    spark, large_dir, trained, runs, features
):
    curve = models.churn_boosting_curve(
        spark, large_dir, store_dir=trained.root.uri, task=QUICK_CHURN
    ).collect()
    model = CHURN.load(Registry(trained, CHURN.name).model_path(1))
    train_df = training_split(CHURN, features).where("split = 'train'")
    deviance = model.evaluateEachIteration(with_vectors(CHURN, train_df))
    assert [row.boosting_round for row in curve] == list(
        range(1, QUICK_CHURN.trees + 1)
    )
    assert [2 * row.train_log_loss for row in curve] == pytest.approx(list(deviance))
    assert curve[-1].test_auc == pytest.approx(runs[1].auc, abs=1e-6)
    assert (curve[0].train_size, curve[0].test_size) == (
        runs[1].train_size,
        runs[1].test_size,
    )
    assert [row for row in curve if row.is_best] == [
        max(curve, key=lambda row: row.test_auc)
    ]


def test_boosting_curve_explodes_only_holdout_rows(registry, features):
    assert (
        get_query_plan(
            explain.boosting_curve(QUICK_CHURN, registry.model_path(1), features)
        ).count("posexplode")
        == 1
    )


def test_staged_outputs_and_losses_match_cumulative_tree_outputs():
    rng, forest = np.random.default_rng(5), []
    for num_splits in (0, 1, 63, 255):
        tree = [
            trees.Node(n % 8, float(rng.integers(5)), 2 * n + 1, 2 * n + 2, 0.0, 1.0)
            for n in range(num_splits)
        ]
        forest.append(
            tree
            + [
                trees.Node(-1, None, -1, -1, 500 * rng.normal(), 1.0)
                for _ in range(num_splits + 1)
            ]
        )
    x = rng.choice([-np.inf, 0, 1, 2, 2.5, 3, 4, np.inf], (8, 2000))
    labels = rng.integers(2, size=2000)
    weights = rng.random(2000)
    expected = np.cumsum([trees.tree_outputs(tree, x) for tree in forest], axis=0)
    assert np.array_equal([*trees.staged_outputs(forest, x)], expected)
    losses = np.logaddexp(0, (1 - 2 * labels) * expected) @ weights
    assert trees.staged_losses(forest, x, labels, weights) == pytest.approx(
        losses, rel=1e-12
    )


def test_ltv_champion_beats_mean_baseline(spark, large_dir):
    results = models.train_ltv_models(spark, large_dir, task=QUICK_LTV).collect()
    (champion,) = (row for row in results if row.is_champion)
    assert (
        champion.mae
        <= champion.rmse
        == min(row.rmse for row in results)
        < champion.baseline_rmse
    )
    payers = models.score_ltv(spark, large_dir, task=QUICK_LTV).toPandas()
    assert (
        len(payers) == champion.train_size + champion.test_size
        and (payers.ltv_30d > 0).all()
    )
    assert (
        math.sqrt(((payers.ltv_30d - payers.predicted_ltv) ** 2).mean())
        < payers.ltv_30d.std()
    )


def test_backtest_predicts_14_day_churn(spark, large_dir):
    assert auc(models.churn_backtest(spark, large_dir), "churn_probability") >= 0.65


def test_backtest_has_no_future_data_leakage(spark, awkward_dir):
    events, purchases = read_exports(spark, awkward_dir, EVENTS, PURCHASES)
    # Replicate each player so the trees have enough rows to split.
    replicated_ids = explode(
        transform(sequence(lit(1), lit(30)), lambda n: concat_ws("-", "user_id", n))
    )
    events, purchases = (
        df.withColumn("user_id", replicated_ids) for df in (events, purchases)
    )
    task = replace(FORWARD_CHURN, trees=3)
    full_result = backtest_churn(events, purchases, CUTOFF, task)
    truncated_inputs = events.where(col("event_date") <= CUTOFF), purchases.where(
        col("purchase_date") <= CUTOFF
    )
    assert_dataframes_equal(
        backtest_churn(*truncated_inputs, CUTOFF, task).drop("is_churned"),
        full_result.drop("is_churned"),
    )
    expected_sql = """
        SELECT user_id || '-1' AS user_id,
            CAST(NOT bool_or(event_date BETWEEN '2026-04-14' AND '2026-04-27') AS BIGINT) AS is_churned
        FROM game_events GROUP BY 1 HAVING bool_or(event_date BETWEEN '2026-03-31' AND '2026-04-13')
    """
    assert_matches_sql(
        full_result.where(col("user_id").endswith("-1")).drop("churn_probability"),
        awkward_dir,
        expected_sql,
    )


def test_weekly_job_runs_stage_by_stage(spark, usual_dir, store):
    exports = Exports(spark, usual_dir)
    warehouse = Warehouse.scratch(spark)

    def run_stage(stage):
        return refresh_models(
            exports, store, warehouse, DEFAULT_PERIOD, [stage], QUICK_CHURN, QUICK_LTV
        )

    assert run_stage("features") is None
    assert_matches_sql(
        run_stage("score"),
        usual_dir,
        f"SELECT *, false AS scored FROM ({players_sql.USER_DAILY_SNAPSHOT})",
    )
    provisional = {
        (row.user_id, row.snapshot_date): row for row in store.read(SNAPSHOT).collect()
    }
    run_stage("train")
    snapshot = run_stage("score")

    scores = {
        row.user_id: row[1]
        for row in scoring.score_churn(store.read(CHURN_FEATURES), store).collect()
    }
    rows = snapshot.collect()
    assert len(rows) == len(provisional) and {row.scored for row in rows} == {
        True,
        False,
    }
    for row in rows:
        *unchanged, score = provisional[row.user_id, row.snapshot_date]
        assert row == (
            *unchanged,
            scores.get(row.user_id, score),
            row.user_id in scores,
        )
    assert_dataframes_equal(
        store.read(SNAPSHOT), spark.table(f"{warehouse.database}.{SNAPSHOT.name}")
    )
    assert [Registry(store, task.name).runs().count() for task in (CHURN, LTV)] == [
        2,
        2,
    ]
    assert (
        drift.compute_feature_drift({CHURN: store.read(CHURN_FEATURES)}, store)
        .agg(F.max("psi"))
        .first()[0]
        == 0
    )
    assert_rows_equal(
        rescore_snapshot(exports, store),
        [(*row[:-1], TODAY if row.scored else None) for row in rows],
    )


def test_history_records_run_dates_and_backfill_does_not_become_current(store):
    registry = Registry(store, LTV.name)
    for run_date, rmse_values in [
        (LAST_WEEK, (9.0, 9.0)),
        (TODAY, (5.0, 4.0)),
        (LAST_WEEK, (1.0, 2.0)),
    ]:
        version = registry.new_version()
        for candidate in (1, 2):
            (registry.folder / version / f"candidate_{candidate}").make_folder()
        registry.record(
            version,
            [Run(n, 8, 2, {}, {"rmse": rmse}) for n, rmse in enumerate(rmse_values, 1)],
            run_date,
        )
    assert_rows_equal(
        run_history(store, [CHURN, LTV]).select(
            "run_date", "run_name", "auc", "rmse", "is_champion", "is_current"
        ),
        [
            (LAST_WEEK, "ltv_1_20260421", None, 1.0, True, False),
            (LAST_WEEK, "ltv_2_20260421", None, 2.0, False, False),
            (TODAY, "ltv_1_20260428", None, 5.0, False, False),
            (TODAY, "ltv_2_20260428", None, 4.0, True, True),
        ],
    )
    assert (
        registry.model_path().endswith("v000002/candidate_2")
        and registry.model_date() == TODAY
    )


def test_rescore_applies_saved_scores_to_new_dates_with_provisional_fallback(
    spark, store, caplog
):
    event_rows = [
        ("U1", LAST_WEEK, 0.1),
        ("U1", TODAY, 0.2),
        ("U2", TODAY, 0.3),
        ("U3", TODAY, None),
    ]
    store.write(
        EVENTS,
        make_table_df(spark, EVENTS, "user_id event_date provisional_risk", event_rows),
    )
    columns = "user_id", "snapshot_date", "churn_risk_score", "scored_on"
    assert_rows_equal(
        rescore_snapshot(store, store).select(*columns),
        [(*row, None) for row in event_rows],
    )
    assert "Keeping the provisional scores" in caplog.text
    saved_scores = [("U1", 0.9, LAST_WEEK), ("U4", 0.8, LAST_WEEK)]
    store.write(CHURN_SCORES, make_df_from_ddl(spark, CHURN_SCORES.ddl, saved_scores))
    expected = [
        *((*row[:2], 0.9, LAST_WEEK) for row in event_rows[:2]),
        *((*row, None) for row in event_rows[2:]),
    ]
    for _ in range(2):
        assert_rows_equal(rescore_snapshot(store, store).select(*columns), expected)


def test_revenue_at_risk_ranks_payers_with_both_scores(spark):
    churn_scores = [("U10", 0.5), ("U9", 0.25), ("U3", 0.9), ("U4", 1.0), ("U5", 0.1)]
    ltv_scores = [
        ("U10", 100.0),
        ("U9", 200.0),
        ("U3", -5.0),
        ("U5", 900.0),
        ("U6", 7.0),
    ]
    ranked = scoring.revenue_at_risk(
        make_df_from_ddl(
            spark, "user_id STRING, churn_risk_score DOUBLE", churn_scores
        ),
        make_df_from_ddl(spark, "user_id STRING, predicted_ltv DOUBLE", ltv_scores),
    )
    expected = [("U5", 90.0, 1), ("U10", 50.0, 2), ("U9", 50.0, 3), ("U3", 0.0, 4)]
    assert_rows_equal(
        ranked.select("user_id", "revenue_at_risk", "risk_rank"), expected
    )


def test_feature_drift_computes_psi_over_baseline_deciles(spark, store):
    def make_features_df(*rows):
        return make_df_from_ddl(spark, "x DOUBLE, y BIGINT", rows)

    task = replace(CHURN, features=("x", "y"))
    task_without_baseline = replace(CHURN, name="new", features=("x",))
    drift.save_baseline(task, make_features_df((1.0, 5), (2.0, 5), (None, 9)), store)
    current_df = make_features_df((0.0, 5), (2.0000001, 5), (2.0, 5), (3.0, 5))
    psi = -0.25 * math.log(0.5) + (0.25 - 1e-4) * math.log(0.25 / 1e-4)
    assert_rows_equal(
        drift.compute_feature_drift(
            {task: current_df, task_without_baseline: current_df}, store
        ),
        [
            ("churn_prediction", "x", 2, 4, 1.5, 1.75, psi, True),
            ("churn_prediction", "y", 2, 4, 5.0, 5.0, 0.0, True),
            ("new_prediction", "x", 0, 4, None, 1.75, None, False),
        ],
    )


def test_model_panels_explain_saved_champion_and_handle_missing_model(
    spark, usual_dir, registry, store, caplog
):
    warehouse = Warehouse.scratch(spark)
    publish.publish_tables(
        warehouse,
        publish.build_serving_tables(Exports(spark, usual_dir), DEFAULT_PERIOD),
    )
    assert (
        dashboard.store_model_panels(warehouse, store, DEFAULT_PERIOD)
        .select("report")
        .distinct()
        .count()
        == 3
    )
    assert "SHAP report empty" in caplog.text

    shutil.copytree(registry.folder.uri, Registry(store, CHURN.name).folder.uri)
    snapshot = refresh_models(
        warehouse, store, warehouse, DEFAULT_PERIOD, ["features", "score"]
    )
    latest_snapshot = snapshot.where(col("snapshot_date") == DEFAULT_PERIOD.last_day)
    importance = models.churn_shap_importance(
        spark, usual_dir, store_dir=store.root.uri
    )
    effect = experiments.ab_treatment_effect(spark, usual_dir).first()
    placebos = experiments.ab_placebo_refutation(spark, usual_dir).collect()
    expected = [
        *((item, effect[item], None) for item in ("ate", "std_error", "p_value")),
        *((str(row.simulation), row.placebo_effect, None) for row in placebos),
        *((row.feature, row.importance, TODAY) for row in importance.collect()),
        *(
            (row.user_id, row.churn_risk_score, None)
            for row in latest_snapshot.collect()
        ),
    ]
    panels = dashboard.store_model_panels(warehouse, store, DEFAULT_PERIOD)
    assert_rows_equal(panels.select("item", "value", "model_date"), expected)
    assert Registry(store, CHURN.name).folder.names() == ["v000001"]


def test_spend_forecast_identifies_top_spenders_without_future_data_leakage(
    spark, large_dir
):
    cutoff, (events, purchases) = day("2026-03-28"), read_exports(
        spark, large_dir, EVENTS, PURCHASES
    )
    truncated_inputs = events.where(col("event_date") <= cutoff), purchases.where(
        col("purchase_date") <= cutoff
    )
    full_result, truncated_result = run_concurrently(
        spark,
        lambda inputs: future_spend_forecast(*inputs, cutoff),
        [(events, purchases), truncated_inputs],
    )
    assert_dataframes_equal(
        full_result.drop("future_spend"), truncated_result.drop("future_spend")
    )
    players = full_result.orderBy(desc("predicted_spend"), "user_id").toPandas()
    assert (
        players.predicted_spend.min() >= 0
        and 0.5 < players.predicted_spend.sum() / players.future_spend.sum() < 2
    )
    assert (
        players.future_spend[: math.ceil(len(players) / 10)].sum()
        >= 0.6 * players.future_spend.sum()
    )
