"""Feature and scoring steps must avoid redundant work and match their reference implementations."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from lootlens.models import scoring, training, trees
from lootlens.models.registry import Registry
from lootlens.models.tasks import CHURN, LTV
from lootlens.operators import features
from lootlens.period import DEFAULT_PERIOD
from lootlens.plans import model_refresh
from lootlens.queries import models, models_sql, players_sql
from lootlens.runtime import clone_session
from lootlens.sources.exports import Exports
from lootlens.sources.store import Store
from lootlens.sources.tables import CHURN_SCORES, SNAPSHOT
from lootlens.sources.warehouse import Warehouse
from lootlens.sources.whole_table import UnpartitionedTable
from tests.compare import assert_matches_sql, assert_dataframes_equal, get_query_plan
from tests.faults import record_calls

SMALL_CHURN = replace(CHURN, trees=3)
TODAY = DEFAULT_PERIOD.as_of


def generate_random_players(spark, task=CHURN):
    values = (
        np.random.default_rng(7).integers(40, size=(400, len(task.features) + 1)) / 2
    )
    rows = [
        (f"U{n}", *x, x[0] + x[1] + noise)
        for n, (*x, noise) in enumerate(values.tolist())
    ]
    players = spark.createDataFrame(rows, ["user_id", *task.features, task.label])
    return (
        players.withColumn(task.label, (players[task.label] > 30).cast("long"))
        if task.classifies
        else players
    )


@pytest.fixture(scope="module")
def trained(spark):
    store = Store(spark)
    training.train_candidates(SMALL_CHURN, generate_random_players(spark), store, TODAY)
    return store


def test_feature_tables_share_one_daily_aggregation(
    spark, awkward_dir, store, monkeypatch
):
    aggregation_calls = record_calls(monkeypatch, features, "user_day_totals")
    churn_features, ltv_features = model_refresh.write_features(
        Exports(spark, awkward_dir), store, TODAY
    )
    assert len(aggregation_calls) == 1
    assert_matches_sql(churn_features, awkward_dir, models_sql.CHURN_FEATURES)
    assert_matches_sql(ltv_features, awkward_dir, models_sql.LTV_FEATURES)


def test_batched_champion_scoring_matches_spark_ml(spark, trained, monkeypatch):
    monkeypatch.setattr("lootlens.models.trees._PLAYERS_AT_ONCE", 20, raising=False)
    players = generate_random_players(
        clone_session(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    )
    scored_df = scoring.predict_with_champion(CHURN, players, trained)
    reference_df = scoring.predict(
        CHURN, CHURN.load(Registry(trained, CHURN.name).model_path()), players
    )
    assert get_query_plan(scored_df).count("log_odds(") == 1
    actual, expected = (
        dict(df.select("user_id", "prediction").collect())
        for df in (scored_df, reference_df)
    )
    assert actual == pytest.approx(expected, abs=1e-14)


def test_shap_lookup_has_bounded_memory_and_is_independent_of_batch_size():
    rng, forest = np.random.default_rng(3), []
    for _ in range(20):
        splits = [
            trees.Node(rng.integers(8), rng.integers(2), 2 * n + 1, 2 * n + 2, 0.0, 1.0)
            for n in range(3)
        ]
        forest.append(
            splits
            + [trees.Node(-1, None, -1, -1, rng.normal(), n + 1.0) for n in range(4)]
        )
    tables = trees.build_shap_tables(forest, 8)
    x = rng.choice([0.0, 1.0, 2.0], (8, 100_001))
    tracemalloc.start()
    values = trees.lookup_shap_values(tables, x)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2 * values.nbytes
    assert np.array_equal(
        values,
        np.hstack(
            [
                trees.lookup_shap_values(tables, batch)
                for batch in np.array_split(x, 99, axis=1)
            ]
        ),
    )
    outputs = sum(trees.tree_outputs(tree, x) for tree in forest)
    assert (
        np.abs(values.sum(axis=0) + trees.expected_output(forest) - outputs).max()
        < 1e-12
    )


def test_revenue_at_risk_aggregates_daily_totals_once(
    spark, awkward_dir, trained, monkeypatch
):
    training.train_candidates(
        replace(LTV, trees=2), generate_random_players(spark, LTV), trained, TODAY
    )
    args = spark, awkward_dir, DEFAULT_PERIOD, trained.root.uri
    aggregation_calls = record_calls(monkeypatch, features, "user_day_totals")
    ranked = models.revenue_at_risk(*args)
    assert len(aggregation_calls) == 1 and not ranked.isEmpty()
    assert_dataframes_equal(
        ranked,
        scoring.revenue_at_risk(models.score_churn(*args), models.score_ltv(*args)),
    )


def test_new_snapshot_is_written_once_with_scores(
    spark, awkward_dir, trained, monkeypatch
):
    exports = Exports(spark, awkward_dir)
    write_calls = record_calls(monkeypatch, UnpartitionedTable, "_write_part")
    stages = ["features", "score"]
    snapshot = model_refresh.refresh_models(
        exports, trained, Warehouse.scratch(spark), DEFAULT_PERIOD, stages
    )
    assert [table.folder.uri for table, _ in write_calls].count(
        trained[SNAPSHOT].folder.uri
    ) == 1
    assert_dataframes_equal(
        snapshot.select(trained.read(SNAPSHOT).columns), trained.read(SNAPSHOT)
    )
    scores = trained.read(CHURN_SCORES).select("user_id", "churn_risk_score")
    assert_dataframes_equal(
        snapshot.filter("scored").select(scores.columns).distinct(), scores
    )
    unscored_sql = (
        f"SELECT * EXCLUDE (churn_risk_score) FROM ({players_sql.USER_DAILY_SNAPSHOT})"
    )
    assert_matches_sql(
        snapshot.drop("churn_risk_score", "scored"), awkward_dir, unscored_sql
    )
