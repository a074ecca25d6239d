"""Check that block-wise gradient boosting produces the same models as Spark ML. All player data is synthetic."""

from dataclasses import replace

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    exp,
    floor,
    greatest,
    lit,
    rand,
    randn,
    when,
)

from lootlens.models import scoring, training
from lootlens.models.dataset import with_vectors
from lootlens.models.tasks import CHURN, LTV, PLAYERS_PER_PARTITION
from lootlens.runtime import checkpointed


@pytest.fixture(autouse=True)
def few_trees_suffice(monkeypatch):
    monkeypatch.setattr("lootlens.models.training.LEVELS_PER_BINNING", 0, raising=False)


def random_players(spark, task, count):
    discrete_col, skewed_col, constant_col, sparse_col, *normal_cols = task.features
    features = {
        discrete_col: floor(rand(1001) * 12),
        skewed_col: exp(3 * randn(2002)),
        constant_col: lit(7),
    }
    features[sparse_col] = greatest(randn(3003), lit(0.0))
    features |= {name: randn(4004 + 100 * i) for i, name in enumerate(normal_cols)}
    signal = col(discrete_col) / 12 + col(normal_cols[0]) / 3 + 2 * randn(9009)
    players = spark.range(count, numPartitions=2).select(
        concat(lit("U"), "id").alias("user_id")
    )
    label = (signal > 1).cast("long") if task.classifies else signal
    labelled_df = players.withColumns(features).withColumn(task.label, label)
    return checkpointed(
        labelled_df.withColumn("weight", when(col(task.label) == 1, 1.7).otherwise(1.0))
    )


def fit_spark_ml_model(task, candidate, players):
    partitioned_df = players.repartition(
        task.partitions_for(players.count()), "user_id"
    ).sortWithinPartitions("user_id")
    return task.estimator(candidate).fit(
        checkpointed(with_vectors(task, partitioned_df))
    )


def assert_same_model(task, actual, expected, players):
    assert (actual.treeWeights, actual.totalNumNodes) == (
        expected.treeWeights,
        expected.totalNumNodes,
    )
    assert all(
        actual.getOrDefault(name) == expected.getOrDefault(name)
        for name in task.parameters(1)
    )
    assert actual.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray(), abs=1e-9
    )
    predictions = scoring.predict(
        task,
        actual,
        scoring.predict(task, expected, players).withColumnRenamed("prediction", "due"),
    )
    assert (
        predictions.agg(F.max(F.abs(col("prediction") - col("due")))).first()[0] < 1e-9
    )


def test_large_dataset_matches_spark_ml_without_row_wise_training(spark, monkeypatch):
    task = replace(CHURN, trees=2)
    count = PLAYERS_PER_PARTITION
    depths = []
    original_fit = GBTClassifier.fit
    players = random_players(spark, task, count)
    expected = fit_spark_ml_model(task, 2, players)
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda self, df: depths.append(self.getMaxDepth()) or original_fit(self, df),
    )
    assert_same_model(task, training.fit(task, 2, players, count), expected, players)
    assert not any(depths)


@pytest.mark.parametrize("kind", [CHURN, LTV], ids=lambda task: task.name)
def test_subsamples_and_predictions_are_preserved_across_updates_and_checkpoints(
    spark, kind, monkeypatch
):
    monkeypatch.setattr("lootlens.models.training.PLAYERS_PER_PARTITION", 1)
    monkeypatch.setattr("lootlens.models.boosting._TREES_PER_UPDATE", 2)
    monkeypatch.setattr("lootlens.models.boosting._TREES_PER_CHECKPOINT", 4)
    task = replace(kind, trees=6, depth=3, partitions=5)
    count = 30_000
    players = random_players(spark, task, count)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    actual = training.fit(task, 1, players, count)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
    assert_same_model(task, actual, fit_spark_ml_model(task, 1, players), players)
