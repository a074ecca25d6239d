"""Measure feature drift relative to the champion models' training data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lag,
    lit,
    log,
    sequence,
    size,
    when,
)

from lootlens.functions.numbers import zero_if_null, total, integer_divide
from lootlens.models.dataset import filter_valid_rows
from lootlens.models.registry import ZONE, Registry, version_table
from lootlens.models.tasks import Task
from lootlens.operators.frames import union_by_name
from lootlens.operators.ordered import RunningSum, with_running_sums, with_range_ids
from lootlens.sources.store import Store
from lootlens.sources.tables import Table

BINS = 10
STALE_PSI = 0.2

_DECIMAL_PLACES = 6
_MIN_BIN_FRACTION = 1e-4
_FEATURE_KEY = ["experiment", "feature"]


def baseline_table(task: Task, version: str | None = None) -> Table:
    """Define the training baseline table: upper edge, player count and feature mean per feature and decile bin.

    Each model ``version`` has its own table. The unversioned table is the fallback when the current model has none.
    """
    schema = "experiment STRING, feature STRING, bin INT, edge DOUBLE, players BIGINT, mean DOUBLE"
    if version is None:
        return Table(f"{task.name}_feature_baseline", ZONE, schema)
    return version_table(task.name, version, "feature_baseline", schema)


def load_current_baseline(task: Task, store: Store) -> DataFrame:
    """Load the training feature baseline of the task's current champion."""
    versioned_table = baseline_table(task, Registry(store, task.name).current_version())
    return store.read(
        versioned_table if store.exists(versioned_table) else baseline_table(task)
    )


def save_baseline(
    task: Task, features: DataFrame, store: Store, version: str | None = None
) -> None:
    """Save the exact deciles of the task's training features, so they remain available without the feature table."""
    histogram = (
        _unpivot_features(task, features)
        .groupBy(*_FEATURE_KEY, "value")
        .agg(count("*").alias("tied"))
    )
    histogram = with_range_ids(histogram, ["feature", "value"], "range")
    cumulative_count = col("through")
    value_count = col("tied")
    # Small enough to broadcast: one row per feature.
    totals = histogram.groupBy("feature").agg(
        F.sum(value_count).alias("size"),
        (F.sum(value_count * col("value")) / F.sum(value_count)).alias("mean"),
    )
    bins_ending_at_value = F.filter(
        sequence(lit(0), lit(BINS - 1)),
        lambda bin: integer_divide((bin + 1) * col("size") + BINS - 1, BINS).between(
            cumulative_count - value_count + 1, cumulative_count
        ),
    )
    edges = (
        with_running_sums(
            histogram,
            ["feature", "range"],
            ["value"],
            {"through": RunningSum(value_count, per=["feature"])},
        )
        .join(broadcast(totals), "feature")
        .withColumn("bin", explode(bins_ending_at_value))
        .withColumn(
            "players",
            cumulative_count
            - lag(cumulative_count, 1, 0).over(
                Window.partitionBy("feature").orderBy("bin")
            ),
        )
    )
    store[baseline_table(task, version)].replace(
        edges.withColumnRenamed("value", "edge")
    )


def compute_feature_drift(
    features_by_task: Mapping[Task, DataFrame], store: Store
) -> DataFrame:
    """Return each feature's baseline and current player count and mean, and its population stability index ``psi``.

    PSI is null if either dataset is empty. A model is stale once any of its features reaches ``STALE_PSI``.
    """
    baseline = union_by_name(
        *(load_current_baseline(task, store) for task in features_by_task)
    )
    edges = (
        baseline.filter(col("bin") < BINS - 1)
        .groupBy(*_FEATURE_KEY)
        .agg(collect_list("edge").alias("edges"))
    )
    current = (
        union_by_name(
            *(
                _unpivot_features(task, features)
                for task, features in features_by_task.items()
            )
        )
        # Small enough to broadcast: one row per feature.
        .join(broadcast(edges), _FEATURE_KEY, "left")
        .groupBy(
            *_FEATURE_KEY,
            size(F.filter("edges", lambda edge: edge < col("value"))).alias("bin"),
        )
        .agg(count("*").alias("players_now"), F.sum("value").alias("sum_now"))
    )
    expected = _bin_fraction("players")
    actual = _bin_fraction("players_now")
    bins = baseline.join(current, [*_FEATURE_KEY, "bin"], "full").withColumn(
        "shift", (actual - expected) * log(actual / expected)
    )
    feature_keys = [
        (task.experiment, name) for task in features_by_task for name in task.features
    ]
    is_stale = F.max(coalesce(col("psi") >= STALE_PSI, lit(False))).over(
        Window.partitionBy("experiment")
    )
    return (
        union_by_name(store.spark.createDataFrame(feature_keys, _FEATURE_KEY), bins)
        .groupBy(*_FEATURE_KEY)
        .agg(
            total("players").alias("baseline_users"),
            total("players_now").alias("current_users"),
            F.max("mean").alias("baseline_mean"),
            (F.sum("sum_now") / F.sum("players_now")).alias("current_mean"),
            F.sum("shift").alias("psi"),
        )
        .withColumn("model_stale", is_stale)
    )


def _unpivot_features(task: Task, features: DataFrame) -> DataFrame:
    rounded_cols = (
        F.round(col(name).cast("double"), _DECIMAL_PLACES).alias(name)
        for name in task.features
    )
    players = filter_valid_rows(task, features).select(
        lit(task.experiment).alias("experiment"), *rounded_cols
    )
    return players.unpivot("experiment", list(task.features), "feature", "value")


def _bin_fraction(count_col: str) -> Column:
    total_count = F.sum(count_col).over(Window.partitionBy(*_FEATURE_KEY))
    return when(
        total_count > 0,
        greatest(zero_if_null(count_col) / total_count, lit(_MIN_BIN_FRACTION)),
    )
