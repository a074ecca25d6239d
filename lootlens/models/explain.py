"""Classifier explainability: SHAP values, feature importance and per-round learning curves."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    desc,
    exp,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
)

from lootlens.models import trees as tree_math
from lootlens.models.dataset import training_split, filter_valid_rows
from lootlens.models.metrics import classification_metrics
from lootlens.models.saved_trees import broadcast_trees, read_trees
from lootlens.models.scoring import predict
from lootlens.models.tasks import Task
from lootlens.runtime import checkpointed

SHAP_SCHEMA = (
    "user_id STRING, feature STRING, feature_value DOUBLE, shap_value DOUBLE, base_value DOUBLE, "
    "probability DOUBLE"
)
CURVE_SCHEMA = (
    "boosting_round BIGINT, train_size BIGINT, test_size BIGINT, train_log_loss DOUBLE, test_auc DOUBLE, "
    "is_best BOOLEAN"
)

_MIN_ROWS_PER_TASK = 1_000
_MAX_ROWS_PER_TASK = 200_000


def shap_values(task: Task, model_path: str | None, features: DataFrame) -> DataFrame:
    """Return the SHAP value, in log-odds, of each valid player and feature. The result is empty without a model.

    ``base_value`` plus the sum of a player's SHAP values equals the log-odds of their ``probability``.
    """
    spark = features.sparkSession
    if model_path is None:
        return spark.createDataFrame([], SHAP_SCHEMA)
    trees = read_trees(spark, model_path)
    players = _repartition_across_cores(
        predict(task, task.load(model_path), filter_valid_rows(task, features))
    )
    shap_tables = spark.sparkContext.broadcast(
        tree_math.build_shap_tables(trees, len(task.features))
    )
    shap = _apply_feature_udf(
        task, lambda x: tree_math.lookup_shap_values(shap_tables.value, x), in_bulk=True
    )
    shap_df = players.withColumn("shap", shap)
    contributions = [
        struct(
            lit(name).alias("feature"),
            col(name).cast("double").alias("feature_value"),
            col("shap")[index].alias("shap_value"),
        )
        for index, name in enumerate(task.features)
    ]
    return shap_df.select(
        "user_id",
        inline(array(*contributions)),
        lit(tree_math.expected_output(trees)).alias("base_value"),
        col("prediction").alias("probability"),
    )


def shap_importance(contributions: DataFrame) -> DataFrame:
    """Rank the features in the output of :func:`shap_values` by mean absolute SHAP value."""
    importances = contributions.groupBy("feature").agg(
        avg(F.abs("shap_value")).alias("importance"),
        count("*").alias("users_explained"),
    )
    rank = row_number().over(Window.orderBy(desc("importance"), "feature")).cast("long")
    return importances.select(
        "feature", "importance", rank.alias("importance_rank"), "users_explained"
    )


def boosting_curve(
    task: Task, model_path: str | None, features: DataFrame
) -> DataFrame:
    """Return the training loss and holdout AUC after each boosting round of a model fitted on ``features``.

    ``is_best`` marks the earliest round with the highest AUC. The result is empty without a model.
    """
    spark = features.sparkSession
    if model_path is None:
        return spark.createDataFrame([], CURVE_SCHEMA)

    get_trees = broadcast_trees(spark, model_path)

    def sum_batch_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = get_trees()
        for batch in batches:
            labels, weights, *x = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            round_losses = enumerate(
                tree_math.staged_losses(forest, np.stack(x), labels, weights)
            )
            totals = {"players": len(batch), "weight": weights.sum()}
            yield pa.RecordBatch.from_pylist(
                [{"tree": tree, "loss": loss, **totals} for tree, loss in round_losses]
            )

    players = checkpointed(training_split(task, features))
    train_df, test_df = (
        _repartition_across_cores(players.filter(col("split") == split))
        for split in ("train", "test")
    )
    # Loss is additive, so pre-aggregate each batch to one row per tree. Only exact AUC needs a row per player and tree.
    losses = (
        train_df.select(
            *(
                col(name).cast("double")
                for name in (task.label, "weight", *task.features)
            )
        )
        .mapInArrow(
            sum_batch_losses, "tree BIGINT, loss DOUBLE, players BIGINT, weight DOUBLE"
        )
        .groupBy("tree")
        .agg(
            F.sum("players").alias("train_size"),
            (F.sum("loss") / F.sum("weight")).alias("loss"),
        )
    )
    staged_log_odds = _apply_feature_udf(
        task, lambda x: np.stack([*tree_math.staged_outputs(get_trees(), x)])
    )
    staged_df = test_df.select(
        task.label, posexplode(staged_log_odds).alias("tree", "log_odds")
    )
    test_scores = staged_df.withColumn("probability", 1 / (1 + exp(-col("log_odds"))))
    return (
        losses.join(
            classification_metrics(
                test_scores, "probability", task.label, per=["tree"]
            ),
            "tree",
        )
        .select(
            (col("tree") + 1).cast("long").alias("boosting_round"),
            "train_size",
            col("user_count").alias("test_size"),
            col("loss").alias("train_log_loss"),
            col("auc").alias("test_auc"),
            (row_number().over(Window.orderBy(desc("auc"), "tree")) == 1).alias(
                "is_best"
            ),
        )
        .orderBy("boosting_round")
    )


def _repartition_across_cores(players: DataFrame) -> DataFrame:
    """Repartition players across all cores for expensive per-row work. Results do not depend on the partitioning."""
    row_count = players.count()
    cores = players.sparkSession.sparkContext.defaultParallelism
    partition_count = max(
        min(cores, row_count // _MIN_ROWS_PER_TASK), row_count // _MAX_ROWS_PER_TASK + 1
    )
    return players.repartition(partition_count, "user_id")


def _apply_feature_udf(
    task: Task, batch_fn: Callable[[np.ndarray], np.ndarray], in_bulk: bool = False
) -> Column:
    """Apply ``batch_fn`` to Arrow batches of features to get an array per row. ``in_bulk`` coalesces batches first."""

    @arrow_udf("array<double>")
    def transform_batches(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        for x in (
            tree_math.coalesce_batches(batches) if in_bulk else map(np.stack, batches)
        ):
            result = batch_fn(x)
            yield pa.FixedSizeListArray.from_arrays(result.T.ravel(), len(result)).cast(
                pa.list_(pa.float64())
            )

    return transform_batches(*(col(name).cast("double") for name in task.features))
