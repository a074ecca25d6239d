"""Train a task's candidate models and evaluate them on a holdout set."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, least, lit, when

from lootlens.models.boosting import fit_boosted_trees
from lootlens.models.dataset import training_split, filter_valid_rows, with_vectors
from lootlens.models.drift import save_baseline
from lootlens.models.metrics import classification_metrics, regression_metrics, rmse
from lootlens.models.registry import Registry, Run, select_champion
from lootlens.models.scoring import predict
from lootlens.models.tasks import CANDIDATES, LTV, PLAYERS_PER_PARTITION, Model, Task
from lootlens.runtime import checkpointed, run_concurrently
from lootlens.sources.store import Store

log = logging.getLogger(__name__)

# Minimum number of players (per class) needed for a 20% test split.
MIN_PLAYERS = 5
# Approximate cost of binning one feature for block-wise boosting, measured in tree levels grown.
LEVELS_PER_BINNING = 20


class TrainingResult(NamedTuple):
    """The registry version and candidate runs for one run date."""

    version: str
    runs: list[Run]


def fit(task: Task, candidate: int, rows: DataFrame, row_count: int) -> Model:
    """Fit one candidate on weighted rows. Partitioning and row order depend only on the task and the data.

    Use Spark ML's built-in trainer for small datasets or ensembles, and block-wise boosting otherwise.
    """
    train_df = rows.repartition(
        task.partitions_for(row_count), "user_id"
    ).sortWithinPartitions("user_id")
    if (
        row_count >= PLAYERS_PER_PARTITION
        and task.trees * task.depth > LEVELS_PER_BINNING * len(task.features)
    ):
        return fit_boosted_trees(
            task,
            candidate,
            checkpointed(train_df.select(*task.features, task.label, "weight")),
        )
    vectors = with_vectors(task, train_df).select("features", task.label, "weight")
    return task.estimator(candidate).fit(checkpointed(vectors))


def train_candidates(
    task: Task,
    features: DataFrame,
    store: Store,
    run_date: date,
    on_trial: bool = False,
) -> list[Run]:
    """Fit all candidates on one split, save them, and record their runs and the champion under ``run_date``.

    The new version also stores the feature drift baseline. With ``on_trial``, it does not become current yet.
    If there are too few players, skip training and return an empty list.
    """
    results = train_weeks(task, {run_date: features}, store, on_trial)
    return results[run_date].runs if results else []


def train_weeks(
    task: Task, weeks: Mapping[date, DataFrame], store: Store, on_trial: bool = False
) -> dict[date, TrainingResult]:
    """Train on each run date's features as in :func:`train_candidates`, skipping dates with too few players.

    Boosting runs many short sequential jobs that leave most cores idle, so all dates are trained concurrently.
    Versions are numbered and recorded in date order.
    """

    def prepare_split(run_date: date) -> tuple[DataFrame, Row]:
        players = checkpointed(training_split(task, weeks[run_date]))
        return players, _compute_split_stats(task, players)

    registry = Registry(store, task.name)
    run_dates = sorted(weeks)
    versions = {}
    splits = dict(
        zip(run_dates, run_concurrently(store.spark, prepare_split, run_dates))
    )
    for run_date, (_, stats) in splits.items():
        if stats.smallest_class < MIN_PLAYERS or not stats.train_size:
            log.warning("Not training %s models: there are too few players", task.name)
        else:
            versions[run_date] = registry.new_version(run_date, on_trial)

    def train(run_date: date) -> TrainingResult:
        return _train_version(task, *splits[run_date], store, versions[run_date])

    results = dict(zip(versions, run_concurrently(store.spark, train, versions)))
    for run_date, (version, runs) in results.items():
        registry.record(version, runs, run_date)
    return results


def train_if_missing(
    task: Task, features: DataFrame, store: Store, run_date: date
) -> None:
    """Train the task's candidates if the registry has no current model for it."""
    if Registry(store, task.name).model_path() is None:
        train_candidates(task, features, store, run_date)


def compare_ltv_baselines(
    features: DataFrame, store: Store, run_date: date
) -> DataFrame:
    """Evaluate and record two naive LTV baselines that a trained model should outperform.

    Candidate 1 predicts the mean LTV of all payers, and candidate 2 each payer's own mean payment.
    """
    payers = filter_valid_rows(LTV, features)
    baselines = {
        1: ("mean of all payers", payers.agg(avg(LTV.label)).scalar()),
        2: ("own mean payment", col("avg_purchase_amount")),
    }
    runs = []
    for candidate, (strategy, prediction) in baselines.items():
        result = regression_metrics(
            payers.withColumn("prediction", prediction), "prediction", LTV.label
        ).first()
        if result.user_count:
            metrics = {"rmse": result.rmse, "mae": result.mae}
            runs.append(
                Run(
                    candidate,
                    result.user_count,
                    result.user_count,
                    {"predicts": strategy},
                    metrics,
                )
            )
    champion = None
    if runs:
        registry = Registry(store, f"{LTV.name}_baselines")
        version = registry.new_version()
        registry.record(version, runs, run_date)
        champion = registry.champion(version)
    comparison = runs_table(store.spark, runs, ["rmse", "mae"], champion)
    return comparison.drop("train_size").withColumnRenamed("test_size", "user_count")


def runs_table(
    spark: SparkSession,
    runs: Sequence[Run],
    figures: Sequence[str],
    champion: int | None = None,
) -> DataFrame:
    """Return one row per run, with a column for each parameter or metric named in ``figures``."""
    if runs and champion is None:
        champion = select_champion(runs)
    rows = []
    for run in runs:
        values = {**run.parameters, **run.metrics}
        sizes = run.train_size, run.test_size
        rows.append(
            (
                run.candidate,
                *sizes,
                *(values[name] for name in figures),
                run.candidate == champion,
            )
        )
    fields_ddl = ", ".join(f"{name} DOUBLE" for name in figures)
    return spark.createDataFrame(
        rows,
        f"candidate BIGINT, train_size BIGINT, test_size BIGINT, {fields_ddl}, is_champion BOOLEAN",
    )


def _train_version(
    task: Task, players: DataFrame, stats: Row, store: Store, version: str
) -> TrainingResult:
    registry = Registry(store, task.name)
    save_baseline(task, players, store, version)

    def train(candidate: int) -> Run:
        model = fit(
            task, candidate, players.filter(col("split") == "train"), stats.train_size
        )
        registry.save_model(version, candidate, model)
        predictions = predict(task, model, players.filter(col("split") == "test"))
        data_params = {
            "partitions": task.partitions_for(stats.train_size),
            "stable_hold_out": task.stable_hold_out,
        }
        parameters = task.parameters(candidate) | data_params
        if task.classifies:
            parameters["positive_weight"] = stats.positive_weight
            metrics = classification_metrics(
                predictions, "prediction", task.label
            ).select("auc", "f1")
        else:
            baseline = rmse(lit(stats.train_mean), col(task.label)).alias(
                "baseline_rmse"
            )
            metrics = regression_metrics(
                predictions, "prediction", task.label, baseline
            ).drop("user_count")
        return Run(
            candidate,
            stats.train_size,
            stats.test_size,
            parameters,
            metrics.first().asDict(),
        )

    return TrainingResult(version, run_concurrently(store.spark, train, CANDIDATES))


def _compute_split_stats(task: Task, players: DataFrame) -> Row:
    is_train = col("split") == "train"
    is_positive = col(task.label) == 1
    min_class_size = (
        least(count_if(is_positive), count_if(~is_positive))
        if task.classifies
        else count("*")
    )
    return players.agg(
        count_if(is_train).alias("train_size"),
        count_if(~is_train).alias("test_size"),
        min_class_size.alias("smallest_class"),
        F.max(when(is_positive, col("weight"))).alias("positive_weight"),
        avg(when(is_train, col(task.label))).alias("train_mean"),
    ).first()
