"""Feature engineering, training, scoring and explainability for the churn and lifetime value (LTV) models.

When ``store_dir`` is not set, queries in the same Spark application share a model store as long as the
input tables are unchanged, so scoring and explainability queries reuse the trained models.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from lootlens.models import (
    backtest,
    dataset,
    explain,
    forecast,
    metrics,
    scoring,
    training,
)
from lootlens.models.registry import Registry
from lootlens.models.tasks import CHURN, DEFAULT_CANDIDATE, LTV, Task
from lootlens.operators import features, risk
from lootlens.period import DEFAULT_PERIOD, Period
from lootlens.plans.model_refresh import write_features
from lootlens.queries.model_store import get_model_store
from lootlens.rules import CHURN_DAYS
from lootlens.runtime import run_concurrently
from lootlens.sources.exports import Exports, read_exports
from lootlens.sources.store import Store
from lootlens.sources.tables import CHURN_FEATURES, EVENTS, LTV_FEATURES, PURCHASES


def churn_features(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    store_dir: str | None = None,
) -> DataFrame:
    """Build the churn model's feature table and label, one row per player."""
    features_df = features.churn_features(
        *read_exports(spark, data_dir, EVENTS, PURCHASES), period.as_of
    )
    return Store(spark, store_dir).write(CHURN_FEATURES, features_df)


def ltv_features(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the LTV model's feature table and target, one row per player."""
    features_df = features.ltv_features(
        *read_exports(spark, data_dir, EVENTS, PURCHASES)
    )
    return Store(spark, store_dir).write(LTV_FEATURES, features_df)


def player_features_at_cutoff(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Build point-in-time features without join fan-out, holding out the last two weeks for labels."""
    events, purchases = read_exports(spark, data_dir, EVENTS, PURCHASES)
    return features.player_features_at_cutoff(
        events, purchases, period.last_day - timedelta(days=CHURN_DAYS)
    )


def churn_training_split(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return a stratified 80/20 split and class weights for players with complete features."""
    labels = features.churn_labels(*read_exports(spark, data_dir, EVENTS), period.as_of)
    return dataset.balanced_split(labels, CHURN.label)


def churn_score_metrics(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute ROC AUC and F1 for the provisional churn score, the baseline for trained models."""
    scores = features.provisional_scores(
        *read_exports(spark, data_dir, EVENTS), period.as_of
    )
    return metrics.classification_metrics(scores, "churn_risk_score", CHURN.label)


def churn_score_calibration(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Check calibration of the provisional churn score against the observed churn rate in each score bin."""
    return risk.score_calibration(
        features.provisional_scores(
            *read_exports(spark, data_dir, EVENTS), period.as_of
        )
    )


def ltv_baseline_champion(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    store_dir: str | None = None,
) -> DataFrame:
    """Evaluate two naive LTV baselines, log both runs and select the champion."""
    return training.compare_ltv_baselines(
        ltv_features(spark, data_dir), Store(spark, store_dir), period.as_of
    )


def train_churn_models(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    store_dir: str | None = None,
    task: Task = CHURN,
) -> DataFrame:
    """Train two churn classifiers, evaluate them on held-out players and register the champion."""
    store = get_model_store(spark, data_dir, period, store_dir, task)
    runs = training.train_candidates(
        task, churn_features(spark, data_dir, period), store, period.as_of
    )
    return training.runs_table(spark, runs, ["positive_weight", "auc", "f1"])


def train_ltv_models(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    store_dir: str | None = None,
    task: Task = LTV,
) -> DataFrame:
    """Train two LTV regressors, evaluate them on held-out payers and register the champion."""
    store = get_model_store(spark, data_dir, period, store_dir, task)
    runs = training.train_candidates(
        task, ltv_features(spark, data_dir), store, period.as_of
    )
    return training.runs_table(spark, runs, ["rmse", "mae", "baseline_rmse"])


def score_churn(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    store_dir: str | None = None,
    task: Task = CHURN,
) -> DataFrame:
    """Predict churn probability for each player with complete features using the saved champion model."""
    players, store = _prepare_churn_model(spark, data_dir, period, store_dir, task)
    return scoring.score_churn(players, store, task)


def score_ltv(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    store_dir: str | None = None,
    task: Task = LTV,
) -> DataFrame:
    """Predict LTV for each payer using the saved champion model."""
    payers = ltv_features(spark, data_dir)
    store = get_model_store(spark, data_dir, period, store_dir, task)
    training.train_if_missing(task, payers, store, period.as_of)
    return scoring.score_ltv(payers, store, task)


def revenue_at_risk(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    store_dir: str | None = None,
) -> DataFrame:
    """Rank payers by expected revenue loss from churn using the churn and LTV champion models."""
    players, payers = write_features(
        Exports(spark, data_dir), Store(spark), period.as_of
    )

    def score_task(
        task: Task,
        df: DataFrame,
        score_fn: Callable[[DataFrame, Store, Task], DataFrame],
    ) -> DataFrame:
        store = get_model_store(spark, data_dir, period, store_dir, task)
        training.train_if_missing(task, df, store, period.as_of)
        return score_fn(df, store, task)

    scoring_jobs = [
        (CHURN, players, scoring.score_churn),
        (LTV, payers, scoring.score_ltv),
    ]
    return scoring.revenue_at_risk(
        *run_concurrently(spark, lambda job: score_task(*job), scoring_jobs)
    )


def churn_shap_values(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    store_dir: str | None = None,
    task: Task = CHURN,
) -> DataFrame:
    """Compute per-feature SHAP values for each player's churn score."""
    players, store = _prepare_churn_model(spark, data_dir, period, store_dir, task)
    return explain.shap_values(task, Registry(store, task.name).model_path(), players)


def churn_shap_importance(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    store_dir: str | None = None,
    task: Task = CHURN,
) -> DataFrame:
    """Rank the churn model's features by their mean absolute SHAP value over all players."""
    return explain.shap_importance(
        churn_shap_values(spark, data_dir, period, store_dir, task)
    )


def churn_boosting_curve(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    store_dir: str | None = None,
    task: Task = CHURN,
) -> DataFrame:
    """Evaluate churn candidate 1 on held-out players at each boosting iteration to help tune the tree count."""
    players, store = _prepare_churn_model(spark, data_dir, period, store_dir, task)
    return explain.boosting_curve(
        task, Registry(store, task.name).model_path(DEFAULT_CANDIDATE), players
    )


def churn_backtest(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Backtest churn prediction by training on one two-week window and evaluating on the next."""
    events, purchases = read_exports(spark, data_dir, EVENTS, PURCHASES)
    return backtest.backtest_churn(
        events, purchases, period.last_day - timedelta(days=CHURN_DAYS)
    )


def future_spend_forecast(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Forecast each active player's spend in the last 30 days from prior history, and include the actuals."""
    events, purchases = read_exports(spark, data_dir, EVENTS, PURCHASES)
    return forecast.future_spend_forecast(
        events, purchases, period.last_day - timedelta(days=forecast.HORIZON_DAYS)
    )


def _prepare_churn_model(
    spark: SparkSession,
    data_dir: str,
    period: Period,
    store_dir: str | None,
    task: Task,
) -> tuple[DataFrame, Store]:
    """Return the churn features and model store, training a model if none exists and there is enough data."""
    players = churn_features(spark, data_dir, period)
    store = get_model_store(spark, data_dir, period, store_dir, task)
    training.train_if_missing(task, players, store, period.as_of)
    return players, store
