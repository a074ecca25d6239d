"""Batch scoring of players with trained models."""

import logging
from datetime import date

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit

from lootlens.models.dataset import filter_valid_rows, with_vectors
from lootlens.models.registry import Registry
from lootlens.models.saved_trees import probability
from lootlens.models.tasks import CHURN, LTV, Model, Task
from lootlens.operators.ordered import with_rank
from lootlens.operators.risk import SCORE, SCORE_PLACES, risk_level
from lootlens.runtime import checkpointed
from lootlens.sources.store import Store

log = logging.getLogger(__name__)


def predict(task: Task, model: Model, df: DataFrame) -> DataFrame:
    """Add ``prediction``: the probability of the positive class, or the predicted value."""
    predictions = model.transform(with_vectors(task, df))
    value = vector_to_array("probability")[1] if task.classifies else col("prediction")
    return predictions.select(*df.columns, value.alias("prediction"))


def predict_saved(task: Task, model_path: str, df: DataFrame) -> DataFrame:
    """Score valid rows with a saved model, as in :func:`predict`.

    Spark ML traverses each tree row by row. Classifiers score all players, so they use vectorized inference instead.
    """
    if task.classifies:
        return df.withColumn(
            "prediction", probability(df.sparkSession, task, model_path)
        )
    return predict(task, task.load(model_path), df)


def predict_with_champion(
    task: Task, features: DataFrame, store: Store, as_of: date = date.max
) -> DataFrame:
    """Score valid rows with the champion as of a date. Log a warning and return no rows if there is none."""
    valid_df = filter_valid_rows(task, features)
    registry = Registry(store, task.name)
    version = registry.current_version(as_of)
    if version is None:
        log.warning("Not scoring: %s holds no %s model", store.root, task.name)
        return valid_df.limit(0).withColumn("prediction", lit(None).cast("double"))
    return predict_saved(task, registry.model_path(version=version), valid_df)


def score_churn(
    features: DataFrame, store: Store, task: Task = CHURN, as_of: date = date.max
) -> DataFrame:
    """Return each player's churn probability (rounded to four decimals), risk level and true label."""
    scored = predict_with_champion(task, features, store, as_of).withColumn(
        SCORE, F.round("prediction", SCORE_PLACES)
    )
    return scored.select("user_id", SCORE, risk_level(), task.label)


def score_ltv(features: DataFrame, store: Store, task: Task = LTV) -> DataFrame:
    """Return each payer's actual and predicted LTV."""
    predictions = predict_with_champion(task, features, store)
    return predictions.select(
        "user_id", task.label, col("prediction").alias("predicted_ltv")
    )


def revenue_at_risk(churn_scores: DataFrame, ltv_scores: DataFrame) -> DataFrame:
    """Rank payers with both scores by churn probability times predicted LTV (floored at 0)."""
    at_risk = col(SCORE) * greatest("predicted_ltv", lit(0.0))
    payers = checkpointed(
        churn_scores.join(ltv_scores, "user_id").withColumn("revenue_at_risk", at_risk)
    )
    return with_rank(payers, [desc("revenue_at_risk"), "user_id"], "risk_rank")
