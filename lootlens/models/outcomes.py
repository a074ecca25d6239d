"""Evaluate served churn scores against observed player outcomes.

A model's holdout AUC is measured on its training period. This module measures its performance in production.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    lit,
    sort_array,
    try_divide,
)

from lootlens.functions.numbers import to_minor_units
from lootlens.models.metrics import classification_metrics
from lootlens.operators.risk import SCORE, SCORE_PLACES
from lootlens.rules import CHURN_DAYS, HIGH_RISK
from lootlens.runtime import checkpointed

# A scoring run is identified by its model version and scoring date.
SCORING_KEY = ("version", "scored_on")


def label_scores_with_outcomes(
    scores: DataFrame, events: DataFrame, as_of: date, horizon_days: int = CHURN_DAYS
) -> DataFrame:
    """Return the ``scores`` whose outcome is known by ``as_of``, with a ``churned`` label of 1 or 0.

    A player has churned if they have no activity in the ``horizon_days`` starting at ``scored_on``, so more recent
    scores are excluded. So are null scores, and players who had already churned in the preceding ``horizon_days``.

    Only events around the scoring dates are read. They are aggregated to one row per player and scoring date before
    the join, so the guest account does not cause skew.
    """
    horizon = timedelta(horizon_days)
    matured_scores = scores.filter(col("scored_on") <= as_of - horizon).dropna(
        subset=SCORE
    )
    (scoring_dates,) = matured_scores.agg(sort_array(collect_set("scored_on"))).first()
    first_date = min(scoring_dates, default=as_of)
    last_date = max(scoring_dates, default=as_of)
    event_date = col("event_date")
    dates_in_window = F.filter(
        lit(scoring_dates).cast("array<date>"),
        lambda day: datediff(event_date, day).between(-horizon_days, horizon_days - 1),
    )
    labels = (
        events.filter(
            (event_date >= first_date - horizon) & (event_date < last_date + horizon)
        )
        .select("user_id", event_date, explode(dates_in_window).alias("scored_on"))
        .groupBy("user_id", "scored_on")
        .agg(
            F.min(event_date).alias("first_seen"), F.max(event_date).alias("last_seen")
        )
        .filter(col("first_seen") < col("scored_on"))
        .select(
            "user_id",
            "scored_on",
            (col("last_seen") < col("scored_on")).cast("long").alias("churned"),
        )
    )
    return matured_scores.join(labels, ["user_id", "scored_on"]).select(
        *scores.columns, "churned"
    )


def outcome_report(outcomes: DataFrame) -> DataFrame:
    """Compute calibration and discrimination metrics per scoring run from :func:`label_scores_with_outcomes` output.

    ``mean_score`` should be close to ``churn_rate``. ``auc`` is exact, and null if only one class is present. ``brier``
    is the scores' mean squared error, and ``brier_skill`` its relative improvement over always predicting the churn
    rate. ``high_risk_precision`` and ``high_risk_recall`` treat the ``high_risk`` players as predicted positives.
    """
    outcomes = checkpointed(outcomes.select(*SCORING_KEY, SCORE, "churned"))
    scale = 10**SCORE_PLACES
    scaled_score = to_minor_units(SCORE, scale)
    is_high_risk = col(SCORE) >= HIGH_RISK
    player_count = count("*")
    churned_count = F.sum("churned")
    error = scaled_score - scale * col("churned")
    true_positives = count_if(is_high_risk & (col("churned") == 1))
    churn_rate = churned_count / player_count
    brier = F.sum(error * error) / player_count / scale**2
    metrics_df = outcomes.groupBy(*SCORING_KEY).agg(
        player_count.alias("players"),
        churned_count.alias("churned"),
        churn_rate.alias("churn_rate"),
        (F.sum(scaled_score) / player_count / scale).alias("mean_score"),
        brier.alias("brier"),
        (1 - try_divide(brier, churn_rate * (1 - churn_rate))).alias("brier_skill"),
        count_if(is_high_risk).alias("high_risk"),
        try_divide(true_positives, count_if(is_high_risk)).alias("high_risk_precision"),
        try_divide(true_positives, churned_count).alias("high_risk_recall"),
    )
    auc_df = classification_metrics(outcomes, SCORE, "churned", SCORING_KEY).select(
        *SCORING_KEY, "auc"
    )
    return metrics_df.join(auc_df, list(SCORING_KEY))
