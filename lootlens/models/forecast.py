"""Forecast each active player's spend for the next month with a model trained on the previous month."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from lootlens.models.scoring import predict
from lootlens.models.tasks import Task
from lootlens.models.training import fit
from lootlens.operators.features import RECENT_WINDOWS, player_features_at_cutoff
from lootlens.runtime import checkpointed

HORIZON_DAYS = 30

# A few players account for most monthly revenue, so the model is small and uses candidate 2's large leaf size.
FUTURE_SPEND = Task(
    "future_spend",
    features=(
        "total_spent",
        "purchase_count",
        "spend_per_day",
        "payments_per_day",
        "days_since_payment",
        "idle_days",
        "tenure_days",
        *(
            f"{measure}_{days}d"
            for measure in ("active_days", "payments", "spend")
            for days in RECENT_WINDOWS
        ),
    ),
    label="future_spend",
    classifies=False,
    depth=3,
    trees=30,
    learning_rate=0.1,
)
_CANDIDATE = 2
_NEVER_PAID_DAYS = 100_000


def future_spend_forecast(
    events: DataFrame, purchases: DataFrame, cutoff: date, task: Task = FUTURE_SPEND
) -> DataFrame:
    """Return actual and predicted spend in the 30 days after ``cutoff`` for players active in the 30 days up to it.

    The training cutoff is 30 days earlier, so no data after ``cutoff`` leaks into the predictions. Predictions are
    clipped at 0, and default to 0 if the training set is empty.
    """

    def build_dataset(as_of: date) -> DataFrame:
        players = player_features_at_cutoff(
            events, purchases, as_of, HORIZON_DAYS, trends=True
        )
        # Smooth with an extra week so that a new player's first payment does not inflate their daily rates.
        smoothed_tenure = col("tenure_days") + 7
        rates = {
            "spend_per_day": col("total_spent") / smoothed_tenure,
            "payments_per_day": col("purchase_count") / smoothed_tenure,
        }
        active_players = players.filter(col("idle_days") < HORIZON_DAYS).withColumns(
            {**rates, "weight": lit(1.0)}
        )
        return active_players.fillna({"days_since_payment": _NEVER_PAID_DAYS}).fillna(0)

    train_df = checkpointed(build_dataset(cutoff - timedelta(days=HORIZON_DAYS)))
    if train_size := train_df.count():
        scored = predict(
            task, fit(task, _CANDIDATE, train_df, train_size), build_dataset(cutoff)
        )
    else:
        scored = build_dataset(cutoff).withColumn("prediction", lit(0.0))
    return scored.select(
        "user_id", task.label, greatest("prediction", lit(0.0)).alias("predicted_spend")
    )
