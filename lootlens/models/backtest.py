"""Out-of-time backtest of churn prediction.

The weekly model's feature window overlaps its label window, so target leakage inflates its holdout AUC.
Here a model is trained on one period and evaluated on the next, with no overlap between the two windows.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lootlens.models.scoring import predict
from lootlens.models.tasks import Task
from lootlens.models.training import fit
from lootlens.operators.features import RECENT_WINDOWS, player_features_at_cutoff
from lootlens.rules import CHURN_DAYS
from lootlens.runtime import checkpointed

# Two weeks of labels are noisy, so this model is smaller than the weekly one and uses candidate 2's large leaf size.
FORWARD_CHURN = Task(
    "forward_churn",
    features=(
        "max_level",
        "total_playtime",
        "total_gacha",
        "total_spent",
        "purchase_count",
        "active_days",
        "idle_days",
        "tenure_days",
        *(
            f"{measure}_{days}d"
            for measure in ("active_days", "playtime")
            for days in RECENT_WINDOWS
        ),
    ),
    label="is_churned",
    classifies=True,
    depth=3,
    trees=40,
    learning_rate=0.1,
)
_CANDIDATE = 2
_DEFAULT_PROBABILITY = 0.5


def backtest_churn(
    events: DataFrame, purchases: DataFrame, cutoff: date, task: Task = FORWARD_CHURN
) -> DataFrame:
    """Return the churn probability and actual label of each player active in the two weeks up to ``cutoff``.

    The training cutoff is two weeks earlier. If the training set is empty, every probability defaults to 0.5.
    """

    def build_dataset(as_of: date) -> DataFrame:
        players = player_features_at_cutoff(events, purchases, as_of, trends=True)
        return (
            players.filter(col("idle_days") < CHURN_DAYS)
            .fillna(0)
            .withColumn("weight", lit(1.0))
        )

    train_df = checkpointed(build_dataset(cutoff - timedelta(days=CHURN_DAYS)))
    if train_size := train_df.count():
        scored = predict(
            task, fit(task, _CANDIDATE, train_df, train_size), build_dataset(cutoff)
        )
    else:
        scored = build_dataset(cutoff).withColumn(
            "prediction", lit(_DEFAULT_PROBABILITY)
        )
    return scored.select(
        "user_id", task.label, col("prediction").alias("churn_probability")
    )
