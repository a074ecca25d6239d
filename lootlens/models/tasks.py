"""Prediction task definitions: labels, features and candidate hyperparameters."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor

from lootlens.rules import SEED

Estimator = GBTClassifier | GBTRegressor
Model = GBTClassificationModel | GBTRegressionModel

# Candidate 1 limits overfitting with row subsampling, candidate 2 with a minimum leaf size.
CANDIDATES: Mapping[int, Mapping[str, Any]] = {
    1: {"subsamplingRate": 0.8, "minInstancesPerNode": 1},
    2: {"subsamplingRate": 1.0, "minInstancesPerNode": 20},
}
DEFAULT_CANDIDATE = 1
PLAYERS_PER_PARTITION = 100_000


@dataclass(frozen=True)
class Task:
    """A prediction task: classification of a 0/1 label if ``classifies``, otherwise regression on a positive label.

    Spark ML samples rows per partition, so ``partitions`` affects the model like the seed does and is saved
    with each run. It defaults to one per ``PLAYERS_PER_PARTITION`` players and never depends on the cluster.

    ``stable_hold_out`` holds out the same players every week so that models can be compared across weeks.
    """

    name: str
    features: tuple[str, ...]
    label: str
    classifies: bool
    depth: int
    trees: int = 300
    learning_rate: float = 0.05
    partitions: int | None = None
    stable_hold_out: bool = False

    @property
    def experiment(self) -> str:
        """The experiment name used in reports."""
        return f"{self.name}_prediction"

    def partitions_for(self, player_count: int) -> int:
        return self.partitions or player_count // PLAYERS_PER_PARTITION + 1

    def parameters(self, candidate: int) -> dict[str, Any]:
        """Return a candidate's hyperparameters, keyed by Spark ML parameter name."""
        return {
            "maxIter": self.trees,
            "maxDepth": self.depth,
            "stepSize": self.learning_rate,
            "featureSubsetStrategy": "0.8",
            "seed": SEED,
            **CANDIDATES[candidate],
        }

    def estimator(self, candidate: int) -> Estimator:
        estimator_cls = GBTClassifier if self.classifies else GBTRegressor
        return estimator_cls(
            labelCol=self.label, weightCol="weight", **self.parameters(candidate)
        )

    def load(self, path: str) -> Model:
        return (GBTClassificationModel if self.classifies else GBTRegressionModel).load(
            path
        )


CHURN = Task(
    "churn",
    features=(
        "max_level",
        "total_playtime",
        "total_gacha",
        "total_spent",
        "active_days",
        "avg_daily_playtime",
        "avg_sessions",
        "max_consec_login",
    ),
    label="is_churned",
    classifies=True,
    depth=6,
)

LTV = Task(
    "ltv",
    features=(
        "max_level",
        "total_playtime",
        "total_gacha",
        "purchase_count",
        "avg_purchase_amount",
    ),
    label="ltv_30d",
    classifies=False,
    depth=5,
)
