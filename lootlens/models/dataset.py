"""Prepare training datasets from feature tables."""

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, greatest, lit, when

from lootlens.models.tasks import Task
from lootlens.operators.sampling import TEST_SHARE, random_fraction, train_test_split
from lootlens.rules import SEED


def filter_valid_rows(task: Task, features: DataFrame) -> DataFrame:
    """Drop rows with missing features. For regression, also require a positive target."""
    complete_rows = features.dropna(subset=list(task.features))
    return (
        complete_rows if task.classifies else complete_rows.filter(col(task.label) > 0)
    )


def is_held_out() -> Column:
    """Flag about 20% of players as the holdout set. It depends only on ``user_id``, so it is stable across datasets."""
    return random_fraction(SEED, "user_id") < float(TEST_SHARE)


def balanced_split(df: DataFrame, label: str) -> DataFrame:
    """Add a class-balancing ``weight`` (1 for negatives) and a stratified train/test ``split``."""
    return train_test_split(
        df.withColumn("weight", _class_weight(df, label)), "user_id", stratify=label
    )


def training_split(task: Task, features: DataFrame) -> DataFrame:
    """Add ``weight`` and ``split`` to the valid rows. The test set is a random 20% per class, or the stable holdout."""
    valid_rows = filter_valid_rows(task, features)
    weighted = valid_rows.withColumn(
        "weight", _class_weight(valid_rows, task.label) if task.classifies else lit(1.0)
    )
    if task.stable_hold_out:
        return weighted.withColumn(
            "split", when(is_held_out(), "test").otherwise("train")
        )
    return train_test_split(
        weighted, "user_id", stratify=task.label if task.classifies else None
    )


def with_vectors(task: Task, df: DataFrame) -> DataFrame:
    """Assemble the task's features into the vector column ``features``."""
    return VectorAssembler(
        inputCols=list(task.features), outputCol="features"
    ).transform(df)


def _class_weight(df: DataFrame, label: str) -> Column:
    is_positive = col(label) == 1
    positive_weight = df.agg(
        count_if(~is_positive) / greatest(count_if(is_positive), lit(1))
    ).scalar()
    return when(is_positive, positive_weight).otherwise(1.0)
