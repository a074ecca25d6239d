"""Exact evaluation metrics for classification and regression."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from lootlens.functions.numbers import zero_if_null, total
from lootlens.operators.ordered import (
    RunningSum,
    block_count,
    rows_before,
    with_running_sums,
    with_range_ids,
)

THRESHOLD = 0.5


def classification_metrics(
    scored: DataFrame, score_col: str, label_col: str, per: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix, ROC AUC and F1 of scores in [0, 1], overall or grouped by ``per``.

    AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with ties counting
    as half; it is null if a class is empty. Pairs are counted within narrow score buckets and then across
    bucket totals, which avoids sorting all scores in a single task.
    """
    is_positive = col(label_col) == 1
    predicted_positive = col(score_col) > THRESHOLD
    score_counts = scored.groupBy(
        *per, floor(col(score_col) * block_count(scored)).alias("block"), score_col
    ).agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
    )
    bucket_totals = (
        score_counts.withColumn(
            "below",
            _cumulative_negatives([*per, "block"], score_col) + col("negatives") / 2,
        )
        .groupBy(*per, "block")
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            F.sum(col("positives") * col("below")).alias("pairs_won"),
            total(when(predicted_positive, col("positives"))).alias("hits"),
            total(when(predicted_positive, col("negatives"))).alias("false_alarms"),
        )
    )
    positives, negatives, true_positives, false_positives = map(
        total, ("positives", "negatives", "hits", "false_alarms")
    )
    concordant_pairs = F.sum(col("pairs_won") + col("positives") * col("below"))
    return (
        bucket_totals.withColumn("below", _cumulative_negatives(per, "block"))
        .groupBy(*per)
        .agg(
            (positives + negatives).alias("user_count"),
            true_positives.alias("true_positives"),
            false_positives.alias("false_positives"),
            (positives - true_positives).alias("false_negatives"),
            (negatives - false_positives).alias("true_negatives"),
            try_divide(concordant_pairs, positives.cast("double") * negatives).alias(
                "auc"
            ),
            zero_if_null(
                try_divide(
                    2 * true_positives, true_positives + false_positives + positives
                )
            ).alias("f1"),
        )
    )


def paired_auc(
    scored: DataFrame, first_col: str, second_col: str, label_col: str
) -> DataFrame:
    """Return one row with the player count, exact ROC AUCs of two scores, and the standard error of their difference.

    The standard error follows DeLong, DeLong and Clarke-Pearson (1988), which accounts for both scores being evaluated
    on the same players. The placement values it needs come from distributed ranks rather than pairwise comparisons. An
    AUC is null if its scores or a class are missing; the standard error is null if a class has fewer than two players.
    """
    is_positive = col(label_col) == 1
    placements = scored.select(first_col, second_col, label_col)
    for score_col, name in ((first_col, "first_beats"), (second_col, "second_beats")):
        placement = (
            when(is_positive, col("negatives")).otherwise(col("positives")).alias(name)
        )
        placements = placements.join(
            _count_lower_scores(scored, score_col, label_col), score_col, "left"
        ).select(*placements.columns, placement)
    positives, negatives = (
        count_if(in_class).cast("double") for in_class in (is_positive, ~is_positive)
    )
    placement_diff = col("second_beats") - col("first_beats")

    def auc(placement_col: str) -> Column:
        return try_divide(
            F.sum(when(is_positive, col(placement_col))), positives * negatives
        )

    def variance(
        in_class: Column, class_size: Column, other_class_size: Column
    ) -> Column:
        return try_divide(
            var_samp(when(in_class, placement_diff)),
            class_size * other_class_size * other_class_size,
        )

    return placements.agg(
        count("*").alias("user_count"),
        auc("first_beats").alias("first_auc"),
        auc("second_beats").alias("second_auc"),
        sqrt(
            variance(is_positive, positives, negatives)
            + variance(~is_positive, negatives, positives)
        ).alias("std_error"),
    )


def rmse(prediction: Column, target: Column) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return sqrt(avg(F.pow(prediction - target, 2)))


def regression_metrics(
    scored: DataFrame, prediction_col: str, target_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row with the prediction count, RMSE, MAE and any ``extra_aggs``."""
    predicted = col(prediction_col)
    actual = col(target_col)
    return scored.agg(
        count("*").alias("user_count"),
        rmse(predicted, actual).alias("rmse"),
        avg(F.abs(predicted - actual)).alias("mae"),
        *extra_aggs,
    )


def _count_lower_scores(scored: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Count the ``positives`` and ``negatives`` below each distinct score, with ties counting as half."""
    classes = {"positives": col(label_col) == 1, "negatives": col(label_col) != 1}
    count_aggs = (
        count_if(in_class).alias(f"tied_{name}") for name, in_class in classes.items()
    )
    score_counts = with_range_ids(
        scored.dropna(subset=score_col).groupBy(score_col).agg(*count_aggs),
        [score_col],
        "range",
    )
    cumulative_counts = with_running_sums(
        score_counts,
        ["range"],
        [score_col],
        {name: RunningSum(col(f"tied_{name}"), []) for name in classes},
    )
    return cumulative_counts.select(
        score_col,
        *((col(name) - col(f"tied_{name}") / 2).alias(name) for name in classes),
    )


def _cumulative_negatives(per: Sequence[str], order_col: str) -> Column:
    return zero_if_null(F.sum("negatives").over(rows_before(per, [order_col]))).cast(
        "double"
    )
