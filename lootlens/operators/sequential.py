"""Sequential A/B testing that stays valid under daily monitoring.

Peeking at a fixed-horizon test daily until it is significant inflates the false positive rate well above its level.
The mixture sequential probability ratio test (Johari, Koomen, Pekelis and Walsh, 2017) compares the null hypothesis
with a normal mixture of effects. Under the null, the ratio ever reaches ``1 / alpha`` with probability <= ``alpha``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    greatest,
    inline,
    least,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from lootlens.operators.experiments import ALPHA, ARMS, RATES, funnel_counts, is_treated
from lootlens.operators.ordered import cumulative_window

# Absolute effect sizes the experiment was designed to detect. The test is most efficient near these values.
PLANNED_EFFECTS = {"CTR": 0.02, "CVR": 0.015}
# Minimum successes and failures per arm for the normal approximation to hold.
LEAST_OUTCOMES = 5

COUNTS = tuple(f"{count}_{arm}" for arm in ARMS for count in ("trials", "successes"))


def ab_sequential_test(
    marketing: DataFrame,
    planned_effects: Mapping[str, float] = PLANNED_EFFECTS,
    alpha: float = ALPHA,
) -> DataFrame:
    """Return both arms' cumulative counts and the :func:`always_valid` test result per campaign day and metric."""
    treated = col("treated")

    def build_metric_counts(metric: str) -> Column:
        successes, trials = RATES[metric]
        arm_counts = (
            col(count) * in_arm.cast("int")
            for in_arm in (~treated, treated)
            for count in (trials, successes)
        )
        count_cols = (count.alias(name) for count, name in zip(arm_counts, COUNTS))
        return struct(
            lit(metric).alias("metric"),
            lit(planned_effects[metric]).alias("effect"),
            *count_cols,
        )

    daily_counts = (
        marketing.groupBy("campaign_date", is_treated().alias("treated"))
        .agg(*funnel_counts())
        .select(
            "campaign_date", inline(array(*map(build_metric_counts, planned_effects)))
        )
        .repartition("metric")
        .groupBy("campaign_date", "metric", "effect")
        .agg(*(F.sum(name).alias(name) for name in COUNTS))
    )
    return always_valid(
        daily_counts, ["metric"], "campaign_date", col("effect"), alpha
    ).drop("effect")


def always_valid(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: str,
    effect: Column,
    alpha: float = ALPHA,
) -> DataFrame:
    """Compute cumulative ``COUNTS`` per test and add ``log_ratio``, ``p_value`` and ``significant``.

    ``df`` has one row of incremental counts per test and ``order_by`` value. The log likelihood ratio is null until
    both arms have enough outcomes. The p-value is rounded to four decimals and is non-increasing.
    """
    window = cumulative_window(partition_by, [order_by])
    arm_counts = [(col(f"successes_{arm}"), col(f"trials_{arm}")) for arm in ARMS]
    rate_a, rate_b = rates = [
        try_divide(successes, trials) for successes, trials in arm_counts
    ]
    variance = sum(
        try_divide(rate * (1 - rate), trials)
        for rate, (_, trials) in zip(rates, arm_counts)
    )
    mixture_variance = variance + effect**2
    log_ratio = log(variance / mixture_variance) / 2 + try_divide(
        (rate_b - rate_a) ** 2 * effect**2, 2 * variance * mixture_variance
    )
    is_testable = (
        least(
            *(least(successes, trials - successes) for successes, trials in arm_counts)
        )
        >= LEAST_OUTCOMES
    )
    p_value = exp(-greatest(F.max("log_ratio").over(window), lit(0.0)))
    return (
        df.withColumns({name: F.sum(name).over(window) for name in COUNTS})
        .withColumn("log_ratio", when(is_testable, log_ratio))
        .withColumns({"p_value": F.round(p_value, 4), "significant": p_value < alpha})
    )
