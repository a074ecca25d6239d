"""Estimates and robustness checks for the larger reward's effect on conversion per impression.

Treatment is randomised, so the average treatment effect (ATE) is a simple difference in means. Treatment
and outcome are both binary, so four counts are sufficient statistics and no sampling is needed.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    ceil,
    col,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    sequence,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from lootlens.functions.bitsets import bit_mask, member_count, word_index
from lootlens.functions.numbers import from_minor_units, zero_if_null
from lootlens.functions.stats import student_t_p_value
from lootlens.operators.audience import SEGMENT_COLUMNS, with_segment
from lootlens.operators.calendar import filter_last_n_days
from lootlens.operators.experiments import is_treated
from lootlens.operators.ordered import rows_before, cumulative_window
from lootlens.operators.regression import ESTIMATE_SCHEMA, fit_least_squares
from lootlens.operators.sampling import random_fraction
from lootlens.operators.snapshots import build_player_log
from lootlens.rules import GUEST_ACCOUNT, SEED

PLACEBO_SIMULATIONS = 20
# An estimate is robust if the absolute mean placebo effect is below this fraction of the absolute ATE.
ROBUST_SHARE = 0.2
# The half-width of a 95% confidence interval, in standard errors.
Z_SCORE_95 = 1.959964

_COUNT_COLUMNS = (
    "control_rows",
    "control_conversions",
    "treated_rows",
    "treated_conversions",
)


def outcome_counts(
    marketing: DataFrame, as_of: date, n_days: int, *group_columns: str
) -> DataFrame:
    """Count control and treated rows and conversions over recent impressions with a non-null outcome."""
    treated = is_treated()
    converted = col("conversion_yn")
    conditions = (~treated, ~treated & converted, treated, treated & converted)
    return (
        filter_last_n_days(marketing, "campaign_date", as_of, n_days)
        .filter(converted.isNotNull())
        .groupBy(*group_columns)
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in zip(_COUNT_COLUMNS, conditions)
            )
        )
    )


def average_treatment_effect(
    marketing: DataFrame, as_of: date, n_days: int
) -> DataFrame:
    """Return the OLS slope of conversion on treatment with its t-test, or no rows if either group is empty."""
    n_control, control_conv, n_treated, treated_conv = map(col, _COUNT_COLUMNS)
    degrees_of_freedom = n_control + n_treated - 2
    residual_ss = control_conv * (1 - control_conv / n_control) + treated_conv * (
        1 - treated_conv / n_treated
    )
    estimate = _filter_both_groups_present(
        outcome_counts(marketing, as_of, n_days)
    ).select(
        n_treated,
        n_control,
        _effect(treated_conv, control_conv).alias("ate"),
        sqrt(
            try_divide(residual_ss, degrees_of_freedom)
            * (1 / n_treated + 1 / n_control)
        ).alias("std_error"),
    )
    test_stats = estimate.withColumn("t_statistic", try_divide("ate", "std_error"))
    return test_stats.withColumn(
        "p_value", student_t_p_value(col("t_statistic"), degrees_of_freedom)
    )


def player_level_effect(marketing: DataFrame, as_of: date, n_days: int) -> DataFrame:
    """Estimate the ATE among signed-in players, with a standard error clustered by player.

    Arms are assigned to players rather than impressions, and a player's impressions are not independent,
    so the unclustered t-test can overstate significance. Returns no rows if either group is empty.
    """
    signed_in = marketing.filter(col("user_id") != GUEST_ACCOUNT)
    # Players with identical counts have the same influence, so grouping them keeps both passes below small.
    histogram = (
        outcome_counts(signed_in, as_of, n_days, "user_id")
        .groupBy(*_COUNT_COLUMNS)
        .agg(F.count("*").alias("players"))
    )
    totals = histogram.agg(
        struct(
            *(F.sum(col("players") * col(name)).alias(name) for name in _COUNT_COLUMNS)
        )
    )

    def compute_rate(group: str) -> Column:
        return try_divide(f"totals.{group}_conversions", f"totals.{group}_rows")

    def compute_influence(group: str) -> Column:
        residual = col(f"{group}_conversions") - compute_rate(group) * col(
            f"{group}_rows"
        )
        return try_divide(residual, f"totals.{group}_rows")

    estimate = histogram.withColumn("totals", totals.scalar()).agg(
        F.sum("players").alias("players"),
        F.max(compute_rate("treated") - compute_rate("control")).alias("ate"),
        sqrt(
            F.sum(
                col("players")
                * F.pow(compute_influence("treated") - compute_influence("control"), 2)
            )
        ).alias("std_error"),
    )
    margin = Z_SCORE_95 * col("std_error")
    return estimate.filter(isnotnull("ate")).withColumns(
        {"ci_low": col("ate") - margin, "ci_high": col("ate") + margin}
    )


def pre_period_engagement(
    events: DataFrame, purchases: DataFrame, cutoff: date
) -> DataFrame:
    """Compute each player's distinct ``active_days``, ``playtime`` and ``spend`` strictly before ``cutoff``."""
    epoch_day = unix_date("day")
    return (
        build_player_log(events, purchases)
        .filter(col("day") < cutoff)
        .groupBy("user_id", word_index(epoch_day))
        .agg(
            bit_or(when(col("played"), bit_mask(epoch_day))).alias("days"),
            *(F.sum(name).alias(name) for name in ("playtime_minutes", "cents")),
        )
        .groupBy("user_id")
        .agg(
            member_count("days").alias("active_days"),
            F.sum("playtime_minutes").alias("playtime"),
            from_minor_units(F.sum("cents")).alias("spend"),
        )
    )


def adjusted_effect(
    marketing: DataFrame,
    events: DataFrame,
    purchases: DataFrame,
    as_of: date,
    n_days: int,
) -> DataFrame:
    """Regress conversion on treatment and :func:`pre_period_engagement` covariates, returning one row per term.

    The 'treatment' coefficient is the covariate-adjusted effect. Covariates predate the analysis period, so rewards
    shown during it cannot affect them. They are transformed to ``ln(1 + x)``, with 0 for a negative or null ``x``.
    Terms collinear with earlier terms are dropped. Returns no rows if either group is empty.
    """
    engagement = pre_period_engagement(
        events, purchases, as_of - timedelta(days=n_days)
    )
    covariates = {
        name: log1p(greatest(name, lit(0)))
        for name in engagement.drop("user_id").columns
    }
    contingency_cells = (
        struct(
            lit(treated).alias("treatment"),
            lit(outcome).alias("outcome"),
            count.alias("repeats"),
        )
        for treated, (n_rows, conversions) in enumerate(
            (map(col, _COUNT_COLUMNS[:2]), map(col, _COUNT_COLUMNS[2:]))
        )
        for outcome, count in enumerate((n_rows - conversions, conversions))
    )
    # Covariates are constant per player, so guest and anonymous impressions each collapse to at most four rows.
    design_matrix = (
        outcome_counts(marketing, as_of, n_days, "user_id")
        .join(engagement, "user_id", "left")
        .withColumns(covariates)
        .select(*covariates, inline(array(*contingency_cells)))
        .filter(col("repeats") > 0)
    )
    estimates = fit_least_squares(
        design_matrix, ["treatment", *covariates], "outcome", "repeats"
    )
    has_both_groups = any(estimate.term == "treatment" for estimate in estimates)
    return marketing.sparkSession.createDataFrame(
        estimates if has_both_groups else [], ESTIMATE_SCHEMA
    )


def effect_by_segment(
    marketing: DataFrame, users: DataFrame, as_of: date, n_days: int
) -> DataFrame:
    """Compute per-arm counts and the ATE by country and device. The ATE is null where either arm is empty."""
    segments = (
        with_segment(outcome_counts(marketing, as_of, n_days, "user_id"), users)
        .groupBy(*SEGMENT_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .withColumn(
            "ate", _effect(col("treated_conversions"), col("control_conversions"))
        )
    )
    return segments.toDF(
        *SEGMENT_COLUMNS,
        "impressions_a",
        "conversions_a",
        "impressions_b",
        "conversions_b",
        "ate",
    )


def placebo_refutation(
    marketing: DataFrame,
    as_of: date,
    n_days: int,
    simulations: int = PLACEBO_SIMULATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Compare the observed ATE with placebo effects under permuted treatment labels, one row per simulation.

    A permutation affects the estimate only through the number of treated conversions, which is hypergeometric
    under a uniform permutation. Sampling that count directly gives the same distribution as permuting the
    rows, but takes a single scan instead of a sort per simulation.
    """
    observed = _filter_both_groups_present(
        outcome_counts(marketing, as_of, n_days)
    ).select(
        "treated_rows",
        "control_rows",
        _effect(col("treated_conversions"), col("control_conversions")).alias("ate"),
        (col("treated_conversions") + col("control_conversions")).alias("conversions"),
    )
    uniform_draw = random_fraction(
        seed, "simulation", "treated_rows", "control_rows", "conversions"
    )
    treated_conv = F.min("landed")
    placebo_effect = _effect(treated_conv, col("conversions") - treated_conv)
    permutations = (
        _permutation_distribution(observed)
        .withColumn(
            "simulation", explode(sequence(lit(1).cast("long"), lit(simulations)))
        )
        .filter(col("cdf") > uniform_draw)
        .groupBy("simulation", *observed.columns)
        .agg(
            treated_conv.alias("treated_conversions"),
            placebo_effect.alias("placebo_effect"),
        )
    )
    return (
        permutations.drop("conversions")
        .withColumn(
            "mean_placebo_effect", avg("placebo_effect").over(Window.partitionBy())
        )
        .withColumn(
            "robust", F.abs("mean_placebo_effect") < ROBUST_SHARE * F.abs("ate")
        )
    )


def _permutation_distribution(observed: DataFrame) -> DataFrame:
    """Return each possible treated conversion count (``landed``) with its hypergeometric ``cdf``.

    By Hoeffding's bound, counts more than ``5 * sqrt(conversions)`` from the mean have a probability below
    1e-21, too small to sample in double precision. Omitting them limits the windows to O(sqrt(n)) rows.
    """
    n_treated = col("treated_rows")
    n_control = col("control_rows")
    conversions = col("conversions")
    mean = conversions * (n_treated / (n_treated + n_control))
    max_deviation = 5 * sqrt(conversions)
    lower_bound = greatest(lit(0), conversions - n_control, floor(mean - max_deviation))
    upper_bound = least(n_treated, conversions, ceil(mean + max_deviation))
    k = col("landed").cast("double")
    pmf_ratio = (
        (conversions - k)
        * (n_treated - k)
        / ((k + 1) * (n_control - conversions + k + 1))
    )
    global_window = Window.partitionBy()
    return (
        observed.withColumn("landed", explode(sequence(lower_bound, upper_bound)))
        .withColumn(
            "log_weight",
            zero_if_null(F.sum(log(pmf_ratio)).over(rows_before([], ["landed"]))),
        )
        .withColumn(
            "weight", exp(col("log_weight") - F.max("log_weight").over(global_window))
        )
        .withColumn(
            "cdf",
            F.sum("weight").over(cumulative_window([], ["landed"]))
            / F.sum("weight").over(global_window),
        )
    )


def _filter_both_groups_present(counts: DataFrame) -> DataFrame:
    return counts.filter((col("treated_rows") > 0) & (col("control_rows") > 0))


def _effect(treated_conv: Column, control_conv: Column) -> Column:
    return try_divide(treated_conv, "treated_rows") - try_divide(
        control_conv, "control_rows"
    )
