"""A/B test metrics for the reward experiment: arm A is shown the standard reward and arm B a larger one.

An impression is one display of the offer. CTR is clicks per impression and CVR is conversions per click.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from lootlens.functions.numbers import (
    from_minor_units,
    to_minor_units,
    total,
    integer_divide,
)
from lootlens.functions.stats import chi_square_p_value, yates_chi_square
from lootlens.operators.calendar import filter_last_n_days
from lootlens.operators.frames import union_by_name
from lootlens.operators.ordered import cumulative_window
from lootlens.operators.snapshots import build_player_log
from lootlens.rules import CONTROL_ARM, TREATED_ARM, TREATED_REWARD

# Maps each pivoted column suffix to its arm.
ARMS = {"a": CONTROL_ARM, "b": TREATED_ARM}
# Maps each rate to its (successes, trials) columns.
RATES = {"CTR": ("clicks", "impressions"), "CVR": ("conversions", "clicks")}

ALPHA = 0.05
CHI_SQUARE_AT_ALPHA = 3.841459
DAYS_PER_MONTH = 30


def is_treated() -> Column:
    """Return whether an impression showed the larger reward. Any other reward, including null, is control."""
    return col("reward_amount").eqNullSafe(TREATED_REWARD)


def shown_arm() -> Column:
    """Return the arm shown in an impression, aliased as ``ab_group``."""
    return when(is_treated(), TREATED_ARM).otherwise(CONTROL_ARM).alias("ab_group")


def funnel_counts() -> list[Column]:
    """Return aggregates for impressions, clicks and conversions. A conversion counts even without a click."""
    return [
        count("*").alias("impressions"),
        count_if("click_yn").alias("clicks"),
        count_if("conversion_yn").alias("conversions"),
    ]


def ab_summary(marketing: DataFrame, as_of: date, n_days: int) -> DataFrame:
    """Aggregate recent impressions, clicks, conversions and revenue by arm."""
    return (
        filter_last_n_days(marketing, "campaign_date", as_of, n_days)
        .groupBy(shown_arm())
        .agg(
            *funnel_counts(),
            from_minor_units(F.sum(to_minor_units("ad_revenue"))).alias(
                "total_revenue"
            ),
        )
    )


def ab_rates_lift(summary: DataFrame) -> DataFrame:
    """Return CTR and CVR in long format with B's percentage lift over A, or no rows if either arm is missing."""
    rate_structs = []
    for metric in RATES:
        control_rate = _rate(metric, "a")
        treated_rate = _rate(metric, "b")
        lift = try_divide(100 * (treated_rate - control_rate), control_rate)
        rate_structs.append(
            struct(
                lit(CONTROL_ARM), lit(metric), control_rate, lit(None).cast("double")
            )
        )
        rate_structs.append(struct(lit(TREATED_ARM), lit(metric), treated_rate, lift))
    rates = _pivot_arms(summary).select(inline(array(*rate_structs)))
    return rates.toDF("ab_group", "metric", "rate", "lift_pct")


def ab_chi_square(summary: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Run Yates-corrected chi-square tests on the arms' CTR and CVR. Returns no rows if either arm is missing."""
    tests = [
        struct(lit(metric).alias("metric"), _chi_square(metric).alias("statistic"))
        for metric in RATES
    ]
    return (
        _pivot_arms(summary)
        .select(inline(array(*tests)))
        .withColumn("tail", chi_square_p_value(col("statistic")))
        .select(
            "metric",
            F.round("statistic", 4).alias("chi_square"),
            F.round("tail", 4).alias("p_value"),
            (col("tail") < alpha).alias("significant"),
        )
    )


def ab_revenue_impact(summary: DataFrame, n_days: int) -> DataFrame:
    """Project each arm's daily revenue if it received all traffic, and the monthly uplift from choosing B."""
    daily_impressions = integer_divide(
        col("impressions_a") + col("impressions_b"), n_days
    )

    def project_revenue(suffix: str) -> Column:
        revenue_per_conversion = col(f"total_revenue_{suffix}") / greatest(
            f"conversions_{suffix}", lit(1)
        )
        return (
            daily_impressions
            * _rate("CTR", suffix)
            * _rate("CVR", suffix)
            * revenue_per_conversion
        )

    projected = _pivot_arms(summary).select(
        daily_impressions.alias("daily_impressions"),
        *(project_revenue(suffix).alias(f"daily_revenue_{suffix}") for suffix in ARMS),
    )
    uplift = col("daily_revenue_b") - col("daily_revenue_a")
    return projected.withColumns(
        {
            "monthly_uplift": DAYS_PER_MONTH * uplift,
            "uplift_pct": 100 * uplift / greatest("daily_revenue_a", lit(1)),
        }
    )


def ab_daily_significance(marketing: DataFrame) -> DataFrame:
    """Compute both arms' cumulative CVR and its chi-square statistic for each campaign day."""
    conditions = {
        f"{name}_{suffix}": col(flag) & in_arm
        for suffix, in_arm in (("a", ~is_treated()), ("b", is_treated()))
        for name, flag in (("clicks", "click_yn"), ("conversions", "conversion_yn"))
    }
    daily = marketing.groupBy("campaign_date").agg(
        *(count_if(cond).alias(name) for name, cond in conditions.items())
    )
    # This window has no partition key, but its input is only one row per day.
    cumulative = daily.withColumns(
        {
            name: F.sum(name).over(cumulative_window([], ["campaign_date"]))
            for name in conditions
        }
    )
    test_stats = cumulative.withColumns(
        {
            "cvr_a": _rate("CVR", "a"),
            "cvr_b": _rate("CVR", "b"),
            "chi_square": _chi_square("CVR"),
        }
    )
    return test_stats.withColumn("significant", col("chi_square") > CHI_SQUARE_AT_ALPHA)


def ab_assignment_audit(users: DataFrame, marketing: DataFrame) -> DataFrame:
    """Count players by assigned arm and actual exposure."""
    assignments = users.select("user_id", _assigned_to_treatment().alias("assigned"))
    impressions = marketing.filter(isnotnull("user_id")).select(
        "user_id", is_treated().alias("treated")
    )
    players = (
        union_by_name(assignments, impressions)
        .groupBy("user_id")
        .agg(
            F.max("assigned").alias("assigned"),
            count("treated").alias("impressions"),
            count_if("treated").alias("treated"),
        )
    )
    exposure = (
        when(col("impressions") == 0, "none")
        .when(col("treated") == 0, CONTROL_ARM)
        .when(col("treated") == col("impressions"), TREATED_ARM)
        .otherwise("both")
    )
    assigned_group = coalesce(_arm_name(col("assigned")), lit("unassigned"))
    exposure_counts = players.groupBy(
        assigned_group.alias("assigned_group"), exposure.alias("exposure")
    ).agg(count("*").alias("user_count"), F.sum("impressions").alias("impressions"))
    group_size = F.sum("user_count").over(Window.partitionBy("assigned_group"))
    return exposure_counts.withColumn("share_of_group", col("user_count") / group_size)


def ab_player_outcomes(
    users: DataFrame, events: DataFrame, purchases: DataFrame, as_of: date, n_days: int
) -> DataFrame:
    """Compute recent active users, paying users and revenue per user by assigned arm, regardless of exposure."""
    assignments = users.select("user_id", _assigned_to_treatment().alias("assigned"))
    players = (
        union_by_name(
            assignments,
            filter_last_n_days(
                build_player_log(events, purchases), "day", as_of, n_days
            ),
        )
        .groupBy("user_id")
        .agg(
            *(F.max(flag).alias(flag) for flag in ("assigned", "played", "paid")),
            total("cents").alias("cents"),
        )
    )
    user_count = count("*")
    revenue = from_minor_units(F.sum("cents"))
    return (
        players.filter(isnotnull("assigned"))
        .groupBy(_arm_name(col("assigned")).alias("ab_group"))
        .agg(
            user_count.alias("user_count"),
            count_if("played").alias("active_users"),
            count_if("paid").alias("paying_users"),
            revenue.alias("total_revenue"),
            (revenue / user_count).alias("revenue_per_user"),
            (stddev_samp(from_minor_units("cents")) / sqrt(user_count)).alias(
                "revenue_std_error"
            ),
        )
    )


def _pivot_arms(summary: DataFrame) -> DataFrame:
    """Pivot the arms' metrics into one row, suffixed ``_a`` and ``_b``. Returns no rows if either arm is missing."""
    pivot_columns = [
        F.max(when(col("ab_group") == arm, col(metric))).alias(f"{metric}_{suffix}")
        for suffix, arm in ARMS.items()
        for metric in ("impressions", "clicks", "conversions", "total_revenue")
    ]
    return summary.agg(*pivot_columns).dropna(subset=["impressions_a", "impressions_b"])


def _counts(metric: str, suffix: str) -> tuple[Column, Column]:
    successes, trials = RATES[metric]
    return col(f"{successes}_{suffix}"), col(f"{trials}_{suffix}")


def _rate(metric: str, suffix: str) -> Column:
    return try_divide(*_counts(metric, suffix))


def _chi_square(metric: str) -> Column:
    (successes_a, trials_a), (successes_b, trials_b) = _counts(metric, "a"), _counts(
        metric, "b"
    )
    return yates_chi_square(
        successes_a, trials_a - successes_a, successes_b, trials_b - successes_b
    )


def _assigned_to_treatment() -> Column:
    """Return true for players assigned to B, false for A, and null otherwise."""
    return when(col("ab_group").isin(*ARMS.values()), col("ab_group") == TREATED_ARM)


def _arm_name(treated: Column) -> Column:
    return when(treated, TREATED_ARM).when(~treated, CONTROL_ARM)
