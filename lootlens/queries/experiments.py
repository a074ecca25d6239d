"""Queries for the reward A/B test's results and validity checks."""

from pyspark.sql import DataFrame, SparkSession

from lootlens.operators import causal, experiments, sequential
from lootlens.period import DEFAULT_PERIOD, Period
from lootlens.sources.exports import read_exports
from lootlens.sources.tables import EVENTS, MARKETING, PURCHASES, USERS


def ab_summary(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Aggregate recent impressions, clicks, conversions and revenue per arm."""
    return experiments.ab_summary(
        *read_exports(spark, data_dir, MARKETING), period.as_of, period.range_days
    )


def ab_rates_lift(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each arm's click-through and conversion rates, and arm B's lift over arm A."""
    return experiments.ab_rates_lift(ab_summary(spark, data_dir, period))


def ab_chi_square(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Run chi-square tests for differences in click-through and conversion rates between the arms."""
    return experiments.ab_chi_square(ab_summary(spark, data_dir, period))


def ab_revenue_impact(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate each arm's daily revenue at full rollout, and the monthly uplift from choosing arm B."""
    return experiments.ab_revenue_impact(
        ab_summary(spark, data_dir, period), period.range_days
    )


def ab_treatment_effect(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate the larger reward's average treatment effect on conversion per impression, with its significance."""
    (marketing_df,) = read_exports(spark, data_dir, MARKETING)
    return causal.average_treatment_effect(
        marketing_df, period.as_of, period.range_days
    )


def ab_adjusted_effect(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate the treatment effect on conversion, controlling for prior activity, playtime and spend."""
    input_dfs = read_exports(spark, data_dir, MARKETING, EVENTS, PURCHASES)
    return causal.adjusted_effect(*input_dfs, period.as_of, period.range_days)


def ab_placebo_refutation(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Check the treatment effect against 20 random permutations of the treatment assignment."""
    return causal.placebo_refutation(
        *read_exports(spark, data_dir, MARKETING), period.as_of, period.range_days
    )


def ab_player_level_effect(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate the treatment effect and confidence interval for signed-in players, clustering errors by player."""
    return causal.player_level_effect(
        *read_exports(spark, data_dir, MARKETING), period.as_of, period.range_days
    )


def ab_effect_by_segment(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate the treatment effect on conversion by country and device type."""
    marketing_df, users_df = read_exports(spark, data_dir, MARKETING, USERS)
    return causal.effect_by_segment(
        marketing_df, users_df, period.as_of, period.range_days
    )


def ab_daily_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative conversion rates and their chi-square statistic for each day."""
    return experiments.ab_daily_significance(*read_exports(spark, data_dir, MARKETING))


def ab_sequential_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test click-through and conversion rates with always-valid p-values for daily monitoring and early stopping."""
    return sequential.ab_sequential_test(*read_exports(spark, data_dir, MARKETING))


def ab_assignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check arm sizes and whether players' exposure matches their assigned arm."""
    return experiments.ab_assignment_audit(
        *read_exports(spark, data_dir, USERS, MARKETING)
    )


def ab_player_outcomes(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare the assigned arms on recent active users, paying users and revenue per player."""
    input_dfs = read_exports(spark, data_dir, USERS, EVENTS, PURCHASES)
    return experiments.ab_player_outcomes(*input_dfs, period.as_of, period.range_days)
