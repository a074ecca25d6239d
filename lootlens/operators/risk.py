"""Churn risk reports. ``players`` is one day of the snapshot, with one row per player."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    row_number,
    try_divide,
    when,
)

from lootlens.functions.dates import days_until
from lootlens.functions.numbers import (
    CENTS,
    column,
    from_minor_units,
    rounded_ratio,
    to_minor_units,
    integer_divide,
)
from lootlens.operators.sampling import mark_sample
from lootlens.operators.snapshots import latest_snapshot
from lootlens.rules import HIGH_RISK, MEDIUM_RISK

SCORE = "churn_risk_score"
SCORE_PLACES = 4
HISTOGRAM_BINS = 40
CALIBRATION_BINS = 10
TOP_USERS = 20
SCATTER_POINTS = 3000


def risk_level(score: Column | str = SCORE) -> Column:
    """Classify a churn score as 'High', 'Medium' or 'Low'. A null score is 'Low'."""
    score = column(score)
    level = (
        when(score >= HIGH_RISK, "High")
        .when(score >= MEDIUM_RISK, "Medium")
        .otherwise("Low")
    )
    return level.alias("risk_level")


def score_bin(num_bins: int) -> Column:
    """Return the churn score's 1-based equal-width bin over [0, 1]. Boundary values go to the upper bin."""
    scale = 10**SCORE_PLACES
    clipped = greatest(least(SCORE, lit(1.0)), lit(0.0))
    return least(
        integer_divide(to_minor_units(clipped, scale) * num_bins, scale) + 1,
        lit(num_bins),
    ).alias("score_bin")


def risk_overview(players: DataFrame) -> DataFrame:
    """Return total and high-risk player counts with mean score and spend. Empty input yields no rows."""
    user_count = count("*")
    high_risk_count = count_if(col(SCORE) >= HIGH_RISK)
    return players.agg(
        user_count.alias("user_count"),
        high_risk_count.alias("high_risk_users"),
        try_divide(100 * high_risk_count, user_count).alias("high_risk_pct"),
        avg(SCORE).alias("avg_score"),
        try_divide(
            from_minor_units(F.sum(to_minor_units("total_spent"))), user_count
        ).alias("avg_spent"),
    ).filter(col("user_count") > 0)


def risk_segments(players: DataFrame) -> DataFrame:
    """Return the player count and mean spend, level and playtime per risk level, rounded to one decimal."""
    return players.groupBy(risk_level()).agg(
        count("*").alias("user_count"),
        rounded_ratio(
            F.sum(to_minor_units("total_spent")), count("*") * CENTS, 1
        ).alias("avg_spent"),
        rounded_ratio(F.sum("level"), count("level"), 1).alias("avg_level"),
        rounded_ratio(F.sum("total_playtime"), count("*"), 1).alias("avg_playtime"),
    )


def risk_histogram(players: DataFrame, num_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count scored players per score bin and risk level."""
    scored = players.filter(isnotnull(SCORE))
    return scored.groupBy(score_bin(num_bins), risk_level()).agg(
        count("*").alias("user_count")
    )


def score_calibration(
    labelled: DataFrame, num_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Return the mean score and observed churn rate per score bin. They match if the scores are well calibrated."""
    return (
        labelled.filter(isnotnull(SCORE))
        .groupBy(score_bin(num_bins))
        .agg(
            count("*").alias("user_count"),
            avg(SCORE).alias("avg_score"),
            avg("is_churned").alias("churn_rate"),
        )
    )


def top_risk_users(players: DataFrame, k: int = TOP_USERS) -> DataFrame:
    """Return the top ``k`` players by score, ranked from 1, breaking ties by ascending user id."""
    order_by = [desc(SCORE), asc("user_id")]
    top_players = players.filter(isnotnull(SCORE)).orderBy(*order_by).limit(k)
    rank = row_number().over(Window.orderBy(*order_by)).cast("long")
    return top_players.select(
        "user_id",
        rank.alias("risk_rank"),
        SCORE,
        "total_spent",
        "level",
        "total_playtime",
    )


def risk_spend_sample(
    players: DataFrame, sample_size: int = SCATTER_POINTS
) -> DataFrame:
    """Return every player's score and spend, flagging a reproducible random sample for plotting."""
    return mark_sample(
        players.select("user_id", SCORE, risk_level(), "total_spent"),
        "user_id",
        sample_size,
    )


def latest_player_state(snapshot: DataFrame, as_of: date) -> DataFrame:
    """Return each player's latest snapshot row with their idle days and risk level."""
    return latest_snapshot(snapshot, per_user=True).select(
        "user_id",
        "snapshot_date",
        days_until("snapshot_date", as_of).alias("idle_days"),
        "level",
        "total_playtime",
        "total_gacha",
        "total_spent",
        SCORE,
        risk_level(),
    )
