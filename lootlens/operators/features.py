"""Model features with one row per player.

Activity and payments are aggregated together to player-day grain, which avoids a fan-out join between
each player's days and their raw rows.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    least,
    max_by,
    try_divide,
    when,
)

from lootlens.functions.dates import days_until
from lootlens.functions.numbers import from_minor_units, zero_if_null, total
from lootlens.operators.payments import paid_cents, peak_day_spend
from lootlens.operators.snapshots import active_days_with_totals, user_day_totals
from lootlens.rules import CHURN_DAYS

RECENT_WINDOWS = (3, 7, 14, 28)

_SNAPSHOT_MAX_COLUMNS = ("max_level", "total_playtime", "total_gacha", "total_spent")


def is_churned(
    last_active: Column, as_of: date, inactive_days: int = CHURN_DAYS
) -> Column:
    """Return 1 if the last activity was more than ``inactive_days`` before ``as_of``, else 0."""
    return (
        (last_active < as_of - timedelta(days=inactive_days))
        .cast("long")
        .alias("is_churned")
    )


def player_totals(events: DataFrame, purchases: DataFrame) -> DataFrame:
    """Aggregate each active player's daily totals for both weekly models. This dominates feature compute cost."""
    user_days = user_day_totals(
        events,
        purchases,
        count("playtime_minutes").alias("playtime_reports"),
        F.sum("session_count").alias("sessions"),
        count("session_count").alias("session_reports"),
        F.max("consecutive_login_days").alias("login_counter"),
    )
    return (
        active_days_with_totals(user_days)
        .groupBy("user_id")
        .agg(
            *_snapshot_max_aggregates(),
            F.max("churn_risk_score").alias("churn_risk_score"),
            count("*").alias("days"),
            F.sum("reports").alias("reports"),
            try_divide(F.sum("playtime"), F.sum("playtime_reports")).alias(
                "avg_daily_playtime"
            ),
            try_divide(F.sum("sessions"), F.sum("session_reports")).alias(
                "avg_sessions"
            ),
            F.max("login_counter").alias("max_consec_login"),
            F.max("day").alias("last_active"),
        )
    )


def churn_features(
    events: DataFrame,
    purchases: DataFrame,
    as_of: date,
    inactive_days: int = CHURN_DAYS,
    fanout: bool = True,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Build the churn model's features and label for every player with activity.

    With ``fanout`` (the default, used for model training), ``active_days`` is the player's active day count
    multiplied by their activity report count. Otherwise it is the actual number of active days.
    Pass ``totals`` to reuse precomputed :func:`player_totals` for the same inputs.
    """
    if totals is None:
        totals = player_totals(events, purchases)
    return totals.select(
        *("user_id", *_SNAPSHOT_MAX_COLUMNS, "churn_risk_score"),
        (col("days") * (col("reports") if fanout else 1)).alias("active_days"),
        *("avg_daily_playtime", "avg_sessions", "max_consec_login"),
        is_churned(col("last_active"), as_of, inactive_days),
    )


def churn_labels(events: DataFrame, as_of: date) -> DataFrame:
    """Compute only the label, in one cheap aggregation, for players whose :func:`churn_features` would be complete."""
    required_columns = (
        "level",
        "playtime_minutes",
        "session_count",
        "consecutive_login_days",
    )
    players = events.groupBy("user_id").agg(
        is_churned(F.max("event_date"), as_of),
        (least(*map(count, required_columns)) > 0).alias("complete"),
    )
    return players.filter("complete").drop("complete")


def ltv_features(
    events: DataFrame,
    purchases: DataFrame,
    fanout: bool = True,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Build the lifetime value (LTV) model's features and target for every player with activity.

    The target ``ltv_30d`` is the player's highest single-day spend. With ``fanout``, ``purchase_count`` is
    their payment count multiplied by their active day count. Otherwise it is the actual payment count.
    Pass ``totals`` to reuse precomputed :func:`player_totals` for the same inputs.
    """
    if totals is None:
        active_days = active_days_with_totals(user_day_totals(events, purchases))
        totals = active_days.groupBy("user_id").agg(
            *_snapshot_max_aggregates(), count("*").alias("days")
        )
    payers = purchases.groupBy("user_id").agg(
        count("*").alias("payments"),
        try_divide(
            from_minor_units(F.sum(paid_cents())), count("purchase_amount")
        ).alias("avg_purchase_amount"),
    )
    return totals.join(
        payers.join(peak_day_spend(purchases), "user_id"), "user_id", "left"
    ).select(
        *("user_id", *_SNAPSHOT_MAX_COLUMNS),
        (zero_if_null("payments") * (col("days") if fanout else 1)).alias(
            "purchase_count"
        ),
        "avg_purchase_amount",
        zero_if_null("peak_day_spend").alias("ltv_30d"),
    )


def player_features_at_cutoff(
    events: DataFrame,
    purchases: DataFrame,
    cutoff: date,
    horizon: int = CHURN_DAYS,
    trends: bool = False,
) -> DataFrame:
    """Build point-in-time features as of ``cutoff`` and labels from the following ``horizon`` days.

    To prevent leakage, features exclude the label period of ``is_churned`` and ``future_spend``. ``trends``
    adds tenure, days since the last payment, and active days, playtime, payments and spend over several
    lookback windows ending on the cutoff.
    """
    in_feature_period = col("day") <= cutoff
    is_active = col("reports") > 0

    def sum_to_cutoff(name: str) -> Column:
        return total(when(in_feature_period, col(name)))

    active_day = when(in_feature_period & is_active, col("day"))
    aggregates = [
        F.max(when(in_feature_period, col("level"))).alias("max_level"),
        sum_to_cutoff("playtime").alias("total_playtime"),
        sum_to_cutoff("draws").alias("total_gacha"),
        from_minor_units(sum_to_cutoff("cents")).alias("total_spent"),
        count(active_day).alias("active_days"),
        days_until(F.max(active_day), cutoff).alias("idle_days"),
        sum_to_cutoff("payments").alias("purchase_count"),
        try_divide(
            from_minor_units(sum_to_cutoff("cents")), sum_to_cutoff("priced_payments")
        ).alias("avg_purchase_amount"),
        (~bool_or(~in_feature_period & is_active)).cast("long").alias("is_churned"),
        from_minor_units(total(when(~in_feature_period, col("cents")))).alias(
            "future_spend"
        ),
    ]
    if trends:
        aggregates.append(days_until(F.min(active_day), cutoff).alias("tenure_days"))
        payment_day = when(in_feature_period & (col("payments") > 0), col("day"))
        aggregates.append(
            days_until(F.max(payment_day), cutoff).alias("days_since_payment")
        )
        for days in RECENT_WINDOWS:
            active_recently = active_day > cutoff - timedelta(days=days)
            aggregates.append(count_if(active_recently).alias(f"active_days_{days}d"))
            aggregates.append(
                total(when(active_recently, col("playtime"))).alias(f"playtime_{days}d")
            )
            paid_recently = payment_day > cutoff - timedelta(days=days)
            aggregates.append(
                total(when(paid_recently, col("payments"))).alias(f"payments_{days}d")
            )
            aggregates.append(
                from_minor_units(total(when(paid_recently, col("cents")))).alias(
                    f"spend_{days}d"
                )
            )
    return (
        user_day_totals(events, purchases)
        .filter(col("day") <= cutoff + timedelta(days=horizon))
        .groupBy("user_id")
        .agg(*aggregates)
        .filter(col("active_days") > 0)
    )


def provisional_scores(events: DataFrame, as_of: date) -> DataFrame:
    """Return the churn label and last active day's highest provisional score for each player scored that day."""
    return (
        events.groupBy("user_id", "event_date")
        .agg(F.max("provisional_risk").alias("score"))
        .groupBy("user_id")
        .agg(
            max_by("score", "event_date").alias("churn_risk_score"),
            is_churned(F.max("event_date"), as_of),
        )
        .filter(isnotnull("churn_risk_score"))
    )


def _snapshot_max_aggregates() -> list[Column]:
    """Return aggregates for the maximum level and totals across a player's snapshot rows."""
    max_totals = (
        F.max(name).alias(name)
        for name in ("total_playtime", "total_gacha", "total_spent")
    )
    return [F.max("level").alias("max_level"), *max_totals]
