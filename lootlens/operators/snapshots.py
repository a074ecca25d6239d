"""The player snapshot: each player's state on every day they were active."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lead,
    lit,
    when,
)

from lootlens.functions.numbers import from_minor_units, zero_if_null, total
from lootlens.operators.frames import fits_broadcast, union_by_name
from lootlens.operators.ordered import cumulative_window
from lootlens.operators.payments import paid_cents
from lootlens.runtime import checkpointed


def build_player_log(events: DataFrame, purchases: DataFrame) -> DataFrame:
    """Union activity and payments into one log with ``user_id``, ``day`` and the ``played`` and ``paid`` flags."""
    return union_by_name(
        events.withColumns(
            {"day": col("event_date"), "played": lit(True), "paid": lit(False)}
        ),
        purchases.select(
            "user_id",
            col("purchase_date").alias("day"),
            lit(False).alias("played"),
            lit(True).alias("paid"),
            paid_cents().alias("cents"),
        ),
    )


def user_day_totals(
    events: DataFrame, purchases: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Aggregate activity and payments to one row per player and day, including any ``extra_aggs``."""
    return (
        build_player_log(events, purchases)
        .groupBy("user_id", "day")
        .agg(
            count_if("played").alias("reports"),
            F.max("level").alias("level"),
            F.max("provisional_risk").alias("churn_risk_score"),
            total("playtime_minutes").alias("playtime"),
            total("gacha_try_count").alias("draws"),
            count_if("paid").alias("payments"),
            count("cents").alias("priced_payments"),
            total("cents").alias("cents"),
            *extra_aggs,
        )
    )


def active_days_with_totals(
    user_days: DataFrame, carry_forward: bool = False
) -> DataFrame:
    """Add per-player running totals to the output of :func:`user_day_totals` and keep only active days.

    ``total_spent`` is the lifetime spend on days with a payment and 0 otherwise, unless ``carry_forward``
    is set. Payment-only days are included in the same window, so no as-of join is needed.
    """
    window = cumulative_window(["user_id"], ["day"])
    has_payment = col("payments") > 0
    lifetime_spend = from_minor_units(F.sum("cents").over(window))
    return user_days.withColumns(
        {
            "total_playtime": F.sum("playtime").over(window),
            "total_gacha": F.sum("draws").over(window),
            "total_spent": (
                lifetime_spend
                if carry_forward
                else zero_if_null(when(has_payment, lifetime_spend))
            ),
            "last_purchase_date": F.max(when(has_payment, col("day"))).over(window),
        }
    ).filter(col("reports") > 0)


def user_daily_snapshot(
    events: DataFrame, purchases: DataFrame, carry_forward: bool = False
) -> DataFrame:
    """Build the player mart with each day's maximum level and provisional score, plus running totals."""
    return active_days_with_totals(
        user_day_totals(events, purchases), carry_forward
    ).select(
        *_snapshot_columns(), col("day").alias("last_login_date"), "churn_risk_score"
    )


def snapshot_carry_forward(events: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return snapshot totals with lifetime spend and last purchase date carried forward to every active day."""
    active_days = active_days_with_totals(
        user_day_totals(events, purchases), carry_forward=True
    )
    return active_days.select(*_snapshot_columns(), "last_purchase_date")


def latest_snapshot(snapshot: DataFrame, per_user: bool = False) -> DataFrame:
    """Return the rows for the latest snapshot date, or each player's latest row if ``per_user`` is set."""
    if not per_user:
        return snapshot.filter(
            col("snapshot_date") == snapshot.agg(F.max("snapshot_date")).scalar()
        )
    next_date = lead("snapshot_date").over(
        Window.partitionBy("user_id").orderBy("snapshot_date")
    )
    return (
        snapshot.withColumn("_following", next_date)
        .filter(isnull("_following"))
        .drop("_following")
    )


def latest_day_snapshot(events: DataFrame, purchases: DataFrame) -> DataFrame:
    """Build the latest day's snapshot directly from the logs, without computing earlier days.

    Totals are left-joined, so the optimiser can prune the history scan when a report does not select them.
    Other players' history is filtered at the scan if the day's user ids can be broadcast, otherwise after aggregation.
    """
    latest_date = events.agg(F.max("event_date")).scalar()
    players = checkpointed(
        events.filter(col("event_date") == latest_date)
        .groupBy("user_id")
        .agg(
            F.max("event_date").alias("day"),
            F.max("level").alias("level"),
            F.max("provisional_risk").alias("churn_risk_score"),
        )
    )
    if fits_broadcast(user_ids := players.select("user_id")):
        events, purchases = (
            df.join(broadcast(user_ids), "user_id", "left_semi")
            for df in (events, purchases)
        )
    engagement = events.groupBy("user_id").agg(
        total("playtime_minutes").alias("total_playtime"),
        total("gacha_try_count").alias("total_gacha"),
    )
    spend = (
        purchases.filter(col("purchase_date") <= players.agg(F.max("day")).scalar())
        .groupBy("user_id")
        .agg(
            F.max("purchase_date").alias("last_paid"),
            F.sum(paid_cents()).alias("cents"),
        )
    )
    return (
        players.join(engagement, "user_id", "left")
        .join(spend, "user_id", "left")
        .withColumn(
            "total_spent",
            zero_if_null(
                when(col("last_paid") == col("day"), from_minor_units("cents"))
            ),
        )
        .select(
            *_snapshot_columns(),
            col("day").alias("last_login_date"),
            "churn_risk_score",
        )
    )


def apply_scores(
    snapshot: DataFrame,
    scores: DataFrame,
    flag_col: str = "rescored",
    carried: Sequence[str] = (),
) -> DataFrame:
    """Update ``churn_risk_score`` on every row of each scored player, flagging updated rows in ``flag_col``.

    ``scores`` must have one row per player. Players with a missing or null score keep their existing one.
    ``carried`` lists additional columns to include from ``scores``.
    """
    new_scores = scores.select(
        "user_id", col("churn_risk_score").alias("_score"), *carried
    )
    return (
        snapshot.join(new_scores, "user_id", "left")
        .withColumns(
            {
                "churn_risk_score": coalesce("_score", "churn_risk_score"),
                flag_col: isnotnull("_score"),
            }
        )
        .drop("_score")
    )


def _snapshot_columns() -> list[Column | str]:
    snapshot_date = col("day").alias("snapshot_date")
    return [
        "user_id",
        snapshot_date,
        "level",
        "total_playtime",
        "total_gacha",
        "total_spent",
    ]
