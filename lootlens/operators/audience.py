"""Audience metrics: player segments, offer eligibility and rolling active users."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from lootlens.functions.text import normalize_segment_label
from lootlens.operators.calendar import (
    join_to_date_spine,
    pack_days,
    player_days,
    unpack_days,
)
from lootlens.operators.frames import union_by_name
from lootlens.operators.ordered import cumulative_window

SEGMENT_COLUMNS = ("country", "device_type")
ROLLING_DAYS = (1, 7, 30)


def with_segment(per_player: DataFrame, users: DataFrame) -> DataFrame:
    """Add normalized country and device type to rows that are already aggregated by player."""
    joined = per_player.join(
        users.select("user_id", *SEGMENT_COLUMNS), "user_id", "left"
    )
    return joined.withColumns(
        {name: normalize_segment_label(name) for name in SEGMENT_COLUMNS}
    )


def is_eligible(day: Column) -> Column:
    """Check whether ``day`` is between a player's signup and last login dates, inclusive."""
    return day.between(col("signup_date"), col("last_login_date"))


def eligible_users(users: DataFrame, day: date) -> DataFrame:
    """Return players who signed up on or before ``day`` and last logged in on or after it."""
    return users.filter(is_eligible(lit(day)))


def filter_eligible_payers(
    users: DataFrame, purchases: DataFrame, day: date
) -> DataFrame:
    """Return players eligible on ``day`` who have ever made a purchase."""
    return (
        eligible_users(users, day)
        .join(purchases.select("user_id").distinct(), "user_id", "left_semi")
        .select(
            "user_id", "signup_date", "last_login_date", *SEGMENT_COLUMNS, "ab_group"
        )
    )


def daily_eligible_reach(
    users: DataFrame, events: DataFrame, marketing: DataFrame, start: date, end: date
) -> DataFrame:
    """Count eligible players per day, and how many of them were active or were shown the offer."""
    touchpoints = union_by_name(
        pack_days(events, "event_date").withColumn("played", lit(True)),
        pack_days(marketing, "campaign_date").withColumn("played", lit(False)),
    )
    reach = (
        unpack_days(touchpoints.join(users, "user_id"), "metric_date")
        .filter(is_eligible(col("metric_date")))
        .groupBy("metric_date")
        .agg(
            count_if("played").alias("active_users"),
            count_if(~col("played")).alias("reached_users"),
        )
    )
    daily = join_to_date_spine(start, end, _eligibility_changes(users, start), reach)
    # An unpartitioned window is safe here because there is only one row per day.
    daily = daily.withColumn(
        "eligible_users", F.sum("change").over(cumulative_window([], ["metric_date"]))
    )
    return daily.select(
        "metric_date",
        "eligible_users",
        "active_users",
        "reached_users",
        try_divide("active_users", "eligible_users").alias("active_rate"),
        try_divide("reached_users", "eligible_users").alias("reach_rate"),
    )


def rolling_active_users(
    events: DataFrame, start: date, end: date, windows: Sequence[int] = ROLLING_DAYS
) -> DataFrame:
    """Compute exact distinct player counts per day over each trailing window, as ``active_<n>d``.

    ``stickiness`` is the shortest window's count divided by the longest's. Each active date covers a player only
    until their next one, which avoids double counting and allows aggregating before exploding into dates.
    """
    max_window = max(windows)
    events_in_range = events.filter(
        col("event_date").between(start - timedelta(days=max_window - 1), end)
    )
    next_active_date = lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    interval_counts = (
        player_days(events_in_range, "event_date")
        .withColumn(
            "stands_for", least(datediff(next_active_date, "day"), lit(max_window))
        )
        .groupBy("day", "stands_for")
        .count()
    )
    active_counts = (
        interval_counts.withColumn(
            "age", explode(sequence(lit(0), col("stands_for") - 1))
        )
        .groupBy(date_add("day", "age").alias("metric_date"))
        .agg(
            *(
                F.sum(when(col("age") < n, col("count"))).alias(f"active_{n}d")
                for n in windows
            )
        )
    )
    stickiness = try_divide(f"active_{min(windows)}d", f"active_{max_window}d")
    return join_to_date_spine(start, end, active_counts).withColumn(
        "stickiness", stickiness
    )


def _eligibility_changes(users: DataFrame, start: date) -> DataFrame:
    """Return the daily net change in eligible players from ``start`` onwards."""
    first_day = greatest("signup_date", lit(start))
    deltas = array(
        struct(first_day.alias("metric_date"), lit(1).alias("change")),
        struct(
            date_add("last_login_date", 1).alias("metric_date"), lit(-1).alias("change")
        ),
    )
    return (
        users.filter(first_day <= col("last_login_date"))
        .select(inline(deltas))
        .groupBy("metric_date")
        .agg(F.sum("change").alias("change"))
    )
