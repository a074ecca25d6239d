"""Player activity derived from server logs: daily rollups, login streaks and last logins."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    get,
    greatest,
    lit,
    row_number,
    sort_array,
    to_date,
    when,
)

from lootlens.functions.numbers import total
from lootlens.operators.calendar import player_days
from lootlens.operators.frames import union_by_name
from lootlens.operators.sessions import current_sessions
from lootlens.rules import GRADES

RECENT_LOGIN_DAYS = 7


def activity_rollup(
    reports: DataFrame, battles: DataFrame, draws: DataFrame
) -> DataFrame:
    """Aggregate sessions, battles and draws per player and login date, and add the login streak.

    ``level`` is the highest stage won that day, or 1. Battles and draws on days without a login are dropped.
    """
    group_keys = ["user_id", "event_date"]
    grades = lit(list(GRADES))
    events = union_by_name(
        current_sessions(reports).select(
            "user_id",
            to_date("login_time").alias("event_date"),
            "login_time",
            "session_duration",
        ),
        # Duplicates do not affect a maximum, so only deduplicate the battles that are counted.
        battles.filter("clear_yn").select(
            *group_keys, col("stage_id").alias("won_stage")
        ),
        battles.filter("used_item_yn")
        .select(*group_keys, col("battle_id").alias("item_battle"))
        .distinct(),
        draws.select(
            "user_id",
            col("gacha_date").alias("event_date"),
            coalesce(array_position(grades, col("result_grade")), lit(0)).alias(
                "grade_rank"
            ),
        ),
    )
    totals = events.groupBy(*group_keys).agg(
        lit(True).alias("login_yn"),
        total("session_duration").alias("playtime_minutes"),
        coalesce(F.max("won_stage"), lit(1)).alias("level"),
        F.max("won_stage").isNotNull().alias("stage_clear_yn"),
        get(grades, F.max("grade_rank").cast("int") - 1).alias("gacha_result"),
        count("grade_rank").alias("gacha_try_count"),
        count("item_battle").alias("item_use_count"),
        count("login_time").alias("session_count"),
    )
    streak_window = Window.partitionBy("user_id", "streak").orderBy("event_date")
    return (
        totals.filter(col("session_count") > 0)
        .withColumn("streak", _streak_key("event_date"))
        .withColumn(
            "consecutive_login_days", row_number().over(streak_window).cast("long")
        )
        .drop("streak")
    )


def login_streaks(reports: DataFrame, last_day: date) -> DataFrame:
    """Return each player's consecutive-day login streaks, flagging the longest and the one containing ``last_day``."""
    streaks = (
        player_days(reports, to_date("login_time"))
        .withColumn("streak", _streak_key("day"))
        .groupBy("user_id", "streak")
        .agg(
            F.min("day").alias("streak_start"),
            F.max("day").alias("streak_end"),
            count("*").alias("streak_days"),
        )
    )
    longest_first = Window.partitionBy("user_id").orderBy(
        desc("streak_days"), "streak_start"
    )
    return streaks.drop("streak").withColumns(
        {
            "is_longest": row_number().over(longest_first) == 1,
            "is_current": lit(last_day).between(col("streak_start"), col("streak_end")),
        }
    )


def refresh_last_login(
    users: DataFrame,
    reports: DataFrame,
    day: date,
    recent_days: int | None = RECENT_LOGIN_DAYS,
    since: date | None = None,
) -> DataFrame:
    """Update ``last_login_date`` to ``day`` for players who logged in on that date.

    Only players last seen within the previous ``recent_days`` are updated. If it is None, any earlier
    or null stored date is updated. Dates never move backwards. With ``since``, the update is applied for
    each date from ``since`` to ``day`` in order, in a single pass.
    """

    def update_last_login(last_login: Column, new_login: Column) -> Column:
        should_update = (
            lit(True)
            if recent_days is None
            else datediff(new_login, last_login) <= recent_days
        )
        return when(should_update, greatest(last_login, new_login)).otherwise(
            last_login
        )

    login_date = to_date("login_time")
    login_dates = sort_array(collect_set(login_date)).alias("_visited")
    user_logins = (
        reports.filter(login_date.between(since or day, day))
        .groupBy("user_id")
        .agg(login_dates)
    )
    updated_date = aggregate("_visited", col("last_login_date"), update_last_login)
    return (
        users.join(user_logins, "user_id", "left")
        .withColumn("last_login_date", coalesce(updated_date, "last_login_date"))
        .drop("_visited")
    )


def activity_reconciliation(events: DataFrame, reports: DataFrame) -> DataFrame:
    """Reconcile daily player counts and playtime between device summaries and server sessions."""
    device_activity = events.select(
        "user_id",
        col("event_date").alias("activity_date"),
        lit(True).alias("by_device"),
        "playtime_minutes",
    )
    server_activity = current_sessions(reports).select(
        "user_id",
        to_date("login_time").alias("activity_date"),
        lit(False).alias("by_device"),
        "session_duration",
    )
    totals = (
        union_by_name(device_activity, server_activity)
        .groupBy("activity_date", "user_id")
        .agg(
            bool_or("by_device").alias("reported"),
            bool_or(~col("by_device")).alias("logged"),
            total("playtime_minutes").alias("reported_minutes"),
            total("session_duration").alias("logged_minutes"),
        )
    )
    in_both = col("reported") & col("logged")
    abs_diff = F.abs(col("reported_minutes") - col("logged_minutes"))
    return totals.groupBy("activity_date").agg(
        count_if(in_both).alias("users_in_both"),
        count_if(~col("logged")).alias("users_reported_only"),
        count_if(~col("reported")).alias("users_logged_only"),
        F.sum("reported_minutes").alias("reported_minutes"),
        F.sum("logged_minutes").alias("logged_minutes"),
        total(when(in_both, abs_diff)).alias("absolute_gap_minutes"),
    )


def _streak_key(date_col: str) -> Column:
    """Return a gaps-and-islands key for a player's consecutive dates: the date minus its row number."""
    return date_sub(
        date_col, row_number().over(Window.partitionBy("user_id").orderBy(date_col))
    )
