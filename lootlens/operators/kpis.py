"""The daily KPI mart and the overview reports.

DAU, MAU and DNU are daily active, monthly active and daily new users. ARPU and ARPPU are revenue per
active and per paying user, PUR is the paying user rate, and PCU and ACU are peak and average concurrent users.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    floor,
    isnotnull,
    last_day,
    lit,
    max_by,
    sequence,
    try_divide,
)

from lootlens.functions.dates import month_start
from lootlens.functions.numbers import (
    CENTS,
    from_minor_units,
    zero_if_null,
    rounded_ratio,
    total,
    integer_divide,
)
from lootlens.operators.audience import with_segment
from lootlens.operators.calendar import filter_last_n_days, join_to_date_spine
from lootlens.operators.frames import union_by_name, empty_if_source_empty
from lootlens.operators.payments import paid_cents
from lootlens.operators.snapshots import build_player_log
from lootlens.rules import AVERAGE_ONLINE_PCT, PEAK_ONLINE_PCT

CARD_DAYS = 7


def daily_activity(events: DataFrame) -> DataFrame:
    """Aggregate daily logins and draws. ``dau`` counts reported login rows, not distinct players."""
    return events.groupBy(col("event_date").alias("metric_date")).agg(
        count_if("login_yn").alias("dau"),
        total("gacha_try_count").alias("total_gacha_count"),
    )


def daily_new_users(users: DataFrame) -> DataFrame:
    """Count signups per day as ``dnu``."""
    return users.groupBy(col("signup_date").alias("metric_date")).agg(
        count("*").alias("dnu")
    )


def monthly_active_users(events: DataFrame, start: date, end: date) -> DataFrame:
    """Compute the exact month-to-date distinct player count for each day as ``mau``.

    Each player is counted from their first active day in the month through month end, so no day is scanned twice.
    """
    first_seen_counts = (
        events.filter(col("event_date").between(start.replace(day=1), end))
        .groupBy("user_id", month_start("event_date"))
        .agg(F.min("event_date").alias("first_seen"))
        .groupBy("first_seen")
        .count()
    )
    rest_of_month = explode(sequence("first_seen", last_day("first_seen")))
    exploded_counts = first_seen_counts.select(
        rest_of_month.alias("metric_date"), "count"
    )
    return exploded_counts.groupBy("metric_date").agg(F.sum("count").alias("mau"))


def daily_monetization(purchases: DataFrame) -> DataFrame:
    """Aggregate daily revenue in ``cents`` and distinct ``payers``, including payers with no activity."""
    return purchases.groupBy(col("purchase_date").alias("metric_date")).agg(
        total(paid_cents()).alias("cents"), count_distinct("user_id").alias("payers")
    )


def concurrency_estimate(dau: Column) -> list[Column]:
    """Estimate ``pcu`` and ``acu`` as fixed shares of DAU. See ``sessions.session_concurrency`` for measured values."""
    return [
        integer_divide(dau * PEAK_ONLINE_PCT, 100).alias("pcu"),
        rounded_ratio(dau * AVERAGE_ONLINE_PCT, lit(100), 1).alias("acu"),
    ]


def daily_game_metrics(
    events: DataFrame,
    purchases: DataFrame,
    users: DataFrame | None,
    start: date,
    end: date,
) -> DataFrame:
    """Build the KPI mart with one row per day from ``start`` to ``end``, or no rows if ``events`` is empty.

    Ratios with a zero denominator are 0. ``pur`` includes inactive payers, so it can exceed 1. ``dnu`` is
    omitted if ``users`` is None.
    """
    daily_aggregates = [
        daily_activity(events),
        monthly_active_users(events, start, end),
        daily_monetization(purchases),
    ]
    signups = [] if users is None else [daily_new_users(users)]
    metrics = join_to_date_spine(start, end, *daily_aggregates, *signups).select(
        "metric_date",
        "dau",
        *(["dnu"] if signups else []),
        "mau",
        *concurrency_estimate(col("dau")),
        from_minor_units("cents").alias("total_revenue"),
        "total_gacha_count",
        zero_if_null(rounded_ratio("payers", "dau", 4)).alias("pur"),
        zero_if_null(rounded_ratio("cents", col("dau") * CENTS, 4)).alias("arpu"),
        zero_if_null(rounded_ratio("cents", col("payers") * CENTS, 2)).alias("arppu"),
    )
    return empty_if_source_empty(metrics, events)


def kpi_trend(metrics: DataFrame, as_of: date, n_days: int) -> DataFrame:
    """Select the overview chart columns from the KPI mart for the lookback window, ordered by date."""
    return (
        filter_last_n_days(metrics, "metric_date", as_of, n_days)
        .select("metric_date", "total_revenue", "dau", "dnu", "mau", "arpu", "arppu")
        .orderBy("metric_date")
    )


def kpi_cards(metrics: DataFrame, as_of: date, n_days: int) -> DataFrame:
    """Return the latest MAU and unweighted means of the last seven rows in range, or no row if the range is empty."""
    latest_metrics = (
        filter_last_n_days(metrics, "metric_date", as_of, n_days)
        .orderBy(desc("metric_date"))
        .limit(CARD_DAYS)
    )
    return latest_metrics.agg(
        floor(avg("dau")).alias("avg_dau"),
        max_by("mau", "metric_date").alias("latest_mau"),
        avg("arpu").alias("avg_arpu"),
        avg("arppu").alias("avg_arppu"),
        avg("pur").alias("avg_pur"),
    ).filter(isnotnull("avg_dau"))


def top_k_periods(
    df: DataFrame, label: str, period_col: str, metric_col: str, k: int = 1
) -> DataFrame:
    """Return the top ``k`` periods by ``metric_col``, tagged with ``label``. Ties go to the earlier period."""
    return (
        df.orderBy(desc(metric_col), period_col)
        .limit(k)
        .select(
            lit(label).alias("question"),
            col(period_col).cast("string").alias("period"),
            col(metric_col).alias("best_value"),
        )
    )


def daily_paying_rate(
    events: DataFrame, purchases: DataFrame, as_of: date, n_days: int
) -> DataFrame:
    """Compute distinct active players, same-day payers among them and PUR for each recent day with activity."""
    player_days = (
        filter_last_n_days(build_player_log(events, purchases), "day", as_of, n_days)
        .groupBy("day", "user_id")
        .agg(bool_or("played").alias("played"), bool_or("paid").alias("paid"))
    )
    return (
        player_days.filter("played")
        .groupBy(col("day").alias("event_date"))
        .agg(count("*").alias("dau"), count_if("paid").alias("paying_users"))
        .withColumn("pur", col("paying_users") / col("dau"))
        .orderBy("event_date")
    )


def user_funnel(
    events: DataFrame, purchases: DataFrame, as_of: date, n_days: int
) -> DataFrame:
    """Count all-time players, recently active players and recent payers. Each stage is counted independently."""
    player_log = build_player_log(
        events, filter_last_n_days(purchases, "purchase_date", as_of, n_days)
    )
    is_recent = col("day") >= date_sub(lit(as_of), n_days)
    stages = {
        "all": col("played"),
        "active": col("played") & is_recent,
        "paying": col("paid"),
    }
    stage_counts = (
        player_log.groupBy("user_id")
        .agg(*(bool_or(condition).alias(stage) for stage, condition in stages.items()))
        .agg(*(count_if(stage).alias(stage) for stage in stages))
    )
    return (
        stage_counts.withColumn("everyone", col("all"))
        .unpivot("everyone", list(stages), "stage", "user_count")
        .select(
            "stage",
            "user_count",
            try_divide(100 * col("user_count"), "everyone").alias("pct_of_all"),
        )
    )


def monthly_segment_kpis(
    events: DataFrame, purchases: DataFrame, users: DataFrame
) -> DataFrame:
    """Aggregate MAU, payers and revenue by month, country and device. Ratios with a zero denominator are 0."""
    player_months = (
        build_player_log(events, purchases)
        .groupBy("user_id", month_start("day").alias("metric_month"))
        .agg(
            bool_or("played").alias("played"),
            bool_or("paid").alias("paid"),
            F.sum("cents").alias("cents"),
        )
    )
    segment_totals = (
        with_segment(player_months, users)
        .groupBy("metric_month", "country", "device_type")
        .agg(
            count_if("played").alias("mau"),
            count_if("paid").alias("paying_users"),
            from_minor_units(total("cents")).alias("total_revenue"),
        )
    )
    return segment_totals.withColumns(
        {
            "arpu": zero_if_null(try_divide("total_revenue", "mau")),
            "arppu": zero_if_null(try_divide("total_revenue", "paying_users")),
            "pur": zero_if_null(try_divide("paying_users", "mau")),
        }
    )


def best_periods(retention: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return the cohort with the highest day-1 retention and the day with the highest ARPU."""
    return union_by_name(
        top_k_periods(retention, "day1_retention", "cohort", "day1_pct"),
        top_k_periods(metrics, "arpu", "metric_date", "arpu"),
    )
