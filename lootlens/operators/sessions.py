"""Session deduplication, continuous play periods and player concurrency."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    sequence,
    struct,
    to_date,
    when,
)

from lootlens.functions.dates import (
    MICROS_PER_DAY,
    add_micros,
    add_minutes,
    micros_between,
    start_of_day,
    minutes_between,
    ceil_to_minute,
)
from lootlens.operators.calendar import join_to_date_spine
from lootlens.operators.ordered import rows_before, cumulative_window

_SPAN_ORDER = ["start", "shared_instant"]


def current_sessions(reports: DataFrame) -> DataFrame:
    """Deduplicate by ``session_id``, keeping the record with the latest ``load_date``."""
    value_cols = [name for name in reports.columns if name != "session_id"]
    latest = reports.groupBy("session_id").agg(
        max_by(struct(*value_cols), "load_date").alias("report")
    )
    return latest.select("session_id", "report.*")


def is_open() -> Column:
    """Return whether a session has neither a logout time nor a duration."""
    return isnull("logout_time") & isnull("session_duration")


def normalize_sessions(reports: DataFrame) -> DataFrame:
    """Deduplicate sessions, derive a missing logout time or duration from the other, and add a ``status``.

    The status is 'open' if both are null, 'invalid' if they conflict with each other or the login time,
    'completed' if one was derived, and 'ok' otherwise. Reported values are never overwritten.
    """
    logout = coalesce("logout_time", add_minutes("login_time", "session_duration"))
    elapsed = minutes_between("login_time", logout)
    duration = coalesce("session_duration", elapsed)
    status = (
        when(is_open(), "open")
        .when((logout < col("login_time")) | ~duration.eqNullSafe(elapsed), "invalid")
        .when(isnull("logout_time") | isnull("session_duration"), "completed")
        .otherwise("ok")
    )
    return current_sessions(reports).select(
        "session_id",
        "user_id",
        to_date("login_time").alias("session_date"),
        "login_time",
        logout.alias("logout_time"),
        duration.alias("session_duration"),
        status.alias("status"),
    )


def play_periods(reports: DataFrame) -> DataFrame:
    """Merge each player's overlapping or adjacent closed sessions into continuous play periods."""
    new_period_start = when(col("start") <= col("reached"), None).otherwise(
        col("start")
    )
    return (
        _ordered_spans(reports)
        .withColumn(
            "period_start",
            F.max(new_period_start).over(cumulative_window(["user_id"], _SPAN_ORDER)),
        )
        .groupBy("user_id", "period_start")
        .agg(F.max("end").alias("period_end"), F.sum("sessions").alias("session_count"))
        .withColumn("period_minutes", minutes_between("period_start", "period_end"))
    )


def session_concurrency(reports: DataFrame, start: date, end: date) -> DataFrame:
    """Return daily peak (``pcu``) and average (``acu``) concurrent users, and the time of the first peak.

    Spans are trimmed to exclude overlap with the player's earlier sessions, split at midnight and converted
    to +1/-1 deltas. The deltas are aggregated per timestamp before a running sum is computed for each day.
    """
    trimmed_spans = _ordered_spans(reports).withColumn(
        "start", greatest("start", "reached")
    )
    deltas = (
        _split_spans_by_day(trimmed_spans, start, end)
        .select(
            "metric_date",
            inline(
                array(_concurrency_delta("begins", 1), _concurrency_delta("ends", -1))
            ),
        )
        .groupBy("metric_date", "instant")
        .agg(F.sum("step").alias("step"))
        .withColumn(
            "online",
            F.sum("step").over(cumulative_window(["metric_date"], ["instant"])),
        )
    )
    first_peak = max_by("instant", struct("online", -col("instant")))
    online_micros = F.sum(-col("step") * col("instant").cast("double"))
    daily_metrics = deltas.groupBy("metric_date").agg(
        F.max("online").alias("pcu"),
        add_micros(start_of_day("metric_date"), first_peak).alias("peak_time"),
        (online_micros / MICROS_PER_DAY).alias("acu"),
    )
    return join_to_date_spine(start, end, daily_metrics)


def _ordered_spans(reports: DataFrame) -> DataFrame:
    """Return each player's play spans, with the maximum end time of their preceding spans in ``reached``.

    Sessions active at the same minute boundary overlap, so they are pre-aggregated before the shuffle.
    This limits the window input to about one span per minute, however many devices share an account.
    """
    login = col("login_time")
    logout = col("logout_time")
    spans = (
        current_sessions(reports)
        .filter(logout > login)
        .groupBy(
            "user_id", least(ceil_to_minute(login), logout).alias("shared_instant")
        )
        .agg(
            F.min(login).alias("start"),
            F.max(logout).alias("end"),
            count("*").alias("sessions"),
        )
    )
    return spans.withColumn(
        "reached", F.max("end").over(rows_before(["user_id"], _SPAN_ORDER))
    )


def _split_spans_by_day(spans: DataFrame, start: date, end: date) -> DataFrame:
    """Split each span into one row per day in range, with bounds in microseconds since midnight."""
    first_day = greatest(to_date("start"), lit(start))
    last_day = least(to_date("end"), lit(end))
    day_start = start_of_day("metric_date")
    return (
        spans.filter(first_day <= last_day)
        .withColumn("metric_date", explode(sequence(first_day, last_day)))
        .select(
            "metric_date",
            greatest(micros_between(day_start, "start"), lit(0)).alias("begins"),
            least(micros_between(day_start, "end"), lit(MICROS_PER_DAY)).alias("ends"),
        )
        .filter(col("begins") < col("ends"))
    )


def _concurrency_delta(offset_col: str, delta: int) -> Column:
    return struct(col(offset_col).alias("instant"), lit(delta).alias("step"))
