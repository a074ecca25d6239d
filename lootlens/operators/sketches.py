"""Approximate distinct counts and quantiles computed from fixed-size sketches."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    col,
    count,
    date_add,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
    when,
)

from lootlens.functions.bitsets import bit_mask, member_count, word_index
from lootlens.functions.dates import month_start
from lootlens.functions.numbers import from_minor_units, total
from lootlens.operators.calendar import join_to_date_spine
from lootlens.operators.snapshots import build_player_log

# A sketch retains 2**14 hashes (128 KB). It is exact below that cardinality, with a 0.8% standard error above it.
SKETCH_BITS = 14
ROLLING_DAYS = 30
MAX_DAYS_IN_MONTH = 31

PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Return the row count and a theta sketch of user ids for each day.

    The union of theta sketches depends only on the set of ids, so input order and duplicates do not affect it.
    """
    return events.groupBy("event_date").agg(
        count("*").alias("event_rows"),
        theta_sketch_agg("user_id", SKETCH_BITS).alias("users"),
    )


def approx_active_users(sketches: DataFrame, start: date, end: date) -> DataFrame:
    """Estimate daily, month-to-date and rolling 30-day active users using only :func:`daily_user_sketches`."""
    age = col("age")
    exploded_sketches = (
        sketches.filter(
            col("event_date").between(start - timedelta(days=MAX_DAYS_IN_MONTH), end)
        )
        # Adjacent days feed the same windows, so co-locate them for partial aggregation before the shuffle.
        .repartition(month_start("event_date"))
        .withColumn("age", explode(sequence(lit(0), lit(MAX_DAYS_IN_MONTH - 1))))
        .withColumn("metric_date", date_add("event_date", age))
    )

    def estimate_users(in_window: Column) -> Column:
        return theta_sketch_estimate(
            theta_union_agg(when(in_window, col("users")), SKETCH_BITS)
        )

    daily_metrics = exploded_sketches.groupBy("metric_date").agg(
        F.sum(when(age == 0, col("event_rows"))).alias("event_rows"),
        F.max(when(age == 0, theta_sketch_estimate("users"))).alias("approx_dau"),
        estimate_users(col("event_date") >= month_start("metric_date")).alias(
            "approx_mau"
        ),
        estimate_users(age < ROLLING_DAYS).alias("approx_active_30d"),
    )
    return join_to_date_spine(start, end, daily_metrics)


def approx_feature_quantiles(
    events: DataFrame, purchases: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of playtime, draws and active days across players, and of spend across payers."""
    epoch_day = unix_date("event_date")
    has_activity = count("day_bits") > 0
    is_payer = bool_or("paid")
    metrics = {
        "playtime": when(has_activity, total("playtime")),
        "draws": when(has_activity, total("draws")),
        "active_days": when(has_activity, member_count("day_bits")),
        "spend": when(is_payer, from_minor_units(total("cents"))),
    }
    metric_values = (
        build_player_log(events, purchases)
        .groupBy("user_id", "paid", word_index(epoch_day))
        .agg(
            bit_or(bit_mask(epoch_day)).alias("day_bits"),
            F.sum("playtime_minutes").alias("playtime"),
            F.sum("gacha_try_count").alias("draws"),
            F.sum("cents").alias("cents"),
        )
        .groupBy("user_id")
        .agg(*(value.cast("double").alias(name) for name, value in metrics.items()))
        .unpivot([], list(metrics), "metric", "value")
        .dropna()
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = metric_values.groupBy("metric").agg(
        count("*").alias("user_count"),
        percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias("values"),
    )
    by_percentile = map_from_arrays(
        lit(list(percentiles)).cast("array<bigint>"), "values"
    )
    return summaries.select(
        "*", explode(by_percentile).alias("percentile", "approx_value")
    ).select("metric", "percentile", "user_count", "approx_value")
