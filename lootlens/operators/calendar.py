"""Date spines, date range filters and distinct activity dates per player."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    date_add,
    date_from_unix_date,
    explode,
    getbit,
    lit,
    sequence,
    unix_date,
)

from lootlens.functions.bitsets import WORD_SIZE, bit_mask, word_index


def date_spine(
    spark: SparkSession, start: date, end: date, name: str = "metric_date"
) -> DataFrame:
    """Return one row per day from ``start`` to ``end`` inclusive, or no rows if ``start`` is after ``end``."""
    offsets = spark.range(max((end - start).days + 1, 0), numPartitions=1)
    return offsets.select(date_add(lit(start), col("id").cast("int")).alias(name))


def join_to_date_spine(
    start: date, end: date, *daily_dfs: DataFrame, name: str = "metric_date"
) -> DataFrame:
    """Left join DataFrames with one row per day to a date spine, filling numeric nulls with 0."""
    spine = date_spine(daily_dfs[0].sparkSession, start, end, name)
    for daily_df in daily_dfs:
        # The filter limits the broadcast to one row per day in the range.
        spine = spine.join(
            broadcast(daily_df.filter(col(name).between(start, end))), name, "left"
        )
    return spine.fillna(0)


def filter_last_n_days(
    df: DataFrame, date_column: str, as_of: date, n_days: int
) -> DataFrame:
    """Keep rows dated on or after ``as_of`` minus ``n_days``. Rows dated after ``as_of`` are also kept."""
    return df.filter(col(date_column) >= as_of - timedelta(days=n_days))


def pack_days(df: DataFrame, day: Column | str) -> DataFrame:
    """Pack each player's distinct days into bitsets, one row per 64-day span, with the span's ``first_day``."""
    epoch_day = unix_date(day)
    return df.groupBy("user_id", word_index(epoch_day).alias("span")).agg(
        bit_or(bit_mask(epoch_day)).alias("day_bits"), F.min(day).alias("first_day")
    )


def unpack_days(packed_days: DataFrame, name: str = "day") -> DataFrame:
    """Explode :func:`pack_days` output to one row per day. Per-player joins and windows are cheaper before this."""
    return (
        packed_days.withColumn(
            "position", explode(sequence(lit(0), lit(WORD_SIZE - 1)))
        )
        .filter(getbit("day_bits", "position") == 1)
        .withColumn(
            name, date_from_unix_date(col("span") * WORD_SIZE + col("position"))
        )
        .drop("span", "day_bits", "position")
    )


def player_days(df: DataFrame, day: Column | str) -> DataFrame:
    """Return distinct ``user_id`` and ``day`` pairs, partitioned so that per-player windows add no shuffle."""
    return unpack_days(pack_days(df, day).repartition("user_id")).select(
        "user_id", "day"
    )
