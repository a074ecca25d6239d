"""Per-player totals, level, streak and churn flag, updated incrementally from the activity stream."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    date_add,
    date_sub,
    datediff,
    lag,
    length,
    max_by,
    struct,
    substring_index,
    unix_date,
    when,
)

from lootlens.functions.bitsets import bit_mask, member_count, word_index
from lootlens.functions.numbers import total
from lootlens.operators.features import is_churned
from lootlens.sources.store import Store
from lootlens.sources.tables import EVENTS, Table
from lootlens.streaming.landing import ZONE, Landing, merge_batch_once


def _merge_spans(spans: DataFrame) -> DataFrame:
    return spans.groupBy("user_id", "span").agg(
        bit_or("day_bits").alias("day_bits"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.max(struct("last_day", "level"))["level"].alias("level"),
        total("playtime").alias("playtime"),
        total("draws").alias("draws"),
    )


# A late-arriving event can connect two streaks, so the state must track every active day. Days are stored
# as a bitset, with one row per player and 64-day span.
PLAYER_SPANS = Table(
    "player_spans",
    ZONE,
    "user_id STRING, span INT, day_bits BIGINT, first_day DATE, last_day DATE, level BIGINT, "
    "playtime BIGINT, draws BIGINT",
    fold=_merge_spans,
)


def track_players(landing: Landing, store: Store) -> None:
    """Merge new activity events into the per-player state."""

    def process_batch(events: DataFrame, batch_id: int) -> None:
        epoch_day = unix_date("event_date")
        updates_df = events.select(
            "user_id",
            word_index(epoch_day).alias("span"),
            bit_mask(epoch_day).alias("day_bits"),
            col("event_date").alias("first_day"),
            col("event_date").alias("last_day"),
            "level",
            col("playtime_minutes").alias("playtime"),
            col("gacha_try_count").alias("draws"),
        )
        merge_batch_once(store[PLAYER_SPANS], _merge_spans(updates_df), batch_id)

    landing.run(landing.stream(EVENTS), store, "players", process_batch)


def read_live_players(store: Store, as_of: date) -> DataFrame:
    """Return one row per player. ``last_streak_days`` counts consecutive active days up to their last active date."""
    spans = store.read(PLAYER_SPANS)
    # The highest set bit is the span's last active day, so the leading ones are the streak ending on that day.
    streak_length = length(substring_index(F.bin("day_bits"), "0", 1))
    streak_start = date_sub("last_day", streak_length - 1)
    prev_last_day = lag("last_day").over(Window.partitionBy("user_id").orderBy("span"))
    streaks = spans.withColumn(
        "fresh_run",
        when(~date_add(prev_last_day, 1).eqNullSafe(streak_start), streak_start),
    )
    return streaks.groupBy("user_id").agg(
        F.min("first_day").alias("first_active_date"),
        F.max("last_day").alias("last_active_date"),
        member_count("day_bits").alias("active_days"),
        max_by("level", "span").alias("level"),
        F.sum("playtime").alias("total_playtime"),
        F.sum("draws").alias("total_gacha"),
        (datediff(F.max("last_day"), F.max("fresh_run")) + 1)
        .cast("long")
        .alias("last_streak_days"),
        is_churned(F.max("last_day"), as_of),
    )
