"""Daily user, payer and revenue KPIs, updated incrementally from the activity and payment streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, try_divide

from lootlens.functions.numbers import (
    from_minor_units,
    zero_if_null,
    to_minor_units,
    total,
)
from lootlens.operators.frames import broadcast_if_small, union_by_name
from lootlens.operators.snapshots import build_player_log
from lootlens.runtime import checkpointed
from lootlens.sources.store import Store
from lootlens.sources.tables import EVENTS, PURCHASES, Table
from lootlens.streaming.landing import ZONE, Landing

# One row per player, day and batch, used to check whether a player has already been counted for a day.
PLAYER_DAYS = Table(
    "player_days",
    ZONE,
    "user_id STRING, day DATE, logins BIGINT, played BOOLEAN, paid BOOLEAN, cents BIGINT",
    dated_by="day",
    by_day=True,
)
DAILY_KPIS = Table(
    "daily_kpis",
    ZONE,
    "metric_date DATE, dau BIGINT, active_users BIGINT, paying_users BIGINT, active_payers BIGINT, "
    "total_revenue DOUBLE, arpu DOUBLE, arppu DOUBLE",
)

_KEY_COLUMNS = ["user_id", "day"]
_COUNT_COLUMNS = ("dau", "active_users", "paying_users", "active_payers")


def track_daily_kpis(landing: Landing, store: Store) -> None:
    """Incrementally update the daily KPIs with new activity and payments."""

    def process_batch(log: DataFrame, batch_id: int) -> None:
        player_days = store[PLAYER_DAYS]
        kpis = store[DAILY_KPIS]
        player_days.recover()
        if player_days.has_batch(batch_id):
            return
        batch_df = checkpointed(_aggregate_player_days(log))
        # Update the KPIs first, because the deltas depend on the player-day state before this batch.
        if not kpis.has_batch(batch_id):
            keys = broadcast_if_small(batch_df.select(*_KEY_COLUMNS))
            existing_df = player_days.read(player_days.days_of(batch_df)).join(
                keys, _KEY_COLUMNS, "left_semi"
            )
            kpis.replace(
                _compute_daily_kpis(
                    kpis.read(), _gains(existing_df, batch_df)
                ).repartition(1),
                batch_id,
            )
        player_days.append(batch_df, batch_id)

    landing.run(
        build_player_log(landing.stream(EVENTS), landing.stream(PURCHASES)),
        store,
        "daily_kpis",
        process_batch,
    )


def read_live_daily_kpis(store: Store) -> DataFrame:
    """Return the current KPIs, one row per day with activity or payments."""
    return store.read(DAILY_KPIS)


def _aggregate_player_days(log: DataFrame) -> DataFrame:
    return log.groupBy(*_KEY_COLUMNS).agg(
        count_if("login_yn").alias("logins"),
        bool_or("played").alias("played"),
        bool_or("paid").alias("paid"),
        total("cents").alias("cents"),
    )


def _gains(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Compute KPI deltas for each player-day in the batch, relative to the existing rows with the same key."""
    prior_df = existing_df.groupBy(*_KEY_COLUMNS).agg(
        bool_or("played").alias("had_played"), bool_or("paid").alias("had_paid")
    )
    had_played, had_paid = (
        col(name).eqNullSafe(True) for name in ("had_played", "had_paid")
    )
    played = had_played | col("played")
    paid = had_paid | col("paid")
    return batch_df.join(prior_df, _KEY_COLUMNS, "left").select(
        col("day").alias("metric_date"),
        col("logins").alias("dau"),
        (played & ~had_played).cast("long").alias("active_users"),
        (paid & ~had_paid).cast("long").alias("paying_users"),
        (played & paid & ~(had_played & had_paid)).cast("long").alias("active_payers"),
        "cents",
    )


def _compute_daily_kpis(existing_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    daily_totals = (
        union_by_name(
            existing_df.withColumn("cents", to_minor_units("total_revenue")), deltas_df
        )
        .groupBy("metric_date")
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            from_minor_units(F.sum("cents")).alias("total_revenue")
        )
    )
    return daily_totals.withColumns(
        {
            "arpu": zero_if_null(try_divide("total_revenue", "dau")),
            "arppu": zero_if_null(try_divide("total_revenue", "paying_users")),
        }
    )
