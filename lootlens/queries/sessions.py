"""Session, login and activity queries over the server logs."""

from pyspark.sql import DataFrame, SparkSession

from lootlens.operators import activity, sessions
from lootlens.period import DEFAULT_PERIOD, Period
from lootlens.plans.maintenance import update_last_logins
from lootlens.sources.exports import read_exports
from lootlens.sources.store import Store
from lootlens.sources.tables import (
    ACTIVITY_ROLLUP,
    BATTLES,
    DRAWS,
    EVENTS,
    SESSIONS,
    USERS,
)


def conform_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest typed record per session, deriving a missing logout time or duration from the other."""
    return sessions.normalize_sessions(*read_exports(spark, data_dir, SESSIONS))


def merged_play_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each player's overlapping and adjacent sessions into continuous play periods."""
    return sessions.play_periods(*read_exports(spark, data_dir, SESSIONS))


def session_concurrency(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute daily peak and average concurrent players since launch."""
    return sessions.session_concurrency(
        *read_exports(spark, data_dir, SESSIONS), period.launch, period.last_day
    )


def login_streaks(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Find each player's streaks of consecutive login days."""
    return activity.login_streaks(
        *read_exports(spark, data_dir, SESSIONS), period.last_day
    )


def refresh_last_login(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    store_dir: str | None = None,
) -> DataFrame:
    """Update the stored last login date of recently active players from the last day's sessions."""
    users, session_log = read_exports(spark, data_dir, USERS, SESSIONS)
    store = Store(spark, store_dir)
    if not store.exists(USERS):
        store[USERS].replace(users)
    return update_last_logins(store, session_log, period.last_day)


def activity_rollup(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Aggregate the session, battle and gacha logs per player and day, and write the result partitioned by date."""
    rollup = activity.activity_rollup(
        *read_exports(spark, data_dir, SESSIONS, BATTLES, DRAWS)
    )
    return Store(spark, store_dir).write(ACTIVITY_ROLLUP, rollup)


def activity_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile client-reported daily activity with server session logs to assess KPI reliability."""
    return activity.activity_reconciliation(
        *read_exports(spark, data_dir, EVENTS, SESSIONS)
    )
