"""Table definitions: name, zone, schema and date column.

Tables are read and written with these schemas, so an empty table keeps its columns and query planning
needs no schema inference. A column missing from an export is read as null.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


class MissingTableError(FileNotFoundError):
    """Raised when a required table does not exist."""


@dataclass(frozen=True)
class Table:
    """A table definition.

    ``ddl`` is the schema, limited to scalar types; without it no schema is enforced. ``dated_by`` names
    the event date column. A ``by_day`` table is partitioned by event date, with one folder per day; other
    tables are unpartitioned.

    A table with a ``fold`` function is merge-on-read. Each write holds one row per key, and ``fold`` merges
    all writes into one row per key at read time, so an upsert only has to write its own rows.
    """

    name: str
    zone: str
    ddl: str | None = None
    dated_by: str | None = None
    by_day: bool = False
    fold: Callable[[DataFrame], DataFrame] | None = None

    @property
    def columns(self) -> list[str]:
        """The column names in the declared schema."""
        return [field.split()[0] for field in self.ddl.split(",")]

    @property
    def own_day(self) -> Column:
        """The row's event date, or null if the table has no date column."""
        return (col(self.dated_by) if self.dated_by else lit(None)).cast("date")

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in schema order and cast them to the declared types."""
        if self.ddl is None:
            return df
        fields = (field.split() for field in self.ddl.split(","))
        return df.selectExpr(
            *(f"CAST({name} AS {data_type}) AS {name}" for name, data_type in fields)
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return spark.createDataFrame([], self.ddl).limit(0)

    def with_columns(self, ddl: str) -> "Table":
        """Return a copy of this definition with additional columns."""
        return replace(self, ddl=f"{self.ddl}, {ddl}")


class TableSource(Protocol):
    """Interface for reading tables."""

    spark: SparkSession

    def exists(self, table: Table) -> bool: ...

    def read(self, table: Table) -> DataFrame: ...


USERS = Table(
    "users",
    "raw",
    "user_id STRING, signup_date DATE, first_login_date DATE, last_login_date DATE, country STRING, "
    "device_type STRING, acquisition_channel STRING, acquisition_cost DOUBLE, ab_group STRING",
)
UNITS = Table(
    "unit_stats",
    "raw",
    "unit_id BIGINT, unit_name STRING, unit_grade STRING, unit_type STRING, unit_series STRING, "
    "strong_stage_type STRING",
)
PILOTS = Table(
    "pilot_stats",
    "raw",
    "pilot_id BIGINT, pilot_name STRING, pilot_grade STRING, pilot_skill STRING",
)
SYNERGIES = Table(
    "pilot_unit_synergy",
    "raw",
    "pilot_id BIGINT, unit_id BIGINT, synergy_grade STRING, bonus_rate DOUBLE",
)
PICKUPS = Table(
    "gacha_event_log",
    "raw",
    "event_id BIGINT, unit_id BIGINT, event_start_date DATE, event_end_date DATE",
)

SESSIONS = Table(
    "session_log",
    "raw",
    "session_id STRING, user_id STRING, login_time TIMESTAMP_NTZ, logout_time TIMESTAMP_NTZ, "
    "session_duration BIGINT, load_date DATE",
    dated_by="login_time",
    by_day=True,
)
DRAWS = Table(
    "gacha_history",
    "raw",
    "user_id STRING, gacha_date DATE, gacha_type STRING, result_grade STRING, result_unit_id BIGINT, "
    "cost_amount BIGINT, load_date DATE",
    dated_by="gacha_date",
    by_day=True,
)
BATTLES = Table(
    "stage_clear_log",
    "raw",
    "battle_id BIGINT, user_id STRING, stage_id BIGINT, attempt_count BIGINT, clear_yn BOOLEAN, "
    "clear_time_sec BIGINT, used_item_yn BOOLEAN, event_date DATE, load_date DATE",
    dated_by="event_date",
    by_day=True,
)
SLOTS = Table(
    "stage_unit_log",
    "raw",
    "battle_id BIGINT, user_id STRING, stage_id BIGINT, unit_id BIGINT, pilot_id BIGINT, "
    "slot_position BIGINT, clear_yn BOOLEAN, event_date DATE, load_date DATE",
    dated_by="event_date",
    by_day=True,
)
LINEUPS = Table(
    "party_composition_log",
    "raw",
    "battle_id BIGINT, user_id STRING, stage_id BIGINT, unit_ids STRING, synergy_type STRING, "
    "clear_yn BOOLEAN, event_date DATE, load_date DATE",
    dated_by="event_date",
    by_day=True,
)

EVENTS = Table(
    "game_events",
    "analytics",
    "user_id STRING, event_date DATE, login_yn BOOLEAN, playtime_minutes BIGINT, level BIGINT, "
    "stage_clear_yn BOOLEAN, gacha_result STRING, gacha_try_count BIGINT, item_use_count BIGINT, "
    "session_count BIGINT, consecutive_login_days BIGINT, provisional_risk DOUBLE, load_date DATE",
    dated_by="event_date",
    by_day=True,
)
PURCHASES = Table(
    "purchases",
    "analytics",
    "purchase_id BIGINT, user_id STRING, purchase_date DATE, purchase_amount DOUBLE, item_category STRING, "
    "load_date DATE",
    dated_by="purchase_date",
    by_day=True,
)
MARKETING = Table(
    "marketing_events",
    "analytics",
    "user_id STRING, campaign_date DATE, impression_yn BOOLEAN, click_yn BOOLEAN, conversion_yn BOOLEAN, "
    "reward_amount DOUBLE, ad_cost DOUBLE, ad_revenue DOUBLE, load_date DATE",
    dated_by="campaign_date",
    by_day=True,
)

# Payments, pickups and synergies are stored under their source table names with these additional columns.
LEDGER = PURCHASES.with_columns(
    "is_first_purchase BOOLEAN, payment_count BIGINT, cumulative_amount DOUBLE, lifetime_amount DOUBLE"
)
PICKUP_TOTALS = PICKUPS.with_columns(
    "total_gacha_count BIGINT, unique_user_count BIGINT"
)
DISTINCT_SYNERGIES = SYNERGIES.with_columns("listed_rows BIGINT")

INVENTORY = Table(
    "user_unit_inventory",
    "raw",
    "user_id STRING, unit_id BIGINT, acquired_date DATE, enhance_level BIGINT, is_favorite BOOLEAN",
    dated_by="acquired_date",
    fold=lambda df: df.groupBy("user_id", "unit_id").agg(
        F.min("acquired_date").alias("acquired_date"),
        F.max("enhance_level").alias("enhance_level"),
        F.max("is_favorite").alias("is_favorite"),
    ),
)
SNAPSHOT = Table(
    "user_daily_snapshot",
    "raw",
    "user_id STRING, snapshot_date DATE, level BIGINT, total_playtime BIGINT, total_gacha BIGINT, "
    "total_spent DOUBLE, last_login_date DATE, churn_risk_score DOUBLE",
    dated_by="snapshot_date",
)
METRICS = Table(
    "daily_game_metrics",
    "raw",
    "metric_date DATE, dau BIGINT, dnu BIGINT, mau BIGINT, pcu BIGINT, acu DOUBLE, total_revenue DOUBLE, "
    "total_gacha_count BIGINT, pur DOUBLE, arpu DOUBLE, arppu DOUBLE",
    dated_by="metric_date",
)

ACTIVITY_ROLLUP = Table(
    "activity_rollup",
    "analytics",
    "user_id STRING, event_date DATE, login_yn BOOLEAN, playtime_minutes BIGINT, level BIGINT, "
    "stage_clear_yn BOOLEAN, gacha_result STRING, gacha_try_count BIGINT, item_use_count BIGINT, "
    "session_count BIGINT, consecutive_login_days BIGINT",
    dated_by="event_date",
    by_day=True,
)
BATTLE_PARTIES = Table(
    "battle_parties",
    "analytics",
    "battle_id BIGINT, user_id STRING, stage_id BIGINT, unit_ids STRING, slot_count BIGINT, "
    "clear_yn BOOLEAN, event_date DATE",
    dated_by="event_date",
    by_day=True,
)
USER_SKETCHES = Table(
    "daily_user_sketches",
    "analytics",
    "event_date DATE, event_rows BIGINT, users BINARY",
    dated_by="event_date",
)

CHURN_FEATURES = Table(
    "churn_features",
    "features",
    "user_id STRING, max_level BIGINT, total_playtime BIGINT, total_gacha BIGINT, total_spent DOUBLE, "
    "churn_risk_score DOUBLE, active_days BIGINT, avg_daily_playtime DOUBLE, avg_sessions DOUBLE, "
    "max_consec_login BIGINT, is_churned BIGINT",
)
LTV_FEATURES = Table(
    "ltv_features",
    "features",
    "user_id STRING, max_level BIGINT, total_playtime BIGINT, total_gacha BIGINT, total_spent DOUBLE, "
    "purchase_count BIGINT, avg_purchase_amount DOUBLE, ltv_30d DOUBLE",
)
CHURN_SCORES = Table(
    "churn_scores",
    "features",
    "user_id STRING, churn_risk_score DOUBLE, scored_on DATE",
)
SCORED_SNAPSHOT = SNAPSHOT.with_columns("scored_on DATE")

CATALOGUE_TABLES = (UNITS, PILOTS, SYNERGIES, PICKUPS)
RAW_LOGS = (SESSIONS, DRAWS, BATTLES, SLOTS, LINEUPS)
ANALYTICS_LOGS = (EVENTS, PURCHASES, MARKETING)
LOGS = RAW_LOGS + ANALYTICS_LOGS
DERIVED_TABLES = (INVENTORY, SNAPSHOT, METRICS)
RAW_ZONE_TABLES = (USERS, *CATALOGUE_TABLES, *RAW_LOGS, *DERIVED_TABLES)
SERVING_TABLES = (EVENTS, LEDGER, MARKETING, SNAPSHOT, METRICS)
