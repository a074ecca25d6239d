"""Weekly load of the five serving tables used by reports and models, and of their copies bucketed by player."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from lootlens.functions.numbers import from_minor_units, to_minor_units, total
from lootlens.operators.frames import union_by_name
from lootlens.operators.kpis import daily_game_metrics
from lootlens.operators.payments import purchase_ledger
from lootlens.operators.snapshots import user_daily_snapshot
from lootlens.period import Period
from lootlens.plans.maintenance import rebuild_marts
from lootlens.plans.model_refresh import write_features
from lootlens.plans.refresh import fill_missing_days
from lootlens.plans.suppression import exclude_erased_accounts
from lootlens.runtime import run_concurrently
from lootlens.sources.player_buckets import PlayerBuckets
from lootlens.sources.store import Store
from lootlens.sources.tables import (
    ANALYTICS_LOGS,
    EVENTS,
    LEDGER,
    MARKETING,
    METRICS,
    PURCHASES,
    SERVING_TABLES,
    SNAPSHOT,
    USERS,
    Table,
    TableSource,
)
from lootlens.sources.warehouse import Warehouse

# The column summed for each table's control total, a quick check that a load is complete.
CONTROL_COLUMNS = {
    EVENTS: "playtime_minutes",
    LEDGER: "purchase_amount",
    MARKETING: "ad_revenue",
    SNAPSHOT: "total_playtime",
    METRICS: "mau",
}
PLAYER_TABLES = (EVENTS, LEDGER, SNAPSHOT)


def publish_week(
    source: TableSource, store: Store, warehouse: Warehouse, period: Period
) -> DataFrame:
    """Backfill the analytics logs, rebuild both marts, publish the serving tables, and return their control totals."""
    run_concurrently(
        store.spark,
        lambda table: fill_missing_days(source, store, table),
        ANALYTICS_LOGS,
    )
    rebuild_marts(store, exclude_erased_accounts(store, source.read(USERS)), period)
    run_concurrently(
        store.spark,
        lambda table: warehouse.publish(table, store.read(table)),
        SERVING_TABLES,
    )
    return compute_control_totals(warehouse)


def build_serving_tables(source: TableSource, period: Period) -> dict[Table, DataFrame]:
    """The five served tables as plans straight over ``source``, for use without a store."""
    events, purchases, marketing, users = map(
        source.read, (EVENTS, PURCHASES, MARKETING, USERS)
    )
    metrics = daily_game_metrics(
        events, purchases, users, period.launch, period.last_day
    )
    return build_player_tables(events, purchases) | {
        MARKETING: marketing,
        METRICS: metrics,
    }


def build_player_tables(
    events: DataFrame, purchases: DataFrame
) -> dict[Table, DataFrame]:
    """The three served tables that hold players' histories."""
    return dict(
        zip(
            PLAYER_TABLES,
            (
                events,
                purchase_ledger(purchases),
                user_daily_snapshot(events, purchases),
            ),
        )
    )


def publish_tables(warehouse: Warehouse, tables: Mapping[Table, DataFrame]) -> None:
    """Replace served tables with these rows, skipping those without any."""
    run_concurrently(
        warehouse.spark, lambda table: warehouse.publish(table, tables[table]), tables
    )


def publish_player_buckets(
    buckets: PlayerBuckets, store: Store, period: Period
) -> DataFrame:
    """Refresh the player-bucketed copies of the serving tables, and write both feature tables from them.

    Returns each player's bucket, row count and control total per table, as read back from the bucketed files.
    """
    run_concurrently(store.spark, buckets.publish, PLAYER_TABLES)
    write_features(buckets, store, period.as_of)

    def aggregate_by_player(table: Table) -> DataFrame:
        df = buckets.read_with_bucket(table).withColumn("units", _control_units(table))
        totals = df.groupBy("user_id", "bucket").agg(
            count("*").alias("row_count"), _control_total()
        )
        return totals.select(lit(table.name).alias("table_name"), "*")

    return union_by_name(*map(aggregate_by_player, PLAYER_TABLES))


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, date range and control total of each non-empty serving table."""
    control_dfs = [
        warehouse.read(table).select(
            lit(table.name).alias("table_name"),
            table.own_day.alias("day"),
            _control_units(table).alias("units"),
        )
        for table in CONTROL_COLUMNS
    ]
    date_bounds = F.min("day").alias("first_date"), F.max("day").alias("last_date")
    return (
        union_by_name(*control_dfs)
        .groupBy("table_name")
        .agg(count("*").alias("row_count"), *date_bounds, _control_total())
    )


def _control_units(table: Table) -> Column:
    # Summing running totals over a whole table can overflow a BIGINT.
    return to_minor_units(CONTROL_COLUMNS[table]).cast("decimal(28,0)")


def _control_total() -> Column:
    return from_minor_units(total("units")).cast("double").alias("control_total")
