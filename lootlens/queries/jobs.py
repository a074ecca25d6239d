"""End-to-end jobs and data quality checks that run directly on the exported tables."""

from pyspark.sql import DataFrame, SparkSession

from lootlens.operators import validation
from lootlens.period import DEFAULT_PERIOD, Period
from lootlens.plans import dashboard, model_refresh, publish, quarantine, refresh
from lootlens.sources.adhoc import run_sql
from lootlens.sources.exports import Exports, read_exports
from lootlens.sources.player_buckets import PlayerBuckets
from lootlens.sources.store import Store
from lootlens.sources.tables import EVENTS, LOGS, PURCHASES
from lootlens.sources.warehouse import Warehouse

TOP_SPENDERS = """
WITH players AS (
    SELECT user_id, count(*) AS active_days, max(snapshot_date) AS last_active_date
    FROM user_daily_snapshot GROUP BY user_id
), payers AS (
    SELECT user_id, sum(CAST(purchase_amount AS DECIMAL(18, 2))) AS revenue, count(*) AS payments
    FROM purchases GROUP BY user_id
)
SELECT user_id, CAST(coalesce(revenue, 0) AS DOUBLE) AS revenue, coalesce(payments, 0) AS payments,
       active_days, last_active_date
FROM players LEFT JOIN payers USING (user_id)
ORDER BY revenue DESC, user_id
"""


def backfill_refresh(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    store_dir: str | None = None,
) -> DataFrame:
    """Backfill the store from the exports and return row counts per table and day."""
    store = Store(spark, store_dir)
    refresh.refresh_store(Exports(spark, data_dir), store, "backfill", period)
    return refresh.count_stored_rows(store)


def validate_logs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate the logs against the game's rules and catalogues, and quarantine invalid rows."""
    return quarantine.validate_logs(Exports(spark, data_dir), Store(spark, store_dir))


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each log's delivery lag distribution, which shows how soon a day's metrics are reliable."""
    return validation.delivery_lateness(
        {log: Exports(spark, data_dir).read(log) for log in LOGS}
    )


def dashboard_reports(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    store_dir: str | None = None,
) -> DataFrame:
    """Publish the five serving tables, build and store the fourteen dashboard reports, and return their row counts."""
    warehouse = Warehouse.scratch(spark)
    publish.publish_tables(
        warehouse, publish.build_serving_tables(Exports(spark, data_dir), period)
    )
    return dashboard.store_reports(warehouse, Store(spark, store_dir), period)


def publish_player_buckets(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    store_dir: str | None = None,
) -> DataFrame:
    """Publish activity, payments and the snapshot in 16 buckets by player, and return totals per table and player."""
    warehouse = Warehouse.scratch(spark)
    publish.publish_tables(
        warehouse,
        publish.build_player_tables(*read_exports(spark, data_dir, EVENTS, PURCHASES)),
    )
    return publish.publish_player_buckets(
        PlayerBuckets(warehouse), Store(spark, store_dir), period
    )


def weekly_model_refresh(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    store_dir: str | None = None,
) -> DataFrame:
    """Train all four models, score the players, and return the published snapshot with the new scores."""
    store = Store(spark, store_dir)
    return model_refresh.refresh_models(
        Exports(spark, data_dir), store, Warehouse.scratch(spark), period
    )


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    sql: str = TOP_SPENDERS,
) -> DataFrame:
    """The first 500 rows of any SQL query over the five served tables; by default the top spenders."""
    tables = publish.build_serving_tables(Exports(spark, data_dir), period)
    result = run_sql(spark, {table.name: df for table, df in tables.items()}, sql)
    if result.error:
        raise ValueError(result.error)
    return result.rows
