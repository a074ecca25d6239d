"""Load the game's exports into the store with a full backfill or a nightly incremental refresh."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when

from lootlens.functions.dates import is_in_dates
from lootlens.functions.numbers import total
from lootlens.operators.frames import union_by_name
from lootlens.operators.gacha import unit_inventory
from lootlens.operators.reconciliation import find_missing_rows
from lootlens.period import Period
from lootlens.plans.deliveries import (
    Backlog,
    get_applied_deliveries,
    applied_run_date,
    find_backlog,
    find_deliveries_outside_days,
    delivery_marks,
    has_manifest,
    record_deliveries,
)
from lootlens.plans.ledger import merge_payments
from lootlens.plans.maintenance import (
    merge_inventory,
    rebuild_marts,
    update_last_logins,
)
from lootlens.plans.suppression import exclude_erased_accounts
from lootlens.runtime import run_concurrently
from lootlens.sources.day_log import DayLog
from lootlens.sources.store import Store
from lootlens.sources.sync import sync_changes
from lootlens.sources.tables import (
    CATALOGUE_TABLES,
    DERIVED_TABLES,
    DRAWS,
    INVENTORY,
    LEDGER,
    LOGS,
    METRICS,
    PURCHASES,
    RAW_LOGS,
    SERVING_TABLES,
    SESSIONS,
    SNAPSHOT,
    USERS,
    Table,
    TableSource,
)

MODES = ("backfill", "incremental")
STORE_TABLES = (USERS, *CATALOGUE_TABLES, *LOGS, *DERIVED_TABLES)

# These columns depend on earlier days, so their totals show whether a late delivery was propagated.
_CONTROL_COLUMNS = {LEDGER: "payment_count", SNAPSHOT: "total_playtime", METRICS: "dau"}


def refresh_store(
    source: TableSource,
    store: Store,
    mode: str,
    period: Period,
    archive: Store | None = None,
) -> dict[Table, Backlog]:
    """Refresh the store through the period's last day and sync it to ``archive``, if given.

    'backfill' loads every day missing from the store. 'incremental' loads unrecorded deliveries and late parts of
    recorded ones, regardless of arrival order, writing each row to its event date partition. It also updates last
    logins and the inventory, and returns the processed backlog per log. Both modes then rebuild the marts from the
    stored logs. The archive receives the unpartitioned tables and every day changed since the last sync; after a
    backfill, it also receives any other missing days. Rows of accounts erased from the store are excluded.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {', '.join(MODES)}, not {mode!r}")
    if mode == "backfill":
        _backfill(source, store)
        backlogs, archive_from = {}, date.min
    else:
        backlogs = _ingest_deliveries(source, store, period.last_day)
        archive_from = period.last_day
    rebuild_marts(store, store.read(USERS), period)
    if archive is not None:
        sync_changes(store, archive, archive_from)
    return backlogs


def run_nightly(
    source: TableSource, store: Store, period: Period, archive: Store | None = None
) -> DataFrame:
    """Run an incremental refresh and report each table's before and after row counts and number of affected days."""
    tables = [
        table
        for table in STORE_TABLES
        if table in DERIVED_TABLES or source.exists(table)
    ]
    counts_before = run_concurrently(
        store.spark, lambda table: store.read(table).count(), tables
    )
    backlogs = refresh_store(source, store, "incremental", period, archive)
    counts_after = run_concurrently(
        store.spark, lambda table: store.read(table).count(), tables
    )
    days_touched = [
        len(backlogs[table].days) if table.by_day else None for table in tables
    ]
    return store.spark.createDataFrame(
        list(
            zip(
                (table.name for table in tables),
                counts_before,
                counts_after,
                days_touched,
            )
        ),
        "table_name STRING, rows_before BIGINT, rows_after BIGINT, days_touched BIGINT",
    )


def catch_up(
    source: TableSource, store: Store, archive: Store, period: Period
) -> DataFrame:
    """Run an incremental refresh after missed runs or late deliveries and return :func:`build_daily_load_report`."""
    refresh_store(source, store, "incremental", period, archive)
    return build_daily_load_report(store, archive)


def fill_missing_days(source: TableSource, store: Store, table: Table) -> None:
    """Backfill a log's missing date partitions, assigning sequence numbers to payments as they are loaded.

    A delivery with rows in an existing partition stays pending, so the next incremental run loads those rows.
    """
    source_df = source.read(table)
    log = store[LEDGER if table == PURCHASES else table]
    log.recover()
    existing_days = log.days()
    missing_df = exclude_erased_accounts(store, log.missing_from(source_df))
    if table == PURCHASES:
        merge_payments(store, missing_df)
    else:
        log.fill_missing_days(missing_df)
    record_deliveries(
        log,
        find_deliveries_outside_days(log, source_df, existing_days),
        marks=delivery_marks(source_df),
    )


def count_stored_rows(store: Store) -> DataFrame:
    """Count stored rows per table and day. The day is null for tables without a date column."""
    labels_df = union_by_name(
        *run_concurrently(
            store.spark, lambda table: _read_row_labels(store, table), STORE_TABLES
        )
    )
    return labels_df.groupBy("table_name", "day").agg(count("*").alias("row_count"))


def build_daily_load_report(store: Store, archive: Store) -> DataFrame:
    """Report stored rows, archived rows (raw logs only) and the last run that added rows, per log or mart and day.

    A run that completes a delivery counts for every day in that delivery.
    ``control_total`` sums the ledger's ``payment_count``, the snapshot's ``total_playtime`` and the KPIs' ``dau``.
    """

    def aggregate_by_day(
        source: Store, table: Table, *agg_exprs: Column, extra_keys: Sequence[str] = ()
    ) -> DataFrame:
        daily_df = (
            source.read(table)
            .groupBy(table.own_day.alias("day"), *extra_keys)
            .agg(*agg_exprs)
        )
        return daily_df.withColumn("table_name", lit(table.name))

    def summarize_table(table: Table) -> DataFrame:
        agg_exprs = [count("*").alias("stored")]
        if table in _CONTROL_COLUMNS:
            agg_exprs.append(F.sum(_CONTROL_COLUMNS[table]).alias("control"))
        if not table.by_day:
            return aggregate_by_day(store, table, *agg_exprs)
        return aggregate_by_day(
            store, table, *agg_exprs, extra_keys=["load_date"]
        ).withColumn("added_on", applied_run_date(store[table]))

    # Aggregate each table first, so table names and run dates are added to a few totals instead of every row.
    stored_dfs = run_concurrently(
        store.spark, summarize_table, (*RAW_LOGS, *SERVING_TABLES)
    )
    archived_dfs = run_concurrently(
        store.spark,
        lambda log: aggregate_by_day(archive, log, count("*").alias("archived")),
        RAW_LOGS,
    )
    is_archived = col("table_name").isin([log.name for log in RAW_LOGS])
    return (
        union_by_name(*stored_dfs, *archived_dfs)
        .groupBy("table_name", "day")
        .agg(
            total("stored").alias("row_count"),
            when(is_archived, total("archived")).alias("archived_rows"),
            F.max("added_on").alias("last_added_on"),
            F.sum("control").alias("control_total"),
        )
    )


def _read_row_labels(store: Store, table: Table) -> DataFrame:
    return store.read(table).select(
        lit(table.name).alias("table_name"), table.own_day.alias("day")
    )


def _backfill(source: TableSource, store: Store) -> None:
    def load_table(table: Table) -> None:
        if table.by_day:
            fill_missing_days(source, store, table)
        elif table == USERS:
            stored_logins_df = store.read(USERS).select(
                "user_id", col("last_login_date").alias("stored_login")
            )
            users_df = exclude_erased_accounts(store, source.read(USERS)).join(
                stored_logins_df, "user_id", "left"
            )
            store[USERS].replace(
                users_df.withColumn(
                    "last_login_date", greatest("last_login_date", "stored_login")
                )
            )
        else:
            store[table].replace(source.read(table))
        if table == DRAWS:
            store[INVENTORY].replace(unit_inventory(store.read(DRAWS)))

    run_concurrently(
        store.spark,
        load_table,
        [*LOGS, USERS, *filter(source.exists, CATALOGUE_TABLES)],
    )


def _ingest_deliveries(
    source: TableSource, store: Store, run_date: date
) -> dict[Table, Backlog]:
    """Load pending deliveries and return the processed backlog per log.

    Deliveries are recorded last and all earlier steps are idempotent, so an interrupted run is safe to retry.
    """

    def load_table(table: Table) -> Backlog | None:
        if not table.by_day:
            store[table].replace(source.read(table))
            return None
        backlog = find_backlog(store[table], source.read(table))
        backlog = backlog._replace(rows=exclude_erased_accounts(store, backlog.rows))
        if table == PURCHASES:
            merge_payments(store, backlog.rows)
        else:
            _append_new_rows(store[table], backlog)
        if table == SESSIONS:
            _replay_logins(
                store,
                backlog,
                run_date,
                exclude_erased_accounts(store, source.read(USERS)),
            )
        if table == DRAWS and store.exists(DRAWS):
            _merge_draws(store, backlog)
        record_deliveries(store[table], backlog.deliveries, run_date, backlog.marks)
        return backlog

    return dict(
        zip(
            LOGS,
            run_concurrently(
                store.spark,
                load_table,
                [*LOGS, *filter(source.exists, CATALOGUE_TABLES)],
            ),
        )
    )


def _append_new_rows(log: DayLog, backlog: Backlog) -> None:
    """Append pending deliveries, skipping rows already written by an earlier part, attempt or backfill."""
    log.recover()
    if not backlog.deliveries:
        return
    stored_df = log.read(backlog.days).filter(
        is_in_dates("load_date", backlog.deliveries)
    )
    log.append(
        backlog.rows
        if stored_df.isEmpty()
        else find_missing_rows(backlog.rows, stored_df, log.table.own_day)
    )


def _replay_logins(
    store: Store, backlog: Backlog, run_date: date, signups_df: DataFrame
) -> None:
    """Update last logins by replaying every day since the oldest pending delivery.

    The replay is needed because a login only counts if the previous one is recent.
    """
    log = store[SESSIONS]
    since = min([*backlog.deliveries, run_date]) if has_manifest(log) else run_date
    update_last_logins(
        store,
        log.read(day for day in log.days() if since <= day <= run_date),
        run_date,
        signups_df,
        since,
    )


def _merge_draws(store: Store, backlog: Backlog) -> None:
    """Merge pending draws into the inventory.

    An out-of-order delivery or part also corrects acquisition dates already set by a later delivery.
    """
    merge_inventory(store, backlog.rows if backlog.deliveries else None)
    latest_applied = max(get_applied_deliveries(store[DRAWS]), default=date.min)
    if late_deliveries := [
        delivery for delivery in backlog.deliveries if delivery <= latest_applied
    ]:
        store[INVENTORY].append(
            unit_inventory(
                backlog.rows.filter(is_in_dates("load_date", late_deliveries))
            )
        )
