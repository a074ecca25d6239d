"""Delete the rows of erased accounts from a store and its archive.

Each folder containing such rows is rewritten without them. The job never deletes folders, so it only logs a warning
for data it cannot rewrite: files left by interrupted writes, and streaming checkpoints.
"""

import logging
from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from lootlens.functions.numbers import total
from lootlens.operators.frames import broadcast_if_small, union_by_name
from lootlens.operators.kpis import daily_game_metrics
from lootlens.period import Period
from lootlens.plans.suppression import record_erased_accounts
from lootlens.runtime import checkpointed, run_concurrently
from lootlens.sources.day_log import DayLog
from lootlens.sources.location import Location
from lootlens.sources.store import Store
from lootlens.sources.sync import sync_changes
from lootlens.sources.tables import (
    ACTIVITY_ROLLUP,
    BATTLE_PARTIES,
    EVENTS,
    INVENTORY,
    LEDGER,
    LOGS,
    MARKETING,
    METRICS,
    PURCHASES,
    RAW_LOGS,
    SNAPSHOT,
    USERS,
    Table,
    TableSource,
)
from lootlens.sources.whole_table import UnpartitionedTable
from lootlens.streaming.kpis import PLAYER_DAYS
from lootlens.streaming.landing import CHECKPOINTS_FOLDER

log = logging.getLogger(__name__)

REPORTED_TABLES = (*LOGS, INVENTORY, SNAPSHOT)
_PARTITIONED_LOGS = (
    *RAW_LOGS,
    EVENTS,
    LEDGER,
    MARKETING,
    ACTIVITY_ROLLUP,
    BATTLE_PARTIES,
    PLAYER_DAYS,
)


def find_orphaned_accounts(source: TableSource) -> DataFrame:
    """Return each ``user_id`` that appears in a log but is missing from the users table."""
    log_user_ids = (
        union_by_name(*(source.read(table).select("user_id") for table in LOGS))
        .dropna()
        .distinct()
    )
    return log_user_ids.join(source.read(USERS), "user_id", "left_anti")


def erase_players(
    store: Store, archive: Store, accounts: DataFrame, period: Period
) -> DataFrame:
    """Delete all rows for ``accounts(user_id)`` from every table, including old versions, and recompute the KPIs.

    All other tables are at player grain, so they need no recomputation. Log partitions with no matching rows are not
    rewritten, and rows with a null user are kept. Pending work is derived from the data, so an interrupted job is safe
    to rerun. Later batch jobs filter these accounts out of the exports. Republish to purge the serving tables.

    Returns one row per table and day for the logs, inventory and snapshot: the row counts before and after, the number
    of erased accounts and, for raw logs, the archive row count.
    """
    erased_ids = broadcast_if_small(accounts.select("user_id").dropna().distinct())
    run_concurrently(
        store.spark,
        lambda target: record_erased_accounts(target, erased_ids),
        (store, archive),
    )
    run_concurrently(
        store.spark,
        DayLog.recover,
        [target[table] for target in (store, archive) for table in _PARTITIONED_LOGS],
    )
    stored_rows = _union_table_rows(store, REPORTED_TABLES)
    affected_users = stored_rows.join(erased_ids, "user_id", "left_semi").distinct()
    counts_before = checkpointed(
        union_by_name(
            _count_by_table_and_day(stored_rows, "rows_before"),
            _count_by_table_and_day(affected_users, "erased_users"),
        )
    )

    _delete_account_rows(store, erased_ids)
    if store.exists(METRICS):
        metric_inputs = map(store.read, (EVENTS, PURCHASES, USERS))
        store[METRICS].replace_if_different(
            daily_game_metrics(*metric_inputs, period.launch, period.last_day)
        )
        archive[METRICS].replace_if_different(store.read(METRICS))
    # Copying the rewritten partitions is cheaper than rewriting them again, and saves the next nightly run a copy.
    sync_changes(store, archive, date.max, RAW_LOGS)
    _delete_account_rows(archive, erased_ids)

    counts_after = _count_by_table_and_day(
        _union_table_rows(store, REPORTED_TABLES), "rows_after"
    ), _count_by_table_and_day(_union_table_rows(archive, RAW_LOGS), "archived_rows")
    archived_count = when(
        col("table_name").isin([table.name for table in RAW_LOGS]),
        total("archived_rows"),
    )
    aggregates = (
        total(name).alias(name)
        for name in ("rows_before", "rows_after", "erased_users")
    )
    return (
        union_by_name(counts_before, *counts_after)
        .groupBy("table_name", "day")
        .agg(*aggregates, archived_count.alias("archived_rows"))
    )


def _delete_account_rows(store: Store, erased_ids: DataFrame) -> None:
    zones = [
        store.root / zone for zone in store.root.names() if zone != CHECKPOINTS_FOLDER
    ]
    logs = [store[table] for table in _PARTITIONED_LOGS]
    tables = [
        *logs,
        *(
            table
            for zone in zones
            for table in _discover_unpartitioned_tables(
                zone, {day_log.folder.uri for day_log in logs}
            )
        ),
    ]
    run_concurrently(store.spark, lambda table: table.take_out(erased_ids), tables)
    skipped_folders = [
        store.root / CHECKPOINTS_FOLDER,
        *(folder for table in tables for folder in table.leftovers()),
    ]
    for folder in filter(Location.exists, skipped_folders):
        log.warning(
            "Not rewriting %s, which may still hold rows of erased accounts", folder
        )


def _discover_unpartitioned_tables(
    folder: Location, log_uris: set[str]
) -> Iterator[UnpartitionedTable]:
    """Recursively yield the tables under a folder (features, scores, reports, etc.), skipping ``log_uris``."""
    table = UnpartitionedTable(Table(folder.uri, ""), folder)
    if table.exists():
        yield table
    elif folder.uri not in log_uris:
        for name in folder.folder_names():
            yield from _discover_unpartitioned_tables(folder / name, log_uris)


def _union_table_rows(store: Store, tables: Sequence[Table]) -> DataFrame:
    def read_with_table_name(table: Table) -> DataFrame:
        return store.read(table).select(
            lit(table.name).alias("table_name"), table.own_day.alias("day"), "user_id"
        )

    return union_by_name(*run_concurrently(store.spark, read_with_table_name, tables))


def _count_by_table_and_day(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy("table_name", "day").agg(count("*").alias(count_column))
