"""Full, single-day and incremental syncs of the raw zone to another storage location."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from lootlens.runtime import run_concurrently
from lootlens.sources.day_log import DayLog
from lootlens.sources.store import Store
from lootlens.sources.tables import RAW_ZONE_TABLES, Table

log = logging.getLogger(__name__)


def sync_tables(
    source: Store, destination: Store, tables: Sequence[Table] = RAW_ZONE_TABLES
) -> DataFrame:
    """Copy tables in full, preserving their partitioning and skipping missing or empty tables.

    Return each table's sync status with its row and partition counts at the destination.
    """
    _check_destination(source, destination)

    def sync_table(table: Table) -> tuple[str, str, int, int]:
        source_table = source[table]
        target_table = destination[table]
        if not source_table.exists() or (
            not table.by_day and source_table.read().isEmpty()
        ):
            log.warning("Not copying %s: %s has no rows of it", table.name, source.root)
            return table.name, "skipped", 0, 0
        if not table.by_day:
            _copy_unpartitioned_table(source, destination, table)
        elif not target_table.start_from(source_table, source_table.days()):
            target_table.copy_days(source_table)
        return (
            table.name,
            "copied",
            target_table.read().count(),
            len(target_table.days()) if table.by_day else 0,
        )

    return source.spark.createDataFrame(
        run_concurrently(source.spark, sync_table, tables),
        "table_name STRING, status STRING, row_count BIGINT, day_count BIGINT",
    )


def sync_day(
    source: Store,
    destination: Store,
    day: date,
    tables: Sequence[Table] = RAW_ZONE_TABLES,
) -> list[Table]:
    """Copy each log's ``day`` partition and a snapshot of each unpartitioned table; return the tables copied.

    Missing tables and logs without that partition are skipped.
    """
    _check_destination(source, destination)

    def sync_table(table: Table) -> None:
        if table.by_day:
            destination[table].copy_days(source[table], [day])
        else:
            _copy_unpartitioned_table(source, destination, table)

    tables_to_sync = [
        table
        for table in tables
        if (day in source[table].days() if table.by_day else source.exists(table))
    ]
    run_concurrently(source.spark, sync_table, tables_to_sync)
    return tables_to_sync


def sync_changes(
    source: Store,
    destination: Store,
    since: date = date.min,
    tables: Sequence[Table] = RAW_ZONE_TABLES,
) -> dict[Table, list[date]]:
    """Copy each log's stale partitions and a snapshot of each unpartitioned table; return the dates copied per table.

    :func:`find_stale_partitions` relies only on the state of the two stores, so the next sync catches up
    after skipped or interrupted runs.
    """
    _check_destination(source, destination)

    def sync_table(table: Table) -> list[date]:
        if not table.by_day:
            _copy_unpartitioned_table(source, destination, table)
            return []
        stale_days = find_stale_partitions(source[table], destination[table], since)
        if stale_days and not destination[table].start_from(source[table], stale_days):
            destination[table].copy_days(source[table], stale_days)
        return stale_days

    existing_tables = list(filter(source.exists, tables))
    return dict(
        zip(
            existing_tables, run_concurrently(source.spark, sync_table, existing_tables)
        )
    )


def find_stale_partitions(
    source_log: DayLog, target_log: DayLog, since: date = date.min
) -> list[date]:
    """Return partition dates of any age whose version stamps differ, plus those the target lacks from ``since`` on."""
    source_stamps = source_log.stamps()
    target_stamps = target_log.stamps()
    target_days = set(target_log.days())
    return [
        day
        for day in source_log.days()
        if source_stamps.get(day) != target_stamps.get(day)
        or day >= since
        and day not in target_days
    ]


def archived_rows(
    destination: Store, day: date, tables: Sequence[Table] = RAW_ZONE_TABLES
) -> DataFrame:
    """Return per-table counts of rows copied by :func:`sync_day` and total rows at the destination."""

    def count_rows(table: Table) -> tuple[str, int, int]:
        total_rows = destination.read(table).count()
        return (
            table.name,
            destination[table].read([day]).count() if table.by_day else total_rows,
            total_rows,
        )

    return destination.spark.createDataFrame(
        run_concurrently(destination.spark, count_rows, tables),
        "table_name STRING, rows_copied BIGINT, rows_at_destination BIGINT",
    )


def _copy_unpartitioned_table(source: Store, destination: Store, table: Table) -> None:
    # Skip the declared schema to preserve any columns added by jobs, such as per-pickup totals.
    schemaless_table = replace(table, ddl=None)
    destination[schemaless_table].replace(source.read(schemaless_table))


def _check_destination(source: Store, destination: Store) -> None:
    destination.root.make_folder()
    if destination.root.absolute() == source.root.absolute():
        raise ValueError(f"{source.root} cannot be copied onto itself")
