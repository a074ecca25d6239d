"""Reconcile the stored logs against the source and repair any discrepancies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from lootlens.operators.frames import union_by_name
from lootlens.operators.gacha import unit_inventory
from lootlens.operators.payments import purchase_ledger
from lootlens.operators.reconciliation import reconcile
from lootlens.period import Period
from lootlens.plans.maintenance import rebuild_marts
from lootlens.plans.suppression import exclude_erased_accounts
from lootlens.runtime import run_concurrently
from lootlens.sources.store import Store
from lootlens.sources.tables import (
    DRAWS,
    INVENTORY,
    LEDGER,
    LOGS,
    PURCHASES,
    USERS,
    Table,
    TableSource,
)


def reconcile_store(
    source: TableSource, store: Store, logs: Sequence[Table] = LOGS
) -> DataFrame:
    """Return source, stored and unmatched row counts with a ``status``, per log, event date and delivery.

    The comparison uses actual file contents, so it also detects deleted partitions and dates altered inside a file.
    The store is not modified. ``source`` may itself be a store, to audit an archive against it. Rows of erased
    accounts are excluded from the source side.
    """

    def reconcile_log(log: Table) -> DataFrame:
        reconciliation = reconcile(
            exclude_erased_accounts(store, source.read(log)),
            store[log].read_as_written(),
            log.own_day,
        )
        return reconciliation.select(lit(log.name).alias("table_name"), "*")

    return union_by_name(*run_concurrently(store.spark, reconcile_log, logs))


def repair_store(source: TableSource, store: Store, period: Period) -> DataFrame:
    """Overwrite only the date partitions that differ from ``source``, then rebuild the inventory and marts.

    Payments are renumbered from the first affected day onward. ``source`` is authoritative except for erased accounts.
    The next nightly run archives the repaired partitions, and an interrupted repair is safe to rerun.
    Returns the original, restored, removed and final row counts for each log and mismatched day.
    """

    def repair_log(table: Table) -> DataFrame:
        log = store[LEDGER if table == PURCHASES else table]
        log.recover()
        count_aliases = {
            "stored_rows": "rows_before",
            "missing_rows": "rows_restored",
            "extra_rows": "rows_removed",
        }
        daily_counts = reconcile_store(source, store, [table]).groupBy(
            "table_name", "day"
        )
        daily_counts = daily_counts.agg(
            *(
                F.sum(count_col).alias(alias)
                for count_col, alias in count_aliases.items()
            )
        )
        mismatches = daily_counts.filter("rows_restored + rows_removed > 0").collect()
        affected_days = {row.day for row in mismatches if row.day}.union(
            log.misfiled_days() if mismatches else []
        )
        if affected_days:
            source_df = exclude_erased_accounts(store, source.read(table))
            if table == PURCHASES:
                source_df, affected_days = purchase_ledger(source_df), affected_days | {
                    day for day in log.days() if day > min(affected_days)
                }
            log.restate_days(
                source_df.filter(table.own_day.isin(affected_days)), affected_days
            )
        counts_after = (
            log.read(affected_days)
            .groupBy(table.own_day.alias("day"))
            .agg(count("*").alias("rows_after"))
        )
        report = store.spark.createDataFrame(mismatches, daily_counts.schema).join(
            counts_after, "day", "left"
        )
        return report.select(
            *daily_counts.columns, zeroifnull("rows_after").alias("rows_after")
        )

    reports = run_concurrently(store.spark, repair_log, LOGS)
    store[INVENTORY].replace(unit_inventory(store.read(DRAWS)))
    rebuild_marts(store, exclude_erased_accounts(store, source.read(USERS)), period)
    return union_by_name(*reports)
