"""Archive-based recovery: repair either replica of a raw log from the other, or restore a lost store.

Neither job needs the raw logs' old exports, so those may expire.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when, zeroifnull

from lootlens.operators.frames import union_by_name
from lootlens.operators.gacha import unit_inventory
from lootlens.operators.reconciliation import compute_fingerprints
from lootlens.period import Period
from lootlens.plans.deliveries import (
    delivery_marks,
    has_manifest,
    infer_applied_deliveries,
    record_deliveries,
)
from lootlens.plans.refresh import catch_up, fill_missing_days
from lootlens.plans.suppression import ERASED_ACCOUNTS, exclude_erased_accounts
from lootlens.runtime import checkpointed, run_concurrently
from lootlens.sources.day_log import PARTITION_COLUMN
from lootlens.sources.store import Store
from lootlens.sources.sync import find_stale_partitions, sync_changes
from lootlens.sources.tables import (
    DRAWS,
    INVENTORY,
    LOGS,
    RAW_LOGS,
    RAW_ZONE_TABLES,
    Table,
    TableSource,
)

log = logging.getLogger(__name__)

# Each partition's checksum and version stamp from the last time both replicas matched. Kept in the store so that a
# stale archive can never override a rebuilt store.
VERIFIED_CHECKSUMS = Table(
    "day_seals",
    "audit",
    "table_name STRING, day DATE, sealed_stamp STRING, sealed ARRAY<BIGINT>",
)

_KEY_COLUMNS = ("table_name", "day")


def scrub_archive(
    store: Store, archive: Store, logs: Sequence[Table] = RAW_LOGS
) -> DataFrame:
    """Compare both replicas of every stored partition, and repair a stale or corrupt one from the other.

    When the replicas match, their checksum is recorded as verified, so later runs can identify which one is corrupt.
    Each replica is scanned once and only aggregates are shuffled. An interrupted job is safe to rerun.

    Returns, per log and day, the readable row counts (``store_rows`` and ``archive_rows``), whether the partition is
    now intact (``is_sound``), and the ``finding``:

    - 'ok': the replicas match each other, and the verified checksum if there is one.
    - 'outdated': the archive was missing the partition's latest change.
    - 'archive_damaged', 'store_damaged': only the other replica matched the verified checksum or, without one, had rows.
    - 'disputed': neither replica is known to be correct. Both are left unchanged, to be repaired from the exports.
    """
    run_concurrently(
        store.spark,
        lambda table: (store[table].recover(), archive[table].recover()),
        logs,
    )
    initial_checks = _compare_checksums(
        store, archive, {table: store[table].days() for table in logs}
    )
    failed_checks = (
        initial_checks.filter(col("finding") != "ok")
        .select(*_KEY_COLUMNS, "finding")
        .collect()
    )

    def repair_partitions(table: Table) -> list[date]:
        def get_failed_days(*findings: str) -> list[date]:
            return sorted(
                day
                for name, day, finding in failed_checks
                if name == table.name and finding in findings
            )

        if days_to_archive := get_failed_days("outdated", "archive_damaged"):
            archive[table].copy_days(store[table], days_to_archive)
        if days_to_restore := get_failed_days("store_damaged"):
            store[table].copy_days(archive[table], days_to_restore)
        if unresolved_days := get_failed_days("disputed"):
            log.warning(
                "No copy of %s is known to be right on %s",
                table.name,
                ", ".join(map(str, unresolved_days)),
            )
        return days_to_archive + days_to_restore

    post_repair_checks = _compare_checksums(
        store,
        archive,
        dict(zip(logs, run_concurrently(store.spark, repair_partitions, logs))),
    )
    verified_partitions = union_by_name(initial_checks, post_repair_checks).filter(
        col("finding") == "ok"
    )
    new_checksums = verified_partitions.select(
        *_KEY_COLUMNS, col("stamp").alias("sealed_stamp"), col("stored").alias("sealed")
    )
    store[VERIFIED_CHECKSUMS].replace(
        union_by_name(
            new_checksums,
            store.read(VERIFIED_CHECKSUMS).join(
                verified_partitions, list(_KEY_COLUMNS), "left_anti"
            ),
        )
    )
    return initial_checks.join(
        verified_partitions.select(*_KEY_COLUMNS, lit(True).alias("is_sound")),
        list(_KEY_COLUMNS),
        "left",
    ).select(
        *_KEY_COLUMNS,
        zeroifnull(col("stored")[0]).alias("store_rows"),
        zeroifnull(col("archived")[0]).alias("archive_rows"),
        "finding",
        isnotnull("is_sound").alias("is_sound"),
    )


def restore_store(
    source: TableSource, store: Store, archive: Store, period: Period
) -> DataFrame:
    """Restore a lost store, load the deliveries missing from the archive, and return the nightly job's daily report.

    The raw zone is restored from the archive, so ``source`` only needs the raw log deliveries since the last archive
    sync. The other three logs are not archived and are fully reloaded from ``source``. The archive never overwrites an
    existing table, so an interrupted restore is safe to rerun. Erased accounts stay excluded. Models are not restored.
    """
    sync_changes(
        archive,
        store,
        tables=[
            table
            for table in (ERASED_ACCOUNTS, *RAW_ZONE_TABLES)
            if not store.exists(table)
        ],
    )

    def restore_log(table: Table) -> None:
        if table not in RAW_LOGS:
            fill_missing_days(source, store, table)
        elif not has_manifest(store[table]):
            # Rebuild the inventory: the store may have been lost between archiving its draws and its inventory.
            if table == DRAWS:
                store[INVENTORY].replace(unit_inventory(store.read(DRAWS)))
            exported_rows = source.read(table)
            applied_deliveries = infer_applied_deliveries(
                store[table], exclude_erased_accounts(store, exported_rows)
            )
            record_deliveries(
                store[table], applied_deliveries, marks=delivery_marks(exported_rows)
            )

    run_concurrently(store.spark, restore_log, LOGS)
    return catch_up(source, store, archive, period)


def _compare_checksums(
    store: Store, archive: Store, days: Mapping[Table, Sequence[date]]
) -> DataFrame:
    """Return the ``stamp``, the ``stored``, ``archived`` and verified checksums, and a finding per log and day."""

    def get_partition_state(table: Table) -> DataFrame:
        def compute_checksums(replica: Store, name: str) -> DataFrame:
            return compute_fingerprints(
                replica[table].read_by_folder(days[table]), PARTITION_COLUMN
            ).toDF("day", name)

        stamps = store[table].stamps()
        stale_days = set(find_stale_partitions(store[table], archive[table]))
        metadata = [(day, stamps.get(day), day in stale_days) for day in days[table]]
        metadata = store.spark.createDataFrame(
            metadata, "day DATE, stamp STRING, is_outdated BOOLEAN"
        ).coalesce(1)
        table_state = union_by_name(
            metadata,
            compute_checksums(store, "stored"),
            compute_checksums(archive, "archived"),
        )
        return table_state.withColumn("table_name", lit(table.name))

    state_rows = union_by_name(
        *run_concurrently(store.spark, get_partition_state, days),
        store.read(VERIFIED_CHECKSUMS),
    )
    merged_state = state_rows.groupBy(*_KEY_COLUMNS).agg(
        *(F.max(name).alias(name) for name in state_rows.drop(*_KEY_COLUMNS).columns)
    )
    return checkpointed(
        merged_state.dropna(subset="is_outdated").withColumn(
            "finding", _classify_integrity()
        )
    )


def _classify_integrity() -> Column:
    store_checksum = col("stored")
    archive_checksum = col("archived")
    verified_checksum = when(
        col("sealed_stamp").eqNullSafe(col("stamp")), col("sealed")
    )
    consensus_checksum = when(
        coalesce(store_checksum == archive_checksum, lit(True)),
        coalesce(store_checksum, archive_checksum),
    )
    expected_checksum = coalesce(verified_checksum, consensus_checksum)
    return (
        when(
            col("is_outdated"),
            when(
                store_checksum == coalesce(verified_checksum, store_checksum),
                "outdated",
            ).otherwise("disputed"),
        )
        .when(
            (store_checksum == expected_checksum)
            & (archive_checksum == expected_checksum),
            "ok",
        )
        .when(store_checksum == expected_checksum, "archive_damaged")
        .when(archive_checksum == expected_checksum, "store_damaged")
        .otherwise("disputed")
    )
