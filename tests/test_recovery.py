"""Tests for repairing the store and archive from each other, and for restoring a lost store."""

import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from lootlens.plans import audit, recovery, refresh
from lootlens.plans.recovery import restore_store, scrub_archive
from lootlens.runtime import run_concurrently
from lootlens.sources import tables as t
from lootlens.sources.day_log import DayLog
from lootlens.sources.exports import Exports
from lootlens.sources.location import Location
from lootlens.sources.store import Store
from lootlens.sources.sync import sync_changes, sync_tables
from tests.arrivals import april, nightly_period
from tests.faults import list_data_files, stopping_at
from tests.rows import make_table_df, to_records, write_file

COLUMNS = "user_id gacha_date gacha_type result_grade load_date"
DAYS = range(1, 10)


def make_daily_draws(day):
    """Return three draw rows for the given day in April, two of them identical."""
    return [(user, april(day), "N", None, april(day)) for user in ("U1", "U1", "U2")]


def draws(spark, days):
    return make_table_df(
        spark, t.DRAWS, COLUMNS, [row for day in days for row in make_daily_draws(day)]
    )


def get_partition_dir(replica, day):
    return Path(replica[t.DRAWS].folder.uri) / f"date={april(day)}"


def drop_or_overwrite_partition(replica, day, rows=None):
    """Delete a date partition, or overwrite it with `rows`, directly on disk to bypass DayLog."""
    shutil.rmtree(get_partition_dir(replica, day))
    if rows:
        write_file(
            get_partition_dir(replica, day) / "part.parquet",
            t.DRAWS,
            to_records(COLUMNS, rows),
        )


def corrupt_parquet_file(replica, day):
    # Simulate corruption with arbitrary bytes that are not valid Parquet.
    next(get_partition_dir(replica, day).glob("*.parquet")).write_bytes(b"rotten")


def get_audit_failures(store, archive):
    report = scrub_archive(store, archive, [t.DRAWS]).collect()
    assert sorted(row.day for row in report) == store[t.DRAWS].days()
    return {
        row.day.day: tuple(row[2:])
        for row in report
        if row.finding != "ok" or not row.is_sound
    }


def read_row_counts(replica, table=t.DRAWS):
    return Counter(replica.read(table).collect())


@pytest.fixture
def copied(spark, store, archive):
    store[t.DRAWS].replace_days(draws(spark, DAYS))
    archive[t.DRAWS].copy_days(store[t.DRAWS])
    return read_row_counts(store)


def test_scrub_detects_corrupt_replica_by_checksum_and_repairs_it(
    store, archive, copied
):
    assert get_audit_failures(store, archive) == {}
    drop_or_overwrite_partition(archive, 9)
    with stopping_at(DayLog, "_commit_days"):
        get_audit_failures(store, archive)
    files_before = list_data_files(store[t.DRAWS].folder)
    drop_or_overwrite_partition(archive, 1)
    drop_or_overwrite_partition(
        archive, 2, make_daily_draws(2) + make_daily_draws(2)[:2]
    )
    drop_or_overwrite_partition(store, 3, make_daily_draws(3)[1:])
    drop_or_overwrite_partition(
        store, 4, [(user, day, None, "N", day) for user, day, *_ in make_daily_draws(4)]
    )
    drop_or_overwrite_partition(store, 5, make_daily_draws(6))
    corrupt_parquet_file(store, 7)
    assert get_audit_failures(store, archive) == {
        1: (3, 0, "archive_damaged", True),
        2: (3, 5, "archive_damaged", True),
        3: (2, 3, "store_damaged", True),
        4: (3, 3, "store_damaged", True),
        5: (3, 3, "store_damaged", True),
        7: (0, 3, "store_damaged", True),
    }
    assert read_row_counts(store) == read_row_counts(archive) == copied
    assert (
        sum(
            files_before[partition] != file_names
            for partition, file_names in list_data_files(store[t.DRAWS].folder).items()
        )
        == 4
    )


def test_scrub_repairs_only_from_known_good_replica(
    spark, store, archive, copied, caplog
):
    drop_or_overwrite_partition(store, 1)
    drop_or_overwrite_partition(archive, 2, make_daily_draws(2)[1:])
    assert get_audit_failures(store, archive) == {
        1: (0, 3, "store_damaged", True),
        2: (3, 2, "disputed", False),
    }
    assert "No copy of gacha_history is known to be right on 2026-04-02" in caplog.text

    store[t.DRAWS].append(draws(spark, [3, 4, 10]))
    drop_or_overwrite_partition(store, 4)
    for replica in (store, archive):
        drop_or_overwrite_partition(replica, 5, make_daily_draws(5)[1:])
        drop_or_overwrite_partition(replica, 6)
    conflicts = {2: (3, 2), 4: (0, 3), 5: (2, 2), 6: (0, 0)}
    conflicts = {
        day: (*row_counts, "disputed", False) for day, row_counts in conflicts.items()
    }
    assert get_audit_failures(store, archive) == conflicts | {
        3: (6, 3, "outdated", True),
        10: (3, 0, "outdated", True),
    }
    drop_or_overwrite_partition(store, 3, make_daily_draws(3))
    assert get_audit_failures(store, archive) == conflicts | {
        3: (3, 6, "store_damaged", True)
    }


def test_scrub_does_not_restore_deleted_rows(spark, store, archive, copied):
    get_audit_failures(store, archive)
    store[t.DRAWS].take_out(spark.createDataFrame([("U1",)], "user_id STRING"))
    assert get_audit_failures(store, archive) == dict.fromkeys(
        DAYS, (1, 3, "outdated", True)
    )
    assert {
        row.user_id for row in read_row_counts(store) + read_row_counts(archive)
    } == {"U2"}


def test_repair_rewrites_partition_with_corrupt_file(store, landed):
    exports = landed()
    refresh.refresh_store(exports, store, "backfill", nightly_period(22))
    corrupt_parquet_file(store, 22)
    assert audit.repair_store(exports, store, nightly_period(22)).collect() == [
        (t.DRAWS.name, april(22), 0, 1, 0, 1)
    ]


def test_scrub_returns_empty_report_for_empty_store(store, archive):
    assert scrub_archive(store, archive).collect() == []


def test_restored_store_matches_incrementally_refreshed_store(
    spark, store, archive, landed, tmp_path
):
    class RetentionLimitedExports(Exports):
        def read(self, table):
            df = super().read(table)
            return (
                df.filter(col("load_date") >= april(23)) if table in t.RAW_LOGS else df
            )

    refresh.refresh_store(landed(), store, "backfill", nightly_period(22), archive)
    refresh.refresh_store(
        landed(23, 24, held_up=[5]), store, "incremental", nightly_period(24), archive
    )
    all_exports = landed(23, 24, 25, 26, 27)
    restored_store = Store(spark, str(tmp_path / "restored"))
    refresh.refresh_store(all_exports, store, "incremental", nightly_period(27))

    recent_exports = RetentionLimitedExports(spark, all_exports.folder.uri)
    with stopping_at(recovery, "catch_up"):
        restore_store(recent_exports, restored_store, archive, nightly_period(27))
    report = (
        restore_store(recent_exports, restored_store, archive, nightly_period(27))
        .filter("table_name = 'gacha_history'")
        .collect()
    )
    assert {row.day.day for row in report if row.last_added_on is None} == {10, 22}

    def assert_table_restored(table):
        assert read_row_counts(restored_store, table) == read_row_counts(
            store, table
        ), table.name
        assert table not in t.RAW_ZONE_TABLES or read_row_counts(
            archive, table
        ) == read_row_counts(store, table), table.name

    run_concurrently(
        spark, assert_table_restored, [t.USERS, t.LEDGER, *t.LOGS, *t.DERIVED_TABLES]
    )


def read_file_contents(replica):
    files = Path(replica[t.DRAWS].folder.uri).glob("date=*/*")
    return {(file.parent.name, file.name): file.read_bytes() for file in files}


@pytest.mark.parametrize("sync", [sync_changes, sync_tables])
def test_initial_sync_copies_files_and_version_stamps_unchanged(
    spark, store, tmp_path, sync
):
    archive = Store(spark, str(tmp_path / "new archive"))
    store[t.DRAWS].replace_days(draws(spark, [1, 2]))
    store[t.DRAWS].append(draws(spark, [2, 3]))
    sync(store, archive, tables=[t.DRAWS])
    assert read_file_contents(archive) == read_file_contents(store) and read_row_counts(
        archive
    ) == read_row_counts(store)
    assert (
        archive[t.DRAWS].stamps() == store[t.DRAWS].stamps()
        and archive[t.DRAWS].leftovers() == []
    )


def test_interrupted_initial_sync_can_be_retried(spark, store, archive):
    store[t.DRAWS].replace_days(draws(spark, [1, 2, 3]))
    with stopping_at(Location, "move_to", call=2):
        sync_changes(store, archive, tables=[t.DRAWS])
    assert not archive.exists(t.DRAWS)
    sync_changes(store, archive, tables=[t.DRAWS])
    assert (
        read_row_counts(archive) == read_row_counts(store)
        and archive[t.DRAWS].leftovers() == []
    )


def test_initial_sync_fails_on_corrupt_file(spark, store, archive):
    store[t.DRAWS].replace_days(draws(spark, [1, 2]))
    corrupt_parquet_file(store, 2)
    with pytest.raises(Exception, match="(?i)parquet"):
        sync_changes(store, archive, tables=[t.DRAWS])
    assert not archive.exists(t.DRAWS) and read_file_contents(archive) == {}


def test_initial_sync_rewrites_rows_when_storage_is_not_mounted(
    spark, store, archive, monkeypatch
):
    monkeypatch.setattr(Location, "mounted_path", lambda self: None)
    store[t.DRAWS].replace_days(draws(spark, [1, 2]))
    sync_changes(store, archive, tables=[t.DRAWS])
    assert (
        read_row_counts(archive) == read_row_counts(store)
        and not read_file_contents(archive).keys() & read_file_contents(store).keys()
    )
