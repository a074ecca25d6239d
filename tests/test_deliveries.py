"""Tests for skipped, late, out-of-order and partial deliveries, archive sync, and reconciliation of stored logs."""

import shutil
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lootlens.operators import reconciliation
from lootlens.operators.activity import refresh_last_login
from lootlens.operators.reconciliation import find_missing_rows, reconcile
from lootlens.plans import audit, deliveries, ledger, refresh
from lootlens.queries import gacha_sql
from lootlens.runtime import run_concurrently
from lootlens.sources import sync
from lootlens.sources import tables as t
from lootlens.sources.day_log import DayLog
from lootlens.sources.exports import Exports
from tests.arrivals import ARRIVALS, april, nightly_period
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    assert_dataframes_equal,
    get_query_plan,
)
from tests.faults import list_data_files, stopping_at
from tests.rows import day, make_table_df, instant, write_file
from tests.test_jobs import assert_tables_match_sql


def list_log_files(store):
    return {log.name: list_data_files(store[log].folder) for log in t.LOGS}


def assert_store_and_archive_complete(store, archive, exports):
    assert_tables_match_sql(store, exports.folder.uri)
    assert_matches_sql(
        store.read(t.INVENTORY), exports.folder.uri, gacha_sql.UNIT_INVENTORY
    )
    assert_rows_equal(
        store.read(t.USERS).select("user_id", "last_login_date"),
        [("U1", april(26)), ("U2", april(27))],
    )
    tables = (t.USERS, *t.RAW_LOGS, *t.DERIVED_TABLES)
    run_concurrently(
        store.spark,
        lambda table: assert_dataframes_equal(archive.read(table), store.read(table)),
        tables,
    )


@pytest.mark.parametrize(
    "first, second", [((23, 25, 26), (24, 27)), ((27, 26), (25, 23, 24))]
)
def test_out_of_order_deliveries_match_backfill(landed, store, archive, first, second):
    full_exports = landed(*first, *second)
    refresh.refresh_store(landed(), store, "backfill", nightly_period(22), archive)
    files_before = list_data_files(archive[t.DRAWS].folder)[f"date={april(10)}"]
    refresh.refresh_store(
        landed(*first), store, "incremental", nightly_period(26), archive
    )
    report_df = refresh.catch_up(full_exports, store, archive, nightly_period(27))

    assert_store_and_archive_complete(store, archive, full_exports)
    assert list_data_files(archive[t.DRAWS].folder)[f"date={april(10)}"] == files_before
    row_counts, updated_on = Counter(event_day for _, event_day, _ in ARRIVALS), {}
    for run_day, arrived in ((26, first), (27, second)):
        updated_on |= {
            event_day: april(run_day)
            for delivery, event_day, _ in ARRIVALS
            if delivery in arrived
        }
    expected = [
        (t.DRAWS.name, april(n), count, count, updated_on.get(n), None)
        for n, count in row_counts.items()
    ]
    assert_rows_equal(report_df.filter(report_df.table_name == t.DRAWS.name), expected)


def test_interrupted_incremental_runs_load_exactly_once_and_rerun_is_idempotent(
    landed, store, archive
):
    full_exports = landed(23, 24, 25, 26, 27)
    refresh.refresh_store(landed(), store, "backfill", nightly_period(22), archive)
    with stopping_at(refresh, "record_deliveries"):
        refresh.refresh_store(
            landed(23, 24), store, "incremental", nightly_period(24), archive
        )
    with stopping_at(DayLog, "copy_days", call=3):
        refresh.refresh_store(
            landed(23, 24, 26), store, "incremental", nightly_period(26), archive
        )
    ingested = refresh.refresh_store(
        full_exports, store, "incremental", nightly_period(27), archive
    )
    assert all(
        backlog.deliveries == [april(25), april(27)] for backlog in ingested.values()
    )

    files = list_log_files(store), list_log_files(archive)
    ingested = refresh.refresh_store(
        full_exports, store, "incremental", nightly_period(27), archive
    )
    assert (
        not any(backlog.deliveries for backlog in ingested.values())
        and (list_log_files(store), list_log_files(archive)) == files
    )
    assert_store_and_archive_complete(store, archive, full_exports)


def test_partial_deliveries_match_backfill_after_interruption(landed, store, archive):
    full_exports = landed(23, 24, 25, 26, 27)
    # Delay a late row of a backfilled delivery, one of two duplicate rows, and the first draws of two units.
    refresh.refresh_store(
        landed(held_up={1}), store, "backfill", nightly_period(22), archive
    )
    refresh.refresh_store(
        landed(23, 24, 25, held_up={1, 5, 6}),
        store,
        "incremental",
        nightly_period(25),
        archive,
    )
    before = list_log_files(store)[t.DRAWS.name]
    with stopping_at(refresh, "record_deliveries"):
        refresh.refresh_store(
            landed(23, 24, 25, held_up={6}),
            store,
            "incremental",
            nightly_period(26),
            archive,
        )
    ingested = refresh.refresh_store(
        full_exports, store, "incremental", nightly_period(27), archive
    )

    assert all(
        backlog.deliveries == [april(22), april(24), april(26), april(27)]
        for backlog in ingested.values()
    )
    assert_store_and_archive_complete(store, archive, full_exports)
    after = list_log_files(store)[t.DRAWS.name]
    assert all(before[name] <= after[name] for name in before)
    assert {name for name in before if before[name] == after[name]} == {
        f"date={april(n)}" for n in (10, 22, 25)
    }
    assert not deliveries.find_backlog(
        store[t.DRAWS], full_exports.read(t.DRAWS)
    ).deliveries


def test_late_rows_in_latest_delivery_correct_inventory(landed, store, monkeypatch):
    monkeypatch.setattr(refresh, "rebuild_marts", lambda *_: None)
    monkeypatch.setattr(refresh, "LOGS", (t.DRAWS,))
    refresh.refresh_store(landed(held_up={1}), store, "backfill", nightly_period(22))
    refresh.refresh_store(landed(), store, "incremental", nightly_period(22))
    assert_rows_equal(
        store.read(t.INVENTORY).select("user_id", "acquired_date"),
        [("U1", april(10)), ("U2", april(20))],
    )


def test_late_rows_in_partitioned_export_are_found_without_scanning_other_deliveries(
    spark, store, tmp_path
):
    def append_to_export(*rows):
        draws_df = make_table_df(
            spark,
            t.DRAWS,
            "gacha_date load_date",
            [tuple(map(april, row)) for row in rows],
        )
        draws_df.write.partitionBy("load_date").parquet(
            str(tmp_path / "gacha_history.parquet"), "append"
        )

    exports = Exports(spark, str(tmp_path))
    append_to_export((1, 1), (2, 2), (3, 3))
    refresh.fill_missing_days(exports, store, t.DRAWS)
    # Corrupt the other deliveries' files so that reading them fails the test.
    for file in tmp_path.glob("gacha_history.parquet/load_date=*[13]/*.parquet"):
        file.write_bytes(b"not Parquet")
    assert not deliveries.find_backlog(store[t.DRAWS], exports.read(t.DRAWS)).deliveries
    append_to_export((1, 2))
    backlog = deliveries.find_backlog(store[t.DRAWS], exports.read(t.DRAWS))
    assert (backlog.deliveries, backlog.days, backlog.rows.count()) == (
        [april(2)],
        [april(1), april(2)],
        2,
    )


def test_backfill_leaves_partially_loaded_delivery_in_backlog(landed, store):
    log, exports = store[t.EVENTS], landed(23, 24, 25)
    refresh.fill_missing_days(landed(), store, t.EVENTS)
    refresh.fill_missing_days(exports, store, t.EVENTS)
    assert deliveries.get_applied_deliveries(log) == [
        april(10),
        april(22),
        april(23),
        april(25),
    ]
    backlog = deliveries.find_backlog(log, exports.read(t.EVENTS))
    assert (backlog.deliveries, backlog.days, backlog.rows.count()) == (
        [april(24)],
        [april(20), april(24)],
        3,
    )


def test_ledger_skips_earlier_partitions_after_incremental_run_and_compaction(
    landed, store, monkeypatch
):
    monkeypatch.setattr(refresh, "rebuild_marts", lambda *_: None)
    refresh.refresh_store(landed(23), store, "backfill", nightly_period(23))
    refresh.refresh_store(landed(23, 27), store, "incremental", nightly_period(24))
    version = store[t.LEDGER].version()
    assert (
        store[t.LEDGER].compact(100) == [april(23)]
        and store[t.LEDGER].version() == version
    )
    # Corrupt all partitions before the next delivery's date so that reading them fails the test.
    for day_of_month in (10, 20, 22, 23):
        for file in Path(f"{store[t.LEDGER].folder}/date={april(day_of_month)}").glob(
            "*.parquet"
        ):
            file.write_bytes(b"not Parquet")
    refresh.refresh_store(landed(23, 27, 25), store, "incremental", nightly_period(25))
    recent_df = store[t.LEDGER].read([april(25), april(27)])
    assert_rows_equal(
        recent_df.select("purchase_id", "payment_count", "lifetime_amount"),
        [(7, 4, 13), (11, 5, 24)],
    )
    assert store[ledger.BALANCES].summarises(store[t.LEDGER])


def test_archive_sync_copies_changed_partitions_but_not_compacted_ones(
    spark, store, archive
):
    def make_draws_df(*days):
        return make_table_df(spark, t.DRAWS, "gacha_date", [(april(n),) for n in days])

    def sync_draws(since=april(27)):
        return [
            partition_date.day
            for partition_date in sync.sync_changes(store, archive, since)[t.DRAWS]
        ]

    log = store[t.DRAWS]
    log.replace_days(make_draws_df(1, 2, 3, 27))
    assert sync_draws() == [27]
    versions = [log.version()]
    for apply_change in (
        lambda: log.append(make_draws_df(1, 26)),
        lambda: log.replace_days(make_draws_df(2, 2)),
    ):
        apply_change()
        versions.append(log.version())
    assert versions == sorted(set(versions)) and sync_draws() == [1, 2, 26]
    log.set_notes(checked=True)
    assert (
        log.compact(100) == [april(1)]
        and log.version() == versions[-1]
        and sync_draws() == []
    )
    assert sync_draws(april(1)) == [3]
    assert_dataframes_equal(archive.read(t.DRAWS), log.read())


def test_login_replay_matches_daily_refresh(spark):
    stored = [
        ("chain", april(1)),
        ("gap", april(1)),
        ("never", None),
        ("ahead", april(25)),
        ("away", april(3)),
    ]
    users_df = incremental_df = make_table_df(
        spark, t.USERS, "user_id last_login_date", stored
    )
    login_days = {
        "chain": (8, 8, 15, 21),
        "gap": (2, 8, 16),
        "never": (15,),
        "ahead": (16,),
    }
    logins = [
        (user, instant(str(april(n))))
        for user, days in login_days.items()
        for n in days
    ]
    sessions_df = make_table_df(spark, t.SESSIONS, "user_id login_time", logins)
    for run_day in (8, 15, 16):
        incremental_df = refresh_last_login(incremental_df, sessions_df, april(run_day))
    replayed_df = refresh_last_login(users_df, sessions_df, april(20), since=april(5))
    assert_dataframes_equal(replayed_df, incremental_df)
    assert_rows_equal(
        replayed_df.select("user_id", "last_login_date"),
        [("chain", april(15)), ("gap", april(8)), *stored[2:]],
    )


FLAG = st.sampled_from([None, True, False])
IMPRESSIONS = st.lists(
    st.tuples(
        st.sampled_from([april(1), april(2)]),
        st.sampled_from([april(2), None]),
        FLAG,
        FLAG,
    ),
    max_size=10,
)


@settings(max_examples=8, deadline=None)
@given(IMPRESSIONS, IMPRESSIONS, IMPRESSIONS)
def test_reconcile_matches_multiset_difference(
    spark, common_rows, missing_rows, extra_rows
):
    exported = Counter(common_rows + missing_rows)
    stored = Counter(extra_rows + common_rows)
    multisets = (exported, stored, exported - stored, stored - exported)
    key_counts = [
        Counter(row[:2] for row in multiset.elements()) for multiset in multisets
    ]
    expected = [
        (*key, *(counts[key] for counts in key_counts))
        for key in key_counts[0] + key_counts[1]
    ]
    statuses = {
        (False, False): "ok",
        (True, False): "lost",
        (False, True): "surplus",
        (True, True): "altered",
    }
    columns = "campaign_date load_date click_yn conversion_yn"
    log_dfs = (
        make_table_df(spark, t.MARKETING, columns, multiset.elements())
        for multiset in (exported, stored)
    )
    assert_rows_equal(
        reconcile(*log_dfs, t.MARKETING.own_day),
        [(*row, statuses[row[4] > 0, row[5] > 0]) for row in expected],
    )


@settings(max_examples=6, deadline=None)
@given(IMPRESSIONS, IMPRESSIONS)
def test_find_missing_rows_returns_rows_not_yet_stored(
    spark, stored_rows, missing_rows
):
    columns = "campaign_date load_date click_yn conversion_yn"
    exported_df, stored_df = (
        make_table_df(spark, t.MARKETING, columns, rows)
        for rows in (missing_rows + stored_rows, stored_rows)
    )
    assert_rows_equal(
        find_missing_rows(exported_df, stored_df, t.MARKETING.own_day).select(
            *columns.split()
        ),
        missing_rows,
    )


@pytest.mark.parametrize("lacking", [8, 9])
def test_missing_duplicates_are_generated_in_batches(spark, monkeypatch, lacking):
    monkeypatch.setattr(reconciliation, "_COPIES_AT_ONCE", 4)
    log_dfs = (
        make_table_df(
            spark, t.DRAWS, "gacha_date load_date", [(april(1), april(1))] * n
        )
        for n in (lacking + 2, 2)
    )
    assert find_missing_rows(*log_dfs, t.DRAWS.own_day).count() == lacking


def test_checksums_detect_swapped_nulls_and_changed_duplicates_and_skip_rescan_of_equal_logs(
    spark,
):
    def make_impressions_df(*rows):
        return make_table_df(
            spark,
            t.MARKETING,
            "campaign_date load_date user_id click_yn conversion_yn",
            rows,
        )

    first_key = (april(1), april(1))
    second_key = (april(2), april(2))
    exported_df = make_impressions_df(
        (*first_key, "U1", True, None), *[(*second_key, "U1", True, True)] * 2
    )
    stored_df = make_impressions_df(
        (*first_key, "U1", None, True), *[(*second_key, "u1", True, True)] * 2
    )
    expected = [
        (*first_key, 1, 1, 1, 1, "altered"),
        (*second_key, 2, 2, 2, 2, "altered"),
    ]
    assert_rows_equal(reconcile(exported_df, stored_df, t.MARKETING.own_day), expected)
    assert "click_yn" not in get_query_plan(
        reconcile(exported_df, exported_df.repartition(2), t.MARKETING.own_day)
    )


def corrupt_log(log):
    """Corrupt a log by deleting a partition, duplicating a file, and writing a row to the wrong partition."""
    folder = Path(log.folder.uri)
    misplaced_row = {log.table.dated_by: april(3), "load_date": april(23)}
    shutil.rmtree(folder / f"date={april(10)}")
    shutil.copy(
        next((folder / f"date={april(24)}").glob("*.parquet")),
        folder / f"date={april(24)}/copy.parquet",
    )
    write_file(folder / f"date={april(23)}/odd.parquet", log.table, [misplaced_row])


def test_interrupted_repair_matches_backfill_and_rewrites_only_corrupt_partitions(
    spark, landed, store
):
    exports = landed(23, 24, 25)
    refresh.refresh_store(exports, store, "backfill", nightly_period(27))
    store[t.DRAWS].append(
        make_table_df(spark, t.DRAWS, "gacha_date load_date", [(april(5), april(10))])
    )
    for log in (t.DRAWS, t.EVENTS, t.LEDGER):
        corrupt_log(store[log])
    before = list_log_files(store)

    with stopping_at(DayLog, "_overwrite", call=2):
        audit.repair_store(exports, store, nightly_period(27))
    audit.repair_store(exports, store, nightly_period(27))

    assert_tables_match_sql(store, exports.folder.uri)
    assert_matches_sql(
        store.read(t.INVENTORY), exports.folder.uri, gacha_sql.UNIT_INVENTORY
    )
    after = list_log_files(store)
    assert {name for name in after if after[name] != before[name]} == {
        t.DRAWS.name,
        t.EVENTS.name,
        t.LEDGER.name,
    }
    rewritten = {
        name
        for name, files in after[t.DRAWS.name].items()
        if files != before[t.DRAWS.name].get(name)
    }
    assert rewritten == {f"date={april(n)}" for n in (5, 10, 23, 24)}


def test_audit_reports_exact_mismatches_without_modifying_store(landed, store):
    exports = landed(23, 24)
    logs = (t.DRAWS, t.PURCHASES)
    for log in logs:
        refresh.fill_missing_days(exports, store, log)
    corrupt_log(store[t.DRAWS])
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in Path(store.root.uri).rglob("*")
    }

    report_df = audit.reconcile_store(exports, store, logs)
    assert_rows_equal(
        report_df.filter("status != 'ok'"),
        [
            (t.DRAWS.name, april(10), april(10), 1, 0, 1, 0, "lost"),
            (t.DRAWS.name, april(24), april(24), 2, 4, 0, 2, "surplus"),
            (t.DRAWS.name, april(3), april(23), 0, 1, 0, 1, "surplus"),
        ],
    )
    assert report_df.count() == 13
    assert {
        path: path.stat().st_mtime_ns for path in Path(store.root.uri).rglob("*")
    } == mtimes_before


def test_load_report_aggregates_each_table_before_union(spark, store, archive):
    rows = [
        (april(22), april(22)),
        (april(22), april(22)),
        (april(22), april(24)),
        (april(23), None),
    ]
    archive.write(
        t.DRAWS, make_table_df(spark, t.DRAWS, "gacha_date load_date", rows[:2])
    )
    store.write(t.DRAWS, make_table_df(spark, t.DRAWS, "gacha_date load_date", rows))
    deliveries.record_deliveries(store[t.DRAWS], [april(24)], april(26))
    report_df = refresh.build_daily_load_report(store, archive)
    assert (
        get_query_plan(report_df).partition("Union")[2].count("partial_count(1)") == 2
    )
    expected = [(april(22), 3, 2, april(26), None), (april(23), 1, 0, None, None)]
    assert_rows_equal(report_df, [(t.DRAWS.name, *row) for row in expected])
