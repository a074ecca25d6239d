"""Tests for the multi-step batch jobs, using the edge-case tables."""

from dataclasses import replace
from datetime import timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.functions import array_join

from lootlens.operators.validation import RULES, find_invalid_rows
from lootlens.period import DEFAULT_PERIOD, Period
from lootlens.plans import (
    dashboard,
    ledger,
    log_days,
    maintenance,
    publish,
    quarantine,
    refresh,
)
from lootlens.queries import gacha_sql, jobs_sql, kpis_sql, players_sql, sessions_sql
from lootlens.runtime import run_concurrently
from lootlens.sources import tables as t
from lootlens.sources.day_log import DayLog
from lootlens.sources.exports import Exports
from lootlens.sources.store import Store
from lootlens.sources.stored_table import StoredTable
from lootlens.sources.warehouse import Warehouse
from lootlens.sources.whole_table import UnpartitionedTable
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, assert_rows_equal, assert_dataframes_equal
from tests.faults import record_calls, list_data_files, stopping_at
from tests.rows import day, make_table_df, instant, write_exports

RUN_DAY = DEFAULT_PERIOD.last_day
MON, TUE, WED, THU = (day("2026-04-20") + timedelta(days=n) for n in range(4))


@pytest.fixture(scope="module")
def exports(spark, awkward_dir):
    return Exports(spark, awkward_dir)


def create_filtered_exports(spark, folder, predicate):
    """Create edge-case exports, keeping only the log rows that satisfy ``predicate(table, row)``."""
    tables = {
        table: [row for row in rows if not table.by_day or predicate(table, row)]
        for table, rows in generate_edge_case_tables().items()
    }
    return Exports(spark, write_exports(folder, tables))


def assert_tables_match_sql(source, data_dir, logs=t.LOGS):
    comparisons = [
        *((source.read(log), f"SELECT * FROM {log.name}") for log in logs),
        (source.read(t.LEDGER).drop("load_date"), players_sql.PURCHASE_LEDGER),
        (source.read(t.SNAPSHOT), players_sql.USER_DAILY_SNAPSHOT),
        (source.read(t.METRICS), kpis_sql.DAILY_GAME_METRICS),
    ]
    run_concurrently(
        source.spark,
        lambda pair: assert_matches_sql(pair[0], data_dir, pair[1]),
        comparisons,
    )


def test_refresh_rejects_unknown_mode(exports, store):
    with pytest.raises(ValueError, match="backfill, incremental"):
        refresh.refresh_store(exports, store, "full", DEFAULT_PERIOD)
    assert not store.root.exists()


@pytest.mark.parametrize("range_days", [6, 271])
def test_period_rejects_out_of_bounds_range_days(range_days):
    with pytest.raises(ValueError, match="from 7 to 270"):
        Period(MON, TUE, range_days)


def test_interrupted_backfill_resumes_and_rerun_rewrites_no_partitions(
    exports, store, awkward_dir
):
    with stopping_at(StoredTable, "_commit", call=4):
        refresh.refresh_store(exports, store, "backfill", DEFAULT_PERIOD)
    refresh.refresh_store(exports, store, "backfill", DEFAULT_PERIOD)
    files = [list_data_files(store[log].folder) for log in t.LOGS]
    refresh.refresh_store(exports, store, "backfill", DEFAULT_PERIOD)
    assert [list_data_files(store[log].folder) for log in t.LOGS] == files
    assert_tables_match_sql(store, awkward_dir)
    assert_matches_sql(store.read(t.INVENTORY), awkward_dir, gacha_sql.UNIT_INVENTORY)


def test_interrupted_incremental_run_matches_backfill_after_retry(
    spark, exports, store, awkward_dir, tmp_path
):
    earlier_exports = create_filtered_exports(
        spark, tmp_path / "earlier", lambda _, row: row["load_date"] < RUN_DAY
    )
    refresh.refresh_store(
        earlier_exports, store, "backfill", replace(DEFAULT_PERIOD, as_of=RUN_DAY)
    )
    inventory_before = set(store.read(t.INVENTORY).collect())
    archive = Store(spark, str(tmp_path / "archive"))

    with stopping_at(StoredTable, "_commit", call=6):
        refresh.refresh_store(exports, store, "incremental", DEFAULT_PERIOD)
    refresh.refresh_store(exports, store, "incremental", DEFAULT_PERIOD)
    rerun_report = refresh.run_nightly(
        exports, store, DEFAULT_PERIOD, archive
    ).collect()

    assert len(rerun_report) == 15 and all(
        row.rows_before == row.rows_after > 0 for row in rerun_report
    )
    assert_tables_match_sql(store, awkward_dir)
    users_sql = (
        f"SELECT * EXCLUDE (updated) FROM ({sessions_sql.REFRESHED_LAST_LOGINS})"
    )
    assert_matches_sql(archive.read(t.USERS), awkward_dir, users_sql)
    inventory_sql = f"SELECT user_id, unit_id FROM ({gacha_sql.UNIT_INVENTORY})"
    assert_matches_sql(
        archive.read(t.INVENTORY).select("user_id", "unit_id"),
        awkward_dir,
        inventory_sql,
    )
    assert inventory_before < set(store.read(t.INVENTORY).collect())
    changed_days = {
        row["gacha_date"]
        for row in generate_edge_case_tables()[t.DRAWS]
        if row["load_date"] >= RUN_DAY
    }
    assert (
        archive[t.DRAWS].days() == sorted(changed_days) and min(changed_days) < RUN_DAY
    )
    assert_dataframes_equal(archive.read(t.DRAWS), store[t.DRAWS].read(changed_days))


def test_incremental_run_catches_up_after_skipped_run_and_backfill_preserves_logins(
    spark, store, tmp_path
):
    backfilled = RUN_DAY - timedelta(days=2)
    skipped = RUN_DAY - timedelta(days=1)
    row_ids = count()
    tables = {
        t.USERS: [
            {"user_id": user, "last_login_date": MON} for user in ("U25", "U26", "U27")
        ]
    }
    deliveries = [
        (backfilled, backfilled),
        (backfilled, skipped),
        (skipped, skipped),
        (skipped, skipped),
    ]
    for log in t.LOGS:
        tables[log] = [
            {
                **dict.fromkeys(
                    ["purchase_id", "purchase_amount", "result_unit_id"], next(row_ids)
                ),
                log.dated_by: (
                    instant(str(event_date)) if log == t.SESSIONS else event_date
                ),
                "user_id": f"U{load_date.day}",
                "login_yn": True,
                "load_date": load_date,
            }
            for event_date, load_date in [
                *deliveries,
                (skipped, RUN_DAY),
                (RUN_DAY, RUN_DAY),
            ]
        ]
    earlier_dir = write_exports(
        tmp_path / "earlier",
        {table: rows[: 1 if table.by_day else 3] for table, rows in tables.items()},
    )
    full_dir = write_exports(tmp_path / "whole", tables)
    expected_logins = [("U25", MON), ("U26", skipped), ("U27", RUN_DAY)]

    refresh.refresh_store(
        Exports(spark, earlier_dir),
        store,
        "backfill",
        replace(DEFAULT_PERIOD, as_of=skipped),
    )
    refresh.refresh_store(
        Exports(spark, full_dir), store, "incremental", DEFAULT_PERIOD
    )
    assert_tables_match_sql(store, full_dir)
    assert_matches_sql(store.read(t.INVENTORY), full_dir, gacha_sql.UNIT_INVENTORY)
    assert_rows_equal(
        store.read(t.USERS).select("user_id", "last_login_date"), expected_logins
    )

    refresh.refresh_store(Exports(spark, full_dir), store, "backfill", DEFAULT_PERIOD)
    assert_rows_equal(
        store.read(t.USERS).select("user_id", "last_login_date"), expected_logins
    )


def test_weekly_publish_and_dashboard_reports_match_sql(
    spark, exports, store, awkward_dir, tmp_path
):
    warehouse = Warehouse.scratch(spark)
    partial_exports = create_filtered_exports(
        spark,
        tmp_path / "gaps",
        lambda table, row: row[table.dated_by].month not in (1, 4),
    )
    publish.publish_week(partial_exports, store, warehouse, DEFAULT_PERIOD)
    dashboard.store_reports(warehouse, store, DEFAULT_PERIOD)

    totals = {
        row.table_name: row
        for row in publish.publish_week(
            exports, store, warehouse, DEFAULT_PERIOD
        ).collect()
    }
    dashboard.store_reports(warehouse, store, DEFAULT_PERIOD)

    assert_tables_match_sql(warehouse, awkward_dir, t.ANALYTICS_LOGS)
    amounts = [
        row["purchase_amount"] or 0 for row in generate_edge_case_tables()[t.PURCHASES]
    ]
    assert len(totals) == 5 and totals["purchases"].row_count == len(amounts)
    assert totals["purchases"].control_total == pytest.approx(sum(amounts))
    for name, statement in jobs_sql.DASHBOARD_REPORTS.items():
        assert_matches_sql(
            store.read(dashboard.report_table(name)), awkward_dir, statement
        )


def test_late_payment_rewrites_only_affected_partitions(spark, store):
    def make_payments_df(*rows):
        return make_table_df(
            spark,
            t.PURCHASES,
            "purchase_id user_id purchase_date purchase_amount",
            rows,
        )

    stored_df = make_payments_df(
        (1, "U1", MON, 1.0),
        (2, "U2", TUE, 2.0),
        (3, "U2", WED, 4.0),
        (4, "U1", THU, 8.0),
    )
    late_df = make_payments_df((9, "U1", TUE, 16.0))
    ledger.merge_payments(store, stored_df)
    before = list_data_files(store[t.LEDGER].folder)
    with stopping_at(DayLog, "_overwrite"):
        ledger.merge_payments(store, late_df)
    ledger.merge_payments(store, late_df)

    after = list_data_files(store[t.LEDGER].folder)
    assert {name for name in before if before[name] != after[name]} == {
        f"date={TUE}",
        f"date={THU}",
    }
    assert_rows_equal(
        store.read(t.LEDGER).select("purchase_id", "payment_count", "lifetime_amount"),
        [(1, 1, 1), (9, 2, 17), (4, 3, 25), (2, 1, 2), (3, 2, 6)],
    )


def test_merge_renumbers_only_batch_payers_and_skips_earlier_partitions(
    spark, store, monkeypatch
):
    def merge_batch(*rows):
        ledger.merge_payments(
            store,
            make_table_df(
                spark,
                t.PURCHASES,
                "purchase_id user_id purchase_date purchase_amount",
                rows,
            ),
        )

    merge_batch((1, "U1", MON, 1.0), (2, "U2", WED, 2.0), (3, "U2", THU, 4.0))
    with stopping_at(UnpartitionedTable, "append"):
        merge_batch((4, "U1", MON, 8.0))
    thursday_files = list_data_files(store[t.LEDGER].folder)[f"date={THU}"]
    merge_batch((4, "U1", MON, 8.0), (5, "U1", THU, 16.0))
    assert thursday_files < list_data_files(store[t.LEDGER].folder)[f"date={THU}"]

    ledger_calls = record_calls(monkeypatch, ledger, "purchase_ledger")
    # Corrupt Monday's partition so that reading it fails the test.
    for file in Path(f"{store[t.LEDGER].folder}/date={MON}").glob("*.parquet"):
        file.write_bytes(b"not Parquet")
    merge_batch((6, "U1", WED, 32.0))
    assert [
        {row.purchase_id for row in entries_df.collect()}
        for entries_df, _ in ledger_calls
    ] == [{5, 6}]
    running_totals_df = (
        store[t.LEDGER]
        .read([WED, THU])
        .select("purchase_id", "payment_count", "lifetime_amount")
    )
    assert_rows_equal(running_totals_df, [(6, 3, 41), (5, 4, 57), (2, 1, 2), (3, 2, 6)])


def test_compaction_minimizes_files_per_partition_and_recovers_from_interruption(
    spark, store
):
    log = store[t.SLOTS]
    rows = [
        (MON, 1, MON),
        *((TUE, None, load_date) for load_date in (TUE, WED)),
        *[(WED, 2, WED)] * 3,
        *[(WED, 3, THU)] * 2,
    ]
    for batch in (rows[0::3], rows[1::3], rows[2::3]):
        log.append(
            make_table_df(spark, t.SLOTS, "event_date battle_id load_date", batch)
        )
    monday_files = list_data_files(log.folder)[f"date={MON}"]
    with stopping_at(StoredTable, "_commit"):
        log.compact(3)
    expected = [
        (MON, False, 1, 1, 1, 1, 1),
        (TUE, True, 2, 1, 2, 0, 2),
        (WED, True, 3, 2, 5, 2, 2),
    ]
    assert_rows_equal(log_days.compact_log_partitions(log, rows_per_file=3), expected)
    assert log.compact(3) == []
    with stopping_at(DayLog, "_overwrite"):
        log.compact(9)
    assert log.compact(9) == [] and log.file_counts() == {MON: 1, TUE: 1, WED: 1}
    assert list_data_files(log.folder)[f"date={MON}"] == monday_files
    assert_dataframes_equal(
        log.read(),
        make_table_df(spark, t.SLOTS, "event_date battle_id load_date", rows),
    )


def test_inventory_merge_is_insert_only_after_initial_build(spark, store):
    def make_draws_df(*rows):
        return make_table_df(spark, t.DRAWS, "user_id result_unit_id gacha_date", rows)

    def merge_batch(batch_df):
        return maintenance.merge_inventory(store, batch_df).select(
            "unit_id", "acquired_date", "is_new"
        )

    with pytest.raises(t.MissingTableError, match="draw log"):
        merge_batch(None)
    store.write(t.DRAWS, make_draws_df(("U1", 1, TUE)))
    batch_df = make_draws_df(
        ("U1", 1, MON), ("U1", 2, THU), ("U1", 2, WED), ("U1", None, WED)
    )
    assert_rows_equal(merge_batch(None), [(1, TUE, True)])
    with stopping_at(StoredTable, "_commit"):
        merge_batch(batch_df)
    assert_rows_equal(merge_batch(None), [(1, TUE, False)])
    assert_rows_equal(merge_batch(batch_df), [(1, TUE, False), (2, WED, True)])
    assert_rows_equal(merge_batch(batch_df), [(1, TUE, False), (2, WED, False)])


def test_overwrite_and_backfill_report_every_stored_partition(spark, store):
    def make_battles_df(*rows):
        return make_table_df(spark, t.BATTLES, "battle_id event_date clear_yn", rows)

    log = store[t.BATTLES]
    log.replace_days(make_battles_df((1, MON, True), (2, TUE, None)))
    overwrite_report_df = log_days.overwrite_log_partitions(
        log, make_battles_df((3, TUE, True), (3, TUE, True))
    )
    assert_rows_equal(
        overwrite_report_df, [(MON, False, 1, 1, 1), (TUE, True, 2, 1, 2)]
    )
    backfill_report_df = log_days.backfill_missing_partitions(
        log, make_battles_df((4, TUE, True), (5, WED, False))
    )
    assert_rows_equal(
        backfill_report_df,
        [(MON, False, 1, 1, 1), (TUE, False, 2, 1, 2), (WED, True, 1, 1, 0)],
    )


def test_invalid_rows_are_quarantined_with_failed_rules(exports, store, awkward_dir):
    quarantine.validate_logs(exports, store)
    quarantined_df = store.read(quarantine.get_quarantine_table(t.MARKETING))
    expected = """
        SELECT *, concat_ws(' ',
            CASE WHEN (user_id IN (SELECT user_id FROM users)) IS NOT TRUE THEN 'known_user' END,
            CASE WHEN conversion_yn AND click_yn IS NOT TRUE THEN 'funnel' END) AS failed_rules
        FROM marketing_events
    """
    actual_df = quarantined_df.withColumn(
        "failed_rules", array_join("failed_rules", " ")
    )
    assert_matches_sql(
        actual_df, awkward_dir, f"SELECT * FROM ({expected}) WHERE failed_rules <> ''"
    )


def test_salted_join_finds_same_invalid_rows_as_broadcast_join(exports):
    draws_df = exports.read(t.DRAWS).repartition(3, "gacha_date")
    rules = RULES[t.DRAWS]
    salted_df = find_invalid_rows(draws_df, rules, exports.read, max_broadcast_bytes=0)
    assert_dataframes_equal(salted_df, find_invalid_rows(draws_df, rules, exports.read))
