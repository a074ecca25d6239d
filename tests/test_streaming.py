"""Test that streaming jobs match their batch equivalents regardless of arrival order or interruptions."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from lootlens.operators.gacha import unit_inventory
from lootlens.period import DEFAULT_PERIOD
from lootlens.queries import experiments_sql, players_sql, sessions_sql
from lootlens.sources import tables as t
from lootlens.sources.stored_table import StoredTable
from lootlens.streaming import draws, experiment, kpis, payments, players, sessions
from lootlens.streaming.landing import Landing
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, assert_rows_equal, assert_dataframes_equal
from tests.faults import record_calls, list_data_files, stopping_at
from tests.rows import day, make_table_df, write_file


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, str(tmp_path / "landing"), files_per_batch=1)


def write_landing_file(landing, table, name, rows):
    """Write a hidden file and rename it, as producers must, so streams never read a partial file."""
    hidden_path = Path(f"{landing.location(table)}/.{name}.parquet")
    write_file(hidden_path, table, rows)
    hidden_path.rename(hidden_path.with_name(f"{name}.parquet"))


def remove_last_batch_commit(store):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    (commits_dir,) = Path(store.root.uri).glob("checkpoints/*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    for path in [last_commit, *commits_dir.glob(f".{last_commit.name}.crc")]:
        path.unlink()


def run_stream_with_failures(job, landing, store, *tables):
    """Stream each table's shuffled rows as three files, replaying one batch and interrupting another."""
    shuffled_rows = {
        table: random.Random(1).sample(rows, len(rows))
        for table, rows in generate_edge_case_tables().items()
    }

    def write_part(part):
        for table in tables:
            write_landing_file(landing, table, part, shuffled_rows[table][part::3])

    write_part(0)
    write_part(1)
    job(landing, store)
    remove_last_batch_commit(store)
    job(landing, store)
    write_part(2)
    with stopping_at(StoredTable, "_commit"):
        job(landing, store)
    job(landing, store)


def test_draws_stream_matches_batch(landing, store, awkward_dir):
    run_stream_with_failures(draws.ingest_draws, landing, store, t.DRAWS)
    assert_matches_sql(store.read(t.DRAWS), awkward_dir, "SELECT * FROM gacha_history")
    expected_sql = """
        SELECT user_id, result_unit_id AS unit_id, min(gacha_date) AS acquired_date, count(*) AS draw_count
        FROM gacha_history WHERE result_unit_id IS NOT NULL GROUP BY 1, 2
    """
    assert_matches_sql(draws.read_live_inventory(store), awkward_dir, expected_sql)


def test_late_draw_updates_one_partition_and_backdates_acquired_date(landing, store):
    first_day = day("2026-04-20")
    second_day = day("2026-04-21")
    write_landing_file(
        landing,
        t.DRAWS,
        "on-time",
        [{"user_id": "U1", "gacha_date": second_day, "result_unit_id": 1}],
    )
    draws.ingest_draws(landing, store)
    files_before = list_data_files(store[t.DRAWS].folder)
    write_landing_file(
        landing,
        t.DRAWS,
        "late",
        [{"user_id": "U1", "gacha_date": first_day, "result_unit_id": 1}],
    )
    draws.ingest_draws(landing, store)
    assert (
        list_data_files(store[t.DRAWS].folder)[f"date={second_day}"]
        == files_before[f"date={second_day}"]
    )
    assert_rows_equal(draws.read_live_inventory(store), [("U1", 1, first_day, 2)])


def test_streamed_draws_merge_with_draws_from_batch_jobs(spark, landing, store):
    def batch_load_draws(*rows):
        store[t.DRAWS].append(
            make_table_df(spark, t.DRAWS, "user_id result_unit_id gacha_date", rows)
        )
        store[t.INVENTORY].replace(unit_inventory(store.read(t.DRAWS)))

    first_day = day("2026-04-20")
    second_day = day("2026-04-21")
    batch_load_draws(("U1", 1, second_day), ("U2", 1, second_day))
    write_landing_file(
        landing,
        t.DRAWS,
        "a",
        [
            {"user_id": "U1", "gacha_date": first_day, "result_unit_id": unit_id}
            for unit_id in (1, 2)
        ],
    )
    draws.ingest_draws(landing, store)
    assert_dataframes_equal(
        store.read(t.INVENTORY), unit_inventory(store.read(t.DRAWS))
    )
    batch_load_draws(("U2", 1, second_day))
    write_landing_file(
        landing,
        t.DRAWS,
        "b",
        [{"user_id": "U2", "gacha_date": first_day, "result_unit_id": 1}],
    )
    draws.ingest_draws(landing, store)
    assert_dataframes_equal(
        store.read(t.INVENTORY), unit_inventory(store.read(t.DRAWS))
    )
    assert_rows_equal(
        store.read(draws.HOLDINGS),
        [("U1", 1, first_day, 2), ("U1", 2, first_day, 1), ("U2", 1, first_day, 3)],
    )


def test_sessions_are_deduplicated_by_id_before_and_after_compaction(landing, store):
    table = store[sessions.CURRENT_SESSIONS]
    first_day = day("2026-04-20")
    second_day = day("2026-04-21")
    for name, session_count, load_date, expected_parts in [
        ("a", 5000, first_day, 1),
        ("b", 1, second_day, 2),
        ("c", 5000, first_day, 1),
    ]:
        write_landing_file(
            landing,
            t.SESSIONS,
            name,
            [
                {"session_id": f"S{n}", "load_date": load_date}
                for n in range(session_count)
            ],
        )
        sessions.upsert_sessions(landing, store)
        assert (
            len(table.paths()) == expected_parts
            and store.read(sessions.CURRENT_SESSIONS).count() == 5000
        )
    assert table.read().filter("session_id = 'S0'").first().load_date == second_day


def test_micro_batch_reaggregates_only_affected_player_days(
    landing, store, monkeypatch
):
    today = day("2026-04-20")
    write_landing_file(
        landing,
        t.EVENTS,
        "a",
        [
            {"user_id": f"U{n}", "event_date": today, "login_yn": True}
            for n in range(50)
        ],
    )
    kpis.track_daily_kpis(landing, store)
    gains_calls = record_calls(monkeypatch, kpis, "_gains")
    write_landing_file(
        landing,
        t.PURCHASES,
        "b",
        [{"user_id": "U7", "purchase_date": today, "purchase_amount": 5.0}],
    )
    with stopping_at(StoredTable, "_commit", call=2):
        kpis.track_daily_kpis(landing, store)
    kpis.track_daily_kpis(landing, store)
    assert [
        [row.user_id for row in existing_df.collect()] for existing_df, _ in gains_calls
    ] == [["U7"]]
    assert_rows_equal(
        kpis.read_live_daily_kpis(store), [(today, 50, 50, 1, 1, 5.0, 0.1, 5.0)]
    )


def test_file_with_old_modification_time_is_ingested(landing, store):
    draw = {"user_id": "U1", "gacha_date": day("2026-04-20"), "result_unit_id": 1}
    write_landing_file(landing, t.DRAWS, "fresh", [draw])
    draws.ingest_draws(landing, store)
    write_landing_file(landing, t.DRAWS, "restored", [draw])
    one_year_ago = time.time() - timedelta(days=365).total_seconds()
    os.utime(
        f"{landing.location(t.DRAWS)}/restored.parquet", (one_year_ago, one_year_ago)
    )
    draws.ingest_draws(landing, store)
    assert store.read(t.DRAWS).count() == 2


def test_sessions_stream_matches_batch(landing, store, awkward_dir):
    run_stream_with_failures(sessions.upsert_sessions, landing, store, t.SESSIONS)
    is_open = "logout_time IS NULL AND session_duration IS NULL"
    expected_sql = (
        f"SELECT *, {is_open} AS is_open FROM {sessions_sql.CURRENT_SESSIONS}"
    )
    assert_matches_sql(sessions.read_live_sessions(store), awkward_dir, expected_sql)


def test_payments_stream_matches_batch(landing, store, awkward_dir):
    run_stream_with_failures(payments.ingest_payments, landing, store, t.PURCHASES)
    ledger_df = payments.read_live_ledger(store)
    assert_matches_sql(
        ledger_df,
        awkward_dir,
        f"SELECT {', '.join(ledger_df.columns)} FROM ({players_sql.PURCHASE_LEDGER})",
    )


def test_daily_kpis_stream_matches_batch(landing, store):
    run_stream_with_failures(
        kpis.track_daily_kpis, landing, store, t.EVENTS, t.PURCHASES
    )
    rows_by_table = generate_edge_case_tables()
    expected = []
    for date in {
        row[table.dated_by]
        for table in (t.EVENTS, t.PURCHASES)
        for row in rows_by_table[table]
    }:
        events = [row for row in rows_by_table[t.EVENTS] if row["event_date"] == date]
        purchases = [
            row for row in rows_by_table[t.PURCHASES] if row["purchase_date"] == date
        ]
        active_users, payers = {row["user_id"] for row in events}, {
            row["user_id"] for row in purchases
        }
        dau = sum(row["login_yn"] is True for row in events if "login_yn" in row)
        revenue = sum(row["purchase_amount"] or 0 for row in purchases)
        ratios = (revenue / divisor if divisor else 0 for divisor in (dau, len(payers)))
        expected.append(
            (
                date,
                dau,
                len(active_users),
                len(payers),
                len(active_users & payers),
                revenue,
                *ratios,
            )
        )
    assert_rows_equal(kpis.read_live_daily_kpis(store), expected)


def test_experiment_stream_matches_batch(landing, store, awkward_dir):
    run_stream_with_failures(experiment.monitor_experiment, landing, store, t.MARKETING)
    expected_sql = f"""
        SELECT campaign_date, arm AS ab_group, count(*) AS impressions, count(*) FILTER (WHERE click_yn) AS clicks,
            count(*) FILTER (WHERE conversion_yn) AS conversions, coalesce(sum(ad_cost), 0) AS total_cost,
            coalesce(sum(ad_revenue), 0) AS total_revenue, clicks / impressions AS ctr,
            conversions / nullif(clicks, 0) AS cvr
        FROM {experiments_sql.IMPRESSIONS} GROUP BY 1, 2
    """
    assert_matches_sql(experiment.read_live_arm_days(store), awkward_dir, expected_sql)


def test_players_stream_matches_batch(landing, store):
    run_stream_with_failures(players.track_players, landing, store, t.EVENTS)
    events = generate_edge_case_tables()[t.EVENTS]
    expected = []
    for user_id in {row["user_id"] for row in events}:
        user_events = [row for row in events if row["user_id"] == user_id]
        dates = sorted({row["event_date"] for row in user_events}, reverse=True)
        level = max(
            (
                row["level"]
                for row in user_events
                if row["event_date"] == dates[0] and row.get("level")
            ),
            default=None,
        )
        totals = (
            sum(row.get(column) or 0 for row in user_events)
            for column in ("playtime_minutes", "gacha_try_count")
        )
        streak = sum((dates[0] - date).days == i for i, date in enumerate(dates))
        expected.append(
            (
                user_id,
                dates[-1],
                dates[0],
                len(dates),
                level,
                *totals,
                streak,
                int(dates[0] < day("2026-04-14")),
            )
        )
    assert_rows_equal(players.read_live_players(store, DEFAULT_PERIOD.as_of), expected)


def test_late_event_merges_two_long_streaks(landing, store):
    rows = [
        {"user_id": "U1", "event_date": day("2025-07-01") + timedelta(days=n)}
        for n in range(200)
    ]
    for name, batch, expected_streak in [
        ("gap", rows[:50] + rows[51:], 149),
        ("late", rows[50:51], 200),
    ]:
        write_landing_file(landing, t.EVENTS, name, batch)
        players.track_players(landing, store)
        assert (
            players.read_live_players(store, DEFAULT_PERIOD.as_of)
            .first()
            .last_streak_days
            == expected_streak
        )


def test_empty_input_produces_empty_kpis(landing, store):
    kpis.track_daily_kpis(landing, store)
    write_landing_file(landing, t.EVENTS, "empty", [])
    kpis.track_daily_kpis(landing, store)
    assert kpis.read_live_daily_kpis(store).collect() == []


def test_polling_job_keeps_running_and_ingests_new_files(spark, landing, store):
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            draws.ingest_draws, replace(landing, poll_seconds=1), store
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_landing_file(
                landing,
                t.DRAWS,
                "later",
                [
                    {
                        "user_id": "U1",
                        "gacha_date": day("2026-04-27"),
                        "result_unit_id": 1,
                    }
                ],
            )
            # Wait twice: the first call may return after a trigger that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
        future.result()
    assert draws.read_live_inventory(store).count() == 1
