"""Tests for deleting erased accounts from a store and its archive."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lootlens.models.tasks import CHURN
from lootlens.operators import frames
from lootlens.period import DEFAULT_PERIOD
from lootlens.plans import audit, erasure, publish, recovery, refresh
from lootlens.plans.model_refresh import get_scores_table
from lootlens.plans.suppression import record_erased_accounts, exclude_erased_accounts
from lootlens.queries import gacha_sql
from lootlens.runtime import run_concurrently
from lootlens.sources import sync
from lootlens.sources import tables as t
from lootlens.sources.day_log import DayLog
from lootlens.sources.exports import Exports
from lootlens.sources.store import Store
from lootlens.sources.warehouse import Warehouse
from lootlens.sources.whole_table import UnpartitionedTable
from tests.compare import assert_matches_sql, assert_rows_equal, assert_dataframes_equal
from tests.faults import list_data_files, stopping_at
from tests.rows import make_table_df, instant, make_df_from_ddl, write_exports
from tests.test_jobs import MON, TUE, WED, assert_tables_match_sql

# "gone" and "GONE " differ from the erased account ID only in case and whitespace.
ROWS = [
    (MON, "U1"),
    (MON, "gone"),
    (TUE, "GONE"),
    (TUE, "GONE"),
    (TUE, "GONE "),
    (TUE, "U1"),
    (WED, "GONE"),
]


def create_exports(spark, folder, rows):
    tables = {
        t.USERS: [
            {"user_id": user, "signup_date": MON}
            for user in {user for _, (_, user) in rows}
        ]
    }
    for log in t.LOGS:
        tables[log] = [
            {
                **dict.fromkeys(
                    ["purchase_id", "purchase_amount", "result_unit_id"], row_id
                ),
                log.dated_by: instant(str(day)) if log == t.SESSIONS else day,
                "user_id": user,
                "login_yn": True,
                "load_date": day,
            }
            for row_id, (day, user) in rows
        ]
    tables[t.MARKETING].append({"campaign_date": WED, "load_date": WED})
    return Exports(spark, write_exports(folder, tables))


def list_parquet_files(*stores):
    return {
        path for store in stores for path in Path(store.root.uri).rglob("*.parquet")
    }


def read_user_ids(files):
    return {
        user
        for path in files
        for user in pq.ParquetFile(path).read().to_pydict().get("user_id", [])
    }


def test_interrupted_erasure_resumes_and_removes_account_from_all_files(
    spark, store, tmp_path, caplog
):
    archive = Store(spark, str(tmp_path / "archive"))
    erased_df = make_table_df(spark, t.USERS, "user_id", [("GONE",), (None,)])
    expected_dir = create_exports(
        spark,
        tmp_path / "rest",
        [row for row in enumerate(ROWS) if row[1][1] != "GONE"],
    ).folder.uri
    full_exports = create_exports(spark, tmp_path / "all", list(enumerate(ROWS)))
    refresh.refresh_store(full_exports, store, "backfill", DEFAULT_PERIOD, archive)
    store.write(t.SNAPSHOT, store.read(t.SNAPSHOT))
    scores_table = get_scores_table(CHURN, "v000001", MON)
    store.write(
        scores_table,
        make_table_df(
            spark,
            scores_table,
            "user_id churn_risk_score",
            [("GONE", 0.5), ("U1", 0.25)],
        ),
    )
    monday_files = [
        list_data_files(target[t.DRAWS].folder)[f"date={MON}"]
        for target in (store, archive)
    ]

    for failure_point in ((DayLog, "_overwrite", 3), (UnpartitionedTable, "_write", 2)):
        with stopping_at(*failure_point):
            erasure.erase_players(store, archive, erased_df, DEFAULT_PERIOD)
    erasure.erase_players(store, archive, erased_df, DEFAULT_PERIOD)

    assert read_user_ids(files := list_parquet_files(store, archive)) == {
        "U1",
        "gone",
        "GONE ",
        None,
    }
    assert_tables_match_sql(store, expected_dir)
    assert_matches_sql(store.read(t.INVENTORY), expected_dir, gacha_sql.UNIT_INVENTORY)
    assert_rows_equal(store.read(scores_table), [("U1", 0.25, None)])
    tables = (t.USERS, *t.RAW_LOGS, *t.DERIVED_TABLES)
    run_concurrently(
        spark,
        lambda table: assert_dataframes_equal(archive.read(table), store.read(table)),
        tables,
    )
    assert [
        list_data_files(target[t.DRAWS].folder)[f"date={MON}"]
        for target in (store, archive)
    ] == monday_files
    assert archive[t.DRAWS].days() == [MON, TUE] and not sync.find_stale_partitions(
        store[t.DRAWS], archive[t.DRAWS]
    )
    assert "_staging-" in caplog.text
    rerun_report_df = erasure.erase_players(store, archive, erased_df, DEFAULT_PERIOD)
    assert rerun_report_df.filter(
        "erased_users > 0 OR rows_before != rows_after"
    ).isEmpty()
    assert list_parquet_files(store, archive) == files


def test_erasure_report_includes_emptied_partitions(spark, store, tmp_path):
    archive = Store(spark, str(tmp_path / "archive"))
    for target in (store, archive):
        target.write(t.DRAWS, make_table_df(spark, t.DRAWS, "gacha_date user_id", ROWS))
    store.write(
        t.EVENTS, make_table_df(spark, t.EVENTS, "event_date user_id", ROWS[-1:])
    )
    erased_df = make_table_df(
        spark, t.USERS, "user_id", [("GONE",), ("GONE",), ("GONE ",), ("U9",)]
    )
    expected_draws = [
        (t.DRAWS.name, *row)
        for row in [(MON, 2, 2, 0, 2), (TUE, 4, 1, 2, 1), (WED, 1, 0, 1, 0)]
    ]
    report_df = erasure.erase_players(store, archive, erased_df, DEFAULT_PERIOD)
    assert_rows_equal(report_df, [*expected_draws, (t.EVENTS.name, WED, 1, 0, 1, None)])

    store[t.DRAWS].append(
        make_table_df(spark, t.DRAWS, "gacha_date user_id", [(WED, "U1")])
    )
    assert_rows_equal(store[t.DRAWS].read([WED]).select("user_id"), [("U1",)])


def test_batch_jobs_do_not_reingest_erased_accounts(spark, store, archive, tmp_path):
    rows = list(
        enumerate([*ROWS, (TUE, "GONE"), (TUE, "U2"), (WED + timedelta(1), "GONE")])
    )
    refresh.refresh_store(
        create_exports(spark, tmp_path / "first", rows[: len(ROWS)]),
        store,
        "backfill",
        DEFAULT_PERIOD,
    )
    erasure.erase_players(
        store,
        archive,
        make_table_df(spark, t.USERS, "user_id", [("GONE",)]),
        DEFAULT_PERIOD,
    )

    later_exports = create_exports(spark, tmp_path / "later", rows)
    restored_store = Store(spark, str(tmp_path / "restored"))
    for mode in ("incremental", "backfill"):
        refresh.refresh_store(later_exports, store, mode, DEFAULT_PERIOD, archive)
    store[t.DRAWS].replace_days(make_table_df(spark, t.DRAWS, "gacha_date", [(TUE,)]))
    assert_rows_equal(
        audit.repair_store(later_exports, store, DEFAULT_PERIOD),
        [(t.DRAWS.name, TUE, 1, 3, 1, 3)],
    )
    publish.publish_week(later_exports, store, Warehouse.scratch(spark), DEFAULT_PERIOD)
    recovery.restore_store(later_exports, restored_store, archive, DEFAULT_PERIOD)

    assert read_user_ids(list_parquet_files(store, archive, restored_store)) == {
        "U1",
        "U2",
        "gone",
        "GONE ",
        None,
    }
    expected_dir = create_exports(
        spark, tmp_path / "rest", [row for row in rows if row[1][1] != "GONE"]
    ).folder.uri
    run_concurrently(
        spark,
        lambda target: assert_tables_match_sql(target, expected_dir),
        [store, restored_store],
    )


@pytest.mark.parametrize("broadcast_bytes", [0, frames.MAX_BROADCAST_BYTES])
def test_excludes_only_rows_of_erased_accounts(
    spark, store, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    for accounts in ([("GONE",)], [("GONE",), ("U1",), ("U9",)]):
        record_erased_accounts(
            store, make_table_df(spark, t.USERS, "user_id", accounts)
        )
    draws_df = make_df_from_ddl(
        spark, "gacha_date DATE, user_id STRING", [*ROWS, (WED, None), (WED, None)]
    )
    assert_rows_equal(
        exclude_erased_accounts(store, draws_df),
        [(MON, "gone"), (TUE, "GONE "), (WED, None), (WED, None)],
    )
