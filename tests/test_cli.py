import pytest

from lootlens.cli import main
from lootlens.sources.tables import DRAWS
from tests.rows import day, write_file


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status=0):
        assert main([str(arg) for arg in args], spark) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_cli


def test_end_to_end_from_exports_to_reports(run, awkward_dir, tmp_path):
    exports = ("--exports", awkward_dir)
    store = ("--store", tmp_path / "store")
    as_of = ("--as-of", "2026-04-28")
    warehouse = (
        "--warehouse",
        tmp_path / "served",
        "--database",
        "from_the_command_line",
    )
    assert "known_unit" in run("validate", *exports, *store)
    assert "user_unit_inventory" in run("refresh", "backfill", *exports, *store, *as_of)
    assert "stage_unit_log" in run(
        "sync", *store, "--destination", tmp_path / "archive", "--day", "2026-04-27"
    )
    assert "archived_rows" in run(
        "catch-up", *exports, *store, "--archive", tmp_path / "archive", *as_of
    )
    assert "_log" not in run("reconcile", *exports, *store)
    assert "|outdated|true" in run("scrub", *store, "--archive", tmp_path / "archive")
    restored_store = "--store", tmp_path / "restored"
    assert "session_log" in run(
        "restore", *exports, *restored_store, "--archive", tmp_path / "archive", *as_of
    )
    assert "_log" not in run("reconcile", *exports, *restored_store)
    assert "daily_game_metrics" in run("publish", *exports, *store, *warehouse, *as_of)
    assert "user_daily_snapshot" in run(
        "buckets", *store, *warehouse, *as_of, "--buckets", 2
    )
    assert "false" in run(
        "models", *store, *warehouse, *as_of, "--stages", "features", "score"
    )
    assert "|kpi_trend        |30 " in run(
        "reports", *store, *warehouse, *as_of, "--range-days", 30
    )
    assert "risk_spend_sample" in run("panels", *store, *warehouse, *as_of)
    assert "|NULL" in run("rescore", *store)
    assert "is_current" in run("history", *store)
    assert "avg_purchase_amount" in run("drift", *store)
    assert "challenger_auc" in run("challenge", *store, "--as-of", "2030-01-01")
    assert "brier_skill" in run("outcomes", *store, *as_of)
    assert "holds no version" in run(
        "roll-back", "v000099", *store, *warehouse, "--as-of", "2030-01-01", status=1
    )
    (tmp_path / "erased.txt").write_text("U000000\n")
    accounts = "--accounts", tmp_path / "erased.txt"
    assert "session_log" in run(
        "erase", *store, "--archive", tmp_path / "archive", *accounts, *as_of
    )
    assert "files_after" in run("compact", "purchases", *store)
    assert "|301" in run("sql", *warehouse, "SELECT count(*) FROM daily_game_metrics")
    assert "TABLE_OR_VIEW_NOT_FOUND" in run(
        "sql", *warehouse, "SELECT * FROM nothing", status=1
    )


def test_query_writes_output_without_overwriting_existing_files(
    spark, run, awkward_dir, tmp_path
):
    query = "query", "kpi_trend", "--as-of", "2026-01-02", "--range-days", 7
    run(
        *query,
        "--exports",
        awkward_dir,
        "--output",
        tmp_path / "trend",
        "--store",
        tmp_path / "store"
    )
    assert spark.read.parquet(str(tmp_path / "trend")).count() == 7
    assert "exists" in run(
        *query, "--exports", awkward_dir, "--output", tmp_path / "trend", status=1
    )
    assert "game_events does not exist" in run(*query, "--exports", tmp_path, status=1)


def test_stream_ingests_available_files(run, store, tmp_path):
    write_file(
        tmp_path / "landing/gacha_history/a.parquet",
        DRAWS,
        [{"gacha_date": day("2026-04-27")}],
    )
    run("stream", "draws", "--landing", tmp_path / "landing", "--store", store.root)
    assert store.read(DRAWS).count() == 1
