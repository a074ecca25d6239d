import pytest

from lootlens.sources.adhoc import run_sql
from lootlens.sources.store import Store
from lootlens.sources.sync import archived_rows, sync_day, sync_tables
from lootlens.sources.tables import (
    BATTLES,
    DRAWS,
    METRICS,
    PICKUP_TOTALS,
    PICKUPS,
    PILOTS,
    UNITS,
    USERS,
)
from lootlens.sources.warehouse import Warehouse
from tests.compare import assert_rows_equal, assert_dataframes_equal, get_query_plan
from tests.faults import list_data_files, stopping_at
from tests.rows import day, make_table_df

MON = day("2026-04-20")
TUE = day("2026-04-21")
WED = day("2026-04-22")
TABLES = (DRAWS, BATTLES, UNITS, USERS, PILOTS)


@pytest.fixture
def source(spark, store):
    store.write(
        DRAWS,
        make_table_df(
            spark,
            DRAWS,
            "gacha_date result_unit_id",
            [(MON, 1), (TUE, None), (TUE, None)],
        ),
    )
    store.write(BATTLES, make_table_df(spark, BATTLES, "event_date", [(MON,)]))
    store.write(UNITS, make_table_df(spark, UNITS, "unit_id", [(1,), (2,)]))
    store.write(USERS, make_table_df(spark, USERS))
    return store


@pytest.fixture
def archive(spark, tmp_path):
    archive = Store(spark, str(tmp_path / "archive"))
    archive.write(
        DRAWS,
        make_table_df(spark, DRAWS, "gacha_date result_unit_id", [(TUE, 8), (WED, 9)]),
    )
    return archive


def test_full_sync_mirrors_source_and_skips_empty_or_missing_tables(source, archive):
    for _ in range(2):
        assert_rows_equal(
            sync_tables(source, archive, TABLES),
            [
                ("gacha_history", "copied", 3, 2),
                ("stage_clear_log", "copied", 1, 1),
                ("unit_stats", "copied", 2, 0),
                ("users", "skipped", 0, 0),
                ("pilot_stats", "skipped", 0, 0),
            ],
        )
    for table in TABLES:
        assert_dataframes_equal(archive.read(table), source.read(table))


def test_sync_day_copies_target_partition_and_unpartitioned_tables(source, archive):
    wednesday_files = list_data_files(archive[DRAWS].folder)[f"date={WED}"]
    for _ in range(2):
        assert sync_day(source, archive, TUE, TABLES) == [DRAWS, UNITS, USERS]
    assert list_data_files(archive[DRAWS].folder)[f"date={WED}"] == wednesday_files
    assert_rows_equal(
        archived_rows(archive, TUE, TABLES[:3]),
        [("gacha_history", 2, 3), ("stage_clear_log", 0, 0), ("unit_stats", 2, 2)],
    )


def test_sync_preserves_columns_added_by_jobs(spark, store, archive):
    totals_df = store.write(
        PICKUP_TOTALS,
        make_table_df(spark, PICKUP_TOTALS, "event_id total_gacha_count", [(1, 70)]),
    )
    sync_tables(store, archive, [PICKUPS])
    assert_dataframes_equal(archive.read(PICKUP_TOTALS), totals_df)


def test_sync_rejects_invalid_destination(spark, store, tmp_path):
    (tmp_path / "file").touch()
    for root in (str(tmp_path / "file" / "archive"), "nowhere://archive"):
        with pytest.raises(OSError, match="Cannot reach"):
            sync_tables(store, Store(spark, root))
    with pytest.raises(ValueError, match="onto itself"):
        sync_tables(store, Store(spark, f"file://{store.root}"))


def test_publish_replaces_catalog_table(spark, tmp_path, caplog):
    warehouse = Warehouse(spark, str(tmp_path / "served tables"), "served_in_test")
    for rows in ([(MON, 1)], [(MON, 2), (TUE, 3)], [(WED, 4)]):
        assert warehouse.publish(
            METRICS, make_table_df(spark, METRICS, "metric_date dau", rows)
        )
        assert_rows_equal(
            spark.sql("SELECT metric_date, dau FROM served_in_test.daily_game_metrics"),
            rows,
        )
    assert not warehouse.publish(METRICS, make_table_df(spark, METRICS))
    assert "Not publishing daily_game_metrics" in caplog.text
    assert warehouse.read(METRICS).count() == 1


def test_failed_retry_of_interrupted_publish_leaves_catalog_table_intact(spark):
    def make_metrics_df(*rows):
        return make_table_df(spark, METRICS, "metric_date dau", rows)

    warehouse = Warehouse.scratch(spark)
    warehouse.publish(METRICS, make_metrics_df((MON, 1)))
    with stopping_at(Warehouse, "_point_catalog_at", call=2):
        warehouse.publish(METRICS, make_metrics_df((MON, 2), (TUE, 3)))
    failing_df = make_metrics_df().unionByName(
        spark.range(1).selectExpr("1 div id AS dau"), allowMissingColumns=True
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse.publish(METRICS, failing_df)
    assert_dataframes_equal(
        spark.table(f"{warehouse.database}.{METRICS.name}"),
        make_metrics_df((MON, 2), (TUE, 3)),
    )


def test_read_latest_day_pushes_down_date_filter(spark):
    warehouse = Warehouse.scratch(spark)
    assert warehouse.read_latest_day(METRICS).count() == 0
    warehouse.publish(
        METRICS, make_table_df(spark, METRICS, "metric_date dau", [(TUE, 2), (MON, 1)])
    )
    assert f"EqualTo(metric_date,{TUE})" in get_query_plan(
        warehouse.read_latest_day(METRICS)
    )
    assert_rows_equal(warehouse.read_latest_day(METRICS).select("dau"), [(2,)])


@pytest.mark.parametrize(
    "ending", ["", "; -- it's a note", ";; /* one; */ -- two\n", " -- no; end"]
)
def test_run_sql_accepts_trailing_semicolons_and_comments(spark, ending):
    result = run_sql(
        spark, {"numbers": spark.range(1)}, f"SELECT '; -- kept' FROM numbers{ending}"
    )
    assert result.rows.collect() == [("; -- kept",)]


def test_warehouse_rejects_invalid_database_name(spark, tmp_path):
    with pytest.raises(ValueError, match="database name"):
        Warehouse(spark, str(tmp_path), "a`.`b")


def test_run_sql_preserves_order_and_limits_rows(spark):
    sql = "WITH n AS (SELECT id FROM numbers) SELECT id, '{x}' AS text FROM n ORDER BY id % 10, id DESC; "
    result = run_sql(spark, {"numbers": spark.range(6000).repartition(7)}, sql)
    assert result.error is None
    assert result.rows.collect() == [(n, "{x}") for n in range(5990, 990, -10)]
    assert not spark.catalog.tableExists("numbers")


@pytest.mark.parametrize(
    "sql, reason",
    [
        ("SELECT missing FROM numbers", "UNRESOLVED_COLUMN"),
        ("DROP TABLE numbers", "PARSE_SYNTAX_ERROR"),
        ("INSERT INTO numbers SELECT 1", "PARSE_SYNTAX_ERROR"),
        ("SELECT 1 / id FROM numbers -- fails on the data", "DIVIDE_BY_ZERO"),
    ],
)
def test_run_sql_returns_error_message_on_failure(spark, sql, reason):
    result = run_sql(spark, {"numbers": spark.range(3)}, sql)
    assert result.rows is None and reason in result.error
