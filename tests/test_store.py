import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from py4j.java_gateway import JavaMember
from pyspark import TaskContext
from pyspark.sql.functions import col, raise_error

from lootlens.sources.day_log import DayLog
from lootlens.sources.exports import Exports
from lootlens.sources.location import Location
from lootlens.sources.stored_table import StoredTable
from lootlens.sources.tables import DRAWS, SESSIONS, UNITS, MissingTableError, Table
from lootlens.sources.whole_table import MAX_PARTS
from tests.compare import assert_rows_equal, assert_dataframes_equal
from tests.faults import record_calls, list_data_files, stopping_at
from tests.rows import day, make_table_df, instant, make_df_from_ddl, write_file

MON = day("2026-04-20")
TUE = day("2026-04-21")
WED = day("2026-04-22")


def draws(spark, *rows):
    return make_table_df(spark, DRAWS, "gacha_date result_unit_id", rows)


def units(spark, *unit_ids):
    return make_table_df(spark, UNITS, "unit_id", [(unit_id,) for unit_id in unit_ids])


def test_unwritten_table_reads_as_empty_with_declared_schema(spark, store):
    for table in (UNITS, SESSIONS):
        assert not store.exists(table)
        assert_dataframes_equal(store.read(table), make_table_df(spark, table))


def test_missing_export_or_undeclared_table_raises(spark, store, tmp_path):
    with pytest.raises(MissingTableError, match="gacha_history"):
        Exports(spark, str(tmp_path)).read(DRAWS)
    with pytest.raises(MissingTableError, match="some_report"):
        store.read(Table("some_report", "reports"))


def test_write_conforms_to_declared_schema(spark, store):
    table = Table("scores", "features", "user_id STRING, score DOUBLE")
    stored_df = store.write(
        table,
        make_df_from_ddl(
            spark, "score BIGINT, extra STRING, user_id STRING", [(1, "x", "U1")]
        ),
    )
    assert stored_df.dtypes == [("user_id", "string"), ("score", "double")]
    assert_rows_equal(stored_df, [("U1", 1.0)])


def test_replacing_table_from_itself_uses_bounded_storage(spark, store):
    table = store[UNITS]
    table.replace(units(spark, 1, 2))
    for _ in range(3):
        table.replace(table.read().withColumn("unit_id", col("unit_id") * 10))
    assert_dataframes_equal(table.read(), units(spark, 1000, 2000))
    assert len(table.folder.names()) == 2


def test_interrupted_or_failed_replace_leaves_table_unchanged(spark, store):
    table = store[UNITS]
    table.replace(units(spark, 1, 2))
    with stopping_at(StoredTable, "_commit"):
        table.replace(units(spark, 3))
    with pytest.raises(Exception, match="bad row"):
        table.replace(table.read().withColumn("unit_name", raise_error("bad row")))
    assert_dataframes_equal(table.read(), units(spark, 1, 2))


def test_replace_unless_empty_skips_empty_input(spark, store):
    table = store[UNITS]
    assert not table.replace_unless_empty(units(spark)) and not table.exists()
    assert table.replace_unless_empty(units(spark, 1))
    assert not table.replace_unless_empty(units(spark))
    assert_dataframes_equal(table.read(), units(spark, 1))


def test_small_appends_are_compacted_only_at_max_parts(spark, store):
    table = store[Table("numbers", "raw", "id BIGINT")]
    table.replace(spark.range(100_000))
    for part_count in range(1, MAX_PARTS):
        assert len(table.paths()) == part_count
        table.append(spark.range(1, numPartitions=1))
        table.compact_if_due()
    assert len(table.paths()) == 1
    assert table.read().count() == 100_000 + MAX_PARTS - 1


def test_log_is_plain_parquet_partitioned_by_event_date(spark, store):
    sessions_df = make_table_df(
        spark,
        SESSIONS,
        "session_id login_time load_date",
        [("S1", instant("2026-04-20 23:59"), WED)],
    )
    assert_dataframes_equal(store.write(SESSIONS, sessions_df), sessions_df)
    assert spark.read.parquet(f"{store.root}/raw/session_log").first().date == MON


def test_replace_days_leaves_other_partitions_unchanged(spark, store):
    log = store[DRAWS]
    log.replace_days(draws(spark, (MON, 1), (TUE, 2), (TUE, 2)))
    monday_files = list_data_files(log.folder)[f"date={MON}"]
    log.replace_days(draws(spark, (TUE, 3), (WED, 4)))
    files_before = list_data_files(log.folder)
    log.replace_days(draws(spark))
    assert (
        list_data_files(log.folder) == files_before
        and files_before[f"date={MON}"] == monday_files
    )
    assert_dataframes_equal(log.read(), draws(spark, (MON, 1), (TUE, 3), (WED, 4)))


@pytest.mark.parametrize(
    "table", [DRAWS, replace(DRAWS, by_day=False)], ids=["by_day", "whole"]
)
def test_task_retry_does_not_duplicate_rows(spark, store, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    draws_df = draws(spark, (MON, 1), (MON, 1), (TUE, 2))
    assert_dataframes_equal(
        store.write(table, draws_df.mapInArrow(fail_first_attempt, draws_df.schema)),
        draws_df,
    )


def test_read_by_day_prunes_other_partitions(spark, store):
    log = store[DRAWS]
    log.replace_days(draws(spark, (MON, 1), (TUE, 2)))
    assert [Path(file).parent.name for file in log.read([TUE, WED]).inputFiles()] == [
        f"date={TUE}"
    ]
    assert log.read([WED]).count() == 0


def test_backfill_does_not_overwrite_existing_partitions(spark, store):
    log = store[DRAWS]
    log.replace_days(draws(spark, (MON, 1)))
    backfill_df = draws(spark, (MON, 9), (TUE, 2))
    assert log.fill_missing_days(backfill_df) == [TUE]
    files_before = list_data_files(log.folder)
    assert (
        log.fill_missing_days(backfill_df) == []
        and list_data_files(log.folder) == files_before
    )
    assert_dataframes_equal(log.read(), draws(spark, (MON, 1), (TUE, 2)))


def test_partially_written_partition_is_not_treated_as_committed(spark, store):
    log = store[DRAWS]
    log.replace_days(draws(spark, (MON, 1)))
    for partition_date in (TUE, WED):
        write_file(
            Path(f"{log.folder}/date={partition_date}/part-0.parquet"),
            DRAWS,
            [{"gacha_date": partition_date}],
        )
    assert_dataframes_equal(log.read(), draws(spark, (MON, 1)))
    with pytest.raises(RuntimeError, match="partial"):
        log.append(draws(spark, (TUE, 5)))
    assert log.fill_missing_days(draws(spark, (TUE, 2), (TUE, 3))) == [TUE]
    assert_dataframes_equal(log.read(), draws(spark, (MON, 1), (TUE, 2), (TUE, 3)))


def test_backfill_restores_deleted_partition(spark, store):
    log = store[DRAWS]
    draws_df = draws(spark, (MON, 1), (TUE, 2))
    log.replace_days(draws_df)
    shutil.rmtree(f"{log.folder}/date={TUE}")
    assert log.fill_missing_days(draws_df) == [TUE]
    assert_dataframes_equal(log.read(), draws_df)


def test_append_preserves_existing_files(spark, store):
    log = store[DRAWS]
    log.replace_days(draws(spark, (MON, 1)))
    monday_files = list_data_files(log.folder)[f"date={MON}"]
    log.append(draws(spark, (MON, 1), (TUE, 2)))
    assert list_data_files(log.folder)[f"date={MON}"] > monday_files
    assert_dataframes_equal(log.read(), draws(spark, (MON, 1), (MON, 1), (TUE, 2)))
    assert not list(Path(log.folder.uri).glob("_staging*"))


@pytest.mark.parametrize("move", [1, 2, 3, 4])
def test_append_interrupted_at_any_step_is_applied_exactly_once(spark, store, move):
    log = store[DRAWS]
    batch_df = draws(spark, (MON, 2), (TUE, 3))
    log.replace_days(draws(spark, (MON, 1)))

    def recover_and_append():
        log.recover()
        if not log.has_batch(0):
            log.append(batch_df, batch_id=0)

    with stopping_at(Location, "move_to", move):
        recover_and_append()
    recover_and_append()
    recover_and_append()
    assert_dataframes_equal(log.read(), draws(spark, (MON, 1), (MON, 2), (TUE, 3)))


def test_restatement_recovers_after_source_partition_is_deleted(spark, store):
    log = store[DRAWS]
    log.replace_days(draws(spark, (MON, 1), (TUE, 2)))
    with stopping_at(DayLog, "_overwrite"):
        log.restate_days(
            log.read([TUE]).withColumn("result_unit_id", col("result_unit_id") + 10)
        )
    # Spark deletes a partition directory just before moving its replacement into place.
    shutil.rmtree(f"{log.folder}/date={TUE}")
    with pytest.raises(RuntimeError, match="unfinished"):
        log.append(draws(spark, (WED, 3)))
    log.recover()
    assert_dataframes_equal(log.read(), draws(spark, (MON, 1), (TUE, 12)))


def test_stale_batch_id_after_checkpoint_loss_raises(spark, store):
    table = store[UNITS]
    table.append(units(spark, 1), batch_id=3)
    assert table.has_batch(3) and not table.has_batch(4)
    with pytest.raises(RuntimeError, match="is at batch 3"):
        table.has_batch(0)


def test_directory_listing_makes_bounded_number_of_jvm_calls(
    spark, tmp_path, monkeypatch
):
    folder = Location(spark, str(tmp_path))
    assert folder.names() == (folder / "absent").names() == []
    names = sorted(
        [*(f"date={i}" for i in range(200)), "a, b", "100% [sure]", "two\nlines"]
    )
    for name in (*names, "_hidden", ".hidden"):
        (tmp_path / name).mkdir()
    jvm_calls = record_calls(monkeypatch, JavaMember, "__call__")
    assert folder.names() == names and len(jvm_calls) < 10
