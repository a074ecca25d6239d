"""Query plan properties required to scale to large, skewed tables."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    expr,
    input_file_name,
    lit,
    monotonically_increasing_id,
    pmod,
    to_date,
    when,
    xxhash64,
)

from lootlens.operators import (
    activity,
    audience,
    features,
    frames,
    payments,
    retention,
    sessions,
    snapshots,
)
from lootlens.operators.battles import unit_usage_rates
from lootlens.operators.calendar import filter_last_n_days
from lootlens.plans.deliveries import find_backlog, record_deliveries
from lootlens.queries import battles, experiments, kpis, risk
from lootlens.runtime import default_setting
from lootlens.sources.day_log import DayLog
from lootlens.sources.exports import Exports
from lootlens.sources.tables import DRAWS, EVENTS, PURCHASES, SESSIONS, SLOTS, UNITS
from tests.compare import assert_rows_equal, assert_dataframes_equal, get_query_plan
from tests.faults import record_calls, list_data_files
from tests.rows import day, make_table_df

START, END = day("2025-07-01"), day("2025-07-02")
ROWS = 400_000


def measure_max_shuffle_partition_bytes(df):
    """Execute the query and return the size of its largest shuffle partition in bytes."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()

    def iter_partition_sizes(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleQueryStageExec" and node.mapStats().isDefined():
            yield from node.mapStats().get().bytesByPartitionId()
        if node_type == "AdaptiveSparkPlanExec":
            yield from iter_partition_sizes(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from iter_partition_sizes(node.plan())
        for index in range(node.children().size()):
            yield from iter_partition_sizes(node.children().apply(index))

    return max(iter_partition_sizes(execution.executedPlan()))


@pytest.fixture(scope="module")
def guest(spark):
    """Return skewed log tables in which all rows share one user and one date."""
    noise = pmod(xxhash64("id"), 10**6)
    login_time = (
        expr(f"TIMESTAMP_NTZ '{START} 00:00:00'")
        + expr("INTERVAL 86 MILLISECONDS") * noise
    )
    columns = {
        "user_id": when(col("id") >= 0, "U000000"),
        "session_id": col("id").cast("string"),
        "login_time": login_time,
        "logout_time": login_time + expr("INTERVAL 5 MINUTES"),
        "purchase_id": xxhash64("id"),
        "purchase_amount": noise / 100,
        "playtime_minutes": noise,
        **dict.fromkeys(
            ["event_date", "purchase_date", "gacha_date", "load_date"],
            to_date(login_time),
        ),
        "result_unit_id": noise,
    }
    skewed_df = spark.range(ROWS, numPartitions=4).withColumns(columns)
    return {
        table: table.conform(
            skewed_df.unionByName(make_table_df(spark, table), allowMissingColumns=True)
        )
        for table in (EVENTS, PURCHASES, SESSIONS, DRAWS)
    }


PER_PLAYER_QUERIES = {
    "snapshot": lambda logs: snapshots.user_daily_snapshot(
        logs[EVENTS], logs[PURCHASES]
    ),
    "ledger": lambda logs: payments.purchase_ledger(logs[PURCHASES]),
    "ltv_features": lambda logs: features.ltv_features(logs[EVENTS], logs[PURCHASES]),
    "retention": lambda logs: retention.cohort_retention(logs[EVENTS]),
    "rolling_users": lambda logs: audience.rolling_active_users(
        logs[EVENTS], START, END
    ),
    "streaks": lambda logs: activity.login_streaks(logs[SESSIONS], END),
    "play_periods": lambda logs: sessions.play_periods(logs[SESSIONS]),
    "concurrency": lambda logs: sessions.session_concurrency(
        logs[SESSIONS], START, END
    ),
}


@pytest.mark.parametrize("name", PER_PLAYER_QUERIES)
def test_hot_key_does_not_overload_a_shuffle_partition(guest, name):
    table = SESSIONS if name in ("play_periods", "concurrency") else PURCHASES
    hot_key_bytes = measure_max_shuffle_partition_bytes(
        guest[table].repartition("user_id")
    )
    assert (
        measure_max_shuffle_partition_bytes(PER_PLAYER_QUERIES[name](guest))
        < hot_key_bytes / 3
    )


@pytest.mark.parametrize(
    "ids",
    ["if(n = 0, 9e18, n)", "n + (n % 2) * 1e15"],
    ids=["one_outlier", "two_clusters"],
)
@pytest.mark.parametrize("work", [payments.purchase_ledger, payments.peak_day_spend])
def test_hot_key_purchases_are_split_regardless_of_id_distribution(guest, work, ids):
    indexed_df = guest[PURCHASES].withColumn("n", monotonically_increasing_id())
    purchases = PURCHASES.conform(indexed_df.withColumn("purchase_id", expr(ids)))
    assert (
        measure_max_shuffle_partition_bytes(work(purchases))
        < measure_max_shuffle_partition_bytes(purchases.repartition("user_id")) / 3
    )


def test_large_date_partition_is_written_by_multiple_tasks(spark, guest, store):
    with default_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "256kb"
    ):
        store.write(DRAWS, guest[DRAWS])
    assert len(list_data_files(store[DRAWS].folder)[f"date={START}"]) == 4


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, usual_dir):
    plan = get_query_plan(experiments.ab_summary(spark, usual_dir))
    assert "GreaterThanOrEqual(campaign_date,2026-01-28)" in plan
    assert "user_id" not in plan and "ad_cost" not in plan


def test_date_filter_prunes_stored_log_partitions(spark, store):
    stored_df = store.write(
        DRAWS, make_table_df(spark, DRAWS, "gacha_date", [(START,), (END,)])
    )
    assert re.search(
        r"PartitionFilters: .*>= 2025-07-02",
        get_query_plan(filter_last_n_days(stored_df, "gacha_date", END, 0)),
    )


def test_backlog_reads_only_pending_export_partitions(spark, store, tmp_path):
    export_df = make_table_df(
        spark, DRAWS, "gacha_date load_date", [(START, START), (START, END)]
    )
    export_df.write.partitionBy("load_date").parquet(
        str(tmp_path / "gacha_history.parquet")
    )
    record_deliveries(store[DRAWS], [START])
    # Corrupt the already applied delivery so that any read of its files fails.
    for file in tmp_path.glob(f"gacha_history.parquet/load_date={START}/*.parquet"):
        file.write_bytes(b"not Parquet")
    backlog_df = find_backlog(
        store[DRAWS], Exports(spark, str(tmp_path)).read(DRAWS)
    ).rows
    assert re.search(r"PartitionFilters: .*= 2025-07-02", get_query_plan(backlog_df))
    assert_dataframes_equal(backlog_df, export_df.filter(col("load_date") == END))


def test_risk_reports_read_only_required_history(spark, usual_dir):
    plan = get_query_plan(risk.risk_histogram(spark, usual_dir))
    assert "purchases" not in plan and "playtime_minutes" not in plan
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(
        risk.risk_segments(spark, usual_dir)
    )


def test_kpi_cards_read_only_the_reporting_month(spark, usual_dir):
    plan = get_query_plan(kpis.kpi_cards(spark, usual_dir))
    assert set(re.findall(r"GreaterThanOrEqual\(event_date,(.{10})", plan)) == {
        "2026-04-01",
        "2026-04-21",
    }


def test_unit_usage_scans_slots_once_by_battle_and_once_by_player(spark, usual_dir):
    assert (
        get_query_plan(battles.unit_usage_rates(spark, usual_dir)).count(
            "stage_unit_log"
        )
        == 2
    )


def test_compaction_splits_staged_rows_across_multiple_files(
    spark, guest, store, monkeypatch
):
    log = store[DRAWS]
    original_distribute = DayLog._dealt
    rows_per_file = []

    def record_rows_per_file(self, df, files):
        rows_per_file.extend(
            row_count
            for _, row_count in df.groupBy(input_file_name()).count().collect()
        )
        return original_distribute(self, df, files)

    log.append(guest[DRAWS])
    log.append(make_table_df(spark, DRAWS, "gacha_date", [(START,)]))
    monkeypatch.setattr(DayLog, "_dealt", record_rows_per_file)
    assert log.compact(2 * ROWS) == [START] and log.file_counts() == {START: 1}
    assert (
        log.read().count() == sum(rows_per_file) == ROWS + 1
        and max(rows_per_file) < ROWS
    )


@pytest.mark.parametrize("broadcast_bytes", [0, frames.MAX_BROADCAST_BYTES])
def test_deleting_users_avoids_shuffle_when_keys_are_broadcast(
    spark, store, monkeypatch, broadcast_bytes
):
    log = store[DRAWS]
    retained_rows = [(START, "U1"), (START, "U1"), (END, None)]
    log.replace_days(
        make_table_df(
            spark,
            DRAWS,
            "gacha_date user_id",
            [*retained_rows, (START, "U2"), (END, "U2")],
        )
    )
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    overwrite_calls = record_calls(monkeypatch, DayLog, "_overwrite")
    log.take_out(make_table_df(spark, DRAWS, "user_id", [("U2",)]).select("user_id"))
    assert ["Exchange" in get_query_plan(df) for _, df in overwrite_calls] == [
        not broadcast_bytes
    ]
    assert_dataframes_equal(
        log.read(), make_table_df(spark, DRAWS, "gacha_date user_id", retained_rows)
    )
    assert log.file_counts() == {START: 1, END: 1}


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, store):
    store[DRAWS].append(make_table_df(spark, DRAWS, "gacha_date", [(START,)]))
    with default_setting(spark, "spark.sql.parquet.compression.codec", "snappy"):
        store[DRAWS].append(make_table_df(spark, DRAWS, "gacha_date", [(END,)]))
    files = sorted(Path(store[DRAWS].folder.uri).glob("date=*/*.parquet"))
    assert [
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    ] == ["ZSTD", "SNAPPY"]


def test_unit_usage_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    def compute_usage(num_slots):
        columns = {
            "battle_id": xxhash64("id"),
            "unit_id": col("id") % 2,
            "event_date": lit(START),
        }
        slots = spark.range(num_slots, numPartitions=1).withColumns(columns)
        return unit_usage_rates(
            slots.unionByName(make_table_df(spark, SLOTS), allowMissingColumns=True),
            make_table_df(spark, UNITS),
        )

    monkeypatch.setattr("lootlens.operators.battles.SLOTS_PER_TASK", 2000)
    num_slots = 2000 * spark.sparkContext.defaultParallelism
    assert measure_max_shuffle_partition_bytes(
        compute_usage(4 * num_slots)
    ) < 1.5 * measure_max_shuffle_partition_bytes(compute_usage(num_slots))
    assert_rows_equal(
        compute_usage(num_slots).select("unit_id", "battles", "pick_rate"),
        [(0, num_slots // 2, 0.5), (1, num_slots // 2, 0.5)],
    )


def test_writing_and_copying_partitions_avoids_sort(spark, guest, store, archive):
    status_store = spark._jsparkSession.sharedState().statusStore()
    store.write(DRAWS, guest[DRAWS])
    archive[DRAWS].copy_days(store[DRAWS])
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    recent_executions = status_store.executionsList().takeRight(8)
    plans = [
        recent_executions.apply(index).physicalPlanDescription()
        for index in range(recent_executions.size())
    ]
    write_plans = [
        plan for plan in plans if "InsertInto" in plan and store.root.uri in plan
    ]
    assert len(write_plans) == 2 and not any(
        re.search(r"\) Sort\b", plan) for plan in write_plans
    )
    assert archive.read(DRAWS).count() == ROWS
