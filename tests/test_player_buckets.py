"""The copies of the served tables that are split by player."""

from collections import Counter

import pytest

from lootlens.operators.features import churn_features, ltv_features
from lootlens.period import DEFAULT_PERIOD
from lootlens.plans import publish
from lootlens.queries import jobs, jobs_sql, models_sql
from lootlens.runtime import run_concurrently, clone_session
from lootlens.sources import tables as t
from lootlens.sources.exports import read_exports
from lootlens.sources.player_buckets import PlayerBuckets
from lootlens.sources.stored_table import StoredTable
from lootlens.sources.warehouse import Warehouse
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    assert_dataframes_equal,
    get_query_plan,
)
from tests.faults import stopping_at
from tests.rows import make_table_df


def test_bucketed_tables_match_warehouse_and_compute_features_without_shuffle(
    spark, usual_dir, store
):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    bucketed_tables = PlayerBuckets(warehouse := Warehouse.scratch(session))
    publish.publish_tables(
        warehouse,
        publish.build_player_tables(
            *read_exports(session, usual_dir, t.EVENTS, t.PURCHASES)
        ),
    )
    report = publish.publish_player_buckets(bucketed_tables, store, DEFAULT_PERIOD)

    assert_matches_sql(report.drop("bucket"), usual_dir, jobs_sql.PLAYER_TOTALS)
    assignments = report.select("user_id", "bucket").distinct().collect()
    bucket_sizes = Counter(bucket for _, bucket in assignments)
    assert (
        len(dict(assignments)) == len(assignments)
        and set(bucket_sizes) == set(range(16))
        and max(bucket_sizes.values()) < len(assignments) / 8
    )
    for table in publish.PLAYER_TABLES:
        assert_dataframes_equal(
            session.table(bucketed_tables.name(table)), warehouse.read(table)
        )
    assert_matches_sql(
        store.read(t.CHURN_FEATURES), usual_dir, models_sql.CHURN_FEATURES
    )
    assert_matches_sql(store.read(t.LTV_FEATURES), usual_dir, models_sql.LTV_FEATURES)
    events, purchases, snapshot = map(
        bucketed_tables.read, (t.EVENTS, t.PURCHASES, t.SNAPSHOT)
    )
    features = churn_features(events, purchases, DEFAULT_PERIOD.as_of), ltv_features(
        events, purchases
    )
    for result in (
        *features,
        snapshot.groupBy("user_id").count().join(purchases, "user_id"),
    ):
        assert "Exchange" not in get_query_plan(result)


def test_bucket_report_handles_edge_cases_and_empty_tables(
    spark, awkward_dir, empty_dir
):
    def check_report(data_dir):
        report = jobs.publish_player_buckets(spark, data_dir)
        assert_matches_sql(report.drop("bucket"), data_dir, jobs_sql.PLAYER_TOTALS)

    run_concurrently(spark, check_report, [awkward_dir, empty_dir])


def test_republish_is_atomic_and_preserves_bucket_assignments(spark):
    def publish_events(user_numbers):
        warehouse.publish(
            t.EVENTS,
            make_table_df(
                spark, t.EVENTS, "user_id", [(f"U{number}",) for number in user_numbers]
            ),
        )

    def get_bucket_assignments(tables):
        return dict(
            tables.read_with_bucket(t.EVENTS).select("user_id", "bucket").collect()
        )

    bucketed_tables = PlayerBuckets(warehouse := Warehouse.scratch(spark), buckets=4)
    publish_events(range(20))
    bucketed_tables.publish(t.EVENTS)
    initial_assignments = get_bucket_assignments(bucketed_tables)
    publish_events(reversed(range(10, 40)))
    with stopping_at(StoredTable, "_commit"):
        bucketed_tables.publish(t.EVENTS)
    assert spark.table(bucketed_tables.name(t.EVENTS)).count() == 20
    for _ in range(2):
        bucketed_tables.publish(t.EVENTS)
        assert_dataframes_equal(
            spark.table(bucketed_tables.name(t.EVENTS)), warehouse.read(t.EVENTS)
        )
    assert (
        len(
            get_bucket_assignments(bucketed_tables).items()
            & initial_assignments.items()
        )
        == 10
    )

    PlayerBuckets(warehouse, buckets=7).publish(t.EVENTS)
    new_catalog_tables = PlayerBuckets(
        Warehouse(spark, warehouse.root.uri, f"{warehouse.database}_anew")
    )
    for reader in (bucketed_tables, new_catalog_tables):
        assert set(get_bucket_assignments(reader).values()) == set(range(7))
        assert_rows_equal(
            reader.read(t.EVENTS).filter("user_id = 'U12'").groupBy("user_id").count(),
            [("U12", 1)],
        )


def test_publish_does_not_overwrite_managed_table_with_same_name(spark):
    bucketed_tables = PlayerBuckets(warehouse := Warehouse.scratch(spark))
    warehouse.publish(
        t.SNAPSHOT, make_table_df(spark, t.SNAPSHOT, "user_id", [("U1",)])
    )
    spark.range(3).write.saveAsTable(bucketed_tables.name(t.SNAPSHOT))
    with pytest.raises(ValueError, match="is taken"):
        bucketed_tables.publish(t.SNAPSHOT)
    assert spark.table(bucketed_tables.name(t.SNAPSHOT)).count() == 3
