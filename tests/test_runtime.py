from types import SimpleNamespace

import pytest

from lootlens.runtime import (
    CHECKPOINT_SETTING,
    run_concurrently,
    default_setting,
    new_scratch_path,
    get_work_folder,
)

SETTING = "spark.sql.files.minPartitionNum"


def make_fake_cluster_session(conf):
    """Return a fake YARN session that records its checkpoint directory."""
    context = SimpleNamespace(master="yarn", applicationId="app-1", folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda checkpoint_dir: setattr(
        context, "folder", checkpoint_dir
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    spark = make_fake_cluster_session(
        {CHECKPOINT_SETTING: "hdfs://shared/checkpoints/"}
    )
    assert new_scratch_path(spark, "store").startswith(
        "hdfs://shared/checkpoints/lootlens-app-1/store-"
    )
    assert spark.sparkContext.folder == "hdfs://shared/checkpoints/"


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_work_folder(make_fake_cluster_session({}))


def test_default_setting_persists_until_outermost_context_exits(spark):
    with default_setting(spark, SETTING, 3):
        with default_setting(spark, SETTING, 3):
            pass
        assert spark.conf.get(SETTING) == "3"
    assert spark.conf.get(SETTING, None) is None


def test_default_setting_does_not_override_session_config(spark):
    with default_setting(spark, "spark.sql.shuffle.partitions", 99):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_run_concurrently_preserves_order_and_propagates_properties_and_errors(spark):
    context = spark.sparkContext
    context.setLocalProperty("lootlens.test", "inherited")
    results = run_concurrently(
        spark, lambda n: (n, context.getLocalProperty("lootlens.test")), range(20)
    )
    assert results == [(n, "inherited") for n in range(20)]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])
