"""Helpers for Spark sessions, the shared work directory and concurrent job execution."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run dozens of plans and streams rerun them every micro-batch; the default caches only 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_checkpoint_lock = threading.Lock()
_settings_lock = threading.Lock()
_settings_in_use: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("lootlens").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with config overrides, isolating one job's settings from other jobs."""
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    return session


def get_work_folder(spark: SparkSession) -> str:
    """Return this application's work directory on storage shared by all executors."""
    return f"{_get_checkpoint_root(spark).rstrip('/')}/lootlens-{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the work directory."""
    return f"{get_work_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    _get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item in a thread pool so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Apply a config default while any thread is inside this context, unless the session already sets ``key``."""
    with _settings_lock:
        use_default = (
            _settings_in_use[spark, key] > 0 or spark.conf.get(key, None) is None
        )
        if use_default:
            _settings_in_use[spark, key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        if use_default:
            with _settings_lock:
                _settings_in_use[spark, key] -= 1
                if not _settings_in_use[spark, key]:
                    del _settings_in_use[spark, key]
                    spark.conf.unset(key)


def use_small_splits(
    spark: SparkSession, split_size: str = "16m"
) -> AbstractContextManager[None]:
    """Default to small input splits in this context. Log rows take about 25 times their Parquet size in memory."""
    return default_setting(spark, "spark.sql.files.maxPartitionBytes", split_size)


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    with _checkpoint_lock:
        root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if root is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            root = tempfile.mkdtemp(prefix="lootlens-")
            atexit.register(shutil.rmtree, root, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
