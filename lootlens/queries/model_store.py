"""Model store resolution for the built-in queries."""

import hashlib

from pyspark.sql import SparkSession

from lootlens.models.tasks import Task
from lootlens.period import Period
from lootlens.runtime import get_work_folder
from lootlens.sources.exports import Exports
from lootlens.sources.store import Store
from lootlens.sources.tables import EVENTS, PURCHASES


def get_model_store(
    spark: SparkSession,
    data_dir: str,
    period: Period,
    store_dir: str | None,
    task: Task,
) -> Store:
    """Return the store at ``store_dir``, or a per-application store keyed by task, period and input file metadata."""
    if store_dir:
        return Store(spark, store_dir)
    input_paths = [
        Exports(spark, data_dir).location(table) for table in (EVENTS, PURCHASES)
    ]
    cache_key = repr(
        [
            task,
            period,
            *((path.absolute(), path.size(), path.modified()) for path in input_paths),
        ]
    )
    return Store(
        spark,
        f"{get_work_folder(spark)}/models-{hashlib.sha256(cache_key.encode()).hexdigest()[:16]}",
    )
