"""Load trees from a saved classifier and run vectorized batch inference."""

from collections import deque
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col, exp, get

from lootlens.models import trees as tree_math
from lootlens.models.tasks import Task
from lootlens.models.trees import Node, Tree

# Pickle the helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(tree_math)


def read_trees(spark: SparkSession, model_path: str) -> list[Tree]:
    """Load a saved classifier's trees, in log-odds. Their size is bounded by hyperparameters, not data volume."""
    weights = spark.read.parquet(f"{model_path}/treesMetadata").toDF(
        "treeID", "metadata", "tree_weight"
    )
    nodes = spark.read.parquet(f"{model_path}/data").join(weights, "treeID")
    rows = nodes.select(
        "treeID",
        "nodeData.id",
        "nodeData.split.featureIndex",
        get("nodeData.split.leftCategoriesOrThreshold", 0),
        "nodeData.leftChild",
        "nodeData.rightChild",
        # Spark's margin is half the log-odds.
        2 * col("tree_weight") * col("nodeData.prediction"),
        col("nodeData.impurityStats")[0],
    ).collect()
    return [
        [Node(*row[2:]) for row in tree]
        for _, tree in groupby(sorted(rows), key=lambda row: row[0])
    ]


def broadcast_trees(spark: SparkSession, model_path: str) -> Callable[[], list[Tree]]:
    """Broadcast the result of :func:`read_trees` and return a function that retrieves it on executors."""
    nodes = spark.sparkContext.broadcast(
        [[tuple(node) for node in tree] for tree in read_trees(spark, model_path)]
    )
    return lambda: [[Node(*node) for node in tree] for tree in nodes.value]


def probability(spark: SparkSession, task: Task, model_path: str) -> Column:
    """Return a saved classifier's positive-class probability. All features must be non-null."""
    get_trees = broadcast_trees(spark, model_path)

    @arrow_udf("double")
    def log_odds(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        trees = get_trees()
        for x in tree_math.coalesce_batches(batches):
            yield pa.array(deque(tree_math.staged_outputs(trees, x), maxlen=1).pop())

    return 1 - 1 / (
        1 + exp(log_odds(*(col(name).cast("double") for name in task.features)))
    )
