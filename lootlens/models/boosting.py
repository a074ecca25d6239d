"""Histogram-based gradient boosting for large datasets, using cached blocks of binned features.

Spark ML visits one object per row for every level of every tree. Here each task aggregates whole columns, and only for
the smaller child of each split; the driver receives a few statistics per node, feature and bin.

Thresholds, row samples and feature subsets match Spark ML's for the same seed and partitioning, and the result is a
Spark ML model. The trees are therefore identical until floating-point error breaks a tie between splits or changes a
node's purity check. From that point the two models can diverge, as they would with a different seed.
"""

import json
import math
import pickle
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext, cloudpickle
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, asinh, col, rand

from lootlens.models import histograms
from lootlens.models import trees as tree_math
from lootlens.models.dataset import with_vectors
from lootlens.models.tasks import Estimator, Model, Task
from lootlens.models.trees import Node, Tree
from lootlens.runtime import new_scratch_path

# Pickle the helper modules by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(histograms)
cloudpickle.register_pickle_by_value(tree_math)

# Aggregating one block takes less time than launching a task.
_BLOCKS_PER_TASK = 4
# Intervals, in trees, for updating the blocks' cached outputs and for checkpointing to truncate their lineage.
_TREES_PER_UPDATE, _TREES_PER_CHECKPOINT = 10, 50
# Above this many tasks, treeReduce merges the histograms on the executors first.
_TASKS_PER_MERGE = 128
# A variance below this fraction of the squared mean is treated as floating-point error.
_VARIANCE_EPSILON = 1e-11


@dataclass
class _TrainingNode:
    """A tree node during training. ``sums`` totals the :func:`histograms.bin_sums` statistics over its rows."""

    path: histograms.Path
    sums: np.ndarray
    feature: int = -1
    last_bin: int = -1
    left: int = -1
    right: int = -1
    gain: float = -1.0

    @property
    def mean(self) -> float:
        return float(self.sums[1] / self.sums[0]) if self.sums[0] else 0.0

    @property
    def variance(self) -> float:
        return (
            float(self.sums[2] / self.sums[0]) - self.mean**2 if self.sums[0] else 0.0
        )

    @property
    def is_pure(self) -> bool:
        return self.variance <= _VARIANCE_EPSILON * self.mean**2


def fit_boosted_trees(task: Task, candidate: int, players: DataFrame) -> Model:
    """Fit a candidate on the features, label and ``weight`` of checkpointed ``players``, one block per partition."""
    spark = players.sparkSession
    estimator = task.estimator(candidate)
    thresholds = [
        _find_split_thresholds(players, feature, estimator) for feature in task.features
    ]
    blocks = _blocks(task, estimator, players, thresholds).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    cached_rdds = [blocks]
    forest = []
    pending_trees = ()
    bin_count = max(map(len, thresholds)) + 1
    try:
        for tree_index in range(task.trees):
            if len(pending_trees) == _TREES_PER_UPDATE:
                blocks, pending_trees = (
                    blocks.map(partial(histograms.advanced, trees=pending_trees)),
                    (),
                )
                cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
                if tree_index % _TREES_PER_CHECKPOINT == 0:
                    blocks.checkpoint()
                blocks.count()
                cached_rdds.pop(0).unpersist()
            sample_block = partial(
                histograms.next_sample,
                trees=pending_trees,
                classifies=task.classifies,
                is_first=not tree_index,
            )
            cached_rdds.append(
                sample := blocks.map(sample_block).persist(StorageLevel.MEMORY_AND_DISK)
            )
            feature_subsets = _sample_features(
                spark, estimator, len(task.features), tree_index
            )
            forest.append(_grow_tree(sample, bin_count, estimator, feature_subsets))
            cached_rdds.pop().unpersist()
            pending_trees += (_scale_tree(forest[-1], _tree_weight(task, tree_index)),)
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return _to_spark_model(task, candidate, players, forest, thresholds)


def _find_split_thresholds(
    players: DataFrame, feature: str, estimator: Estimator
) -> list[float]:
    """Return Spark ML's candidate split thresholds. A deep tree predicting the feature from itself uses all of them."""
    assembled = VectorAssembler(inputCols=[feature], outputCol="features").transform(
        players
    )
    max_bins = estimator.getMaxBins()
    seed = estimator.getSeed()
    regressor = DecisionTreeRegressor(
        weightCol="weight", maxDepth=30, maxBins=max_bins, seed=seed
    )
    model = regressor.fit(
        assembled.select("features", "weight", asinh(feature).alias("label"))
    )
    return sorted(map(float, re.findall(r"<= (\S+)\)", model.toDebugString)))


def _blocks(
    task: Task,
    estimator: Estimator,
    players: DataFrame,
    thresholds: Sequence[Sequence[float]],
) -> RDD:
    """Pack each partition into a block. Block assignment and order within a task do not depend on the cluster."""
    subsampling_rate = estimator.getSubsamplingRate()
    seed = estimator.getSeed()
    mask_count = task.trees if subsampling_rate < 1 else 0
    input_cols = [
        col(name).cast("double") for name in (*task.features, task.label, "weight")
    ]
    masks_col = array(
        *(
            rand(seed + tree_index + 1) < subsampling_rate
            for tree_index in range(mask_count)
        )
    ).cast("array<boolean>")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        *features, labels, weights, sample_masks = (
            column.combine_chunks() for column in pa.Table.from_batches(batches)
        )
        sample_masks = (
            sample_masks.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(labels), mask_count)
        )
        block = {
            "bins": np.array(
                [np.searchsorted(*pair) for pair in zip(thresholds, features)], np.uint8
            ),
            "labels": labels.to_numpy(),
            "weights": weights.to_numpy(),
            "outputs": np.zeros(len(labels)),
            "drawn": np.ascontiguousarray(np.packbits(sample_masks, axis=0).T),
        }
        yield pa.record_batch(
            {"part": [TaskContext.get().partitionId()], "block": [pickle.dumps(block)]}
        )

    partition_count = math.ceil(players.rdd.getNumPartitions() / _BLOCKS_PER_TASK)
    packed = players.select(*input_cols, masks_col.alias("drawn")).mapInArrow(
        pack_partition, "part BIGINT, block BINARY"
    )
    repartitioned = packed.repartitionById(
        partition_count, (col("part") % partition_count).cast("int")
    ).sortWithinPartitions("part")
    return repartitioned.rdd.map(lambda row: pickle.loads(row.block))


def _sample_features(
    spark: SparkSession, estimator: Estimator, feature_count: int, tree_index: int
) -> Iterator[list[int]]:
    """Yield the candidate split features for each successive node of a tree, using seeded reservoir sampling."""
    subset_size = math.ceil(float(estimator.getFeatureSubsetStrategy()) * feature_count)
    seed_rng = spark._jvm.java.util.Random(estimator.getSeed() + tree_index)
    uniform_rng = spark._jvm.org.apache.spark.mllib.random.UniformGenerator()
    while True:
        reservoir = list(range(subset_size))
        uniform_rng.setSeed(seed_rng.nextLong())
        for feature in range(subset_size, feature_count):
            if (slot := int(uniform_rng.nextValue() * (feature + 1))) < subset_size:
                reservoir[slot] = feature
        yield reservoir


def _grow_tree(
    sample: RDD,
    bin_count: int,
    estimator: Estimator,
    feature_subsets: Iterator[list[int]],
) -> list[_TrainingNode]:
    """Grow a tree with one Spark job per level, using histogram subtraction for the larger child of each split."""

    def aggregate_histograms(paths: Sequence[histograms.Path]) -> np.ndarray:
        block_hists = sample.map(
            partial(histograms.bin_sums, paths=paths, bin_count=bin_count)
        )
        return (
            block_hists.reduce(np.add)
            if block_hists.getNumPartitions() <= _TASKS_PER_MERGE
            else block_hists.treeReduce(np.add)
        )

    (root_hist,) = aggregate_histograms([()])
    tree = [_TrainingNode((), root_hist[0].sum(axis=0))]
    level = [(tree[0], root_hist)]
    for depth in range(1, estimator.getMaxDepth() + 1):
        splits = []
        for node, hist in level:
            if children := _split_node(
                node, hist, next(feature_subsets), estimator.getMinInstancesPerNode()
            ):
                node.left, node.right = len(tree), len(tree) + 1
                tree += children
                splits.append(
                    (hist, children, min(children, key=lambda child: child.sums[3]))
                )
        if not splits or depth == estimator.getMaxDepth():
            break
        level = []
        for (hist, children, smaller), smaller_hist in zip(
            splits, aggregate_histograms([smaller.path for *_, smaller in splits])
        ):
            larger_hist = np.where(
                hist[..., 3:] > smaller_hist[..., 3:], hist - smaller_hist, 0.0
            )
            level += [
                (child, smaller_hist if child is smaller else larger_hist)
                for child in children
                if not child.is_pure
            ]
        # Nodes receive feature subsets in LIFO order.
        level.reverse()
    return tree


def _split_node(
    node: _TrainingNode, hist: np.ndarray, features: list[int], min_instances: int
) -> list[_TrainingNode]:
    """Apply the split with the largest variance reduction and return the children, or none if no split has a gain."""
    left = hist[features].cumsum(axis=1)[:, :-1]
    right = hist[features, ::-1].cumsum(axis=1)[:, -2::-1]
    min_child_stats = np.minimum(left, right)
    is_valid = (min_child_stats[..., 3] >= min_instances) & (
        min_child_stats[..., 0] > 0
    )
    if node.is_pure or not is_valid.any():
        return []
    left, right = left[is_valid], right[is_valid]
    mean_diffs = left[:, 1] / left[:, 0] - right[:, 1] / right[:, 0]
    gains = left[:, 0] * right[:, 0] * (mean_diffs / node.sums[0]) ** 2
    if gains[best := gains.argmax()] <= 0:
        return []
    subset_index, node.last_bin = np.argwhere(is_valid)[best].tolist()
    node.feature, node.gain = features[subset_index], float(gains[best])
    split = node.feature, node.last_bin
    return [
        _TrainingNode((*node.path, (*split, side is left)), side[best].copy())
        for side in (left, right)
    ]


def _tree_weight(task: Task, tree_index: int) -> float:
    return task.learning_rate if tree_index else 1.0


def _scale_tree(tree: Sequence[_TrainingNode], weight: float) -> Tree:
    return [
        Node(
            node.feature,
            node.last_bin,
            node.left,
            node.right,
            weight * node.mean,
            float(node.sums[0]),
        )
        for node in tree
    ]


def _to_spark_model(
    task: Task,
    candidate: int,
    players: DataFrame,
    forest: Sequence[list[_TrainingNode]],
    thresholds: Sequence[list[float]],
) -> Model:
    """Convert the trees to a Spark ML model. A saved single-leaf model supplies this Spark version's file format."""
    spark = players.sparkSession
    estimator = task.estimator(candidate).setMaxIter(1).setMaxDepth(0)
    template_path = new_scratch_path(spark, "form")
    model_path = new_scratch_path(spark, "trees")
    estimator.setSubsamplingRate(1.0).fit(with_vectors(task, players.limit(2))).save(
        template_path
    )

    def write_parquet(name: str, rows: list[tuple]) -> None:
        spark.createDataFrame(
            rows, spark.read.parquet(f"{template_path}/{name}").schema
        ).write.parquet(f"{model_path}/{name}")

    def serialize_node(node_id: int, node: _TrainingNode) -> tuple:
        *impurity_stats, count = node.sums.tolist()
        split = (
            node.feature,
            [thresholds[node.feature][node.last_bin]] if node.left >= 0 else [],
            -1,
        )
        return (
            node_id,
            node.mean,
            node.variance,
            impurity_stats,
            int(count),
            node.gain,
            node.left,
            node.right,
            split,
        )

    metadata = json.loads(spark.read.text(f"{template_path}/metadata").first().value)
    metadata |= {
        "numTrees": len(forest),
        "paramMap": metadata["paramMap"] | task.parameters(candidate),
    }
    spark.createDataFrame([(json.dumps(metadata),)], "value STRING").coalesce(
        1
    ).write.text(f"{model_path}/metadata")
    _, tree_metadata, _ = spark.read.parquet(f"{template_path}/treesMetadata").first()
    write_parquet(
        "treesMetadata",
        [
            (tree_index, tree_metadata, float(_tree_weight(task, tree_index)))
            for tree_index in range(len(forest))
        ],
    )
    write_parquet(
        "data",
        [
            (tree_index, serialize_node(*node))
            for tree_index, tree in enumerate(forest)
            for node in enumerate(tree)
        ],
    )
    return task.load(model_path)
