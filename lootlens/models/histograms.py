"""Executor-side operations on blocks of training rows for :mod:`lootlens.models.boosting`.

A block holds ``bins`` (one row per feature), ``labels``, ``weights`` and the model's cumulative ``outputs``. With row
subsampling, ``drawn`` holds a packed bitmask for each remaining tree.
"""

from collections import deque
from collections.abc import Sequence

import numpy as np

from lootlens.models.trees import Tree, staged_outputs

Block = dict[str, np.ndarray]
# The bins, weights and targets of the rows used to train one tree.
Sample = tuple[np.ndarray, np.ndarray, np.ndarray]
# The splits from the root to a node, each as (feature, last bin of the left child, whether the path goes left).
Path = tuple[tuple[int, int, bool], ...]


def advanced(block: Block, trees: Sequence[Tree]) -> Block:
    """Return the block with the trees' outputs added and their sample masks dropped. Thresholds are bin indices."""
    output_delta = (
        deque(staged_outputs(trees, block["bins"]), maxlen=1).pop() if trees else 0.0
    )
    return block | {
        "outputs": block["outputs"] + output_delta,
        "drawn": block["drawn"][len(trees) :],
    }


def next_sample(
    block: Block, trees: Sequence[Tree], classifies: bool, is_first: bool
) -> Sample:
    """Build the sample for the tree after ``trees``. Targets are labels for the first tree, then negative gradients."""
    block = advanced(block, trees)
    labels = 2 * block["labels"] - 1 if classifies else block["labels"]
    outputs = block["outputs"]
    pseudo_residuals = (
        4 * labels / (1 + np.exp(2 * labels * outputs))
        if classifies
        else 2 * (labels - outputs)
    )
    sample = block["bins"], block["weights"], labels if is_first else pseudo_residuals
    if not len(block["drawn"]):
        return sample
    sampled_indices = np.flatnonzero(np.unpackbits(block["drawn"][0]).view(bool))
    return tuple(column.take(sampled_indices, axis=-1) for column in sample)


def bin_sums(sample: Sample, paths: Sequence[Path], bin_count: int) -> np.ndarray:
    """Sum the weights, weighted targets, weighted squared targets and row counts per node, feature and bin."""
    bins, weights, targets = sample
    sums = np.empty((len(paths), len(bins), bin_count, 4))
    for node, path in enumerate(paths):
        in_node = np.ones(len(weights), bool)
        for feature, last_bin, goes_left in path:
            in_node &= (
                bins[feature] <= last_bin if goes_left else bins[feature] > last_bin
            )
        row_indices = np.flatnonzero(in_node)
        weight = weights.take(row_indices)
        target = targets.take(row_indices)
        terms = weight, weight * target, weight * target * target, None
        for feature, column in enumerate(bins):
            bin_indices = column.take(row_indices).astype(np.intp)
            for stat_index, term in enumerate(terms):
                sums[node, feature, :, stat_index] = np.bincount(
                    bin_indices, term, bin_count
                )
    return sums
