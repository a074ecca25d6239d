"""Vectorized operations on fitted trees that Spark ML does not provide: staged outputs and SHAP values.

``x`` is always a matrix with one row per feature and one column per player.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np


class Node(NamedTuple):
    """A tree node. A leaf has no children; ``value`` is in log-odds and ``cover`` is its training weight."""

    feature: int
    threshold: float
    left: int
    right: int
    value: float
    cover: float


Tree = Sequence[Node]
# (feature, low, high): tests whether a feature is within the inclusive bounds.
SplitCondition = tuple[int, float, float]
# Split conditions and the feature contributions for each bitmask of outcomes. The first condition is the lowest bit.
ShapTable = tuple[list[SplitCondition], np.ndarray]

_CONDITIONS_PER_TABLE = 8
_CONDITION_CACHE_SIZE = 2048
_PLAYERS_AT_ONCE = 30_000
# Tile sizes that keep the lookup tables and per-player sums in a core's private CPU cache.
_TILE_TABLES, _TILE_PLAYERS = 16, 4096


def coalesce_batches(batches: Iterable[Sequence]) -> Iterator[np.ndarray]:
    """Concatenate batches of feature columns into matrices large enough to amortize traversing all trees."""
    buffer, player_count = [], 0
    for columns in batches:
        buffer.append(np.stack(columns))
        player_count += len(columns[0])
        if player_count >= _PLAYERS_AT_ONCE:
            yield np.hstack(buffer)
            buffer, player_count = [], 0
    if buffer:
        yield np.hstack(buffer)


def tree_outputs(tree: Tree, x: np.ndarray, node_id: int = 0) -> np.ndarray:
    """Return the value of the leaf that each player reaches."""
    node = tree[node_id]
    if node.left < 0:
        return np.full(x.shape[1], node.value)
    goes_left = x[node.feature] <= node.threshold
    return np.where(
        goes_left, tree_outputs(tree, x, node.left), tree_outputs(tree, x, node.right)
    )


def staged_outputs(trees: Sequence[Tree], x: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the cumulative sum of :func:`tree_outputs` after each tree.

    Split conditions repeat across trees, so their results are cached. Leaves are selected by compact integer IDs.
    """

    @lru_cache(_CONDITION_CACHE_SIZE)
    def goes_left(feature: int, threshold: float) -> np.ndarray:
        return (x[feature] <= threshold).view(np.uint8)

    def find_leaf_ids(tree: Tree, node_ids: np.ndarray, node_id: int = 0) -> np.ndarray:
        node = tree[node_id]
        if node.left < 0:
            return node_ids[node_id]
        left = find_leaf_ids(tree, node_ids, node.left)
        right = find_leaf_ids(tree, node_ids, node.right)
        return right ^ (goes_left(node.feature, node.threshold) * (left ^ right))

    outputs = np.zeros(x.shape[1])
    for tree in trees:
        node_ids = np.arange(len(tree), dtype=np.min_scalar_type(len(tree)))
        outputs = outputs + np.take(
            [node.value for node in tree], find_leaf_ids(tree, node_ids)
        )
        yield outputs


def staged_losses(
    trees: Sequence[Tree], x: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Return the weighted sum of log losses (natural log) after each tree."""
    signs = np.where(labels == 1, -1.0, 1.0)
    errors = (signs * log_odds for log_odds in staged_outputs(trees, x))
    return [
        np.sum(weights * (np.maximum(error, 0) + np.log1p(np.exp(-np.abs(error)))))
        for error in errors
    ]


def expected_output(trees: Sequence[Tree]) -> float:
    """Return the ensemble's cover-weighted expected output (the SHAP base value)."""

    def expected_value(tree: Tree, node: Node) -> float:
        if node.left < 0:
            return node.value
        return sum(
            fraction * expected_value(tree, child)
            for child, fraction in _get_weighted_children(tree, node)
        )

    return sum(expected_value(tree, tree[0]) for tree in trees)


def shap_values(trees: Sequence[Tree], x: np.ndarray) -> np.ndarray:
    """Compute exact path-dependent SHAP values (Lundberg, Erion and Lee, 2018), shaped like ``x``."""
    return lookup_shap_values(build_shap_tables(trees, len(x)), x)


def build_shap_tables(trees: Sequence[Tree], features: int) -> list[ShapTable]:
    """Precompute the lookup tables for :func:`shap_values`. Their size depends only on the trees.

    The probability of reaching a leaf is a product of one factor per feature on its path: a 0/1 indicator
    if the feature is known, and its cover fraction otherwise. A feature's Shapley value in this product
    is an integral of the other factors (Owen, 1972), which Gauss-Legendre quadrature evaluates exactly.
    It depends only on which path conditions the player satisfies. Neighbouring leaves have nearly
    the same conditions, so they share one small table and one lookup per player.
    """
    points, weights = np.polynomial.legendre.leggauss(features // 2 + 1)
    points, weights = (points[:, None, None] + 1) / 2, weights / 2

    def build_table(tree: Tree, root: Node, root_path: dict) -> ShapTable:
        conditions = [
            *dict.fromkeys(
                [
                    *(cond for _, cond in root_path.values()),
                    *_collect_split_conditions(tree, root),
                ]
            )
        ]
        outcomes = dict(
            zip(
                conditions,
                (np.arange(2 ** len(conditions)) >> np.arange(len(conditions))[:, None])
                & 1,
            )
        )
        path_prefix = {
            feature: (fraction, outcomes[cond])
            for feature, (fraction, cond) in root_path.items()
        }
        table = np.zeros((features, 2 ** len(conditions)))
        for leaf_value, path in _iter_leaf_paths(tree, root, outcomes, path_prefix):
            fractions = np.array([[fraction] for fraction, _ in path.values()])
            deltas = np.array([satisfied for _, satisfied in path.values()]) - fractions
            factors = fractions + points * deltas
            integrals = np.tensordot(
                weights, factors.prod(axis=1, keepdims=True) / factors, axes=1
            )
            table[list(path)] += leaf_value * deltas * integrals
        return conditions, np.ascontiguousarray(table.T)

    return [
        build_table(tree, *subtree)
        for tree in trees
        if tree[0].left >= 0
        for subtree in _partition_tree(tree, tree[0], {})
    ]


def lookup_shap_values(tables: Sequence[ShapTable], x: np.ndarray) -> np.ndarray:
    """Sum each player's contributions from the :func:`build_shap_tables` output. The result is shaped like ``x``."""

    @lru_cache(_CONDITION_CACHE_SIZE)
    def evaluate_condition(feature: int, low: float, high: float) -> np.ndarray:
        return ((low <= x[feature]) & (x[feature] <= high)).view(np.uint8)

    def build_bitmask(conditions: list[SplitCondition]) -> np.ndarray:
        bitmask = np.zeros(x.shape[1], np.min_scalar_type(2 ** len(conditions) - 1))
        for cond in reversed(conditions):
            bitmask += bitmask
            bitmask += evaluate_condition(*cond)
        return bitmask

    values = np.zeros(x.T.shape)
    buffer = np.empty((_TILE_PLAYERS, len(x)))
    for offset in range(0, len(tables), _TILE_TABLES):
        lookups = [
            (table, build_bitmask(conditions))
            for conditions, table in tables[offset : offset + _TILE_TABLES]
        ]
        for start in range(0, len(values), _TILE_PLAYERS):
            sums = values[start : start + _TILE_PLAYERS]
            for table, bitmask in lookups:
                # Indices are always in range; "clip" avoids the extra copy made by the default mode.
                sums += table.take(
                    bitmask[start : start + len(sums)],
                    axis=0,
                    out=buffer[: len(sums)],
                    mode="clip",
                )
    return values.T


def _partition_tree(tree: Tree, node: Node, path: dict) -> Iterator[tuple[Node, dict]]:
    """Yield the largest subtrees that fit one table, each with its path as {feature: (cover fraction, condition)}."""
    if (
        node.left < 0
        or len(path) + len(_collect_split_conditions(tree, node))
        <= _CONDITIONS_PER_TABLE
    ):
        yield node, path
        return
    path_fraction, (feature, low, high) = path.get(
        node.feature, (1.0, (node.feature, -np.inf, np.inf))
    )
    child_bounds = (low, min(high, node.threshold)), (
        max(low, float(np.nextafter(node.threshold, np.inf))),
        high,
    )
    for (child, fraction), bounds in zip(
        _get_weighted_children(tree, node), child_bounds
    ):
        yield from _partition_tree(
            tree,
            child,
            {**path, feature: (path_fraction * fraction, (feature, *bounds))},
        )


def _collect_split_conditions(tree: Tree, node: Node) -> list[SplitCondition]:
    """Return a subtree's split conditions. A satisfied condition selects the left child."""
    if node.left < 0:
        return []
    child_conditions = (
        cond
        for child in (node.left, node.right)
        for cond in _collect_split_conditions(tree, tree[child])
    )
    return [(node.feature, -np.inf, node.threshold), *child_conditions]


def _iter_leaf_paths(
    tree: Tree, node: Node, outcomes: dict, path: dict
) -> Iterator[tuple[float, dict]]:
    """Yield each leaf's value and its path as {feature: (cover fraction, satisfied flag per outcome bitmask)}."""
    if node.left < 0:
        yield node.value, path
        return
    goes_left = outcomes[node.feature, -np.inf, node.threshold]
    path_fraction, satisfied = path.get(node.feature, (1.0, 1))
    for (child, fraction), in_branch in zip(
        _get_weighted_children(tree, node), (goes_left, 1 - goes_left)
    ):
        yield from _iter_leaf_paths(
            tree,
            child,
            outcomes,
            {**path, node.feature: (path_fraction * fraction, satisfied & in_branch)},
        )


def _get_weighted_children(tree: Tree, node: Node) -> list[tuple[Node, float]]:
    children = tree[node.left], tree[node.right]
    return [
        (child, child.cover / (children[0].cover + children[1].cover))
        for child in children
    ]
