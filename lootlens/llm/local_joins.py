"""Local joins for NN-descent: compare vectors within small groups to generate nearest-neighbour candidates."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    dense_rank,
    desc,
    explode,
    inline,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from lootlens.llm.batches import Batches, map_groups, lengths_to_offsets, run_bounds
from lootlens.llm.vectors import split_by_dimension, normalize_vectors

CANDIDATE_SCHEMA = "id BIGINT, root BIGINT, others ARRAY<BIGINT>, cosines ARRAY<DOUBLE>"

_TREE_DEPTH = 62


@dataclass(frozen=True)
class NeighbourGraphConfig:
    """Configuration for building the nearest-neighbour graph.

    A neighbour list holds ``neighbours`` entries and doubles in size, up to ``max_neighbours``, whenever all entries
    meet ``threshold``. Each pass builds ``trees`` new random projection trees and joins neighbours of neighbours.
    The search converges once a pass adds at most a ``tolerance`` fraction of the edges in non-full lists, and a
    brute-force check of ``audit_size`` sampled vectors with such lists reaches ``target_recall``. Otherwise it stops
    with a warning after ``max_passes``. Every task holds at most ``landmarks`` sampled centres of dense clusters,
    used to determine which clusters a vector is far from.
    """

    threshold: float = 0.9
    neighbours: int = 8
    max_neighbours: int = 32
    trees: int = 12
    leaf_size: int = 512
    audit_size: int = 1024
    target_recall: float = 0.995
    tolerance: float = 1e-4
    max_passes: int = 16
    block_size: int = 2048
    seed: int = 42
    landmarks: int = 2048


def generate_forest_candidates(
    graph: DataFrame, config: NeighbourGraphConfig, iteration: int
) -> DataFrame:
    """Generate neighbour candidates within each leaf of a new random projection forest.

    Each tree sorts the vectors by which side of each random hyperplane they fall on. Range partitioning spreads even
    identical paths over many tasks, and each task splits its range into leaves where the paths diverge earliest.
    """

    def add_paths(batches: Batches) -> Batches:
        for batch, unit_vectors in split_by_dimension(batches):
            rng = np.random.default_rng([config.seed, iteration])
            sign_bits = (
                unit_vectors
                @ rng.standard_normal(
                    (unit_vectors.shape[1], config.trees * _TREE_DEPTH)
                )
                > 0
            )
            paths = sign_bits.reshape(-1, _TREE_DEPTH) @ (1 << np.arange(_TREE_DEPTH))
            yield batch.append_column(
                "paths",
                pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1) * config.trees, paths
                ),
            )

    def join_leaves(batches: Batches) -> Batches:
        last_leaf = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*last_leaf, batch])
            bounds = _leaf_bounds(rows, config.leaf_size)
            yield from _generate_candidates(rows, bounds[:-1], config)
            last_leaf = [rows[bounds[-2] :]]
        for rows in last_leaf:
            yield from _generate_candidates(rows, [0, len(rows)], config)

    vectors = graph.select("id", "vector", "length", "floor")
    with_paths = vectors.mapInArrow(
        add_paths, vectors.withColumn("paths", lit(None).cast("array<bigint>")).schema
    )
    sort_keys = ["length", "tree", "path", "id"]
    leaves = with_paths.select(
        *vectors.columns, posexplode("paths").alias("tree", "path")
    )
    return (
        leaves.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(join_leaves, CANDIDATE_SCHEMA)
    )


def neighbour_offers(
    graph: DataFrame, config: NeighbourGraphConfig, iteration: int
) -> DataFrame:
    """Generate candidates among the neighbours and reverse neighbours of each vector that has a new neighbour.

    As in NN-descent, each pass resamples large neighbourhoods, prioritising new entries, so a high-degree vector
    costs no more than any other.
    """
    pivot_pairs = array(
        struct(col("id").alias("pivot"), col("other").alias("id")),
        struct(col("other").alias("pivot"), "id"),
        struct(col("id").alias("pivot"), "id"),
    )
    sample_key = xxhash64("pivot", "id", lit(config.seed + iteration))
    pivot_window = Window.partitionBy("pivot")
    members = (
        graph.select("id", inline("neighbours"))
        .select(inline(pivot_pairs), "fresh")
        .withColumn(
            "place", dense_rank().over(pivot_window.orderBy(desc("fresh"), sample_key))
        )
        .filter(col("place") <= 3 * config.neighbours)
        .groupBy("pivot")
        .agg(collect_set("id").alias("ids"), F.max("fresh").alias("fresh"))
        .filter("fresh")
        .select("pivot", explode("ids").alias("id"))
    )
    rows = members.join(graph.select("id", "vector", "floor"), "id")
    return map_groups(
        rows,
        ["pivot"],
        lambda batch, bounds: _generate_candidates(batch, bounds, config),
        CANDIDATE_SCHEMA,
    )


def _leaf_bounds(rows: pa.RecordBatch, leaf_size: int) -> list[int]:
    paths = rows["path"].to_numpy()
    bounds = [0]
    min_leaf_size = leaf_size // 4
    path_diffs = paths[1:] ^ paths[:-1]
    for end in run_bounds(rows["length"].to_numpy(), rows["tree"].to_numpy())[1:]:
        while end - (start := bounds[-1]) > leaf_size:
            bounds.append(
                start
                + min_leaf_size
                + 1
                + int(path_diffs[start + min_leaf_size : start + leaf_size].argmax())
            )
        bounds.append(end)
    return bounds


def _generate_candidates(
    batch: pa.RecordBatch, bounds: list[int], config: NeighbourGraphConfig
) -> Batches:
    """For each vector, yield the other members of its group that qualify for its neighbour list.

    ``root`` is the smallest id reachable through edges within the group. It preserves connectivity even when the
    neighbour lists at both ends of an edge are too full to store that edge.
    """
    ids = batch["id"].to_numpy()
    min_scores = batch["floor"].to_numpy()
    vectors = batch["vector"]
    roots = ids.copy()
    counts = np.zeros(len(ids), int)
    candidate_ids = [ids[:0]]
    scores = [min_scores[:0]]
    for start, end in pairwise(bounds):
        unit_vectors = normalize_vectors(vectors[start:end])
        cosines = unit_vectors @ unit_vectors.T
        np.fill_diagonal(cosines, -np.inf)
        if cosines.max() >= config.threshold:
            roots[start:end] = _min_reachable_ids(
                ids[start:end], cosines >= config.threshold
            )
        is_candidate = cosines > min_scores[start:end, None]
        if end - start > config.max_neighbours:
            overflow_rows = np.flatnonzero(is_candidate.sum(axis=1) > config.neighbours)
            is_candidate[overflow_rows] &= _top_candidates_mask(
                cosines[overflow_rows], config
            )
        counts[start:end] = is_candidate.sum(axis=1)
        candidate_ids.append(ids[start + is_candidate.nonzero()[1]])
        scores.append(cosines[is_candidate])
    list_arrays = [
        pa.ListArray.from_arrays(lengths_to_offsets(counts), np.concatenate(values))
        for values in (candidate_ids, scores)
    ]
    candidates = pa.record_batch(
        [ids, roots, *list_arrays], ["id", "root", "others", "cosines"]
    )
    yield candidates.filter((counts > 0) | (roots < ids))


def _top_candidates_mask(
    cosines: np.ndarray, config: NeighbourGraphConfig
) -> np.ndarray:
    """Select each row's top ``neighbours`` scores, plus any others meeting the threshold, up to ``max_neighbours``."""
    top_scores = np.sort(
        np.partition(cosines, -config.max_neighbours)[:, -config.max_neighbours :]
    )
    return (
        cosines
        >= np.clip(
            config.threshold, top_scores[:, 0], top_scores[:, -config.neighbours]
        )[:, None]
    )


def _min_reachable_ids(ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    sources, targets = adjacency.nonzero()
    roots = ids.copy()
    while (roots[targets] < roots[sources]).any():
        np.minimum.at(roots, sources, roots[targets])
    return roots
