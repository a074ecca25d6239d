"""Spatial partitioning of cluster centres, so that a vector is only routed to centres it could match.

A bounded sample of the centres serves as landmarks. The centres nearest to a landmark form its *cell*, and nearby
cells form a *partition*. The triangle inequality prunes whole cells map-side, without a shuffle. The sample only
affects how much is pruned: a vector within a centre's search radius is always routed to that centre.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, xxhash64

from lootlens.llm.batches import Batches, lengths_to_offsets
from lootlens.llm.vectors import split_by_dimension, normalize_vectors
from lootlens.runtime import checkpointed

# In radians. The arc cosine amplifies a cosine's rounding error to as much as a tenth of this.
_TOLERANCE = 1e-6


def assign_spatial_partitions(
    centres: DataFrame, nodes: DataFrame, max_landmarks: int, partition_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the centres with their partition as ``group``, and the nodes replicated to each candidate partition.

    Both inputs have an ``id``, a ``vector`` and its ``length``. A node is routed to at least the partitions of all
    centres of the same dimension whose ``reach`` its cosine meets or exceeds. A partition holds about
    ``partition_size`` centres, provided that needs no more than ``max_landmarks`` partitions. If the centres cluster
    by topic or lie near a low-dimensional surface, a node goes to few partitions; if many are spread evenly over many
    dimensions, it goes to all of them.
    """
    centres = checkpointed(centres)
    landmark_index = _build_landmark_index(centres, max_landmarks, partition_size)

    def get_landmarks(dimension: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a dimension's landmarks and their partition ids. An unsampled dimension gets a single cell."""
        landmarks, partition_ids = landmark_index.get(dimension) or (
            np.eye(1, dimension),
            np.zeros(1, np.int64),
        )
        return landmarks, dimension * max_landmarks + partition_ids

    def assign_centres(batches: Batches) -> Batches:
        for batch, unit_vectors in split_by_dimension(batches):
            landmarks, partition_ids = get_landmarks(unit_vectors.shape[1])
            cosines = unit_vectors @ landmarks.T
            cells = cosines.argmax(axis=1)
            angles = _angles(cosines.max(axis=1)) + _angles(batch["reach"].to_numpy())
            yield pa.record_batch(
                [*batch.columns, partition_ids[cells], cells, angles],
                [*batch.column_names, *new_columns],
            )

    new_columns = {"group": "bigint", "cell": "bigint", "angle": "double"}
    schema = centres.withColumns(
        {name: lit(None).cast(data_type) for name, data_type in new_columns.items()}
    ).schema
    assigned_centres = checkpointed(centres.mapInArrow(assign_centres, schema))
    min_cosines = defaultdict(dict)
    for dimension, cell, angle in (
        assigned_centres.groupBy("length", "cell").max("angle").collect()
    ):
        min_cosines[dimension][cell] = (
            math.cos(angle + _TOLERANCE) if angle + _TOLERANCE < math.pi else -math.inf
        )

    def route_nodes(batches: Batches) -> Batches:
        for batch, unit_vectors in split_by_dimension(batches):
            if cell_thresholds := min_cosines.get(unit_vectors.shape[1]):
                landmarks, partition_ids = get_landmarks(unit_vectors.shape[1])
                cells = sorted(cell_thresholds, key=partition_ids.__getitem__)
                unique_ids, offsets = np.unique(partition_ids[cells], return_index=True)
                cell_mask = unit_vectors @ landmarks[cells].T >= [
                    cell_thresholds[cell] for cell in cells
                ]
                partition_mask = np.logical_or.reduceat(cell_mask, offsets, axis=1)
                targets = pa.ListArray.from_arrays(
                    lengths_to_offsets(partition_mask.sum(axis=1)),
                    unique_ids[partition_mask.nonzero()[1]],
                )
                yield batch.append_column("visits", targets).filter(
                    partition_mask.any(axis=1)
                )

    routed_nodes = nodes.mapInArrow(
        route_nodes, nodes.withColumn("visits", lit(None).cast("array<bigint>")).schema
    )
    return assigned_centres.drop("cell", "angle"), routed_nodes.select(
        *nodes.columns, explode("visits").alias("group")
    )


def _build_landmark_index(
    centres: DataFrame, max_landmarks: int, partition_size: int
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each dimension to its landmarks and their partition ids, splitting a nearest-neighbour tour evenly."""
    sample = (
        centres.orderBy(xxhash64("id"), "id")
        .limit(max_landmarks)
        .select("length", "vector")
        .toArrow()
    )
    dimensions = sample["length"].to_numpy()
    centres_per_landmark = centres.count() / max(len(sample), 1)
    landmark_index = {}
    for dimension in np.unique(dimensions).tolist():
        landmarks = normalize_vectors(
            sample["vector"].filter(dimensions == dimension).combine_chunks()
        )
        num_partitions = min(
            math.ceil(len(landmarks) * centres_per_landmark / partition_size),
            len(landmarks),
        )
        landmark_index[dimension] = landmarks[
            _nearest_neighbour_order(landmarks)
        ], np.arange(len(landmarks)) * num_partitions // len(landmarks)
    return landmark_index


def _nearest_neighbour_order(points: np.ndarray) -> list[int]:
    """Return point indices ordered by greedily moving to the nearest unvisited point."""
    cosines, order = points @ points.T, [0]
    while len(order) < len(points):
        cosines[:, order[-1]] = -np.inf
        order.append(int(cosines[order[-1]].argmax()))
    return order


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(cosines.clip(-1, 1))
