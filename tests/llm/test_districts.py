from collections import Counter

import numpy as np
import pytest

from lootlens.llm.districts import assign_spatial_partitions
from tests.llm.samples import table

NODE_SCHEMA = "id BIGINT, vector ARRAY<DOUBLE>, length INT, reach DOUBLE"


def get_partition_assignments(spark, centres, thresholds, nodes, landmarks, size):
    """Return a centre-to-partition mapping and the set of (node, partition) assignments."""

    def make_nodes_df(vectors, thresholds):
        rows = [
            (node_id, list(vector), len(vector), threshold)
            for node_id, (vector, threshold) in enumerate(zip(vectors, thresholds))
        ]
        return table(spark, NODE_SCHEMA, rows).select("id", "vector", "length", "reach")

    assignment_dfs = assign_spatial_partitions(
        make_nodes_df(centres, thresholds),
        make_nodes_df(nodes, [None] * len(nodes)),
        landmarks,
        size,
    )
    centre_partitions, node_assignments = (
        [tuple(row) for row in df.select("id", "group").collect()]
        for df in assignment_dfs
    )
    assert len(centre_partitions) == len(centres) and len(node_assignments) == len(
        set(node_assignments)
    )
    return dict(centre_partitions), set(node_assignments)


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("landmarks", [1, 25, 1000])
def test_node_is_colocated_with_every_centre_in_range_for_any_landmark_count(
    spark, landmarks
):
    rng = np.random.default_rng(landmarks)
    centres = units(rng.standard_normal((200, 4)))
    nodes = units(rng.standard_normal((500, 4)))
    thresholds = np.append(rng.uniform(0.9, 1, 199), -1.0)
    # The last centre has a dimension that a small landmark sample misses; no centre has the last node's dimension.
    mixed_dim_centres = [*centres, [0.0, -1.0]]
    mixed_dim_nodes = [*nodes, [-0.1, -1.0], [1.0, 1.0, 1.0]]
    centre_partitions, node_assignments = get_partition_assignments(
        spark,
        mixed_dim_centres,
        [*thresholds, 0.9],
        mixed_dim_nodes,
        landmarks,
        size=10,
    )
    assert {
        (node, centre_partitions[centre])
        for node, centre in np.argwhere(nodes @ centres.T >= thresholds)
    } <= node_assignments
    assert {assignment for assignment in node_assignments if assignment[0] >= 500} == {
        (500, centre_partitions[200])
    }


@pytest.mark.parametrize("topics", [12, 48, 192])
def test_node_probes_about_two_partitions_for_any_topic_count(spark, topics):
    rng = np.random.default_rng(topics)
    topic_centroids = units(rng.standard_normal((topics, 64)))
    centres, nodes = (
        rng.normal(np.repeat(topic_centroids, per_topic, axis=0), 0.05)
        for per_topic in (32, 100)
    )
    centre_partitions, node_assignments = get_partition_assignments(
        spark, centres, [0.85] * len(centres), nodes, landmarks=2048, size=32
    )
    partition_sizes = Counter(centre_partitions.values())
    # Each topic has enough centres to fill one partition, but may span the boundary between two.
    assert sum(
        partition_sizes[partition] for _, partition in node_assignments
    ) < 2.2 * 32 * len(nodes)


def test_no_nodes_are_assigned_without_centres(spark):
    assert get_partition_assignments(
        spark, [], [], [[1.0, 2.0]], landmarks=8, size=8
    ) == ({}, set())
