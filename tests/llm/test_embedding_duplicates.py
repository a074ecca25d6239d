import numpy as np
from pyspark.sql import functions as F

from lootlens.llm import embedding_duplicates
from lootlens.llm.embedding_duplicates import (
    embedding_components,
    build_neighbour_graph,
)
from lootlens.llm.local_joins import CANDIDATE_SCHEMA, NeighbourGraphConfig
from lootlens.llm.vectors import filter_valid_vectors
from tests.compare import assert_rows_equal
from tests.llm.samples import (
    EMBEDDING_SCHEMA,
    INVALID_VECTORS,
    cosine_matrix,
    find_connected_components,
    table,
)


def make_near_duplicate_vectors() -> np.ndarray:
    """Generate unrelated vectors, near-threshold pairs, duplicates, a chain, a loose cluster and two barely connected dense clusters."""
    rng = np.random.default_rng(5)

    def sample_cluster(centre, count, noise):
        return centre / np.linalg.norm(centre) + noise * rng.standard_normal(
            (count, 32)
        ) / np.sqrt(32)

    def unit_vector_at(degrees):
        return np.pad(
            [np.cos(np.radians(degrees)), np.sin(np.radians(degrees))], (0, 30)
        )

    random_vectors = rng.standard_normal((700, 32))
    groups = [
        random_vectors,
        *(sample_cluster(vector, 1, 0.48) for vector in random_vectors[:80]),
        np.repeat(random_vectors[:2], 150, axis=0),
        sample_cluster(random_vectors[90], 20, 0.1),
        sample_cluster(random_vectors[91], 150, 0.33),
        [unit_vector_at(degrees) for degrees in range(100, 300, 20)],
        sample_cluster(unit_vector_at(0), 90, 0.06),
        sample_cluster(unit_vector_at(27.5), 90, 0.06),
    ]
    return rng.permutation(np.concatenate(groups)).astype(np.float32)


def rotate_towards(
    vector: np.ndarray, direction: np.ndarray, cosine: float
) -> np.ndarray:
    """Return the unit vector with the given cosine similarity to ``vector``, rotated towards ``direction``."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = direction - (direction @ unit) * unit
    return cosine * unit + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_edge_counts_and_components_match_brute_force(spark):
    vectors = make_near_duplicate_vectors()
    adjacency = cosine_matrix(vectors) >= 0.9
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root, 1.0)
        for vec_id, root in roots.items()
    ]
    embeddings_df = table(spark, EMBEDDING_SCHEMA, enumerate(vectors.tolist()))
    assert_rows_equal(
        embedding_components(embeddings_df, NeighbourGraphConfig(block_size=40)),
        expected,
    )


def test_nn_descent_improves_audited_recall_of_weak_trees(spark, monkeypatch, caplog):
    nodes_df = filter_valid_vectors(
        table(
            spark,
            EMBEDDING_SCHEMA,
            enumerate(np.unique(make_near_duplicate_vectors(), axis=0).tolist()),
        )
    )
    weak_config = NeighbourGraphConfig(trees=1, leaf_size=8, max_passes=4)
    graph_df, _, recall = build_neighbour_graph(nodes_df, weak_config)
    assert {
        size for (size,) in graph_df.select(F.size("neighbours")).distinct().collect()
    } >= {8, 16, 32}
    monkeypatch.setattr(
        embedding_duplicates,
        "neighbour_offers",
        lambda *_: spark.createDataFrame([], CANDIDATE_SCHEMA),
    )
    assert build_neighbour_graph(nodes_df, weak_config)[2] < 0.6 and recall > 0.9
    assert "has not settled" in caplog.text


def test_dense_cluster_does_not_stop_search_for_near_threshold_pairs(spark):
    rng = np.random.default_rng(7)
    random_vectors = rng.standard_normal((1940, 64))
    near_duplicates = [
        rotate_towards(vector, rng.standard_normal(64), 0.905)
        for vector in random_vectors[:60]
    ]
    dense_cluster = rng.standard_normal(64) + 0.02 * rng.standard_normal((1000, 64))
    vectors = np.concatenate([random_vectors, near_duplicates, dense_cluster])
    nodes_df = filter_valid_vectors(
        table(spark, EMBEDDING_SCHEMA, enumerate(vectors.tolist()))
    )
    # A single tree and a loose tolerance simulate how the defaults behave on millions of rows.
    graph_df, _, recall = build_neighbour_graph(
        nodes_df,
        NeighbourGraphConfig(trees=1, leaf_size=160, tolerance=0.01, audit_size=3000),
    )
    paired_ids = {
        vec_id for (vec_id,) in graph_df.filter("links = 1").select("id").collect()
    }
    assert (len(paired_ids), recall) == (120, 1.0)
    assert paired_ids == {*range(60), *range(1940, 2000)}


def test_merges_sparsely_connected_clusters_larger_than_leaf_size(spark):
    rng = np.random.default_rng(11)
    axes = np.eye(64)
    centres = [
        axes[0],
        rotate_towards(axes[0], axes[1], 0.876),
        rotate_towards(axes[0], -axes[1], 0.876),
        axes[2],
    ]
    clusters = [centre + 0.1 * rng.standard_normal((400, 64)) / 8 for centre in centres]
    outlier = rotate_towards(clusters[3][0], clusters[3][0] - axes[2], 0.901)
    vectors = np.concatenate(
        [*clusters, clusters[1], [outlier] * 2, rng.standard_normal((300, 64))]
    ).astype(np.float32)
    adjacency = cosine_matrix(vectors) >= 0.9
    assert (
        0 < adjacency[:400, 400:800].sum() < 20
        and 0 < adjacency[:400, 800:1200].sum() < 20
    )
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
        for vec_id, root in roots.items()
    ]
    embeddings_df = table(
        spark, EMBEDDING_SCHEMA, [*enumerate(vectors.tolist()), (-1, [1.0, 0.0])]
    )
    result_df = embedding_components(
        embeddings_df, NeighbourGraphConfig(trees=4, leaf_size=48, block_size=150)
    )
    assert_rows_equal(result_df.drop("audited_recall"), [*expected, (-1, 0, -1, True)])


def test_invalid_and_unmatched_vectors_have_no_edges(spark):
    rows = [
        *enumerate(INVALID_VECTORS * 2),
        (None, [1.0, 2.0, 3.0]),
        (22, [1.0, 2.0]),
        (23, [-1.0, -2.0, -3.0]),
    ]
    rows += [(20, [1.0, 2.0, 3.0]), (20, [1.0, 2.0, 3.0]), (21, [1e30, 2e30, 3e30])]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), None, 22, 23]]
    result_df = embedding_components(table(spark, EMBEDDING_SCHEMA, rows)).drop(
        "audited_recall"
    )
    assert_rows_equal(result_df, [*singletons, (20, 1, 20, True), (21, 1, 20, False)])


def test_recall_is_none_when_audit_finds_no_edges(spark):
    nodes_df = filter_valid_vectors(
        table(spark, EMBEDDING_SCHEMA, [(1, [1.0, 0.0]), (2, [0.0, 1.0])])
    )
    assert build_neighbour_graph(nodes_df, NeighbourGraphConfig(trees=1))[2] is None


def test_empty_input_returns_no_rows(spark):
    assert embedding_components(table(spark, EMBEDDING_SCHEMA, [])).count() == 0
