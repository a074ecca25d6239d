from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit, raise_error

from lootlens.llm import queries
from lootlens.llm.one_bit_search import (
    CodeBlock,
    OneBitConfig,
    build_index,
    load_index,
    measure_recall,
    nearest_neighbours,
    save_index,
    scan_codes,
)
from lootlens.llm.vectors import normalize_vectors, filter_valid_vectors
from tests.compare import assert_rows_equal
from tests.llm.samples import EMBEDDING_SCHEMA, INVALID_VECTORS, cosine_matrix, table


def recall_against_brute_force(result, vectors, query_ids) -> float:
    cosines = cosine_matrix(vectors)
    neighbours = result.orderBy("query_id", "rank").collect()
    assert [(row.query_id, row.rank) for row in neighbours] == [
        (key, rank) for key in query_ids for rank in range(1, 6)
    ]
    assert all(
        row.score == pytest.approx(cosines[row.query_id, row.vec_id], abs=1e-14)
        for row in neighbours
    )
    return np.mean(
        [
            row.vec_id in np.argsort(-cosines[row.query_id], kind="stable")[:5]
            for row in neighbours
        ]
    )


def test_embedding_neighbours_query_has_high_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = queries.read_table(spark, data_dir, "embeddings").orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    result = queries.embedding_neighbours(spark, data_dir)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        recall_against_brute_force(result, vectors, range(0, len(vectors), 50)) >= 0.98
    )


def test_clustered_vectors_have_bounded_error_and_high_recall_across_blocks(spark):
    vectors = (3 + np.random.default_rng(0).standard_normal((900, 300))).astype(
        np.float32
    )
    embeddings = table(spark, EMBEDDING_SCHEMA, enumerate(vectors.tolist()))
    index = build_index(embeddings, OneBitConfig(block_rows=200))
    (batch,) = index.rows.toArrow().combine_chunks().to_batches()
    unit_vectors = normalize_vectors(batch["vector"])
    estimates, bounds = CodeBlock(batch, index.centres[300], index.coding).estimate(
        unit_vectors
    )
    errors = estimates - unit_vectors @ unit_vectors.T
    assert len(batch["code"][0].as_py()) == 320 // 8
    assert (
        abs(errors.mean()) < 1e-4
        and np.mean(np.abs(errors) <= bounds) > 0.98
        and bounds.max() < 0.02
    )
    result = nearest_neighbours(index, embeddings.filter("vec_id < 450"))
    assert recall_against_brute_force(result, vectors, range(450)) >= 0.98


def test_measured_recall_matches_brute_force_and_drops_with_narrow_error_bounds(spark):
    vectors = np.random.default_rng(1).standard_normal((1500, 64)).astype(np.float32)
    embeddings = table(spark, EMBEDDING_SCHEMA, enumerate(vectors.tolist()))
    query_df = embeddings.filter("vec_id < 100")
    coarse_index = build_index(embeddings, OneBitConfig(least_bits=64, error_width=1.0))
    recall = recall_against_brute_force(
        nearest_neighbours(coarse_index, query_df), vectors, range(100)
    )
    assert measure_recall(coarse_index, query_df) == pytest.approx(recall)
    assert recall < measure_recall(build_index(embeddings), query_df, audit_size=60)


@pytest.mark.parametrize("count", [0, 200])
def test_index_save_load_round_trip(spark, tmp_path, count):
    rng = np.random.default_rng(2)
    embeddings = table(
        spark,
        EMBEDDING_SCHEMA,
        [(key, rng.normal(1, 1, 8 + key % 2).tolist()) for key in range(count)],
    )
    index = build_index(embeddings, OneBitConfig(seed=7))
    save_index(index, f"{tmp_path}/index")
    loaded = load_index(spark, f"{tmp_path}/index")
    assert (loaded.coding, loaded.counts) == (index.coding, index.counts)
    assert_rows_equal(
        nearest_neighbours(loaded, embeddings),
        nearest_neighbours(index, embeddings).collect(),
    )


def test_scan_prunes_most_candidates_without_reading_indexed_vectors(spark):
    vectors = np.random.default_rng(3).standard_normal((2000, 64)).astype(np.float32)
    embeddings = table(spark, EMBEDDING_SCHEMA, enumerate(vectors.tolist()))
    index = build_index(embeddings, OneBitConfig(block_rows=500))
    codes_only = replace(
        index, rows=index.rows.withColumn("vector", raise_error("a vector was read"))
    )
    query_df = filter_valid_vectors(embeddings.filter("vec_id = 0")).withColumn(
        "bar", lit(0.3)
    )
    candidate_ids = {
        key
        for row in scan_codes(codes_only, query_df, CodeBlock.reaching).collect()
        for key in row.candidates
    }
    assert (
        set(np.flatnonzero(cosine_matrix(vectors)[0] >= 0.3)) <= candidate_ids
        and 10 < len(candidate_ids) < 250
    )


def test_ties_are_broken_by_smallest_id(spark):
    embeddings = table(
        spark,
        EMBEDDING_SCHEMA,
        [(key, [1.0, 0.3, 0.7 * (key % 3)]) for key in range(300)],
    )
    result = nearest_neighbours(
        build_index(embeddings, OneBitConfig(block_rows=100)),
        embeddings.filter("vec_id = 3"),
    )
    assert [row.vec_id for row in result.orderBy("rank").collect()] == [0, 6, 9, 12, 15]
    assert measure_recall(build_index(embeddings), embeddings) == 1


def test_invalid_vectors_are_excluded(spark):
    rows = [
        *enumerate(INVALID_VECTORS),
        (None, [1.0, 0.0, 0.0]),
        (12, [1.0]),
        (13, [2.0]),
        (14, [1.0, 1.0]),
    ]
    rows += [(10, [3.0, 4.0, 0.0]), (10, [3.0, 4.0, 0.0]), (11, [-1e-30, 0.0, 0.0])]
    embeddings = table(spark, EMBEDDING_SCHEMA, rows)
    empty_df = table(spark, EMBEDDING_SCHEMA, [])
    index = build_index(embeddings)
    expected = [
        (10, 1, 11, -0.6),
        (11, 1, 10, -0.6),
        (12, 1, 13, 1.0),
        (13, 1, 12, 1.0),
    ]
    assert_rows_equal(nearest_neighbours(index, embeddings), expected)
    assert (
        nearest_neighbours(index, empty_df).count()
        == nearest_neighbours(build_index(empty_df), embeddings).count()
        == 0
    )
    assert measure_recall(index, embeddings) == measure_recall(index, empty_df) == 1
