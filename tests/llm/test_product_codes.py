import hashlib
import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from lootlens.llm import queries, queries_sql
from lootlens.llm.product_codes import (
    UNKNOWN,
    QuantiserConfig,
    compress_vectors,
    encode_vectors,
    load_compressed,
    reassign,
    save_compressed,
)
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.samples import EMBEDDING_SCHEMA, table


def reference_lloyd(vectors, quantiser):
    """Return each vector's (code, error) and the codebooks, using brute-force Lloyd's algorithm on Python integers."""
    width = math.ceil(max(map(len, vectors)) / quantiser.parts)
    codes = []
    errors = []
    codebooks = []
    int_vectors = [
        [math.floor(quantiser.steps * x) for x in vector]
        + [0] * quantiser.parts * width
        for vector in vectors
    ]
    for start in range(0, quantiser.parts * width, width):
        subvectors = [vector[start : start + width] for vector in int_vectors]
        centroids = subvectors[: quantiser.entries]
        for iteration in range(quantiser.rounds + 1):
            nearest = [
                min(
                    (sum((x - y) ** 2 for x, y in zip(v, c)), n)
                    for n, c in enumerate(centroids)
                )
                for v in subvectors
            ]
            clusters = [
                [
                    subvector
                    for subvector, (_, n) in zip(subvectors, nearest)
                    if n == code
                ]
                for code in range(len(centroids))
            ]
            if iteration < quantiser.rounds:
                centroids = [
                    [sum(xs) // len(xs) for xs in zip(*cluster)] or centroid
                    for cluster, centroid in zip(clusters, centroids)
                ]
        codebooks.append(centroids)
        errors.append([distance for distance, _ in nearest])
        codes.append([code for _, code in nearest])
    return [
        (bytes(code), sum(error)) for code, error in zip(zip(*codes), zip(*errors))
    ], codebooks


def assert_matches_reference_lloyd(spark, rows, quantiser, invalid_rows=()):
    compressed = compress_vectors(
        table(spark, EMBEDDING_SCHEMA, [*invalid_rows, *reversed(rows)]),
        quantiser=quantiser,
    )
    codes, codebooks = reference_lloyd([vector for _, vector in rows], quantiser)
    expected = [
        (key, code, error if error < 2**63 else None)
        for (key, _), (code, error) in zip(rows, codes)
    ]
    assert_rows_equal(compressed.codes, expected)
    assert compressed.codebooks.tolist() == codebooks
    return compressed


GRID_COORDINATES = st.integers(-2, 2)


@given(
    arrays(np.int64, (20, 2), elements=GRID_COORDINATES),
    arrays(np.int64, (3, 6, 2), elements=GRID_COORDINATES),
    arrays(bool, (3, 6)),
)
def test_incremental_reassignment_matches_brute_force_including_ties(
    subvectors, centroid_sets, moved_masks
):
    codebook = centroid_sets[0]
    codes = np.zeros(20, np.uint8)
    distances = np.full(20, UNKNOWN)
    assert reassign(subvectors, codebook, moved_masks[0], codes, distances) == 20 * 6
    for centroids, moved in zip(centroid_sets[1:], moved_masks[1:]):
        codebook = np.where(moved[:, None], centroids, codebook)
        stale_count = moved[codes].sum()
        assert (
            reassign(subvectors, codebook, moved, codes, distances)
            == stale_count * 6 + (20 - stale_count) * moved.sum()
        )
        all_distances = ((subvectors[:, None] - codebook) ** 2).sum(axis=2)
        assert (codes == all_distances.argmin(axis=1)).all() and (
            distances == all_distances.min(axis=1)
        ).all()


def test_codes_match_reference_lloyd_and_report_reconstruction_error(spark):
    vectors = np.random.default_rng(0).normal(0, 0.002, (200, 12)).astype(np.float32)
    vectors[::3] = vectors[0]
    compressed = assert_matches_reference_lloyd(
        spark, list(enumerate(vectors.tolist())), QuantiserConfig(parts=4)
    )
    for key, decoded, error in compressed.codes.select(
        "vec_id", compressed.decoded(), "error"
    ).collect():
        assert (
            (np.floor(vectors[key] * 4096) - np.array(decoded) * 4096) ** 2
        ).sum() == error


def test_edge_case_vectors_match_reference_lloyd(spark):
    invalid_rows = [
        (0, None),
        (1, [1.0, None]),
        (2, [float("nan")]),
        (3, [float("inf"), 1.0]),
    ]
    rows = [
        (4, [-1e-30, 0.5, 0.25]),
        (5, []),
        (6, [0.0] * 5),
        (7, [1.0]),
        (7, [1.0]),
        (7, [2.0, 3.0]),
    ]
    rows += [
        (8, [2.0**18, -3.0]),
        (9, [0.0, 0.0, 0.0, 2.0**45]),
        (10, [0.0, 0.0, 0.0, 2.0**46]),
        (None, [1.0, 2.0]),
    ]
    assert_matches_reference_lloyd(
        spark, rows, QuantiserConfig(parts=2, entries=3, rounds=2), invalid_rows
    )
    assert_matches_reference_lloyd(spark, rows[:2], QuantiserConfig())


def test_empty_input_returns_no_codes(spark):
    compressed = compress_vectors(table(spark, EMBEDDING_SCHEMA, []), "label")
    assert (
        compressed.codes.collect() == []
        and compressed.digest() == hashlib.sha256().hexdigest()
    )
    with pytest.raises(ValueError, match="one byte per part"):
        QuantiserConfig(entries=257)


def test_embedding_codes_query_matches_sql(spark, usual_dir):
    assert_matches_sql(
        queries.embedding_codes(spark, usual_dir), usual_dir, queries_sql.PRODUCT_CODES
    )


def test_saved_codebooks_encode_new_vectors_by_nearest_centroid(spark, tmp_path):
    vectors = np.random.default_rng(3).standard_normal((90, 16)).astype(np.float32)
    fitted = compress_vectors(
        table(spark, EMBEDDING_SCHEMA, enumerate(vectors[:60].tolist())),
        quantiser=QuantiserConfig(rounds=2),
    )
    save_compressed(fitted, str(tmp_path / "saved"))
    loaded = load_compressed(spark, str(tmp_path / "saved"))
    assert (loaded.digest(), loaded.quantiser) == (fitted.digest(), fitted.quantiser)

    subvectors = (
        np.floor(4096 * vectors.astype(np.float64))
        .astype(np.int64)
        .reshape(90, 8, 1, 2)
    )
    distances = ((subvectors - fitted.codebooks) ** 2).sum(axis=3)
    codes = distances.argmin(axis=2).tolist()
    errors = distances.min(axis=2).sum(axis=1).tolist()
    expected = list(zip(range(90), map(bytes, codes), errors))
    rows = [
        *enumerate(vectors.tolist()),
        (0, vectors[0].tolist()),
        (90, [1.0] * 17),
        (91, None),
    ]
    assert_rows_equal(loaded.codes, expected[:60])
    encoded = encode_vectors(table(spark, EMBEDDING_SCHEMA, rows), loaded)
    assert_rows_equal(encoded.codes, [*expected, expected[0], (90, None, None)])


def test_codebooks_fitted_on_empty_input_return_null_codes(spark):
    fitted = compress_vectors(table(spark, EMBEDDING_SCHEMA, []))
    encoded = encode_vectors(
        table(spark, EMBEDDING_SCHEMA, [(1, []), (2, [1.0])]), fitted
    )
    assert_rows_equal(encoded.codes, [(1, None, None), (2, None, None)])
