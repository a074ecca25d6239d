import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lootlens.llm import near_duplicates
from lootlens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from lootlens.llm.probminhash import (
    WeightedShingles,
    SimilarityBounds,
    probability_jaccard,
    sketch,
)
from tests.compare import assert_rows_equal
from tests.faults import record_calls
from tests.llm.samples import (
    TEXT_SCHEMA,
    apply_random_edits,
    prose,
    find_connected_components,
    table,
)

WEIGHTED_SETS = st.dictionaries(st.integers(0, 12), st.floats(0.1, 20), min_size=1)


def reference_probability_jaccard(x: dict, y: dict) -> float:
    return sum(
        1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in x | y)
        for i in x.keys() & y.keys()
    )


def make_bag(weights: dict) -> WeightedShingles:
    return WeightedShingles(
        np.array(sorted(weights), np.uint64),
        np.array([weights[key] for key in sorted(weights)], float),
    )


def compute_sketches(bags: list[WeightedShingles], num_registers: int) -> np.ndarray:
    bag_indices = np.repeat(np.arange(len(bags)), [len(bag.hashes) for bag in bags])
    return sketch(
        bag_indices, *map(np.concatenate, zip(*bags)), len(bags), num_registers
    )


def shingles(text: str) -> dict:
    words = text.lower().split()
    counts = Counter(
        " ".join(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


@given(WEIGHTED_SETS, WEIGHTED_SETS)
def test_probability_jaccard_matches_reference_and_respects_upper_bounds(x, y):
    similarity = probability_jaccard(make_bag(x), make_bag(y))
    assert similarity == pytest.approx(reference_probability_jaccard(x, y))
    bounds = SimilarityBounds([make_bag(x), make_bag(y), make_bag({3: 1})])
    candidates = np.array([1])
    assert (
        similarity - 1e-12
        <= bounds.ceilings(0, candidates)
        <= bounds.rough_ceilings(0, candidates) + 1e-12
    )


@pytest.mark.parametrize("size", [2, 30, 300])
def test_sketch_collision_rate_approximates_probability_jaccard(size):
    rng = np.random.default_rng(size)
    x, y = (
        {key + shift: rng.uniform(0.2, 9) for key in range(size)}
        for shift in (0, size // 10)
    )
    x_sketch, y_sketch = compute_sketches([make_bag(x), make_bag(y)], 4096)
    assert np.mean(x_sketch == y_sketch) == pytest.approx(
        reference_probability_jaccard(x, y), abs=0.03
    )


def test_sketch_is_independent_of_batch():
    small = make_bag({1: 1, 2: 3})
    large = make_bag(dict.fromkeys(range(10, 90_000), 1))
    assert (
        compute_sketches([small], 192)[0] == compute_sketches([large, small], 192)[1]
    ).all()


@pytest.fixture(scope="module")
def corpus():
    """Return document rows and their expected clusters.

    Covers a large near-threshold group, an edit chain, texts sharing a passage, repetitive texts and unrelated texts.
    """
    original = prose(0, 110)
    passage = prose(1, 70)
    chain = [prose(2, 80)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], step, 1))
    texts = [
        *(apply_random_edits(original, seed, 1 + seed % 4) for seed in range(50)),
        original,
        original.upper().replace(" ", " \n"),
        *chain[::2],
        *chain[1::2],
        *(f"{passage} {prose(100 + seed, 4 + seed)}" for seed in range(25)),
        *(f"{prose(3, 9)} " * repeats + prose(4, 9) for repeats in (1, 2, 3, 40)),
        *(prose(200 + seed, 1 + seed) for seed in range(30)),
    ]
    shingle_weights = list(map(shingles, texts))
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if reference_probability_jaccard(shingle_weights[a], shingle_weights[b])
        >= 0.8 - 1e-9
    ]
    return list(enumerate(texts)), find_connected_components(range(len(texts)), edges)


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(block_bytes=4000)],
    ids=["one_tile", "many_tiles"],
)
def test_clusters_match_brute_force(spark, corpus, similarity):
    rows, expected_clusters = corpus
    result_df = cluster_near_duplicates(table(spark, TEXT_SCHEMA, rows), similarity)
    assert_rows_equal(
        result_df,
        [
            (doc_id, cluster_id, doc_id == cluster_id, 1)
            for doc_id, cluster_id in expected_clusters.items()
        ],
    )


def test_large_group_sharing_only_a_passage_is_pruned_before_tiling(spark, monkeypatch):
    def get_max_group_size(candidates_df):
        non_duplicates_df = candidates_df.filter(
            "NOT settled AND id BETWEEN 20 AND 599"
        )
        return max(
            size for _, size in non_duplicates_df.groupBy("group").sum("size").collect()
        )

    texts = [f"{prose(1, 150)} {prose(100 + seed, 60)}" for seed in range(600)]
    texts += [apply_random_edits(texts[seed], seed, 1) for seed in range(20)]
    pruning_calls, tiling_calls = (
        record_calls(monkeypatch, near_duplicates, func_name)
        for func_name in ("_without_cleared", "into_tiles")
    )
    result_df = cluster_near_duplicates(
        table(spark, TEXT_SCHEMA, enumerate(texts)),
        SimilarityConfig(block_bytes=10_000),
    )
    assert_rows_equal(
        result_df, [(doc_id, doc_id % 600, doc_id < 600, 1) for doc_id in range(620)]
    )
    assert (
        get_max_group_size(pruning_calls[0][0]) > 100_000
        and get_max_group_size(tiling_calls[0][0]) <= 10_000
    )


def test_keeps_one_row_per_cluster_for_edge_case_inputs(spark):
    long_text = prose(5, 400_000)
    retained_rows = [
        (1, None),
        (2, None),
        (3, ""),
        (5, "One"),
        (7, "a b"),
        (None, "One"),
        (None, "One"),
        (8, long_text),
    ]
    retained_rows += [
        (10, "a b c d e f g h"),
        (12, f"{long_text[:100_000]} {prose(6, 60_000)}"),
    ]
    duplicate_rows = [
        (4, " \n"),
        (6, "one "),
        (5, "One"),
        (7, "other text"),
        (9, apply_random_edits(long_text, 0, 99)),
        (11, "a b c d e f g h i"),
    ]
    docs_df = table(spark, TEXT_SCHEMA, retained_rows + duplicate_rows)
    result_df = drop_near_duplicates(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert Counter(map(tuple, result_df.select("doc_id", "text").collect())) == Counter(
        retained_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, TEXT_SCHEMA, [])).count() == 0
