import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from lootlens.llm import phrase_counts, queries, queries_sql
from lootlens.llm.collocations import (
    CollocationConfig,
    find_collocations,
    add_subphrase_counts,
    top_collocations,
    min_score_split,
)
from lootlens.runtime import clone_session
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.samples import table

TEXT_SCHEMA = "text STRING, lang STRING"
# Includes words that sort before a space, prefixes of other words, and non-ASCII whitespace and uppercase characters.
WORDS = ["the"] * 6 + [
    "of",
    "OF",
    "of\x01",
    "off",
    "\x00",
    "É",
    "é",
    "a b",
    "￿",
    "😀",
    "new york",
    "x y z",
]


def reference_collocations(rows, config):
    counts = Counter()
    for text, lang in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        ):
            words, lang = re.findall("[^ \t]+", segment), (
                "und" if lang is None else lang
            )
            counts[lang, ()] += len(words)
            for size in range(1, config.longest + 1):
                counts.update(
                    (lang, phrase)
                    for phrase in zip(*(words[shift:] for shift in range(size)))
                )
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= config.min_count
    }
    covered = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for end in range(len(words) + 1)
        for start in range(end)
        if end - start < len(words)
        and 100 * count >= config.covered_pct * counts[lang, words[start:end]]
    }
    for lang, words in candidates.keys() - covered:
        count = counts[lang, words]
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(
            splits, key=lambda split: 10**6 * count * count // (split[0] * split[1])
        )
        yield lang, " ".join(words), count, left, right, counts[
            lang, ()
        ], 10**6 * count * count // (left * right)


def random_text(seed, size):
    rng = random.Random(seed)
    separators = [" "] * 40 + ["  ", "\t", *".,;:!?\n\v\f\r"]
    return (
        "".join(rng.choice(WORDS) + rng.choice(separators) for _ in range(size)) + "the"
    )


@pytest.mark.parametrize(
    "mining",
    [CollocationConfig(), CollocationConfig(longest=5, min_count=3, covered_pct=80)],
)
def test_matches_reference_with_small_runs_ranges_and_batches(
    spark, monkeypatch, mining
):
    for name, value in {
        "MERGE_WINDOWS": 40,
        "_TEXT_BYTES_PER_RANGE": 9000,
        "_WORDS_PER_RUN": 3000,
    }.items():
        monkeypatch.setattr(phrase_counts, name, value)
    monkeypatch.setattr(phrase_counts, "_SAMPLES_PER_RANGE", 1024)
    spark_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.adaptive.enabled": "false",
    }
    rows = [
        (random_text(seed, 200), ["en", "en", "en", None, "und", "", "e n"][seed % 7])
        for seed in range(50)
    ]
    rows += [
        rows[0],
        (random_text(99, 8000), "en"),
        (None, "fr"),
        ("", "fr"),
        (" .. ", None),
    ]
    rows += [("la la la la", "日本")] * 5
    assert_rows_equal(
        find_collocations(
            table(clone_session(spark, spark_conf), TEXT_SCHEMA, rows), mining
        ),
        list(reference_collocations(rows, mining)),
    )


def test_long_texts_and_words_are_not_truncated(spark):
    rows = [("ha " * 1_200_000 + "end", "en"), (f"{'x' * 300_000} y. " * 10, "en")]
    expected = list(reference_collocations(rows, CollocationConfig()))
    assert len(expected) == 2
    assert_rows_equal(find_collocations(table(spark, TEXT_SCHEMA, rows)), expected)


@given(st.lists(st.text("ab", min_size=3, max_size=3), min_size=1), st.integers(1, 5))
def test_subphrase_counts_are_independent_of_batch_boundaries(windows, batch_size):
    counts = Counter(window[:size] for window in windows for size in range(4))
    rows = [
        {"key": key, "size": len(key), "count": counts[key], "extension": 0}
        for key in sorted(counts)
    ]
    result = pa.Table.from_batches(
        add_subphrase_counts(pa.Table.from_pylist(rows).to_batches(batch_size), 3)
    ).sort_by("key")
    assert result["key"].to_pylist() == sorted(counts)
    for key, prefix_counts, max_extension_count in zip(
        *result.select(["key", "parts", "extension"]).to_pydict().values()
    ):
        assert prefix_counts == [counts[key[:size]] for size in range(len(key))]
        assert max_extension_count == max(counts[key + "a"], counts[key + "b"])


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    count = 3 * 10**15
    split = min_score_split(
        lit(count),
        lit([9 * count, count, count]),
        lit([9 * count, count + 2, count + 1]),
    )
    assert spark.range(1).select(split).first()[0] == (999_999, 1, count, count + 1)


def test_ranks_by_score_then_count_then_byte_order(spark):
    bigram_counts = [("😀 a", 10), ("￿ b", 10), ("z c", 11), ("y d", 20), ("y e", 10)]
    rows = [
        (f"{bigram}. " * count, lang)
        for bigram, count in bigram_counts
        for lang in ("de", "fr")
    ]
    top_df = top_collocations(
        find_collocations(table(spark, TEXT_SCHEMA, rows)), 4
    ).select("lang", "rank", "phrase", "score")
    expected = [
        (1, "z c", 10**6),
        (2, "￿ b", 10**6),
        (3, "😀 a", 10**6),
        (4, "y d", 666_666),
    ]
    assert_rows_equal(
        top_df, [(lang, *row) for lang in ("de", "fr") for row in expected]
    )


def test_empty_input_returns_no_collocations(spark):
    assert (
        top_collocations(find_collocations(table(spark, TEXT_SCHEMA, [])), 5).collect()
        == []
    )


def test_query_matches_sql(spark, usual_dir):
    assert_matches_sql(
        queries.document_collocations(spark, usual_dir),
        usual_dir,
        queries_sql.TOP_COLLOCATIONS,
    )
