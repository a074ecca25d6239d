"""Collocation extraction that merges sorted phrase counts instead of looking each count up.

Frequent phrases of all lengths are sorted together twice. In *prefix order* a phrase comes after its prefixes and
before its right extensions; in *suffix order* it comes after its suffixes and before its left extensions. A single
scan of each ordering therefore provides all the counts needed for scoring.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    broadcast,
    col,
    desc,
    explode,
    get,
    lit,
    reverse,
    sequence,
    struct,
    transform,
)

from lootlens.functions.numbers import integer_divide
from lootlens.llm.batches import Batches, map_batches, lengths_to_offsets
from lootlens.llm.phrase_counts import (
    count_frequent_phrases,
    key_language,
    with_words,
    key_words,
)
from lootlens.operators.frames import union_by_name
from lootlens.operators.ordered import RunningSum, with_running_sums, with_range_ids

SCORE_SCALE = 1_000_000


@dataclass(frozen=True)
class CollocationConfig:
    """Collocation mining settings. Candidates have 2 to ``longest`` words and occur at least ``min_count`` times.

    A candidate is dropped if a longer one containing it covers at least ``covered_pct`` percent of its occurrences.
    """

    longest: int = 3
    min_count: int = 10
    covered_pct: int = 50


def find_collocations(
    docs: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return each uncovered candidate ``phrase`` in ``docs(text, lang)`` with its counts and ``score``.

    Texts are split into segments at ``.,;:!?`` and line breaks, then into words at spaces and tabs. ``a`` is the
    phrase's count within its ``lang``, and ``n`` is that language's word count. For each two-way split of the phrase,
    ``l`` and ``r`` are the counts of the parts and the score is exactly ``floor(1_000_000 * a * a / (l * r))``.
    The lowest-scoring split is used, with ties going to the first.

    Null text is treated as empty and a null language as 'und'. Rows are not deduplicated; other columns are ignored.
    """
    counts = count_frequent_phrases(docs, config.longest, config.min_count)
    by_prefix, by_suffix = (
        _run_sorted_pass(counts, reorder, config.longest)
        for reorder in (lambda words: words, reverse)
    )
    phrases = (
        union_by_name(
            by_prefix.withColumnRenamed("parts", "beginnings"),
            by_suffix.withColumnRenamed("parts", "endings"),
        )
        .groupBy("key")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("count", "beginnings", "endings", "extension")
            )
        )
    )
    is_covered = (col("extension") > 0) & (
        100 * col("extension") >= config.covered_pct * col("count")
    )
    min_split = min_score_split(col("count"), col("beginnings"), col("endings"))
    return (
        phrases.filter(~is_covered)
        .withColumn("cut", min_split)
        .select(
            key_language(col("key")).alias("lang"),
            array_join(key_words(col("key")), " ").alias("phrase"),
            col("count").alias("a"),
            *("cut.l", "cut.r", col("beginnings")[0].alias("n"), "cut.score"),
        )
    )


def top_collocations(phrases: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` rows of :func:`find_collocations` per language, with ``rank`` by score, count and text.

    Ranks are computed over equal-sized ranges of the sort order, so a large language is spread over many tasks.
    """
    order = [desc("score"), desc("a"), "phrase"]
    rank = {"rank": RunningSum(lit(1), per=["lang"])}
    ranked = with_running_sums(
        with_range_ids(phrases, ["lang", *order], "range"),
        ["lang", "range"],
        order,
        rank,
    )
    return ranked.filter(col("rank") <= limit).select(
        "lang", "rank", *phrases.drop("lang").columns
    )


def min_score_split(
    count: Column, prefix_counts: Column, suffix_counts: Column
) -> Column:
    """Return ``score``, ``l`` and ``r`` for the lowest-scoring split, given prefix and suffix counts by length."""
    num_words = F.size(prefix_counts)
    decimal_type = "decimal(19,0)"

    def score_split(prefix_length: Column) -> Column:
        left = get(prefix_counts, prefix_length)
        right = get(suffix_counts, num_words - prefix_length)
        score = integer_divide(
            count.cast(decimal_type) * count * SCORE_SCALE,
            left.cast(decimal_type) * right,
        )
        return struct(
            score.alias("score"),
            prefix_length.alias("words"),
            left.alias("l"),
            right.alias("r"),
        )

    return array_min(transform(sequence(lit(1), num_words - 1), score_split))


def add_subphrase_counts(batches: Batches, max_length: int) -> Batches:
    """Add prefix counts by length (``parts``) and the highest ``extension`` count to each phrase of a sorted stream.

    The scan keeps one cursor per phrase length. Every prefix of a frequent phrase is also frequent, so when a phrase
    is read, each shorter cursor points to its prefix of that length. A phrase is emitted once its cursor moves on.
    """
    pending = None
    for batch in filter(len, batches):
        rows = (
            pa.concat_batches([pending.drop_columns("parts"), batch])
            if pending
            else batch
        )
        sizes, counts, extensions = (
            rows[name].to_numpy().copy() for name in ("size", "count", "extension")
        )
        row_indices = np.arange(len(rows))
        prefix_lengths = np.arange(max_length)[:, None]
        cursors = np.maximum.accumulate(
            np.where(sizes == prefix_lengths, row_indices, 0), axis=1
        )
        np.maximum.at(
            extensions, cursors[sizes - 1, row_indices][sizes > 0], counts[sizes > 0]
        )
        prefix_counts = pa.ListArray.from_arrays(
            lengths_to_offsets(sizes), counts[cursors.T[(prefix_lengths < sizes).T]]
        )
        rows = pa.record_batch(
            [*rows.columns[:-1], extensions], rows.schema
        ).append_column("parts", prefix_counts)
        is_pending = np.isin(row_indices, cursors[: sizes[-1] + 1, -1])
        pending = rows.filter(is_pending)
        yield rows.filter(~is_pending)
    if pending:
        yield pending


def _run_sorted_pass(
    counts: DataFrame, reorder: Callable[[Column], Column], max_length: int
) -> DataFrame:
    """Sort phrases by ``reorder(words)``, apply :func:`add_subphrase_counts` and return the candidates.

    The sorted phrases are split into equal-sized ranges, even in the middle of a common word's phrases. Each range
    gets copies of its first phrase's prefixes to initialise the cursors, so a prefix has one row per range it spans.
    """
    key = col("key")
    words = key_words(key)
    reordered_key = with_words(key, reorder(words))
    ranged = with_range_ids(
        counts.select(reordered_key.alias("key"), F.size(words).alias("size"), "count"),
        ["key"],
        "range",
    )
    prefixes = transform(
        words, lambda _, size: with_words(key, F.slice(words, 1, size))
    )
    boundary_keys = (
        ranged.groupBy("range")
        .agg(F.min(key).alias("key"))
        .withColumn("key", explode(prefixes))
    )
    # The broadcast holds at most ``max_length`` keys per range.
    boundary_rows = ranged.drop("range").join(broadcast(boundary_keys), "key")
    sorted_phrases = (
        union_by_name(ranged, boundary_rows)
        .repartition("range")
        .sortWithinPartitions("range", "key")
    )
    rows = sorted_phrases.select(
        "key", "size", "count", lit(0).cast("long").alias("extension")
    )
    schema = "key STRING, size INT, count BIGINT, extension BIGINT, parts ARRAY<BIGINT>"
    with_counts = map_batches(
        rows, lambda batches: add_subphrase_counts(batches, max_length), schema
    )
    return with_counts.filter(col("size") > 1).withColumn("key", reordered_key)
