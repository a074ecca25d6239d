"""Exact counts of all frequent phrases, using a single external merge sort (after Heafield et al., 2013).

Every word starts one *window*: the language plus the longest phrase beginning at that word, padded with empty words
past the end of the segment. Each field is followed by a space, so in byte order all windows with a given phrase as
their prefix are contiguous, and their number is the phrase's count. Tasks sort and count their windows into *runs*
and split the runs into blocks. Spark range-partitions and sorts the blocks, and each partition's task performs a
streaming merge of the runs.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    octet_length,
    split,
    substring_index,
    unhex,
)

from lootlens.functions.numbers import total
from lootlens.llm.batches import (
    BYTES_PER_ROW,
    SLICE_BYTES,
    Batches,
    from_byte_buffer,
    byte_lookup_table,
    to_byte_buffer,
    map_batches,
    lengths_to_offsets,
    slice_batches,
    sanitize_text,
)
from lootlens.runtime import checkpointed

UNKNOWN_LANGUAGE = "und"
# Phrases never cross a segment delimiter; word delimiters only separate words.
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_DELIMITERS = b" \t"
# Approximate number of windows a merge task may need to buffer, regardless of partition size.
MERGE_WINDOWS = 2**19

_SPACE = ord(" ")
_WORDS_PER_RUN = 2**20
_TEXT_BYTES_PER_RANGE = 2**22
_MAX_RANGES = 2**16
_SAMPLED_BYTES_PER_RANGE = 2**16
_SAMPLES_PER_RANGE = 16
_BOUND_BYTES = 48


class SortedRun(NamedTuple):
    """Windows sorted in byte order, with their occurrence counts."""

    windows: pa.Array
    counts: np.ndarray


def count_frequent_phrases(docs: DataFrame, longest: int, min_count: int) -> DataFrame:
    """Count the phrases of up to ``longest`` words that occur at least ``min_count`` times in a language.

    Returns ``key`` and ``count`` columns; parse keys with :func:`key_language` and :func:`key_words`. The empty phrase
    holds the language's total word count. Only A to Z are lowercased. Null texts are treated as empty, and duplicate
    rows are counted each time they occur.
    """
    language = F.hex(coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)))
    texts = docs.select(
        concat(language, lit(" ")), concat(sanitize_text("text"), lit("\n"))
    ).toDF("lang", "text")
    num_rows, total_bytes = texts.agg(count("*"), total(octet_length("text"))).first()
    bounds = _range_bounds(texts, longest, total_bytes)
    # A merge carries over at most one block per run.
    block_size = max(
        MERGE_WINDOWS // (1 + (total_bytes + num_rows * BYTES_PER_ROW) // SLICE_BYTES),
        1,
    )

    def build_blocks(batches: Batches) -> Batches:
        return (
            _blocks(run, pa.array(bounds, pa.binary()), block_size)
            for run in build_sorted_runs(batches, longest)
        )

    def merge_and_count(batches: Batches) -> Batches:
        return (
            counts
            for run in merged(batches, longest)
            for counts in _aggregate_phrase_counts(run, longest, min_count)
        )

    blocks = map_batches(
        texts, build_blocks, "range INT, windows BINARY, counts BINARY"
    )
    sorted_blocks = blocks.repartitionById(
        len(bounds) + 1, "range"
    ).sortWithinPartitions("windows")
    phrase_counts = checkpointed(
        map_batches(
            sorted_blocks,
            merge_and_count,
            "key STRING, count BIGINT, is_partial BOOLEAN",
        )
    )
    boundary_counts = (
        phrase_counts.filter("is_partial")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )
    return (
        phrase_counts.filter(~col("is_partial"))
        .drop("is_partial")
        .union(boundary_counts)
        .filter(col("count") >= min_count)
    )


def key_language(key: Column) -> Column:
    return unhex(substring_index(key, " ", 1)).cast("string")


def key_words(key: Column) -> Column:
    fields = split(key, " ")
    return F.slice(fields, 2, F.size(fields) - 2)


def with_words(key: Column, words: Column) -> Column:
    """Build a key for ``words`` with the same language as ``key``."""
    return concat_ws(" ", substring_index(key, " ", 1), words, lit(""))


def build_sorted_runs(batches: Batches, longest: int) -> Iterator[SortedRun]:
    """Yield one sorted run of windows per batch slice or million words. Texts must end in a newline."""
    for batch in slice_batches(batches, "text"):
        tokens, text_indices, segment_ids = _tokenize(batch["text"])
        encoded = pa.concat_arrays(
            [tokens, batch["lang"].cast(pa.binary()), pa.array([b" "])]
        ).dictionary_encode()
        order = pc.sort_indices(encoded.dictionary).to_numpy()
        vocabulary = encoded.dictionary.take(order)
        ranks = np.argsort(order)[encoded.indices.to_numpy()]
        segment_ids = np.append(segment_ids, np.full(longest, -1))
        for run_start in range(0, len(tokens), _WORDS_PER_RUN):
            starts = np.arange(run_start, min(run_start + _WORDS_PER_RUN, len(tokens)))
            word_indices = (
                np.where(
                    segment_ids[starts + offset] == segment_ids[starts],
                    starts + offset,
                    -1,
                )
                for offset in range(longest)
            )
            yield _count_windows(
                ranks[np.array([len(tokens) + text_indices[starts], *word_indices])],
                vocabulary,
            )


def merged(batches: Batches, longest: int) -> Iterator[SortedRun]:
    """Merge all runs from their sorted blocks, yielding the result in consecutive chunks.

    No later block can contain a window that sorts before the latest block's first window, so all counts before that
    watermark are final.
    """
    buffered_runs, num_pending = [], 0
    for batch in filter(len, batches):
        data, block_offsets = to_byte_buffer(batch["windows"])
        window_offsets = np.append(0, _part_ends(data, longest)[:, -1])
        buffered_runs.append(
            SortedRun(
                from_byte_buffer(data, window_offsets),
                to_byte_buffer(batch["counts"])[0].view(np.uint32),
            )
        )
        num_pending += len(window_offsets)
        if num_pending >= MERGE_WINDOWS:
            last_block_start = np.searchsorted(window_offsets, block_offsets[-2])
            watermark, (windows, counts) = buffered_runs[-1].windows[
                last_block_start : last_block_start + 1
            ], _merge_runs(buffered_runs)
            (num_complete,) = _search_sorted(windows, watermark)
            buffered_runs = [SortedRun(windows[num_complete:], counts[num_complete:])]
            num_pending = 0
            yield SortedRun(windows[:num_complete], counts[:num_complete])
    if buffered_runs:
        yield _merge_runs(buffered_runs)


def _range_bounds(texts: DataFrame, longest: int, size: int) -> list[bytes]:
    """Estimate range partition boundaries from a bounded sample. They affect only load balancing."""
    num_ranges = min(math.ceil(size / _TEXT_BYTES_PER_RANGE), _MAX_RANGES)
    if num_ranges < 2:
        return []

    def sample_windows(batches: Batches) -> Batches:
        for windows, _ in build_sorted_runs(batches, longest):
            sampled_windows = windows[
                :: _SAMPLED_BYTES_PER_RANGE // _SAMPLES_PER_RANGE // 8
            ]
            yield pa.record_batch(
                {"window": pc.binary_slice(sampled_windows, 0, _BOUND_BYTES)}
            )

    sample = texts.sample(
        min(num_ranges * _SAMPLED_BYTES_PER_RANGE / size, 1.0), seed=0
    )
    candidates = (
        map_batches(sample, sample_windows, "window BINARY")
        .limit(4 * _SAMPLES_PER_RANGE * _MAX_RANGES)
        .toArrow()["window"]
    )
    return (
        candidates.sort()
        .take(np.unique(np.arange(num_ranges) * len(candidates) // num_ranges)[1:])
        .to_pylist()
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return every word with a trailing space, along with its text index and segment id."""
    data, offsets = to_byte_buffer(pc.ascii_lower(texts))
    token_mask = ~byte_lookup_table(SEGMENT_DELIMITERS + WORD_DELIMITERS)[data]
    starts, ends = np.flatnonzero(np.diff(token_mask, prepend=False)).reshape(-1, 2).T
    token_mask[ends] = True
    token_bytes = data[token_mask]
    token_offsets = lengths_to_offsets(ends + 1 - starts)
    token_bytes[token_offsets[1:] - 1] = _SPACE
    segment_ids = np.searchsorted(
        np.flatnonzero(byte_lookup_table(SEGMENT_DELIMITERS)[data]), starts
    )
    return (
        from_byte_buffer(token_bytes, token_offsets),
        np.searchsorted(offsets, starts, "right") - 1,
        segment_ids,
    )


def _count_windows(ranks: np.ndarray, vocabulary: pa.Array) -> SortedRun:
    """Sort and count windows. Each column of ``ranks`` is one window, as indices into the sorted ``vocabulary``."""
    keys = ranks[0]
    for field_ranks in ranks[1:]:
        if (int(keys.max()) + 1) * len(vocabulary) >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * len(vocabulary) + field_ranks
    order = np.argsort(keys)
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    data, offsets = to_byte_buffer(
        vocabulary.take(ranks.T[order[group_starts]].ravel())
    )
    return SortedRun(
        from_byte_buffer(data, offsets[:: len(ranks)]),
        np.diff(group_starts, append=len(keys)).astype(np.uint32),
    )


def _blocks(run: SortedRun, bounds: pa.Array, size: int) -> pa.RecordBatch:
    """Split a run into blocks of at most ``size`` windows that never cross a partition boundary."""
    data, offsets = to_byte_buffer(run.windows)
    bound_indices = _search_sorted(run.windows, bounds)
    split_points = np.unique(
        np.concatenate(
            [np.arange(0, len(run.counts), size), bound_indices, [len(run.counts)]]
        )
    )
    return pa.record_batch(
        {
            "range": np.searchsorted(bound_indices, split_points[:-1], "right").astype(
                np.int32
            ),
            "windows": from_byte_buffer(data, offsets[split_points]),
            "counts": from_byte_buffer(run.counts, split_points * run.counts.itemsize),
        }
    )


def _search_sorted(windows: pa.Array, values: pa.Array) -> np.ndarray:
    """Binary search the sorted ``windows`` for the left insertion point of each value."""
    positions = np.zeros(len(values), np.int64)
    for bit in reversed(range(len(windows).bit_length())):
        candidates = np.minimum(positions + (1 << bit), len(windows))
        positions = np.where(
            pc.less(windows.take(candidates - 1), values), candidates, positions
        )
    return positions


def _merge_runs(runs: Iterable[SortedRun]) -> SortedRun:
    windows, counts = zip(*runs)
    windows = pa.concat_arrays(windows)
    order = pc.sort_indices(windows).to_numpy()
    windows = windows.take(order)
    group_starts = np.flatnonzero(
        np.append(True, pc.not_equal(windows[1:], windows[:-1]))
    )
    return SortedRun(
        windows.take(group_starts),
        np.add.reduceat(np.concatenate(counts, dtype=np.int64)[order], group_starts),
    )


def _aggregate_phrase_counts(chunk: SortedRun, longest: int, min_count: int) -> Batches:
    """Count frequent phrases of each length. The first and last may span chunks, so they are marked partial."""
    if not len(chunk.counts):
        return
    data, offsets = to_byte_buffer(chunk.windows)
    for length, ends in enumerate(_part_ends(data, longest).T):
        # Elements alternate between each window's phrase prefix and its remaining suffix.
        split_windows = from_byte_buffer(
            data, np.append(np.column_stack([offsets[:-1], ends]), len(data))
        )
        group_starts = np.flatnonzero(
            np.append(
                True,
                np.asarray(pc.not_equal(split_windows[2:], split_windows[:-2]))[::2],
            )
        )
        counts = np.add.reduceat(chunk.counts, group_starts)
        is_partial = (group_starts == 0) | (group_starts == group_starts[-1])
        keep_mask = (counts >= min_count) | is_partial
        if length:
            keep_mask &= data[ends[group_starts] - 2] != _SPACE
        keys = split_windows.take(2 * group_starts[keep_mask]).cast(pa.string())
        yield pa.record_batch(
            {
                "key": keys,
                "count": counts[keep_mask],
                "is_partial": is_partial[keep_mask],
            }
        )


def _part_ends(data: np.ndarray, longest: int) -> np.ndarray:
    """Return the end offsets of the language and word fields in concatenated windows, one row per window."""
    return np.flatnonzero(data == _SPACE).reshape(-1, longest + 1) + 1
