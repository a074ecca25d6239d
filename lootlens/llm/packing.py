"""Order-preserving packing of documents into training sequences, with cut points chosen by dynamic programming.

The ordered documents are split into *lanes*, contiguous ranges that tasks pack independently. Each lane is split
into *runs* of a few hundred sequences that are solved exactly. Every text is tokenized once.
"""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    length,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
)

from lootlens.functions.numbers import zero_if_null, integer_divide
from lootlens.llm.batches import (
    Batches,
    map_batches,
    ragged_range,
    slice_batches,
    sanitize_text,
)
from lootlens.llm.bpe import BytePairEncoder
from lootlens.operators.frames import broadcast_if_small
from lootlens.operators.ordered import range_block, rows_before
from lootlens.runtime import checkpointed

PIECE_SCHEMA = (
    "doc_id BIGINT, doc_position BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, "
    "offset BIGINT, ids BINARY"
)
ID_TYPE = np.dtype("<u4")

_MAX_LANES = 100_000
_LANE_SHIFT = 32


@dataclass(frozen=True)
class PackingConfig:
    """Sequence settings and the penalties, in padding tokens, for cutting inside a document.

    Cuts between documents have no penalty. A sentence longer than ``forced_cut_spacing`` may be cut at multiples of
    that spacing.
    """

    window: int = 2048
    end_id: int = 1
    sentence_cut_penalty: int = 16
    forced_cut_penalty: int = 64
    forced_cut_spacing: int = 32
    docs_per_lane: int = 2048
    chars_per_run: int = 2_000_000


def pack_documents(
    docs: DataFrame,
    encoder: BytePairEncoder,
    config: PackingConfig = PackingConfig(),
    as_stored: bool = False,
    position: str | None = None,
) -> DataFrame:
    """Return one row per document piece in a sequence, with its token ``ids`` as little-endian 32-bit integers.

    Each document is encoded as the token ids of its ``text`` followed by ``end_id``; null text is treated as empty.
    Documents are ordered by ``doc_id`` (nulls first, ties broken by text) or by a zero-based ``position`` column,
    regardless of partitioning. With ``as_stored`` they keep their order within each input partition instead, which
    avoids a shuffle. ``sequence_id`` and ``doc_position`` increase in that order but are not consecutive. Every row is
    packed, and ``doc_position`` distinguishes rows with a duplicate ``doc_id``. Other columns are ignored.
    """
    columns = col("doc_id").cast("long"), sanitize_text("text").alias("text")
    df = docs.select(*columns)
    if position is not None:
        df = docs.select(
            *columns,
            integer_divide(position, config.docs_per_lane).alias("lane"),
            position,
        )
        df = df.repartition("lane").sortWithinPartitions(position).drop(position)
    elif as_stored:
        df = df.withColumn("lane", spark_partition_id())
    else:
        df = df.withColumn(
            "lane", range_block(df, "doc_id", _MAX_LANES, config.docs_per_lane)
        )
        df = df.repartition("lane").sortWithinPartitions("doc_id", "text")

    def pack_partition(batches: Batches) -> Batches:
        rows = (
            row
            for batch in slice_batches(batches, "text")
            for row in zip(*batch.to_pydict().values())
        )
        for lane, lane_rows in groupby(rows, key=itemgetter(2)):
            doc_position = sequence_id = lane << _LANE_SHIFT
            for doc_ids, texts, _ in _runs(lane_rows, config.chars_per_run):
                pieces = _pack_run(
                    doc_ids, texts, encoder, config, doc_position, sequence_id
                )
                doc_position = doc_position + len(texts)
                sequence_id = pieces["sequence_id"][-1].as_py() + 1
                yield pieces

    return map_batches(df, pack_partition, PIECE_SCHEMA)


def with_storage_position(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and zero-based ``position`` in the source Parquet table.

    Spark reads the largest files first and splits them based on core count, so the order is derived from file paths
    and row indices. Rows that are not read directly from Parquet files are numbered in partition order.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
        # Sort by path length first, because part file numbers gain a digit after 99999.
        part_key, row_index = (
            struct(length(metadata.file_path), metadata.file_path),
            metadata.row_index,
        )
        df = docs.select(
            "doc_id", "text", part_key.alias("part"), row_index.alias("place")
        )
    except AnalysisException:
        part_key, row_index = spark_partition_id(), monotonically_increasing_id()
        df = checkpointed(
            docs.select(
                "doc_id", "text", part_key.alias("part"), row_index.alias("place")
            )
        )
    part_bounds = df.groupBy("part").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    # This window has no partition key, but it only sees one row per file.
    preceding_count = zero_if_null(
        F.sum(col("last") - col("first") + 1).over(rows_before([], ["part"]))
    )
    offsets = broadcast_if_small(
        part_bounds.select("part", (preceding_count - col("first")).alias("shift"))
    )
    return df.join(offsets, "part").select(
        "doc_id", "text", (col("place") + col("shift")).alias("position")
    )


def assemble_sequences(
    pieces: DataFrame, config: PackingConfig = PackingConfig(), pad_id: int = 0
) -> DataFrame:
    """Return each sequence's ``ids`` padded to the window size, its unpadded ``length`` and its piece ``offsets``.

    ``pieces`` is the output of :func:`pack_documents`, where only ``doc_id`` can be null and offsets are unique within
    a sequence.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    concatenated_ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        sorted_pieces["offset"].alias("offsets"),
        rpad(concatenated_ids, config.window * ID_TYPE.itemsize, padding).alias("ids"),
    )


def find_optimal_cuts(
    cut_points: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the subset of ``cut_points``, including the first and last, that minimizes padding plus penalties.

    Each window is charged its full size, since total padding is total window size minus a fixed token count. The best
    previous cut is then a sliding-window minimum, which a monotonic queue gives in amortized constant time.
    """
    costs, predecessors, queue = [0], [0], deque([0])
    for index in range(1, len(cut_points)):
        window_start = cut_points[index] - window
        while cut_points[queue[0]] < window_start:
            queue.popleft()
        cost = costs[queue[0]] + window + penalties[index]
        costs.append(cost)
        predecessors.append(queue[0])
        while costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(index)
    selected = [len(cut_points) - 1]
    while selected[-1]:
        selected.append(predecessors[selected[-1]])
    return [cut_points[index] for index in reversed(selected)]


def _runs(rows: Iterable[tuple], chars_per_run: int) -> Iterator[Iterator[tuple]]:
    """Group consecutive rows into runs of about ``chars_per_run`` characters and yield each run's columns."""
    run, size = [], 0
    for row in rows:
        if size >= chars_per_run:
            yield zip(*run)
            run, size = [], 0
        run.append(row)
        size += len(row[1]) + ID_TYPE.itemsize
    yield zip(*run)


def _pack_run(
    doc_ids: Sequence[int],
    texts: Sequence[str],
    encoder: BytePairEncoder,
    config: PackingConfig,
    position: int,
    first_sequence_id: int,
) -> pa.RecordBatch:
    """Pack one run into pieces, numbering documents from ``position`` and sequences from ``first_sequence_id``."""
    token_ids, offsets = encoder.encode(texts)
    token_ids = np.insert(token_ids.astype(ID_TYPE), offsets[1:], config.end_id)
    doc_bounds = offsets + np.arange(len(offsets))
    sentence_ends = np.flatnonzero(np.isin(token_ids, encoder.sentence_end_ids)) + 1
    cuts = np.array(
        find_optimal_cuts(
            *_find_allowed_cuts(doc_bounds, sentence_ends, config), config.window
        )
    )
    piece_bounds = np.union1d(doc_bounds, cuts)
    starts = piece_bounds[:-1]
    doc_indices = np.searchsorted(doc_bounds, starts, "right") - 1
    sequence_indices = np.searchsorted(cuts, starts, "right") - 1
    buffers = [
        None,
        pa.py_buffer((piece_bounds * ID_TYPE.itemsize).astype(np.int32)),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()).take(doc_indices),
            "doc_position": position + doc_indices,
            "start": starts - doc_bounds[doc_indices],
            "length": np.diff(piece_bounds),
            "doc_tokens": np.diff(doc_bounds)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - cuts[sequence_indices],
            "ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
        }
    )


def _find_allowed_cuts(
    doc_bounds: np.ndarray, sentence_ends: np.ndarray, config: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return the token offsets where a sequence may end, at most one window apart, and their penalties."""
    penalties = np.full(doc_bounds[-1] + 1, -1, np.int32)
    penalties[sentence_ends] = config.sentence_cut_penalty
    # Keep the end-of-document token with the document's last sentence.
    penalties[doc_bounds[1:] - 1] = -1
    penalties[doc_bounds] = 0
    boundary_cuts = np.flatnonzero(penalties >= 0)
    spacing = min(config.forced_cut_spacing, config.window)
    forced_cut_counts = (np.diff(boundary_cuts) - 1) // spacing
    steps = ragged_range(np.ones_like(forced_cut_counts), forced_cut_counts)
    penalties[np.repeat(boundary_cuts[:-1], forced_cut_counts) + spacing * steps] = (
        config.forced_cut_penalty
    )
    cut_points = np.flatnonzero(penalties >= 0)
    return cut_points.tolist(), penalties[cut_points].tolist()
