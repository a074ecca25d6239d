"""Utilities for slicing Arrow record batches and processing them by group within a Spark task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 2 * 2**20
BYTES_PER_ROW = 512
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(col_name: str) -> Column:
    """Prepare a text column for tasks by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` to wide rows, limiting batches to ``2 * SLICE_BYTES`` unless a limit is already set.

    The limit persists for the rest of the session. With Spark's default of 64 MB, each task would hold
    several times that amount off-heap.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, 2 * SLICE_BYTES)
    return df.mapInArrow(func, schema)


def slice_batches(batches: Batches, text_col: str) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most 4,096 rows and ``SLICE_BYTES`` of ``text_col`` plus one more whole text."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[text_col]).fill_null(0).to_numpy() + BYTES_PER_ROW
        )
        for start, end in pairwise(
            run_bounds(lengths_to_offsets(sizes)[:-1] // SLICE_BYTES)
        ):
            yield batch[start:end]


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, list[int]], Batches],
    schema: str,
) -> DataFrame:
    """Call ``func(batch, bounds)`` on batches of complete groups, delimited by consecutive ``bounds``.

    Unlike ``applyInArrow``, this passes many small groups per call. The ``keys`` must be numeric and non-null, and
    the caller must ensure that each group fits in memory.
    """

    def find_group_bounds(batch: pa.RecordBatch) -> list[int]:
        return run_bounds(*(batch[key].to_numpy() for key in keys))

    def process_partition(batches: Batches) -> Batches:
        pending = []
        for batch in filter(len, batches):
            last_group_start = find_group_bounds(batch)[-2]
            if (
                last_group_start
                or pending
                and any(batch[key][0] != pending[0][key][0] for key in keys)
            ):
                complete_groups, pending = (
                    pa.concat_batches([*pending, batch[:last_group_start]]),
                    [],
                )
                yield from func(complete_groups, find_group_bounds(complete_groups))
            pending.append(batch[last_group_start:])
        if pending:
            complete_groups = pa.concat_batches(pending)
            yield from func(complete_groups, find_group_bounds(complete_groups))

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys), process_partition, schema
    )


def run_bounds(*columns: np.ndarray) -> list[int]:
    """Return the start index of each run of equal rows, followed by the total row count."""
    changes = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return (
        [0, *(np.flatnonzero(changes) + 1).tolist(), len(columns[0])]
        if len(columns[0])
        else [0]
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each row of a ragged array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_range(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each ``(start, length)`` pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a string or binary array, and its offsets (see :func:`lengths_to_offsets`)."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of :func:`to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Pack each row of a matrix into one binary value."""
    return from_byte_buffer(
        matrix, np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    )


def unpack_rows(values: pa.Array, dtype: type) -> np.ndarray:
    """Unpack binary values into a matrix of ``dtype``. Inverse of :func:`pack_rows`."""
    return to_byte_buffer(values)[0].view(dtype).reshape(len(values), -1)


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))
