"""Skew-tolerant running sums and medians that avoid processing an entire group in one task."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    get,
    lit,
    pmod,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.window import WindowSpec

from lootlens.functions.numbers import zero_if_null
from lootlens.runtime import checkpointed

_SAMPLES_PER_RANGE = 16
_MAX_RANGES = 100_000
_MIN_HOT_KEY_FRACTION = 1e-4


class RunningSum(NamedTuple):
    """Specification for a running sum of ``value`` through the current row, partitioned by the ``per`` columns."""

    value: Column
    per: Sequence[str]


def cumulative_window(
    partition_cols: Sequence[str], order: Sequence[str]
) -> WindowSpec:
    """Return a window from the start of the partition through the current row."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def rows_before(partition_cols: Sequence[str], order: Sequence[str]) -> WindowSpec:
    """Return a window over all preceding rows in the partition, excluding the current row."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def block_count(df: DataFrame) -> int:
    """Return the number of blocks for a global ordering, a few per shuffle task. It does not affect results."""
    spark = df.sparkSession
    return 4 * max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def range_block(
    df: DataFrame, key: str, max_blocks: int, min_rows_per_block: int = 1
) -> Column:
    """Return a block ID that splits the integer ``key`` into ranges with similar row counts. Nulls map to block 0.

    Boundaries are computed once, from quantiles of a hash sample with a few dozen keys per block. They depend only
    on the key values, whatever their distribution or partitioning.
    """
    rows_per_block = max(
        -(-df.count() // min(max_blocks, _MAX_RANGES)), min_rows_per_block
    )
    stride = max(rows_per_block // _SAMPLES_PER_RANGE, 1)
    sample = df.select(key).dropna().filter(pmod(xxhash64(key), stride) == 0).distinct()
    samples_per_block = rows_per_block // stride
    bounds = sorted(value for (value,) in sample.collect())[
        samples_per_block::samples_per_block
    ]
    if not bounds:
        return lit(0)
    sorted_bounds = split(lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    return aggregate(
        lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))]),
        lit(0),
        lambda acc, step: acc
        + when(get(sorted_bounds, acc + step - 1) <= col(key), step).otherwise(0),
    )


def with_running_sums(
    df: DataFrame,
    block: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, RunningSum],
) -> DataFrame:
    """Add running sums ordered by ``block + order``, for groups of any size.

    The ``block`` columns split each group into consecutive blocks of bounded size, and each sum's ``per``
    must be a prefix of them. Blocks are summed independently; the group-level window only processes one
    total per block to compute its starting offset. Block columns and values must not be null.
    """
    block_totals = df.groupBy(*block).agg(
        *(F.sum(spec.value).alias(name) for name, spec in sums.items())
    )
    block_offsets = block_totals.select(
        *block,
        struct(
            *(
                zero_if_null(F.sum(name).over(rows_before(spec.per, block))).alias(name)
                for name, spec in sums.items()
            )
        ).alias("_opening"),
    )
    local_sums = df.withColumns(
        {
            name: F.sum(spec.value).over(cumulative_window(block, order))
            for name, spec in sums.items()
        }
    )
    return local_sums.join(block_offsets, list(block)).select(
        *df.columns, *((col(name) + col("_opening")[name]).alias(name) for name in sums)
    )


def is_hot_key(df: DataFrame, key: str) -> Column:
    """Flag values of ``key`` that account for more than one block's share of rows. False positives are possible."""
    (hot_keys,) = df.freqItems(
        [key], max(1 / block_count(df), _MIN_HOT_KEY_FRACTION)
    ).first()
    return coalesce(col(key).isin(hot_keys), lit(False))


def with_range_ids(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a range partition ID, checkpointed to keep it stable, as a block column for :func:`with_running_sums`."""
    return checkpointed(
        df.repartitionByRange(*order).withColumn(output_col, spark_partition_id())
    )


def with_rank(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number by ``order``, avoiding a single-partition sort."""
    rank_spec = {output_col: RunningSum(lit(1), per=[])}
    return with_running_sums(
        with_range_ids(df, order, "_range"), ["_range"], order, rank_spec
    ).drop("_range")


def with_median_flags(
    histogram: DataFrame, partition_cols: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add ``is_middle`` to a histogram that has one row per group and value.

    The flag marks the one or two rows containing a group's middle observations, so the mean of the flagged
    values is the exact median. Null values are ignored.
    """
    weight = when(col(value_col).isNotNull(), col(weight_col))
    running_weight = F.sum(weight).over(cumulative_window(partition_cols, [value_col]))
    total_weight = F.sum(weight).over(Window.partitionBy(*partition_cols))
    return histogram.withColumn(
        "is_middle",
        total_weight.between(2 * (running_weight - weight), 2 * running_weight),
    )
