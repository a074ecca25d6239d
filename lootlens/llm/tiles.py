"""Split pairwise comparisons within groups of any size into bounded tasks, without materializing a row per pair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lootlens.functions.numbers import total
from lootlens.operators.frames import broadcast_if_small, union_by_name

TILE_KEY = ("group", "low_block", "high_block")

_SMALL_GROUP_SIZE = 64


def required_block_count(size: Column, block_size: int) -> Column:
    """Return an aggregate expression for the number of blocks needed by the members with a non-null ``size``.

    Each block's total size is at most roughly ``block_size``. Work per tile is quadratic in its member count, so a
    group of small members also gets a block for each doubling of that count.
    """
    return greatest(
        ceil(total(size) / block_size), ceil(log2(count(size) / _SMALL_GROUP_SIZE))
    )


def into_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Replicate ``members(group, id, size, settled)`` to their tiles, adding ``block`` and the ``TILE_KEY`` columns.

    Each group is hash-partitioned into :func:`required_block_count` blocks. A tile pairs two blocks, or one with itself.
    ``settled`` members need not be compared with each other. They get separate blocks, so a huge group with few
    unsettled members costs only a linear scan.
    """
    is_settled = col("settled")
    block_counts = members.groupBy("group").agg(
        required_block_count(when(~is_settled, col("size")), block_size).alias(
            "open_blocks"
        ),
        required_block_count(when(is_settled, col("size")), block_size).alias(
            "settled_blocks"
        ),
    )
    n_open_blocks = col("open_blocks")
    n_settled_blocks = col("settled_blocks")
    id_hash = xxhash64("id")
    n_replicas = when(is_settled, n_open_blocks).otherwise(
        n_open_blocks + n_settled_blocks
    )
    return (
        members.join(
            broadcast_if_small(block_counts.filter(n_open_blocks > 0)), "group"
        )
        .withColumn(
            "block",
            when(is_settled, n_open_blocks + pmod(id_hash, n_settled_blocks)).otherwise(
                pmod(id_hash, n_open_blocks)
            ),
        )
        .withColumn("partner", explode(sequence(lit(0), n_replicas - 1)))
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .drop("open_blocks", "settled_blocks", "partner")
    )


def replicate_to_bipartite_tiles(
    left_df: DataFrame, right_df: DataFrame, block_size: int
) -> DataFrame:
    """Replicate both ``(group, id)`` inputs to their tiles, adding ``TILE_KEY`` and ``is_visitor`` (true for ``right_df``).

    A tile pairs one left block with one right block of a group, so each left-right pair occurs in exactly one tile.
    """
    members = union_by_name(
        left_df.withColumn("is_visitor", lit(False)),
        right_df.withColumn("is_visitor", lit(True)),
    )
    is_right = col("is_visitor")
    block_counts = members.groupBy("group").agg(
        required_block_count(when(~is_right, 1), block_size).alias("host_blocks"),
        required_block_count(when(is_right, 1), block_size).alias("visitor_blocks"),
    )
    n_left_blocks = col("host_blocks")
    n_right_blocks = col("visitor_blocks")
    id_hash = xxhash64("id")
    other_block = col("partner")
    return (
        members.join(
            broadcast_if_small(
                block_counts.filter((n_left_blocks > 0) & (n_right_blocks > 0))
            ),
            "group",
        )
        .withColumn(
            "partner",
            explode(
                sequence(
                    lit(0), when(is_right, n_left_blocks).otherwise(n_right_blocks) - 1
                )
            ),
        )
        .withColumn(
            "low_block",
            when(is_right, other_block).otherwise(pmod(id_hash, n_left_blocks)),
        )
        .withColumn(
            "high_block",
            when(is_right, pmod(id_hash, n_right_blocks)).otherwise(other_block),
        )
        .drop("host_blocks", "visitor_blocks", "partner")
    )
