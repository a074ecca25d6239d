"""Assign rows to shards using a permutation-based lookup table (Maglev consistent hashing; Eisenbud et al., 2016).

Each shard gets almost exactly its share of the slots, and adding or removing one remaps few keys between the others.
"""

import heapq
import math
from collections.abc import Iterable, Mapping

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, pmod, struct, xxhash64

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 2**21

Shards = Iterable[int] | Mapping[int, float]


def build_lookup_table(shards: Shards, size: int = TABLE_SIZE) -> list[int]:
    """Build the slot-to-shard table from shard IDs, or from a mapping of shard ID to positive weight.

    Each shard has its own probe sequence, defined by an offset and a stride, which visits every slot because ``size``
    is prime. Shards claim their next free slot in weighted round-robin order. Choose a ``size`` of about 100 times the
    maximum expected shard count, and never change it.
    """
    weights = (
        dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1.0)
    )
    if not weights or min(weights.values()) <= 0:
        raise ValueError(
            "There must be at least one shard, and weights must be positive"
        )
    if not max(len(weights), 2) <= size <= MAX_TABLE_SIZE or not all(
        size % n for n in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(
            f"The table's size must be a prime between the number of shards and {MAX_TABLE_SIZE}"
        )
    next_slot = {
        shard: xxhash.xxh64_intdigest(b"start %d" % shard) % size for shard in weights
    }
    strides = {
        shard: xxhash.xxh64_intdigest(b"stride %d" % shard) % (size - 1) + 1
        for shard in weights
    }
    shard_heap = sorted((1 / weight, shard) for shard, weight in weights.items())
    table = [None] * size
    for _ in range(size):
        virtual_time, shard = shard_heap[0]
        while table[next_slot[shard]] is not None:
            next_slot[shard] = (next_slot[shard] + strides[shard]) % size
        table[next_slot[shard]] = shard
        heapq.heapreplace(shard_heap, (virtual_time + 1 / weights[shard], shard))
    return table


def assign_shards(
    df: DataFrame, shards: Shards, key: str = "doc_id", table_size: int = TABLE_SIZE
) -> DataFrame:
    """Add or replace the ``shard`` column based on ``key``, without a shuffle.

    Keys are hashed as strings, so their numeric type does not matter. Equal keys, including nulls, share a shard.
    """
    slots = pa.table(
        {
            "slot": range(table_size),
            "shard": pa.array(build_lookup_table(shards, table_size), pa.int32()),
        }
    )
    slot = pmod(xxhash64(col(key).cast("string")), table_size)
    lookup_df = broadcast(df.sparkSession.createDataFrame(slots))
    sharded_df = (
        df.drop("shard")
        .select(struct("*").alias("row"), slot.alias("slot"))
        .join(lookup_df, "slot")
    )
    return sharded_df.select("row.*", "shard")


def write_shards(
    df: DataFrame,
    output_dir: str,
    shards: Shards,
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Write ``df`` to a new ``output_dir`` as Parquet partitioned by ``shard``, and read it back.

    Each file is sorted by key. A shard that is too large for one task is written as several files.
    """
    sharded_df = assign_shards(df, shards, key, table_size)
    sorted_df = sharded_df.hint("rebalance", "shard").sortWithinPartitions("shard", key)
    sorted_df.write.partitionBy("shard").parquet(output_dir, compression="zstd")
    return df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def count_shard_moves(
    df: DataFrame,
    old_shards: Shards,
    new_shards: Shards,
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Measure the cost of resharding as ``n_rows`` per ``old_shard`` and ``shard``, including rows that do not move.

    All rows are counted, including duplicates and null keys.
    """
    old_assignments = assign_shards(
        df.select(key), old_shards, key, table_size
    ).withColumnRenamed("shard", "old_shard")
    return (
        assign_shards(old_assignments, new_shards, key, table_size)
        .groupBy("old_shard", "shard")
        .agg(count("*").alias("n_rows"))
    )
