"""Exact-size random samples and train/test splits.

Rows are ordered by a seeded hash of their key. Unlike ``rand()``, this is deterministic regardless of
partitioning or task retries.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from lootlens.functions.numbers import integer_divide
from lootlens.operators.ordered import RunningSum, block_count, with_running_sums
from lootlens.rules import SEED

TEST_SHARE = Fraction(1, 5)

_DOUBLE_BITS = 53


def random_fraction(seed: int, *keys: str) -> Column:
    """Hash the seed and keys to a deterministic, uniformly distributed value in [0, 1)."""
    return (
        shiftrightunsigned(xxhash64(lit(seed), *keys), 64 - _DOUBLE_BITS)
        / 2**_DOUBLE_BITS
    )


def mark_sample(
    df: DataFrame, key: str, sample_size: int, seed: int = SEED
) -> DataFrame:
    """Add a ``sampled`` flag, true for exactly ``sample_size`` rows (or all, if fewer). ``key`` must be unique."""
    sampled_keys = (
        df.select(key).orderBy(random_fraction(seed, key), key).limit(sample_size)
    )
    # The broadcast is bounded by ``sample_size`` keys.
    flagged = df.join(
        broadcast(sampled_keys.withColumn("sampled", lit(True))), key, "left"
    )
    return flagged.fillna({"sampled": False})


def train_test_split(
    df: DataFrame,
    key: str,
    stratify: str | None = None,
    test_fraction: Fraction = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column: 'test' for exactly ``test_fraction`` of the rows (rounded up), otherwise 'train'.

    Rows are sorted by stratum, randomly ordered within it, and systematically sampled at even intervals,
    so each stratum's test count is also proportional to within one row. ``key`` must be unique.
    """
    randomized = df.withColumn("_place", random_fraction(seed, key))
    with_blocks = randomized.withColumn(
        "_block", floor(col("_place") * block_count(df))
    )
    block_cols = [stratify, "_block"] if stratify else ["_block"]
    ranked = with_running_sums(
        with_blocks, block_cols, ["_place", key], {"_rank": RunningSum(lit(1), per=[])}
    )

    def count_test_rows(num_rows: Column) -> Column:
        return integer_divide(
            num_rows * test_fraction.numerator + test_fraction.denominator - 1,
            test_fraction.denominator,
        )

    is_test = count_test_rows(col("_rank")) > count_test_rows(col("_rank") - 1)
    return ranked.select(
        *df.columns, when(is_test, "test").otherwise("train").alias("split")
    )
