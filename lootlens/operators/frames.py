"""DataFrame utilities shared across operators."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, octet_length, to_json, zeroifnull

from lootlens.runtime import checkpointed

MAX_BROADCAST_BYTES = 16 * 2**20
_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 8


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by one aggregation replaces a full outer join of separate aggregates and needs only one shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_if_source_empty(result: DataFrame, source: DataFrame) -> DataFrame:
    """Return ``result``, or no rows if ``source`` is empty."""
    return result.filter(source.exists())


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and add a broadcast hint if the estimated size is at most ``MAX_BROADCAST_BYTES``.

    Larger inputs fall back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    rows = checkpointed(rows)
    return broadcast(rows) if fits_broadcast(rows) else rows


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan ``rows`` and return whether the estimated size is at most ``MAX_BROADCAST_BYTES``."""
    fixed_bytes = lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(rows.columns)).cast(
        "long"
    )
    (size,) = rows.agg(
        F.sum(
            sum(
                (_variable_bytes(name, dtype) for name, dtype in rows.dtypes),
                fixed_bytes,
            )
        )
    ).first()
    return (size or 0) <= MAX_BROADCAST_BYTES


def _variable_bytes(name: str, kind: str) -> Column:
    if kind.startswith(("array", "map", "struct")):
        return zeroifnull(octet_length(to_json(name)))
    return zeroifnull(octet_length(name)) if kind in ("string", "binary") else lit(0)
