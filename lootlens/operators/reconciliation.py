"""Reconcile two copies of a log as multisets of rows. Matching data costs only a scan.

A *group* is the rows with the same event date and load date. Both copies are first reduced to a row count and an
order-independent checksum per group. Only groups whose checksums differ are then compared row by row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from lootlens.functions.numbers import total, integer_divide
from lootlens.operators.frames import broadcast_if_small, union_by_name
from lootlens.runtime import checkpointed

RECONCILIATION_KEY = ("day", "load_date")

# Hashes are summed in slices of this many bits to prevent overflow below 2**47 rows.
_SLICE_BITS = 16
_COPIES_AT_ONCE = 2**12


def reconcile(exported: DataFrame, stored: DataFrame, event_date: Column) -> DataFrame:
    """Return both row counts, the store's ``missing_rows`` and ``extra_rows``, and a status per group on either side.

    Rows are matched one-to-one using null-safe equality on every column of ``exported``. The status is 'ok',
    'lost' (only missing rows), 'surplus' (only extra rows) or 'altered' (both).
    """
    columns = exported.columns
    signed_rows = _union_with_sign(exported, stored, event_date)
    export_count = col("export_rows")
    stored_count = col("stored_rows")
    groups = checkpointed(compare_group_checksums(signed_rows, columns))
    # Groups that exist on only one side can also skip the row-level diff.
    needs_diff = ~col("agrees") & (export_count > 0) & (stored_count > 0)
    group_diffs = groups.withColumn(
        "surplus", when(~needs_diff, export_count - stored_count)
    )
    row_diffs = _diff_row_counts(
        signed_rows, columns, groups.filter(needs_diff).select(*RECONCILIATION_KEY)
    ).select(*RECONCILIATION_KEY, "surplus")
    has_missing = col("missing_rows") > 0
    has_extra = col("extra_rows") > 0
    return (
        union_by_name(group_diffs, row_diffs)
        .groupBy(*RECONCILIATION_KEY)
        .agg(
            total(export_count).alias("export_rows"),
            total(stored_count).alias("stored_rows"),
            total(greatest("surplus", lit(0))).alias("missing_rows"),
            total(greatest(-col("surplus"), lit(0))).alias("extra_rows"),
        )
        .withColumn(
            "status",
            when(has_missing & has_extra, "altered")
            .when(has_missing, "lost")
            .when(has_extra, "surplus")
            .otherwise("ok"),
        )
    )


def find_missing_rows(
    exported: DataFrame, stored: DataFrame, event_date: Column
) -> DataFrame:
    """Return the rows, including duplicates, to backfill groups with fewer rows in ``stored`` than in ``exported``.

    Group counts are compared first. Fully missing groups are returned without a shuffle, and only partially loaded
    groups are compared row by row. Rows are assumed to be unmodified; use :func:`reconcile` to detect changes.
    """
    columns = exported.columns
    signed_rows = _union_with_sign(exported, stored, event_date)
    sign = col("sign")
    groups = signed_rows.groupBy(*RECONCILIATION_KEY).agg(
        F.sum(sign).alias("lacking"), (F.min(sign) < 0).alias("begun")
    )
    incomplete = checkpointed(groups.filter("lacking > 0"))
    absent_keys = broadcast_if_small(
        incomplete.filter(~col("begun")).select(
            struct(*RECONCILIATION_KEY).alias("share")
        )
    )
    full_backfill = signed_rows.filter(sign > 0).join(
        absent_keys, struct(*RECONCILIATION_KEY) == col("share"), "left_semi"
    )
    row_diffs = _diff_row_counts(
        signed_rows, columns, incomplete.filter("begun").select(*RECONCILIATION_KEY)
    ).filter("surplus > 0")
    return union_by_name(
        full_backfill, _replicate_rows(row_diffs, col("surplus"))
    ).select(*columns)


def compare_group_checksums(
    signed_rows: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count exported (``sign`` 1) and stored (``sign`` -1) rows per group and flag whether their checksums match."""
    sign, (hashed, hash_slices) = col("sign"), _hash_rows(signed_rows, columns)
    return hashed.groupBy(*RECONCILIATION_KEY).agg(
        count_if(sign > 0).alias("export_rows"),
        count_if(sign < 0).alias("stored_rows"),
        (
            greatest(
                F.abs(F.sum(sign)), *(F.abs(F.sum(sign * bits)) for bits in hash_slices)
            )
            == 0
        ).alias("agrees"),
    )


def compute_fingerprints(rows: DataFrame, key: str) -> DataFrame:
    """Compute an order-independent ``fingerprint`` per ``key``: the row count followed by the checksums."""
    hashed, hash_slices = _hash_rows(rows, rows.columns)
    return hashed.groupBy(key).agg(
        array(count("*"), *map(F.sum, hash_slices)).alias("fingerprint")
    )


def _hash_rows(
    rows: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, list[Column]]:
    """Return the rows with a hash column, and the hash bit slices to sum into checksums.

    Hashes are summed rather than XORed so that duplicate rows do not cancel out. Spark's hash skips nulls, so
    a null indicator for each column is hashed too.
    """
    hash_slices = [
        shiftright("hash", shift).bitwiseAND(2**_SLICE_BITS - 1)
        for shift in range(0, 64, _SLICE_BITS)
    ]
    return (
        rows.withColumn("hash", xxhash64(*columns, *map(isnull, columns))),
        hash_slices,
    )


def _union_with_sign(
    exported: DataFrame, stored: DataFrame, event_date: Column
) -> DataFrame:
    return union_by_name(
        exported.select(
            *exported.columns, event_date.alias("day"), lit(1).alias("sign")
        ),
        stored.select(
            *exported.columns, event_date.alias("day"), lit(-1).alias("sign")
        ),
    )


def _replicate_rows(rows: DataFrame, n_copies: Column) -> DataFrame:
    """Repeat each row ``n_copies`` times (must be positive), distributing large counts across tasks in batches."""
    batches = rows.withColumn(
        "run", explode(sequence(lit(0), integer_divide(n_copies - 1, _COPIES_AT_ONCE)))
    )
    batch_size = least(n_copies - col("run") * _COPIES_AT_ONCE, lit(_COPIES_AT_ONCE))
    repartitioned = batches.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *batches.columns
    )
    return repartitioned.withColumn("run", explode(sequence(lit(1), batch_size))).drop(
        "run"
    )


def _diff_row_counts(
    signed_rows: DataFrame, columns: Sequence[str], groups: DataFrame
) -> DataFrame:
    """Return each distinct row in ``groups`` with its exported count minus its stored count as ``surplus``."""
    (min_date, max_date, has_null_date), group_keys = _get_load_date_range(
        groups
    ), groups.select(struct(*RECONCILIATION_KEY).alias("share"))
    # The range filter enables Parquet data skipping on load date, and the optimiser prunes both scans if it is empty.
    rows_in_range = signed_rows.filter(
        col("load_date").between(min_date, max_date)
        | isnull("load_date") & lit(has_null_date)
    )
    return (
        rows_in_range.join(
            broadcast_if_small(group_keys),
            struct(*RECONCILIATION_KEY) == col("share"),
            "left_semi",
        )
        .groupBy("day", *columns)
        .agg(F.sum("sign").alias("surplus"))
    )


def _get_load_date_range(groups: DataFrame) -> tuple:
    return groups.agg(
        F.min("load_date"), F.max("load_date"), count_if(isnull("load_date")) > 0
    ).first()
