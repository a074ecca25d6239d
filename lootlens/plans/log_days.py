"""Overwrite, backfill and compact a stored log's daily partitions. Each operation returns a per-partition report."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if

from lootlens.sources.day_log import DayLog
from lootlens.sources.tables import BATTLES, MARKETING, Table

ROWS_PER_FILE = 1_000_000


def overwrite_log_partitions(log: DayLog, df: DataFrame) -> DataFrame:
    """Overwrite the partitions present in ``df``. The report flags them as ``replaced``."""
    log.replace_days(df)
    return build_partition_report(log, "replaced", log.days_of(df))


def backfill_missing_partitions(log: DayLog, df: DataFrame) -> DataFrame:
    """Write the partitions of ``df`` that are missing from the log. The report flags them as ``written``."""
    return build_partition_report(log, "written", log.fill_missing_days(df))


def compact_log_partitions(
    log: DayLog, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact the small files left by streaming writes and late deliveries, without changing the data.

    Returns each partition's file counts before and after, and its row, battle (if applicable) and delivery counts.
    """
    log.recover()
    files_before = log.file_counts()
    compacted_days = log.compact(rows_per_file)
    files_after = log.file_counts()
    date_column, df = log.table.dated_by, log.read()
    file_stats = log.spark.createDataFrame(
        [
            (day, day in compacted_days, files_before[day], files_after[day])
            for day in files_after
        ],
        f"{date_column} DATE, compacted BOOLEAN, files_before BIGINT, files_after BIGINT",
    )
    count_aliases = {"battle_id": "battles", "load_date": "deliveries"}
    row_stats = df.groupBy(log.table.own_day.alias(date_column)).agg(
        count("*").alias("row_count"),
        *(
            count_distinct(column).alias(name)
            for column, name in count_aliases.items()
            if column in df.columns
        ),
    )
    return file_stats.join(row_stats, date_column)


def build_partition_report(
    log: DayLog, flag_column: str, flagged_days: list[date]
) -> DataFrame:
    """Return each partition's row count, its log-specific control totals, and whether it is in ``flagged_days``."""
    date_column = log.table.dated_by
    return (
        log.read()
        .withColumn(date_column, log.table.own_day)
        .groupBy(date_column)
        .agg(
            col(date_column).isin(flagged_days).alias(flag_column),
            count("*").alias("row_count"),
            *_control_aggregates(log.table),
        )
    )


def _control_aggregates(table: Table) -> list[Column]:
    if table == BATTLES:
        return [
            count_distinct("battle_id").alias("battles"),
            count_if("clear_yn").alias("cleared_rows"),
        ]
    if table == MARKETING:
        return [count_if("click_yn").alias("click_count")]
    return []
