"""Log tables partitioned by date, with one ``date=YYYY-MM-DD`` directory per day."""

import math
import uuid
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date
from itertools import accumulate, chain
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
)

from lootlens.operators.frames import fits_broadcast
from lootlens.runtime import run_concurrently, default_setting, use_small_splits
from lootlens.sources.file_copy import copy_files
from lootlens.sources.location import Location, StagingFolder
from lootlens.sources.stored_table import COMMITS_FOLDER, StoredTable

PARTITION_COLUMN = "date"
# A task cannot read less than a row group, so staged files are kept small.
ROWS_PER_STAGED_FILE = 250_000
MAX_OPEN_PARTITIONS = 48

_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MIN_PARTITION_SIZE_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


class DayLog(StoredTable):
    """A log table partitioned by event date. A partition becomes visible once a commit lists it.

    Load external data with :meth:`replace_days` or :meth:`fill_missing_days`, which are safe to rerun
    after a failure. :meth:`append` and :meth:`restate_days` depend on existing data, so they stage
    their output first; jobs that use them must start by calling :meth:`recover`.
    """

    def days(self) -> list[date]:
        """Return the dates of all committed partitions."""
        return [date.fromisoformat(day) for day in self._state().get("days", [])]

    def exists(self) -> bool:
        return bool(self.days())

    def stamps(self) -> dict[date, str]:
        """Return the version stamp of each partition modified since the initial load.

        Every data change generates a new stamp. Compacting or copying a partition preserves it.
        """
        return {
            date.fromisoformat(day): stamp
            for day, stamp in self._state().get("stamps", {}).items()
        }

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read committed partitions, optionally limited to ``days``. No other partition is listed or scanned."""
        df = self._read_folders(
            set(self.days()) if days is None else set(self.days()).intersection(days)
        )
        if dict(df.dtypes)[self.table.dated_by] == "date":
            # Derive the date from the partition column so filters on it get partition pruning.
            df = df.withColumn(self.table.dated_by, col(PARTITION_COLUMN))
        return df.drop(PARTITION_COLUMN)

    def read_as_written(self) -> DataFrame:
        """Read rows for auditing, keeping the dates stored in the files and skipping missing or corrupt files."""
        return self.read_by_folder(self.days()).drop(PARTITION_COLUMN)

    def read_by_folder(self, days: Iterable[date]) -> DataFrame:
        """Read ``days`` like :meth:`read_as_written`, but include the ``date`` partition column."""
        return self._read_folders(
            set(self._intact_days()).intersection(days), ignoreCorruptFiles="true"
        )

    def misfiled_days(self) -> list[date]:
        """Return the dates of partitions containing rows whose event date does not match the partition."""
        mismatched_df = self.read_by_folder(self.days()).filter(
            ~self.table.own_day.eqNullSafe(col(PARTITION_COLUMN))
        )
        return sorted(
            day
            for (day,) in mismatched_df.select(PARTITION_COLUMN).distinct().collect()
        )

    def half_written(self) -> set[date]:
        """Return the dates of non-empty, uncommitted partitions left by an interrupted write."""
        return {day for day, files in self._unlisted_files().items() if files}

    def leftovers(self) -> list[Location]:
        """Return directories that may contain orphaned data from interrupted writes."""
        orphan_names = (
            name
            for name in self.folder.folder_names()
            if name != COMMITS_FOLDER and not name.startswith(f"{PARTITION_COLUMN}=")
        )
        return [self.folder / name for name in orphan_names] + [
            _partition_folder(self.folder, day) for day in self.half_written()
        ]

    def file_counts(self) -> Counter[date]:
        """Count the data files visible to readers in each partition."""
        partition_names = (path.split("/")[-2] for path in self.read().inputFiles())
        return Counter(
            date.fromisoformat(name.removeprefix(f"{PARTITION_COLUMN}="))
            for name in partition_names
        )

    def days_of(self, rows: DataFrame) -> list[date]:
        """Return the sorted, distinct event dates in ``rows``."""
        return sorted(
            day for (day,) in rows.select(self.table.own_day).distinct().collect()
        )

    def missing_from(self, rows: DataFrame) -> DataFrame:
        """Return rows whose partition is not committed or was lost in an interrupted overwrite."""
        intact_days = self._intact_days()
        return (
            rows.filter(~self.table.own_day.isin(intact_days)) if intact_days else rows
        )

    def replace_days(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, leaving all others untouched."""
        self.recover()
        if not self.exists():
            self.fill_missing_days(rows)
        elif days := self.days_of(rows):
            self._overwrite(self._gathered(rows))
            self._commit_days(_new_version_stamps(days))

    def fill_missing_days(self, rows: DataFrame) -> list[date]:
        """Backfill missing partitions from ``rows`` and return the dates written."""
        self.recover()
        committed_days = set(self.days())
        intact_days = set(self._intact_days())
        completed_days = self._overwrite(self._gathered(self.missing_from(rows)))
        if written_days := sorted(
            {*completed_days, *self._intact_days()} - intact_days
        ):
            self._commit_days(
                _new_version_stamps(written_days)
                if committed_days
                else dict.fromkeys(written_days)
            )
        return written_days

    def copy_days(self, source: "DayLog", days: Iterable[date] | None = None) -> None:
        """Copy the given partitions from ``source``, or mirror it exactly if ``days`` is omitted."""
        self.recover()
        days_to_copy = (
            source.days()
            if days is None
            else sorted(set(days).intersection(source.days()))
        )
        source_stamps = source.stamps()
        # The source files are already partitioned by date, so the copy needs no shuffle.
        with use_small_splits(self.spark):
            self._overwrite(
                source.read(days_to_copy).withColumn(
                    PARTITION_COLUMN, self.table.own_day
                )
            )
        self._commit_days(
            {day: source_stamps.get(day) for day in days_to_copy},
            instead_of=self.days() if days is None else (),
        )

    def start_from(self, source: "DayLog", days: Iterable[date]) -> bool:
        """Bootstrap this log with a file-level copy of ``days`` from ``source``; return whether that was possible.

        Requires a log with no commits or partitions, and mounted storage for both. Otherwise use :meth:`copy_days`.
        """
        if (
            self._state()
            or _list_partition_dates(self.folder)
            or not (source.folder.mounted_path() and self.folder.mounted_path())
        ):
            return False
        days_to_copy = set(days).intersection(source.days())
        source_stamps = source.stamps()
        relative_paths = [
            unquote("/".join(path.split("/")[-2:]))
            for path in source.read(days_to_copy).inputFiles()
        ]
        staging = self._new_staging()
        try:
            copy_files(source.folder, relative_paths, staging)
            for name in staging.names():
                (staging / name).move_to(self.folder / name)
        finally:
            staging.remove()
        self._commit_days({day: source_stamps.get(day) for day in days_to_copy})
        return True

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows as new files so a few late-arriving records do not force a rewrite of a large partition."""
        staging = self._new_staging()
        _write_partitions(self._gathered(rows), staging)
        days = _list_partition_dates(staging)
        if partial_days := set(days).intersection(self.half_written()):
            staging.remove()
            raise RuntimeError(
                f"Finish the backfill of {self.folder} first: {min(partial_days)} is partial"
            )
        pending = {
            "action": "append",
            "staging": staging.name,
            "days": [day.isoformat() for day in days],
        }
        self._commit(batch_id, pending=pending)
        self.recover()
        staging.remove()

    def restate_days(self, rows: DataFrame, days: Iterable[date] = ()) -> None:
        """Overwrite the partitions in ``rows``, which may be read from this log, and truncate any others in ``days``."""
        self._rewrite(
            rows,
            action="restate",
            days=sorted(map(str, set(days).intersection(self.days()))),
        )

    def take_out(self, keys_df: DataFrame) -> None:
        """Delete rows matching ``keys_df`` by rewriting the affected partitions, which may end up empty.

        If the keys can be broadcast, the remaining rows stay clustered by date and need no shuffle.
        """
        self.recover()
        if not self.exists():
            return
        if can_broadcast := fits_broadcast(keys_df):
            keys_df = broadcast(keys_df)
        if days := self.days_of(
            self.read().join(keys_df, keys_df.columns, "left_semi")
        ):
            remaining_df = self.read(days).join(keys_df, keys_df.columns, "left_anti")
            with use_small_splits(self.spark):
                self._rewrite(
                    remaining_df,
                    action="restate",
                    days=list(map(str, days)),
                    gathered=can_broadcast,
                )

    def compact(self, rows_per_file: int) -> list[date]:
        """Compact partitions that exceed the file count implied by ``rows_per_file`` and return their dates."""
        self.recover()
        file_counts = self.file_counts()
        row_counts = (
            self.read(day for day in file_counts if file_counts[day] > 1)
            .groupBy(self.table.own_day)
            .count()
            .collect()
        )
        target_counts = {
            day: math.ceil(row_count / rows_per_file) for day, row_count in row_counts
        }
        if to_compact := {
            day: count
            for day, count in target_counts.items()
            if file_counts[day] > count
        }:
            self._rewrite(
                self.read(to_compact),
                action="compact",
                files={str(day): count for day, count in to_compact.items()},
            )
        return sorted(to_compact)

    def recover(self) -> None:
        """Apply the pending staged write recorded in the latest commit, if any."""
        pending = self._state().get("pending")
        if not pending:
            return
        staging = self.folder / pending["staging"]
        days = list(map(date.fromisoformat, pending.get("days", [])))
        if pending["action"] == "append":
            self._move_in(staging)
            written_days = days
        else:
            staged_df = self.spark.read.schema(self.table.ddl).parquet(staging.uri)
            file_counts = pending.get("files")
            prepare_partitions = (
                self._dated if pending.get("gathered") else self._gathered
            )
            with use_small_splits(self.spark):
                self._overwrite(
                    self._dealt(staged_df, file_counts)
                    if file_counts
                    else prepare_partitions(staged_df)
                )
            written_days = (
                [] if pending["action"] == "compact" else self.days_of(staged_df)
            )
            for day in set(days).difference(written_days):
                empty_writer = self._gathered(staged_df.limit(0)).write.option(
                    "partitionOverwriteMode", "static"
                )
                empty_writer.parquet(
                    _partition_folder(self.folder, day).uri,
                    "overwrite",
                    PARTITION_COLUMN,
                )
        if days or written_days:
            self._commit_days(
                _new_version_stamps(written_days), instead_of=days, pending=None
            )
        else:
            self._commit(pending=None)

    def _read_folders(self, days: set[date], **options: str) -> DataFrame:
        if not days:
            return self.table.empty(self.spark).withColumn(
                PARTITION_COLUMN, self.table.own_day
            )
        reader = self.spark.read.schema(
            f"{self.table.ddl}, {PARTITION_COLUMN} DATE"
        ).options(basePath=self.folder.uri, **options)
        # Cap listing parallelism; by default Spark launches one task per directory.
        with default_setting(
            self.spark,
            _LISTING_PARALLELISM_SETTING,
            self.spark.sparkContext.defaultParallelism,
        ):
            return reader.parquet(
                *(_partition_folder(self.folder, day).uri for day in sorted(days))
            )

    def _rewrite(self, rows: DataFrame, **write_plan: Any) -> None:
        staging = self._new_staging()
        writer = _compressed_writer(self.table.conform(rows)).option(
            "maxRecordsPerFile", ROWS_PER_STAGED_FILE
        )
        writer.mode("append").parquet(staging.uri)
        self._commit(pending={"staging": staging.name, **write_plan})
        self.recover()
        staging.remove()

    def _dated(self, rows: DataFrame) -> DataFrame:
        return self.table.conform(rows).withColumn(PARTITION_COLUMN, self.table.own_day)

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Cluster rows by partition date. The rebalance hint splits skewed dates across multiple tasks."""
        return self._dated(rows).hint("rebalance", PARTITION_COLUMN)

    def _dealt(self, rows: DataFrame, file_counts: Mapping[str, int]) -> DataFrame:
        """Repartition each date's rows evenly across its target file count, with one task per output file."""
        days = lit(list(file_counts)).cast("array<date>")
        counts = list(file_counts.values())
        num_files, end_offset = (
            map_from_arrays(days, lit(values))[col(PARTITION_COLUMN)]
            for values in (counts, [*accumulate(counts)])
        )
        file_id = (end_offset - 1 - monotonically_increasing_id() % num_files).cast(
            "int"
        )
        assigned_df = rows.withColumn(PARTITION_COLUMN, self.table.own_day).withColumn(
            "_file", file_id
        )
        return assigned_df.repartitionById(sum(counts), "_file").drop("_file")

    def _overwrite(self, df: DataFrame) -> list[date]:
        """Overwrite the partitions present in ``df`` and return the written dates that are not yet committed."""
        committed_days = set(self.days())
        uncommitted_files = self._unlisted_files()
        _write_partitions(df, self.folder)
        return [
            day
            for day in _list_partition_dates(self.folder)
            if day not in committed_days
            and (
                day not in uncommitted_files
                or uncommitted_files[day] != _partition_folder(self.folder, day).names()
            )
        ]

    def _move_in(self, staging: Location) -> None:
        """Move staged files into their partitions, skipping any that are already there.

        Object stores rename by copying, so moves run concurrently and an interruption can leave a file in both places.
        """

        def plan_moves(day: date) -> list[tuple[Location, Location]]:
            staged = _partition_folder(staging, day)
            target = _partition_folder(self.folder, day)
            if not target.exists():
                return [(staged, target)]
            return [
                (staged / name, target / name)
                for name in set(staged.names()).difference(target.names())
            ]

        pending_moves = chain.from_iterable(
            run_concurrently(self.spark, plan_moves, _list_partition_dates(staging))
        )
        run_concurrently(
            self.spark, lambda move: Location.move_to(*move), pending_moves
        )

    def _new_staging(self) -> StagingFolder:
        if self._state().get("pending"):
            raise RuntimeError(
                f"A write to {self.folder} is unfinished; call recover() before reading it"
            )
        return StagingFolder(self.folder)

    def _unlisted_files(self) -> dict[date, list[str]]:
        uncommitted_days = set(_list_partition_dates(self.folder)).difference(
            self.days()
        )
        return {
            day: _partition_folder(self.folder, day).names() for day in uncommitted_days
        }

    def _intact_days(self) -> list[date]:
        return sorted(set(_list_partition_dates(self.folder)).intersection(self.days()))

    def _commit_days(
        self,
        stamps: Mapping[date, str | None],
        instead_of: Iterable[date] = (),
        **changes: Any,
    ) -> None:
        """Commit the partitions in ``stamps`` with their optional version stamps, replacing those in ``instead_of``."""
        previous_stamps = self.stamps()
        partitions = {
            day: previous_stamps.get(day)
            for day in set(self.days()).difference(instead_of)
        } | dict(stamps)
        serialized_stamps = {
            str(day): partitions[day] for day in sorted(partitions) if partitions[day]
        }
        self._commit_rows(
            days=sorted(map(str, partitions)), stamps=serialized_stamps, **changes
        )


def _new_version_stamps(days: Iterable[date]) -> dict[date, str]:
    return dict.fromkeys(days, uuid.uuid4().hex[:12])


def _compressed_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer using the session's codec, or zstd by default since every copy and restatement rewrites the data."""
    return rows.write.option(
        "compression", rows.sparkSession.conf.get(_CODEC_SETTING, None) or "zstd"
    )


def _write_partitions(df: DataFrame, parent: Location) -> None:
    spark = df.sparkSession
    writer = _compressed_writer(df).option("partitionOverwriteMode", "dynamic")
    # Per-file overhead dominates for small partitions, so avoid coalescing them into one task.
    # Concurrent writers let a task keep one file open per partition instead of buffering all rows for a sort.
    with default_setting(spark, _MIN_PARTITION_SIZE_SETTING, "1kb"), default_setting(
        spark, _MAX_WRITERS_SETTING, MAX_OPEN_PARTITIONS
    ):
        writer.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(parent.uri)


def _partition_folder(parent: Location, day: date) -> Location:
    return parent / f"{PARTITION_COLUMN}={day.isoformat()}"


def _list_partition_dates(parent: Location) -> list[date]:
    prefix = f"{PARTITION_COLUMN}="
    return [
        date.fromisoformat(name[len(prefix) :])
        for name in parent.names()
        if name.startswith(prefix)
    ]
