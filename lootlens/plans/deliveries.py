"""The manifest of deliveries ingested into a stored log. A delivery is one log's rows for one ``load_date``.

Deliveries can arrive late or out of order, so the manifest lists all of them, not just the latest. They can also arrive
in parts, so it stores a fingerprint of each (``marks``), and a delivery whose fingerprint changes is reprocessed.
"""

import hashlib
import re
from collections.abc import Collection, Iterable, Mapping
from datetime import date
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    lit,
    map_from_arrays,
    try_element_at,
)

from lootlens.functions.dates import is_in_dates
from lootlens.operators.frames import union_by_name
from lootlens.sources.day_log import DayLog

_DELIVERY_MANIFEST = "deliveries"
_DELIVERY_MARKERS = "delivery_marks"
_DELIVERY_PARTITION_PATTERN = re.compile(r"/load_date=(\d{4}-\d\d-\d\d)/")


class Backlog(NamedTuple):
    """Pending deliveries with their event dates and rows, plus the fingerprints of the source deliveries."""

    deliveries: list[date]
    days: list[date]
    rows: DataFrame
    marks: Mapping[date, str]


def has_manifest(log: DayLog) -> bool:
    """Return whether a refresh has finished loading the log. Without a manifest, the log may be partially loaded."""
    return log.note(_DELIVERY_MANIFEST) is not None


def get_applied_deliveries(log: DayLog) -> list[date]:
    """Return the deliveries recorded in the manifest. More parts may have arrived since they were ingested."""
    return sorted(map(date.fromisoformat, log.note(_DELIVERY_MANIFEST) or {}))


def record_deliveries(
    log: DayLog,
    deliveries: Iterable[date],
    run_date: date | None = None,
    marks: Mapping[date, str] | None = None,
) -> None:
    """Record deliveries as applied on ``run_date``, or by a backfill if None. Those without a fingerprint are final."""
    new_entries = dict.fromkeys(map(str, deliveries), run_date and str(run_date))
    if new_entries or not has_manifest(log):
        fingerprints = {
            str(delivery): fingerprint
            for delivery, fingerprint in (marks or {}).items()
            if str(delivery) in new_entries
        }
        metadata = {
            _DELIVERY_MANIFEST: (log.note(_DELIVERY_MANIFEST) or {}) | new_entries,
            _DELIVERY_MARKERS: (log.note(_DELIVERY_MARKERS) or {}) | fingerprints,
        }
        log.set_notes(
            **{
                name: dict(sorted(entries.items()))
                for name, entries in metadata.items()
            }
        )


def delivery_marks(source_df: DataFrame) -> dict[date, str]:
    """Return a fingerprint for each delivery that changes when another part arrives.

    If the source is partitioned by ``load_date``, it is a hash of the partition's file names, so no files are opened.
    Otherwise it is the row count, which requires scanning the ``load_date`` column.
    """
    matches = [
        _DELIVERY_PARTITION_PATTERN.search(path) for path in source_df.inputFiles()
    ]
    if not matches or not all(matches):
        return {
            delivery: f"{row_count} rows"
            for delivery, row_count in source_df.groupBy("load_date")
            .count()
            .dropna()
            .collect()
        }
    files = sorted(
        (date.fromisoformat(match[1]), match.string[match.end() :]) for match in matches
    )
    return {
        delivery: hashlib.sha256(
            "\n".join(name for _, name in entries).encode()
        ).hexdigest()[:16]
        for delivery, entries in groupby(files, key=lambda entry: entry[0])
    }


def find_backlog(log: DayLog, source_df: DataFrame) -> Backlog:
    """Find all deliveries in ``source_df`` that are missing from the manifest or have changed, regardless of age."""
    fingerprints = delivery_marks(source_df)
    stored_fingerprints = log.note(_DELIVERY_MARKERS) or {}
    changed = {
        delivery
        for delivery, fingerprint in fingerprints.items()
        if stored_fingerprints.get(str(delivery), fingerprint) != fingerprint
    }
    pending_df = source_df.filter(
        _not_in_deliveries(
            [
                delivery
                for delivery in get_applied_deliveries(log)
                if delivery not in changed
            ]
        )
    )
    deliveries, days = pending_df.agg(
        collect_set("load_date"), collect_set(log.table.own_day)
    ).first()
    return Backlog(
        sorted(deliveries),
        sorted(days),
        source_df.filter(is_in_dates("load_date", deliveries)),
        fingerprints,
    )


def find_deliveries_outside_days(
    log: DayLog, source_df: DataFrame, days: Collection[date]
) -> list[date]:
    """Return pending deliveries with no rows on ``days``. A backfill that skips those days loads them in full."""
    pending_df = source_df.filter(
        _not_in_deliveries(get_applied_deliveries(log))
    ).withColumn("own_day", log.table.own_day)
    deliveries = pending_df.groupBy("load_date").agg(
        bool_or(is_in_dates("own_day", days)).alias("skipped")
    )
    return [
        load_date for load_date, skipped in deliveries.dropna().collect() if not skipped
    ]


def infer_applied_deliveries(log: DayLog, source_df: DataFrame) -> list[date]:
    """Return deliveries with at least as many stored rows as source rows, for recovering a lost manifest."""
    signed_dfs = (
        source_df.withColumn("sign", lit(1)),
        log.read().withColumn("sign", lit(-1)),
    )
    count_diffs = (
        union_by_name(*(df.select("load_date", "sign") for df in signed_dfs))
        .groupBy("load_date")
        .sum("sign")
    )
    return [
        delivery
        for delivery, missing_count in count_diffs.dropna().collect()
        if missing_count <= 0
    ]


def applied_run_date(log: DayLog) -> Column:
    """Return the date of the last nightly run that ingested each row's delivery, or null if it was only backfilled."""
    nightly_runs = {
        delivery: run_date
        for delivery, run_date in (log.note(_DELIVERY_MANIFEST) or {}).items()
        if run_date
    }
    deliveries, run_dates = (
        lit(list(dates)).cast("array<date>")
        for dates in (nightly_runs, nightly_runs.values())
    )
    return try_element_at(map_from_arrays(deliveries, run_dates), col("load_date"))


def _not_in_deliveries(deliveries: list[date]) -> Column:
    """Build a filter excluding ``deliveries``. The longest consecutive run uses a range for Parquet data skipping."""
    if not deliveries:
        return lit(True)
    consecutive_runs = groupby(
        enumerate(deliveries), key=lambda entry: entry[1].toordinal() - entry[0]
    )
    longest_run = max(
        ([day for _, day in entries] for _, entries in consecutive_runs), key=len
    )
    return ~col("load_date").between(longest_run[0], longest_run[-1]) & ~is_in_dates(
        "load_date", set(deliveries).difference(longest_run)
    )
