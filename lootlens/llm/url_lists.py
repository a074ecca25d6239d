"""Judging each crawled URL by the block and allow lists as they stood when it was fetched.

A list is a log of dated entries: ``list_name``, ``pattern``, ``action`` and ``effective_at``. A pattern is a domain,
which covers its subdomains, and optionally a path, which covers whole segments below it. The action is ``block``,
``allow`` or ``remove``. Everything here is built-in functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_position,
    array_remove,
    btrim,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    element_at,
    explode,
    greatest,
    lead,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    replace,
    rtrim,
    sequence,
    sha2,
    shiftright,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    trim,
    try_url_decode,
    unhex,
    unix_micros,
    when,
)

from lootlens.operators.frames import broadcast_if_small
from lootlens.runtime import checkpointed

# From weakest to strongest, for entries that tie.
ACTIONS = ["remove", "allow", "block"]

_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
_IP_ADDRESS_PATTERN = r"^(\[.*|[0-9.]+)$"
# Times are microseconds. Periods of 2 ** 40 of them are about 13 days.
_MAX_TIMESTAMP_BITS = 60
_PERIOD_BITS = 40
_BITS_PER_SCALE = 4


def url_host(url: Column | str) -> Column:
    """The host in lower case, without user, port and final dot; null if there is none."""
    return nullif(
        btrim(lower(regexp_extract(url, _URL_PATTERN, 1)), lit("*.")), lit("")
    )


def url_segments(url: Column | str) -> Column:
    """The path's non-empty segments, percent-decoded where possible, with '.' and '..' resolved. Their case counts."""

    def follow(above: Column, segment: Column) -> Column:
        parent = F.slice(above, 1, greatest(size(above) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(above, segment))

    path = rtrim(regexp_extract(url, _URL_PATTERN, 2))
    decoded = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
    segments = array_remove(array_remove(split(decoded, "/"), ""), ".")
    resolved = aggregate(segments, array().cast("array<string>"), follow)
    return when(array_contains(segments, ".."), resolved).otherwise(segments)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Each block or allow entry with its normalised ``rule``, ``valid_from`` and exclusive ``valid_to`` (null: open).

    An entry lasts until the next one for the same rule in the same list. Of simultaneous ones the strongest counts.
    Entries without a host, a time or a known action are ignored. Histories are ordered period by period, so one
    rule may have any number of entries.
    """
    rule = ["list_name", "rule"]
    changes = checkpointed(
        entries.select(
            coalesce("list_name", lit("")).alias("list_name"),
            _build_rule(url_host("pattern"), url_segments("pattern")).alias("rule"),
            col("effective_at").cast("timestamp").alias("valid_from"),
            array_position(lit(ACTIONS), lower(trim("action")))
            .cast("int")
            .alias("strength"),
        )
        .dropna()
        .filter(col("strength") > 0)
        .groupBy(*rule, "valid_from")
        .agg(element_at(lit(ACTIONS), F.max("strength")).alias("action"))
        .withColumn("period", shiftright(unix_micros("valid_from"), _PERIOD_BITS))
    )
    next_period = lead(F.min("valid_from")).over(
        Window.partitionBy(*rule).orderBy("period")
    )
    in_period = lead("valid_from").over(
        Window.partitionBy(*rule, "period").orderBy("valid_from")
    )
    return (
        changes.join(
            changes.groupBy(*rule, "period").agg(next_period.alias("next_period")),
            [*rule, "period"],
        )
        .select(
            *rule,
            "action",
            "valid_from",
            coalesce(in_period, "next_period").alias("valid_to"),
        )
        .filter(col("action") != "remove")
    )


def apply_url_rules(
    captures: DataFrame, entries: DataFrame, key: str = "page_id"
) -> DataFrame:
    """``key``, ``url`` and ``fetched_at`` of every capture, whether it is ``kept``, and the entry that decides it.

    Among the entries valid at the fetch, the longest domain wins, then the longest path, then a block, then the last
    list by name. A capture that none covers is kept, as is one without a host. One without a time is judged by the
    entries that are still open. Repeated rows stay repeated; other columns are ignored.

    The as-of join is an equi-join on rule and time cell. Each interval lies in at most three cells of its own scale,
    and a cell holds few intervals of one list, however long the rule's history is. A capture is tried only at the
    depths that are listed for its domains, and those tries travel as digests, so a long URL is not copied for each.
    """
    intervals = checkpointed(
        _with_time_buckets(build_validity_intervals(entries)).withColumn(
            "rule_key", _digest("rule")
        )
    )
    fetches = checkpointed(
        captures.select(
            key, "url", "fetched_at", _to_micros("fetched_at").alias("moment")
        )
    )
    fetches = fetches.withColumn("url_key", _digest("url"))

    scales = broadcast_if_small(intervals.select("rule_key", "scale").distinct())
    covering = (
        _get_candidate_rule_keys(fetches, intervals)
        .join(scales, "rule_key")
        .withColumn("cell", _time_bucket(col("moment")))
        .join(broadcast_if_small(intervals), ["rule_key", "scale", "cell"])
        .filter(col("moment").between(col("first"), col("last")))
    )
    decision = ["action", "list_name", "rule", "valid_from", "valid_to"]
    strongest = F.max(
        struct(length(_extract_domain("rule")), length("rule"), *decision)
    )
    verdicts = covering.groupBy("url_key", "moment").agg(strongest.alias("entry"))
    return fetches.join(verdicts, ["url_key", "moment"], "left").select(
        key,
        "url",
        "fetched_at",
        (~col("entry.action").eqNullSafe("block")).alias("kept"),
        *(col("entry")[name].alias(name) for name in decision),
    )


def _with_time_buckets(intervals: DataFrame) -> DataFrame:
    """Add each interval's ``first`` and ``last`` moment, the ``scale`` at which it fits a cell, and its cells."""
    bits = length(F.bin(col("last") - col("first")))
    scale = least(
        ceil(bits / _BITS_PER_SCALE) * _BITS_PER_SCALE, lit(_MAX_TIMESTAMP_BITS)
    ).cast("int")
    last = _to_micros("valid_to") - col("valid_to").isNotNull().cast("int")
    return (
        intervals.withColumns({"first": _to_micros("valid_from"), "last": last})
        .withColumn("scale", scale)
        .withColumn(
            "cell",
            explode(sequence(_time_bucket(col("first")), _time_bucket(col("last")))),
        )
    )


def _get_candidate_rule_keys(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """For each fetch, the ``rule_key`` of each listed domain of its host with its path cut at each listed depth."""
    shapes = intervals.select(
        _extract_domain("rule").alias("domain"),
        regexp_count("rule", lit("/")).alias("depth"),
    )
    shapes = broadcast_if_small(shapes.distinct())
    (label_counts,) = shapes.agg(collect_set(size(split("domain", r"\.")))).first()
    host = col("host")
    counts = lit(label_counts).cast("array<int>")
    suffixes = array_distinct(
        transform(
            counts, lambda n: call_function("substring_index", host, lit("."), -n)
        )
    )
    rule = _build_rule(col("domain"), F.slice("segments", 1, col("depth")))
    return (
        fetches.select(
            "url_key",
            "moment",
            url_host("url").alias("host"),
            url_segments("url").alias("segments"),
        )
        .withColumn(
            "domain",
            explode(
                when(host.rlike(_IP_ADDRESS_PATTERN), array(host)).otherwise(suffixes)
            ),
        )
        .join(shapes, "domain")
        .filter(col("depth") <= size("segments"))
        .select("url_key", "moment", _digest(rule).alias("rule_key"))
    )


def _digest(text: Column | str) -> Column:
    return substring(unhex(sha2(text, 256)), 1, 16)


def _build_rule(domain: Column, segments: Column) -> Column:
    return when(domain.isNotNull(), concat_ws("/", domain, segments))


def _extract_domain(rule: str) -> Column:
    return substring_index(rule, "/", 1)


def _to_micros(time: str) -> Column:
    """A time in microseconds, where null lies after all others."""
    return coalesce(
        unix_micros(col(time).cast("timestamp")), lit(2**_MAX_TIMESTAMP_BITS - 1)
    )


def _time_bucket(moment: Column) -> Column:
    return call_function("shiftright", moment, col("scale"))
