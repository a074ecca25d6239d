"""Normalization of free-form labels and parsing of id lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    trim,
    when,
)

UNKNOWN = "unknown"

# Up to 18 digits always fit a BIGINT.
_LIST_ENTRY = " *([0-9]{1,18}) *"


def trimmed_or_null(label: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(label), lit(""))


def normalize_segment_label(label: Column | str) -> Column:
    """Trim and lowercase a label for use as a grouping key. Null and empty labels become 'unknown'."""
    return coalesce(lower(trimmed_or_null(label)), lit(UNKNOWN))


def parse_id(entry: Column) -> Column:
    """Parse one entry of a comma-separated id list as an integer, returning null if it is invalid."""
    return when(entry.rlike(rf"\A{_LIST_ENTRY}\z"), entry.try_cast("long"))


def parse_id_list(id_list: Column | str) -> Column:
    """Parse a comma-separated id list into an integer array, skipping invalid entries."""
    return regexp_extract_all(id_list, lit(rf"(?:\A|,){_LIST_ENTRY}(?=,|\z)")).cast(
        "array<bigint>"
    )
