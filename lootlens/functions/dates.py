"""Date and ``timestamp_ntz`` arithmetic that is independent of the session time zone."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    datediff,
    expr,
    lit,
    pmod,
    to_date,
    trunc,
    try_add,
    try_multiply,
)

from lootlens.functions.numbers import column, integer_divide

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 1440 * MICROS_PER_MINUTE


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def month_label(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(day, "yyyy-MM")


def days_until(day: Column | str, end_date: date) -> Column:
    """Return the number of days from ``day`` to ``end_date``."""
    return datediff(lit(end_date), day).cast("long")


def start_of_day(day: Column | str) -> Column:
    """Convert a date to a ``timestamp_ntz`` at midnight."""
    return column(day).cast("timestamp_ntz")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return integer_divide(column(end) - column(start), expr("INTERVAL 1 MICROSECOND"))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of minutes from ``start`` to ``end``, rounded toward negative infinity."""
    micros = micros_between(start, end)
    return integer_divide(
        micros - pmod(micros, lit(MICROS_PER_MINUTE)), MICROS_PER_MINUTE
    )


def add_micros(timestamp: Column | str, micros: Column | str) -> Column:
    """Add microseconds to a timestamp."""
    return column(timestamp) + expr("INTERVAL 1 MICROSECOND") * column(micros)


def add_minutes(timestamp: Column | str, minutes: Column | str) -> Column:
    """Add minutes to a timestamp, returning null on overflow."""
    return try_add(timestamp, try_multiply(expr("INTERVAL 1 MINUTE"), minutes))


def ceil_to_minute(timestamp: Column | str) -> Column:
    """Round a timestamp up to a whole minute."""
    midnight_offset = micros_between(timestamp, start_of_day(to_date(timestamp)))
    return add_micros(timestamp, pmod(midnight_offset, lit(MICROS_PER_MINUTE)))


def is_in_dates(col_name: str, dates: Collection[date]) -> Column:
    """Check whether a date column is in ``dates``. Unlike ``isin``, the expression is built in a single JVM call."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(dates))
    return expr(f"`{col_name}` IN ({date_literals})") if dates else lit(False)
