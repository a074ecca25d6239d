"""Shared DuckDB SQL fragments. All dates are hardcoded to the default period."""


def to_decimal(column: str) -> str:
    """Return SQL that casts a double column to DECIMAL(24, 4)."""
    return f"CAST({column} AS DECIMAL(24, 4))"


def rounded_ratio(numerator: str, denominator: str, places: int) -> str:
    """Return SQL for decimal / count, rounded half away from zero in integer arithmetic (null if the count is 0)."""
    dividend = f"CAST(({numerator}) * 10000 AS HUGEINT)"
    divisor = f"nullif(({denominator}) * 10000::HUGEINT, 0)"
    scaled_ratio = f"sign({dividend}) * ((2 * abs({dividend}) * {10**places} + {divisor}) // (2 * {divisor}))"
    return f"(CAST({scaled_ratio} AS DOUBLE) / {10**places})"


def label(column: str) -> str:
    """Return SQL that trims and lowercases a label, defaulting to 'unknown' if it is null or empty."""
    return f"coalesce(nullif(lower(trim({column}, ' ')), ''), 'unknown')"


def count_if(condition: str) -> str:
    """Return SQL that counts the rows matching a condition (0 if none match)."""
    return f"count(*) FILTER (WHERE {condition})"


AMOUNT = to_decimal("purchase_amount")
RANGE_START = "DATE '2026-01-28'"
LAST_DAY = "DATE '2026-04-27'"
CHURN_DAY = "DATE '2026-04-14'"

CALENDAR = f"""(
    SELECT CAST(day AS DATE) AS metric_date
    FROM generate_series(DATE '2025-07-01', {LAST_DAY}, INTERVAL 1 DAY) AS days(day)
)"""
