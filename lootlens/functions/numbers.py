"""Exact sums and ratios.

Decimal amounts arrive as doubles. They are summed as integer minor units, such as cents,
so totals do not depend on row order or partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, rint, try_divide

CENTS = 100
_INTEGER_DECIMAL_TYPE = "decimal(20,0)"


def column(value: Column | str) -> Column:
    """Return a ``Column`` for a column or column name."""
    return col(value) if isinstance(value, str) else value


def to_minor_units(amount: Column | str, scale_factor: int = CENTS) -> Column:
    """Convert an amount to integer minor units, cents by default."""
    return rint(column(amount) * scale_factor).cast("long")


def from_minor_units(minor_units: Column | str, scale_factor: int = CENTS) -> Column:
    """Convert minor units back to an amount. Inverse of :func:`to_minor_units`."""
    return column(minor_units) / scale_factor


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return zero_if_null(F.sum(value))


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, decimal_places: int
) -> Column:
    """Divide two integers, rounding half away from zero. Return null if the denominator is zero.

    Uses decimal arithmetic because a double cannot distinguish an exact half from a value just below it.
    """
    quotient = try_divide(
        column(numerator).cast(_INTEGER_DECIMAL_TYPE),
        column(denominator).cast(_INTEGER_DECIMAL_TYPE),
    )
    return F.round(quotient, decimal_places).cast("double")


def integer_divide(numerator: Column | str, denominator: Column | int) -> Column:
    """Divide two integers, truncating toward zero."""
    return call_function("div", column(numerator), lit(denominator))
