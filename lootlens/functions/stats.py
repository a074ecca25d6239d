"""Test statistics and their tail probabilities, as expressions that stay in the query plan.

Formula numbers are those of Abramowitz and Stegun, *Handbook of Mathematical Functions*.
"""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    atan,
    exp,
    greatest,
    least,
    lit,
    log1p,
    sequence,
    sqrt,
    tan,
    transform,
    try_divide,
    when,
    zip_with,
)

# With this many terms both expansions of erfc reach double precision on their side of the switch.
_ERFC_TERMS = 80
_ERFC_SWITCH = 2.0
# Gauss-Legendre nodes for Student's t, and the standard deviations after which its density is below rounding.
_T_NODES = 48
_T_INTEGRATION_LIMIT = 10


def yates_chi_square(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Chi-square of the table ``[[a, b], [c, d]]`` with Yates' continuity correction.

    It is null if a row or column is empty, or a cell is negative.
    """
    a, b, c, d = (cell.cast("double") for cell in (a, b, c, d))
    size = a + b + c + d
    excess = greatest(F.abs(a * d - b * c) - size / 2, lit(0.0))
    margins = (a + b) * (c + d) * (a + c) * (b + d)
    return when(least(a, b, c, d) >= 0, try_divide(size * F.pow(excess, 2), margins))


def chi_square_p_value(statistic: Column) -> Column:
    """The upper tail of chi-square with one degree of freedom."""
    return erfc(sqrt(statistic / 2))


def erfc(x: Column) -> Column:
    """The complementary error function of ``x >= 0``: series 7.1.6, then continued fraction 7.1.14."""
    inside_out = sequence(lit(_ERFC_TERMS), lit(1))
    series = aggregate(
        inside_out, lit(1.0), lambda rest, n: 1 + rest * x * x / (n + 0.5)
    )
    fraction = aggregate(inside_out, x, lambda rest, n: x + n / 2 / rest)
    bell = exp(-x * x) / math.sqrt(math.pi)
    return when(x < _ERFC_SWITCH, 1 - 2 * x * bell * series).otherwise(bell / fraction)


def student_t_p_value(t: Column, degrees: Column) -> Column:
    """The two-sided tail of Student's t, by one formula for any degrees of freedom.

    The angle ``atan(t / sqrt(degrees))`` has a density in proportion to its cosine to the power ``degrees - 1``.
    """
    nodes, weights = (
        lit(values.tolist()) for values in np.polynomial.legendre.leggauss(_T_NODES)
    )

    def area_beyond(angle: Column) -> Column:
        half = (
            least(
                math.pi / 2 - angle,
                try_divide(lit(_T_INTEGRATION_LIMIT), sqrt(degrees)),
            )
            / 2
        )
        heights = transform(
            nodes,
            lambda x: exp((1 - degrees) / 2 * log1p(tan(angle + half * (1 + x)) ** 2)),
        )
        return half * aggregate(
            zip_with(heights, weights, lambda y, w: y * w), lit(0.0), lambda a, b: a + b
        )

    return area_beyond(atan(try_divide(F.abs(t), sqrt(degrees)))) / area_beyond(
        lit(0.0)
    )
