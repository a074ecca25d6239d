"""Ordinary least squares for a small number of terms, computed from one aggregated Gram matrix.

Rows are reduced to sums of pairwise column products. These are accumulated as integers and solved with exact
fractions, so neither partitioning nor floating-point cancellation can change a coefficient or hide a collinear term.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations_with_replacement
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rint

INTERCEPT = "intercept"
ESTIMATE_SCHEMA = "term STRING, row_count BIGINT, coefficient DOUBLE, std_error DOUBLE, t_statistic DOUBLE"

# Values are quantised to multiples of 2**-38, so a 38-digit sum can hold 10**12 rows with values up to 36.
_QUANTIZATION_STEPS = 2**38
# A mean squared residual below this threshold is quantisation noise and is treated as zero.
_COLLINEARITY_TOLERANCE = Fraction(1, 10**18)

Matrix = dict[tuple[str, str], Fraction]


class Estimate(NamedTuple):
    """A term's coefficient with its classical standard error. Undefined statistics are None."""

    term: str
    row_count: int
    coefficient: float
    std_error: float | None
    t_statistic: float | None


def fit_least_squares(
    df: DataFrame, terms: Sequence[str], label_col: str, weight_col: str
) -> list[Estimate]:
    """Regress ``label_col`` on an intercept and ``terms``, dropping any term that is collinear with earlier ones.

    ``weight_col`` holds frequency weights. Values must be non-null and of log-scale magnitude.
    """
    matrix = gram_matrix(
        df.withColumn(INTERCEPT, lit(1)), [INTERCEPT, *terms, label_col], weight_col
    )
    n_obs = int(matrix[INTERCEPT, INTERCEPT])
    fitted_terms = []
    for term in (INTERCEPT, *terms):
        if matrix[term, term] > n_obs * _COLLINEARITY_TOLERANCE:
            matrix = _sweep(matrix, term)
            fitted_terms.append(term)
    rss = (
        matrix[label_col, label_col]
        if matrix[label_col, label_col] > n_obs * _COLLINEARITY_TOLERANCE
        else 0
    )

    def build_estimate(term: str) -> Estimate:
        coefficient = float(matrix[term, label_col])
        degrees_of_freedom = n_obs - len(fitted_terms)
        std_error = (
            math.sqrt(-matrix[term, term] * rss / degrees_of_freedom)
            if degrees_of_freedom
            else None
        )
        return Estimate(
            term,
            n_obs,
            coefficient,
            std_error,
            coefficient / std_error if std_error else None,
        )

    return list(map(build_estimate, fitted_terms))


def gram_matrix(df: DataFrame, columns: Sequence[str], weight_col: str) -> Matrix:
    """Compute the sum of products for each pair of ``columns``, weighted by ``weight_col``."""
    quantized = {
        name: rint(col(name).cast("double") * _QUANTIZATION_STEPS)
        .cast("long")
        .cast("decimal(18,0)")
        for name in columns
    }
    pairs = list(combinations_with_replacement(columns, 2))
    sums = (
        df.withColumns(quantized)
        .agg(*(F.sum(col(a) * col(b) * col(weight_col)) for a, b in pairs))
        .first()
    )
    upper_triangle = {
        pair: Fraction(int(value or 0), _QUANTIZATION_STEPS**2)
        for pair, value in zip(pairs, sums)
    }
    return upper_triangle | {(b, a): value for (a, b), value in upper_triangle.items()}


def _sweep(matrix: Matrix, term: str) -> Matrix:
    """Apply the sweep operator (Goodnight, 1979) to add ``term`` to the model.

    In the result, the block of swept terms is the negative inverse of their Gram matrix, entries between swept and
    unswept columns are coefficients, and the rest are sums of residual cross-products.
    """
    pivot = matrix[term, term]

    def sweep_entry(a: str, b: str) -> Fraction:
        if term not in (a, b):
            return matrix[a, b] - matrix[a, term] * matrix[term, b] / pivot
        return (-1 if a == b else matrix[a, b]) / pivot

    return {pair: sweep_entry(*pair) for pair in matrix}
