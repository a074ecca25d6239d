import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from lootlens.functions.dates import add_minutes, minutes_between
from lootlens.functions.numbers import (
    from_minor_units,
    rounded_ratio,
    to_minor_units,
    total,
)
from lootlens.functions.stats import erfc, student_t_p_value, yates_chi_square
from lootlens.functions.text import parse_id_list, normalize_segment_label
from tests.rows import instant, make_df_from_ddl


def evaluate(spark, ddl, rows, expression):
    return [
        value
        for (value,) in make_df_from_ddl(spark, ddl, rows).select(expression).collect()
    ]


def test_sums_of_amounts_are_exact(spark):
    assert evaluate(
        spark,
        "x DOUBLE",
        [(0.1,), (0.2,), (None,)],
        from_minor_units(total(to_minor_units("x"))),
    ) == [0.3]


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    cases = {
        (1005, 1000): 1.01,
        (-1005, 1000): -1.01,
        (1004999, 10**6): 1.0,
        (1, 8): 0.13,
        (1, 0): None,
    }
    assert evaluate(
        spark, "n BIGINT, d BIGINT", cases, rounded_ratio("n", "d", 2)
    ) == list(cases.values())


def test_minutes_between_rounds_down_and_ignores_dst(spark):
    start = instant("2026-03-08 01:30")
    ends = {
        "2026-03-08 03:30": 120,
        "2026-03-08 01:30:59": 0,
        "2026-03-08 01:29:59.999999": -1,
    }
    rows = [(start, instant(end)) for end in ends]
    assert evaluate(
        spark, "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ", rows, minutes_between("a", "b")
    ) == [120, 0, -1]


def test_add_minutes_returns_null_on_overflow(spark):
    rows = [(instant("2026-03-08 01:30"), minutes) for minutes in (45, 2**62)]
    assert evaluate(
        spark, "a TIMESTAMP_NTZ, n BIGINT", rows, add_minutes("a", "n")
    ) == [
        instant("2026-03-08 02:15"),
        None,
    ]


def test_normalizes_labels_and_parses_id_lists(spark):
    labels = [(" KR ",), (" ",), (None,)]
    assert evaluate(spark, "s STRING", labels, normalize_segment_label("s")) == [
        "kr",
        "unknown",
        "unknown",
    ]
    id_lists = [(" 7 ,?,,08,1 2,9\n",), ("",)]
    assert evaluate(spark, "s STRING", id_lists, parse_id_list("s")) == [[7, 8], []]


def test_erfc_matches_standard_library(spark):
    points = [0.0, 1e-9, 0.3, 1.0, 1.999, 2.0, 2.5, 6.0, 20.0, 1000.0]
    values = evaluate(spark, "x DOUBLE", [(x,) for x in points], erfc(col("x")))
    assert values == pytest.approx([math.erfc(x) for x in points], rel=1e-12, abs=0)


def test_student_t_p_value_matches_numerical_integration(spark):
    def two_sided_p_value(t, dof):
        nodes, weights = np.polynomial.legendre.leggauss(200)
        scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
            dof * math.pi
        )
        return 1 - abs(t) * weights @ (
            scale * (1 + (t * nodes) ** 2 / dof) ** (-(dof + 1) / 2)
        )

    cases = [
        (t, dof)
        for t in (0.0, -0.7, 2.1, 9.0)
        for dof in (1, 2, 3, 4, 5, 30, 499, 100_000, 100_001)
    ]
    values = evaluate(
        spark, "t DOUBLE, v BIGINT", cases, student_t_p_value(col("t"), col("v"))
    )
    assert values == pytest.approx(
        [two_sided_p_value(*case) for case in cases], abs=1e-9
    )


def test_student_t_p_value_handles_very_large_degrees_of_freedom(spark):
    (value,) = evaluate(
        spark,
        "t DOUBLE, v BIGINT",
        [(1.96, 10**13)],
        student_t_p_value(col("t"), col("v")),
    )
    assert value == pytest.approx(math.erfc(1.96 / math.sqrt(2)))


def test_yates_correction_and_degenerate_tables(spark):
    cases = {
        (30, 170, 50, 150): 5.640625,
        (10, 10, 10, 11): 0.0,
        (0, 5, 0, 5): None,
        (3, -1, 2, 2): None,
    }
    statistic = yates_chi_square(*map(col, "abcd"))
    assert evaluate(
        spark, "a BIGINT, b BIGINT, c BIGINT, d BIGINT", cases, statistic
    ) == list(cases.values())
