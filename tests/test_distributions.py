"""Tests comparing p-value functions with closed forms, textbook values and enumeration."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from waitscope.functions.distributions import (
    exact_rank_p_value,
    normal_p_value,
    student_p_value,
)
from waitscope.sources.tables import create_literal_table


def evaluate(spark, function, cases):
    columns = {f"x{index}": "double" for index in range(len(cases[0]))}
    result_df = create_literal_table(spark, columns, cases).select(
        function(*map(col, columns))
    )
    return [row[0] for row in result_df.collect()]


def test_normal_p_value_matches_erfc(spark):
    z_scores = [0, 0.3, -1.959964, 5, -30]
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
    assert evaluate(spark, normal_p_value, [[z] for z in z_scores]) == pytest.approx(
        expected, rel=1e-12
    )


def test_student_p_value_at_critical_values(spark):
    cases = [(2.228139, 10), (-2.570582, 5), (1.983972, 100), (1.959964, 1e12)]
    assert evaluate(spark, student_p_value, cases) == pytest.approx(
        [0.05] * 4, abs=1e-7
    )


def test_student_p_value_with_one_degree_of_freedom_matches_cauchy(spark):
    t_statistics = [0, 1e-9, 0.5, 1, 40]
    expected = [1 - 2 / math.pi * math.atan(t) for t in t_statistics]
    actual = evaluate(spark, student_p_value, [(t, 1) for t in t_statistics])
    assert actual == pytest.approx(expected, abs=1e-13)


def test_student_p_value_is_continuous_at_normal_approximation_threshold(spark):
    below, above = evaluate(spark, student_p_value, [(2, 1e6), (2, 1e6 + 1)])
    assert below == pytest.approx(above, abs=1e-10)


@pytest.mark.parametrize("freedom", [10_000, 1_000_000, 1_000_002, 4_000_000])
def test_student_p_value_matches_finite_series_for_large_samples(spark, freedom):
    def reference_p_value(t: float) -> float:
        """Compute the p-value in extended precision using Abramowitz and Stegun, 26.7.4."""
        k = np.arange(1, freedom // 2, dtype=np.longdouble)
        radius_squared = np.longdouble(t) ** 2 + freedom
        terms = np.cumprod((2 * k - 1) / (2 * k) * freedom / radius_squared)
        return float(1 - t / np.sqrt(radius_squared) * (1 + terms.sum()))

    t_statistics = [0.1, 0.7, 0.99, 1, 1.5, 1.96, 3, 6]
    actual = evaluate(spark, student_p_value, [(t, freedom) for t in t_statistics])
    assert actual == pytest.approx(
        [reference_p_value(t) for t in t_statistics], rel=0, abs=1e-9
    )


def test_null_statistics_return_null(spark):
    assert evaluate(spark, student_p_value, [(None, 0)]) == [None]
    assert evaluate(spark, normal_p_value, [(None,)]) == [None]
    assert evaluate(spark, exact_rank_p_value, [(50, 60, None)]) == [None]


def test_exact_rank_p_value_matches_enumeration(spark):
    expected = {}
    for m, n in [(1, 1), (1, 9), (2, 30), (3, 17), (4, 20), (5, 6), (8, 9)]:
        counts = Counter(
            sum(ranks) - m * (m - 1) // 2 for ranks in combinations(range(m + n), m)
        )
        for u in range(m * n // 2 + 1):
            expected[m, n, u] = min(
                1, 2 * sum(counts[k] for k in range(u + 1)) / counts.total()
            )
    assert evaluate(spark, exact_rank_p_value, list(expected)) == list(
        expected.values()
    )


def test_exact_rank_p_value_with_very_large_second_sample(spark):
    # In the limit each scaled rank is uniform, and eight sum to at most 1 with probability 1 / 8!.
    [p_value] = evaluate(spark, exact_rank_p_value, [(8, 1e10, 1e10)])
    assert p_value == pytest.approx(2 / math.factorial(8), rel=1e-7)
