"""Validate two-sample tests between provinces against worked examples and brute-force results."""

import math
import random
from collections import Counter
from functools import cache

import numpy as np
import pytest

from tests.building import BIRCH, make_fact, make_records, make_fact_series, make_star
from waitscope import Star
from waitscope.domain import P50
from waitscope.operators import two_sample


def answers(spark, test_fn, sample1, sample2):
    """Run a two-sample test and return the rows for Alder vs. New Birch and the reverse."""
    years = list(range(2008, 2024))
    requests = make_records(
        "comparison_requests",
        (1, "Alder", "New Birch", "Hip Repair", years),
        (2, "New Birch", "Alder", "Hip Repair", years),
    )
    facts = make_fact_series(sample1, 2008) + make_fact_series(
        sample2, 2008, province_id=BIRCH
    )
    star = make_star(spark, facts, comparison_requests=requests)
    return sorted(test_fn(star, star.table("comparison_requests")).collect())


LONGER = [100, 110, 105, 130, 128, 150]
SHORTER = [90, 95, 102, 98, 108, 99]


@pytest.mark.parametrize(
    "test", [two_sample.significance_test, two_sample.compare_provinces]
)
def test_t_test_matches_worked_example(spark, test):
    forward, backward = answers(spark, test, LONGER, SHORTER)
    statistics = (forward.t_statistic, forward.p_value, forward.cohens_d)
    assert statistics == pytest.approx((2.691011, 0.022660, 1.553656), abs=1e-6)
    assert (-backward.t_statistic, backward.p_value, -backward.cohens_d) == statistics
    assert "longer" in forward.interpretation and "large" in forward.interpretation
    assert (
        "New Birch are significantly shorter than in Alder" in backward.interpretation
    )


def test_interpretation_includes_p_value_when_not_significant(spark):
    forward, _ = answers(
        spark, two_sample.significance_test, [1, 2, 2, 3], [2, 3, 4, 5]
    )
    assert (
        "not significant" in forward.interpretation
        and "0.097" in forward.interpretation
    )


def test_zero_variance_samples_return_null_test_results(spark):
    forward, _ = answers(spark, two_sample.compare_provinces, [0.1] * 3, [0.7] * 3)
    assert (
        forward.std1,
        forward.cohens_d,
        forward.p_value,
        forward.effect_size,
    ) == (0, None, None, None)


@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [
        (LONGER, SHORTER, (33, "exact", 0.015152)),
        ([1, 2, 2, 3], [2, 3, 4, 5], (2.5, "asymptotic", 0.136658)),
        ([4, 4], [4, 4, 4], (3, "asymptotic", 1)),
    ],
)
def test_mann_whitney_matches_worked_examples(spark, first, second, expected):
    forward, backward = answers(spark, two_sample.mann_whitney, first, second)
    assert (
        forward.u_statistic,
        forward.method,
        forward.p_value,
    ) == pytest.approx(expected, abs=1e-6)
    assert forward.u_statistic + backward.u_statistic == len(first) * len(second)


@cache
def assignments_up_to(u: int, m: int, n: int) -> int:
    if u < 0 or not m or not n:
        return int(u >= 0)
    return assignments_up_to(u - n, m - 1, n) + assignments_up_to(u, m, n - 1)


def brute_force_p_value(sample1, sample2) -> float:
    m = len(sample1)
    n = len(sample2)
    tie_counts = Counter(sample1 + sample2).values()
    u_statistic = sum((a > b) + (a == b) / 2 for a in sample1 for b in sample2)
    u_min = min(u_statistic, m * n - u_statistic)
    if len(tie_counts) == 1:
        return 1
    if max(tie_counts) == 1 and min(m, n) <= 8:
        return min(1, 2 * assignments_up_to(int(u_min), m, n) / math.comb(m + n, m))
    variance = (
        m
        * n
        / 12
        * (m + n + 1 - sum(t**3 - t for t in tie_counts) / (m + n) / (m + n - 1))
    )
    return min(1, math.erfc((m * n / 2 - u_min - 0.5) / math.sqrt(2 * variance)))


def test_mann_whitney_p_values_match_brute_force(spark, odd_dir):
    star = Star.from_parquet(spark, odd_dir)
    requests_df = star.table("comparison_requests")
    waits = star.named(P50, national=True).collect()

    def get_sample(request, province):
        return [
            float(wait.indicator_result)
            for wait in waits
            if (wait.province_name, wait.procedure_name)
            == (province, request.procedure_name)
            and (not request.data_years or wait.data_year in request.data_years)
        ]

    rows = (
        two_sample.mann_whitney(star, requests_df)
        .join(requests_df, "request_id")
        .collect()
    )
    assert {row.method for row in rows} == {"exact", "asymptotic"}
    for row in rows:
        expected = brute_force_p_value(
            get_sample(row, row.province1), get_sample(row, row.province2)
        )
        assert (row.p_value, row.is_significant) == (
            pytest.approx(expected, abs=1e-12),
            expected < 0.05,
        )


def test_many_year_filters_on_large_province_match_numpy(spark):
    rng = random.Random(3)
    years = range(2014, 2024)
    large_province_facts = [
        make_fact(rng.randint(1, 90), year) for year in years for _ in range(60)
    ]
    small_province_facts = make_fact_series(
        rng.sample(range(100), 9), 2015, province_id=BIRCH
    )
    year_filters = [
        None,
        [],
        [None],
        [2014],
        *(rng.choices(years, k=4) for _ in range(80)),
    ]
    requests = [
        (n, "Alder", "New Birch", "Hip Repair", year_filter)
        for n, year_filter in enumerate(year_filters)
    ]
    star = make_star(
        spark,
        large_province_facts + small_province_facts,
        comparison_requests=make_records("comparison_requests", *requests),
    )
    rows = sorted(
        two_sample.comparison_answers(star, star.table("comparison_requests")).collect()
    )

    for row, year_filter in zip(rows, year_filters, strict=True):
        sample1, sample2 = (
            [
                float(f["indicator_result"])
                for f in facts
                if not year_filter or f["data_year"] in year_filter
            ]
            for facts in (large_province_facts, small_province_facts)
        )
        assert (row.sample_size1, row.sample_size2) == (len(sample1), len(sample2))
        if not sample2:
            assert row.status == "insufficient_data" and set(row[7:]) == {None}
            continue
        actual = (
            row.mean_wait1,
            row.median_wait1,
            row.std1,
            row.median_wait2,
            row.u_p_value,
        )
        expected = (
            np.mean(sample1),
            np.median(sample1),
            np.std(sample1, ddof=1),
            np.median(sample2),
        )
        assert actual == pytest.approx(
            (*expected, brute_force_p_value(sample1, sample2))
        )
        assert "Alder" in row.interpretation and "New Birch" in row.interpretation
