"""Ordering, option and edge-case tests for listings, scorecards, comparisons and compliance."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.building import (
    BIRCH,
    CEDAR,
    NATION,
    REGIONAL,
    SCAN,
    make_fact,
    make_records,
    make_fact_series,
    make_star,
    to_sorted_tuples,
)
from tests.comparing import assert_same_rows
from waitscope import Star
from waitscope.domain import P50, P90
from waitscope.operators import (
    charts,
    comparison,
    compliance,
    detail,
    dimensions,
    scorecards,
)


def make_peer_star(spark, wait_times):
    """Build a star schema with one province per wait time."""
    provinces = make_records(
        "dim_provinces",
        *((i, f"P{i}", f"Province {i}") for i in range(len(wait_times))),
    )
    facts = [
        make_fact(wait_time, province_id=i) for i, wait_time in enumerate(wait_times)
    ]
    return make_star(spark, facts, dim_provinces=provinces)


def column(df, column_name, order_by=None):
    return [
        row[column_name] for row in (df.orderBy(order_by) if order_by else df).collect()
    ]


@pytest.mark.parametrize(
    ("listing", "order"),
    [
        (detail.observations, ["province_name", "procedure_name", "data_year"]),
        (detail.latest_observations, ["province_name", "procedure_name"]),
        (detail.filtered_series, ["province_name", "procedure_name", "data_year"]),
        (dimensions.find_provinces, ["province_name"]),
        (dimensions.find_procedures, ["procedure_name"]),
        (dimensions.find_metrics, ["metric_name"]),
    ],
)
def test_listings_are_sorted_by_code_point(spark, odd_dir, listing, order):
    sort_keys = [
        [row[name] for name in order]
        for row in listing(Star.from_parquet(spark, odd_dir)).collect()
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_dimension_lookup_filters_are_optional(spark):
    star = make_star(spark)
    assert dimensions.find_provinces(star).count() == 4
    assert column(dimensions.find_provinces(star, region="West"), "province_code") == [
        "AL",
        "BI",
    ]
    assert column(
        dimensions.find_procedures(star, is_surgery=False), "procedure_name"
    ) == ["Scan"]


def test_series_filters(spark):
    facts = [
        *make_fact_series([1, 2, 3], metric="P90", province_id=BIRCH),
        make_fact(4, 2019, "P90"),
        make_fact(5, 2019),
    ]
    filtered_df = detail.filtered_series(
        make_star(spark, facts), "BIR", "hip", (2019, 2020), P90
    )
    assert column(filtered_df, "wait_time_value") == [2, 3]


@pytest.mark.parametrize(
    "newest", [make_fact(None, 2024), make_fact(5, 2024, province_id=NATION)]
)
def test_latest_year_is_computed_before_filtering(spark, newest):
    assert detail.latest_observations(
        make_star(spark, [make_fact(1, 2023), newest])
    ).isEmpty()


def test_star_filters_by_reporting_level(spark):
    star = make_star(
        spark,
        [make_fact(10), make_fact(30, reporting_level_id=REGIONAL, region_name="East")],
    )
    assert column(scorecards.provincial_performance(star), "avg_median_wait_time") == [
        20
    ]
    provincial_df = scorecards.provincial_performance(star.at_levels("Provincial"))
    assert column(provincial_df, "avg_median_wait_time") == [10]


def test_star_loads_from_catalog(spark):
    source = make_star(spark, [make_fact(1), make_fact(2, province_id=BIRCH)])
    for name in ("fact_wait_times", "dim_provinces", "dim_procedures", "dim_metrics"):
        source.table(name).createOrReplaceGlobalTempView(name)
    star = Star.from_catalog(spark, "global_temp", national_name="Alder")
    assert column(detail.filtered_series(star), "province_name") == ["New Birch"]


def test_total_volume_is_null_only_if_all_facts_are_null_volumes(spark):
    facts = [
        make_fact(None, metric="VOL"),
        make_fact(None, metric="VOL", province_id=BIRCH),
        make_fact(1, province_id=BIRCH),
    ]
    scorecards_df = scorecards.provincial_performance(make_star(spark, facts))
    assert column(scorecards_df, "total_procedure_volume", "province_code") == [None, 0]


def test_cancer_wait_status_upper_bounds_are_inclusive(spark):
    procedures = make_records(
        "dim_procedures", (1, "T", "Tumour Removal", "Cancer Surgery")
    )
    star = make_star(
        spark, make_fact_series([28, 28.01, 42, 42.01]), dim_procedures=procedures
    )
    statuses = column(
        scorecards.cancer_surgery_waits(star), "performance_status", "data_year"
    )
    assert statuses == [
        "Meeting Target",
        "Close to Target",
        "Close to Target",
        "Above Target",
    ]


def test_procedure_statistics_break_ties_by_name_and_sort_by_wait_descending(spark):
    facts = [
        make_fact(5, province_id=CEDAR),
        make_fact(5, province_id=BIRCH),
        make_fact(9, procedure_id=SCAN),
    ]
    rows = scorecards.procedure_statistics(make_star(spark, facts), year=2023).collect()
    assert [row.procedure_name for row in rows] == ["Scan", "Hip Repair"]
    assert (
        rows[1].best_performing_province
        == rows[1].worst_performing_province
        == "New Birch"
    )


def test_percentile_ranks_round_half_to_even(spark):
    ranks_df = comparison.provincial_comparison(make_peer_star(spark, range(9)))
    assert column(ranks_df, "percentile_rank", "wait_time_days") == [
        100,
        88,
        75,
        62,
        50,
        38,
        25,
        12,
        0,
    ]


def test_single_province_has_zero_rank_and_default_volume(spark):
    [row] = comparison.provincial_comparison(make_peer_star(spark, [7])).collect()
    assert (row.percentile_rank, row.performance_category, row.volume_cases) == (
        0,
        "Good",
        0,
    )


def test_performance_category_thresholds_are_inclusive(spark):
    wait_times = [0.01, 0.03, 0.27, 0.33, 0.39, 0.4, 0.67]
    categories = column(
        comparison.provincial_comparison(make_peer_star(spark, wait_times)),
        "performance_category",
        "wait_time_days",
    )
    assert (
        categories == ["Excellent"] * 3 + ["Good", "Fair"] + ["Needs Improvement"] * 2
    )


def test_differences_from_mean_round_half_away_from_zero(spark):
    comparison_df = comparison.provincial_comparison(make_peer_star(spark, [1, 1.01]))
    assert column(comparison_df, "variance_from_average", "wait_time_days") == [
        Decimal("-0.01"),
        Decimal("0.01"),
    ]


def test_ranking_filters_by_procedure_and_year_and_sorts_by_wait_time(spark):
    facts = [
        make_fact(9),
        make_fact(3, province_id=BIRCH),
        make_fact(1, 2022),
        make_fact(1, procedure_id=SCAN),
    ]
    ranking_df = comparison.comparison_ranking(
        make_star(spark, facts), "Hip Repair", 2023
    )
    assert column(ranking_df, "province") == ["New Birch", "Alder"]


def test_volume_join_does_not_fan_out_or_match_subregions(spark):
    east_region = {"reporting_level_id": REGIONAL, "region_name": "East"}
    facts = [
        make_fact(1),
        make_fact(2, **east_region),
        make_fact(10.5, metric="VOL"),
        make_fact(8, metric="VOL"),
    ]
    comparison_df = comparison.provincial_comparison(make_star(spark, facts))
    assert to_sorted_tuples(comparison_df, "wait_time_days", "volume_cases") == [
        (1, 11),
        (2, 0),
    ]


def test_compliance_category_lower_bounds_are_inclusive(spark):
    star = make_star(
        spark, make_fact_series([90, 89.99, 75, 74.99, 50, 49.99], metric="BENCH")
    )
    categories = column(
        compliance.benchmark_analysis(star), "compliance_category", "data_year"
    )
    assert categories == ["Excellent", "Good", "Good", "Fair", "Fair", "Poor"]
    assert column(
        compliance.benchmark_analysis(star, "ALD", 2020), "improvement_needed"
    ) == [15]
    assert compliance.benchmark_summary(star, "birch").isEmpty()


def test_null_latest_wait_scores_zero_and_volume_sums_all_years(spark):
    facts = [
        *make_fact_series([50, None]),
        *make_fact_series([3, 4], metric="VOL"),
        make_fact(100, province_id=NATION),
    ]
    scores_df = compliance.target_compliance(
        make_star(spark, [*facts, make_fact(1, procedure_id=SCAN)])
    )
    columns = ("province_name", "benchmark_compliance", "compliance_category", "volume")
    assert to_sorted_tuples(scores_df, *columns) == [
        ("Alder", 0, "Poor", 7),
        ("Nationwide", 90, "Excellent", 0),
    ]


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    waits_df = make_peer_star(spark, [4.99, 20, 25, 30, 45]).named(P50)
    assert to_sorted_tuples(charts.wait_distribution(waits_df)) == [
        ("Hip Repair", 5, 20, 25, 30, 20, 45, 1)
    ]


def test_unpivoted_wide_heatmap_matches_long_format(spark, odd_dir):
    waits_df = Star.from_parquet(spark, odd_dir).named(P50)
    wide_df = charts.heatmap_wide(waits_df)
    assert wide_df.columns[1:] == sorted(wide_df.columns[1:])
    unpivoted_df = wide_df.unpivot(
        col("province_name"), None, "procedure_name", "avg_wait"
    )
    assert_same_rows(
        unpivoted_df, charts.heatmap_matrix(waits_df).drop("column_position")
    )
