"""Tests for fact table scan counts, predicate pushdown and aggregation in reports."""

import re

import pytest
from pyspark.sql.functions import col

from tests.comparing import get_final_plan
from waitscope import Star
from waitscope.domain import P50, RECENT_YEARS
from waitscope.functions.measures import min_value_by_rank
from waitscope.operators import comparison, detail, insights, trend_tests, two_sample
from waitscope.publishing import sql
from waitscope.queries import catalog
from waitscope.sources.tables import create_literal_table


def yearly_report(star: Star):
    sql.register_views(star)
    sql.register_reports(star)
    return star.facts.sparkSession.sql("SELECT * FROM sp_wait_time_trends()")


REPORTS = {
    "insights": lambda star: insights.generate_insights(star, procedure="repair"),
    "insights_by_choice": insights.insights_by_choice,
    "outliers": lambda star: insights.find_high_wait_outliers(
        star.named(P50, years=RECENT_YEARS)
    ),
    "by_province": lambda star: insights.generate_insights_by_province(
        star.named(P50, years=RECENT_YEARS)
    ),
    "comparison": comparison.provincial_comparison,
    "answers": lambda star: two_sample.comparison_answers(
        star, star.table("comparison_requests")
    ),
    "trend_answers": trend_tests.trend_answers,
    "sql": yearly_report,
}


@pytest.mark.parametrize("name", REPORTS)
def test_report_scans_fact_table_at_most_twice(spark, odd_dir, name):
    star = Star.from_parquet(spark.newSession(), odd_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert REPORTS[name](
        star.with_facts(star.facts.mapInArrow(count_rows, star.facts.schema))
    ).collect()
    assert 0 < rows_read.value <= 2 * star.facts.count()


@pytest.mark.parametrize(
    "report",
    [
        lambda star: comparison.provincial_comparison(star, "Hip Repair"),
        lambda star: detail.filtered_series(star, procedure="repair"),
    ],
)
def test_procedure_filter_is_pushed_down(spark, configure, odd_dir, report):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan_lines = get_final_plan(report(Star.from_parquet(spark, odd_dir))).splitlines()
    scans = [
        line for line in plan_lines if "FileScan" in line and "fact_wait_times" in line
    ]
    assert scans and all(
        re.search(r"(In|EqualTo)\(procedure_id", scan) for scan in scans
    )


def test_filter_exceeding_pushdown_limit_returns_same_facts(
    spark, odd_dir, monkeypatch
):
    star = Star.from_parquet(spark, odd_dir)
    expected = star.named().filter(col("procedure_name").ilike("%repair%")).count()
    assert star.named(procedure="repair").count() == expected > 0
    assert star.named(procedure="no such procedure").isEmpty()
    monkeypatch.setattr("waitscope.sources.star._PUSHED_IDS", 0)
    assert star.named(procedure="repair").count() == expected


@pytest.mark.parametrize(
    ("query", "column"),
    [
        ("regional_comparison", "metric_id"),
        ("target_compliance", "metric_id"),
        ("target_report", "metric_id"),
        ("national_reconciliation", "metric_id"),
        ("province_scorecard", "metric_id"),
        ("multi_metric_series", "metric_id"),
        ("cancer_surgery_waits", "procedure_id"),
    ],
)
def test_multi_id_filters_are_pushed_down(
    spark, configure, odd_dir, monkeypatch, query, column
):
    configure({"spark.sql.maxMetadataStringLength": 2000})
    monkeypatch.setattr("waitscope.operators.scorecards.materialize", lambda df: df)
    plan_lines = get_final_plan(catalog()[query](spark, odd_dir)).splitlines()
    scans = [
        line for line in plan_lines if "FileScan" in line and "fact_wait_times" in line
    ]
    pushed_filters = (scan.partition("PushedFilters")[2] for scan in scans)
    assert scans and all(
        re.search(rf"(In|EqualTo)\({column}", filters) for filters in pushed_filters
    )


@pytest.mark.parametrize(
    "query", ["linear_trends", "trend_metrics", "trend_summary", "target_compliance"]
)
def test_facts_are_hash_aggregated_before_any_sort(spark, odd_dir, query):
    plan_lines = get_final_plan(catalog()[query](spark, odd_dir)).splitlines()
    [scan_index] = [
        index
        for index, line in enumerate(plan_lines)
        if "FileScan" in line and "data_year" in line
    ]
    operators_after_scan = re.findall(
        r"HashAggregate|SortAggregate|Sort ", "\n".join(plan_lines[scan_index::-1])
    )
    assert operators_after_scan[:2] == ["HashAggregate", "HashAggregate"]


def test_min_value_by_rank_returns_smallest_value_at_lowest_rank(spark):
    max_value = "99999999.99"
    cases = {
        "tie": ([(1, "7.50"), (1, "7.49"), (2, "0.00")], "7.49"),
        "extreme values": ([(1, max_value), (2, f"-{max_value}")], max_value),
        "extreme ranks": ([(2**31 - 1, "1.00"), (-(2**31), "-2.00")], "-2.00"),
        "withheld last": ([(1, None), (1, max_value)], max_value),
        "only withheld": ([(1, None), (2, f"-{max_value}")], None),
        "unranked": ([(None, "1.00"), (5, "3.00")], "3.00"),
        "none ranked": ([(None, "1.00")], None),
    }
    rows = [(name, *row) for name, (case_rows, _) in cases.items() for row in case_rows]
    df = create_literal_table(
        spark, {"name": "string", "rank": "bigint", "value": "string"}, rows
    )
    min_value_expr = min_value_by_rank(
        col("rank"), col("value").cast("decimal(10,2)")
    ).cast("string")
    actual = dict(df.groupBy("name").agg(min_value_expr).collect())
    assert actual == {name: expected for name, (_, expected) in cases.items()}
