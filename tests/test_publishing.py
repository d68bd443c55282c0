"""Tests for CSV exports, dashboard datasets, and SQL views and reports."""

import csv
from datetime import date
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.building import (
    BIRCH,
    SCAN,
    make_fact,
    make_records,
    make_fact_series,
    make_star,
    to_sorted_tuples,
)
from tests.comparing import assert_same_rows, get_final_plan, run_sql, get_reference_sql
from waitscope import Star
from waitscope.domain import P90
from waitscope.operators import comparison, compliance, scorecards
from waitscope.operators.charts import yearly_averages
from waitscope.operators.insights import generate_insights
from waitscope.publishing import dashboard, reports, sql
from waitscope.queries import catalog

RUN_DATE = date(2025, 3, 4)
SPECIAL_CHARS_NAME = ' Île "d\'Or", \\ North\nSide '


def read_csv(directory: Path) -> list[dict]:
    part_files = sorted(directory.glob("part-*.csv"))
    return [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text("utf-8").splitlines(True))
    ]


def export(star, output_dir, report_type):
    return reports.export_reports(star, str(output_dir), report_type, RUN_DATE)


def test_report_rounds_values_and_preserves_special_characters(spark, tmp_path):
    provinces = make_records("dim_provinces", (1, "A", SPECIAL_CHARS_NAME))
    exports = export(
        make_star(
            spark, make_fact_series([3, 1.1, 1.2], 2021), dim_provinces=provinces
        ),
        tmp_path / "new",
        "all",
    )
    assert read_csv(tmp_path / "new" / "provincial_summary_20250304.csv") == [
        {
            "province_name": SPECIAL_CHARS_NAME,
            "avg_wait_time": "1.2",
            "median_wait_time": "1.2",
            "total_records": "2",
            "procedures_count": "1",
        }
    ]
    [trend] = read_csv(tmp_path / "new" / "trend_analysis_20250304.csv")
    assert list(trend.values())[2:] == ["Decreasing", "-60.00", "0.708", "3", "1.8"]
    assert exports["provincial"].lines.first().province_name == SPECIAL_CHARS_NAME
    assert exports["provincial"].rows.first().avg_wait_time == 1.15


def test_benchmark_report_is_sorted_and_has_headline_metrics(spark, tmp_path):
    facts = [
        make_fact(value, metric="BENCH", **keys)
        for value, keys in [
            (95, {"province_id": BIRCH}),
            (60, {}),
            (90, {"procedure_id": SCAN}),
        ]
    ]
    [result] = export(make_star(spark, facts), tmp_path, "benchmark").values()
    csv_rows = read_csv(tmp_path / result.file_name)
    assert [row["compliance"] for row in csv_rows] == ["90.00", "60.00", "95.00"]
    assert result.headline == {
        "row_count": 3,
        "mean_compliance": 81.7,
        "rows_at_goal": 2,
    }
    assert_same_rows(result.lines, result.rows)


def test_rerun_overwrites_report_only_on_success(spark, tmp_path):
    for wait_time in (1, 2):
        export(make_star(spark, [make_fact(wait_time)]), tmp_path, "provincial")
    star = make_star(spark, [make_fact(3)])
    failing_df = star.facts.withColumn(
        "province_id", raise_error("made up for the test").cast("bigint")
    )
    with pytest.raises(PySparkException):
        export(star.with_facts(failing_df), tmp_path, "provincial")
    [row] = read_csv(tmp_path / "provincial_summary_20250304.csv")
    assert row["avg_wait_time"] == "2.0"


def test_empty_reports_write_no_files(spark, tmp_path):
    summary_df = reports.describe_exports(
        export(make_star(spark), tmp_path / "new", "all")
    )
    assert to_sorted_tuples(summary_df) == [
        (report_type, None, 0, 0) for report_type in sorted(reports.REPORTS)
    ]
    assert not list((tmp_path / "new").iterdir())


def test_rejects_unknown_report_type(spark, tmp_path):
    with pytest.raises(ValueError, match="weekly"):
        export(make_star(spark), tmp_path, "weekly")


def test_publish_overwrites_all_datasets(spark, warehouse):
    dashboard.publish_dashboard(
        warehouse, make_star(spark, [make_fact(5, province_id=BIRCH)])
    )
    star = make_star(spark, make_fact_series([10, 20, 30], 2021))
    dashboard.publish_dashboard(warehouse, star)
    for table, expected_df in dashboard.build_datasets(star).items():
        assert (
            to_sorted_tuples(warehouse.read(table))
            == to_sorted_tuples(expected_df)
            != []
        )


@pytest.fixture(scope="module")
def star(spark, odd_dir):
    star = Star.from_parquet(spark, odd_dir)
    sql.register_reports(star)
    return star


@pytest.mark.parametrize(
    ("call", "operator"),
    [
        (
            "sp_provincial_comparison('Hip Repair')",
            lambda star: comparison.provincial_comparison(star, "Hip Repair", 2023),
        ),
        (
            "sp_provincial_comparison('Tumour Removal', 2022, '90th Percentile')",
            lambda star: comparison.provincial_comparison(
                star, "Tumour Removal", 2022, P90
            ),
        ),
        (
            "sp_regional_comparison('Hip Repair')",
            lambda star: comparison.regional_comparison(star, "Hip Repair", 2023),
        ),
        (
            "sp_benchmark_analysis()",
            lambda star: compliance.benchmark_analysis(star, year=2023),
        ),
        (
            "sp_benchmark_analysis(p_year => 2022, p_province_name => 'NEW')",
            lambda star: compliance.benchmark_analysis(star, "new", 2022),
        ),
        (
            "sp_procedure_statistics('repair')",
            lambda star: scorecards.procedure_statistics(star, "repair", 2023),
        ),
    ],
)
def test_sql_reports_match_dataframe_operators(spark, configure, star, call, operator):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    actual = spark.sql(f"SELECT * FROM {call}").toArrow()
    assert actual.num_rows > 0
    assert_same_rows(actual, operator(star).select(*actual.column_names))


@pytest.mark.parametrize(
    ("view", "query"),
    {
        "v_wait_times_detail": "wait_detail",
        "v_latest_wait_times": "latest_detail",
        "v_provincial_performance": "provincial_performance",
        "v_procedure_performance": "procedure_performance",
        "v_surgery_comparison": "surgery_comparison",
        "v_regional_performance": "regional_performance",
        "v_cancer_surgery_waits": "cancer_surgery_waits",
        "v_data_freshness": "data_freshness",
        "v_missing_data_analysis": "missing_data",
        "v_reference_data_summary": "dimension_summary",
        "mv_wait_time_trends": "rolling_trends",
        "mv_dashboard_summary": "dashboard_summary",
    }.items(),
)
def test_views_match_reference_sql(views, odd_dir, view, query):
    assert_same_rows(
        views.table(view), run_sql(odd_dir, get_reference_sql(catalog()[query]))
    )


@pytest.fixture(scope="module")
def views(spark, odd_dir):
    session = spark.newSession()
    sql.register_views(Star.from_parquet(session, odd_dir))
    return session


def test_filtered_tabs_read_precomputed_tables_and_match_live_queries(
    spark, warehouse, odd_dir
):
    star = Star.from_parquet(spark, odd_dir)
    warehouse.replace(
        dashboard.build_trend_tab(star) | dashboard.build_insight_tab(star)
    )
    waits_df = star.named("P50", years=2023, procedure="Hip Repair")
    [most_common_province] = waits_df.selectExpr("mode(province_name)").first()
    for province, procedure in product(
        [None, most_common_province], [None, "Hip Repair"]
    ):
        insights_df = dashboard.read_insights(warehouse, province, procedure)
        assert_same_rows(insights_df, generate_insights(star, province, procedure))
        trends_df = dashboard.read_trend_lines(
            warehouse, province, procedure, (2019, 2023)
        )
        live_df = star.named(
            "P50", years=(2019, 2023), province=province, procedure=procedure
        )
        assert_same_rows(trends_df, yearly_averages(live_df).select(*trends_df.columns))
        assert trends_df.count()
        assert "fact_wait_times" not in str(
            trends_df.inputFiles() + insights_df.inputFiles()
        )


def test_report_arguments_are_safe_from_sql_injection(spark, star):
    # Synthetic SQL injection attempt.
    payload = "x' OR 1 = 1 --"
    assert spark.sql(
        "SELECT * FROM sp_benchmark_analysis(:name)", args={"name": payload}
    ).isEmpty()


@pytest.mark.parametrize(
    "call",
    [
        "sp_provincial_comparison('Hip Repair', 2021)",
        "sp_wait_time_trends(p_end_year => 2021)",
    ],
)
def test_year_filter_is_pushed_down_to_all_fact_scans(spark, configure, star, call):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan_lines = get_final_plan(spark.sql(f"SELECT * FROM {call}")).splitlines()
    scans = [
        line for line in plan_lines if "FileScan" in line and "fact_wait_times" in line
    ]
    assert scans and all("(data_year,2021)" in scan for scan in scans)
