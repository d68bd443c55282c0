"""Views and parameterized reports for SQL users.

The reports are SQL table functions, so they support positional, named and default arguments, and
arguments are always bound as values. Most select from an unfiltered view of the corresponding
operator; Spark inlines the call and pushes its predicates down to the scans.
"""

from pyspark.sql import DataFrame

from waitscope.domain import COVERED_YEARS, REPORT_YEAR, SERIES_KEY, VALUE_COLUMN
from waitscope.operators import (
    changes,
    comparison,
    compliance,
    detail,
    dimensions,
    quality,
    scorecards,
)
from waitscope.sources.star import Star
from waitscope.warehouse import Warehouse
from waitscope.warehouse.tables import STAR_TABLES, SUMMARY, TRENDS

VIEWS = {
    "v_wait_times_detail": detail.wait_detail,
    "v_latest_wait_times": detail.latest_detail,
    "v_provincial_performance": scorecards.provincial_performance,
    "v_procedure_performance": scorecards.procedure_performance,
    "v_surgery_comparison": scorecards.surgery_comparison,
    "v_regional_performance": scorecards.regional_performance,
    "v_cancer_surgery_waits": scorecards.cancer_surgery_waits,
    "v_data_freshness": quality.data_freshness,
    "v_missing_data_analysis": quality.missing_data,
    "v_reference_data_summary": dimensions.dimension_summary,
}

_YEAR_PARAM = f"p_year INT DEFAULT {REPORT_YEAR}"
_METRIC_PARAM = "p_metric_type STRING DEFAULT '50th Percentile'"
_SERIES_KEYS = ", ".join(SERIES_KEY)
_FACT_ORDER_BY = ", ".join(changes.FACT_ORDER)


def build_like_pattern(search_expr: str) -> str:
    """Build a LIKE pattern for a SQL argument, with the semantics of `functions.text.contains`."""
    return rf"'%' || replace(lower({search_expr}), '\\', '\\\\') || '%'"


def _search_predicate(col_name: str) -> str:
    """Build a predicate that is true if `p_<col_name>` is NULL or the column contains it."""
    return f"(p_{col_name} IS NULL OR lower({col_name}) LIKE {build_like_pattern(f'p_{col_name}')})"


# The year filter must be applied before lag(), so this report cannot be a filter on a view.
# It reimplements in SQL the approach `plans.ordering` uses for large series: compute lag() within
# each range partition, then fill in the rows at partition boundaries.
_YEARLY_CHANGES = f"""
sp_wait_time_trends(
    p_procedure_name STRING DEFAULT NULL,
    p_province_name STRING DEFAULT NULL,
    p_start_year INT DEFAULT {COVERED_YEARS[0]},
    p_end_year INT DEFAULT {COVERED_YEARS[1]},
    {_METRIC_PARAM}
) RETURNS TABLE RETURN
WITH selected AS (
    SELECT /*+ REPARTITION_BY_RANGE({_SERIES_KEYS}, {_FACT_ORDER_BY}) */
           {_SERIES_KEYS}, {_FACT_ORDER_BY}, province_name, procedure_name, metric_name
    FROM all_named_facts
    WHERE metric_name = p_metric_type AND data_year >= p_start_year AND data_year <= p_end_year
      AND {_search_predicate("procedure_name")} AND {_search_predicate("province_name")}
), sliced AS (
    SELECT *, lag({VALUE_COLUMN}) OVER in_slice AS before, lead({VALUE_COLUMN}) OVER in_slice AS after
    FROM (SELECT *, spark_partition_id() AS slice FROM selected)
    WINDOW in_slice AS (PARTITION BY {_SERIES_KEYS}, slice ORDER BY {_FACT_ORDER_BY})
), mended AS (
    SELECT *, coalesce(before, lag({VALUE_COLUMN}) OVER seams) AS previous_year_value
    FROM sliced
    WINDOW seams AS (
        PARTITION BY {_SERIES_KEYS}, IF(before IS NULL OR after IS NULL, NULL, slice) ORDER BY {_FACT_ORDER_BY}
    )
)
SELECT province_name, procedure_name, data_year, metric_name, {VALUE_COLUMN} AS wait_time_days,
       {changes.ROUNDED_CHANGE} AS year_over_year_change,
       {changes.STEP_DIRECTION} AS trend_direction
FROM mended
ORDER BY province_name, procedure_name, data_year"""

_PROVINCIAL_COMPARISON = f"""
sp_provincial_comparison(p_procedure_name STRING, {_YEAR_PARAM}, {_METRIC_PARAM}) RETURNS TABLE RETURN
SELECT * EXCEPT (wait_time_id, procedure_name, data_year, metric_name)
FROM all_provincial_comparisons
WHERE procedure_name = p_procedure_name AND data_year = p_year AND metric_name = p_metric_type
ORDER BY wait_time_days, province_name"""

_REGIONAL_COMPARISON = f"""
sp_regional_comparison(p_procedure_name STRING, {_YEAR_PARAM}) RETURNS TABLE RETURN
SELECT * EXCEPT (procedure_name, data_year)
FROM all_regional_comparisons
WHERE procedure_name = p_procedure_name AND data_year = p_year
ORDER BY avg_wait_time, region"""

_BENCHMARK_ANALYSIS = f"""
sp_benchmark_analysis(p_province_name STRING DEFAULT NULL, {_YEAR_PARAM}) RETURNS TABLE RETURN
SELECT * EXCEPT (data_year, compliance_target)
FROM all_benchmark_analyses
WHERE data_year = p_year AND {_search_predicate("province_name")}
ORDER BY province_name, benchmark_compliance DESC, procedure_name"""

_PROCEDURE_STATISTICS = f"""
sp_procedure_statistics(p_procedure_name STRING DEFAULT NULL, {_YEAR_PARAM}) RETURNS TABLE RETURN
SELECT * EXCEPT (data_year, unrounded_wait)
FROM all_procedure_statistics
WHERE data_year = p_year AND {_search_predicate("procedure_name")}
ORDER BY unrounded_wait DESC NULLS FIRST, procedure_name"""

_QUALITY_REPORT = """
sp_data_quality_report() RETURNS TABLE RETURN
SELECT * FROM all_metric_quality ORDER BY metric_name"""

REPORTS = (
    _YEARLY_CHANGES,
    _PROVINCIAL_COMPARISON,
    _REGIONAL_COMPARISON,
    _BENCHMARK_ANALYSIS,
    _PROCEDURE_STATISTICS,
    _QUALITY_REPORT,
)


def register_tables(star: Star) -> None:
    """Register the fact, dimension, target and audit tables as temp views."""
    _register_temp_views({name: star.table(name) for name in STAR_TABLES})


def register_views(star: Star, warehouse: Warehouse | None = None) -> None:
    """Register the reporting views as temp views.

    The two `mv_` views read the tables that `derived.refresh` materialized in `warehouse`. If
    those tables do not exist yet, the views are computed from the fact table.
    """

    def is_materialized(table) -> bool:
        return warehouse is not None and bool(warehouse.batches(table))

    trends_df = (
        warehouse.read(TRENDS) if is_materialized(TRENDS) else changes.trend_rows(star)
    )
    summary_df = (
        warehouse.read(SUMMARY)
        if is_materialized(SUMMARY)
        else scorecards.dashboard_summary(star)
    )
    _register_temp_views({name: build_view(star) for name, build_view in VIEWS.items()})
    _register_temp_views(
        {
            "mv_wait_time_trends": changes.name_trend_rows(star, trends_df),
            "mv_dashboard_summary": summary_df,
        }
    )


def register_reports(star: Star) -> None:
    """Register the six report table functions, e.g. `sp_benchmark_analysis(p_year => 2022)`."""
    _register_temp_views(
        {
            "all_named_facts": star.named(national=True),
            "all_provincial_comparisons": comparison.rank_against_peers(
                star, star.named()
            ),
            "all_regional_comparisons": comparison.regional_comparison(star),
            "all_benchmark_analyses": compliance.benchmark_analysis(star),
            "all_procedure_statistics": scorecards.unsorted_procedure_statistics(star),
            "all_metric_quality": quality.quality_report(star),
        }
    )
    for definition in REPORTS:
        star.facts.sparkSession.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}"
        )


def _register_temp_views(views: dict[str, DataFrame]) -> None:
    for name, df in views.items():
        df.createOrReplaceTempView(name)
