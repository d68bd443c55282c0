"""Queries that export reports, publish dashboard datasets or use the SQL interface."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, nullif

from waitscope.domain import TREND_YEARS, YearRange
from waitscope.functions.text import null_if_missing, trimmed
from waitscope.plans.resources import new_work_folder
from waitscope.publishing import dashboard, lasting_sql, reports, sql
from waitscope.queries import inputs
from waitscope.queries.compliance import BENCHMARK_ANALYSIS_SQL
from waitscope.queries.shared_sql import (
    WITH_FACTS,
    WITH_STAGED,
    linear_fit_ctes,
    rounded_quotient_sql,
)
from waitscope.queries.trends import STEP_CHANGES
from waitscope.sources.star import Star
from waitscope.warehouse import catalog, derived, provisioning


def report_provincial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export recent median wait times by province as a dated CSV report and return its rows."""
    return _run_export(spark, data_dir, "provincial")["provincial"].rows


REPORT_PROVINCIAL_SQL = f"""{WITH_FACTS}
SELECT province_name, avg(v) AS avg_wait_time, median(v::DOUBLE) AS median_wait_time,
       count(*) AS total_records, count(DISTINCT procedure_name) AS procedures_count
FROM waits WHERE data_year BETWEEN 2022 AND 2023 GROUP BY ALL
"""


def report_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the six-year trends as a dated CSV report and return its rows."""
    return _run_export(spark, data_dir, "trends")["trends"].rows


REPORT_TRENDS_SQL = f"""{WITH_FACTS}{linear_fit_ctes("waits WHERE data_year BETWEEN 2018 AND 2023")}
SELECT province_name AS province, procedure_name AS procedure, trend_category, percent_change,
       r_squared, n AS years_of_data, average_wait
FROM fits
"""


def report_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reporting year's compliance as a dated CSV report and return its rows."""
    return _run_export(spark, data_dir, "benchmark")["benchmark"].rows


REPORT_BENCHMARK_SQL = f"""
SELECT province_name AS province, procedure_name AS procedure, benchmark_compliance AS compliance,
       median_wait_time AS median_wait, p90_wait_time AS p90_wait, total_volume AS volume,
       compliance_category AS category, improvement_needed
FROM ({BENCHMARK_ANALYSIS_SQL}) WHERE data_year = 2023
"""


def reports_all(
    spark: SparkSession, data_dir: str, run_date: date = date(2025, 1, 1)
) -> DataFrame:
    """Export all three CSV reports and return a summary of each output file."""
    return reports.describe_exports(_run_export(spark, data_dir, reports.ALL, run_date))


REPORTS_ALL_SQL = " UNION ALL ".join(
    f"""
    SELECT '{report_type}' AS report_type, if(count(*) > 0, '{stem}_20250101.csv', NULL) file_name,
           count(*) AS row_count, count(DISTINCT province) AS province_count
    FROM ({report_sql}) AS report (province)"""
    for report_type, stem, report_sql in (
        ("provincial", "provincial_summary", REPORT_PROVINCIAL_SQL),
        ("trends", "trend_analysis", REPORT_TRENDS_SQL),
        ("benchmark", "benchmark_compliance", REPORT_BENCHMARK_SQL),
    )
)


def dashboard_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard datasets and return the overview for every filter combination."""
    warehouse = inputs.create_empty_warehouse(spark)
    dashboard.publish_dashboard(
        warehouse, Star.from_parquet(spark, data_dir), with_tabs=False
    )
    return warehouse.read(dashboard.OVERVIEW)


DASHBOARD_PUBLISH_SQL = f"""{WITH_FACTS}
SELECT ['pair', 'province', 'procedure', 'all'][grouping(w.province_name, w.procedure_name) + 1]
           AS scope,
       coalesce(w.province_name, 'all') AS province_name,
       coalesce(w.procedure_name, 'all') AS procedure_name,
       count(*) AS record_count, avg(v) AS avg_wait, median(v::DOUBLE) AS median_wait,
       min(v) AS min_wait, max(v) AS max_wait
FROM waits w WHERE data_year BETWEEN 2018 AND 2023
GROUP BY CUBE (w.province_name, w.procedure_name) HAVING count(*) > 0
"""


def dashboard_trends_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the dashboard trend lines for every province filter value."""
    warehouse = inputs.create_empty_warehouse(spark)
    warehouse.replace(dashboard.build_trend_tab(Star.from_parquet(spark, data_dir)))
    return warehouse.read(dashboard.CHOICE_TRENDS)


# An unset filter uses the empty search string, which matches every name.
_CHOICES = """
, provinces AS (
    SELECT true AS has_province, province_name AS chosen_province, lower(province_name) AS area
    FROM dim_provinces WHERE province_name <> 'Nationwide' UNION SELECT false, 'all', ''
), procedures AS (
    SELECT true AS has_procedure, procedure_name AS chosen_procedure, lower(procedure_name) AS kind
    FROM dim_procedures UNION SELECT false, 'all', ''
)"""
_BY_PROVINCE = "JOIN provinces ON lower(province_name) LIKE '%' || area || '%'"

DASHBOARD_TRENDS_PUBLISH_SQL = f"""{WITH_FACTS}{_CHOICES}
SELECT if(has_province, 'province', 'all') AS scope, chosen_province, procedure_name, data_year,
       count(*) AS record_count, avg(v) AS avg_wait
FROM waits {_BY_PROVINCE} WHERE data_year BETWEEN 2008 AND 2023 GROUP BY ALL
"""


def dashboard_insights_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish dashboard insights for every filter combination and return each rule's metrics."""
    warehouse = inputs.create_empty_warehouse(spark)
    warehouse.replace(dashboard.build_insight_tab(Star.from_parquet(spark, data_dir)))
    # Low compliance is stored as both an alert and a recommendation, with the same value.
    insights_df = warehouse.read(dashboard.CHOICE_INSIGHTS)
    return insights_df.filter("rule <> 'low_compliance' OR kind = 'alert'").drop(
        "kind", "message"
    )


DASHBOARD_INSIGHTS_PUBLISH_SQL = f"""{WITH_FACTS}{_CHOICES}
{linear_fit_ctes("waits WHERE data_year BETWEEN 2020 AND 2023")}
, selected AS (
    SELECT province_name, procedure_name, data_year, v, area, has_procedure, struct_pack(
        scope := [['all', 'province'], ['procedure', 'pair']]
            [has_procedure::INT + 1][has_province::INT + 1],
        chosen_province, chosen_procedure) AS choice
    FROM waits {_BY_PROVINCE} JOIN procedures ON lower(procedure_name) LIKE '%' || kind || '%'
    WHERE data_year BETWEEN 2020 AND 2023
), high AS (
    FROM (FROM selected QUALIFY data_year = max(data_year) OVER (PARTITION BY choice))
    QUALIFY v * count(*) OVER (PARTITION BY choice) > 1.5 * sum(v) OVER (PARTITION BY choice)
), compliance AS (
    SELECT area, {rounded_quotient_sql("sum(best)", "count(best)", 1)} AS mean
    FROM (SELECT province_name, procedure_name, max(bench) AS best
          FROM provincial WHERE data_year = 2023 GROUP BY ALL) {_BY_PROVINCE}
    GROUP BY area
), figures (choice, rule, figure) AS (
    SELECT choice, lower(heading), count(DISTINCT (province_name, procedure_name))::DOUBLE
    FROM selected JOIN fits USING (province_name, procedure_name)
    WHERE trend_category <> 'Stable' GROUP BY ALL
    UNION ALL SELECT choice, 'high_wait', count(*) FROM high GROUP BY ALL
    UNION ALL SELECT DISTINCT choice, 'low_compliance', mean
    FROM selected JOIN compliance USING (area) WHERE has_procedure AND mean < 75
)
SELECT choice.*, rule, 1 AS position, NULL AS province_name, NULL AS procedure_name, figure
FROM figures
UNION ALL
SELECT choice.*, 'focus', (row_number() OVER in_order)::INTEGER AS place,
       province_name, procedure_name, v
FROM high WINDOW in_order AS (PARTITION BY choice ORDER BY province_name, procedure_name, v)
QUALIFY place <= 3
"""


def sql_surface(
    spark: SparkSession,
    data_dir: str,
    province: str = "north",
    years: YearRange = TREND_YEARS,
) -> DataFrame:
    """Register all views and reports in Spark SQL, then query the year-over-year report."""
    star = Star.from_parquet(spark, data_dir)
    sql.register_views(star)
    sql.register_reports(star)
    return spark.sql(
        """
        SELECT * FROM sp_wait_time_trends(
            p_province_name => :province, p_start_year => :first_year, p_end_year => :last_year
        )
        """,
        args={"province": province, "first_year": years[0], "last_year": years[1]},
    )


_NORTHERN_CHANGES = STEP_CHANGES.format(
    selection="data_year BETWEEN 2018 AND 2023 AND province_name ILIKE '%north%'"
)

SQL_SURFACE_SQL = f"""
SELECT province_name, procedure_name, data_year, metric_name, wait_time_days,
       year_over_year_change, trend_direction
FROM ({_NORTHERN_CHANGES})
"""


def _run_export(
    spark: SparkSession, data_dir: str, report_type: str, run_date: date | None = None
) -> dict[str, reports.Export]:
    star = Star.from_parquet(spark, data_dir)
    return reports.export_reports(
        star, new_work_folder(spark, "exports"), report_type, run_date
    )


_TYPED_NAMES = {
    "province_text": "province_territory",
    "procedure_text": "indicator_name",
    "metric_text": "metric",
}

_HOLDINGS = """
WITH found AS (
    SELECT *, get_province_id(province_text) AS province_id,
           get_procedure_id(procedure_text) AS procedure_id, get_metric_id(metric_text) AS metric_id
    FROM typed_series
), held AS (
    SELECT province_code, procedure_name, metric_name, count(*) AS facts
    FROM v_wait_times_detail GROUP BY ALL
)
SELECT province_text, procedure_text, metric_text, row_count, province_id, procedure_id, metric_id,
       coalesce(facts, 0) AS stored_facts, data_completeness_pct AS metric_completeness_pct
FROM found
LEFT JOIN dim_provinces USING (province_id)
LEFT JOIN dim_procedures USING (procedure_id)
LEFT JOIN dim_metrics USING (metric_id)
LEFT JOIN held USING (province_code, procedure_name, metric_name)
LEFT JOIN sp_data_quality_report() USING (metric_name)
"""


def sql_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Install persistent SQL objects and query fact counts per staged series from a new session."""
    warehouse = inputs.create_empty_warehouse(spark)
    provisioning.set_up(warehouse, Star.from_parquet(spark, data_dir))
    derived.refresh(warehouse, warehouse.star())
    database = catalog.unique_database_name(warehouse)
    lasting_sql.install_sql_objects(warehouse, database)

    name_columns = (
        nullif(trimmed(null_if_missing(col(source_column))), lit("")).alias(alias)
        for alias, source_column in _TYPED_NAMES.items()
    )
    series_df = (
        inputs.read_staged_input(spark, data_dir)
        .groupBy(*name_columns)
        .agg(count("*").alias("row_count"))
    )
    series_df.write.saveAsTable(
        f"{database}.typed_series", path=new_work_folder(spark, "typed-series")
    )

    analyst_session = spark.newSession()
    analyst_session.sql(f"USE {database}")
    return analyst_session.sql(_HOLDINGS)


def _min_matching_id_sql(dimension: str, predicate_template: str) -> str:
    return f"""(SELECT min({dimension}_id) FROM dim_{dimension}s
                WHERE lower({dimension}_name) {predicate_template.format(f"lower({dimension}_text)")})"""


SQL_CATALOG_SQL = f"""{WITH_STAGED}
, series AS (
    SELECT nullif(province_name, '') AS province_text, nullif(procedure_name, '') AS procedure_text,
           nullif(metric_name, '') AS metric_text, count(*) AS row_count
    FROM typed GROUP BY ALL
), found AS (
    SELECT *, coalesce({_min_matching_id_sql("province", "= {}")},
                       {_min_matching_id_sql("province", "LIKE '%' || {} || '%'")}) AS province_id,
           {_min_matching_id_sql("procedure", "= {}")} AS procedure_id,
           {_min_matching_id_sql("metric", "= {}")} AS metric_id
    FROM series
), held AS (
    SELECT province_id, procedure_name, metric_name, count(*) AS facts
    FROM fact_wait_times JOIN dim_procedures USING (procedure_id) JOIN dim_metrics USING (metric_id)
    WHERE reporting_level_id IN (SELECT level_id FROM dim_reporting_levels) GROUP BY ALL
), completeness AS (
    SELECT metric_name, {rounded_quotient_sql("100 * count(indicator_result)", "count(*)", 1, 4)} AS percentage
    FROM fact_wait_times JOIN dim_metrics USING (metric_id) GROUP BY metric_name
)
SELECT found.*, coalesce(facts, 0) AS stored_facts, percentage AS metric_completeness_pct
FROM found LEFT JOIN dim_procedures USING (procedure_id) LEFT JOIN dim_metrics USING (metric_id)
LEFT JOIN held USING (province_id, procedure_name, metric_name)
LEFT JOIN completeness USING (metric_name)
"""
