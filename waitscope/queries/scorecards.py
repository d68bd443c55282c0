"""Queries for scorecards and dashboard KPIs."""

from pyspark.sql import DataFrame, SparkSession

from waitscope.operators import scorecards
from waitscope.queries.shared_sql import WITH_FACTS, rounded_quotient_sql
from waitscope.sources.star import Star

_LATEST = "provincial WHERE data_year = (SELECT max(data_year) FROM fact_wait_times)"
_VOLUME = "sum(if(metric_code = 'VOL', v, 0))::DECIMAL(20, 2)"


def provincial_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate coverage, wait times, compliance and volume per province across all years."""
    return scorecards.provincial_performance(Star.from_parquet(spark, data_dir))


PROVINCIAL_PERFORMANCE_SQL = f"""{WITH_FACTS}
SELECT province_code, province_name, region, count(DISTINCT procedure_id) AS procedures_offered,
       count(DISTINCT procedure_id) FILTER (v IS NOT NULL) AS procedures_with_data,
       avg(p50) AS avg_median_wait_time, avg(bench) AS avg_benchmark_compliance,
       {_VOLUME} AS total_procedure_volume, max(data_year) AS latest_data_year
FROM provincial GROUP BY ALL
"""


def procedure_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each procedure's metrics across provinces for the latest year."""
    return scorecards.procedure_performance(Star.from_parquet(spark, data_dir))


PROCEDURE_PERFORMANCE_SQL = f"""{WITH_FACTS}
SELECT procedure_name, procedure_category, is_surgery,
       count(DISTINCT province_id) AS provinces_reporting, avg(p50) AS national_avg_median_wait,
       min(p50) AS best_median_wait, max(p50) AS worst_median_wait,
       avg(p90) AS national_avg_p90_wait, avg(bench) AS national_benchmark_compliance,
       {_VOLUME} AS total_national_volume, max(data_year) AS latest_data_year
FROM {_LATEST} GROUP BY ALL
"""


def surgery_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare surgical and non-surgical procedures for the latest year."""
    return scorecards.surgery_comparison(Star.from_parquet(spark, data_dir))


SURGERY_COMPARISON_SQL = f"""{WITH_FACTS}
SELECT is_surgery, if(is_surgery, '', 'Non-') || 'Surgical Procedures' AS procedure_type,
       count(DISTINCT procedure_id) AS procedure_count, avg(p50) AS avg_median_wait,
       avg(p90) AS avg_p90_wait, avg(bench) AS avg_benchmark_compliance, {_VOLUME} AS total_volume
FROM {_LATEST} GROUP BY ALL
"""


def regional_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate provincial metrics by region for the latest year."""
    return scorecards.regional_performance(Star.from_parquet(spark, data_dir))


REGIONAL_PERFORMANCE_SQL = f"""{WITH_FACTS}
SELECT region, count(DISTINCT province_id) AS provinces_in_region,
       count(DISTINCT procedure_id) AS procedures_tracked, avg(p50) AS avg_median_wait,
       min(p50) AS best_median_wait, max(p50) AS worst_median_wait,
       avg(bench) AS avg_benchmark_compliance, {_VOLUME} AS total_regional_volume
FROM {_LATEST} AND region IS NOT NULL GROUP BY ALL
"""


def cancer_surgery_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the four metrics of each cancer surgery into columns and grade the median wait."""
    return scorecards.cancer_surgery_waits(Star.from_parquet(spark, data_dir))


CANCER_SURGERY_WAITS_SQL = f"""{WITH_FACTS}
SELECT province_name, procedure_name, data_year, max(p50) AS median_wait_days,
       max(p90) AS p90_wait_days, max(bench) AS benchmark_compliance, max(vol) AS annual_volume,
       CASE WHEN max(p50) <= 28 THEN 'Meeting Target' WHEN max(p50) <= 42 THEN 'Close to Target'
            ELSE 'Above Target' END AS performance_status
FROM provincial WHERE procedure_category = 'Cancer Surgery' GROUP BY ALL HAVING count(p50) > 0
"""


def procedure_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly statistics per procedure, with the best and worst performing provinces."""
    return scorecards.procedure_statistics(Star.from_parquet(spark, data_dir))


PROCEDURE_STATISTICS_SQL = f"""{WITH_FACTS}
SELECT procedure_name, procedure_category, data_year,
       round({_VOLUME})::BIGINT AS total_national_volume,
       {rounded_quotient_sql("sum(p50)", "count(p50)", 1)} AS avg_median_wait_time,
       min(p50) AS min_median_wait_time, max(p50) AS max_median_wait_time,
       count(DISTINCT province_id) FILTER (p50 IS NOT NULL) AS provinces_reporting,
       first(province_name ORDER BY p50, province_name) FILTER (p50 IS NOT NULL)
           AS best_performing_province,
       first(province_name ORDER BY p50 DESC, province_name) FILTER (p50 IS NOT NULL)
           AS worst_performing_province,
       {rounded_quotient_sql("sum(bench)", "count(bench)", 1)} AS national_benchmark_compliance
FROM provincial GROUP BY ALL
"""


def province_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank provinces by compliance, with peer comparison and year-over-year change counts."""
    return scorecards.province_scorecard(Star.from_parquet(spark, data_dir))


PROVINCE_SCORECARD_SQL = f"""
WITH offers AS (
    SELECT province_id, province_name, procedure_id,
           max(indicator_result) FILTER (metric_code = 'P50' AND data_year = 2023) AS wait,
           max(indicator_result) FILTER (metric_code = 'P50' AND data_year = 2022) AS earlier,
           max(indicator_result) FILTER (metric_code = 'BENCH' AND data_year = 2023) AS bench
    FROM fact_wait_times JOIN dim_provinces USING (province_id) JOIN dim_metrics USING (metric_id)
    WHERE province_name <> 'Nationwide' GROUP BY ALL
), compared AS (
    SELECT *, sum(wait) OVER peers AS total, count(wait) OVER peers AS n
    FROM offers WINDOW peers AS (PARTITION BY procedure_id)
), cards AS (
    SELECT province_id, province_name, count(wait) AS procedures_rated,
           count(*) FILTER (wait * n <= 0.9 * total) AS excellent_count,
           count(*) FILTER (wait * n > 1.3 * total) AS needs_improvement_count,
           count(*) FILTER (wait < earlier) AS improved_count,
           count(*) FILTER (wait > earlier) AS worsened_count,
           {rounded_quotient_sql("sum(bench)", "count(bench)", 1)} AS avg_compliance
    FROM compared GROUP BY ALL HAVING count(wait) > 0
)
SELECT *, if(avg_compliance IS NULL, NULL, rank() OVER (ORDER BY avg_compliance DESC NULLS LAST))
           AS compliance_rank
FROM cards
"""


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five dashboard KPIs.

    See `summary_stats` for a shorter version.
    """
    return scorecards.dashboard_summary(Star.from_parquet(spark, data_dir))


DASHBOARD_SUMMARY_SQL = f"""
WITH latest AS (
    SELECT * FROM fact_wait_times JOIN dim_provinces USING (province_id)
    WHERE province_name <> 'Nationwide' AND data_year = (SELECT max(data_year) FROM fact_wait_times)
)
SELECT 'Total Procedures Tracked' AS metric, count(*)::VARCHAR AS value, 'procedures' AS unit
FROM dim_procedures
UNION ALL
SELECT 'Provinces Reporting', count(DISTINCT province_id)::VARCHAR, 'provinces' FROM latest
UNION ALL
SELECT 'Latest Data Year', max(data_year)::VARCHAR, 'year' FROM fact_wait_times
UNION ALL
SELECT 'Total Data Points', count(indicator_result)::VARCHAR, 'records' FROM fact_wait_times
UNION ALL
SELECT 'Average National Median Wait',
       {rounded_quotient_sql("sum(indicator_result)", "count(indicator_result)", 1)}::VARCHAR, 'days'
FROM latest JOIN dim_metrics USING (metric_id) WHERE metric_code = 'P50'
"""


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tracked procedures and the provinces that reported in the latest year."""
    return scorecards.summary_stats(Star.from_parquet(spark, data_dir))


SUMMARY_STATS_SQL = f"""
SELECT replace(metric, ' Tracked', '') AS metric, value
FROM ({DASHBOARD_SUMMARY_SQL}) WHERE unit IN ('procedures', 'provinces')
"""
