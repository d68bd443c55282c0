"""Queries for reported benchmark compliance and scores against wait time targets."""

from pyspark.sql import DataFrame, SparkSession

from waitscope.operators import compliance
from waitscope.queries.shared_sql import WITH_FACTS, compliance_grade_sql, score
from waitscope.sources.star import Star


def benchmark_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported compliance with wait times, volume and the gap to the goal, for all years."""
    return compliance.benchmark_analysis(Star.from_parquet(spark, data_dir))


BENCHMARK_ANALYSIS_SQL = f"""{WITH_FACTS}
SELECT province_name, procedure_name, data_year, max(bench) AS benchmark_compliance,
       max(p50) AS median_wait_time, max(p90) AS p90_wait_time,
       coalesce(round(max(vol)), 0)::BIGINT AS total_volume,
       {compliance_grade_sql("max(bench)")} AS compliance_category, 90 AS compliance_target,
       greatest(90 - max(bench), 0)::DECIMAL(11, 2) AS improvement_needed
FROM provincial GROUP BY ALL HAVING count(bench) > 0
"""


def benchmark_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean reported compliance and the count in each compliance category per year."""
    return compliance.benchmark_summary(Star.from_parquet(spark, data_dir))


BENCHMARK_SUMMARY_SQL = f"""
SELECT data_year, count(*) AS total_procedures, avg(benchmark_compliance) AS avg_compliance,
       count(*) FILTER (benchmark_compliance >= 90) AS procedures_above_90pct,
       count(*) FILTER (benchmark_compliance < 50) AS procedures_below_50pct,
       count(*) FILTER (compliance_category = 'Excellent') AS excellent,
       count(*) FILTER (compliance_category = 'Good') AS good,
       count(*) FILTER (compliance_category = 'Fair') AS fair,
       count(*) FILTER (compliance_category = 'Poor') AS poor
FROM ({BENCHMARK_ANALYSIS_SQL}) GROUP BY ALL
"""


def target_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each province's latest median wait against the procedure's target."""
    return compliance.target_compliance(Star.from_parquet(spark, data_dir))


TARGET_COMPLIANCE_SQL = f"""{WITH_FACTS}
, latest AS (
    SELECT *, coalesce(sum(vol) OVER pair, 0)::DECIMAL(20, 2) AS volume
    FROM facts JOIN wait_targets USING (procedure_name)
    WINDOW pair AS (PARTITION BY province_name, procedure_name)
    QUALIFY metric_code = 'P50' AND 1 = row_number() OVER (
        pair ORDER BY metric_code <> 'P50', data_year DESC, reporting_level_id,
                      region_name NULLS FIRST, v NULLS LAST)
)
SELECT province_name, procedure_name, target_days AS benchmark_target, data_year,
       v AS median_wait_time, {score("v")} AS benchmark_compliance,
       {compliance_grade_sql("benchmark_compliance")} AS compliance_category, volume
FROM latest
"""


def target_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize target compliance overall, by compliance category and by procedure."""
    return compliance.target_report(target_compliance(spark, data_dir))


TARGET_REPORT_SQL = f"""
SELECT CASE WHEN compliance_category IS NOT NULL THEN 'category'
            WHEN procedure_name IS NOT NULL THEN 'procedure' ELSE 'overall' END AS section,
       coalesce(compliance_category, procedure_name, 'all') AS group_name,
       count(*) AS total_assessments, avg(benchmark_compliance) AS avg_compliance,
       count(*) FILTER (benchmark_compliance >= 90) AS above_90,
       count(*) FILTER (benchmark_compliance < 50) AS below_50,
       avg(median_wait_time) AS avg_median_wait, sum(volume)::DECIMAL(20, 2) AS total_volume
FROM ({TARGET_COMPLIANCE_SQL})
GROUP BY GROUPING SETS ((), compliance_category, procedure_name) HAVING count(*) > 0
"""
