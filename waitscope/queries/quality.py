"""Queries for fact table data quality and load audit history."""

from pyspark.sql import DataFrame, SparkSession

from waitscope.operators import audit, constraints, quality, sketches
from waitscope.queries.shared_sql import WITH_FACTS, rounded_quotient_sql
from waitscope.schemas import INPUT_TABLES
from waitscope.sources.star import Star

_COMPLETENESS = rounded_quotient_sql(
    "100 * count(indicator_result)", "count(*)", 1, precision=4
)


def quality_report(
    spark: SparkSession, data_dir: str, *, most_complete_first: bool = False
) -> DataFrame:
    """Return completeness and coverage per metric, sorted by name or by completeness."""
    star = Star.from_parquet(spark, data_dir)
    return quality.quality_report(star, most_complete_first=most_complete_first)


QUALITY_REPORT_SQL = f"""
SELECT metric_name, count(*) AS total_expected_records,
       count(indicator_result) AS records_with_data, {_COMPLETENESS} AS data_completeness_pct,
       max(data_year) AS latest_data_year, count(DISTINCT province_id) AS provinces_reporting,
       count(DISTINCT procedure_id) AS procedures_covered
FROM fact_wait_times JOIN dim_metrics USING (metric_id) GROUP BY ALL
"""


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completeness per metric, most complete first."""
    return quality.quality_summary(Star.from_parquet(spark, data_dir))


QUALITY_SUMMARY_SQL = f"""
SELECT metric_name, count(*) AS total_records, count(indicator_result) AS records_with_data,
       {_COMPLETENESS} AS completeness_pct
FROM fact_wait_times JOIN dim_metrics USING (metric_id) GROUP BY ALL
"""


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct province and series counts per metric, by year and across all years."""
    return sketches.approx_coverage(Star.from_parquet(spark, data_dir))


def missing_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each recent series as complete, partially missing or entirely missing."""
    return quality.missing_data(Star.from_parquet(spark, data_dir))


MISSING_DATA_SQL = f"""{WITH_FACTS}
SELECT province_name, procedure_name, metric_name, count(*) AS expected_recent_records,
       count(v) AS actual_records_with_data,
       CASE count(v) WHEN 0 THEN 'All Missing' WHEN count(*) THEN 'Complete Data'
            ELSE 'Partial Data' END AS data_status
FROM provincial WHERE data_year BETWEEN 2020 AND 2023 GROUP BY ALL
"""


def absent_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the province, procedure and metric combinations that have no recent fact rows."""
    return quality.absent_series(Star.from_parquet(spark, data_dir))


ABSENT_SERIES_SQL = """
WITH offers AS (
    SELECT province_id, unnest((SELECT list(procedure_id) FROM dim_procedures)) AS procedure_id
    FROM dim_provinces WHERE province_name <> 'Nationwide'
), expected AS (
    SELECT *, unnest((SELECT list(metric_id) FROM dim_metrics)) AS metric_id FROM offers
)
SELECT expected.*, count(*) FILTER (data_year < 2020) AS earlier_records,
       max(data_year) FILTER (data_year < 2020) AS last_reported_year, 'No Data' AS data_status
FROM expected LEFT JOIN fact_wait_times USING (province_id, procedure_id, metric_id)
GROUP BY ALL HAVING count(*) FILTER (data_year BETWEEN 2020 AND 2023) = 0
"""


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the freshness and completeness of the fact table and the load audit table."""
    return quality.data_freshness(Star.from_parquet(spark, data_dir))


DATA_FRESHNESS_SQL = f"""
SELECT 'Wait Times Data' AS data_source, max(data_year) AS latest_data_year,
       count(DISTINCT data_year) AS years_of_data, count(*) AS total_records,
       count(indicator_result) AS records_with_values, {_COMPLETENESS} AS data_completeness_pct,
       max(created_at) AS last_loaded_at
FROM fact_wait_times
UNION ALL
SELECT 'ETL Load History', year(max(load_timestamp))::INTEGER, count(DISTINCT load_timestamp::DATE),
       count(*), count(*) FILTER (load_status = 'completed') AS completed,
       {rounded_quotient_sql("100 * completed", "count(*)", 1, precision=4)}, max(load_timestamp)
FROM audit_data_loads
"""


def audit_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize weekly load statuses, durations and failures with no later successful load."""
    return audit.summarize_weekly_loads(Star.from_parquet(spark, data_dir).audit)


AUDIT_REVIEW_SQL = """
WITH loads AS (
    SELECT *, EXISTS (
        SELECT * FROM audit_data_loads later
        WHERE later.source_file = a.source_file AND later.load_status = 'completed'
          AND later.load_timestamp > a.load_timestamp
    ) AS is_resolved
    FROM audit_data_loads a WHERE load_timestamp IS NOT NULL
)
SELECT date_trunc('week', load_timestamp)::DATE AS week_start,
       if(source_file = 'materialized_view_refresh', 'refresh', 'file') AS load_kind,
       count(*) AS load_count, count(*) FILTER (load_status = 'completed') AS completed_loads,
       count(*) FILTER (load_status = 'failed') AS failed_loads,
       load_count - completed_loads - failed_loads AS unfinished_loads,
       count(*) FILTER (load_status = 'failed' AND NOT is_resolved) AS unresolved_failures,
       coalesce(sum(records_inserted), 0)::BIGINT AS records_inserted,
       median(load_duration_seconds::DOUBLE) AS median_seconds,
       max(load_duration_seconds) AS max_seconds
FROM loads GROUP BY week_start, load_kind
"""


def dimension_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all length, not-null and unique constraint violations in the dimension tables."""
    return constraints.find_dimension_violations(Star.from_parquet(spark, data_dir))


_MEMBER_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {required_columns[0]} AS member_id, '{column}' AS column_name,
           {column}::VARCHAR AS found_value, {constraints.MAX_COLUMN_LENGTHS.get(column, "NULL")}::INTEGER AS width,
           {column in required_columns} AND {column} IS NULL AS not_null, length(found_value) > width too_long,
           {column in required_columns[:2]} AND count({column}) OVER (PARTITION BY {column}) > 1 AS "unique"
    FROM {table}"""
    for table, required_columns in constraints.REQUIRED_COLUMNS.items()
    for column in INPUT_TABLES[table]
)

DIMENSION_VIOLATIONS_SQL = f"""
SELECT table_name, member_id, column_name, rule, found_value,
       if(rule = 'too_long', width, NULL) AS max_length
FROM (UNPIVOT ({_MEMBER_VALUES}) ON not_null, too_long, "unique" INTO NAME rule VALUE is_broken)
WHERE is_broken
"""
