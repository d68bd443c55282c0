"""Install the tables, views, reports and name lookups as persistent objects in a SQL catalog.

After `install_sql_objects`, any session that shares the catalog can query them in plain SQL:

    SELECT * FROM waits.sp_provincial_comparison('Hip Replacement');
    SELECT waits.get_province_id(typed_name) FROM deliveries;

A catalog can only store SQL text, so the views in `publishing.sql` are redefined here, and tests
verify that both versions are equivalent. The six reports share the same definitions.
"""

import re

from waitscope.domain import (
    BENCH,
    CANCER_CATEGORY,
    COMPLETED,
    COMPLIANCE_ALERT_THRESHOLD,
    COMPLIANCE_FAILING_THRESHOLD,
    COMPLIANCE_GOAL,
    P50,
    P90,
    RECENT_YEARS,
    SITE_KEY,
    VALUE_COLUMN,
    VOL,
)
from waitscope.operators.dimensions import NAME_COLUMNS
from waitscope.publishing.sql import REPORTS, build_like_pattern
from waitscope.warehouse import Warehouse, catalog

# Maximum length of the substrings used to index province names.
_FRAGMENT_LENGTH = 24

_NATIONAL_NAME_PLACEHOLDER = "<national name>"
_LATEST_YEAR = "(SELECT max(data_year) FROM fact_wait_times)"
_VOLUME = f"CAST(sum(IF(metric_code = '{VOL}', {VALUE_COLUMN}, 0)) AS decimal(20,2))"
_SITE_YEAR_KEYS = f"{', '.join(SITE_KEY)}, data_year"
_PEER_GROUP_KEYS = "procedure_name, data_year, metric_name"


def _mean_sql(value_expr: str) -> str:
    return f"try_divide(double(sum({value_expr}) * 100), count({value_expr}) * 100)"


def _rounded_mean_sql(sum_expr: str, count_expr: str) -> str:
    return f"CAST(try_divide(CAST({sum_expr} AS decimal(22,2)), {count_expr}) AS decimal(10,1))"


def _percent_sql(numerator: str, denominator: str) -> str:
    return f"CAST(try_divide(CAST({numerator} AS decimal(19,0)) * 100, {denominator}) AS decimal(4,1))"


def _min_province_sql(value_expr: str) -> str:
    return f"min(struct({value_expr}, province_name)) FILTER (WHERE {value_expr} IS NOT NULL).province_name"


# Base views that the other views select from.
_BASE_VIEWS = {
    "all_facts": f"""
        SELECT f.*, province_code, province_name, region, procedure_name, procedure_category,
               is_surgery, metric_code, metric_name, metric_type, unit_of_measurement,
               IF(metric_code = '{P50}', {VALUE_COLUMN}, NULL) AS p50,
               IF(metric_code = '{P90}', {VALUE_COLUMN}, NULL) AS p90,
               IF(metric_code = '{VOL}', {VALUE_COLUMN}, NULL) AS volume,
               IF(metric_code = '{BENCH}', {VALUE_COLUMN}, NULL) AS compliance
        FROM fact_wait_times f
        JOIN dim_metrics m ON m.metric_id = f.metric_id
        JOIN dim_procedures c ON c.procedure_id = f.procedure_id
        JOIN dim_provinces p ON p.province_id <=> f.province_id""",
    "all_provincial_facts": f"SELECT * FROM all_facts WHERE province_name <> {_NATIONAL_NAME_PLACEHOLDER}",
    "all_latest_facts": f"SELECT * FROM all_provincial_facts WHERE data_year = {_LATEST_YEAR}",
    "all_provincial_values": f"SELECT * FROM all_provincial_facts WHERE {VALUE_COLUMN} IS NOT NULL",
    "all_name_fragments": f"""
        SELECT province_id, name, substr(name, start, size) AS fragment
        FROM (SELECT province_id, lower(province_name) AS name FROM dim_provinces)
        LATERAL VIEW explode(sequence(0, least(length(name), {_FRAGMENT_LENGTH}))) sizes AS size
        LATERAL VIEW explode(sequence(1, IF(size = 0, 1, length(name) - size + 1))) s AS start""",
}

VIEWS = {
    "v_wait_times_detail": f"""
        SELECT wait_time_id, data_year, province_name, province_code, region, procedure_name,
               procedure_category, is_surgery, metric_name, metric_type, unit_of_measurement,
               {VALUE_COLUMN}, data_quality_flag, level_name AS reporting_level, region_name,
               created_at, updated_at
        FROM all_facts JOIN dim_reporting_levels ON level_id = reporting_level_id""",
    "v_latest_wait_times": f"""
        SELECT * FROM v_wait_times_detail
        WHERE data_year = {_LATEST_YEAR} AND {VALUE_COLUMN} IS NOT NULL""",
    "v_provincial_performance": f"""
        SELECT province_code, province_name, region,
               count(DISTINCT procedure_id) AS procedures_offered,
               count(DISTINCT nvl2({VALUE_COLUMN}, procedure_id, NULL)) AS procedures_with_data,
               {_mean_sql("p50")} AS avg_median_wait_time,
               {_mean_sql("compliance")} AS avg_benchmark_compliance,
               {_VOLUME} AS total_procedure_volume, max(data_year) AS latest_data_year
        FROM all_provincial_facts GROUP BY province_id, province_code, province_name, region""",
    "v_procedure_performance": f"""
        SELECT procedure_name, procedure_category, is_surgery,
               count(DISTINCT province_id) AS provinces_reporting,
               {_mean_sql("p50")} AS national_avg_median_wait,
               min(p50) AS best_median_wait, max(p50) AS worst_median_wait,
               {_mean_sql("p90")} AS national_avg_p90_wait,
               {_mean_sql("compliance")} AS national_benchmark_compliance,
               {_VOLUME} AS total_national_volume, max(data_year) AS latest_data_year
        FROM all_latest_facts GROUP BY ALL""",
    "v_surgery_comparison": f"""
        SELECT is_surgery,
               IF(is_surgery, 'Surgical Procedures', 'Non-Surgical Procedures') AS procedure_type,
               count(DISTINCT procedure_id) AS procedure_count,
               {_mean_sql("p50")} AS avg_median_wait, {_mean_sql("p90")} AS avg_p90_wait,
               {_mean_sql("compliance")} AS avg_benchmark_compliance, {_VOLUME} AS total_volume
        FROM all_latest_facts GROUP BY is_surgery""",
    "v_regional_performance": f"""
        SELECT region, count(DISTINCT province_id) AS provinces_in_region,
               count(DISTINCT procedure_id) AS procedures_tracked,
               {_mean_sql("p50")} AS avg_median_wait,
               min(p50) AS best_median_wait, max(p50) AS worst_median_wait,
               {_mean_sql("compliance")} AS avg_benchmark_compliance,
               {_VOLUME} AS total_regional_volume
        FROM all_latest_facts WHERE region IS NOT NULL GROUP BY region""",
    "v_cancer_surgery_waits": f"""
        SELECT province_name, procedure_name, data_year, max(p50) AS median_wait_days,
               max(p90) AS p90_wait_days, max(compliance) AS benchmark_compliance,
               max(volume) AS annual_volume,
               CASE WHEN max(p50) <= 28 THEN 'Meeting Target'
                    WHEN max(p50) <= 42 THEN 'Close to Target'
                    ELSE 'Above Target' END AS performance_status
        FROM all_provincial_values WHERE procedure_category = '{CANCER_CATEGORY}'
        GROUP BY ALL HAVING max(p50) IS NOT NULL""",
    "v_data_freshness": f"""
        SELECT 'Wait Times Data' AS data_source, max(data_year) AS latest_data_year,
               count(DISTINCT data_year) AS years_of_data, count(*) AS total_records,
               count({VALUE_COLUMN}) AS records_with_values,
               {_percent_sql(f"count({VALUE_COLUMN})", "count(*)")} AS data_completeness_pct,
               max(created_at) AS last_loaded_at
        FROM fact_wait_times
        UNION ALL
        SELECT 'ETL Load History', year(max(load_timestamp)), count(DISTINCT date(load_timestamp)),
               count(*), count_if(load_status = '{COMPLETED}'),
               {_percent_sql(f"count_if(load_status = '{COMPLETED}')", "count(*)")},
               max(load_timestamp)
        FROM audit_data_loads""",
    "v_missing_data_analysis": f"""
        SELECT province_name, procedure_name, metric_name, count(*) AS expected_recent_records,
               count({VALUE_COLUMN}) AS actual_records_with_data,
               CASE count({VALUE_COLUMN}) WHEN 0 THEN 'All Missing' WHEN count(*) THEN 'Complete Data'
                    ELSE 'Partial Data' END AS data_status
        FROM all_provincial_facts WHERE data_year BETWEEN {RECENT_YEARS[0]} AND {RECENT_YEARS[1]}
        GROUP BY ALL ORDER BY province_name, procedure_name, metric_name""",
    "v_reference_data_summary": " UNION ALL ".join(f"""
        SELECT '{title}' AS table_name, count({name_col}) AS record_count,
               listagg({name_col}, ', ') WITHIN GROUP (ORDER BY {name_col}) AS sample_values
        FROM {table}""" for title, (table, name_col) in NAME_COLUMNS.items()),
    "mv_wait_time_trends": f"""
        SELECT wait_time_id, province_name, procedure_name, metric_name, data_year,
               {VALUE_COLUMN} AS current_value, previous_year_value, two_years_ago_value,
               CASE WHEN previous_year_value > 0
                    THEN double(({VALUE_COLUMN} - previous_year_value) * 10000)
                         / double(previous_year_value * 100) END AS yoy_change_percent,
               trend_direction
        FROM wait_time_trends
        JOIN dim_metrics USING (metric_id) JOIN dim_procedures USING (procedure_id)""",
    "mv_dashboard_summary": "SELECT * FROM dashboard_summary",
}

# Base views for the reports. Ranks are computed from cumulative value counts, first within value
# buckets and then across them, so that no single task sorts all the fact rows of a procedure.
_REPORT_BASE_VIEWS = {
    "all_named_facts": f"SELECT * FROM all_facts WHERE {VALUE_COLUMN} IS NOT NULL",
    "all_provincial_comparisons": f"""
        WITH counted AS (
            SELECT {_PEER_GROUP_KEYS}, {VALUE_COLUMN}, floor({VALUE_COLUMN} / 1000) AS band, count(*) AS frequency
            FROM all_provincial_values GROUP BY {_PEER_GROUP_KEYS}, {VALUE_COLUMN}
        ), bands AS (
            SELECT {_PEER_GROUP_KEYS}, band,
                   sum(sum(frequency)) OVER (PARTITION BY {_PEER_GROUP_KEYS} ORDER BY band DESC)
                       - sum(frequency) AS above_band,
                   sum(sum(frequency)) OVER (PARTITION BY {_PEER_GROUP_KEYS}) AS peers,
                   CAST(sum(sum({VALUE_COLUMN} * frequency)) OVER (PARTITION BY {_PEER_GROUP_KEYS})
                        AS decimal(22,2)) AS total
            FROM counted GROUP BY {_PEER_GROUP_KEYS}, band
        ), standings AS (
            SELECT *, above_band - frequency + sum(frequency) OVER (
                       PARTITION BY {_PEER_GROUP_KEYS}, band ORDER BY {VALUE_COLUMN} DESC) AS above
            FROM counted JOIN bands USING ({_PEER_GROUP_KEYS}, band)
        ), volumes AS (
            SELECT {_SITE_YEAR_KEYS}, max({VALUE_COLUMN}) AS cases
            FROM fact_wait_times JOIN dim_metrics USING (metric_id)
            WHERE metric_code = '{VOL}' GROUP BY ALL
        ), waits AS (
            SELECT f.*, cases FROM all_provincial_values f LEFT JOIN volumes v
            ON f.province_id = v.province_id AND f.procedure_id = v.procedure_id
               AND f.reporting_level_id = v.reporting_level_id AND f.data_year = v.data_year
               AND f.region_name <=> v.region_name
        )
        SELECT wait_time_id, {_PEER_GROUP_KEYS}, province_name, {VALUE_COLUMN} AS wait_time_days,
               double(total * 100) / (peers * 100) AS national_average,
               CAST({VALUE_COLUMN} - total / peers AS decimal(11,2)) AS variance_from_average,
               int(rint(100 * above / greatest(peers - 1, 1))) AS percentile_rank,
               CASE WHEN {VALUE_COLUMN} * peers <= total * 0.9 THEN 'Excellent'
                    WHEN {VALUE_COLUMN} * peers <= total * 1.1 THEN 'Good'
                    WHEN {VALUE_COLUMN} * peers <= total * 1.3 THEN 'Fair'
                    ELSE 'Needs Improvement' END AS performance_category,
               nvl(bigint(round(cases)), 0) AS volume_cases
        FROM waits JOIN standings USING ({_PEER_GROUP_KEYS}, {VALUE_COLUMN})""",
    "all_regional_comparisons": f"""
        SELECT procedure_name, data_year, region,
               {_rounded_mean_sql("sum(wait_total)", "sum(wait_count)")} AS avg_wait_time,
               min(shortest) AS min_wait_time, max(longest) AS max_wait_time,
               count(DISTINCT province_id) AS provinces_count,
               nvl(bigint(round(sum(cases))), 0) AS total_volume
        FROM (
            SELECT {_SITE_YEAR_KEYS}, procedure_name, region, sum(p50) AS wait_total,
                   count(p50) AS wait_count, min(p50) AS shortest, max(p50) AS longest,
                   max(volume) AS cases
            FROM all_provincial_values WHERE metric_code IN ('{P50}', '{VOL}') GROUP BY ALL)
        WHERE wait_count > 0 AND region IS NOT NULL GROUP BY ALL""",
    "all_benchmark_analyses": f"""
        SELECT province_name, procedure_name, data_year, max(compliance) AS benchmark_compliance,
               max(p50) AS median_wait_time, max(p90) AS p90_wait_time,
               nvl(bigint(round(max(volume))), 0) AS total_volume,
               CASE WHEN max(compliance) >= {COMPLIANCE_GOAL} THEN 'Excellent'
                    WHEN max(compliance) >= {COMPLIANCE_ALERT_THRESHOLD} THEN 'Good'
                    WHEN max(compliance) >= {COMPLIANCE_FAILING_THRESHOLD} THEN 'Fair'
                    ELSE 'Poor' END AS compliance_category,
               {COMPLIANCE_GOAL} AS compliance_target,
               CAST(greatest({COMPLIANCE_GOAL} - max(compliance), 0) AS decimal(11,2))
                   AS improvement_needed
        FROM all_provincial_values
        GROUP BY province_name, procedure_name, data_year HAVING max(compliance) IS NOT NULL""",
    "all_procedure_statistics": f"""
        SELECT procedure_name, procedure_category, data_year,
               bigint(round(sum(cases))) AS total_national_volume,
               {_rounded_mean_sql("sum(wait_total)", "sum(wait_count)")} AS avg_median_wait_time,
               min(shortest) AS min_median_wait_time, max(longest) AS max_median_wait_time,
               count(shortest) AS provinces_reporting,
               {_min_province_sql("shortest")} AS best_performing_province,
               {_min_province_sql("-longest")} AS worst_performing_province,
               {_rounded_mean_sql("sum(compliance_total)", "sum(compliance_count)")}
                   AS national_benchmark_compliance,
               try_divide(double(sum(wait_total) * 100), sum(wait_count) * 100) AS unrounded_wait
        FROM (
            SELECT procedure_name, procedure_category, data_year, province_id, province_name,
                   sum(p50) AS wait_total, count(p50) AS wait_count, min(p50) AS shortest,
                   max(p50) AS longest, sum(compliance) AS compliance_total,
                   count(compliance) AS compliance_count, {_VOLUME} AS cases
            FROM all_provincial_facts GROUP BY ALL)
        GROUP BY procedure_name, procedure_category, data_year""",
    "all_metric_quality": f"""
        SELECT metric_name, sum(records) AS total_expected_records,
               sum(valued) AS records_with_data,
               {_percent_sql("sum(valued)", "sum(records)")} AS data_completeness_pct,
               max(last_year) AS latest_data_year,
               count(DISTINCT province_id) AS provinces_reporting,
               count(DISTINCT procedure_id) AS procedures_covered
        FROM (
            SELECT province_id, procedure_id, metric_id, count(*) AS records,
                   count({VALUE_COLUMN}) AS valued, max(data_year) AS last_year
            FROM fact_wait_times GROUP BY ALL)
        JOIN dim_metrics USING (metric_id) GROUP BY metric_name""",
}


def _exact_name_lookup_sql(dimension: str) -> str:
    return f"""(SELECT min({dimension}_id) FROM dim_{dimension}s
        WHERE lower({dimension}_name) = lower(p_{dimension}_name))"""


# When the argument is a column, Spark rewrites each subquery as a join. A partial name uses its
# longest wildcard-free segment as the join key, to avoid comparing it with every province.
LOOKUP_FUNCTIONS = (
    f"""get_province_id(p_province_name STRING) RETURNS BIGINT RETURN coalesce(
        {_exact_name_lookup_sql("province")},
        (SELECT /*+ MERGE(known) */ min(province_id)
         FROM (
            SELECT {build_like_pattern("p_province_name")} AS pattern,
                   left(array_max(transform(split(lower(p_province_name), '[%_]'),
                        piece -> struct(length(piece) AS size, piece AS text))).text,
                        {_FRAGMENT_LENGTH}) AS fragment) typed
         JOIN all_name_fragments known
         ON known.fragment = typed.fragment AND pattern <> '%%' AND name LIKE pattern))""",
    f"get_procedure_id(p_procedure_name STRING) RETURNS BIGINT RETURN {_exact_name_lookup_sql('procedure')}",
    f"get_metric_id(p_metric_name STRING) RETURNS BIGINT RETURN {_exact_name_lookup_sql('metric')}",
)


def install_sql_objects(warehouse: Warehouse, database: str) -> None:
    """Create or replace all SQL objects in a database of the session's catalog. No data is modified.

    The objects reflect every subsequent warehouse commit, provided that the writing session uses
    the same catalog. The two `mv_` views return the data from the last refresh.
    """
    views = _BASE_VIEWS | VIEWS | _REPORT_BASE_VIEWS
    relation_pattern = "|".join(
        [*views, *(table.name for table in catalog.PUBLISHED_TABLES)]
    )
    prefix = f"{catalog.quote_identifier(database)}."
    national_name = catalog.literal(warehouse.star().national_name)

    def create_or_replace(object_type: str, definition: str) -> None:
        qualified_sql = re.sub(
            rf"(?<=FROM |JOIN )(?=({relation_pattern})\b)", lambda _: prefix, definition
        )
        statement = f"CREATE OR REPLACE {object_type} {prefix}{qualified_sql.lstrip()}"
        warehouse.spark.sql(
            statement.replace(_NATIONAL_NAME_PLACEHOLDER, national_name)
        )

    catalog.publish(warehouse, database)
    for name, query in views.items():
        create_or_replace("VIEW", f"{name} AS {query}")
    for definition in (*REPORTS, *LOOKUP_FUNCTIONS):
        create_or_replace("FUNCTION", definition)
