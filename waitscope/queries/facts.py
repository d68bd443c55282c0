"""Queries that list facts and dimension members."""

from pyspark.sql import DataFrame, SparkSession

from waitscope.domain import CANCER_CATEGORY
from waitscope.operators import detail, dimensions
from waitscope.queries.shared_sql import WITH_FACTS
from waitscope.sources.star import Star

_IS_LATEST = "data_year = (SELECT max(data_year) FROM fact_wait_times)"


def wait_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fact joined to the names and attributes of its four dimensions."""
    return detail.wait_detail(Star.from_parquet(spark, data_dir))


WAIT_DETAIL_SQL = f"""{WITH_FACTS}
SELECT wait_time_id, data_year, province_name, province_code, region, procedure_name,
       procedure_category, is_surgery, metric_name, metric_type, unit_of_measurement,
       indicator_result, data_quality_flag, level_name AS reporting_level, region_name,
       created_at, updated_at
FROM facts JOIN dim_reporting_levels ON level_id = reporting_level_id
"""


def latest_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest year's non-null values with all their dimension attributes."""
    return detail.latest_detail(Star.from_parquet(spark, data_dir))


LATEST_DETAIL_SQL = f"{WAIT_DETAIL_SQL} WHERE v IS NOT NULL AND {_IS_LATEST}"


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all non-null values with dimension names, sorted by province, procedure and year."""
    return detail.observations(Star.from_parquet(spark, data_dir))


OBSERVATIONS_SQL = f"""{WITH_FACTS}
SELECT province_name, procedure_name, metric_name, data_year, indicator_result, data_quality_flag
FROM facts WHERE v IS NOT NULL
"""


def latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest year's non-null provincial values with dimension names only, sorted."""
    return detail.latest_observations(Star.from_parquet(spark, data_dir))


LATEST_OBSERVATIONS_SQL = f"""{WITH_FACTS}
SELECT province_name, procedure_name, metric_name, indicator_result
FROM provincial WHERE v IS NOT NULL AND {_IS_LATEST}
"""


def filtered_series(
    spark: SparkSession, data_dir: str, procedure: str = "REPAIR"
) -> DataFrame:
    """Return median waits for procedures whose name contains `procedure`, ignoring case."""
    return detail.filtered_series(
        Star.from_parquet(spark, data_dir), procedure=procedure
    )


FILTERED_SERIES_SQL = f"""{WITH_FACTS}
SELECT province_name, procedure_name, procedure_category, metric_name, data_year,
       v AS wait_time_value, unit_of_measurement, region
FROM waits WHERE data_year BETWEEN 2008 AND 2023 AND procedure_name ILIKE '%repair%'
"""


def attach_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every wait time and compliance fact with its corresponding case volume."""
    return detail.attach_volume(Star.from_parquet(spark, data_dir))


ATTACH_VOLUME_SQL = """
SELECT wait_time_id, province_id, procedure_id, metric_id, data_year, region_name, indicator_result,
       max(if(metric_code = 'VOL', indicator_result, NULL)) OVER (
           PARTITION BY province_id, procedure_id, data_year, reporting_level_id, region_name
       ) AS volume_cases
FROM fact_wait_times JOIN dim_metrics USING (metric_id)
QUALIFY metric_code <> 'VOL'
"""


def dimension_lookup(
    spark: SparkSession,
    data_dir: str,
    pattern: str | None = "new %",
    in_region_of: str = "Greater Ostrevane",
    category: str | None = CANCER_CATEGORY,
    metric_type: str | None = "percentile",
) -> DataFrame:
    """Run five common dimension lookups and return the results as numbered pick lists."""
    star = Star.from_parquet(spark, data_dir)
    return dimensions.build_pick_lists(
        {
            "province_by_name": dimensions.find_provinces(star, pattern),
            "province_by_region": dimensions.find_provinces_in_same_region(
                star, in_region_of
            ),
            "procedure_by_category": dimensions.find_procedures(star, category),
            "surgeries": dimensions.find_procedures(star, is_surgery=True),
            "metric_by_type": dimensions.find_metrics(star, metric_type),
        }
    )


DIMENSION_LOOKUP_SQL = """
WITH found (lookup, member_id, member_code, member_name) AS (
    SELECT 'province_by_name', province_id, province_code, province_name
    FROM dim_provinces WHERE province_name ILIKE 'new %'
    UNION ALL
    SELECT 'province_by_region', province_id, province_code, province_name FROM dim_provinces
    WHERE region IN (SELECT region FROM dim_provinces WHERE province_name = 'Greater Ostrevane')
    UNION ALL
    SELECT 'procedure_by_category', procedure_id, procedure_code, procedure_name
    FROM dim_procedures WHERE procedure_category = 'Cancer Surgery'
    UNION ALL
    SELECT 'surgeries', procedure_id, procedure_code, procedure_name
    FROM dim_procedures WHERE is_surgery
    UNION ALL
    SELECT 'metric_by_type', metric_id, metric_code, metric_name
    FROM dim_metrics WHERE metric_type = 'percentile'
)
SELECT *, row_number() OVER (PARTITION BY lookup ORDER BY member_name, member_id) AS position
FROM found
"""


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's province, procedure and year filter options in display order."""
    return dimensions.filter_options(Star.from_parquet(spark, data_dir))


FILTER_OPTIONS_SQL = """
SELECT 'province' AS kind, province_name AS value,
       row_number() OVER (ORDER BY province_name) AS position
FROM dim_provinces WHERE province_name <> 'Nationwide' GROUP BY province_name
UNION ALL
SELECT 'procedure', procedure_name, row_number() OVER (ORDER BY procedure_name)
FROM dim_procedures GROUP BY procedure_name
UNION ALL
SELECT 'year', data_year::VARCHAR, row_number() OVER (ORDER BY data_year DESC)
FROM fact_wait_times GROUP BY data_year
"""


def dimension_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and member names of each dimension."""
    return dimensions.dimension_summary(Star.from_parquet(spark, data_dir))


_DIMENSIONS = (
    ("Provinces", "dim_provinces", "province"),
    ("Procedures", "dim_procedures", "procedure"),
    ("Metrics", "dim_metrics", "metric"),
    ("Reporting Levels", "dim_reporting_levels", "level"),
)

DIMENSION_SUMMARY_SQL = " UNION ALL ".join(f"""
    SELECT '{title}' AS table_name, count(*) AS record_count,
           string_agg({col_prefix}_name, ', ' ORDER BY {col_prefix}_name) AS sample_values
    FROM {table}""" for title, table, col_prefix in _DIMENSIONS)


def dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per member of the four dimensions, with its dimension's row count."""
    return dimensions.list_members_with_counts(Star.from_parquet(spark, data_dir))


DIMENSION_MEMBERS_SQL = " UNION ALL ".join(f"""
    SELECT '{title}' AS table_name, {col_prefix}_id AS member_id, {col_prefix}_name AS member_name,
           count(*) OVER () AS record_count,
           row_number() OVER (ORDER BY member_name, member_id) AS position
    FROM {table}""" for title, table, col_prefix in _DIMENSIONS)
