"""Queries that compare provinces, regions and sub-regions."""

from pyspark.sql import DataFrame, SparkSession

from waitscope.operators import comparison
from waitscope.queries.facts import ATTACH_VOLUME_SQL
from waitscope.queries.shared_sql import WITH_FACTS, rounded_quotient_sql
from waitscope.sources.star import Star

_VOLUMES = f"(SELECT wait_time_id, volume_cases AS volume FROM ({ATTACH_VOLUME_SQL}))"


def provincial_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and categorize each median wait within its procedure and year.

    Use `comparison.comparison_ranking` for a single procedure and year, sorted for charting.
    """
    return comparison.provincial_comparison(Star.from_parquet(spark, data_dir))


PROVINCIAL_COMPARISON_SQL = f"""{WITH_FACTS}
, placed AS (
    SELECT *, sum(v) OVER peers AS total, count(*) OVER peers AS n,
           rank() OVER (peers ORDER BY v DESC) - 1 AS longer
    FROM waits JOIN {_VOLUMES} USING (wait_time_id)
    WINDOW peers AS (PARTITION BY procedure_name, data_year)
)
SELECT wait_time_id, procedure_name, data_year, province_name, v AS wait_time_days,
       (total * 100)::HUGEINT / (n * 100) AS national_average,
       {rounded_quotient_sql("v * n - total", "n", 2, precision=11)} AS variance_from_average,
       if(n = 1, 0, round_even(100 * longer / (n - 1), 0))::INTEGER AS percentile_rank,
       CASE WHEN v * n <= 0.9 * total THEN 'Excellent' WHEN v * n <= 1.1 * total THEN 'Good'
            WHEN v * n <= 1.3 * total THEN 'Fair' ELSE 'Needs Improvement'
       END AS performance_category,
       coalesce(round(volume), 0)::BIGINT AS volume_cases
FROM placed
"""


def comparison_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comparison bar chart data for every procedure in the reporting year."""
    return comparison.comparison_ranking(Star.from_parquet(spark, data_dir))


COMPARISON_RANKING_SQL = f"""
SELECT procedure_name, data_year, province_name AS province, wait_time_days AS wait_time,
       variance_from_average AS variance_from_avg, percentile_rank, performance_category,
       volume_cases AS volume,
       {rounded_quotient_sql("sum(wait_time_days) OVER peers", "count(*) OVER peers", 1)} AS national_average
FROM ({PROVINCIAL_COMPARISON_SQL}) WHERE data_year = 2023
WINDOW peers AS (PARTITION BY procedure_name)
"""


def comparison_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median wait statistics and the best and worst province per procedure and year."""
    return comparison.comparison_summary(Star.from_parquet(spark, data_dir))


COMPARISON_SUMMARY_SQL = f"""{WITH_FACTS}
SELECT procedure_name, data_year, avg(v) AS national_average, median(v::DOUBLE) AS median_wait,
       stddev_samp(v) AS std_dev, max(v) - min(v) AS wait_range,
       first(province_name ORDER BY v, province_name) AS best_province, min(v) AS best_wait,
       first(province_name ORDER BY v DESC, province_name) AS worst_province, max(v) AS worst_wait
FROM waits GROUP BY ALL
"""


def best_worst_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank median waits in both ascending and descending order per procedure and year."""
    return comparison.best_worst_ranks(Star.from_parquet(spark, data_dir))


BEST_WORST_RANKS_SQL = f"""{WITH_FACTS}
SELECT wait_time_id, procedure_name, data_year, province_name, v AS wait_time,
       row_number() OVER (peers ORDER BY v, province_name, wait_time_id) AS best_rank,
       row_number() OVER (peers ORDER BY v DESC, province_name, wait_time_id) AS worst_rank
FROM waits WINDOW peers AS (PARTITION BY procedure_name, data_year)
"""


def regional_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate median waits and volume by region (group of provinces), procedure and year."""
    return comparison.regional_comparison(Star.from_parquet(spark, data_dir))


REGIONAL_COMPARISON_SQL = f"""{WITH_FACTS}
, numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY province_id, procedure_id, data_year, reporting_level_id, region_name
    ) AS repeat
    FROM waits JOIN {_VOLUMES} USING (wait_time_id)
)
SELECT procedure_name, data_year, region, {rounded_quotient_sql("sum(v)", "count(*)", 1)} AS avg_wait_time,
       min(v) AS min_wait_time, max(v) AS max_wait_time,
       count(DISTINCT province_id) AS provinces_count,
       coalesce(round(sum(volume) FILTER (repeat = 1)), 0)::BIGINT AS total_volume
FROM numbered WHERE region IS NOT NULL GROUP BY ALL
"""


def subregion_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sub-region's wait with the others in its province and the provincial value."""
    return comparison.subregion_comparison(Star.from_parquet(spark, data_dir))


SUBREGION_COMPARISON_SQL = """
WITH waits AS (
    SELECT * FROM fact_wait_times JOIN dim_metrics USING (metric_id)
    JOIN dim_reporting_levels ON level_id = reporting_level_id
    WHERE metric_code = 'P50' AND indicator_result IS NOT NULL
), subregions AS (
    SELECT province_id, procedure_id, data_year, region_name, max(indicator_result) AS wait_days
    FROM waits WHERE level_name = 'Regional' AND region_name IS NOT NULL GROUP BY ALL
), provinces AS (
    SELECT province_id, procedure_id, data_year, max(indicator_result) AS province_wait
    FROM waits WHERE level_name = 'Provincial' GROUP BY ALL
)
SELECT subregions.*, count(*) OVER peers AS subregion_count,
       avg(wait_days) OVER peers AS subregion_average,
       rank() OVER (peers ORDER BY wait_days) AS wait_rank,
       province_wait, wait_days - province_wait AS gap_to_province
FROM subregions LEFT JOIN provinces USING (province_id, procedure_id, data_year)
WINDOW peers AS (PARTITION BY province_id, procedure_id, data_year)
"""


def national_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the reported national values with aggregates of the provincial values."""
    return comparison.national_reconciliation(Star.from_parquet(spark, data_dir))


NATIONAL_RECONCILIATION_SQL = """
WITH reporters AS (
    SELECT procedure_id, data_year, province_id, province_name = 'Nationwide' AS is_total,
           max(indicator_result) FILTER (metric_code = 'P50') AS wait,
           max(indicator_result) FILTER (metric_code = 'VOL') AS volume
    FROM fact_wait_times JOIN dim_provinces USING (province_id) JOIN dim_metrics USING (metric_id)
    JOIN dim_reporting_levels ON level_id = reporting_level_id
    WHERE indicator_result IS NOT NULL AND metric_code IN ('P50', 'VOL')
      AND (province_name = 'Nationwide' OR level_name = 'Provincial')
    GROUP BY ALL
)
SELECT procedure_id, data_year, max(wait) FILTER (is_total) AS national_wait,
       max(volume) FILTER (is_total) AS national_volume,
       count(wait) FILTER (NOT is_total) AS provinces_reporting,
       avg(wait) FILTER (NOT is_total) AS provincial_mean_wait,
       sum(wait::DOUBLE * volume) FILTER (NOT is_total)
           / nullif(sum(volume) FILTER (NOT is_total AND wait IS NOT NULL), 0)
           AS weighted_mean_wait,
       (sum(volume) FILTER (NOT is_total))::DECIMAL(20, 2) AS provincial_volume,
       national_wait - weighted_mean_wait AS wait_gap,
       (national_volume - provincial_volume)::DECIMAL(20, 2) AS volume_gap
FROM reporters GROUP BY procedure_id, data_year
"""
