"""Queries for year-over-year changes and regression trends."""

from pyspark.sql import DataFrame, SparkSession

from waitscope.domain import COVERED_YEARS, P50
from waitscope.operators import changes, trends
from waitscope.queries.shared_sql import (
    SERIES_WINDOW,
    WITH_FACTS,
    linear_fit_ctes,
    rounded_quotient_sql,
    three_point_trend_sql,
)
from waitscope.sources.star import Star

_COVERED_FITS = WITH_FACTS + linear_fit_ctes(
    "waits WHERE data_year BETWEEN 2008 AND 2023"
)
_ALL_FITS = WITH_FACTS + linear_fit_ctes("all_waits")


def yoy_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each median wait from the previous value in its series."""
    return changes.yearly_changes(Star.from_parquet(spark, data_dir))


_STEP = f"""if(before > 0, {rounded_quotient_sql("100 * (v - before)", "before", 2, precision=20)}, NULL)
           AS year_over_year_change,
       CASE WHEN before IS NULL THEN 'No Previous Data' WHEN v > before THEN 'Increasing'
            WHEN v < before THEN 'Decreasing' ELSE 'Stable' END AS trend_direction"""

STEP_CHANGES = f"""{WITH_FACTS}
SELECT wait_time_id, province_name, procedure_name, metric_name, data_year, v AS wait_time_days,
       {_STEP}
FROM (SELECT *, lag(v) OVER ({SERIES_WINDOW}) AS before FROM all_waits WHERE {{selection}})
"""
YOY_TRENDS_SQL = STEP_CHANGES.format(selection="data_year BETWEEN 2008 AND 2023")


def provincial_yoy_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly median wait changes per province, excluding sub-regions and duplicates."""
    return changes.provincial_changes(Star.from_parquet(spark, data_dir))


PROVINCIAL_YOY_TRENDS_SQL = f"""{WITH_FACTS}
, figures AS (
    SELECT w.* FROM all_waits w JOIN dim_reporting_levels ON level_id = reporting_level_id
    WHERE level_name IN ('Provincial', 'National') AND data_year BETWEEN 2008 AND 2023
    QUALIFY 1 = row_number() OVER (PARTITION BY province_id, procedure_id, data_year
                                   ORDER BY created_at DESC NULLS LAST, wait_time_id DESC)
), paired AS (
    SELECT f.*, e.data_year AS previous_year, e.v AS before
    FROM figures f ASOF LEFT JOIN figures e
    ON f.province_id = e.province_id AND f.procedure_id = e.procedure_id
        AND f.data_year > e.data_year
)
SELECT province_id, procedure_id, data_year, province_name, procedure_name, metric_name,
       v AS wait_time_days, previous_year, before AS previous_wait, {_STEP}
FROM paired
"""


def rolling_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provincial value with two lagged values, percent change and trend direction."""
    return changes.rolling_trends(Star.from_parquet(spark, data_dir))


ROLLING_TRENDS_SQL = f"""{WITH_FACTS}
SELECT wait_time_id, province_name, procedure_name, metric_name, data_year,
       current_value, previous_year_value, two_years_ago_value,
       if(previous_year_value > 0, 100 * (v - previous_year_value) / previous_year_value, NULL)
           AS yoy_change_percent,
       trend_direction
FROM {three_point_trend_sql("provincial")}
"""


def linear_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and categorize a linear trend of the median wait per province and procedure."""
    return trends.linear_trends(
        Star.from_parquet(spark, data_dir).named(P50, years=COVERED_YEARS)
    )


LINEAR_TRENDS_SQL = f"""{_COVERED_FITS}
SELECT province_name, procedure_name, n AS years_of_data, slope, r_squared, percent_change,
       trend_category, first_year_wait, last_year_wait, average_wait, deviation AS volatility
FROM fits
"""


def trend_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of series in each trend category."""
    median_waits = Star.from_parquet(spark, data_dir).named(P50, years=COVERED_YEARS)
    return trends.trend_category_counts(median_waits)


TREND_CATEGORY_COUNTS_SQL = f"""{_COVERED_FITS}
SELECT trend_category, count(*) AS series_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM fits GROUP BY trend_category
"""


def trend_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return linear and quadratic fits, change and variability for each median wait series."""
    return trends.trend_metrics(
        Star.from_parquet(spark, data_dir).named(P50, national=True)
    )


TREND_METRICS_SQL = f"""{_ALL_FITS}
, points AS (
    SELECT province_name, procedure_name, data_year - average_year AS x,
           v - average_wait - slope * x AS residual
    FROM all_waits JOIN fits USING (province_name, procedure_name)
), bends AS (
    SELECT *, x * x - regr_intercept(x * x, x) OVER pair - regr_slope(x * x, x) OVER pair * x bend
    FROM points WINDOW pair AS (PARTITION BY province_name, procedure_name)
), leftovers AS (
    SELECT province_name, procedure_name, stddev_pop(residual) AS volatility,
           if(count(DISTINCT x) < 3, 0, avg(bend * residual) ** 2 / avg(bend * bend)) AS bent
    FROM bends GROUP BY ALL
)
SELECT province_name, procedure_name, n AS data_points, year_range, slope,
       average_wait - slope * average_year AS intercept, r_squared,
       r_squared + if(syy = 0, 0, bent / deviation ** 2) AS quadratic_r_squared,
       first_year_wait, last_year_wait, absolute_change, percent_change, volatility,
       deviation / nullif(average_wait, 0) AS coefficient_of_variation
FROM fits JOIN leftovers USING (province_name, procedure_name)
"""


def trend_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend classification, strength and description for each series."""
    return trends.trend_classification(
        Star.from_parquet(spark, data_dir).named(P50, national=True)
    )


TREND_CLASSIFICATION_SQL = f"""{_ALL_FITS}
SELECT province_name, procedure_name, trend_classification, trend_strength,
       CASE WHEN 10 * explained < 3 * variance THEN 'No clear trend' WHEN is_level THEN 'Stable'
            WHEN 10 * explained > 6 * variance THEN heading
            ELSE 'Slightly ' || lower(heading) END AS trend_description
FROM fits
"""


def comprehensive_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full trend analysis for the province, procedure and national scopes."""
    star = Star.from_parquet(spark, data_dir)
    return trends.comprehensive_trends(
        star.named(P50, national=True), star.national_name
    )


COMPREHENSIVE_TRENDS_SQL = f"""{_ALL_FITS}
SELECT unnest(if(province_name = 'Nationwide', ['national'], ['province', 'procedure'])) AS scope,
       province_name, procedure_name, n AS data_points, slope, r_squared, percent_change,
       trend_classification, trend_strength
FROM fits
"""


def trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the improving, worsening and stable provincial trends."""
    return trends.trend_summary(Star.from_parquet(spark, data_dir).named(P50))


TREND_SUMMARY_SQL = f"""{WITH_FACTS}{linear_fit_ctes("waits")}
, totals AS (
    SELECT *, count(*) OVER () AS total,
           count(*) FILTER (trend_classification LIKE '%Decreasing') OVER () AS improving,
           count(*) FILTER (trend_classification LIKE '%Increasing') OVER () AS worsening
    FROM fits
)
SELECT trend_classification, count(*) AS series_count, total AS total_trends_analyzed,
       improving AS improving_trends, worsening AS worsening_trends,
       total - improving - worsening AS stable_trends
FROM totals GROUP BY ALL
"""
