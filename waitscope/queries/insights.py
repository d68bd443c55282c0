"""Queries that apply the insight rules."""

from pyspark.sql import DataFrame, SparkSession

from waitscope.domain import P50, RECENT_YEARS
from waitscope.operators import insights as rules
from waitscope.queries.shared_sql import (
    WITH_FACTS,
    linear_fit_ctes,
    rounded_quotient_sql,
)
from waitscope.sources.star import Star

# CTEs for recent wait times filtered by {selection}, their linear fits, and the latest year's
# wait times within each {scope} window partition.
_RECENT = f"""{WITH_FACTS}
, recent AS (SELECT * FROM waits WHERE data_year BETWEEN 2020 AND 2023 AND {{selection}})
{linear_fit_ctes("recent")}
, latest AS (
    SELECT *, avg(v) OVER scope AS average,
           v * count(*) OVER scope > 1.5 * sum(v) OVER scope AS is_high
    FROM (SELECT * FROM recent QUALIFY data_year = max(data_year) OVER ({{scope}}))
    WINDOW scope AS ({{scope}})
), high AS (
    SELECT *, row_number() OVER (ORDER BY province_name, procedure_name, v, wait_time_id) AS place
    FROM latest WHERE is_high
)"""


def high_wait_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest year's median waits above 1.5x the mean, flagging three for action."""
    waits_df = Star.from_parquet(spark, data_dir).named(P50, years=RECENT_YEARS)
    return rules.find_high_wait_outliers(waits_df)


HIGH_WAIT_OUTLIERS_SQL = f"""{_RECENT.format(selection="true", scope="")}
SELECT wait_time_id, province_name, procedure_name, data_year, v AS wait_time_value,
       average AS overall_average, place <= 3 AS is_recommended
FROM high
"""


def insights(
    spark: SparkSession,
    data_dir: str,
    province: str | None = None,
    procedure: str | None = "repair",
) -> DataFrame:
    """Generate findings, alerts and recommendations for the matching provinces and procedures."""
    return rules.generate_insights(
        Star.from_parquet(spark, data_dir), province, procedure
    )


INSIGHTS_SQL = f"""{_RECENT.format(selection="procedure_name ILIKE '%repair%'", scope="")}
, assessed AS (
    SELECT max(bench) AS compliance FROM provincial WHERE data_year = 2023
    GROUP BY province_name, procedure_name
), figures (kind, rule, figure) AS (
    SELECT if(sxy > 0, 'alert', 'finding'), lower(heading), count(*)::DOUBLE
    FROM fits WHERE trend_category <> 'Stable' GROUP BY ALL
    UNION ALL
    SELECT 'alert', 'high_wait', count(*) FROM high HAVING count(*) > 0
    UNION ALL
    SELECT unnest(['alert', 'recommendation']), 'low_compliance',
           {rounded_quotient_sql("sum(compliance)", "count(compliance)", 1)} AS mean
    FROM assessed HAVING mean < 75
)
SELECT kind, rule, 1 AS position, NULL AS province_name, NULL AS procedure_name, figure FROM figures
UNION ALL
SELECT 'recommendation', 'focus', place::INTEGER, province_name, procedure_name, v
FROM high WHERE place <= 3
"""


def insights_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute insight metrics per province, using each province's mean wait as its baseline."""
    waits_df = Star.from_parquet(spark, data_dir).named(P50, years=RECENT_YEARS)
    return rules.generate_insights_by_province(waits_df)


INSIGHTS_BY_PROVINCE_SQL = f"""
{_RECENT.format(selection="true", scope="PARTITION BY province_name")}
, trends AS (
    SELECT province_name, count(*) FILTER (sxy > 0) AS rising, count(*) FILTER (sxy <= 0) AS falling
    FROM fits WHERE trend_category <> 'Stable' GROUP BY ALL
)
SELECT province_name, coalesce(rising, 0) AS increasing_series,
       coalesce(falling, 0) AS decreasing_series, data_year AS latest_year,
       avg(v) AS latest_average, count(*) FILTER (is_high) AS high_wait_count,
       first(procedure_name ORDER BY procedure_name, v) FILTER (is_high) AS focus_procedure,
       first(v ORDER BY procedure_name, v) FILTER (is_high) AS focus_wait
FROM latest LEFT JOIN trends USING (province_name) GROUP BY ALL
"""
