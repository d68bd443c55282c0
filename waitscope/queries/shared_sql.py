"""DuckDB SQL fragments shared by the reference queries."""

from waitscope.functions.text import MISSING_MARKERS
from waitscope.schemas import SHEET_CELLS

# Facts joined to three dimensions, plus common filtered CTEs. `v` aliases `indicator_result`.
WITH_FACTS = """
WITH facts AS (
    SELECT f.*, indicator_result AS v, (indicator_result * 100)::HUGEINT AS cents,
           province_code, province_name, region, procedure_name, procedure_category, is_surgery,
           metric_code, metric_name, metric_type, unit_of_measurement,
           if(metric_code = 'P50', v, NULL) AS p50, if(metric_code = 'P90', v, NULL) AS p90,
           if(metric_code = 'VOL', v, NULL) AS vol, if(metric_code = 'BENCH', v, NULL) AS bench
    FROM fact_wait_times f
    JOIN dim_provinces USING (province_id)
    JOIN dim_procedures USING (procedure_id)
    JOIN dim_metrics USING (metric_id)
), provincial AS (SELECT * FROM facts WHERE province_name <> 'Nationwide'
), all_waits AS (SELECT * FROM facts WHERE p50 IS NOT NULL
), waits AS (SELECT * FROM provincial WHERE p50 IS NOT NULL)
"""

CELL_KEYS = (
    "province_id, procedure_id, metric_id, reporting_level_id, region_name, data_year"
)
SERIES_ORDER = (
    "data_year, reporting_level_id, region_name NULLS FIRST, indicator_result"
)
SERIES_WINDOW = f"""
    PARTITION BY province_id, procedure_id, metric_id ORDER BY {SERIES_ORDER}, wait_time_id"""

_MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
_NULLIFIED_CELLS_SQL = ", ".join(
    f"if({column} IN ({_MISSING_MARKERS_SQL}), NULL, {column}) AS {column}"
    for column in SHEET_CELLS
)
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"


def rounded_quotient_sql(
    numerator: str, denominator: str, scale: int, precision: int = 10
) -> str:
    """Build SQL for exact division by a positive denominator, rounding half away from zero."""
    dividend = f"(({numerator}) * 100)::HUGEINT"
    divisor = f"nullif((({denominator}) * 100)::HUGEINT, 0)"
    unscaled_value = f"sign({dividend}) * ((2 * abs({dividend}) * {10**scale} + {divisor}) // (2 * {divisor}))"
    return f"(({unscaled_value})::DECIMAL(30, 0) * {10**-scale})::DECIMAL({precision}, {scale})"


def compliance_grade_sql(percent: str) -> str:
    """Build a CASE expression that maps a percentage to a compliance grade."""
    return f"""CASE WHEN {percent} >= 90 THEN 'Excellent' WHEN {percent} >= 75 THEN 'Good'
                    WHEN {percent} >= 50 THEN 'Fair' ELSE 'Poor' END"""


def score(wait_days: str) -> str:
    """Build a CASE expression that scores a wait time against `target_days`."""
    return f"""CASE WHEN {wait_days} IS NULL OR target_days <= 0 THEN 0
                    WHEN {wait_days} <= target_days THEN 100
                    ELSE 10000 * target_days::BIGINT / ({wait_days} * 100)::BIGINT END"""


def linear_fit_ctes(source: str) -> str:
    """Build CTEs to append to `WITH_FACTS` that fit a linear regression per series in `source`.

    The final CTE, `fits`, adds trend labels. R-squared is the integer ratio
    `explained / variance`, so the threshold comparisons for the labels are exact.
    """
    return f"""
, sums AS (
    SELECT province_name, procedure_name, count(*) AS n,
           n * sum(data_year * data_year) - sum(data_year) * sum(data_year) AS sxx,
           n * sum(data_year * cents) - sum(data_year) * sum(cents) AS sxy,
           n * sum(cents * cents) - sum(cents) * sum(cents) AS syy,
           first(v ORDER BY {SERIES_ORDER}) AS first_year_wait,
           last(v ORDER BY {SERIES_ORDER}) AS last_year_wait,
           avg(v) AS average_wait, avg(data_year) AS average_year, stddev_pop(v) AS deviation,
           min(data_year) || '-' || max(data_year) AS year_range
    FROM {source} GROUP BY province_name, procedure_name HAVING count(*) >= 3
), lines AS (
    SELECT *, if(sxx = 0, 0, sxy / sxx / 100) AS slope,
           if(syy = 0, 1, sxy * sxy) AS explained, greatest(sxx * syy, 1) AS variance,
           sxx = 0 OR abs(sxy) < 50 * sxx AS is_level,
           if(sxy > 0, 'Increasing', 'Decreasing') AS heading,
           last_year_wait - first_year_wait AS absolute_change
    FROM sums
), fits AS (
    SELECT *, explained / variance AS r_squared,
           100 * absolute_change / nullif(first_year_wait, 0) AS percent_change,
           CASE WHEN is_level AND 10 * explained < 3 * variance THEN 'Stable'
                WHEN 2 * explained > variance THEN heading
                ELSE 'Slightly ' || heading END AS trend_category,
           CASE WHEN 10 * explained < 3 * variance THEN 'No Clear Trend'
                WHEN is_level AND 20 * abs(absolute_change) < abs(first_year_wait) THEN 'Stable'
                WHEN 10 * explained > 6 * variance THEN 'Strongly ' || heading
                ELSE 'Moderately ' || heading END AS trend_classification,
           CASE WHEN 10 * explained < 3 * variance THEN 'Weak'
                WHEN 10 * explained < 6 * variance THEN 'Moderate'
                ELSE 'Strong' END AS trend_strength
    FROM lines
)
"""


def three_point_trend_sql(source: str) -> str:
    """Build a subquery adding two lags and a trend direction to non-null facts in `source`."""
    return f"""(
    SELECT *, indicator_result AS current_value,
           lag(indicator_result) OVER series AS previous_year_value,
           lag(indicator_result, 2) OVER series AS two_years_ago_value,
           CASE WHEN two_years_ago_value IS NULL THEN 'Insufficient Data'
                WHEN two_years_ago_value < previous_year_value
                     AND previous_year_value < current_value THEN 'Increasing'
                WHEN two_years_ago_value > previous_year_value
                     AND previous_year_value > current_value THEN 'Decreasing'
                ELSE 'Variable' END AS trend_direction
    FROM {source} WHERE indicator_result IS NOT NULL WINDOW series AS ({SERIES_WINDOW})
)"""


def _trim_sql(column: str) -> str:
    return f"regexp_replace({column}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def _parse_number_sql(column: str) -> str:
    trimmed = _trim_sql(column)
    return rf"""CASE WHEN regexp_full_match({trimmed}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                      AND isfinite(try_cast({trimmed} AS DOUBLE))
                     THEN try_cast({trimmed} AS DOUBLE) END"""


def _min_id_lookup_sql(table: str, column_prefix: str, name_column: str) -> str:
    return f"(SELECT min({column_prefix}_id) FROM {table} d WHERE d.{column_prefix}_name = typed.{name_column})"


# Staging CTEs: nullify missing markers, cast types, look up dimension IDs and assign an outcome.
WITH_STAGED = f"""
WITH cells AS (
    SELECT source_file, source_row, {_NULLIFIED_CELLS_SQL} FROM sheet_rows
), typed AS (
    SELECT *, coalesce(province_territory, indicator_name, metric, data_year) IS NULL AS is_blank,
           {_trim_sql("province_territory")} AS province_name,
           {_trim_sql("indicator_name")} AS procedure_name,
           {_trim_sql("metric")} AS metric_name,
           {_trim_sql("reporting_level")} AS level_name,
           {_parse_number_sql("data_year")} AS year_number,
           {_parse_number_sql("indicator_result")} AS result,
           coalesce(year_number BETWEEN 2008 AND 2023, false) AS in_years,
           CASE WHEN abs(result) < 1e-3 THEN 0 WHEN abs(result) > 1e9 THEN 1000000000
                WHEN result IS NOT NULL THEN {_trim_sql("indicator_result")}::DECIMAL(38, 2)
           END AS amount
    FROM cells
), mapped AS (
    SELECT *, {_min_id_lookup_sql("dim_provinces", "province", "province_name")} AS province_id,
           {_min_id_lookup_sql("dim_procedures", "procedure", "procedure_name")} AS procedure_id,
           {_min_id_lookup_sql("dim_metrics", "metric", "metric_name")} AS metric_id,
           {_min_id_lookup_sql("dim_reporting_levels", "level", "level_name")} AS reporting_level_id
    FROM typed
), judged AS (
    SELECT *, CASE
        WHEN is_blank THEN 'blank'
        WHEN NOT in_years THEN 'filtered'
        WHEN province_id IS NULL OR procedure_id IS NULL OR metric_id IS NULL
             OR reporting_level_id IS NULL THEN 'unmapped'
        WHEN length(region) > 100 OR amount < 0 OR amount >= 100000000 THEN 'invalid'
        ELSE 'inserted' END AS outcome
    FROM mapped
)
"""


def _foreign_key_check_sql(column: str, dim_table: str, primary_key: str) -> str:
    return f"""CASE WHEN {column} IS NULL THEN 'not_null'
                    WHEN {column} NOT IN (SELECT {primary_key} FROM {dim_table}) THEN 'foreign_key'
               END AS {column}"""


# CTEs for constraint violations in pending facts, and for rows from loads with no violations.
WITH_PENDING = f"""
WITH verdicts AS (
    SELECT load_id, row_no,
           {_foreign_key_check_sql("province_id", "dim_provinces", "province_id")},
           {_foreign_key_check_sql("procedure_id", "dim_procedures", "procedure_id")},
           {_foreign_key_check_sql("metric_id", "dim_metrics", "metric_id")},
           {_foreign_key_check_sql("reporting_level_id", "dim_reporting_levels", "level_id")},
           CASE WHEN data_year IS NULL THEN 'not_null'
                WHEN data_year NOT BETWEEN 2000 AND 2030 THEN 'year_range' END AS data_year,
           CASE WHEN indicator_result <= -0.005 THEN 'negative'
                WHEN indicator_result >= 99999999.995 THEN 'too_large' END AS indicator_result,
           CASE WHEN data_quality_flag NOT IN ('good', 'fair', 'poor', 'n/a')
                THEN 'allowed_values' END AS data_quality_flag,
           CASE WHEN length(region_name) > 100 THEN 'too_long' END AS region_name
    FROM pending_facts
), violations AS (
    UNPIVOT verdicts ON COLUMNS(* EXCLUDE (load_id, row_no)) INTO NAME column_name VALUE rule
), storable AS (
    SELECT * REPLACE (try_cast(round(indicator_result, 2) AS DECIMAL(10, 2)) AS indicator_result)
    FROM pending_facts ANTI JOIN violations USING (load_id)
)
"""
