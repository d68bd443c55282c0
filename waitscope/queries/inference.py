"""Hypothesis test queries for trends and for differences between provinces."""

from pyspark.sql import DataFrame, SparkSession

from waitscope.domain import P50
from waitscope.operators import trend_tests, two_sample
from waitscope.queries.shared_sql import WITH_FACTS, linear_fit_ctes
from waitscope.sources.star import Star

# Two-sided p-value of Student's `t` with `df` degrees of freedom, computed with the finite series
# in Abramowitz and Stegun, 26.7.3 and 26.7.4.
_STUDENT_P = """
    CASE WHEN df % 2 = 0
    THEN 1 - abs(t) / sqrt(df + t * t) * list_sum([
        exp(lgamma(k + 0.5) - lgamma(0.5) - lgamma(k + 1)) * (df / (df + t * t)) ** k
        FOR k IN range(df // 2)])
    ELSE 1 - 2 / pi() * (atan(abs(t) / sqrt(df)) + abs(t) / sqrt(df + t * t) * coalesce(list_sum([
        exp(lgamma(k + 1) + lgamma(1.5) - lgamma(k + 1.5)) * (df / (df + t * t)) ** (k + 0.5)
        FOR k IN range(df // 2)]), 0)) END"""

# Two-sided normal p-value of `z`, computed with the power series of the incomplete gamma function.
_NORMAL_P = """
    CASE WHEN z = 0 THEN 1 WHEN abs(z) > 8 THEN 0 ELSE 1 - list_sum([
        exp(-z * z / 2 + (k + 0.5) * ln(z * z / 2) - lgamma(k + 1.5)) FOR k IN range(200)]) END"""

_COHENS_D = """
    (mean1 - mean2) / nullif(sqrt(((n1 - 1) * var1 + (n2 - 1) * var2) / (n1 + n2 - 2)), 0)"""
_EFFECT_SIZE = """
    CASE WHEN round(abs(d), 12) < 0.2 THEN 'Small' WHEN round(abs(d), 12) < 0.8 THEN 'Medium'
         WHEN d IS NOT NULL THEN 'Large' END"""

_SIDES = """
, sides AS (
    SELECT request_id, unnest([1, 2]) AS side, unnest([province1, province2]) AS province,
           procedure_name AS procedure, data_years
    FROM comparison_requests
)"""

_EXACT_SAMPLES = f"""{WITH_FACTS}{_SIDES}
, samples AS (
    SELECT request_id, side, v
    FROM sides JOIN all_waits ON province_name = province AND procedure_name = procedure
    WHERE coalesce(len(data_years), 0) = 0 OR list_contains(data_years, data_year)
)"""

_T_TESTS = f"""
, described AS (
    SELECT request_id, side, count(*), avg(v), median(v::DOUBLE), var_samp(v)
    FROM samples GROUP BY ALL
), compared AS (
    SELECT *, {_COHENS_D} AS d, d / sqrt(1 / n1 + 1 / n2) AS t, n1 + n2 - 2 AS df
    FROM described a (request_id, side1, n1, mean1, median1, var1)
    JOIN described b (request_id, side2, n2, mean2, median2, var2) USING (request_id)
    WHERE side1 < side2
)"""

_T_TEST_COLUMNS = f"""d AS cohens_d, t AS t_statistic, {_STUDENT_P} AS p_value,
       p_value < 0.05 AS is_significant, {_EFFECT_SIZE} AS effect_size"""


def significance_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a t-test and effect size per request, matching names as search patterns."""
    star = Star.from_parquet(spark, data_dir)
    return two_sample.significance_test(star, star.table("comparison_requests"))


SIGNIFICANCE_TEST_SQL = f"""{WITH_FACTS}{_SIDES}
, matches AS (
    SELECT sides.*, province_id, procedure_id FROM sides
    JOIN dim_provinces ON lower(province_name) LIKE '%' || lower(province) || '%'
    JOIN dim_procedures ON lower(procedure_name) LIKE '%' || lower(procedure) || '%'
), samples AS (
    SELECT request_id, side, v FROM matches JOIN waits USING (province_id, procedure_id)
    WHERE data_year BETWEEN 2008 AND 2023 AND list_contains(data_years, data_year)
){_T_TESTS}
SELECT request_id, n1 AS sample_size1, n2 AS sample_size2, mean1 AS mean_wait1, mean2 AS mean_wait2,
       mean1 - mean2 AS mean_difference, {_T_TEST_COLUMNS}
FROM compared
"""


def compare_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, a t-test and effect size per request, matching names exactly."""
    star = Star.from_parquet(spark, data_dir)
    return two_sample.compare_provinces(star, star.table("comparison_requests"))


COMPARE_PROVINCES_SQL = f"""{_EXACT_SAMPLES}{_T_TESTS}
SELECT request_id, n1 AS sample_size1, n2 AS sample_size2, mean1 AS mean_wait1, mean2 AS mean_wait2,
       median1 AS median_wait1, median2 AS median_wait2, sqrt(var1) AS std1, sqrt(var2) AS std2,
       {_T_TEST_COLUMNS}
FROM compared
"""


def mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Mann-Whitney U test between the two provinces of each request."""
    star = Star.from_parquet(spark, data_dir)
    return two_sample.mann_whitney(star, star.table("comparison_requests"))


# P-values are omitted: the exact method needs an enumeration that SQL cannot express.
MANN_WHITNEY_SQL = f"""{_EXACT_SAMPLES}
, ranked AS (
    SELECT *, rank() OVER (PARTITION BY request_id ORDER BY v)
              + (count(*) OVER (PARTITION BY request_id, v) - 1) / 2 AS midrank
    FROM samples
)
SELECT request_id, count(*) FILTER (side = 1) AS n1, count(*) FILTER (side = 2) AS n2,
       sum(midrank) FILTER (side = 1) - n1 * (n1 + 1) / 2 AS u_statistic,
       if(count(DISTINCT v) = count(*) AND least(n1, n2) <= 8, 'exact', 'asymptotic') AS method
FROM ranked GROUP BY request_id HAVING n1 > 0 AND n2 > 0
"""


def comparison_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return t-test, Mann-Whitney and effect size results per request, or `insufficient_data`."""
    star = Star.from_parquet(spark, data_dir)
    return two_sample.comparison_answers(star, star.table("comparison_requests"))


COMPARISON_ANSWERS_SQL = f"""{_EXACT_SAMPLES}
SELECT request_id, province1, province2, procedure_name,
       if(u_statistic IS NULL, 'insufficient_data', 'answered') AS status,
       (SELECT count(*) FROM samples s WHERE s.request_id = r.request_id AND side = 1) sample_size1,
       (SELECT count(*) FROM samples s WHERE s.request_id = r.request_id AND side = 2) sample_size2,
       mean_wait1, mean_wait2, median_wait1, median_wait2, std1, std2, cohens_d, effect_size,
       t_statistic, p_value AS t_p_value, is_significant AS t_significant, u_statistic
FROM comparison_requests r
LEFT JOIN ({COMPARE_PROVINCES_SQL}) USING (request_id)
LEFT JOIN ({MANN_WHITNEY_SQL}) USING (request_id)
"""


def peer_effect_vs_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wait time effect size between each province and the rest of its region."""
    return two_sample.peer_effect_vs_region(Star.from_parquet(spark, data_dir))


PEER_EFFECT_VS_REGION_SQL = f"""
WITH waits AS (
    SELECT procedure_id, region, province_id, indicator_result AS v
    FROM fact_wait_times JOIN dim_provinces USING (province_id) JOIN dim_metrics USING (metric_id)
    WHERE metric_code = 'P50' AND province_name <> 'Nationwide' AND v IS NOT NULL
), own AS (
    SELECT province_id, procedure_id, region, count(*) AS n1, avg(v) AS mean1, var_samp(v) AS var1
    FROM waits GROUP BY ALL HAVING n1 > 1
), compared AS (
    SELECT own.*, count(DISTINCT waits.province_id) AS peer_provinces,
           count(*) AS n2, avg(v) AS mean2, var_samp(v) AS var2
    FROM own JOIN waits USING (procedure_id, region)
    WHERE own.province_id <> waits.province_id GROUP BY ALL HAVING n2 > 1
)
SELECT province_id, procedure_id, region, peer_provinces, n1, n2, mean1 - mean2 AS mean_difference,
       d AS cohens_d, {_EFFECT_SIZE} AS effect_size
FROM (SELECT *, {_COHENS_D} AS d FROM compared)
"""


def peer_effect_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise wait time effect sizes between provinces in a region, per procedure."""
    return two_sample.peer_effect_sizes(Star.from_parquet(spark, data_dir))


PEER_EFFECT_SIZES_SQL = f"""
WITH samples AS (
    SELECT procedure_id, region, province_id,
           count(indicator_result), avg(indicator_result), var_samp(indicator_result)
    FROM fact_wait_times JOIN dim_provinces USING (province_id) JOIN dim_metrics USING (metric_id)
    WHERE metric_code = 'P50' AND province_name <> 'Nationwide'
    GROUP BY ALL HAVING count(indicator_result) > 1
), compared AS (
    SELECT *, {_COHENS_D} AS d
    FROM samples a (procedure_id, region, province_id1, n1, mean1, var1)
    JOIN samples b (procedure_id, region, province_id2, n2, mean2, var2)
        USING (procedure_id, region)
    WHERE province_id1 < province_id2
)
SELECT procedure_id, province_id1, province_id2, region, n1, n2, mean1 - mean2 AS mean_difference,
       d AS cohens_d, {_EFFECT_SIZE} AS effect_size
FROM compared
"""


def trend_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the linear trend of each series is statistically significant."""
    waits_df = Star.from_parquet(spark, data_dir).named(P50, national=True)
    return trend_tests.trend_significance(waits_df)


TREND_SIGNIFICANCE_SQL = f"""{WITH_FACTS}{linear_fit_ctes("all_waits")}
, tested AS (
    SELECT *, n - 2 AS df, sqrt(explained * df / nullif(variance - explained, 0)) AS t
    FROM fits WHERE sxx > 0
)
SELECT province_name, procedure_name, n AS data_points, year_range, slope,
       if(syy = 0, 0, r_squared) AS r_squared,
       CASE WHEN syy = 0 THEN 1 WHEN t IS NULL THEN 0 ELSE {_STUDENT_P} END AS p_value,
       p_value < 0.05 AS is_significant, if(is_significant, lower(heading), NULL) AS direction,
       CASE WHEN NOT is_significant THEN NULL WHEN 10 * explained > 7 * variance THEN 'strong'
            WHEN 10 * explained > 4 * variance THEN 'moderate' ELSE 'weak' END AS strength
FROM tested
"""


def mann_kendall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Mann-Kendall test for a monotonic, not necessarily linear, trend in each series."""
    return trend_tests.mann_kendall(
        Star.from_parquet(spark, data_dir).named(P50, national=True)
    )


MANN_KENDALL_SQL = f"""{WITH_FACTS}
, rises AS (
    SELECT province_name, procedure_name, count(DISTINCT a.wait_time_id) AS n,
           sum(if(a.data_year < b.data_year, sign(b.v - a.v), 0))::BIGINT AS s,
           (s - sign(s)) / sqrt(n * (n - 1) * (2 * n + 5) / 18) AS z
    FROM all_waits a JOIN all_waits b USING (province_name, procedure_name)
    GROUP BY province_name, procedure_name HAVING n >= 3
)
SELECT province_name, procedure_name, n AS data_points, s AS s_statistic, z AS z_score,
       {_NORMAL_P} AS p_value, p_value < 0.05 AS is_significant
FROM rises
"""


def trend_test_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slope test and Mann-Kendall results per series, or `insufficient_data`."""
    return trend_tests.trend_answers(Star.from_parquet(spark, data_dir))


TREND_TEST_ANSWERS_SQL = f"""{WITH_FACTS}
, series AS (
    SELECT province_name, procedure_name, count(v) AS data_points
    FROM facts WHERE metric_code = 'P50' GROUP BY ALL
), tested AS (
    SELECT province_name, procedure_name, year_range, slope, r_squared,
           line.p_value AS slope_p_value, line.is_significant AS slope_significant,
           s_statistic AS mk_statistic, mk.p_value AS mk_p_value,
           mk.is_significant AS mk_significant, direction, strength
    FROM ({TREND_SIGNIFICANCE_SQL}) line
    JOIN ({MANN_KENDALL_SQL}) mk USING (province_name, procedure_name)
)
SELECT province_name, procedure_name, if(slope IS NULL, 'insufficient_data', 'answered') AS status,
       * EXCLUDE (province_name, procedure_name)
FROM series LEFT JOIN tested USING (province_name, procedure_name)
"""
