"""Queries that provide the data for the dashboard charts."""

from pyspark.sql import DataFrame, SparkSession

from waitscope.domain import COVERED_YEARS, P50, TREND_YEARS, YearRange
from waitscope.operators import charts, sketches
from waitscope.queries.compliance import BENCHMARK_ANALYSIS_SQL
from waitscope.queries.shared_sql import WITH_FACTS
from waitscope.sources.star import Star

PANELS = ("90th Percentile", "50th Percentile", "% Meeting Benchmark")


def overview_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, median, min and max of median waits in the dashboard's default years."""
    return charts.overview_stats(_read_median_waits(spark, data_dir, TREND_YEARS))


OVERVIEW_STATS_SQL = f"""{WITH_FACTS}
SELECT count(*) AS record_count, avg(v) AS avg_wait, median(v::DOUBLE) AS median_wait,
       min(v) AS min_wait, max(v) AS max_wait
FROM waits WHERE data_year BETWEEN 2018 AND 2023
"""


def procedure_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average median wait per procedure, ranked from shortest to longest."""
    return charts.procedure_averages(_read_median_waits(spark, data_dir, TREND_YEARS))


PROCEDURE_AVERAGES_SQL = f"""{WITH_FACTS}
SELECT procedure_name, count(*) AS record_count, sum(cents) / (100 * count(*)) AS avg_wait,
       row_number() OVER (ORDER BY avg_wait, procedure_name)::INTEGER AS position
FROM waits WHERE data_year BETWEEN 2018 AND 2023 GROUP BY procedure_name
"""


def yearly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average median wait per year and procedure for the trend lines."""
    return charts.yearly_averages(_read_median_waits(spark, data_dir))


YEARLY_AVERAGES_SQL = f"""{WITH_FACTS}
SELECT data_year, procedure_name, count(*) AS record_count, avg(v) AS avg_wait
FROM waits WHERE data_year BETWEEN 2008 AND 2023 GROUP BY ALL
"""


def heatmap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cell of the province-by-procedure heatmap, including empty cells.

    `heatmap_wide` returns the same values pivoted to one column per procedure.
    """
    return charts.heatmap_matrix(_read_median_waits(spark, data_dir))


HEATMAP_MATRIX_SQL = f"""{WITH_FACTS}
, means AS (
    SELECT province_name, procedure_name, avg(v) AS avg_wait
    FROM waits WHERE data_year BETWEEN 2008 AND 2023 GROUP BY ALL
), places AS (
    SELECT province_name, unnest((SELECT list(DISTINCT procedure_name) FROM means)) procedure_name
    FROM means GROUP BY province_name
)
SELECT places.*, dense_rank() OVER (ORDER BY procedure_name)::INTEGER AS column_position, avg_wait
FROM places LEFT JOIN means USING (province_name, procedure_name)
"""


def heatmap_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heatmap pivoted to one row per province and one column per procedure."""
    return charts.heatmap_wide(_read_median_waits(spark, data_dir))


def wait_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of median waits per procedure."""
    return charts.wait_distribution(_read_median_waits(spark, data_dir))


WAIT_DISTRIBUTION_SQL = f"""{WITH_FACTS}
, boxed AS (
    SELECT *, quantile_cont(cents::DOUBLE, [0.25, 0.5, 0.75]) OVER (PARTITION BY procedure_name) q,
           cents BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS is_within
    FROM waits WHERE data_year BETWEEN 2008 AND 2023
)
SELECT procedure_name, count(*) AS record_count,
       q[1] / 100 AS q1, q[2] / 100 AS median_wait, q[3] / 100 AS q3,
       min(v) FILTER (is_within) AS lower_whisker, max(v) FILTER (is_within) AS upper_whisker,
       count(*) FILTER (NOT is_within) AS outlier_count
FROM boxed GROUP BY ALL
"""


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate wait time quantiles per procedure, by year and across all years."""
    return sketches.approx_wait_quantiles(Star.from_parquet(spark, data_dir))


def multi_metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for a chart with one panel per wait metric and one for compliance."""
    return charts.multi_metric_series(Star.from_parquet(spark, data_dir), PANELS)


MULTI_METRIC_SERIES_SQL = f"""{WITH_FACTS}
SELECT wait_time_id, list_position({list(PANELS)}, metric_name) AS panel, metric_name,
       province_name, procedure_name, data_year, v AS wait_time_value
FROM provincial WHERE v IS NOT NULL AND data_year BETWEEN 2018 AND 2023 AND metric_name IN {PANELS}
"""


def benchmark_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data of compliance versus median wait for the reporting year."""
    return charts.benchmark_points(Star.from_parquet(spark, data_dir))


BENCHMARK_POINTS_SQL = f"""
SELECT province_name AS province, procedure_name AS procedure, data_year,
       median_wait_time AS median_wait, benchmark_compliance AS compliance, total_volume AS volume,
       compliance_category AS category, compliance_target AS target
FROM ({BENCHMARK_ANALYSIS_SQL}) WHERE data_year = 2023
"""


def _read_median_waits(
    spark: SparkSession, data_dir: str, years: YearRange = COVERED_YEARS
) -> DataFrame:
    return Star.from_parquet(spark, data_dir).named(P50, years=years)
