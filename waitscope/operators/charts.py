"""Datasets for the dashboard charts.

Most functions take `waits`: the facts for one metric with dimension names joined, as returned by
`Star.named` for the dashboard's filters.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    row_number,
    struct,
    when,
)

from waitscope.domain import (
    PROVINCE_PROCEDURE_COLUMNS,
    REPORT_YEAR,
    TREND_YEARS,
    VALUE_COLUMN,
    YearRange,
)
from waitscope.functions.exact import mean, exact_divide
from waitscope.operators.choices import with_filter_scope
from waitscope.operators.compliance import benchmark_analysis
from waitscope.plans import histograms
from waitscope.plans.joins import cross_join_catalog, lookup_join
from waitscope.plans.resources import materialize
from waitscope.sources.star import Star

# Maximum box plot whisker length, as a multiple of the interquartile range.
WHISKER_IQR_FACTOR = Decimal("1.5")


def overview_stats(waits: DataFrame) -> DataFrame:
    """Compute the count, mean, median, minimum and maximum of all wait times."""
    return _summarize_value_counts(histograms.value_counts(waits, [], VALUE_COLUMN), [])


def overview_stats_by_filter(waits: DataFrame) -> DataFrame:
    """Compute `overview_stats` for each province and procedure filter pair, including 'all'."""
    keys = ["scope", *PROVINCE_PROCEDURE_COLUMNS]
    scopes_expr = """stack(4,
        'all', 'all', 'all',
        'province', province_name, 'all',
        'procedure', 'all', procedure_name,
        'pair', province_name, procedure_name
    ) AS (scope, province_name, procedure_name)"""
    return _summarize_value_counts(
        histograms.value_counts(
            waits.selectExpr(scopes_expr, VALUE_COLUMN), keys, VALUE_COLUMN
        ),
        keys,
    )


def procedure_averages(waits: DataFrame) -> DataFrame:
    """Compute the mean wait per procedure, ranked from shortest to longest."""
    # The unpartitioned window is safe because its input has only one row per procedure.
    position = row_number().over(Window.orderBy("avg_wait", "procedure_name"))
    return (
        waits.groupBy("procedure_name")
        .agg(count("*").alias("record_count"), mean(VALUE_COLUMN).alias("avg_wait"))
        .withColumn("position", position)
    )


def yearly_averages(waits: DataFrame) -> DataFrame:
    """Compute the mean wait per year and procedure."""
    return waits.groupBy("data_year", "procedure_name").agg(
        count("*").alias("record_count"), mean(VALUE_COLUMN).alias("avg_wait")
    )


def yearly_averages_by_filter(
    waits: DataFrame, province_filters: DataFrame
) -> DataFrame:
    """Compute `yearly_averages` for each province filter value, including 'all'."""
    yearly_totals = waits.groupBy(*PROVINCE_PROCEDURE_COLUMNS, "data_year").agg(
        F.sum(VALUE_COLUMN).alias("total"), count("*").alias("size")
    )
    record_count = F.sum("size")
    return with_filter_scope(
        lookup_join(yearly_totals, province_filters, ["province_name"], "inner")
        .groupBy("chosen_province", "procedure_name", "data_year")
        .agg(
            record_count.alias("record_count"),
            exact_divide(F.sum("total"), record_count).alias("avg_wait"),
        )
    )


def heatmap_matrix(waits: DataFrame) -> DataFrame:
    """Return the mean wait for each cell of the province-by-procedure matrix, or null if empty."""
    means = _mean_by_province_procedure(waits)
    matrix_columns = (
        means.select("procedure_name")
        .distinct()
        .withColumn(
            "column_position", row_number().over(Window.orderBy("procedure_name"))
        )
    )
    # Each map is bounded: it holds at most one entry per procedure in the catalog.
    matrix_rows = means.groupBy("province_name").agg(
        map_from_entries(collect_list(struct("procedure_name", "avg_wait"))).alias(
            "line"
        )
    )
    return cross_join_catalog(matrix_rows, matrix_columns).selectExpr(
        *PROVINCE_PROCEDURE_COLUMNS,
        "column_position",
        "line[procedure_name] AS avg_wait",
    )


def heatmap_wide(
    waits: DataFrame, procedures: Sequence[str] | None = None
) -> DataFrame:
    """Pivot the heatmap to one row per province and one column per procedure.

    Without `procedures`, Spark first collects the distinct ones, up to `spark.sql.pivotMaxValues`.
    """
    means = _mean_by_province_procedure(waits)
    return (
        means.groupBy("province_name")
        .pivot("procedure_name", procedures)
        .max("avg_wait")
    )


def wait_distribution(waits: DataFrame) -> DataFrame:
    """Compute exact box plot statistics per procedure: quartiles, whiskers and outlier count."""
    keys = ["procedure_name"]
    counts = histograms.value_counts(waits, keys, VALUE_COLUMN)
    quartiles = (
        histograms.with_cumulative_counts(counts, keys, VALUE_COLUMN)
        .groupBy(*keys)
        .agg(
            histograms.quantile(VALUE_COLUMN, 0.25).alias("q1"),
            histograms.median(VALUE_COLUMN).alias("median_wait"),
            histograms.quantile(VALUE_COLUMN, 0.75).alias("q3"),
        )
    )
    wait = col(VALUE_COLUMN)
    q1 = col("q1")
    q3 = col("q3")
    max_whisker_length = (q3 - q1) * WHISKER_IQR_FACTOR
    is_inlier = wait.between(q1 - max_whisker_length, q3 + max_whisker_length)
    return (
        lookup_join(counts, quartiles, keys)
        .groupBy(*keys)
        .agg(
            F.sum("frequency").alias("record_count"),
            F.max(q1).cast("double").alias("q1"),
            F.max("median_wait").alias("median_wait"),
            F.max(q3).cast("double").alias("q3"),
            F.min(when(is_inlier, wait)).alias("lower_whisker"),
            F.max(when(is_inlier, wait)).alias("upper_whisker"),
            F.sum(when(is_inlier, 0).otherwise(col("frequency"))).alias(
                "outlier_count"
            ),
        )
    )


def multi_metric_series(
    star: Star, metric_names: Sequence[str], years: YearRange = TREND_YEARS
) -> DataFrame:
    """Return the points for a chart with one panel per metric, numbered in `metric_names` order."""
    panel = array_position(
        lit(list(metric_names)).cast("array<string>"), col("metric_name")
    )
    return (
        star.of_metrics(col("metric_name").isin(*metric_names))
        .named(years=years)
        .select(
            "wait_time_id",
            panel.cast("int").alias("panel"),
            "metric_name",
            *PROVINCE_PROCEDURE_COLUMNS,
            "data_year",
            col(VALUE_COLUMN).alias("wait_time_value"),
        )
    )


def benchmark_points(
    star: Star, province: str | None = None, year: int | None = REPORT_YEAR
) -> DataFrame:
    """Return the points and target line for the scatter plot of compliance vs. median wait."""
    return benchmark_analysis(star, province, year).selectExpr(
        "province_name AS province",
        "procedure_name AS procedure",
        "data_year",
        "median_wait_time AS median_wait",
        "benchmark_compliance AS compliance",
        "total_volume AS volume",
        "compliance_category AS category",
        "compliance_target AS target",
    )


def _mean_by_province_procedure(waits: DataFrame) -> DataFrame:
    """Compute mean waits, materialized because a heatmap reads them for both columns and rows."""
    return materialize(
        waits.groupBy(*PROVINCE_PROCEDURE_COLUMNS).agg(
            mean(VALUE_COLUMN).alias("avg_wait")
        )
    )


def _summarize_value_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        histograms.with_cumulative_counts(counts, keys, VALUE_COLUMN)
        .groupBy(*keys)
        .agg(
            coalesce(F.max("group_size"), lit(0)).alias("record_count"),
            F.max(histograms.group_mean()).alias("avg_wait"),
            histograms.median(VALUE_COLUMN).alias("median_wait"),
            F.min(VALUE_COLUMN).alias("min_wait"),
            F.max(VALUE_COLUMN).alias("max_wait"),
        )
    )
