"""Least-squares trend fitting for all series at once.

A fit needs only power sums of year and value, which support map-side aggregation, so no series
is ever collected. The sums are exact, so labels at a threshold are deterministic regardless of
partitioning.

The functions take `waits`: facts for a single metric with dimension names, from `Star.named`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from waitscope.domain import (
    MIN_TREND_POINTS,
    NATIONAL_NAME,
    PROVINCE_PROCEDURE_COLUMNS,
    VALUE_COLUMN,
)
from waitscope.functions import labels
from waitscope.functions.exact import (
    cross_difference,
    exact_cross_difference,
    percent_change,
    exact_divide,
)
from waitscope.functions.measures import min_value_by_rank

# Years are offset from this base to keep their powers small.
_BASE_YEAR = 2015
# Identifies a reporting area within a province. Also the tie-breaker for facts in the same year.
_AREA_KEYS = ("reporting_level_id", "region_name")
# Each sum is named after its factors: `xxy` is the sum of year * year * value.
_POWER_SUMS = {
    "n": "count(*)",
    "x": "sum(year)",
    "xx": "CAST(sum(year * year) AS decimal(19,0))",
    "xxx": "sum(double(year * year) * year)",
    "xxxx": "sum(double(year * year) * (year * year))",
    "y": "sum(value)",
    "xy": "sum(year * value)",
    "xxy": "sum(year * year * value)",
    "yy": "sum(value * value)",
}


def fit_trends(waits: DataFrame) -> DataFrame:
    """Fit linear and quadratic trends to each province and procedure with enough data points.

    A constant series has slope 0 and R-squared 1. Any other single-year series has slope 0 and
    R-squared 0. Spark prunes the columns that the caller does not select.
    """
    slope = col("slope")
    r_squared = col("r_squared")
    first_wait = col("first_year_wait")
    last_wait = col("last_year_wait")
    pct_change = percent_change(first_wait, last_wait)
    return (
        _with_centred_sums(_power_sums_by_series(waits))
        .withColumns(
            {
                "slope": expr("IF(is_flat OR is_one_year, 0, s_xy / s_xx)"),
                "r_squared": expr(
                    "CASE WHEN is_flat THEN 1 WHEN is_one_year THEN 0"
                    " ELSE least(s_xy * s_xy / (s_xx * s_yy), 1) END"
                ),
            }
        )
        .select(
            *PROVINCE_PROCEDURE_COLUMNS,
            col("n").alias("data_points"),
            concat_ws("-", "first_year", "last_year").alias("year_range"),
            "is_flat",
            "is_one_year",
            slope,
            expr(f"double(y) / n - slope * (x / n + {_BASE_YEAR}) AS intercept"),
            r_squared,
            least(r_squared + _quadratic_r_squared_gain(), lit(1.0)).alias(
                "quadratic_r_squared"
            ),
            first_wait,
            last_wait,
            (last_wait - first_wait).alias("absolute_change"),
            pct_change.alias("percent_change"),
            exact_divide(col("y"), col("n")).alias("average_wait"),
            expr("sqrt(greatest(s_yy, 0)) / n AS value_deviation"),
            expr("sqrt(greatest(unexplained, 0)) / n AS residual_deviation"),
            labels.trend_category(slope, r_squared).alias("trend_category"),
        )
    )


def linear_trends(waits: DataFrame) -> DataFrame:
    """Return each series' linear trend; `volatility` is the standard deviation of its values."""
    return fit_trends(waits).selectExpr(
        *PROVINCE_PROCEDURE_COLUMNS,
        "data_points AS years_of_data",
        "slope",
        "r_squared",
        "percent_change",
        "trend_category",
        "first_year_wait",
        "last_year_wait",
        "average_wait",
        "value_deviation AS volatility",
    )


def trend_category_counts(waits: DataFrame) -> DataFrame:
    """Return the count and percentage of series in each `linear_trends` category."""
    counts = (
        fit_trends(waits)
        .groupBy("trend_category")
        .agg(count("*").alias("series_count"))
    )
    return counts.withColumn(
        "share_pct", col("series_count") * 100 / _count_series_where(lit(True))
    )


def trend_metrics(waits: DataFrame) -> DataFrame:
    """Return linear and quadratic fit metrics for each series.

    `volatility` is the standard deviation of the linear fit's residuals.
    """
    return fit_trends(waits).selectExpr(
        *PROVINCE_PROCEDURE_COLUMNS,
        "data_points",
        "year_range",
        "slope",
        "intercept",
        "r_squared",
        "quadratic_r_squared",
        "first_year_wait",
        "last_year_wait",
        "absolute_change",
        "percent_change",
        "residual_deviation AS volatility",
        "try_divide(value_deviation, average_wait) AS coefficient_of_variation",
    )


def trend_classification(waits: DataFrame) -> DataFrame:
    """Return the classification, strength and description of each series' trend."""
    description = labels.trend_description(col("slope"), col("r_squared"))
    return _fit_and_classify(waits).select(
        *PROVINCE_PROCEDURE_COLUMNS,
        "trend_classification",
        "trend_strength",
        description.alias("trend_description"),
    )


def comprehensive_trends(
    waits: DataFrame, national_name: str = NATIONAL_NAME
) -> DataFrame:
    """Return classified trends for the province, procedure and national scopes."""
    scopes = when(col("province_name") == national_name, lit(["national"])).otherwise(
        lit(["province", "procedure"])
    )
    return _fit_and_classify(waits).select(
        explode(scopes).alias("scope"),
        *PROVINCE_PROCEDURE_COLUMNS,
        "data_points",
        "slope",
        "r_squared",
        "percent_change",
        "trend_classification",
        "trend_strength",
    )


def trend_summary(waits: DataFrame) -> DataFrame:
    """Count series per trend classification, with totals. Decreasing waits count as improving."""
    classification = col("trend_classification")
    is_improving = classification.endswith("Decreasing")
    is_worsening = classification.endswith("Increasing")
    return (
        _fit_and_classify(waits)
        .groupBy(classification)
        .agg(count("*").alias("series_count"))
        .withColumns(
            {
                "total_trends_analyzed": _count_series_where(lit(True)),
                "improving_trends": _count_series_where(is_improving),
                "worsening_trends": _count_series_where(is_worsening),
                "stable_trends": _count_series_where(~is_improving & ~is_worsening),
            }
        )
    )


def _fit_and_classify(waits: DataFrame) -> DataFrame:
    slope = col("slope")
    r_squared = col("r_squared")
    return fit_trends(waits).withColumns(
        {
            "trend_classification": labels.trend_class(
                slope, r_squared, col("percent_change")
            ),
            "trend_strength": labels.trend_strength(r_squared),
        }
    )


def _count_series_where(condition: Column) -> Column:
    """Sum `series_count` where `condition` holds, over a global window of one row per label."""
    return F.sum(when(condition, col("series_count")).otherwise(0)).over(
        Window.partitionBy()
    )


def _power_sums_by_area(waits: DataFrame) -> DataFrame:
    """Compute `_POWER_SUMS`, min/max and first/last values per series and reporting area."""
    year, value = col("year"), col("value")
    return (
        waits.selectExpr(
            "*", f"bigint(data_year) - {_BASE_YEAR} AS year", f"{VALUE_COLUMN} AS value"
        )
        .groupBy(*PROVINCE_PROCEDURE_COLUMNS, *_AREA_KEYS)
        .agg(
            *(expr(f"{agg_sql} AS {name}") for name, agg_sql in _POWER_SUMS.items()),
            expr("min(value) AS least_y"),
            expr("max(value) AS greatest_y"),
            expr("min(year) AS least_x"),
            expr("max(year) AS greatest_x"),
            min_value_by_rank(year, value).alias("first_y"),
            (-min_value_by_rank(-year, -value)).alias("last_y"),
        )
    )


def _power_sums_by_series(waits: DataFrame) -> DataFrame:
    """Roll up the per-area aggregates to one row per series.

    Breaking ties by area name requires a sort, but only of the aggregates, not the fact rows.
    """
    area_sums = _power_sums_by_area(waits)
    return (
        area_sums.groupBy(*PROVINCE_PROCEDURE_COLUMNS)
        .agg(
            *(
                F.sum(name).cast(area_sums.schema[name].dataType).alias(name)
                for name in _POWER_SUMS
            ),
            expr("min(least_y) = max(greatest_y) AS is_flat"),
            expr("min(least_x) = max(greatest_x) AS is_one_year"),
            expr(f"min(least_x) + {_BASE_YEAR} AS first_year"),
            expr(f"max(greatest_x) + {_BASE_YEAR} AS last_year"),
            F.min(struct("least_x", *_AREA_KEYS, "first_y"))["first_y"].alias(
                "first_year_wait"
            ),
            F.max(struct("greatest_x", *_AREA_KEYS, "last_y"))["last_y"].alias(
                "last_year_wait"
            ),
            expr("min(least_x) AS least_x"),
            expr("max(greatest_x) AS greatest_x"),
        )
        .filter(col("n") >= MIN_TREND_POINTS)
    )


def _with_centred_sums(power_sums: DataFrame) -> DataFrame:
    """Add the (co)variances of x, y and q = x * x, and the residual variance, scaled by n * n."""
    covariance_terms = {
        "xx": ("n", "xx", "x", "x"),
        "xy": ("n", "xy", "x", "y"),
        "yy": ("n", "yy", "y", "y"),
    }
    # Use exact arithmetic here too: the residual of a good fit suffers catastrophic cancellation.
    determinant = coalesce(
        exact_cross_difference("exact_xx", "exact_yy", "exact_xy", "exact_xy").cast(
            "double"
        ),
        expr("s_xx * s_yy - s_xy * s_xy"),
    )
    return power_sums.select(
        "*",
        *(
            cross_difference(*terms).alias(f"s_{name}")
            for name, terms in covariance_terms.items()
        ),
        *(
            exact_cross_difference(*terms).alias(f"exact_{name}")
            for name, terms in covariance_terms.items()
        ),
        cross_difference("n", "xxy", "xx", "y").alias("s_qy"),
        expr("n * xxx - double(xx) * x AS s_qx"),
        expr("n * xxxx - double(xx) * xx AS s_qq"),
    ).withColumn("unexplained", coalesce(try_divide(determinant, "s_xx"), "s_yy"))


def _quadratic_r_squared_gain() -> Column:
    """Return the R-squared gain from a quadratic term, or 0 with under three distinct years."""
    return expr(
        """IF(is_flat OR (least_x + greatest_x) * x - xx - n * least_x * greatest_x = 0, 0,
              greatest(0, try_divide(pow(s_xx * s_qy - s_qx * s_xy, 2),
                                     s_xx * s_yy * (s_xx * s_qq - s_qx * s_qx))))"""
    )
