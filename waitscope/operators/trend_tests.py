"""Statistical significance tests for time series trends.

Both tests take `waits`: facts for a single metric with dimension names, from `Star.named`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, format_string, isnotnull, when

from waitscope.domain import (
    MIN_TREND_POINTS,
    P50,
    PROVINCE_PROCEDURE_COLUMNS,
    SERIES_SORT_COLUMNS,
    SIGNIFICANCE_LEVEL,
    VALUE_COLUMN,
)
from waitscope.functions import labels
from waitscope.functions.distributions import normal_p_value, student_p_value
from waitscope.functions.text import format_fixed_point
from waitscope.operators.trends import fit_trends
from waitscope.plans import histograms
from waitscope.plans.resources import materialize, estimate_task_count
from waitscope.sources.star import Star

# Bits of the year offset processed per radix pass. One pass distinguishes `_RADIX` years.
_DIGIT_BITS = 5
_RADIX = 1 << _DIGIT_BITS

# Sort memory per row, relative to a fact row. Rows carry one term per cumulative count.
_ROW_WEIGHT = 4


def trend_answers(
    star: Star, province: str | None = None, procedure: str | None = None
) -> DataFrame:
    """Run both trend tests on each median wait series, optionally filtered by exact name.

    A series with too few values, or with one year only, has the `status` 'insufficient_data'.
    """
    if procedure is not None:
        star = star.of_procedures(col("procedure_name") == procedure)
    facts = star.named(P50, national=True, nulls=True).select(
        *PROVINCE_PROCEDURE_COLUMNS, *SERIES_SORT_COLUMNS
    )
    if province is not None:
        facts = facts.filter(col("province_name") == province)
    facts = materialize(facts)
    waits = facts.filter(isnotnull(VALUE_COLUMN))
    slope_tests = trend_significance(waits).withColumnsRenamed(
        {"p_value": "slope_p_value", "is_significant": "slope_significant"}
    )
    mk_tests = mann_kendall(waits).selectExpr(
        *PROVINCE_PROCEDURE_COLUMNS,
        "s_statistic mk_statistic",
        "p_value mk_p_value",
        "is_significant mk_significant",
    )
    series_sizes = facts.groupBy(*PROVINCE_PROCEDURE_COLUMNS).agg(
        count(VALUE_COLUMN).alias("data_points")
    )
    return series_sizes.join(
        slope_tests.drop("data_points").join(mk_tests, [*PROVINCE_PROCEDURE_COLUMNS]),
        [*PROVINCE_PROCEDURE_COLUMNS],
        "left",
    ).select(
        *PROVINCE_PROCEDURE_COLUMNS,
        labels.answer_status(isnotnull("slope")).alias("status"),
        "data_points",
        "year_range",
        "slope",
        "r_squared",
        "slope_p_value",
        "slope_significant",
        *mk_tests.columns[len(PROVINCE_PROCEDURE_COLUMNS) :],
        "direction",
        "strength",
        "interpretation",
    )


def trend_significance(waits: DataFrame) -> DataFrame:
    """Run Student's t-test on the slope of each series that spans at least two years."""
    is_flat = col("is_flat")
    is_significant = col("is_significant")
    r_squared = col("r_squared")
    t_statistic = expr(
        "sqrt(r_squared * (data_points - 2)) * try_divide(value_deviation, residual_deviation)"
    )
    p_value = (
        when(is_flat, 1.0)
        .when(col("residual_deviation") == 0, 0.0)
        .otherwise(student_p_value(col("t"), col("data_points") - 2))
    )
    direction = when(col("slope") > 0, "increasing").otherwise("decreasing")
    significant_message = format_string(
        "Waits show a significant %s trend of %s fit (R-squared %s).",
        "direction",
        "strength",
        format_fixed_point(r_squared, 3),
    )
    return (
        fit_trends(waits)
        .filter("NOT is_one_year")
        .withColumn("t", t_statistic)
        .select(
            *PROVINCE_PROCEDURE_COLUMNS,
            "data_points",
            "year_range",
            "slope",
            when(is_flat, 0.0).otherwise(r_squared).alias("r_squared"),
            p_value.alias("p_value"),
        )
        .withColumn("is_significant", col("p_value") < SIGNIFICANCE_LEVEL)
        .withColumns(
            {
                "direction": when(is_significant, direction),
                "strength": when(
                    is_significant, labels.significant_trend_strength(r_squared)
                ),
            }
        )
        .withColumn(
            "interpretation",
            when(is_significant, significant_message).otherwise(
                "Waits show no significant trend."
            ),
        )
    )


def mann_kendall(waits: DataFrame) -> DataFrame:
    """Run the Mann-Kendall test on each series, with continuity correction but no tie correction.

    S is the number of concordant (increasing) pairs minus the number of discordant (decreasing)
    pairs. To avoid a self-join, pairs within a value bucket are counted from that bucket's value
    counts, and pairs across buckets from the bucket totals.
    """
    num_partitions = estimate_task_count(
        waits.sparkSession, _ROW_WEIGHT * waits.count()
    )
    counts = histograms.value_counts(
        waits, [*PROVINCE_PROCEDURE_COLUMNS, "data_year"], VALUE_COLUMN
    )
    counts = counts.withColumn("band", histograms.bucket_id(VALUE_COLUMN)).repartition(
        num_partitions, *PROVINCE_PROCEDURE_COLUMNS, "band"
    )
    series_window = Window.partitionBy(*PROVINCE_PROCEDURE_COLUMNS)
    bucket_counts = (
        counts.groupBy(*PROVINCE_PROCEDURE_COLUMNS, "data_year", "band")
        .agg(F.sum("frequency").alias("frequency"))
        .repartition(num_partitions, *PROVINCE_PROCEDURE_COLUMNS)
        .withColumn(
            "has_other_bands",
            F.min("band").over(series_window) < F.max("band").over(series_window),
        )
        .filter("has_other_bands")
    )
    within_bucket_terms = _compute_s_statistic_terms(
        counts, [*PROVINCE_PROCEDURE_COLUMNS, "band"], VALUE_COLUMN
    )
    cross_bucket_terms = _compute_s_statistic_terms(
        bucket_counts, PROVINCE_PROCEDURE_COLUMNS, "band"
    ).drop("points")
    z_score = "(double(s) - sign(s)) / sqrt(double(n) * (n - 1) * (2 * n + 5) / 18)"
    return (
        cross_bucket_terms.unionByName(within_bucket_terms, allowMissingColumns=True)
        .groupBy(*PROVINCE_PROCEDURE_COLUMNS)
        .agg(F.sum("points").alias("n"), F.sum("net_rises").alias("s"))
        .filter(col("n") >= MIN_TREND_POINTS)
        .selectExpr(
            *PROVINCE_PROCEDURE_COLUMNS,
            "n AS data_points",
            "try_cast(s AS bigint) AS s_statistic",
            f"{z_score} AS z_score",
        )
        .withColumn("p_value", normal_p_value(col("z_score")))
        .withColumn("is_significant", col("p_value") < SIGNIFICANCE_LEVEL)
    )


def _compute_s_statistic_terms(
    counts: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return terms that sum to each group's S statistic (`net_rises`) and size (`points`).

    Cumulative counts ordered by `order_col`, one per year, give the number of rows in earlier and
    later years with a value at or below the current row's; ties cancel out. A group that spans
    more than `_RADIX` years takes one pass per digit of the year offset, as in a radix sort.
    """
    group_window = Window.partitionBy(*keys)
    year = col("data_year").cast("bigint")
    window_spec = f"PARTITION BY {', '.join(keys)}, shift, block ORDER BY {order_col}"
    cumulative_counts_sql = ", ".join(
        f"sum(IF(digit < {digit}, frequency, 0)) OVER ({window_spec})"
        for digit in range(_RADIX + 1)
    )
    earlier_count = "before[digit]"
    later_count = f"before[{_RADIX}] - before[digit + 1]"
    return (
        counts.select(
            "*",
            (year - F.min(year).over(group_window)).alias("age"),
            (F.max(year).over(group_window) - F.min(year).over(group_window)).alias(
                "span"
            ),
        )
        .selectExpr(
            "*", f"explode(sequence(0, length(bin(span)) - 1, {_DIGIT_BITS})) AS shift"
        )
        .selectExpr(
            "*",
            f"shiftright(age, shift + {_DIGIT_BITS}) AS block",
            f"int(shiftright(age, shift) & {_RADIX - 1}) AS digit",
        )
        .selectExpr("*", f"array({cumulative_counts_sql}) AS before")
        .selectExpr(
            *PROVINCE_PROCEDURE_COLUMNS,
            f"CAST(frequency AS decimal(18,0)) * ({earlier_count} - ({later_count})) AS net_rises",
            "IF(shift = 0, frequency, 0) AS points",
        )
    )
