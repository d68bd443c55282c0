"""Exact ranks and quantiles from value counts, without sorting a whole group in one task.

Rows are first counted per distinct value, which supports map-side aggregation. Cumulative counts
are then computed within value buckets, each offset by the total count of the preceding buckets.
For values of type decimal(10,2), no window partition ever holds more than 200,000 rows.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first, isnotnull, when

from waitscope.functions.exact import exact_divide

BUCKET_WIDTH = 1000


def bucket_id(value_col: str) -> Column:
    """Return the index of the fixed-width bucket that contains the value."""
    return expr(f"floor(double({value_col}) / {BUCKET_WIDTH})")


def value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and non-null value, with its `frequency` and any `extra_aggs`."""
    non_null_df = df.filter(isnotnull(value_col))
    return non_null_df.groupBy(*keys, value_col).agg(
        count("*").alias("frequency"), *extra_aggs
    )


def with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add cumulative counts and group totals to value counts.

    Adds `below`, the number of rows in the group with a smaller value, and `group_size` and
    `group_total`, the count and sum of the group's values. `counts` is read twice; Spark reuses
    that computation unless `counts` has extra columns.
    """
    bucketed_counts = counts.withColumn("_band", bucket_id(value_col))
    group_window = Window.partitionBy(*keys)
    bucket_offsets = (
        bucketed_counts.groupBy(*keys, "_band")
        .agg(
            F.sum("frequency").alias("_size"),
            expr(f"sum(CAST({value_col} * frequency AS decimal(22,2))) AS _total"),
        )
        .select(
            *keys,
            "_band",
            (F.sum("_size").over(group_window.orderBy("_band")) - col("_size")).alias(
                "frequency"
            ),
            F.sum("_size").over(group_window).alias("group_size"),
            F.sum("_total")
            .over(group_window)
            .cast("decimal(22,2)")
            .alias("group_total"),
        )
    )
    # Each bucket's offset row has a null value, so it sorts first and seeds the window aggregates.
    cumulative_window = (
        Window.partitionBy(*keys, "_band")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed_counts.unionByName(bucket_offsets, allowMissingColumns=True)
        .select(
            *counts.columns,
            (F.sum("frequency").over(cumulative_window) - col("frequency")).alias(
                "below"
            ),
            first("group_size").over(cumulative_window).alias("group_size"),
            first("group_total").over(cumulative_window).alias("group_total"),
        )
        .filter(isnotnull(value_col))
    )


def cumulative_value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the value counts of `df` with cumulative counts and group totals."""
    return with_cumulative_counts(value_counts(df, keys, value_col), keys, value_col)


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate a group's cumulative counts into an exact, linearly interpolated quantile."""
    position = (col("group_size") - 1) * Decimal(str(probability))
    lower = F.max(when(col("below") <= position, col(value_col)))
    upper = F.max(when(col("below") - 1 < position, col(value_col)))
    return lower + (upper - lower) * (F.max(position) % 1)


def median(value_col: str) -> Column:
    """Aggregate a group's cumulative counts into the exact median, as a double."""
    return quantile(value_col, 0.5).cast("double")


def group_mean() -> Column:
    """Return the group mean for each row of cumulative counts."""
    return exact_divide(col("group_total"), col("group_size"))


def moments(value_col: str) -> list[Column]:
    """Aggregate a group's cumulative counts into its `size`, `total` and sum of `squares`."""
    return [
        F.max("group_size").alias("size"),
        F.max("group_total").alias("total"),
        expr(f"sum({value_col} * {value_col} * frequency) AS squares"),
    ]
