"""Skew-tolerant `lag` and `row_number` for groups of any size.

A window function sorts each group in a single task, and regular groups still use that path. Hot
(very large) groups are instead range-partitioned into consecutive slices. Each slice is sorted
independently, and only its boundary rows are combined with those of other slices. When there are
no hot groups, adaptive query execution prunes that branch from the plan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    isnull,
    lag,
    lead,
    spark_partition_id,
    when,
)

from waitscope.plans.joins import lookup_join
from waitscope.plans.resources import materialize, get_int_setting

HOT_GROUP_ROWS_SETTING = "spark.waitscope.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 50_000

# Caps the broadcast list of hot groups. Any group cut off by the cap has under 1/10,000 of the rows.
_MAX_HOT_GROUPS = 10_000

# Expected number of sampled rows for a group whose size is at the hot group threshold.
_SAMPLE_ROWS = 100


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the row count above which a group is split into slices."""
    return get_int_setting(spark, HOT_GROUP_ROWS_SETTING, DEFAULT_HOT_GROUP_ROWS)


def find_hot_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Eagerly count rows per group and return the keys of up to `_MAX_HOT_GROUPS` hot groups.

    Pass the result as `hot_groups` to skip the scan that computes group sizes. It only determines
    which groups are sliced, so it never affects results.
    """
    largest_groups_df = _find_largest_groups(
        df, keys, get_hot_group_threshold(df.sparkSession)
    )
    return df.sparkSession.createDataFrame(
        largest_groups_df.toArrow(), largest_groups_df.schema
    )


def with_lag_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    names: Sequence[str],
    *,
    ranged: bool = False,
    hot_groups: DataFrame | None = None,
) -> DataFrame:
    """Add the columns `names`, holding `value_col` lagged by 1, 2, ... rows within each group.

    `order_cols` sort ascending with nulls first and must be unique within a group. With `ranged`,
    regular groups are range-partitioned by key, which costs an extra scan to sample the bounds.
    """
    max_lag = len(names)

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: lag(value_col, offset).over(window)
            for offset, name in enumerate(names, 1)
        }

    regular_df, hot_df = _split_hot_groups(df, keys, hot_groups)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_cols)
    sliced_df = _with_slice_id(hot_df, keys, order_cols).withColumns(
        {
            **build_lag_columns(slice_window),
            "_opens": lag("_slice", max_lag).over(slice_window).isNull(),
            "_closes": lead("_slice", max_lag).over(slice_window).isNull(),
        }
    )
    boundary_lags = build_lag_columns(
        _build_boundary_window(keys, expr("_opens OR _closes")).orderBy(*order_cols)
    )
    is_slice_start = col("_opens")
    corrected_df = sliced_df.withColumns(
        {
            name: when(is_slice_start, boundary_lags[name]).otherwise(col(name))
            for name in names
        }
    )
    group_window = Window.partitionBy(*keys).orderBy(*order_cols)
    if ranged:
        regular_df = regular_df.repartitionByRange(*keys)
    return regular_df.withColumns(build_lag_columns(group_window)).unionByName(
        corrected_df.select(*df.columns, *names)
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add the 1-based row number within each group as the bigint column `output_col`.

    `order_cols` sort ascending with nulls first and must be unique within a group.
    """
    regular_df, hot_df = _split_hot_groups(df, keys)
    slice_window = Window.partitionBy(*keys, "_slice")
    is_slice_start = col("_place") == 1
    slice_offset = F.sum("_size").over(
        _build_boundary_window(keys, is_slice_start).orderBy("_slice")
    ) - col("_size")
    numbered_df = (
        _with_slice_id(hot_df, keys, order_cols)
        .withColumn("_place", F.row_number().over(slice_window.orderBy(*order_cols)))
        .withColumn("_size", count("*").over(slice_window))
        .withColumn("_offset", when(is_slice_start, slice_offset))
        .select(
            *df.columns,
            (F.max("_offset").over(slice_window) + col("_place")).alias(output_col),
        )
    )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return regular_df.withColumn(output_col, row_number.cast("bigint")).unionByName(
        numbered_df
    )


def select_context_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    is_marked: Column,
    *,
    before: int,
    after: int,
    hot_groups: DataFrame | None = None,
) -> DataFrame:
    """Return each marked row with up to `before` preceding and `after` following rows of its group.

    For a hot group that contains a marked row, the boundary rows of its slices are also returned.
    """

    def is_near_marked_row(window: WindowSpec) -> Column:
        return F.max(is_marked).over(window.rowsBetween(-after, before))

    regular_df, hot_df = _split_hot_groups(df, keys, hot_groups)
    marked_groups_df = broadcast(hot_df.filter(is_marked).select(*keys).distinct())
    group_window = Window.partitionBy(*keys).orderBy(*order_cols)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_cols)
    is_slice_start = lag("_slice", after).over(slice_window).isNull()
    is_slice_end = lead("_slice", before).over(slice_window).isNull()
    sliced_df = _with_slice_id(
        lookup_join(hot_df, marked_groups_df, keys, "left_semi"), keys, order_cols
    )
    return (
        regular_df.withColumn("_near", is_near_marked_row(group_window))
        .unionByName(
            sliced_df.withColumn(
                "_near",
                is_near_marked_row(slice_window) | is_slice_start | is_slice_end,
            ).drop("_slice")
        )
        .filter("_near")
        .drop("_near")
    )


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into regular and hot groups, for data in which most groups are tiny.

    Exact counts would shuffle nearly every row, so group sizes are estimated from a sample. The
    estimate only affects which output a group goes to; a group is never split between the two.
    """
    threshold = get_int_setting(
        df.sparkSession, HOT_GROUP_ROWS_SETTING, DEFAULT_HOT_GROUP_ROWS
    )
    sample_fraction = _SAMPLE_ROWS / max(threshold, _SAMPLE_ROWS)
    sample_df = df.select(*keys).sample(fraction=sample_fraction, seed=0)
    return _split_by_groups(
        df,
        materialize(_find_largest_groups(sample_df, keys, threshold * sample_fraction)),
    )


def _split_hot_groups(
    df: DataFrame, keys: Sequence[str], hot_groups: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of regular groups and the rows of hot groups."""
    if hot_groups is None:
        return _split_by_groups(
            df, _find_largest_groups(df, keys, get_hot_group_threshold(df.sparkSession))
        )
    regular_df, hot_df = _split_by_groups(df, hot_groups)
    # Unlike the join, an IN filter can be pushed down to the Parquet reader.
    first_key_values = {group[keys[0]] for group in hot_groups.collect()} - {None}
    return regular_df, hot_df.filter(
        col(keys[0]).isin(first_key_values) | isnull(keys[0])
    )


def _find_largest_groups(
    df: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("_size"))
        .filter(col("_size") > threshold)
        .orderBy(desc("_size"), *keys)
        .limit(_MAX_HOT_GROUPS)
        .select(*keys)
    )


def _split_by_groups(
    df: DataFrame, groups_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    hot_groups = broadcast(groups_df)
    keys = groups_df.columns
    return lookup_join(df, hot_groups, keys, "left_anti"), lookup_join(
        df, hot_groups, keys, "left_semi"
    )


def _with_slice_id(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add `_slice`, a range partition ID that is non-decreasing in each group's sort order.

    Range bounds are resampled for each consumer of the result, so it must have only one consumer.
    """
    return df.repartitionByRange(*keys, *order_cols).withColumn(
        "_slice", spark_partition_id()
    )


def _build_boundary_window(keys: Sequence[str], is_boundary: Column) -> WindowSpec:
    """Build a window with a group's boundary rows in one partition and other rows partitioned by slice."""
    return Window.partitionBy(*keys, when(~is_boundary, col("_slice")))
