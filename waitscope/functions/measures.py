"""Expressions that select and aggregate metric values from facts with a `metric_code` column."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from waitscope.domain import VALUE_COLUMN, VOL

# Values have at most eight integer digits, so rank * multiplier + value sorts by rank first.
# A null (suppressed) value is encoded as half the multiplier.
_RANK_MULTIPLIER = 10**9


def metric_value(metric: str) -> Column:
    """Return the fact's value if its `metric_code` matches `metric`, else null."""
    return when(col("metric_code") == metric, col(VALUE_COLUMN))


def max_metric_value(metric: str) -> Column:
    """Aggregate to the metric's maximum value, so that duplicate facts count once."""
    return F.max(metric_value(metric))


def min_value_by_rank(rank: Column, value: Column) -> Column:
    """Aggregate to the minimum value among the rows with the lowest integer `rank`, nulls last.

    Rows with a null rank are ignored. Rank and value are packed into one number, since the minimum
    of a struct would make Spark use a sort aggregate instead of a hash aggregate.
    """
    offset = rank.cast("decimal(11,0)") * _RANK_MULTIPLIER
    null_sentinel = lit(_RANK_MULTIPLIER // 2)
    min_value = F.min(offset + coalesce(value, null_sentinel)) - F.min(offset)
    return when(min_value < null_sentinel, min_value).cast("decimal(10,2)")


def volume_total() -> Column:
    """Sum a group's volumes; 0 if it has none, null if it contains only suppressed volumes."""
    return F.sum(metric_value(VOL).otherwise(0)).cast("decimal(20,2)")


def province_with_min(value: Column) -> Column:
    """Aggregate to the `province_name` with the minimum non-null value, breaking ties by name."""
    candidate = when(value.isNotNull(), struct(value, "province_name"))
    return F.min(candidate)["province_name"]
