"""Deterministic arithmetic that is independent of row order and partitioning.

Measures are summed as decimals, which is exact, and cast to double only in the last step.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, rint, try_divide, when

_DENOISE_SCALE = 1e14


def exact_divide(total: Column, count: Column) -> Column:
    """Divide a two-decimal total by a count, giving the nearest double; null if the count is 0."""
    return try_divide((total * 100).cast("double"), count * 100)


def rounded_divide(total: Column, count: Column) -> Column:
    """Divide a decimal total by a count, rounding half away from zero to one decimal place."""
    return try_divide(total.cast("decimal(22,2)"), count).cast("decimal(10,1)")


def mean(value: Column | str) -> Column:
    """Aggregate a measure to its mean as a double; `avg` would keep only six decimal places."""
    return exact_divide(F.sum(value), F.count(value))


def rounded_mean(value: Column | str) -> Column:
    """Aggregate a measure to its mean, rounding half away from zero to one decimal place."""
    return rounded_divide(F.sum(value), F.count(value))


def rounded_percent(count: Column, total: Column) -> Column:
    """Return `count` as a percentage of `total`, to one decimal place; null if `total` is 0."""
    return try_divide(count.cast("decimal(19,0)") * 100, total).cast("decimal(4,1)")


def round_to_bigint(value: Column | str) -> Column:
    """Round a decimal half away from zero to a bigint. A plain cast would truncate."""
    return F.round(value).cast("bigint")


def percent_change(
    old: Column, new: Column, *, infinite_from_zero: bool = False
) -> Column:
    """Return the percentage change from `old` to `new` as a double.

    A change from 0 is null. With `infinite_from_zero` it is infinite for an increase, else 0.
    """
    change = try_divide(
        ((new - old) * 10000).cast("double"), (old * 100).cast("double")
    )
    if not infinite_from_zero:
        return change
    change_from_zero = when(new > 0, float("inf")).when(new <= 0, 0.0)
    return when(old == 0, change_from_zero).otherwise(change)


def exact_cross_difference(a: str, b: str, c: str, d: str) -> Column:
    """Compute `a * b - c * d` from the names of four exact numeric columns; null on overflow."""
    return expr(f"try_subtract(try_multiply({a}, {b}), try_multiply({c}, {d}))")


def cross_difference(a: str, b: str, c: str, d: str) -> Column:
    """Compute `a * b - c * d` as a double, avoiding catastrophic cancellation.

    Variances and covariances have this form. The difference is computed exactly, falling back
    to double arithmetic only when a product overflows its type.
    """
    double_fallback = expr(f"double({a}) * {b} - double({c}) * {d}")
    return coalesce(exact_cross_difference(a, b, c, d).cast("double"), double_fallback)


def round_off_float_noise(statistic: Column) -> Column:
    """Round off floating-point error in a double before comparing it with a threshold.

    A statistic derived from exact sums that is mathematically 0.3 then compares equal to 0.3.
    """
    return rint(statistic * _DENOISE_SCALE) / _DENOISE_SCALE
