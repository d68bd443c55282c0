"""Two-sided p-values for the hypothesis tests.

The normal and Student's t p-values call Apache Commons Math, which ships with Spark, so they run
in the JVM. Spark treats such calls as non-deterministic: use them in a projection, not in an
aggregate, and apply filters before them.
"""

from collections.abc import Iterator
from functools import cache
from itertools import combinations, pairwise
from math import comb, lcm

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, sqrt, try_reflect, when

# Maximum size of the smaller sample for which the exact Mann-Whitney test is used.
EXACT_RANK_TEST_SIZE = 8

# Above this, the corrected normal approximation is more accurate than the incomplete beta function.
_NORMAL_APPROX_DOF = 1e6


def normal_p_value(z: Column) -> Column:
    """Return the two-sided p-value of `z` under the standard normal distribution."""
    return _call_special_function("Erf", "erfc", F.abs(z) / 2**0.5)


def student_p_value(t: Column, degrees_of_freedom: Column) -> Column:
    """Return the two-sided p-value of `t` under Student's t-distribution."""
    dof = degrees_of_freedom.cast("double")
    t_squared = t * t
    z = t * (1 - 1 / (4 * dof)) / sqrt(1 + t_squared / (2 * dof))
    half = lit(0.5)
    return (
        when(dof > _NORMAL_APPROX_DOF, normal_p_value(z))
        .when(
            t_squared < 1,
            1 - _incomplete_beta(t_squared / (dof + t_squared), half, dof / 2),
        )
        .when(t_squared >= 1, _incomplete_beta(dof / (dof + t_squared), dof / 2, half))
    )


def exact_rank_p_value(
    smaller_size: Column, larger_size: Column, lesser_u: Column
) -> Column:
    """Return the exact Mann-Whitney p-value for samples without ties; null if `lesser_u` is null."""
    args = (column.cast("bigint") for column in (smaller_size, larger_size, lesser_u))
    return arrow_udf(_exact_rank_p_values, "double")(*args)


def _incomplete_beta(x: Column, a: Column, b: Column) -> Column:
    return _call_special_function("Beta", "regularizedBeta", x, a, b)


def _call_special_function(
    simple_class_name: str, method: str, *args: Column
) -> Column:
    class_name = lit(f"org.apache.commons.math3.special.{simple_class_name}")
    return try_reflect(class_name, lit(method), *args).cast("double")


def _exact_rank_p_values(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Yield twice the fraction of rank assignments with U <= u, for sample sizes m and n.

    The assignments are counted by the Gaussian binomial coefficient, the product over
    i = 1..m of (1 - q^(n+i)) / (1 - q^i). Expanding its numerator leaves 2^m signed
    counts of integer partitions, so the cost does not grow with n.
    """
    get_table = cache(_build_partition_count_table)

    @cache
    def p_value(m: int, n: int, u: int) -> float:
        assignment_count = sum(
            (-1) ** size
            * _count_partitions_up_to(u - size * n - sum(subset), m, get_table(m))
            for size in range(m + 1)
            for subset in combinations(range(1, m + 1), size)
        )
        return min(1.0, 2 * assignment_count / comb(m + n, m))

    for columns in batches:
        rows = zip(*(column.to_pylist() for column in columns), strict=True)
        yield pa.array(
            [None if u is None else p_value(m, n, u) for m, n, u in rows], pa.float64()
        )


def _build_partition_count_table(largest_part: int) -> list[int]:
    """Build a table whose entry k counts the partitions of 0..k into parts <= `largest_part`."""
    parts = range(1, largest_part + 1)
    table = [1] * (lcm(*parts) * (largest_part + 1))
    for part in parts:
        for total in range(part, len(table)):
            table[total] += table[total - part]
    return table


def _count_partitions_up_to(total: int, largest_part: int, table: list[int]) -> int:
    """Look up `total` in the partition count table, extrapolating exactly beyond its end.

    Entries spaced by the least common multiple of the parts follow a polynomial of degree
    `largest_part`, which is evaluated with Newton's forward differences.
    """
    if total < len(table):
        return table[total] if total >= 0 else 0
    period = len(table) // (largest_part + 1)
    steps, start = divmod(total, period)
    differences = table[start::period]
    count = 0
    for order in range(largest_part + 1):
        count += comb(steps, order) * differences[0]
        differences = [curr - prev for prev, curr in pairwise(differences)]
    return count
