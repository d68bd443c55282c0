"""Shared helpers for the next-year models: yearly series, rolling features and linear scoring."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from waitscope.domain import PROVINCIAL_LEVEL
from waitscope.sources.star import Star

SERIES_KEYS = ("province_id", "procedure_id")

# Rolling window sizes in yearly observations, including the current one.
WINDOW_SPANS = (3, 6, 30)
FEATURES = tuple(
    f"{kind}_{span}" for span in WINDOW_SPANS for kind in ("pull", "drift")
)

# Ridge term added to the slope's denominator, which shrinks the slope of a short series towards 0.
_SLOPE_DAMPING = 5.0
# Round fitted weights so that results do not depend on task completion order.
_WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class LinearScore:
    """An intercept plus a weighted sum of columns."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    @classmethod
    def of(cls, model, features: Sequence[str]) -> "LinearScore":
        """Build a `LinearScore` from a fitted Spark ML linear model."""
        weights = (
            round(float(weight), _WEIGHT_DECIMALS) for weight in model.coefficients
        )
        intercept = round(model.intercept, _WEIGHT_DECIMALS)
        return cls(intercept, dict(zip(features, weights, strict=True)))

    def column(self) -> Column:
        """Return the score as a column expression."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))


def aggregate_yearly_metric(star: Star, metric: str, agg_expr: Column) -> DataFrame:
    """Aggregate provincial-level facts to one `figure` per province, procedure and year."""
    facts = star.join_levels(star.measurements(metric), PROVINCIAL_LEVEL)
    return facts.groupBy(*SERIES_KEYS, "data_year").agg(agg_expr.alias("figure"))


def with_features(yearly: DataFrame, level: Column) -> DataFrame:
    """Add `level`, the `FEATURES` as of each year, and the following year's `next_level`.

    `pull` is the rolling mean minus the current level. `drift` is the rolling trend extrapolated
    to next year, minus the rolling mean. Each window partition has one row per year.
    """
    window_spec = f"PARTITION BY {', '.join(SERIES_KEYS)} ORDER BY data_year"
    year = "double(data_year)"
    terms = {
        "n": "1",
        "x": year,
        "y": "level",
        "xx": f"{year} * {year}",
        "xy": f"{year} * level",
    }
    cumulative_sums = (
        f"sum({term}) OVER ({window_spec}) AS {name}" for name, term in terms.items()
    )
    rolling_sums = (
        f"{name} - lag({name}, {span}, 0) OVER ({window_spec}) AS {name}{span}"
        for name in terms
        for span in WINDOW_SPANS
    )
    next_level = f"""CASE WHEN lead(data_year) OVER ({window_spec}) - 1 = data_year
                         THEN lead(level) OVER ({window_spec}) END"""
    return (
        yearly.withColumn("level", level)
        .selectExpr("*", *cumulative_sums, f"{next_level} AS next_level")
        .selectExpr("*", *rolling_sums)
        .selectExpr(
            *yearly.columns,
            "level",
            "next_level",
            *chain(*map(_build_span_features, WINDOW_SPANS)),
        )
    )


def with_outcome(history: DataFrame, yearly: DataFrame, year: int) -> DataFrame:
    """Return the rows for `year - 1`, left-joined with the actual `outcome` for `year`."""
    outcomes = yearly.filter(col("data_year") == year).selectExpr(
        *SERIES_KEYS, "figure AS outcome"
    )
    return history.filter(col("data_year") == year - 1).join(
        outcomes, [*SERIES_KEYS], "left"
    )


def _build_span_features(span: int) -> tuple[str, str]:
    """Build the `pull` and `drift` SQL from a span's rolling sums of years (x) and levels (y)."""
    n, x, y, xx, xy = (f"{name}{span}" for name in ("n", "x", "y", "xx", "xy"))
    slope = f"({xy} - {x} * {y} / {n}) / ({xx} - {x} * {x} / {n} + {_SLOPE_DAMPING})"
    return (
        f"{y} / {n} - level AS pull_{span}",
        f"{slope} * (data_year + 1 - {x} / {n}) AS drift_{span}",
    )
