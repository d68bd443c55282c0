"""A provincial wait index adjusted for procedure mix.

The two-way fixed effects model is log(mean wait) = province effect + procedure effect. Given the
procedure effects, a province's effect is its mean residual, so provinces can be eliminated from
the normal equations. Spark aggregates the reduced system, one equation per procedure, which is
small enough to solve on the driver. Further passes only correct rounding error.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    exp,
    explode,
    expr,
    inline,
    lit,
    log,
    map_from_arrays,
    size,
    sort_array,
    struct,
)

from waitscope.domain import P50, TREND_YEARS, VALUE_COLUMN, YearRange
from waitscope.functions.exact import mean
from waitscope.plans.resources import materialize
from waitscope.sources.star import Star

# Upper bound on the size of the linear system, which is solved in driver memory.
MAX_PROCEDURES = 2000


@dataclass(frozen=True)
class MixAdjustment:
    """Per-province wait indexes and convergence diagnostics."""

    indexes: DataFrame
    passes: int
    converged: bool


def fit_mix_adjustment(
    star: Star,
    years: YearRange = TREND_YEARS,
    tolerance: float = 1e-10,
    max_passes: int = 10,
) -> MixAdjustment:
    """Fit a `wait_index` per province; above 1 means longer waits than its peers.

    Within each group of provinces connected by shared procedures, the effects have a mean of 0,
    weighted by each province's number of procedures.
    """
    observations = materialize(_build_observations(star, years))
    procedure_ids, normal_matrix = _build_normal_matrix(observations)
    pseudoinverse = np.linalg.pinv(normal_matrix, rcond=1e-13, hermitian=True)
    effects = np.zeros(len(procedure_ids))
    passes, converged = 0, not procedure_ids
    while not converged and passes < max_passes:
        counts, totals, residuals = _sum_by_procedure(
            observations, procedure_ids, effects
        )
        correction = pseudoinverse @ residuals
        effects = _centre_effects(effects + correction, normal_matrix, counts, totals)
        passes = passes + 1
        converged = bool(np.abs(correction).max() <= tolerance)
    indexes = observations.select(
        "province_id",
        size("offers").cast("bigint").alias("procedure_count"),
        "raw_mean_wait",
        exp(_province_effect(_effect_map(procedure_ids, effects))).alias("wait_index"),
    )
    return MixAdjustment(indexes, passes, converged)


def _build_observations(star: Star, years: YearRange) -> DataFrame:
    """Return one row per province, with each procedure's log mean wait in the `offers` array."""
    observation = struct("procedure_id", log("wait").alias("log_wait"))
    observations = (
        star.measurements(P50, years=years)
        .filter(col(VALUE_COLUMN) > 0)
        .groupBy("province_id", "procedure_id")
        .agg(mean(VALUE_COLUMN).alias("wait"))
        .groupBy("province_id")
        .agg(
            sort_array(collect_list(observation)).alias("offers"),
            avg("wait").alias("raw_mean_wait"),
        )
    )
    return star.join_provinces(observations).select(*observations.columns)


def _build_normal_matrix(observations: DataFrame) -> tuple[list[int], np.ndarray]:
    """Return the sorted procedure ids and the coefficient matrix of their normal equations."""
    distinct_procedures = observations.select(explode("offers.procedure_id")).distinct()
    procedure_ids = sorted(
        row[0] for row in distinct_procedures.take(MAX_PROCEDURES + 1)
    )
    if len(procedure_ids) > MAX_PROCEDURES:
        raise ValueError(
            f"The mix adjustment handles at most {MAX_PROCEDURES} procedures"
        )
    edges = (
        observations.groupBy(col("offers.procedure_id").alias("mix"))
        .count()
        .withColumn("one", explode("mix"))
        .withColumn("other", explode("mix"))
        .filter("one < other")
        .groupBy("one", "other")
        .agg(expr("sum(count / size(mix)) AS weight"))
        .toArrow()
    )
    src, dst = (
        np.searchsorted(procedure_ids, edges[column].to_numpy())
        for column in ("one", "other")
    )
    adjacency = np.zeros((len(procedure_ids), len(procedure_ids)))
    adjacency[src, dst] = adjacency[dst, src] = edges["weight"].to_numpy()
    return procedure_ids, np.diag(adjacency.sum(axis=1)) - adjacency


def _sum_by_procedure(
    observations: DataFrame, procedure_ids: list[int], effects: np.ndarray
) -> np.ndarray:
    """Return three rows indexed by procedure: observation counts, log wait sums and residual sums."""
    procedure_effects = _effect_map(procedure_ids, effects)
    residual = (
        expr("log_wait - province_effect") - procedure_effects[col("procedure_id")]
    )
    sums = (
        observations.withColumn("province_effect", _province_effect(procedure_effects))
        .select("province_effect", inline("offers"))
        .groupBy("procedure_id")
        .agg(count("*"), F.sum("log_wait"), F.sum(residual))
    )
    return np.array([row[1:] for row in sorted(sums.collect())]).T


def _centre_effects(
    effects: np.ndarray,
    normal_matrix: np.ndarray,
    counts: np.ndarray,
    totals: np.ndarray,
) -> np.ndarray:
    """Shift each connected component's procedure effects so that its province effects average 0."""
    reachable = (normal_matrix != 0) | np.eye(len(normal_matrix), dtype=bool)
    for _ in range(len(normal_matrix).bit_length()):
        reachable = reachable.astype(float) @ reachable > 0
    return effects + (reachable @ (totals - counts * effects)) / (reachable @ counts)


def _effect_map(procedure_ids: list[int], effects: np.ndarray) -> Column:
    return map_from_arrays(
        lit(procedure_ids).cast("array<bigint>"),
        lit(effects.tolist()).cast("array<double>"),
    )


def _province_effect(procedure_effects: Column) -> Column:
    def add_residual(acc: Column, observation: Column) -> Column:
        return (
            acc
            + observation["log_wait"]
            - procedure_effects[observation["procedure_id"]]
        )

    return aggregate("offers", lit(0.0), add_residual) / size("offers")
