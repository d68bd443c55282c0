"""Forecast next year's median wait time."""

import logging

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, greatest, least, lit, log1p

from waitscope.domain import P50, REPORT_YEAR, VALUE_COLUMN
from waitscope.functions.exact import mean
from waitscope.models.history import (
    FEATURES,
    SERIES_KEYS,
    LinearScore,
    with_features,
    with_outcome,
    aggregate_yearly_metric,
)
from waitscope.plans.resources import cached, materialize
from waitscope.sources.star import Star

log = logging.getLogger(__name__)

_IRLS_ITERATIONS = 3
_MIN_RESIDUAL = 0.02
_RIDGE_PENALTY = 1e-4
# Cap on the predicted change from the last wait, on the log scale.
_MAX_LOG_CHANGE = 5.0


def forecast_waits(star: Star, year: int = REPORT_YEAR) -> DataFrame:
    """Forecast the wait in `year` for each province and procedure from earlier years.

    A single model of the year-over-year change in log wait is trained on all series. If no series
    has two consecutive years, the last wait is carried forward and a warning is logged.
    `actual_wait` is included for evaluation only and is never used in training.
    """
    yearly = aggregate_yearly_metric(star, P50, mean(VALUE_COLUMN))
    log_wait = log1p(greatest("figure", lit(0.0)))
    history = materialize(
        with_features(yearly.filter(col("data_year") < year), log_wait)
    )
    log_change = _fit_log_change(history).column()
    log_change = greatest(
        least(log_change, lit(_MAX_LOG_CHANGE)), lit(-_MAX_LOG_CHANGE)
    )
    return with_outcome(history, yearly, year).select(
        *SERIES_KEYS,
        col("figure").alias("last_wait"),
        col("outcome").alias("actual_wait"),
        greatest(expm1(col("level") + log_change), lit(0.0)).alias("predicted_wait"),
    )


def forecast_accuracy(forecasts: DataFrame) -> DataFrame:
    """Return the mean absolute error of the forecasts and of a naive last-value baseline."""
    return forecasts.selectExpr(
        "count(actual_wait) AS tested_series",
        "avg(abs(predicted_wait - actual_wait)) AS model_error",
        "avg(abs(last_wait - actual_wait)) AS baseline_error",
    )


def _fit_log_change(history: DataFrame) -> LinearScore:
    """Fit an outlier-robust least absolute deviations model by iteratively reweighted least squares."""
    labelled = history.selectExpr(*FEATURES, "next_level - level AS label").dropna()
    regression = LinearRegression(
        solver="normal", weightCol="weight", regParam=_RIDGE_PENALTY
    )
    model, weight = LinearScore(), lit(1.0)
    assembler = VectorAssembler(inputCols=[*FEATURES], outputCol="features")
    with cached(assembler.transform(labelled)) as train_df:
        if not train_df.count():
            log.warning(
                "No series has two years in a row; the forecast is the last wait"
            )
            return model
        for _ in range(_IRLS_ITERATIONS):
            model = LinearScore.of(
                regression.fit(train_df.withColumn("weight", weight)), FEATURES
            )
            weight = 1 / greatest(
                F.abs(col("label") - model.column()), lit(_MIN_RESIDUAL)
            )
    return model
