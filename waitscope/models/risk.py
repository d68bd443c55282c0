"""Predict which provinces and procedures will fall below the compliance alert threshold."""

import logging
import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr

from waitscope.domain import (
    BENCH,
    COMPLIANCE_ALERT_THRESHOLD,
    REPORT_YEAR,
    VALUE_COLUMN,
)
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

_INPUT_COLUMNS = ("level", *FEATURES)


def predict_compliance_risk(star: Star, year: int = REPORT_YEAR) -> DataFrame:
    """Predict the probability of below-threshold compliance in `year` per province and procedure.

    Trains a logistic regression on all series and all years before `year`. If either class is
    missing from the training data, logs a warning and assigns every series the smoothed base
    rate instead. `fell_below` is for evaluation only and is never used in training.
    """
    yearly = aggregate_yearly_metric(star, BENCH, F.max(VALUE_COLUMN))
    margin = expr(
        f"double(least(greatest(figure, 0), 100)) - {COMPLIANCE_ALERT_THRESHOLD}"
    )
    history = materialize(with_features(yearly.filter(col("data_year") < year), margin))
    log_odds = _fit_log_odds(history).column()
    return with_outcome(history, yearly, year).select(
        *SERIES_KEYS,
        col("figure").alias("last_compliance"),
        (col("outcome") < COMPLIANCE_ALERT_THRESHOLD).alias("fell_below"),
        (1 / (1 + exp(-log_odds))).alias("risk"),
    )


def risk_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the Brier score (mean squared error) of the model and of a no-change baseline."""
    return predictions.selectExpr(
        "count(fell_below) AS tested_series",
        "avg(pow(risk - int(fell_below), 2)) AS model_error",
        f"avg(int((last_compliance < {COMPLIANCE_ALERT_THRESHOLD}) != fell_below)) AS baseline_error",
    )


def _fit_log_odds(history: DataFrame) -> LinearScore:
    labeled_df = history.selectExpr(
        *_INPUT_COLUMNS, "double(next_level < 0) AS label"
    ).dropna()
    assembler = VectorAssembler(inputCols=[*_INPUT_COLUMNS], outputCol="features")
    with cached(
        assembler.transform(labeled_df).select("features", "label")
    ) as train_df:
        n_above, n_below = train_df.selectExpr(
            "count_if(label = 0)", "count_if(label = 1)"
        ).first()
        if not (n_above and n_below):
            log.warning(
                "%d examples above the line, %d below; all risks are equal",
                n_above,
                n_below,
            )
            return LinearScore(math.log((n_below + 1) / (n_above + 1)))
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=1e-4
        )
        return LinearScore.of(regression.fit(train_df), _INPUT_COLUMNS)
