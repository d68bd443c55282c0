"""Imputation of suppressed median wait times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    isnull,
    regr_slope,
    when,
)

from waitscope.domain import MIN_TREND_POINTS, P50, SITE_KEY, VALUE_COLUMN
from waitscope.functions.exact import mean
from waitscope.plans.joins import lookup_join
from waitscope.sources.star import Star


def estimate_missing_waits(star: Star) -> DataFrame:
    """Impute each suppressed median wait from the linear trend of its reporting area.

    Only years with no value are imputed, and only in series with `MIN_TREND_POINTS` or more known years.
    """
    waits = star.measurements(P50, nulls=True)
    is_known = isnotnull("wait")
    known_year = when(is_known, col("data_year"))
    trends = (
        waits.groupBy(*SITE_KEY, "data_year")
        .agg(mean(VALUE_COLUMN).alias("wait"))
        .groupBy(*SITE_KEY)
        .agg(
            count("wait").cast("int").alias("known_years"),
            regr_slope("wait", "data_year").alias("slope"),
            avg("wait").alias("mean_wait"),
            avg(known_year).alias("mean_year"),
            F.min(known_year).alias("first_year"),
            F.max(known_year).alias("last_year"),
            collect_list(when(~is_known, col("data_year"))).alias("withheld_years"),
        )
        .filter(col("known_years") >= MIN_TREND_POINTS)
        .withColumn("data_year", explode("withheld_years"))
    )
    missing_waits = waits.filter(isnull(VALUE_COLUMN))
    return lookup_join(
        missing_waits, trends, [*SITE_KEY, "data_year"], "inner"
    ).selectExpr(
        "wait_time_id",
        "data_year",
        "known_years",
        "greatest(mean_wait + slope * (data_year - mean_year), 0) AS estimated_wait",
        "data_year NOT BETWEEN first_year AND last_year AS is_extrapolated",
        "true AS is_estimate",
    )
