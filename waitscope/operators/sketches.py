"""Single-pass approximate aggregations, using sketches of a few kilobytes per group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    percentile_approx,
    xxhash64,
)

from waitscope.domain import P50, P90, VALUE_COLUMN
from waitscope.sources.star import Star

QUANTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q90": 0.9}


def approx_wait_quantiles(star: Star, accuracy: int = 1000) -> DataFrame:
    """Estimate quantiles of the P50 and P90 wait times per procedure, by year and across all years.

    The rank error of an estimate is at most the group size divided by `accuracy`.
    """
    estimates = percentile_approx(
        col(VALUE_COLUMN).cast("double"), [*QUANTILES.values()], accuracy
    )
    return (
        star.named(P50, P90)
        .withColumn("period", _explode_periods())
        .groupBy("procedure_name", "metric_name", "period")
        .agg(
            count("*").alias("record_count"),
            F.min(VALUE_COLUMN).alias("min_wait"),
            F.max(VALUE_COLUMN).alias("max_wait"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_coverage(star: Star, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct province and series counts per metric, by year and across all years.

    The standard error is about 1 / sqrt(2 ** `precision_bits`), 0.8 percent by default. The
    all-years estimate merges the yearly HyperLogLog sketches without rescanning the facts.
    """
    series_hash = xxhash64(
        "province_id", "procedure_id", isnull("region_name"), "region_name"
    )
    return (
        star.measurements()
        .groupBy("metric_name", "data_year")
        .agg(
            count("*").alias("records"),
            hll_sketch_agg("province_id", precision_bits).alias("provinces"),
            hll_sketch_agg(series_hash, precision_bits).alias("series"),
        )
        .withColumn("period", _explode_periods())
        .groupBy("metric_name", "period")
        .agg(
            F.sum("records").alias("records_with_data"),
            hll_sketch_estimate(hll_union_agg("provinces")).alias("approx_provinces"),
            hll_sketch_estimate(hll_union_agg("series")).alias("approx_series"),
        )
    )


def _explode_periods() -> Column:
    return expr("explode(array(string(data_year), 'all'))")
