"""Row-level views of the fact table, denormalized with dimension names and attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from waitscope.domain import (
    COVERED_YEARS,
    P50,
    PROVINCE_PROCEDURE_COLUMNS,
    SERIES_KEY,
    SITE_KEY,
    VALUE_COLUMN,
    VOL,
    YearRange,
)
from waitscope.plans.joins import lookup_join
from waitscope.sources.star import Star

VOLUME_COLUMNS = (
    "wait_time_id",
    *SERIES_KEY,
    "data_year",
    "region_name",
    VALUE_COLUMN,
    "volume_cases",
)


def wait_detail(star: Star) -> DataFrame:
    """Return every fact joined to the attributes of its four dimensions."""
    return star.join_levels(star.named(national=True, nulls=True)).selectExpr(
        "wait_time_id",
        "data_year",
        "province_name",
        "province_code",
        "region",
        "procedure_name",
        "procedure_category",
        "is_surgery",
        "metric_name",
        "metric_type",
        "unit_of_measurement",
        VALUE_COLUMN,
        "data_quality_flag",
        "level_name AS reporting_level",
        "region_name",
        "created_at",
        "updated_at",
    )


def latest_detail(star: Star) -> DataFrame:
    """Return the `wait_detail` rows for the latest year that have a non-null value."""
    return wait_detail(star).filter(
        (col("data_year") == star.latest_year()) & isnotnull(VALUE_COLUMN)
    )


def observations(star: Star) -> DataFrame:
    """Return non-null values with their dimension names, sorted by province, procedure and year."""
    columns = (
        *PROVINCE_PROCEDURE_COLUMNS,
        "metric_name",
        "data_year",
        VALUE_COLUMN,
        "data_quality_flag",
    )
    return sort_facts(
        star.named(national=True), *PROVINCE_PROCEDURE_COLUMNS, "data_year"
    ).select(*columns)


def latest_observations(star: Star) -> DataFrame:
    """Return provincial values for the latest year, sorted by province and procedure."""
    latest_df = star.named().filter(col("data_year") == star.latest_year())
    return sort_facts(latest_df, *PROVINCE_PROCEDURE_COLUMNS).select(
        *PROVINCE_PROCEDURE_COLUMNS, "metric_name", VALUE_COLUMN
    )


def filtered_series(
    star: Star,
    province: str | None = None,
    procedure: str | None = None,
    years: YearRange = COVERED_YEARS,
    metric: str = P50,
) -> DataFrame:
    """Return provincial values for one metric, sorted by province, procedure and year.

    `province` and `procedure` are case-insensitive substring filters on the names.
    """
    facts_df = star.named(metric, years=years, province=province, procedure=procedure)
    return sort_facts(facts_df, *PROVINCE_PROCEDURE_COLUMNS, "data_year").selectExpr(
        *PROVINCE_PROCEDURE_COLUMNS,
        "procedure_category",
        "metric_name",
        "data_year",
        f"{VALUE_COLUMN} AS wait_time_value",
        "unit_of_measurement",
        "region",
    )


def sort_facts(facts_df: DataFrame, *columns: str) -> DataFrame:
    """Sort facts by `columns`, breaking ties on an ID hash to spread skewed keys across tasks."""
    return (
        facts_df.withColumn("_tie", F.hash("wait_time_id"))
        .orderBy(*columns, "_tie")
        .drop("_tie")
    )


def with_volume(star: Star, facts_df: DataFrame) -> DataFrame:
    """Add `volume_cases`, the case volume for the same procedure, reporting area and year.

    Volumes are first deduplicated to the maximum per join key, so the join never fans out.
    """
    join_keys = (*SITE_KEY, "data_year")
    volumes_df = (
        star.measurements(VOL)
        .groupBy(*join_keys)
        .agg(F.max(VALUE_COLUMN).alias("volume_cases"))
    )
    return lookup_join(
        facts_df,
        volumes_df,
        join_keys,
        never_null=[key for key in join_keys if key != "region_name"],
    )


def attach_volume(star: Star) -> DataFrame:
    """Return every wait time and compliance measurement with its case volume."""
    measurements_df = star.measurements(nulls=True).filter(col("metric_code") != VOL)
    return with_volume(star, measurements_df).select(*VOLUME_COLUMNS)
