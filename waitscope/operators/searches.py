"""Search wait times and volumes by province name.

Searches are case-insensitive substring matches; `%` matches any sequence of characters and `_`
matches a single character. Matching IDs are pushed down to the Parquet reader. Warehouse facts are
sorted by province, so warehouse reads skip the files and pages of all other provinces.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit

from waitscope.domain import (
    COVERED_YEARS,
    P50,
    PROVINCE_PROCEDURE_COLUMNS,
    VALUE_COLUMN,
    YearRange,
)
from waitscope.operators.detail import with_volume
from waitscope.plans.joins import tiled_join
from waitscope.plans.matching import match_by_substring
from waitscope.plans.resources import materialize
from waitscope.sources.star import Star, build_id_pushdown_filter


def search_province_waits(
    star: Star,
    search_text: str,
    metric: str = P50,
    years: YearRange = COVERED_YEARS,
    procedure: str | None = None,
) -> DataFrame:
    """Return one metric's values and case volumes for the provinces matching `search_text`."""
    values_df = _values_with_volume(
        star.searching_provinces(search_text), metric, years, procedure
    )
    return values_df.select(lit(search_text).alias("search_text"), "*")


def batch_search_province_waits(
    star: Star,
    searches_df: DataFrame,
    metric: str = P50,
    years: YearRange = COVERED_YEARS,
    procedure: str | None = None,
) -> DataFrame:
    """Return `search_province_waits` rows per distinct `search_text`, reading each province once."""
    provinces_df = star.provinces.filter(~star.is_national()).select(
        "province_id", "province_name"
    )
    valid_searches_df = searches_df.filter(isnotnull("search_text"))
    matches_df = match_by_substring(
        valid_searches_df, "search_text", provinces_df, "province_name"
    )
    matches_df = materialize(matches_df.select("search_text", "province_id"))
    filtered_star = star.with_facts(
        star.facts.filter(
            build_id_pushdown_filter(matches_df.select("province_id").distinct())
        )
    )
    values_df = materialize(
        _values_with_volume(filtered_star, metric, years, procedure)
    )
    return tiled_join(values_df, matches_df, ["province_id"]).select(
        "search_text", *values_df.columns
    )


def _values_with_volume(
    star: Star, metric: str, years: YearRange, procedure: str | None
) -> DataFrame:
    star = star.searching_procedures(procedure)
    return with_volume(star, star.named(metric, years=years)).selectExpr(
        "wait_time_id",
        "province_id",
        *PROVINCE_PROCEDURE_COLUMNS,
        "region_name",
        "data_year",
        f"{VALUE_COLUMN} AS wait_time_value",
        "volume_cases",
    )
