"""Clean staged string cells and cast them to typed columns. Malformed values never fail a job."""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    lower,
    translate,
    when,
)

from waitscope.domain import COVERED_YEARS, VALUE_COLUMN, YearRange
from waitscope.functions import clock
from waitscope.functions.text import (
    WHITE_SPACE,
    is_filled,
    null_if_missing,
    is_number_between,
    deterministic_id,
    to_number,
    trimmed,
)
from waitscope.schemas import SHEET_CELLS, require_columns

# A row is blank when all of these values are missing.
IDENTIFYING_COLUMNS = ("province_territory", "indicator_name", "metric", "data_year")

# Maps each staged dimension name column to its trimmed output column.
NAME_COLUMN_MAPPING = {
    "province_territory": "province_name",
    "indicator_name": "procedure_name",
    "metric": "metric_name",
}


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names and replace each space with `_`."""
    return df.toDF(
        *(name.strip(WHITE_SPACE).lower().replace(" ", "_") for name in df.columns)
    )


def normalized_header(header: Column | str) -> Column:
    """Apply the `normalize_columns` naming rules to a header stored as a column value."""
    return translate(lower(trimmed(header)), " ", "_")


def file_load_id() -> Column:
    """Return a deterministic load id derived from `source_file`."""
    return deterministic_id(lit("staged"), "source_file")


def nullify_missing_values(staged: DataFrame) -> DataFrame:
    """Replace missing-value markers with nulls."""
    sheet_cols = [name for name in SHEET_CELLS if name in staged.columns]
    return staged.withColumns({name: null_if_missing(col(name)) for name in sheet_cols})


def drop_blank_rows(staged: DataFrame) -> DataFrame:
    """Drop rows with no province, procedure, metric or year, leaving the rest unchanged."""
    return staged.filter(
        reduce(or_, (is_filled(col(name)) for name in IDENTIFYING_COLUMNS))
    )


def filter_by_year_range(
    staged: DataFrame, years: YearRange = COVERED_YEARS
) -> DataFrame:
    """Keep rows whose year is numeric and within `years`, without truncating fractions."""
    return staged.filter(is_number_between("data_year", *years))


def with_typed_columns(staged: DataFrame) -> DataFrame:
    """Add `is_blank`, the three trimmed name columns, `year_number` and `result_number`.

    Raises `MissingColumnsError` if a name, year or result column is missing.
    """
    require_columns(staged, *IDENTIFYING_COLUMNS, VALUE_COLUMN)
    numeric_cols = {
        "year_number": to_number("data_year"),
        "result_number": to_number(VALUE_COLUMN),
    }
    return nullify_missing_values(staged.withColumns(numeric_cols)).withColumns(
        {
            "is_blank": coalesce(*IDENTIFYING_COLUMNS).isNull(),
            **{
                target: trimmed(source)
                for source, target in NAME_COLUMN_MAPPING.items()
            },
        }
    )


def is_in_year_range(years: YearRange = COVERED_YEARS) -> Column:
    """Return whether `year_number` is non-null and within `years`, without truncating fractions."""
    return col("year_number").between(*years).eqNullSafe(True)


def quality_flag(result: Column | str) -> Column:
    """Return the data quality flag for a newly loaded result."""
    return when(isnull(result), "n/a").otherwise("good")


def coerce_types(staged: DataFrame, default: float | None = None) -> DataFrame:
    """Cast all staged rows, setting `result_or_default` to `default` for unparseable results."""
    fallback = when(isnotnull(VALUE_COLUMN), lit(default).cast("double"))
    return with_typed_columns(staged).select(
        "source_file",
        "source_row",
        *NAME_COLUMN_MAPPING.values(),
        col("year_number").alias("data_year"),
        col("result_number").alias(VALUE_COLUMN),
        coalesce("result_number", fallback).alias("result_or_default"),
    )


def standardize(
    staged: DataFrame,
    years: YearRange = COVERED_YEARS,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Drop blank rows and rows outside `years`, then rename, cast and add quality flags."""
    require_columns(staged, *SHEET_CELLS)
    return with_typed_columns(
        filter_by_year_range(drop_blank_rows(staged), years)
    ).select(
        "source_file",
        "source_row",
        "province_name",
        trimmed("reporting_level").alias("reporting_level"),
        col("region").alias("region_name"),
        "procedure_name",
        "metric_name",
        col("year_number").cast("int").alias("data_year"),
        "unit_of_measurement",
        col("result_number").alias(VALUE_COLUMN),
        quality_flag("result_number").alias("data_quality_flag"),
        file_load_id().alias("load_id"),
        clock.timestamp_literal(processed_at or clock.utc_now()).alias("processed_at"),
    )
