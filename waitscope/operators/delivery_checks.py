"""Pre-load data quality checks for source files. They only report; the load step rejects files.

`decoded_df` holds decoded workbook rows (`sources.workbooks.decode`); `staged_df` holds staged
cell values as strings.
"""

from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lit,
    posexplode,
    size,
    split,
    when,
)

from waitscope import schemas
from waitscope.domain import COVERED_YEARS, VALUE_COLUMN, YearRange
from waitscope.functions.text import is_filled
from waitscope.operators import cleaning
from waitscope.plans.joins import labelled_union, lookup_join
from waitscope.sources.star import Star
from waitscope.sources.workbooks import HEADER_ROW, MISSING_COLUMNS


def validate_workbooks(
    decoded_df: DataFrame, years: YearRange = COVERED_YEARS
) -> DataFrame:
    """Return the validation result for each workbook. Out-of-range years never block a load."""
    problem = F.max("problem")
    extracted_count = expr("count_if(NOT is_blank)")
    has_no_problem = problem.isNull()
    return (
        cleaning.with_typed_columns(decoded_df)
        .groupBy("source_file")
        .agg(
            coalesce(problem, when(extracted_count == 0, "empty"), lit("passed")).alias(
                "verdict"
            ),
            when(problem == MISSING_COLUMNS, F.max("problem_detail")).alias(
                "missing_columns"
            ),
            when(has_no_problem, extracted_count).alias("rows_extracted"),
            when(has_no_problem, count_if(cleaning.is_in_year_range(years))).alias(
                "rows_in_range"
            ),
        )
    )


def profile_sheet_structure(
    decoded_df: DataFrame, years: YearRange = COVERED_YEARS
) -> DataFrame:
    """Profile the size, missing columns, empty rows and completeness of each readable sheet.

    `decoded_df` must be decoded with all cells included.
    """
    is_data_row = col("source_row") > HEADER_ROW
    filled_count = col("filled")
    return (
        cleaning.with_typed_columns(decoded_df.filter(isnotnull("cells")))
        .withColumn(
            "filled", when(is_data_row, size(F.filter("cells", is_filled))).otherwise(0)
        )
        .groupBy("source_file")
        .agg(
            expr(f"max(IF(filled > 0, source_row - {HEADER_ROW}, 0)) AS height"),
            F.max(when(~is_data_row, size(array_compact("cells")))).alias("width"),
            F.max(array_size(split("problem_detail", ", "))).alias("missing_columns"),
            count_if(filled_count > 0).alias("used_rows"),
            F.sum(filled_count).alias("filled_cells"),
            count_if(~col("year_number").between(*years)).alias("invalid_year_rows"),
        )
        .fillna({"missing_columns": 0})
        .selectExpr(
            "source_file",
            "missing_columns = 0 AS is_valid",
            "height AS total_rows",
            "width AS total_columns",
            "missing_columns",
            "height - used_rows AS empty_rows",
            "invalid_year_rows",
            "try_divide(100 * filled_cells, height * width) AS data_completeness",
        )
    )


def profile_sheet_columns(decoded_df: DataFrame) -> DataFrame:
    """Return the normalized header and non-empty cell count for each column of each sheet.

    `decoded_df` must be decoded with all cells included.
    """
    cell = col("cell")
    is_header = col("source_row") == HEADER_ROW
    header = F.max(when(is_header, cell))
    return (
        decoded_df.select(
            "source_file", "source_row", posexplode("cells").alias("index", "cell")
        )
        .filter(cell.isNotNull())
        .groupBy("source_file", (col("index") + 1).alias("position"))
        .agg(
            header.alias("raw_header"),
            cleaning.normalized_header(header).alias("column_name"),
            count_if(~is_header & is_filled(cell)).alias("filled_cells"),
        )
    )


def profile_typed_content(
    staged_df: DataFrame, years: YearRange = COVERED_YEARS
) -> DataFrame:
    """Profile each staged file: invalid years, negative results, year range and distinct counts.

    Raises `MissingColumnsError` if a name column or the year column is missing.
    """
    required_columns = (*cleaning.NAME_COLUMN_MAPPING.values(), "year_number")
    is_complete = expr(
        " AND ".join(f"{column} IS NOT NULL" for column in required_columns)
    )
    return (
        cleaning.with_typed_columns(
            schemas.add_missing_columns(staged_df, {VALUE_COLUMN: "string"})
        )
        .filter("NOT is_blank")
        .groupBy("source_file")
        .agg(
            count("*").alias("total_records"),
            count_if(is_complete).alias("valid_records"),
            count_if(~cleaning.is_in_year_range(years)).alias("invalid_year_records"),
            count_if(col("result_number") < 0).alias("negative_results"),
            F.min("year_number").alias("min_year"),
            F.max("year_number").alias("max_year"),
            count_distinct("province_name").alias("unique_provinces"),
            count_distinct("procedure_name").alias("unique_procedures"),
        )
    )


def column_completeness(
    staged_df: DataFrame,
    columns: Sequence[str] = schemas.SHEET_CELLS,
    optional_columns: Collection[str] = ("region",),
) -> DataFrame:
    """Return the percentage of non-empty cells per file and column. Missing columns count as empty."""
    cells_df = schemas.add_missing_columns(staged_df, dict.fromkeys(columns, "string"))
    non_empty_checks = (
        col(name) > 0 for name in columns if name not in optional_columns
    )
    return (
        cells_df.groupBy("source_file")
        .agg(
            count("*").alias("total_rows"),
            *(count_if(is_filled(col(name))).alias(name) for name in columns),
        )
        .withColumn("file_is_valid", reduce(and_, non_empty_checks, lit(True)))
        .unpivot(
            ["source_file", "total_rows", "file_is_valid"],
            [*columns],
            "column_name",
            "filled_rows",
        )
        .selectExpr(
            "source_file",
            "column_name",
            "total_rows",
            "filled_rows",
            "100 * filled_rows / total_rows AS completeness_pct",
            "filled_rows = 0 AS is_empty",
            "file_is_valid",
        )
    )


def find_unmapped_names(
    star: Star, staged_df: DataFrame, years: YearRange = COVERED_YEARS
) -> DataFrame:
    """Return each file's unmapped province and procedure names with their affected row counts."""
    return (
        _match_staged_names(star, staged_df, years)
        .filter("NOT is_known")
        .drop("is_known")
    )


def mapping_counts(
    star: Star, staged_df: DataFrame, years: YearRange = COVERED_YEARS
) -> DataFrame:
    """Count mapped and unmapped names per file and dimension. A null name counts as unmapped."""
    names_df = _match_staged_names(star, staged_df, years)
    return names_df.groupBy("source_file", "dimension").agg(
        *_mapping_count_aggregates()
    )


def mapping_coverage(
    star: Star, staged_df: DataFrame, years: YearRange = COVERED_YEARS
) -> DataFrame:
    """Return `mapping_counts` with the unmapped names concatenated into one string.

    If a file has too many unmapped names to fit in one value, use `find_unmapped_names` instead.
    """
    unmapped_names = expr(
        "listagg(unknown, ' | ') WITHIN GROUP (ORDER BY unknown) AS unmapped_names"
    )
    return (
        _match_staged_names(star, staged_df, years)
        .withColumn("unknown", expr("IF(is_known, NULL, name)"))
        .groupBy("source_file", "dimension")
        .agg(*_mapping_count_aggregates(), unmapped_names)
    )


def _mapping_count_aggregates() -> list[Column]:
    return [
        expr("count(name) AS total_unique"),
        expr("count_if(is_known) AS mapped"),
        expr("count_if(NOT is_known) AS unmapped"),
    ]


def _match_staged_names(
    star: Star, staged_df: DataFrame, years: YearRange
) -> DataFrame:
    unpivot_expr = "stack(2, 'provinces', province_name, 'procedures', procedure_name) AS (dimension, name)"
    name_counts_df = (
        cleaning.with_typed_columns(cleaning.filter_by_year_range(staged_df, years))
        .selectExpr("source_file", unpivot_expr)
        .groupBy("source_file", "dimension", "name")
        .agg(count("*").alias("row_count"))
    )
    names_by_dimension = {
        "provinces": star.provinces.selectExpr(
            "province_name AS name", "true AS is_known"
        ),
        "procedures": star.procedures.selectExpr(
            "procedure_name AS name", "true AS is_known"
        ),
    }
    known_names_df = labelled_union("dimension", names_by_dimension).distinct()
    return lookup_join(name_counts_df, known_names_df, ["dimension", "name"]).fillna(
        {"is_known": False}
    )
