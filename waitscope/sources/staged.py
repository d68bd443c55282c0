"""Readers for staged deliveries: raw cell text with its source file and row number."""

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, nullif

from waitscope import schemas
from waitscope.sources.large_csv import read_records

# RFC 4180, as spreadsheets write it: doubled quotes, and line breaks inside quoted cells.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

FILE_FORMATS = ("parquet", "csv", "large-csv")

_REQUIRED_COLUMNS = ("source_file", "source_row", *schemas.SHEET_CELLS)


def read_staged_rows(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read staged rows with their declared types.

    An explicit schema would silently fill a missing column with nulls, so the stored columns are
    validated first, raising `MissingColumnsError` if any are missing.

    "csv" reads each file in one task, which suits many small files. "large-csv" splits each file
    across tasks and suits a few large ones, which must be uncompressed and strictly quoted.
    """
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"Unknown file format {file_format!r}; expected one of {FILE_FORMATS}"
        )
    if file_format == "large-csv":
        return _read_csv_by_byte_range(spark, path)
    options = CSV_OPTIONS | {"enforceSchema": False} if file_format == "csv" else {}
    raw_df = spark.read.load(path, file_format, **options)
    schemas.require_columns(raw_df, *_REQUIRED_COLUMNS)
    schema = {
        f"`{name}`": schemas.SHEET_ROWS.get(name, "string") for name in raw_df.columns
    }
    return spark.read.load(path, file_format, schemas.to_ddl(schema), **options).select(
        *_REQUIRED_COLUMNS
    )


def _read_csv_by_byte_range(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files by byte range. Empty cells become null, and all-empty records are dropped."""
    files = sorted(map(unquote, spark.read.text(path).inputFiles()))
    if not files:
        raise FileNotFoundError(f"There is no file to read in {path}")
    columns = {name: name for name in _REQUIRED_COLUMNS}
    file_dfs = (read_records(spark, file, columns=columns) for file in files)
    typed_columns = (
        nullif(col(name), lit("")).try_cast(schemas.SHEET_ROWS[name]).alias(name)
        for name in _REQUIRED_COLUMNS
    )
    return (
        reduce(DataFrame.union, file_dfs)
        .filter(concat_ws("", *_REQUIRED_COLUMNS) != "")
        .select(*typed_columns)
    )
