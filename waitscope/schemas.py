"""Input table schemas and helpers that enforce them on DataFrames."""

from pyspark.sql import DataFrame

Columns = dict[str, str]
"""Mapping of column names to Spark SQL types, in table order."""

FACTS: Columns = {
    "wait_time_id": "string",
    "province_id": "bigint",
    "procedure_id": "bigint",
    "metric_id": "bigint",
    "reporting_level_id": "bigint",
    "data_year": "int",
    "indicator_result": "decimal(10,2)",
    "is_estimate": "boolean",
    "data_quality_flag": "string",
    "region_name": "string",
    "created_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
}

PROVINCES: Columns = {
    "province_id": "bigint",
    "province_code": "string",
    "province_name": "string",
    "region": "string",
    "population_estimate": "int",
    "created_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
}

PROCEDURES: Columns = {
    "procedure_id": "bigint",
    "procedure_code": "string",
    "procedure_name": "string",
    "procedure_category": "string",
    "description": "string",
    "is_surgery": "boolean",
    "created_at": "timestamp_ntz",
}

METRICS: Columns = {
    "metric_id": "bigint",
    "metric_code": "string",
    "metric_name": "string",
    "metric_type": "string",
    "unit_of_measurement": "string",
    "description": "string",
    "created_at": "timestamp_ntz",
}

LEVELS: Columns = {
    "level_id": "bigint",
    "level_code": "string",
    "level_name": "string",
    "description": "string",
}

TARGETS: Columns = {"procedure_name": "string", "target_days": "int"}

AUDIT: Columns = {
    "load_id": "string",
    "load_timestamp": "timestamp_ntz",
    "source_file": "string",
    "records_processed": "bigint",
    "records_inserted": "bigint",
    "records_updated": "bigint",
    "records_failed": "bigint",
    "load_status": "string",
    "error_message": "string",
    "load_duration_seconds": "int",
}

LOAD_EVENTS: Columns = {
    "event_id": "bigint",
    "load_id": "string",
    "event_time": "timestamp_ntz",
    "load_status": "string",
    "source_file": "string",
    "records_processed": "bigint",
    "records_inserted": "bigint",
    "records_failed": "bigint",
    "error_message": "string",
}

WORKBOOK_FILES: Columns = {
    "source_file": "string",
    "received_at": "timestamp_ntz",
    "file_bytes": "binary",
}

# Required source sheet headers, mapped to their staging column names.
SHEET_HEADERS = {
    "Province/territory": "province_territory",
    "Reporting level": "reporting_level",
    "Region": "region",
    "Indicator": "indicator_name",
    "Metric": "metric",
    "Data year": "data_year",
    "Unit of measurement": "unit_of_measurement",
    "Indicator result": "indicator_result",
}
SHEET_CELLS = tuple(SHEET_HEADERS.values())

SHEET_ROWS: Columns = {
    "source_file": "string",
    "source_row": "bigint",
    "received_at": "timestamp_ntz",
    **dict.fromkeys(SHEET_CELLS, "string"),
}

PENDING_FACTS: Columns = {
    "load_id": "string",
    "row_no": "bigint",
    "prepared_at": "timestamp_ntz",
    "province_id": "bigint",
    "procedure_id": "bigint",
    "metric_id": "bigint",
    "reporting_level_id": "bigint",
    "data_year": "int",
    "indicator_result": "decimal(18,4)",
    "is_estimate": "boolean",
    "data_quality_flag": "string",
    "region_name": "string",
}

COMPARISON_REQUESTS: Columns = {
    "request_id": "bigint",
    "province1": "string",
    "province2": "string",
    "procedure_name": "string",
    "data_years": "array<int>",
}

INPUT_TABLES: dict[str, Columns] = {
    "fact_wait_times": FACTS,
    "dim_provinces": PROVINCES,
    "dim_procedures": PROCEDURES,
    "dim_metrics": METRICS,
    "dim_reporting_levels": LEVELS,
    "wait_targets": TARGETS,
    "audit_data_loads": AUDIT,
    "load_events": LOAD_EVENTS,
    "workbook_files": WORKBOOK_FILES,
    "sheet_rows": SHEET_ROWS,
    "pending_facts": PENDING_FACTS,
    "comparison_requests": COMPARISON_REQUESTS,
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def to_ddl(schema: Columns) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise `MissingColumnsError` if `df` is missing any of the named columns."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnsError(f"Required columns are absent: {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: Columns) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items())
    )


def add_missing_columns(df: DataFrame, schema: Columns) -> DataFrame:
    """Add any schema columns missing from `df` as typed nulls."""
    missing = [name for name in schema if name not in df.columns]
    return df.selectExpr(
        "*", *(f"CAST(NULL AS {schema[name]}) AS {name}" for name in missing)
    )
