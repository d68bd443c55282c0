"""Queries that read, clean, map and validate incoming files without persisting them."""

from pyspark.sql import DataFrame, SparkSession

from waitscope.operators import cleaning, constraints, delivery_checks, mapping
from waitscope.queries import inputs
from waitscope.queries.shared_sql import WITH_PENDING, WITH_STAGED
from waitscope.schemas import SHEET_CELLS
from waitscope.sources import workbooks
from waitscope.sources.star import Star

_ROW = ("source_file", "source_row")


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a folder of workbooks into string columns, with each row's source file and row number.

    Unreadable files produce no rows; `unreadable_workbooks` lists them with the failure reason.
    """
    files_df = workbooks.read_folder(
        spark, inputs.unpack_workbooks(spark, data_dir).folder
    )
    return workbooks.extract_staged_rows(workbooks.decode(files_df))


def unreadable_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the workbooks that `ingest_workbooks` cannot read, with the failure reason."""
    return workbooks.find_unreadable_files(inputs.read_workbook_lines(spark, data_dir))


def load_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each workbook passes pre-load validation, with the reason if it fails."""
    return delivery_checks.validate_workbooks(
        inputs.read_workbook_lines(spark, data_dir)
    )


def validate_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the structure and completeness of each raw sheet before cleaning."""
    return delivery_checks.profile_sheet_structure(
        inputs.read_workbook_lines(spark, data_dir, all_cells=True)
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's normalized headers and the number of populated cells per column."""
    return delivery_checks.profile_sheet_columns(
        inputs.read_workbook_lines(spark, data_dir, all_cells=True)
    )


def drop_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop staged rows whose province, procedure, metric and year are all missing."""
    return cleaning.drop_blank_rows(inputs.read_staged_input(spark, data_dir))


DROP_BLANK_ROWS_SQL = f"""{WITH_STAGED}
SELECT * EXCLUDE (received_at)
FROM sheet_rows SEMI JOIN (FROM typed WHERE NOT is_blank) USING (source_file, source_row)
"""


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter staged rows to the covered years, rename, cast and trim, and add a quality flag."""
    return cleaning.standardize(inputs.read_staged_input(spark, data_dir))


STANDARDIZE_SQL = f"""{WITH_STAGED}
SELECT source_file, source_row, province_name, level_name AS reporting_level, region AS region_name,
       procedure_name, metric_name, floor(year_number)::INTEGER AS data_year, unit_of_measurement,
       result AS indicator_result, if(result IS NULL, 'n/a', 'good') AS data_quality_flag
FROM typed WHERE in_years
"""


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the columns of every staged row, using -1 as the default for unparseable results."""
    return cleaning.coerce_types(inputs.read_staged_input(spark, data_dir), default=-1)


COERCE_TYPES_SQL = f"""{WITH_STAGED}
SELECT source_file, source_row, province_name, procedure_name, metric_name,
       year_number AS data_year, result AS indicator_result,
       if(typed.indicator_result IS NULL, NULL, coalesce(result, -1)) AS result_or_default
FROM typed
"""


def map_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the four dimension keys for each cleaned row, with a reject reason if unmapped.

    Use `mapping.split_rejected` to split the result into accepted and rejected rows.
    """
    star = Star.from_parquet(spark, data_dir)
    mapped_df = mapping.map_dimension_keys(star, standardize(spark, data_dir))
    return mapped_df.select(*_ROW, *mapping.DIMENSION_IDS, "reject_reason")


MAP_DIMENSION_KEYS_SQL = f"""{WITH_STAGED}
SELECT source_file, source_row, province_id, procedure_id, metric_id, reporting_level_id,
       if(outcome = 'unmapped', 'Missing dimension mapping', NULL) AS reject_reason
FROM judged WHERE in_years
"""


def resolve_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve free-text province names to IDs by exact match, falling back to substring match."""
    typed_df = cleaning.coerce_types(inputs.read_staged_input(spark, data_dir))
    resolved_df = mapping.resolve_province(Star.from_parquet(spark, data_dir), typed_df)
    return resolved_df.select(*_ROW, "province_id", "match_kind")


RESOLVE_PROVINCE_SQL = f"""{WITH_STAGED}
, found AS (
    SELECT source_file, source_row, nullif(lower(typed.province_name), '') AS text,
           (SELECT min(province_id) FROM dim_provinces d WHERE lower(d.province_name) = text) equal,
           (SELECT min(province_id) FROM dim_provinces d
            WHERE lower(d.province_name) LIKE '%' || text || '%') AS containing
    FROM typed
)
SELECT source_file, source_row, coalesce(equal, containing) AS province_id,
       CASE WHEN equal IS NOT NULL THEN 'exact' WHEN containing IS NOT NULL THEN 'partial'
            ELSE 'none' END AS match_kind
FROM found
"""


def resolve_procedure_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each staged row's procedure and metric names to IDs, ignoring case."""
    typed_df = cleaning.coerce_types(inputs.read_staged_input(spark, data_dir))
    resolved_df = mapping.resolve_procedure_metric(
        Star.from_parquet(spark, data_dir), typed_df
    )
    return resolved_df.select(*_ROW, "procedure_id", "metric_id")


RESOLVE_PROCEDURE_METRIC_SQL = f"""{WITH_STAGED}
SELECT source_file, source_row,
       (SELECT min(procedure_id) FROM dim_procedures d
        WHERE lower(d.procedure_name) = lower(typed.procedure_name)) AS procedure_id,
       (SELECT min(metric_id) FROM dim_metrics d
        WHERE lower(d.metric_name) = lower(typed.metric_name)) AS metric_id
FROM typed
"""


def validate_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staged file after casting: invalid years, negative results and data coverage."""
    return delivery_checks.profile_typed_content(
        inputs.read_staged_input(spark, data_dir)
    )


VALIDATE_CLEAN_SQL = f"""{WITH_STAGED}
SELECT source_file, count(*) AS total_records,
       count(province_name || procedure_name || metric_name || year_number) AS valid_records,
       count(*) FILTER (NOT in_years) AS invalid_year_records,
       count(*) FILTER (result < 0) AS negative_results,
       min(year_number) AS min_year, max(year_number) AS max_year,
       count(DISTINCT province_name) AS unique_provinces,
       count(DISTINCT procedure_name) AS unique_procedures
FROM typed WHERE NOT is_blank GROUP BY ALL
"""


def validate_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the unmapped province and procedure names in each staged file."""
    star = Star.from_parquet(spark, data_dir)
    return delivery_checks.mapping_coverage(
        star, inputs.read_staged_input(spark, data_dir)
    )


_DELIVERED_NAMES = f"""{WITH_STAGED}
, names AS (
    SELECT source_file, unnest(['provinces', 'procedures']) AS dimension,
           unnest([province_name, procedure_name]) AS name,
           unnest([province_id, procedure_id]) IS NOT NULL AS is_known
    FROM mapped WHERE in_years
)"""

VALIDATE_MAPPINGS_SQL = f"""{_DELIVERED_NAMES}
SELECT source_file, dimension, count(name) AS total_unique, count(*) FILTER (is_known) AS mapped,
       count(*) FILTER (NOT is_known) AS unmapped,
       string_agg(name, ' | ' ORDER BY name) FILTER (NOT is_known) AS unmapped_names
FROM (SELECT DISTINCT * FROM names) GROUP BY ALL
"""


def mapping_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mapped and unmapped province and procedure names in each staged file."""
    star = Star.from_parquet(spark, data_dir)
    return delivery_checks.mapping_counts(
        star, inputs.read_staged_input(spark, data_dir)
    )


MAPPING_COUNTS_SQL = f"SELECT * EXCLUDE (unmapped_names) FROM ({VALIDATE_MAPPINGS_SQL})"


def unmapped_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per staged file and unmapped name, with its row count."""
    star = Star.from_parquet(spark, data_dir)
    return delivery_checks.find_unmapped_names(
        star, inputs.read_staged_input(spark, data_dir)
    )


UNMAPPED_NAMES_SQL = f"""{_DELIVERED_NAMES}
SELECT source_file, dimension, name, count(*) AS row_count
FROM names WHERE NOT is_known GROUP BY ALL
"""


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of each required column per staged file."""
    return delivery_checks.column_completeness(
        inputs.read_staged_input(spark, data_dir)
    )


COLUMN_COMPLETENESS_SQL = f"""{WITH_STAGED}
SELECT source_file, column_name, count(*) AS total_rows, count(cell) AS filled_rows,
       100 * filled_rows / total_rows AS completeness_pct, filled_rows = 0 AS is_empty,
       bool_and(filled_rows > 0 OR column_name = 'region') OVER (PARTITION BY source_file)
           AS file_is_valid
FROM cells UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({", ".join(SHEET_CELLS)}))
GROUP BY source_file, column_name
"""


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fact table constraint violations in the pending loads.

    Raises if a dimension has duplicate IDs or codes. `failing_loads` lists the affected loads.
    """
    star = Star.from_parquet(spark, data_dir)
    constraints.require_valid_dimensions(star)
    return constraints.find_constraint_violations(star, star.table("pending_facts"))


CONSTRAINT_VIOLATIONS_SQL = f"{WITH_PENDING} SELECT * FROM violations"


def failing_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending loads that must be rejected entirely, with their first invalid row."""
    return constraints.find_failing_loads(constraint_violations(spark, data_dir))


FAILING_LOADS_SQL = f"""{WITH_PENDING}
SELECT load_id, count(*) AS violation_count, min(row_no) AS first_row FROM violations GROUP BY ALL
"""
