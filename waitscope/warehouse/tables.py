"""Warehouse table definitions: schemas, keys and storage layout."""

from dataclasses import dataclass, replace

from waitscope import schemas
from waitscope.domain import SERIES_KEY, SERIES_SORT_COLUMNS, VALUE_COLUMN


@dataclass(frozen=True, eq=False)
class Table:
    """Definition of a warehouse table.

    Without `columns`, the schema is inferred from the data written. With a `key`, added rows are
    upserts, and a row that fails the SQL predicate `is_present` is a tombstone that deletes its
    key. A `by_year` table is partitioned by `data_year`, and each file holds a range of provinces,
    sorted by metric and province. Rows are range-partitioned on write, unless `is_arranged`
    indicates that the writing job has already done so.
    """

    name: str
    columns: schemas.Columns | None = None
    key: tuple[str, ...] = ()
    by_year: bool = False
    is_present: str = "true"
    is_arranged: bool = False


_LINEAGE_COLUMNS = {
    "load_id": "string",
    "source_file": "string",
    "source_row": "bigint",
}

PROVINCES = Table("dim_provinces", schemas.PROVINCES)
PROCEDURES = Table("dim_procedures", schemas.PROCEDURES)
METRICS = Table("dim_metrics", schemas.METRICS)
LEVELS = Table("dim_reporting_levels", schemas.LEVELS)
TARGETS = Table("wait_targets", schemas.TARGETS)
DIMENSIONS = (PROVINCES, PROCEDURES, METRICS, LEVELS, TARGETS)

# Lineage columns are null for facts imported as historical data.
FACTS = Table("fact_wait_times", schemas.FACTS | _LINEAGE_COLUMNS, by_year=True)

AUDIT = Table(
    "audit_data_loads",
    schemas.AUDIT
    | {
        "load_duration_seconds": "bigint",
        "records_filtered": "bigint",
        "failure_cause": "string",
    },
    key=("load_id",),
)

STAR_TABLES = {table.name: table for table in (FACTS, *DIMENSIONS, AUDIT)}

# Source rows that were not loaded into the fact table.
REJECTED_ROWS = Table(
    "rejected_rows",
    {
        **_LINEAGE_COLUMNS,
        "outcome": "string",
        "reason": "string",
        "content": "string",
        "rejected_at": "timestamp_ntz",
    },
)

# Inbox files that have been processed, with their metadata at listing time.
SEEN_FILES = Table(
    "seen_files",
    {"folder": "string", "name": "string", "size": "bigint", "modified_ns": "bigint"},
)

# The fact table as written by a merge, with two extra columns that other readers ignore.
MERGED_FACTS = replace(
    FACTS,
    columns=FACTS.columns | {"previous_result": "decimal(10,2)", "action": "string"},
    is_arranged=True,
)

# The fact table as written by deduplication.
DEDUPLICATED_FACTS = replace(FACTS, is_arranged=True)

# Facts superseded by a newer fact with the same natural key.
REMOVED_FACTS = Table(
    "removed_facts",
    {
        **FACTS.columns,
        "kept_id": "string",
        "kept_result": "decimal(10,2)",
        "was_restated": "boolean",
    },
)

TRENDS = Table(
    "wait_time_trends",
    {
        **{
            name: schemas.FACTS[name]
            for name in ("wait_time_id", *SERIES_KEY, *SERIES_SORT_COLUMNS)
        },
        "province_name": "string",
        "previous_year_value": "decimal(10,2)",
        "two_years_ago_value": "decimal(10,2)",
        "trend_direction": "string",
    },
    key=("data_year", "wait_time_id"),
    by_year=True,
    is_present=f"{VALUE_COLUMN} IS NOT NULL",
)

# The trend table as written by a full build, which reuses the partitioning from sorting its series.
BUILT_TRENDS = replace(TRENDS, is_arranged=True)

SUMMARY = Table(
    "dashboard_summary", {"metric": "string", "value": "string", "unit": "string"}
)

# The summary metrics as numeric columns in a single row.
HEADLINES = Table(
    "headline_figures",
    {
        "latest_year": "int",
        "data_points": "bigint",
        "provinces": "bigint",
        "mean_wait": "decimal(10,1)",
        "procedures": "bigint",
    },
)

# Each row is a subtotal for either a province or a procedure. Only province rows have nonzero counts.
YEAR_SUBTOTALS = Table(
    "year_subtotals",
    {
        **{name: schemas.FACTS[name] for name in (*SERIES_KEY, "data_year")},
        "records": "bigint",
        "records_with_data": "bigint",
        "value_total": "decimal(22,2)",
    },
    by_year=True,
)

FACT_STATISTICS = Table("fact_statistics")
QUALITY_REPORT = Table("quality_report")
