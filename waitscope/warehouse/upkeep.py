"""Weekly maintenance of the fact table: compact small files and refresh its statistics."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    replace,
    struct,
    unhex,
    when,
)

from waitscope import schemas
from waitscope.domain import VALUE_COLUMN
from waitscope.plans.resources import (
    materialize_with_aggregates,
    observed,
    estimate_task_count,
)
from waitscope.warehouse import tracking
from waitscope.warehouse.store import Warehouse
from waitscope.warehouse.tables import FACT_STATISTICS, FACTS

log = logging.getLogger(__name__)

# A year partition is compacted if it has multiple files and their average size is below this threshold.
SMALL_FILE_BYTES = 8 * 1024 * 1024

_ID = "wait_time_id"
_UUID = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


class VerificationError(RuntimeError):
    """Raised when compacted facts do not match the originals, which are left in place."""


@dataclass(frozen=True)
class YearFileCounts:
    """File counts for a year partition before and after maintenance."""

    data_year: int
    files_before: int
    files_after: int


def maintain(
    warehouse: Warehouse, small_file_bytes: int = SMALL_FILE_BYTES
) -> list[YearFileCounts]:
    """Compact year partitions with small files and refresh the fact table's statistics.

    Only years that have changed since the last maintenance run are read. Both results are committed
    atomically, and only if the compacted facts have the same row count and checksum as the originals.
    """
    usage_before = _get_storage_usage_by_year(warehouse)
    changed_years = tracking.changes_for(warehouse, FACT_STATISTICS).years
    small_file_years = [
        year
        for year, (file_count, total_bytes) in usage_before.items()
        if file_count > 1 and total_bytes < file_count * small_file_bytes
    ]
    if changed_years or not warehouse.batches(FACT_STATISTICS):
        _refresh_statistics(
            warehouse,
            changed_years,
            [year for year in small_file_years if year in changed_years],
        )
    report = [
        YearFileCounts(year, usage_before[year][0], file_count)
        for year, (file_count, _) in _get_storage_usage_by_year(warehouse).items()
    ]
    log.info("Files by year: %s", report)
    return report


def compute_column_statistics(
    facts: DataFrame, observed_facts: DataFrame | None = None
) -> DataFrame:
    """Compute row, null and exact distinct counts, plus numeric min/max, per year and column.

    All columns except the ID are scanned eagerly, and the resulting row count sets the number of
    tasks for the ID shuffle. To collect additional metrics from that scan, pass the DataFrame
    returned by `observed` as `observed_facts`.
    """
    value_statistics, [row_count] = materialize_with_aggregates(
        _compute_value_statistics(facts if observed_facts is None else observed_facts),
        F.sum(when(col("column_name") == VALUE_COLUMN, col("row_count"))),
    )
    return value_statistics.unionByName(
        _compute_id_statistics(facts, row_count or 0), allowMissingColumns=True
    )


def _compute_id_statistics(facts: DataFrame, row_count: int) -> DataFrame:
    """Compute row, null and distinct counts for the ID column per year.

    IDs are nearly unique, so all of them are shuffled: UUIDs packed into 16 bytes, other IDs as strings.
    """
    is_uuid = col(_ID).rlike(_UUID)
    ids = facts.select(
        "data_year",
        when(is_uuid, unhex(replace(_ID, lit("-")))).alias("packed"),
        when(~is_uuid, col(_ID)).alias("text"),
    )
    is_null = "packed IS NULL AND text IS NULL"
    return (
        ids.repartition(
            estimate_task_count(facts.sparkSession, row_count), *ids.columns
        )
        .groupBy(*ids.columns)
        .count()
        .groupBy("data_year")
        .agg(
            lit(_ID).alias("column_name"),
            F.sum("count").alias("row_count"),
            expr(f"sum(IF({is_null}, count, 0)) AS null_count"),
            expr(f"count_if(NOT ({is_null})) AS distinct_count"),
        )
    )


def _compute_value_statistics(facts: DataFrame) -> DataFrame:
    column_structs = [
        struct(
            lit(name).alias("column_name"),
            col(name).cast("string").alias("value"),
            lit(data_type.startswith(("bigint", "decimal"))).alias("is_number"),
        )
        for name, data_type in schemas.FACTS.items()
        if name not in ("data_year", _ID)
    ]
    numeric_value = when(col("is_number"), col("value").cast("decimal(21,2)"))
    return (
        facts.select("data_year", inline(array(*column_structs)))
        .groupBy("data_year", "column_name", "value", "is_number")
        .count()
        .groupBy("data_year", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
            count("value").alias("distinct_count"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )


def _refresh_statistics(
    warehouse: Warehouse, changed_years: list[int], years_to_compact: list[int]
) -> None:
    facts = warehouse.read(FACTS)
    year = col("data_year")
    changed_facts = facts.filter(year.isin(changed_years))
    observed_facts, get_metrics = observed(
        changed_facts,
        tracking.fingerprint_of(changed_facts, year.isin(years_to_compact)),
    )
    statistics = compute_column_statistics(
        changed_facts, observed_facts if years_to_compact else None
    )
    if warehouse.batches(FACT_STATISTICS):
        is_unchanged = year.isin([*warehouse.year_parts(FACTS).keys() - changed_years])
        statistics = statistics.unionByName(
            warehouse.read(FACT_STATISTICS).filter(is_unchanged)
        )
    facts_to_compact = facts.filter(year.isin(years_to_compact))
    compacted_partitions = {}
    staged = warehouse.stage(
        {FACT_STATISTICS: statistics}
        | ({FACTS: facts_to_compact} if years_to_compact else {})
    )
    if years_to_compact:
        [observed_fingerprint] = get_metrics()
        staged_fingerprint = tracking.fingerprints(
            {"new": warehouse.read_staged(FACTS, staged)}
        )["new"]
        # Spark task retries can double-count observed metrics, so confirm a mismatch by rereading the originals.
        if (
            staged_fingerprint != observed_fingerprint
            and staged_fingerprint
            != tracking.fingerprints({"old": facts_to_compact})["old"]
        ):
            raise VerificationError(
                f"The rewritten facts of {years_to_compact} differ from the stored ones"
            )
        compacted_partitions = warehouse.year_parts(FACTS, staged)
    progress = tracking.progress(
        FACT_STATISTICS, warehouse.year_parts(FACTS) | compacted_partitions
    )
    records = {**tracking.carried_over(warehouse, compacted_partitions), **progress}
    warehouse.commit(staged, [FACT_STATISTICS], records, replacing_years=[FACTS])


def _get_storage_usage_by_year(warehouse: Warehouse) -> dict[int, tuple[int, int]]:
    """Return the number of committed files and their total size in bytes for each year."""
    usage = {}
    for year, partitions in warehouse.year_parts(FACTS).items():
        file_counts, sizes = zip(
            *(warehouse.folder.usage(f"{FACTS.name}/batch={p}") for p in partitions)
        )
        usage[year] = sum(file_counts), sum(sizes)
    return usage
