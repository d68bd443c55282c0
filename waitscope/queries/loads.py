"""Queries that run a job against a new warehouse and return the data it wrote."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull

from waitscope import daily, schemas
from waitscope.domain import (
    FACT_NATURAL_KEY,
    RECENT_YEARS,
    SERIES_KEY,
    VALUE_COLUMN,
    YearRange,
)
from waitscope.functions import clock
from waitscope.operators import changes, intake
from waitscope.plans.joins import labelled_union, lookup_join
from waitscope.plans.resources import (
    configured,
    repartition_by_range,
    materialize,
    new_work_folder,
)
from waitscope.publishing import sql
from waitscope.queries import inputs, shared_sql
from waitscope.queries.shared_sql import (
    WITH_PENDING,
    WITH_STAGED,
    three_point_trend_sql,
)
from waitscope.queries.trends import ROLLING_TRENDS_SQL
from waitscope.sources.star import Star
from waitscope.warehouse import (
    Warehouse,
    derived,
    loading,
    maintenance,
    provisioning,
    upkeep,
)
from waitscope.warehouse.store import StagedBatches
from waitscope.warehouse.tables import (
    AUDIT,
    FACT_STATISTICS,
    FACTS,
    REJECTED_ROWS,
    REMOVED_FACTS,
    STAR_TABLES,
    TRENDS,
    Table,
)

# Target file count and maximum rows per file for the fragmented table that compaction starts from.
_SMALL_FILES, _SMALL_FILE_ROWS = 50, 50_000


class _FactWriteFailingWarehouse(Warehouse):
    """Warehouse that simulates an outage by failing writes to the fact table only."""

    def stage(self, rows: dict[Table, DataFrame]) -> StagedBatches:
        if FACTS in rows:
            raise OSError("The store refuses to write facts")
        return super().stage(rows)


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provision a warehouse with historical data, register it for SQL, and verify its tables."""
    warehouse = inputs.create_empty_warehouse(spark)
    provisioning.set_up(warehouse, Star.from_parquet(spark, data_dir))
    stored_star = warehouse.star()
    sql.register_tables(stored_star)
    sql.register_views(stored_star, warehouse)
    return provisioning.verify(stored_star)


_IS_ORPHAN = """
       province_id NOT IN (SELECT province_id FROM dim_provinces)
    OR procedure_id NOT IN (SELECT procedure_id FROM dim_procedures)
    OR metric_id NOT IN (SELECT metric_id FROM dim_metrics)
    OR reporting_level_id NOT IN (SELECT level_id FROM dim_reporting_levels)"""

WAREHOUSE_SETUP_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS record_count,
           count(DISTINCT {next(iter(columns))}) AS distinct_keys,
           {" + ".join(f"count(*) - count({column})" for column in columns)} AS null_values,
           count(*) FILTER ({_IS_ORPHAN if table == FACTS.name else "false"}) AS orphan_rows,
           record_count > 0 AND record_count = distinct_keys AND orphan_rows = 0 AS is_ok
    FROM {table}"""
    for table, columns in schemas.INPUT_TABLES.items()
    if table in STAR_TABLES
)


def table_scan(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = RECENT_YEARS,
    metric_name: str = "% Meeting Benchmark",
) -> DataFrame:
    """Write facts partitioned by year, then query a metric and year range via parameterized SQL."""
    star = Star.from_parquet(spark, data_dir)
    return spark.sql(
        """
        SELECT * FROM {facts}
        WHERE data_year >= :first_year AND data_year <= :last_year
          AND metric_id IN (SELECT metric_id FROM {metrics} WHERE metric_name = :metric_name)
        """,
        args={
            "first_year": years[0],
            "last_year": years[1],
            "metric_name": metric_name,
        },
        facts=inputs.create_warehouse_with_tables(spark, star, FACTS)
        .read(FACTS)
        .select(*schemas.FACTS),
        metrics=star.metrics,
    )


TABLE_SCAN_SQL = """
SELECT f.* FROM fact_wait_times f JOIN dim_metrics USING (metric_id)
WHERE data_year BETWEEN 2020 AND 2023 AND metric_name = '% Meeting Benchmark'
"""


def workbook_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each workbook in a directory atomically and return the audit record for each file."""
    warehouse = inputs.create_empty_warehouse(spark)
    inbox = inputs.unpack_workbooks(spark, data_dir)
    loading.load_inbox(warehouse, Star.from_parquet(spark, data_dir), inbox.folder)
    return warehouse.read(AUDIT).select(
        "source_file", "load_status", *loading.RECORD_COUNTS
    )


def daily_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline on top of historical data and return fact and trend control totals."""
    star = Star.from_parquet(spark, data_dir)
    warehouse = inputs.create_warehouse_with_tables(spark, star, FACTS, AUDIT)
    inbox = inputs.unpack_workbooks(spark, data_dir)
    daily.run_daily_pipeline(
        warehouse, star, inbox.folder, new_work_folder(spark, "exports")
    )
    return daily.compute_control_totals(warehouse, star)


def staged_rows_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw staged rows as one audited load per file and return the stored facts."""
    fact_columns = [
        column for column in schemas.FACTS if column not in ("created_at", "updated_at")
    ]
    facts_df = _create_loaded_warehouse(spark, data_dir).read(FACTS)
    return facts_df.select("source_file", "source_row", "load_id", *fact_columns)


STAGED_ROWS_LOAD_SQL = f"""{WITH_STAGED}
SELECT source_file, source_row, province_id, procedure_id, metric_id, reporting_level_id,
       floor(year_number)::INTEGER AS data_year, amount::DECIMAL(10, 2) AS indicator_result,
       false AS is_estimate, if(result IS NULL, 'n/a', 'good') AS data_quality_flag,
       region AS region_name
FROM judged WHERE outcome = 'inserted'
  AND source_file NOT IN (SELECT source_file FROM judged WHERE outcome = 'invalid')
"""


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw staged rows and return the rejected ones for data providers to correct."""
    rejected_df = _create_loaded_warehouse(spark, data_dir).read(REJECTED_ROWS)
    return rejected_df.select(
        "source_file", "source_row", "outcome", "reason", "content"
    )


REJECTED_ROWS_SQL = f"""{WITH_STAGED}
SELECT source_file, source_row, outcome FROM judged WHERE outcome NOT IN ('blank', 'inserted')
"""


def fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append pending loads to the fact table and return control totals per province and year."""
    star = Star.from_parquet(spark, data_dir)
    warehouse = inputs.create_warehouse_with_tables(spark, star, FACTS)
    loading.load_prepared_facts(warehouse, star, inputs.pending_facts(spark, data_dir))
    # IDs are unique, so partial aggregation before the shuffle would only waste memory.
    return (
        repartition_by_range(
            warehouse.read(FACTS), "data_year", "province_id", "wait_time_id"
        )
        .groupBy("province_id", "data_year")
        .agg(
            count("*").alias("fact_count"),
            count("load_id").alias("appended_count"),
            count_distinct("wait_time_id").alias("distinct_ids"),
            count(VALUE_COLUMN).alias("values_count"),
            F.sum(VALUE_COLUMN).alias("value_total"),
        )
    )


FACT_APPEND_SQL = f"""{WITH_PENDING}
SELECT province_id, data_year, count(*) AS fact_count, count(load_id) AS appended_count,
       count(*) AS distinct_ids, count(indicator_result) AS values_count,
       sum(indicator_result)::DECIMAL(20, 2) AS value_total
FROM (SELECT * FROM fact_wait_times UNION ALL BY NAME SELECT * FROM storable) GROUP BY ALL
"""


def load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash before commit, restart the load, and reconcile the audit and fact tables."""
    star = Star.from_parquet(spark, data_dir)
    triaged_df = intake.triage_prepared_facts(
        star, inputs.pending_facts(spark, data_dir)
    )
    warehouse = inputs.create_empty_warehouse(spark)
    interrupted_run = loading.plan_run(warehouse, triaged_df)
    interrupted_run.record_start()
    interrupted_run.stage_rows()
    # The first restart completes the loads; the second checks idempotency and must be a no-op.
    loading.load(warehouse.reopen(), triaged_df)
    loading.load(warehouse.reopen(), triaged_df)
    return loading.reconcile(warehouse.reopen())


LOAD_RESTART_SQL = f"""{WITH_PENDING}
SELECT load_id, if(count(s.row_no) > 0, 'completed', 'failed') AS load_status,
       count(*) AS records_processed, count(s.row_no) AS records_inserted,
       count(*) - count(s.row_no) AS records_failed, count(s.row_no) AS facts_visible,
       coalesce(sum(s.indicator_result), 0)::DECIMAL(20, 2) AS result_total
FROM pending_facts LEFT JOIN storable s USING (load_id, row_no) GROUP BY ALL
"""


def load_failure_audit(
    spark: SparkSession, data_dir: str, outage_at: datetime = datetime(2025, 2, 1)
) -> DataFrame:
    """Run a load, a simulated write failure and a retry, reconciling audit and facts after each."""
    star = Star.from_parquet(spark, data_dir)
    warehouse = inputs.create_empty_warehouse(spark)
    triaged_df = materialize(
        intake.triage_prepared_facts(star, inputs.pending_facts(spark, data_dir))
    )
    pre_outage_ids = triaged_df.filter(
        col("prepared_at") < clock.timestamp_literal(outage_at)
    ).select("load_id")

    def reconcile_loads() -> DataFrame:
        return loading.reconcile(warehouse.reopen(), "failure_cause", "error_message")

    loading.load(
        warehouse,
        lookup_join(triaged_df, pre_outage_ids.distinct(), ["load_id"], "left_semi"),
    )
    pre_outage_df = reconcile_loads()
    with suppress(OSError):
        loading.load(_FactWriteFailingWarehouse(spark, warehouse.root), triaged_df)
    outage_df = reconcile_loads()
    loading.load(warehouse.reopen(), triaged_df)
    return labelled_union(
        "run_no", {1: pre_outage_df, 2: outage_df, 3: reconcile_loads()}
    ).drop("result_total")


LOAD_FAILURE_AUDIT_SQL = f"""{WITH_PENDING}
, loads AS (
    SELECT load_id, count(*) AS n, min(prepared_at) < TIMESTAMP '2025-02-01' AS is_early,
           load_id IN (SELECT load_id FROM violations) AS is_bad
    FROM pending_facts GROUP BY load_id
), runs AS (
    SELECT *, CASE WHEN is_bad THEN 'rules' WHEN run_no = 2 AND NOT is_early THEN 'store' END cause
    FROM loads, unnest([1, 2, 3]) AS run (run_no) WHERE is_early OR run_no > 1
)
SELECT run_no, load_id, if(cause IS NULL, 'completed', 'failed') AS load_status,
       cause AS failure_cause, n AS records_processed, if(cause IS NULL, n, 0) AS records_inserted,
       n - records_inserted AS records_failed, records_inserted AS facts_visible
FROM runs
"""


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending loads into the fact table by natural key and return the action per key."""
    star = Star.from_parquet(spark, data_dir)
    warehouse = inputs.create_warehouse_with_tables(spark, star, FACTS)
    pending_df = inputs.pending_facts(spark, data_dir)
    merged_df = maintenance.merge_prepared_facts(warehouse, star, pending_df)
    return merged_df.select(
        *FACT_NATURAL_KEY,
        VALUE_COLUMN,
        "data_quality_flag",
        "previous_result",
        "action",
    )


FACT_UPSERT_SQL = f"""{WITH_PENDING}
, stored AS (
    SELECT *, struct_pack({shared_sql.CELL_KEYS}) AS cell FROM fact_wait_times
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cell ORDER BY created_at DESC NULLS LAST, wait_time_id DESC)
), delivered AS (
    SELECT *, struct_pack({shared_sql.CELL_KEYS}) AS cell FROM storable
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cell ORDER BY prepared_at DESC, load_id DESC, row_no DESC)
), paired AS (
    SELECT cell, s, d,
           CASE WHEN wait_time_id IS NULL THEN 'inserted' WHEN load_id IS NULL THEN 'kept'
                WHEN s.indicator_result IS DISTINCT FROM d.indicator_result THEN 'updated'
                ELSE 'unchanged' END AS action,
           action IN ('inserted', 'updated') AS is_new
    FROM stored s FULL JOIN delivered d USING (cell)
)
SELECT cell.*, if(is_new, d.indicator_result, s.indicator_result) AS indicator_result,
       if(is_new, d.data_quality_flag, s.data_quality_flag) AS data_quality_flag,
       s.indicator_result AS previous_result, action
FROM paired
"""


def fact_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest fact for each natural key and return the removed duplicates."""
    warehouse = inputs.create_empty_warehouse(spark)
    maintenance.remove_repeated_facts(
        warehouse, Star.from_parquet(spark, data_dir).facts
    )
    return warehouse.read(REMOVED_FACTS).selectExpr(
        "wait_time_id",
        "kept_id",
        f"{VALUE_COLUMN} AS removed_result",
        "kept_result",
        "was_restated",
    )


FACT_DEDUPLICATE_SQL = f"""
SELECT wait_time_id, first(wait_time_id) OVER cell AS kept_id, indicator_result AS removed_result,
       first(indicator_result) OVER cell AS kept_result,
       removed_result IS DISTINCT FROM kept_result AS was_restated
FROM fact_wait_times
WINDOW cell AS (
    PARTITION BY {shared_sql.CELL_KEYS} ORDER BY created_at DESC NULLS LAST, wait_time_id DESC)
QUALIFY wait_time_id <> kept_id
"""


def warehouse_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small files of a stored fact table and return its refreshed statistics."""
    star = Star.from_parquet(spark, data_dir)
    rows_per_file = min(star.facts.count() // _SMALL_FILES + 1, _SMALL_FILE_ROWS)
    with configured(spark, {"spark.sql.files.maxRecordsPerFile": str(rows_per_file)}):
        warehouse = inputs.create_warehouse_with_tables(spark, star, FACTS)
    upkeep.maintain(warehouse)
    return warehouse.read(FACT_STATISTICS)


WAREHOUSE_MAINTENANCE_SQL = " UNION ALL ".join(
    f"""
    SELECT data_year, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           min({numeric_expr})::DECIMAL(21, 2) AS min_value, max({numeric_expr})::DECIMAL(21, 2) AS max_value
    FROM fact_wait_times GROUP BY data_year"""
    for column in schemas.FACTS
    for numeric_expr in [
        (
            column
            if column in (*SERIES_KEY, "reporting_level_id", VALUE_COLUMN)
            else "NULL"
        )
    ]
    if column != "data_year"
)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply load start and end events to a stored audit table and return the updated table."""
    star = Star.from_parquet(spark, data_dir)
    warehouse = inputs.create_warehouse_with_tables(spark, star, AUDIT)
    maintenance.apply_load_events(warehouse, star.table("load_events"))
    return warehouse.read(AUDIT).select(*schemas.AUDIT)


LOAD_AUDIT_SQL = """
WITH starts AS (
    SELECT * FROM load_events WHERE load_status = 'in_progress'
    QUALIFY row_number() OVER (PARTITION BY load_id ORDER BY event_time, event_id) = 1
), ends AS (
    SELECT * FROM load_events WHERE load_status IN ('completed', 'failed')
    QUALIFY row_number() OVER (PARTITION BY load_id ORDER BY event_time DESC, event_id DESC) = 1
), opened AS (
    SELECT * FROM audit_data_loads
    UNION ALL BY NAME
    SELECT load_id, event_time AS load_timestamp, source_file, records_processed,
           'in_progress' AS load_status
    FROM (SELECT load_id FROM load_events EXCEPT SELECT load_id FROM audit_data_loads)
    LEFT JOIN starts USING (load_id)
)
SELECT * FROM opened ANTI JOIN ends USING (load_id)
UNION ALL
SELECT load_id, load_timestamp, o.source_file, o.records_processed, e.records_inserted,
       records_updated, e.records_failed, e.load_status, e.error_message,
       round((epoch_us(event_time) - epoch_us(load_timestamp)) * 0.000001)::BIGINT
FROM opened o JOIN ends e USING (load_id)
"""


def refresh_materialized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the materialized trend table and summary metrics, and return trend totals."""
    star = Star.from_parquet(spark, data_dir)
    warehouse = inputs.create_warehouse_with_tables(spark, star, AUDIT)
    derived.refresh(warehouse, star)
    return (
        changes.name_trend_rows(star, warehouse.read(TRENDS))
        .groupBy("metric_name", "data_year", "trend_direction")
        .agg(
            count("*").alias("row_count"),
            F.sum("current_value").alias("value_total"),
            count("yoy_change_percent").alias("rows_with_change"),
        )
    )


REFRESH_MATERIALIZED_SQL = f"""
SELECT metric_name, data_year, trend_direction, count(*) AS row_count,
       sum(current_value)::DECIMAL(20, 2) AS value_total,
       count(*) FILTER (previous_year_value > 0) AS rows_with_change
FROM ({ROLLING_TRENDS_SQL}) GROUP BY ALL
"""


def incremental_trend_refresh(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Build the trend table as of `since`, refresh it incrementally, and return changed rows."""
    star = Star.from_parquet(spark, data_dir)
    is_before_cutoff = isnull("created_at") | (
        col("created_at") < clock.timestamp_literal(since)
    )
    warehouse = inputs.create_empty_warehouse(spark)
    inputs.append_facts(warehouse, star.facts.filter(is_before_cutoff))
    derived.update(warehouse, star)
    inputs.append_facts(warehouse, star.facts.filter(~is_before_cutoff))
    return derived.update(warehouse, star).selectExpr(
        "wait_time_id",
        "change_kind",
        *SERIES_KEY,
        "data_year",
        f"{VALUE_COLUMN} AS current_value",
        *changes.EARLIER_VALUES,
        "trend_direction",
    )


INCREMENTAL_TREND_REFRESH_SQL = f"""
WITH now AS (
    SELECT f.* FROM fact_wait_times f JOIN dim_provinces USING (province_id)
    WHERE province_name <> 'Nationwide'
), past AS (SELECT * FROM now WHERE created_at IS NULL OR created_at < TIMESTAMP '2024-01-01')
SELECT wait_time_id, if(p.data_year IS NULL, 'inserted', 'updated') AS change_kind,
       n.province_id, n.procedure_id, n.metric_id, n.data_year, n.current_value,
       n.previous_year_value, n.two_years_ago_value, n.trend_direction
FROM {three_point_trend_sql("now")} n LEFT JOIN {three_point_trend_sql("past")} p USING (wait_time_id)
WHERE p.data_year IS NULL OR p.previous_year_value IS DISTINCT FROM n.previous_year_value
   OR p.two_years_ago_value IS DISTINCT FROM n.two_years_ago_value
"""


def _create_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = inputs.create_empty_warehouse(spark)
    star = Star.from_parquet(spark, data_dir)
    loading.load_staged_rows(warehouse, star, inputs.read_staged_input(spark, data_dir))
    return warehouse
