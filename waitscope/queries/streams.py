"""Queries that replay a table through a streaming job in micro-batches and return its output.

Each job checkpoints its progress in its warehouse and resumes from the checkpoint on restart.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from waitscope.domain import VALUE_COLUMN
from waitscope.queries import inputs
from waitscope.queries.shared_sql import (
    WITH_STAGED,
    compliance_grade_sql,
    rounded_quotient_sql,
    score,
)
from waitscope.sources.star import Star
from waitscope.sources.tables import read_table
from waitscope.streaming import backfill, ingestion, monitors
from waitscope.warehouse.tables import FACTS


def stream_workbook_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load workbooks from a watched folder and return control totals per province and year."""
    star = Star.from_parquet(spark, data_dir)
    warehouse = inputs.create_empty_warehouse(spark)
    inbox = inputs.unpack_workbooks(spark, data_dir)
    files_per_batch = backfill.compute_batch_size(inbox.file_count)
    ingestion.watch_workbooks(
        warehouse, star, inbox.folder, files_per_batch
    ).awaitTermination()
    return (
        warehouse.read(FACTS)
        .groupBy("province_id", "data_year")
        .agg(
            count_distinct("source_file").alias("file_count"),
            count("*").alias("fact_count"),
            F.sum(VALUE_COLUMN).alias("value_total"),
        )
    )


def stream_sheet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of staged rows and return row counts per source file and outcome."""
    star = Star.from_parquet(spark, data_dir)
    warehouse = inputs.create_empty_warehouse(spark)
    staged_stream = backfill.replay_as_stream(read_table(spark, data_dir, "sheet_rows"))
    ingestion.watch_staged_rows(warehouse, star, staged_stream).awaitTermination()
    return ingestion.summarize_row_outcomes(warehouse)


STREAM_SHEET_LOAD_SQL = f"""{WITH_STAGED}
SELECT source_file, outcome, count(*) AS row_count, min(source_row) AS first_row
FROM judged GROUP BY ALL
"""


def stream_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream load events and report each load as in progress, stalled, completed or failed."""
    warehouse = inputs.create_empty_warehouse(spark)
    event_stream = backfill.replay_as_stream(read_table(spark, data_dir, "load_events"))
    monitors.watch_load_events(warehouse, event_stream).awaitTermination()
    return monitors.read_load_states(warehouse)


STREAM_LOAD_STATUS_SQL = """
WITH loads AS (
    SELECT load_id, count(DISTINCT event_id) AS event_count,
           min(event_time) FILTER (load_status = 'in_progress') AS started_at,
           last(e ORDER BY event_time, event_id) FILTER (load_status IN ('completed', 'failed')) fin
    FROM load_events e GROUP BY ALL
)
SELECT load_id,
       CASE WHEN fin IS NOT NULL THEN fin.load_status
            WHEN started_at + INTERVAL 1 HOUR < (SELECT max(event_time) FROM load_events)
            THEN 'stalled' ELSE 'in_progress' END AS load_state,
       event_count, started_at, fin.event_time AS ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds, fin.records_inserted
FROM loads
"""


def stream_target_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream facts to track the latest median wait and target score per province and procedure."""
    star = Star.from_parquet(spark, data_dir)
    warehouse = inputs.create_empty_warehouse(spark)
    monitors.watch_target_scores(
        warehouse, star, backfill.replay_as_stream(star.facts)
    ).awaitTermination()
    return warehouse.read(monitors.TARGET_SCORES)


STREAM_TARGET_COMPLIANCE_SQL = f"""
SELECT province_id, procedure_id, wait_time_id, data_year, indicator_result AS median_wait_time,
       target_days, {score("indicator_result")} AS score, {compliance_grade_sql("score")} AS compliance_category
FROM fact_wait_times f JOIN dim_metrics USING (metric_id) JOIN dim_procedures USING (procedure_id)
JOIN wait_targets USING (procedure_name) JOIN dim_reporting_levels ON level_id = reporting_level_id
WHERE metric_code = 'P50' AND level_name = 'Provincial' AND indicator_result IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY province_id, procedure_id
    ORDER BY data_year DESC, f.created_at DESC NULLS LAST, wait_time_id DESC)
"""


def stream_daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream facts and return record counts, completeness and late arrivals per day and metric."""
    star = Star.from_parquet(spark, data_dir)
    warehouse = inputs.create_empty_warehouse(spark)
    monitors.watch_completeness(
        warehouse, star, backfill.replay_as_stream(star.facts)
    ).awaitTermination()
    return warehouse.read(monitors.DAILY_COMPLETENESS)


STREAM_DAILY_COMPLETENESS_SQL = f"""
SELECT f.created_at::DATE AS load_date, metric_name, count(*) AS total_records,
       count(indicator_result) AS records_with_data,
       {rounded_quotient_sql("100 * count(indicator_result)", "count(*)", 1, precision=4)} AS completeness_pct,
       count(*) FILTER (year(f.created_at) > data_year + 1) AS late_records,
       max(f.created_at) AS last_loaded_at
FROM fact_wait_times f JOIN dim_metrics USING (metric_id)
WHERE f.created_at IS NOT NULL GROUP BY ALL
"""
