"""Streaming monitors for load states, target scores and completeness of incoming facts.

Each monitor is a streaming aggregation whose result is independent of arrival order. A
micro-batch writes only the rows it updated.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from waitscope.domain import IN_PROGRESS, P50, PROVINCIAL_LEVEL, VALUE_COLUMN
from waitscope.functions import labels
from waitscope.functions.clock import seconds_between
from waitscope.operators.audit import first_start_event, last_end_event
from waitscope.operators.compliance import target_score
from waitscope.operators.quality import daily_completeness
from waitscope.sources.star import Star
from waitscope.streaming.runner import start_upsert_stream
from waitscope.warehouse import Warehouse
from waitscope.warehouse.tables import Table

STALLED_AFTER = timedelta(hours=1)

LOAD_STATES = Table(
    "load_states",
    {
        "load_id": "string",
        "load_state": "string",
        "event_count": "bigint",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "duration_seconds": "double",
        "records_inserted": "bigint",
        "last_event_at": "timestamp_ntz",
    },
    key=("load_id",),
)

TARGET_SCORES = Table(
    "target_scores",
    {
        "province_id": "bigint",
        "procedure_id": "bigint",
        "wait_time_id": "string",
        "data_year": "int",
        "median_wait_time": "decimal(10,2)",
        "target_days": "int",
        "score": "double",
        "compliance_category": "string",
    },
    key=("province_id", "procedure_id"),
)

DAILY_COMPLETENESS = Table(
    "daily_completeness",
    {
        "load_date": "date",
        "metric_name": "string",
        "total_records": "bigint",
        "records_with_data": "bigint",
        "completeness_pct": "decimal(4,1)",
        "late_records": "bigint",
        "last_loaded_at": "timestamp_ntz",
    },
    key=("load_date", "metric_name"),
)


def watch_load_events(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts `LOAD_STATES` from a stream of load start and end events."""
    started_at = first_start_event()["event_time"]
    end_event = last_end_event("load_status", "records_inserted")
    states = (
        events.dropDuplicates(["event_id"])
        .groupBy("load_id")
        .agg(
            coalesce(end_event["load_status"], lit(IN_PROGRESS)).alias("load_state"),
            count("*").alias("event_count"),
            started_at.alias("started_at"),
            end_event["event_time"].alias("ended_at"),
            seconds_between(started_at, end_event["event_time"]).alias(
                "duration_seconds"
            ),
            end_event["records_inserted"].alias("records_inserted"),
            F.max("event_time").alias("last_event_at"),
        )
    )
    return start_upsert_stream(warehouse, LOAD_STATES, states, interval)


def read_load_states(
    warehouse: Warehouse, stalled_after: timedelta = STALLED_AFTER
) -> DataFrame:
    """Return the stored state of each load, marking long-running loads as 'stalled'.

    A stalled load emits no event of its own, so the status is derived at read time, relative to
    the latest event time across all loads.
    """
    states = warehouse.read(LOAD_STATES)
    age_seconds = seconds_between(
        col("started_at"), states.agg(F.max("last_event_at")).scalar()
    )
    is_stalled = isnull("ended_at") & (age_seconds > stalled_after.total_seconds())
    state = when(is_stalled, "stalled").otherwise(col("load_state"))
    return states.withColumn("load_state", state).drop("last_event_at")


def watch_target_scores(
    warehouse: Warehouse, star: Star, facts: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts `TARGET_SCORES` from the latest median wait per province and procedure.

    A correction overwrites the value for its year. Late-arriving facts for older years have no effect.
    """
    waits = star.join_metrics(facts.filter(isnotnull(VALUE_COLUMN)), P50)
    waits = star.join_targets(
        star.join_procedures(star.join_levels(waits, PROVINCIAL_LEVEL))
    )
    latest_record = F.max(
        struct("data_year", "created_at", "wait_time_id", VALUE_COLUMN, "target_days")
    )
    scores = (
        waits.groupBy(*TARGET_SCORES.key)
        .agg(latest_record.alias("newest"))
        .select(*TARGET_SCORES.key, "newest.*")
        .withColumnRenamed(VALUE_COLUMN, "median_wait_time")
        .withColumn("score", target_score(col("median_wait_time"), col("target_days")))
        .withColumn("compliance_category", labels.compliance_grade(col("score")))
    )
    return start_upsert_stream(warehouse, TARGET_SCORES, scores, interval)


def watch_completeness(
    warehouse: Warehouse, star: Star, facts: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts `DAILY_COMPLETENESS` from a stream of facts."""
    completeness = daily_completeness(star.with_facts(facts))
    return start_upsert_stream(warehouse, DAILY_COMPLETENESS, completeness, interval)
