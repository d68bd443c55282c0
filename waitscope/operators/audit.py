"""Load audit log: build upserts from start and end events, and summarize load outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    trunc,
    when,
)

from waitscope.domain import COMPLETED, FAILED, IN_PROGRESS, REFRESH_SOURCE
from waitscope.functions.clock import seconds_between
from waitscope.functions.exact import round_to_bigint
from waitscope.plans import histograms
from waitscope.plans.joins import lookup_join

_END_FIELDS = ("load_status", "records_inserted", "records_failed", "error_message")


def first_start_event(*fields: str) -> Column:
    """Aggregate a load's events to the time, id and `fields` of its earliest start event."""
    is_start = col("load_status") == IN_PROGRESS
    return F.min(when(is_start, struct("event_time", "event_id", *fields)))


def last_end_event(*fields: str) -> Column:
    """Aggregate a load's events to the time, id and `fields` of its latest end event."""
    is_end = col("load_status").isin(COMPLETED, FAILED)
    return F.max(when(is_end, struct("event_time", "event_id", *fields)))


def build_audit_upserts(audit: DataFrame, events: DataFrame) -> DataFrame:
    """Build the audit row to upsert for each load in `events`.

    A new load is initialized from its earliest start event; start events never update an existing
    load. The latest end event sets the outcome and duration. Duplicate and out-of-order events
    do not affect the result.
    """
    events_by_load = events.groupBy("load_id").agg(
        first_start_event("source_file", "records_processed").alias("opening"),
        last_end_event(*_END_FIELDS).alias("closing"),
    )
    start_values = {
        "load_timestamp": col("opening.event_time"),
        "source_file": col("opening.source_file"),
        "records_processed": col("opening.records_processed"),
        "load_status": lit(IN_PROGRESS),
    }
    duration = seconds_between(col("load_timestamp"), col("closing.event_time"))
    end_values = {field: col("closing")[field] for field in _END_FIELDS}
    end_values["load_duration_seconds"] = round_to_bigint(duration)
    return (
        events_by_load.join(audit.withColumn("is_stored", lit(True)), "load_id", "left")
        .withColumns(_conditional_updates(isnull("is_stored"), start_values))
        .withColumns(_conditional_updates(isnotnull("closing"), end_values))
        .select(*audit.columns)
    )


def summarize_weekly_loads(audit: DataFrame) -> DataFrame:
    """Summarize outcomes, durations and unresolved failures per week and load kind."""
    keys = ["week_start", "load_kind"]
    is_completed = col("load_status") == COMPLETED
    is_failed = col("load_status") == FAILED
    is_refresh = col("source_file") == REFRESH_SOURCE
    loads = audit.filter(isnotnull("load_timestamp")).withColumns(
        {
            "week_start": trunc(to_date("load_timestamp"), "week"),
            "load_kind": when(is_refresh, "refresh").otherwise("file"),
        }
    )
    latest_successes = (
        loads.filter(is_completed & isnotnull("source_file"))
        .groupBy("source_file")
        .agg(F.max("load_timestamp").alias("last_success"))
    )
    is_unresolved = is_failed & expr(
        "last_success IS NULL OR last_success <= load_timestamp"
    )
    outcomes = (
        lookup_join(loads, latest_successes, ["source_file"])
        .groupBy(*keys)
        .agg(
            count("*").alias("load_count"),
            count_if(is_completed).alias("completed_loads"),
            count_if(is_failed).alias("failed_loads"),
            (count("*") - count_if(is_completed | is_failed)).alias("unfinished_loads"),
            count_if(is_unresolved).alias("unresolved_failures"),
            coalesce(F.sum("records_inserted"), lit(0)).alias("records_inserted"),
        )
    )
    duration_col = "load_duration_seconds"
    durations = (
        histograms.cumulative_value_counts(loads, keys, duration_col)
        .groupBy(*keys)
        .agg(
            histograms.median(duration_col).alias("median_seconds"),
            F.max(duration_col).alias("max_seconds"),
        )
    )
    return outcomes.join(durations, keys, "left")


def _conditional_updates(
    condition: Column, values: dict[str, Column]
) -> dict[str, Column]:
    """Build column updates that apply only to rows matching `condition`."""
    return {
        name: when(condition, value).otherwise(col(name))
        for name, value in values.items()
    }
