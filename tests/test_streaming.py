"""Streams: resuming, repeated batches and late data. The crashes are made up for the tests."""

import os
import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    BASE_TIMESTAMP,
    make_fact,
    make_sheet_row,
    make_records,
    make_staged_rows,
    make_star,
    to_sorted_tuples,
    make_workbook,
    write_table,
)
from tests.comparing import assert_same_rows, run_sql
from waitscope import schemas
from waitscope.queries import loads, streams
from waitscope.sources.inbox import new_temp_file_name
from waitscope.streaming import backfill, ingestion, monitors, runner
from waitscope.warehouse import Warehouse
from waitscope.warehouse.tables import AUDIT, FACTS


class CrashingWarehouse(Warehouse):
    """Warehouse that fails just before or after a commit, before Spark marks the batch complete."""

    def __init__(self, warehouse: Warehouse, after_commit: bool):
        super().__init__(warehouse.spark, warehouse.root)
        self.after_commit = after_commit

    def commit(self, *args, **kwargs):
        if self.after_commit:
            super().commit(*args, **kwargs)
        raise RuntimeError("crash")


def run_until_crash(start_query, warehouse, after_commit):
    with pytest.raises(StreamingQueryException, match="crash"):
        start_query(CrashingWarehouse(warehouse, after_commit)).awaitTermination()


def run_to_completion(start_query, warehouse):
    start_query(warehouse.reopen()).awaitTermination()
    return warehouse.reopen()


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.mark.parametrize("after_commit", [False, True])
def test_staged_rows_are_written_exactly_once_after_crash(
    spark, warehouse, inbox, after_commit
):
    def start_query(target):
        stream_df = runner.read_inbox(
            spark, str(inbox), schemas.SHEET_ROWS, files_per_batch=1
        )
        return ingestion.watch_staged_rows(target, make_star(spark), stream_df)

    rows = make_staged_rows(
        "a",
        make_sheet_row(),
        make_sheet_row("-1"),
        [None] * 8,
        make_sheet_row(),
        make_sheet_row(data_year="x"),
        make_sheet_row(metric="?"),
    )
    write_table(inbox / "1.parquet", "sheet_rows", rows[3:])
    write_table(inbox / "2.parquet", "sheet_rows", rows[:3])
    run_until_crash(start_query, warehouse, after_commit)
    assert [
        row[1:]
        for row in to_sorted_tuples(
            ingestion.summarize_row_outcomes(run_to_completion(start_query, warehouse))
        )
    ] == [
        ("blank", 1, 6),
        ("filtered", 1, 8),
        ("inserted", 2, 4),
        ("invalid", 1, 5),
        ("unmapped", 1, 9),
    ]


@pytest.mark.parametrize("after_commit", [False, True])
def test_completeness_counts_resume_after_crash(spark, warehouse, inbox, after_commit):
    def start_query(target):
        stream_df = runner.read_inbox(
            spark, str(inbox), schemas.FACTS, files_per_batch=1
        )
        return monitors.watch_completeness(target, make_star(spark), stream_df)

    write_table(
        inbox / "1.parquet",
        "fact_wait_times",
        [make_fact(1, 2024, created_at=BASE_TIMESTAMP), make_fact(1)],
    )
    run_until_crash(start_query, warehouse, after_commit)
    late_fact = make_fact(None, 2023, created_at=BASE_TIMESTAMP - timedelta(hours=9))
    write_table(inbox / "2.parquet", "fact_wait_times", [late_fact])
    completeness_df = run_to_completion(start_query, warehouse).read(
        monitors.DAILY_COMPLETENESS
    )
    assert to_sorted_tuples(completeness_df) == [
        (BASE_TIMESTAMP.date(), "50th Percentile", 2, 1, 50, 1, BASE_TIMESTAMP)
    ]


def test_workbooks_are_audited_exactly_once_after_crash(spark, warehouse, inbox):
    def start_query(target):
        return ingestion.watch_workbooks(
            target, make_star(spark), str(inbox), files_per_batch=5
        )

    (inbox / "first.xlsx").write_bytes(
        make_workbook(make_sheet_row(), make_sheet_row())
    )
    (inbox / "garbage.xlsx").write_bytes(b"not a workbook")
    run_until_crash(start_query, warehouse, after_commit=True)
    assert warehouse.reopen().read(FACTS).isEmpty()
    (inbox / "empty.xlsx").write_bytes(b"")
    recovered_warehouse = run_to_completion(start_query, warehouse)
    assert to_sorted_tuples(
        recovered_warehouse.read(AUDIT), "source_file", "load_status"
    ) == [
        ("empty.xlsx", "invalid"),
        ("first.xlsx", "completed"),
        ("garbage.xlsx", "invalid"),
    ]
    assert recovered_warehouse.read(FACTS).count() == 2


def test_running_stream_ingests_new_files(spark, warehouse, inbox):
    query = ingestion.watch_workbooks(
        warehouse, make_star(spark), str(inbox), 5, "100 milliseconds"
    )
    try:
        temp_file = inbox / new_temp_file_name()
        temp_file.write_bytes(make_workbook(make_sheet_row()))
        temp_file.rename(inbox / "_later.xlsx")
        (inbox / "empty.xlsx").touch()
        # The first call may return after a trigger that listed the directory before the rename.
        query.processAllAvailable()
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert to_sorted_tuples(warehouse.read(FACTS), "source_file") == [("_later.xlsx",)]
    assert to_sorted_tuples(warehouse.read(AUDIT), "source_file") == [
        ("_later.xlsx",),
        ("empty.xlsx",),
    ]


def test_hidden_workbooks_are_batched_like_regular_files(spark, warehouse, inbox):
    file_names = [".east.xlsx", "_north.xlsx", "_south.xlsx"]
    for file_name in file_names:
        (inbox / file_name).write_bytes(make_workbook(make_sheet_row()))
    for _ in range(2):
        ingestion.watch_workbooks(
            warehouse, make_star(spark), str(inbox), 2
        ).awaitTermination()
    assert to_sorted_tuples(warehouse.read(FACTS), "source_file") == [*zip(file_names)]
    assert len(warehouse.batches(FACTS)) == 2


def test_streaming_workbook_load_matches_batch_load(spark, odd_dir):
    expected_sql = f"""
        SELECT province_id, data_year, count(DISTINCT source_file) AS file_count,
               count(*) AS fact_count, sum(indicator_result)::DECIMAL(20, 2) AS value_total
        FROM ({loads.STAGED_ROWS_LOAD_SQL}) GROUP BY ALL"""
    assert_same_rows(
        streams.stream_workbook_load(spark, odd_dir), run_sql(odd_dir, expected_sql)
    )


def test_backfill_delivers_all_rows_across_micro_batches(spark, warehouse):
    batches = []
    stream_df = backfill.replay_as_stream(spark.range(100))
    query = runner.start(
        warehouse,
        "numbers",
        stream_df,
        lambda batch_df, _: batches.append(to_sorted_tuples(batch_df)),
    )
    query.awaitTermination()
    assert len(batches) == backfill.DEFAULT_BATCH_COUNT
    assert sorted(row_id for batch in batches for (row_id,) in batch) == list(
        range(100)
    )


def test_target_score_applies_corrections_and_ignores_late_facts_for_older_years(
    spark, warehouse, inbox
):
    def ingest_and_get_scores(file_name, *facts):
        write_table(inbox / file_name, "fact_wait_times", facts)
        stream_df = runner.read_inbox(
            spark, str(inbox), schemas.FACTS, files_per_batch=1
        )
        monitors.watch_target_scores(
            warehouse, make_star(spark), stream_df
        ).awaitTermination()
        return to_sorted_tuples(
            warehouse.read(monitors.TARGET_SCORES), "score", "compliance_category"
        )

    assert ingest_and_get_scores("1.parquet", make_fact(180)) == [(50, "Fair")]
    late_fact = make_fact(1, 2020, created_at=BASE_TIMESTAMP + timedelta(days=9))
    assert ingest_and_get_scores(
        "2.parquet", make_fact(120, created_at=BASE_TIMESTAMP), late_fact
    ) == [(75, "Good")]


def test_load_monitor_flags_stalled_loads_and_deduplicates_events(
    spark, warehouse, inbox
):
    def ingest_and_get_states(file_name, *events):
        write_table(
            inbox / file_name, "load_events", make_records("load_events", *events)
        )
        stream_df = runner.read_inbox(
            spark, str(inbox), schemas.LOAD_EVENTS, files_per_batch=1
        )
        monitors.watch_load_events(warehouse, stream_df).awaitTermination()
        return to_sorted_tuples(
            monitors.read_load_states(warehouse), "load_id", "load_state", "event_count"
        )

    start_event = (1, "a", BASE_TIMESTAMP, "in_progress")
    one_hour = timedelta(hours=1)
    initial_states = ingest_and_get_states(
        "1.parquet", start_event, (2, "b", BASE_TIMESTAMP + one_hour, "failed")
    )
    assert initial_states == [("a", "in_progress", 1), ("b", "failed", 1)]
    updated_states = ingest_and_get_states(
        "2.parquet",
        start_event,
        (3, "b", BASE_TIMESTAMP + one_hour + timedelta.resolution, "completed"),
    )
    assert updated_states == [("a", "stalled", 1), ("b", "completed", 2)]
