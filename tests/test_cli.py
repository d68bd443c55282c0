"""End-to-end tests for the command-line interface."""

import json
import re
from pathlib import Path

import pytest

from tests.building import (
    DIMENSIONS,
    BASE_TIMESTAMP,
    make_sheet_row,
    make_pending_fact,
    make_records,
    make_fact_series,
    make_staged_rows,
    to_sorted_tuples,
    make_workbook,
    write_table,
    write_tables,
)
from waitscope.cli import main
from waitscope.publishing import dashboard
from waitscope.queries import catalog
from waitscope.warehouse.tables import AUDIT, FACTS, TRENDS

TABLES = DIMENSIONS | {
    "fact_wait_times": make_fact_series([10, 20], 2021, created_at=BASE_TIMESTAMP),
    "audit_data_loads": make_records("audit_data_loads", ("old",)),
    "load_events": make_records("load_events", (1, "old", BASE_TIMESTAMP, "completed")),
    "pending_facts": [make_pending_fact("restated", 1, 25, year=2022)],
    "sheet_rows": make_staged_rows("late", make_sheet_row("5")),
}


@pytest.fixture
def source(tmp_path):
    return write_tables(tmp_path / "source", TABLES)


def test_end_to_end_workflow(spark, warehouse, source, tmp_path, capsys):
    def run(command, *args):
        return main([command, warehouse.root, *map(str, args)])

    assert run("setup", "--source", source, "--skip-history") == 0
    assert run("verify") == 1
    assert run("setup", "--source", source) == run("verify") == 0

    (tmp_path / "good.xlsx").write_bytes(
        make_workbook(*[make_sheet_row("30", data_year=2023)] * 2)
    )
    (tmp_path / "bad.xlsx").write_bytes(make_workbook(make_sheet_row("-1")))
    capsys.readouterr()
    assert run("load", "workbooks", tmp_path / "good.xlsx") == 0
    assert json.loads(capsys.readouterr().out)["records_inserted"] == 2
    assert run("load", "workbooks", tmp_path / "bad.xlsx") == 1
    assert run("deduplicate") == run("merge", f"{source}/pending_facts.parquet") == 0
    assert run("apply-events", f"{source}/load_events.parquet") == run("refresh") == 0

    write_table(tmp_path / "inbox" / "rows.parquet", "sheet_rows", TABLES["sheet_rows"])
    assert (
        run("watch", "staged", tmp_path / "inbox")
        == run("refresh", "--incremental")
        == 0
    )
    assert run("compact") == run("dashboard") == 0
    assert (
        run("report", tmp_path / "exports", "--type", "trends", "--date", "2025-02-03")
        == 0
    )
    assert (
        run(
            "sql",
            "SELECT * FROM sp_wait_time_trends()",
            "--output",
            tmp_path / "answer",
        )
        == 0
    )

    reopened = warehouse.reopen()
    expected_waits = [(2020, 5), (2021, 10), (2022, 25), (2023, 30)]
    result_df = spark.read.parquet(str(tmp_path / "answer"))
    assert to_sorted_tuples(result_df, "data_year", "wait_time_days") == expected_waits
    assert (
        to_sorted_tuples(reopened.read(TRENDS), "data_year", "indicator_result")
        == expected_waits
    )
    assert ("old", "completed") in to_sorted_tuples(
        reopened.read(AUDIT), "load_id", "load_status"
    )
    assert (
        len(reopened.batches(FACTS)) == 1
        and reopened.read(dashboard.OVERVIEW).count() == 4
    )
    assert [path.name for path in (tmp_path / "exports").iterdir()] == [
        "trend_analysis_20250203.csv"
    ]


def test_daily_and_maintenance_jobs(spark, warehouse, source, tmp_path, capsys):
    (tmp_path / "new.xlsx").write_bytes(
        make_workbook(make_sheet_row("30", data_year=2022))
    )
    assert main(["setup", warehouse.root, "--source", source]) == 0
    assert (
        main(
            ["daily", warehouse.root, str(tmp_path / "new.xlsx"), str(tmp_path / "out")]
        )
        == 0
    )
    capsys.readouterr()
    assert main(["maintain", warehouse.root]) == 0
    last_line = json.loads(capsys.readouterr().out.splitlines()[-1])
    assert last_line == {"data_year": 2022, "files_before": 2, "files_after": 1}


def test_failed_write_exits_nonzero_and_records_audit_row(spark, warehouse, source):
    assert main(["setup", warehouse.root, "--source", source, "--skip-history"]) == 0
    Path(warehouse.root, FACTS.name).write_text("An obstacle, made up for the test")
    assert (
        main(["load", warehouse.root, "prepared", f"{source}/pending_facts.parquet"])
        == 1
    )
    assert to_sorted_tuples(warehouse.reopen().read(AUDIT), "failure_cause") == [
        ("store",)
    ]


def test_catalog_query_runs_on_source_directory(spark, source, capsys):
    assert main(["query", "dashboard_summary", source]) == 0
    assert "Latest Data Year" in capsys.readouterr().out


def test_every_query_is_documented():
    query_docs = Path(__file__).parents[1].joinpath("docs", "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE) == list(catalog())


def test_missing_inputs_exit_nonzero(spark, warehouse, tmp_path):
    assert main(["refresh", warehouse.root]) == 1
    assert main(["setup", warehouse.root, "--source", str(tmp_path / "nowhere")]) == 1


def test_rejects_unknown_report_type():
    with pytest.raises(SystemExit):
        main(["report", "warehouse", "exports", "--type", "weekly"])
