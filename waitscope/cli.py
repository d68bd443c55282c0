"""Command-line interface with one subcommand per schedulable job.

The exit status is 1 if a job failed, a load did not complete or a table failed verification.
"""

import argparse
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from waitscope import daily, queries, schemas
from waitscope.domain import NATIONAL_NAME
from waitscope.functions.text import get_error_message
from waitscope.operators import searches
from waitscope.operators.constraints import ConstraintError
from waitscope.publishing import dashboard, lasting_sql, reports, sql
from waitscope.session import build_session
from waitscope.sources import large_csv, seeds, staged
from waitscope.sources.star import Star
from waitscope.streaming import ingestion, monitors, runner
from waitscope.warehouse import (
    Warehouse,
    backup,
    buckets,
    derived,
    figures,
    loading,
    maintenance,
    provisioning,
    tables,
    upkeep,
)
from waitscope.warehouse.store import ConcurrentChangeError

log = logging.getLogger("waitscope")

SUCCESS, FAILURE = 0, 1

_COMPACTABLE_TABLES = {
    table.name: table
    for table in (
        tables.FACTS,
        tables.AUDIT,
        tables.REJECTED_ROWS,
        tables.SEEN_FILES,
        tables.TRENDS,
        monitors.LOAD_STATES,
        monitors.TARGET_SCORES,
        monitors.DAILY_COMPLETENESS,
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        return arguments.run(build_session(arguments.master), arguments) or SUCCESS
    except (
        ConcurrentChangeError,
        ConstraintError,
        OSError,
        Py4JJavaError,
        PySparkException,
        backup.BackupError,
        large_csv.MalformedCsvError,
        schemas.MissingColumnsError,
        upkeep.VerificationError,
    ) as error:
        log.error("The %s job stopped: %s", arguments.command, get_error_message(error))
        return FAILURE


def _setup(spark: SparkSession, arguments: Namespace) -> None:
    """Create a warehouse from a folder of tables, or seed it with the Canadian dimensions."""
    source = seeds.build_canadian_star(spark)
    if arguments.source:
        source = Star.from_parquet(spark, arguments.source, arguments.national_name)
    warehouse = Warehouse(spark, arguments.warehouse)
    provisioning.set_up(warehouse, source, load_history=not arguments.skip_history)
    provisioning.verify(warehouse.star()).show(truncate=False)


def _verify(spark: SparkSession, arguments: Namespace) -> int:
    """Check that the stored tables are non-empty, with unique keys and valid foreign keys."""
    checks = provisioning.verify(_open_warehouse(spark, arguments).star()).collect()
    for check in checks:
        print(json.dumps(check.asDict()))
    return SUCCESS if all(check.is_ok for check in checks) else FAILURE


def _load(spark: SparkSession, arguments: Namespace) -> int:
    """Append each delivery atomically, skipping loads that have already finished."""
    warehouse = _open_warehouse(spark, arguments)
    if arguments.kind == "workbooks":
        load_fn = loading.load_inbox
        source = arguments.path
    elif arguments.kind == "staged":
        load_fn = loading.load_staged_rows
        source = staged.read_staged_rows(spark, arguments.path, arguments.format)
    else:
        load_fn = loading.load_prepared_facts
        source = _read_input(spark, arguments, schemas.PENDING_FACTS)
    report = load_fn(
        warehouse, warehouse.star(), source, retry_failed=arguments.retry_failed
    )
    print(json.dumps(asdict(report)))
    return SUCCESS if report.completed_loads == report.loads else FAILURE


def _daily(spark: SparkSession, arguments: Namespace) -> int:
    """Load new workbooks, refresh the derived tables, check quality and export the reports."""
    warehouse = _open_warehouse(spark, arguments)
    star = warehouse.star()
    result = daily.run_daily_pipeline(
        warehouse, star, arguments.path, arguments.folder, arguments.date
    )
    print(json.dumps(asdict(result.loads)))
    result.quality.show(truncate=False)
    reports.describe_exports(result.exports).show(truncate=False)
    return SUCCESS if result.loads.completed_loads == result.loads.loads else FAILURE


def _maintain(spark: SparkSession, arguments: Namespace) -> None:
    """Compact the fact table's small files, verify them, and refresh the table statistics."""
    for year_result in upkeep.maintain(_open_warehouse(spark, arguments)):
        print(json.dumps(asdict(year_result)))


def _merge(spark: SparkSession, arguments: Namespace) -> None:
    """Upsert prepared facts by natural key, so that restated values replace the stored ones."""
    warehouse = _open_warehouse(spark, arguments)
    pending_df = _read_input(spark, arguments, schemas.PENDING_FACTS)
    merged_df = maintenance.merge_prepared_facts(
        warehouse, warehouse.star(), pending_df
    )
    merged_df.groupBy("action").count().show()


def _deduplicate(spark: SparkSession, arguments: Namespace) -> None:
    """Deduplicate the facts, keeping the latest record for each natural key."""
    maintenance.remove_repeated_facts(_open_warehouse(spark, arguments))


def _apply_events(spark: SparkSession, arguments: Namespace) -> None:
    """Apply load start and end events to the audit table."""
    events_df = _read_input(spark, arguments, schemas.LOAD_EVENTS)
    maintenance.apply_load_events(_open_warehouse(spark, arguments), events_df)


def _compact(spark: SparkSession, arguments: Namespace) -> None:
    """Compact tables that span multiple batches, and list the unreferenced batch folders."""
    warehouse = _open_warehouse(spark, arguments)
    table_names = arguments.tables or _COMPACTABLE_TABLES
    warehouse.compact(*(_COMPACTABLE_TABLES[name] for name in table_names))
    for path in warehouse.unused_batches():
        print(path)


def _refresh(spark: SparkSession, arguments: Namespace) -> None:
    """Rebuild the trend table and the summary metrics."""
    warehouse = _open_warehouse(spark, arguments)
    job = derived.update if arguments.incremental else derived.refresh
    job(warehouse, warehouse.star())


def _figures(spark: SparkSession, arguments: Namespace) -> None:
    """Incrementally update the summary metrics and the quality report, then show them."""
    warehouse = _open_warehouse(spark, arguments)
    figures.update_figures(warehouse, warehouse.star())
    warehouse.read(tables.SUMMARY).show(truncate=False)
    warehouse.read(tables.QUALITY_REPORT).orderBy("metric_name").show(truncate=False)


def _bucket(spark: SparkSession, arguments: Namespace) -> None:
    """Update the bucketed copy of the fact table."""
    buckets.update_buckets(_open_warehouse(spark, arguments), arguments.buckets)


def _search(spark: SparkSession, arguments: Namespace) -> None:
    """List the median waits and volumes of the provinces whose name contains a substring."""
    star = _open_warehouse(spark, arguments).star()
    matches_df = searches.search_province_waits(
        star, arguments.province, procedure=arguments.procedure
    )
    _write_or_show(matches_df, arguments.output)


def _stage_csv(spark: SparkSession, arguments: Namespace) -> None:
    """Convert one large CSV delivery to staged rows, reading its splits in parallel."""
    print(
        json.dumps(asdict(large_csv.stage_csv(spark, arguments.path, arguments.folder)))
    )


def _backup(spark: SparkSession, arguments: Namespace) -> None:
    """Back up the warehouse as of its latest commit, without blocking other jobs."""
    print(
        json.dumps(
            {
                "version": backup.back_up(
                    _open_warehouse(spark, arguments), arguments.folder
                )
            }
        )
    )


def _restore(spark: SparkSession, arguments: Namespace) -> None:
    """Restore a backup to a new warehouse, provided it passes the integrity check."""
    backup.restore(spark, arguments.folder, arguments.warehouse)


def _install_sql(spark: SparkSession, arguments: Namespace) -> None:
    """Install the tables, views, reports and name lookups in a database of the SQL catalog."""
    lasting_sql.install_sql_objects(
        _open_warehouse(spark, arguments), arguments.database
    )


def _dashboard(spark: SparkSession, arguments: Namespace) -> None:
    """Publish the dashboard datasets."""
    warehouse = _open_warehouse(spark, arguments)
    dashboard.publish_dashboard(warehouse, warehouse.star())


def _report(spark: SparkSession, arguments: Namespace) -> None:
    """Export dated CSV reports."""
    star = _open_warehouse(spark, arguments).star()
    exports = reports.export_reports(
        star, arguments.folder, arguments.type, arguments.date
    )
    reports.describe_exports(exports).show(truncate=False)


def _watch(spark: SparkSession, arguments: Namespace) -> None:
    """Run a streaming job over a folder, resuming from its last checkpoint."""
    warehouse = _open_warehouse(spark, arguments)
    interval = arguments.interval
    star = warehouse.star()
    folder = arguments.path
    batch_size = arguments.files_per_batch

    def read_stream(columns: schemas.Columns) -> DataFrame:
        return runner.read_inbox(spark, folder, columns, batch_size)

    match arguments.job:
        case "workbooks":
            query = ingestion.watch_workbooks(
                warehouse, star, folder, batch_size, interval
            )
        case "staged":
            staged_df = read_stream(schemas.SHEET_ROWS)
            query = ingestion.watch_staged_rows(warehouse, star, staged_df, interval)
        case "events":
            query = monitors.watch_load_events(
                warehouse, read_stream(schemas.LOAD_EVENTS), interval
            )
        case "scores":
            query = monitors.watch_target_scores(
                warehouse, star, read_stream(schemas.FACTS), interval
            )
        case "completeness":
            query = monitors.watch_completeness(
                warehouse, star, read_stream(schemas.FACTS), interval
            )
    query.awaitTermination()


def _sql(spark: SparkSession, arguments: Namespace) -> None:
    """Run a SQL statement against the tables, views and reports."""
    warehouse = _open_warehouse(spark, arguments)
    star = warehouse.star()
    sql.register_tables(star)
    sql.register_views(star, warehouse)
    sql.register_reports(star)
    _write_or_show(spark.sql(arguments.statement), arguments.output)


def _query(spark: SparkSession, arguments: Namespace) -> None:
    """Run a predefined query on a folder of Parquet tables."""
    _write_or_show(
        queries.catalog()[arguments.name](spark, arguments.data_dir), arguments.output
    )


def _open_warehouse(spark: SparkSession, arguments: Namespace) -> Warehouse:
    warehouse = Warehouse(spark, arguments.warehouse)
    if not warehouse.version:
        raise FileNotFoundError(
            f"There is no warehouse at {arguments.warehouse}; run setup first"
        )
    return warehouse


def _read_input(
    spark: SparkSession, arguments: Namespace, columns: schemas.Columns
) -> DataFrame:
    df = spark.read.parquet(arguments.path)
    schemas.require_columns(df, *columns)
    return schemas.conform_to_schema(df, columns)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="waitscope", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *, needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        if needs_warehouse:
            subparser.add_argument("warehouse", help="folder of the warehouse")
        return subparser

    setup_parser = add_command("setup", _setup)
    setup_parser.add_argument("--source", help="folder of Parquet tables to take over")
    setup_parser.add_argument(
        "--national-name", default=NATIONAL_NAME, help="the source's national row"
    )
    setup_parser.add_argument(
        "--skip-history", action="store_true", help="fill only the dimensions"
    )
    add_command("verify", _verify)

    load_parser = add_command("load", _load)
    load_parser.add_argument("kind", choices=["workbooks", "staged", "prepared"])
    load_parser.add_argument("path", help="file or folder of the deliveries")
    load_parser.add_argument(
        "--format", choices=staged.FILE_FORMATS, default="parquet", help="if staged"
    )
    load_parser.add_argument(
        "--retry-failed", action="store_true", help="try failed loads again"
    )
    add_command("merge", _merge).add_argument(
        "path", help="Parquet table of prepared facts"
    )
    add_command("deduplicate", _deduplicate)
    add_command("apply-events", _apply_events).add_argument(
        "path", help="Parquet table of notices"
    )
    add_command("compact", _compact).add_argument(
        "--tables", nargs="+", choices=_COMPACTABLE_TABLES
    )

    refresh_parser = add_command("refresh", _refresh)
    refresh_parser.add_argument(
        "--incremental", action="store_true", help="apply only what has changed"
    )
    add_command("dashboard", _dashboard)
    report_parser = add_command("report", _report)
    report_parser.add_argument("folder", help="where to put the reports")
    report_parser.add_argument(
        "--type", choices=[*reports.REPORTS, reports.ALL], default=reports.ALL
    )
    report_parser.add_argument(
        "--date", type=date.fromisoformat, help="run date; today by default"
    )

    daily_parser = add_command("daily", _daily)
    daily_parser.add_argument("path", help="folder of the workbooks")
    daily_parser.add_argument("folder", help="where to put the reports")
    daily_parser.add_argument(
        "--date", type=date.fromisoformat, help="run date; today by default"
    )
    add_command("maintain", _maintain)
    add_command("figures", _figures)
    add_command("bucket", _bucket).add_argument(
        "--buckets", type=int, help="lay the copy out anew"
    )
    add_command("backup", _backup).add_argument(
        "folder", help="new folder for the backup"
    )
    add_command("restore", _restore).add_argument("folder", help="folder of the backup")
    add_command("install-sql", _install_sql).add_argument("database")

    stage_csv_parser = add_command("stage-csv", _stage_csv, needs_warehouse=False)
    stage_csv_parser.add_argument("path", help="the CSV file")
    stage_csv_parser.add_argument(
        "folder", help="new Parquet folder, which `load staged` can read"
    )
    search_parser = add_command("search", _search)
    search_parser.add_argument("province", help="part of a province's name")
    search_parser.add_argument("--procedure", help="part of a procedure's name")

    watch_parser = add_command("watch", _watch)
    watch_parser.add_argument(
        "job", choices=["workbooks", "staged", "events", "scores", "completeness"]
    )
    watch_parser.add_argument("path", help="folder in which files arrive")
    watch_parser.add_argument("--files-per-batch", type=int, default=1000)
    watch_parser.add_argument(
        "--interval", help="keep watching, such as every '5 minutes'"
    )

    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("statement")
    query_parser = add_command("query", _query, needs_warehouse=False)
    query_parser.add_argument("name", choices=queries.catalog(), metavar="name")
    query_parser.add_argument("data_dir", help="folder of Parquet tables")
    for subparser in (search_parser, sql_parser, query_parser):
        subparser.add_argument(
            "--output", help="new Parquet folder for the rows; else a preview"
        )
    return parser
