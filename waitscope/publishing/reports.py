"""Build and export the three date-stamped CSV reports.

Each report is a folder of CSV part files with headers. Rows are globally sorted across the files.
"""

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from waitscope.domain import (
    COMPLIANCE_GOAL,
    P50,
    REPORT_YEAR,
    SUMMARY_YEARS,
    TREND_YEARS,
    VALUE_COLUMN,
    YearRange,
)
from waitscope.functions.exact import mean
from waitscope.operators.compliance import benchmark_analysis
from waitscope.operators.trends import linear_trends
from waitscope.plans import histograms
from waitscope.plans.joins import labelled_union
from waitscope.plans.resources import run_concurrently, materialize_with_aggregates
from waitscope.sources.files import Folder
from waitscope.sources.staged import CSV_OPTIONS
from waitscope.sources.star import Star

log = logging.getLogger(__name__)

ALL = "all"


def provincial_summary(star: Star, years: YearRange = SUMMARY_YEARS) -> DataFrame:
    """Compute the mean and median of each province's median wait times over `years`."""
    waits_df = star.named(P50, years=years)
    medians_df = (
        histograms.cumulative_value_counts(waits_df, ["province_name"], VALUE_COLUMN)
        .groupBy("province_name")
        .agg(histograms.median(VALUE_COLUMN).alias("median_wait_time"))
    )
    totals_df = waits_df.groupBy("province_name").agg(
        mean(VALUE_COLUMN).alias("avg_wait_time"),
        count("*").alias("total_records"),
        count_distinct("procedure_name").alias("procedures_count"),
    )
    return totals_df.join(medians_df, "province_name").select(
        "province_name",
        "avg_wait_time",
        "median_wait_time",
        "total_records",
        "procedures_count",
    )


def trend_analysis(star: Star, years: YearRange = TREND_YEARS) -> DataFrame:
    """Compute the linear trend in median wait time per province and procedure."""
    return linear_trends(star.named(P50, years=years)).selectExpr(
        "province_name AS province",
        "procedure_name AS procedure",
        "trend_category",
        "percent_change",
        "r_squared",
        "years_of_data",
        "average_wait",
    )


def benchmark_compliance(star: Star, year: int = REPORT_YEAR) -> DataFrame:
    """Return the reported benchmark compliance per province and procedure for `year`."""
    return benchmark_analysis(star, year=year).selectExpr(
        "province_name AS province",
        "procedure_name AS procedure",
        "benchmark_compliance AS compliance",
        "median_wait_time AS median_wait",
        "p90_wait_time AS p90_wait",
        "total_volume AS volume",
        "compliance_category AS category",
        "improvement_needed",
    )


@dataclass(frozen=True)
class Report:
    """Configuration for a report type.

    `order` maps each sort column to its ascending flag, `decimals` maps columns to the decimal
    places they are rounded to on write, and `headline` defines the summary aggregates to log.
    """

    stem: str
    build: Callable[[Star], DataFrame]
    order: Mapping[str, bool]
    decimals: Mapping[str, int] = field(default_factory=dict)
    headline: Mapping[str, str] = field(default_factory=dict)


REPORTS = {
    "provincial": Report(
        "provincial_summary",
        provincial_summary,
        order={"province_name": True},
        decimals={"avg_wait_time": 1, "median_wait_time": 1},
    ),
    "trends": Report(
        "trend_analysis",
        trend_analysis,
        order={"province": True, "procedure": True},
        decimals={"percent_change": 2, "r_squared": 3, "average_wait": 1},
    ),
    "benchmark": Report(
        "benchmark_compliance",
        benchmark_compliance,
        order={"province": True, "compliance": False, "procedure": True},
        headline={
            "mean_compliance": "double(round(avg(compliance), 1))",
            "rows_at_goal": f"count_if(compliance >= {COMPLIANCE_GOAL})",
        },
    ),
}


@dataclass(frozen=True)
class Export:
    """Result of an export: `rows` is the unrounded data and `lines` is the CSV output read back.

    `file_name` is None if the report was empty, in which case nothing was written.
    """

    file_name: str | None
    rows: DataFrame
    lines: DataFrame
    headline: dict[str, float]


def export_reports(
    star: Star, folder: str, report_type: str = ALL, run_date: date | None = None
) -> dict[str, Export]:
    """Write one or all reports to `folder`, creating it if it does not exist."""
    if report_type not in (*REPORTS, ALL):
        raise ValueError(
            f"Unknown report {report_type!r}; choose from {', '.join(REPORTS)} or {ALL}"
        )
    spark = star.facts.sparkSession
    output_dir = Folder(spark, folder)
    output_dir.create()
    report_names = [*REPORTS] if report_type == ALL else [report_type]
    run_date = run_date or date.today()
    jobs = [
        partial(_export_report, star, REPORTS[name], output_dir, run_date)
        for name in report_names
    ]
    return dict(zip(report_names, run_concurrently(spark, jobs), strict=True))


def describe_exports(exports: Mapping[str, Export]) -> DataFrame:
    """Return each report's file name and the row and province counts read from that file."""
    counts_by_report = {
        report_type: export.lines.fillna("").agg(
            lit(export.file_name).cast("string").alias("file_name"),
            count("*").alias("row_count"),
            count_distinct(export.lines.columns[0]).alias("province_count"),
        )
        for report_type, export in exports.items()
    }
    return labelled_union("report_type", counts_by_report)


def _export_report(
    star: Star, report: Report, folder: Folder, run_date: date
) -> Export:
    agg_exprs = {"row_count": "count(*)", **report.headline}
    report_df, agg_values = materialize_with_aggregates(
        report.build(star), *map(expr, agg_exprs.values())
    )
    metrics = dict(zip(agg_exprs, agg_values, strict=True))
    rounded_cols = {
        name: col(name).cast(f"decimal(30,{scale})")
        for name, scale in report.decimals.items()
    }
    rounded_df = report_df.select(
        *(rounded_cols.get(name, name) for name in report_df.columns)
    )
    if not metrics["row_count"]:
        log.warning("No rows for the report %s; nothing is written", report.stem)
        return Export(None, report_df, rounded_df, metrics)

    file_name = f"{report.stem}_{run_date:%Y%m%d}.csv"
    _write_report_file(
        rounded_df.orderBy([*report.order], ascending=[*report.order.values()]),
        folder,
        file_name,
    )
    log.info("Wrote %s: %s", folder.path(file_name), metrics)
    written_df = report_df.sparkSession.read.csv(
        folder.path(file_name), rounded_df.schema, **CSV_OPTIONS
    )
    return Export(file_name, report_df, written_df, metrics)


def _write_report_file(df: DataFrame, folder: Folder, file_name: str) -> None:
    """Write to a hidden staging path, then rename, so a failed run preserves the previous report.

    Any existing report with the same name is archived under `_superseded`.
    """
    run_id = uuid.uuid4().hex
    df.write.options(**CSV_OPTIONS).csv(folder.path(f"_draft-{run_id}"))
    if folder.has(file_name):
        folder.rename(file_name, f"_superseded/{run_id}/{file_name}")
    folder.rename(f"_draft-{run_id}", file_name)
