"""Daily pipeline: load, refresh, check data quality and export."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from waitscope.domain import VALUE_COLUMN
from waitscope.operators.changes import name_trend_rows
from waitscope.publishing import reports
from waitscope.sources.star import Star
from waitscope.warehouse import Warehouse, derived, loading
from waitscope.warehouse.tables import FACTS, QUALITY_REPORT, TRENDS


@dataclass(frozen=True)
class DailyRunResult:
    """The load report, quality report and exports of a daily run."""

    loads: loading.LoadReport
    quality: DataFrame
    exports: dict[str, reports.Export]


def run_daily_pipeline(
    warehouse: Warehouse,
    star: Star,
    inbox: str,
    export_folder: str,
    run_date: date | None = None,
) -> DailyRunResult:
    """Load new workbooks from `inbox` against the dimensions of `star`, and publish the results.

    Each stage commits independently. A failing stage raises and leaves earlier commits in place;
    loading is idempotent, so the run can be retried. Apart from the exports, the run is
    incremental: processed files are not reopened, and the derived tables are not rebuilt.
    """
    load_report = loading.load_inbox(warehouse, star, inbox)
    derived.update(warehouse, star)
    updated_star = star.with_facts(warehouse.read(FACTS))
    exports = reports.export_reports(updated_star, export_folder, run_date=run_date)
    return DailyRunResult(load_report, warehouse.read(QUALITY_REPORT), exports)


def compute_control_totals(warehouse: Warehouse, star: Star) -> DataFrame:
    """Return row counts of the stored fact and trend tables per metric and year."""
    keys = ["metric_name", "data_year"]
    facts_df = star.with_facts(warehouse.read(FACTS)).named(national=True, nulls=True)
    fact_counts_df = facts_df.groupBy(*keys).agg(
        count("*").alias("total_records"),
        count("load_id").alias("added_records"),
        count(VALUE_COLUMN).alias("records_with_data"),
    )
    trend_counts_df = (
        name_trend_rows(star, warehouse.read(TRENDS))
        .groupBy(*keys)
        .agg(
            count("*").alias("trend_rows"),
            count_if(col("trend_direction") == "Increasing").alias("increasing_rows"),
            count_if(col("trend_direction") == "Decreasing").alias("decreasing_rows"),
        )
    )
    return fact_counts_df.join(trend_counts_df, keys, "left").fillna(0)
