"""Precompute all dashboard datasets so that page views never scan the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from waitscope.domain import (
    COVERED_YEARS,
    P50,
    PROVINCE_PROCEDURE_COLUMNS,
    TREND_YEARS,
    VALUE_COLUMN,
    YearRange,
)
from waitscope.functions.text import contains
from waitscope.operators import charts, choices
from waitscope.operators.comparison import comparison_ranking
from waitscope.operators.dimensions import filter_options
from waitscope.operators.insights import generate_insights, insights_by_choice
from waitscope.operators.scorecards import dashboard_summary
from waitscope.plans.resources import materialize
from waitscope.sources.star import Star
from waitscope.warehouse import Warehouse
from waitscope.warehouse.tables import SUMMARY, Table

FILTER_OPTIONS = Table("dashboard_filter_options")
OVERVIEW = Table("dashboard_overview")
PROCEDURE_AVERAGES = Table("dashboard_procedure_averages")
YEARLY_AVERAGES = Table("dashboard_yearly_averages")
COMPARISON = Table("dashboard_comparison")
INSIGHTS = Table("dashboard_insights")
CHOICE_TRENDS = Table("dashboard_choice_trends")
CHOICE_INSIGHTS = Table("dashboard_choice_insights")


def build_datasets(
    star: Star, years: YearRange = TREND_YEARS
) -> dict[Table, DataFrame]:
    """Build the dashboard datasets for a year range. The comparison uses the range's last year."""
    waits_df = materialize(
        star.named(P50, years=years).select(
            *PROVINCE_PROCEDURE_COLUMNS, "data_year", VALUE_COLUMN
        )
    )
    return {
        SUMMARY: dashboard_summary(star),
        FILTER_OPTIONS: filter_options(star),
        OVERVIEW: charts.overview_stats_by_filter(waits_df),
        PROCEDURE_AVERAGES: charts.procedure_averages(waits_df),
        YEARLY_AVERAGES: charts.yearly_averages(waits_df),
        COMPARISON: comparison_ranking(star, year=years[1]),
        INSIGHTS: generate_insights(star),
    }


def build_trend_tab(star: Star) -> dict[Table, DataFrame]:
    """Build the trend lines for every province filter, across all covered years."""
    waits_df = star.named(P50, years=COVERED_YEARS)
    trends_df = charts.yearly_averages_by_filter(
        waits_df, choices.expand_province_filters(star)
    )
    return {CHOICE_TRENDS: _sort_by_province(trends_df)}


def build_insight_tab(star: Star) -> dict[Table, DataFrame]:
    """Build the insights for every combination of province and procedure filters."""
    return {CHOICE_INSIGHTS: _sort_by_province(insights_by_choice(star))}


def publish_dashboard(
    warehouse: Warehouse,
    star: Star,
    years: YearRange = TREND_YEARS,
    *,
    with_tabs: bool = True
) -> None:
    """Replace all datasets in a single commit so that the dashboard never mixes data from two runs.

    If `with_tabs` is false, only the unfiltered trend and insight datasets are written.
    """
    tab_datasets = build_trend_tab(star) | build_insight_tab(star) if with_tabs else {}
    warehouse.replace(build_datasets(star, years) | tab_datasets)


def read_trend_lines(
    warehouse: Warehouse,
    province: str | None = None,
    procedure: str | None = None,
    years: YearRange = COVERED_YEARS,
) -> DataFrame:
    """Read the trend tab for a filter selection. `procedure` is matched as a substring of the name."""
    trends_df = choices.filter_by_selection(warehouse.read(CHOICE_TRENDS), province)
    if procedure is not None:
        trends_df = trends_df.filter(contains("procedure_name", lit(procedure)))
    return trends_df.filter(col("data_year").between(*years))


def read_insights(
    warehouse: Warehouse, province: str | None = None, procedure: str | None = None
) -> DataFrame:
    """Read the insight tab for a filter selection."""
    return choices.filter_by_selection(
        warehouse.read(CHOICE_INSIGHTS), province, procedure
    )


def _sort_by_province(df: DataFrame) -> DataFrame:
    """Sort each partition by province so that filtered reads can skip most Parquet pages."""
    return df.sortWithinPartitions("scope", "chosen_province")
